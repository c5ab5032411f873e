"""Valuing ledger rows in USD and CAD at the rates in force just before each row.

Every row looks up BTC/USD and USD/CAD strictly before its time (one as-of pass
for both). By default every market is valued as if quoted in BTC; rows of other
quotes are flagged ``non_btc_quote``. The broker's rows, and all rows under the
own-quote policy, are valued through their own quote currency instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from acbflow.functions.numbers import exact_product, exact_quotient
from acbflow.operators.asof import asof_join, pair_series
from acbflow.schemas import BROKER, MONEY

VALUED_COLUMNS = [
    "account", "venue", "ref", "ts", "asset", "quote", "kind", "qty", "price", "settle",
    "quote_usd", "usd_cad", "unit_usd", "settle_usd", "status",
]

_P8 = DecimalType(13, 8)
_P16 = DecimalType(24, 16)
_P6 = DecimalType(17, 6)
_Q8 = DecimalType(20, 8)
_Q12 = DecimalType(24, 12)


def unit_usd(price: F.Column, quote_usd: F.Column) -> F.Column:
    """``round(price * quote_usd, 6)``: USD per unit of the asset."""
    return exact_product(price, quote_usd, 6, a_type=_P8, b_type=DecimalType(24, 8), more=[(_P8, _P16), (_Q12, _P8)])


def settle_usd(qty: F.Column, unit: F.Column) -> F.Column:
    """``round(qty * unit_usd, 16)``."""
    return exact_product(qty, unit, 16, a_type=_Q8, b_type=_P6, more=[(_Q12, DecimalType(13, 6))])


def cad_per_usd_inverse(usd_cad: F.Column) -> F.Column:
    """USD per CAD, ``round(1 / usd_cad, 8)``; NULL when the rate is missing or 0."""
    return exact_quotient(F.lit(1), usd_cad, 8)


def value_ledger(ledger: DataFrame, prices: DataFrame, *, own_quote: bool = False, times: DataFrame | None = None) -> DataFrame:
    """Attach ``quote_usd``, ``usd_cad``, ``unit_usd``, ``settle_usd`` and ``status``.

    Rates come from the price table by strict as-of lookups with no age limit; a
    quote at exactly the row's time never applies. Extra ledger columns are kept.
    ``times`` is as in ``asof_join``.
    """
    slots = {"btc_usd": pair_series(prices, "BTC", "USD"), "usd_cad": pair_series(prices, "USD", "CAD")}
    if own_quote:
        slots["eth_btc"] = pair_series(prices, "ETH", "BTC")
    rated = asof_join(ledger, slots, times=times)
    btc_usd = F.col("btc_usd_price").cast(MONEY)
    usd_cad = F.col("usd_cad_price").cast(MONEY)
    cad = cad_per_usd_inverse(usd_cad).cast(MONEY)
    one = F.lit(1).cast(MONEY)
    if own_quote:
        eth = exact_product(F.col("eth_btc_price"), btc_usd, 16, a_type=_P8, b_type=DecimalType(24, 8)).cast(MONEY)
        quote_usd = (
            F.when(F.col("quote") == "BTC", btc_usd)
            .when(F.col("quote").isin("USD", "USDT"), one)
            .when(F.col("quote") == "CAD", cad)
            .when(F.col("quote") == "ETH", eth)
        )
    else:
        own = F.when(F.col("quote") == "BTC", btc_usd).when(F.col("quote") == "USD", one).when(F.col("quote") == "CAD", cad)
        quote_usd = F.when(F.col("venue") == BROKER, own).otherwise(btc_usd)
    valued = rated.withColumn("quote_usd", quote_usd.cast(MONEY)).withColumn("usd_cad", usd_cad)
    unpriced = F.col("quote_usd").isNull() | F.col("price").isNull()
    unit = F.when(~unpriced, unit_usd(F.col("price"), F.col("quote_usd"))).cast(MONEY)
    valued = valued.withColumn("unit_usd", unit).withColumn(
        "settle_usd", F.when(~unpriced, settle_usd(F.col("qty"), F.col("unit_usd"))).cast(MONEY)
    )
    status = F.when(unpriced, F.lit("unpriced"))
    if not own_quote:
        status = status.when((F.col("venue") != BROKER) & (F.col("quote") != "BTC"), F.lit("non_btc_quote"))
    valued = valued.withColumn("status", status.otherwise(F.lit("ok")))
    keep = [c for c in ledger.columns if c not in VALUED_COLUMNS]
    extra = ["btc_usd_ts", "usd_cad_ts"]
    return valued.select(*VALUED_COLUMNS, *keep, *extra)

