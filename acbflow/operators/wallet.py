"""The ledger wallet: signed balance-change legs to consolidated XRP buy and sell rows.

A wallet transaction (one hash) has one to three XRP legs, one leg in the other
asset and a network-fee leg. Only XRP legs enter the ledger, each priced at the
XRP/BTC market price strictly before its minute, carrying the transaction's
whole fee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from acbflow.functions.numbers import d37, exact_product, parse_decimal
from acbflow.functions.text import clean, lower_clean
from acbflow.functions.times import WALLET_TIME, parse_time
from acbflow.operators.asof import asof_join, pair_series
from acbflow.operators.ledger import dedupe_lines
from acbflow.schemas import FEE, MONEY, PRICE, QTY, SUM16, SUM20, WALLET, WALLET_QTY

TRADE_TYPES = ("exchange", "payment")
FEE_TYPE = "ripple_network_fee"
WALLET_ASSET = "XRP"

# Narrow operand types for exact products of leg amounts and XRP/BTC prices.
_AMOUNT_NARROW = DecimalType(24, 12)
_PRICE_NARROW = DecimalType(13, 8)


def distinct_legs(raw: DataFrame) -> DataFrame:
    """Parsed legs without repeated export lines; all legs of a transaction lie in one partition."""
    return normalize_wallet_legs(dedupe_lines(raw.withColumn("ref", clean("hash")), together=["account_id", "ref"]))


def normalize_wallet_legs(raw: DataFrame) -> DataFrame:
    """Parse each leg: minute time, kind from type and sign, absolute quantity."""
    t = lower_clean("type")
    amount = parse_decimal("amount", 30, 20)
    kind = (
        F.when(t.isin(*TRADE_TYPES), F.when(amount > 0, F.lit("buy")).otherwise(F.lit("sell")))
        .when(t == FEE_TYPE, F.lit("fee"))
        .otherwise(F.lit("unknown"))
    )
    return raw.select(
        F.col("account_id").alias("account"),
        F.col("ref") if "ref" in raw.columns else clean("hash").alias("ref"),
        parse_time("time", WALLET_TIME).alias("ts"),
        F.upper(clean("asset")).alias("asset"),
        F.lit("BTC").alias("quote"),
        kind.alias("kind"),
        F.abs(amount).cast(WALLET_QTY).alias("qty"),
    )


def fees_by_ref(legs: DataFrame) -> DataFrame:
    """Total of the fee legs of each transaction, whatever their asset."""
    return (
        legs.filter((F.col("kind") == "fee") & F.col("qty").isNotNull())
        .groupBy("account", "ref")
        .agg(F.sum("qty").cast(SUM20).alias("fee"), F.count(F.lit(1)).alias("fee_legs"))
    )


def attach_fees(legs: DataFrame, fees: DataFrame | None = None) -> DataFrame:
    """Every non-fee leg carries its transaction's whole fee (0 when it has none).

    The fee table has one row per transaction and is joined on (account, ref);
    the shuffle is by transaction hash, which spreads even a hot account. Without a
    fee table, the fee legs among ``legs`` are summed in the same pass.
    """
    if fees is None:
        known = F.col("account").isNotNull() & F.col("ref").isNotNull()
        total = F.sum(F.when((F.col("kind") == "fee") & known, F.col("qty"))).over(Window.partitionBy("account", "ref"))
        return legs.withColumn("fee", F.coalesce(total, F.lit(0)).cast(SUM20)).filter(F.col("kind") != "fee")
    return (
        legs.filter(F.col("kind") != "fee")
        .join(fees.select("account", "ref", "fee"), on=["account", "ref"], how="left")
        .withColumn("fee", F.coalesce(F.col("fee"), F.lit(0).cast(SUM20)))
    )


def price_legs(legs: DataFrame, prices: DataFrame, bucket_seconds: int | None = None, times: DataFrame | None = None) -> DataFrame:
    """XRP legs with the XRP/BTC price strictly before their minute; NULL when none. ``times`` is as in ``asof_join``."""
    kw = {"bucket_seconds": bucket_seconds} if bucket_seconds else {}
    return asof_join(legs, {"xrp_btc": pair_series(prices, WALLET_ASSET, "BTC")}, times=times, **kw).withColumnRenamed(
        "xrp_btc_price", "price"
    ).withColumnRenamed("xrp_btc_ts", "price_ts")


def leg_settle(qty: F.Column, fee: F.Column, price: F.Column, fee_reduces: F.Column | None = None) -> F.Column:
    """``round((qty + fee) * price, 20)`` half away from zero; ``qty - fee`` where ``fee_reduces``."""
    qty, fee = d37(qty, 20), d37(fee, 20)
    amount = qty + fee if fee_reduces is None else F.when(fee_reduces, qty - fee).otherwise(qty + fee)
    return exact_product(amount, price, 20, a_type=_AMOUNT_NARROW, b_type=_PRICE_NARROW)


def consolidate_legs(legs: DataFrame) -> DataFrame:
    """Merge legs sharing account, minute, side, price and asset.

    Quantity and fee are summed; settle is the sum of leg settles rounded to 16
    places, NULL if any leg is unpriced. The surviving ref is the greatest hash.
    """
    return legs.groupBy("account", "ts", "kind", "price", "asset").agg(
        F.sum("qty").cast(SUM20).alias("qty"),
        F.sum("fee").cast(SUM20).alias("fee"),
        F.when(F.count(F.lit(1)) == F.count("settle"), F.round(F.sum("settle"), 16)).cast(SUM16).alias("settle"),
        F.count(F.lit(1)).alias("legs"),
        F.max("ref").alias("ref"),
    )


def _usual_settle(consolidated: DataFrame) -> F.Column:
    return F.col("usual_settle" if "usual_settle" in consolidated.columns else "settle")


def activity(consolidated: DataFrame) -> DataFrame:
    """Flag consolidated rows whose usual settlement is neither NULL nor zero."""
    settle = _usual_settle(consolidated)
    reason = F.when(settle.isNull(), F.lit("unpriced")).when(settle == 0, F.lit("zero"))
    return consolidated.withColumn("active", reason.isNull()).withColumn("dropped_reason", reason)


def trade_legs(legs: DataFrame) -> DataFrame:
    """Buy and sell legs of the wallet asset with a parsed time."""
    return legs.filter(
        (F.col("asset") == WALLET_ASSET) & F.col("kind").isin("buy", "sell") & F.col("ts").isNotNull()
    )


def loadable(legs: DataFrame) -> DataFrame:
    """Legs with a parsed amount; the others are listed as rejects."""
    return legs.dropna(subset=["qty"])


def leg_times(raw: DataFrame) -> DataFrame:
    """The minute of every raw leg."""
    return raw.select(parse_time("time", WALLET_TIME).alias("ts"))


def _priced_legs(legs: DataFrame, prices: DataFrame, times: DataFrame | None) -> DataFrame:
    """Loadable XRP trade legs with their transaction's fee and their price; the legs are read once."""
    is_trade = (F.col("asset") == WALLET_ASSET) & F.col("kind").isin("buy", "sell") & F.col("ts").isNotNull()
    needed = loadable(legs).filter(is_trade | (F.col("kind") == "fee"))
    return price_legs(attach_fees(needed), prices, times=legs if times is None else times)


def settled_legs(
    legs: DataFrame, prices: DataFrame, *, fee_reduces_sell_proceeds: bool = False, times: DataFrame | None = None
) -> DataFrame:
    """Priced XRP trade legs with their fee and settlement, before consolidation."""
    priced = _priced_legs(legs, prices, times)
    reduces = (F.col("kind") == "sell") if fee_reduces_sell_proceeds else None
    return priced.withColumn("settle", leg_settle(F.col("qty"), F.col("fee"), F.col("price"), reduces))


def wallet_rows(consolidated: DataFrame) -> DataFrame:
    """Active consolidated rows in the ledger shape."""
    return consolidated.filter(_usual_settle(consolidated) != 0).select(
        "account",
        F.lit(WALLET).alias("venue"),
        "ref",
        "ts",
        "asset",
        F.lit("BTC").alias("quote"),
        "kind",
        F.col("qty").cast(QTY).alias("qty"),
        F.col("price").cast(PRICE).alias("price"),
        F.col("fee").cast(FEE).alias("fee"),
        F.col("settle").cast(MONEY).alias("settle"),
    )


def fee_once_settled_legs(legs: DataFrame, prices: DataFrame, *, times: DataFrame | None = None) -> DataFrame:
    """Consolidated wallet rows in which each transaction's fee counts once, with its first leg.

    The first leg is the earliest one, a buy before a sell. ``usual_settle`` is what the
    row settles for when every leg carries the fee; it decides which rows are active.
    """
    product = lambda amount: exact_product(amount, F.col("price"), 20, a_type=_AMOUNT_NARROW, b_type=_PRICE_NARROW)
    priced = _priced_legs(legs, prices, times).withColumn("qty_settle", product(F.col("qty")))
    priced = priced.withColumn("usual_settle", leg_settle(F.col("qty"), F.col("fee"), F.col("price")))
    key = ["account", "ts", "kind", "price", "asset"]
    per_tx = priced.groupBy(*key, "ref").agg(
        F.sum("qty").cast(SUM20).alias("qty"),
        F.first("fee").alias("fee"),
        F.sum("qty_settle").alias("qty_settle"),
        F.sum("usual_settle").alias("usual_settle"),
        F.count(F.lit(1)).alias("legs"),
    )
    first = F.row_number().over(Window.partitionBy("account", "ref").orderBy("ts", "kind")) == 1  # "buy" sorts before "sell"
    per_tx = per_tx.withColumn("fee", F.when(first, F.col("fee")).otherwise(F.lit(0)).cast(SUM20)).withColumn("fee_settle", product(F.col("fee")))
    total = lambda c: F.when(F.col("price").isNotNull(), c).cast(SUM16)
    return per_tx.groupBy(*key).agg(
        F.sum("qty").cast(SUM20).alias("qty"),
        F.sum("fee").cast(SUM20).alias("fee"),
        total(F.round(d37(F.sum("qty_settle"), 20) + d37(F.sum("fee_settle"), 20), 16)).alias("settle"),
        total(F.round(F.sum("usual_settle"), 16)).alias("usual_settle"),
        F.sum("legs").alias("legs"),
        F.max("ref").alias("ref"),
    )


def wallet_ledger(raw: DataFrame, prices: DataFrame, *, fee_reduces_sell_proceeds: bool = False) -> DataFrame:
    """The wallet's ledger from deduplicated raw legs."""
    settled = settled_legs(distinct_legs(raw), prices, fee_reduces_sell_proceeds=fee_reduces_sell_proceeds, times=leg_times(raw))
    return wallet_rows(consolidate_legs(settled))


__all__ = [
    "activity",
    "attach_fees",
    "consolidate_legs",
    "distinct_legs",
    "fee_once_settled_legs",
    "fees_by_ref",
    "leg_times",
    "normalize_wallet_legs",
    "price_legs",
    "settled_legs",
    "trade_legs",
    "wallet_ledger",
    "wallet_rows",
]
