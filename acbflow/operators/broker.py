"""The typed-trade broker: one export row per trade, already split into side and pair.

Amounts are exact decimals. ``amount`` is quantity times price; fee and net are
in the currency received (the asset on buys, the quote on sells). So a buy enters
the ledger with quantity ``net`` and settlement ``amount``, a sell with quantity
``quantity`` and settlement ``net``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.functions.text import clean, lower_clean
from acbflow.functions.times import BROKER_TIME, parse_time
from acbflow.operators.ledger import dedupe_lines
from acbflow.schemas import BROKER, FEE, MONEY, PRICE, QTY
from acbflow.sources.rejects import load_rejects, reason, row_text


def normalize_typed_trades(raw: DataFrame) -> DataFrame:
    """Parse each trade: time from the text date, pair, side, quantity and settlement."""
    kind = lower_clean("type")
    qty = F.when(kind == "buy", F.col("net")).when(kind == "sell", F.col("quantity"))
    settle = F.when(kind == "buy", F.col("amount")).when(kind == "sell", F.col("net"))
    return raw.select(
        F.col("account_id").alias("account"),
        parse_time("date", BROKER_TIME).alias("ts"),
        F.upper(clean("currency_to")).alias("asset"),
        F.upper(clean("currency_from")).alias("quote"),
        kind.alias("kind"),
        qty.cast(QTY).alias("qty"),
        F.col("price").cast(PRICE).alias("price"),
        F.col("fee").cast(FEE).alias("fee"),
        settle.cast(MONEY).alias("settle"),
    )


def broker_rows(trades: DataFrame) -> DataFrame:
    """Parsed buys and sells in the ledger shape."""
    return trades.filter(F.col("ts").isNotNull() & F.col("kind").isin("buy", "sell")).select(
        "account",
        F.lit(BROKER).alias("venue"),
        F.lit(None).cast("string").alias("ref"),
        "ts",
        "asset",
        "quote",
        "kind",
        "qty",
        "price",
        "fee",
        "settle",
    )


def rejected_trades(raw: DataFrame) -> DataFrame:
    """Trades that don't enter the ledger: without a readable date, or neither a buy nor a sell."""
    kind = F.coalesce(lower_clean("type"), F.lit(""))
    other = raw.filter(reason("typed_trades").isNull() & ~kind.isin("buy", "sell"))
    why = F.when(kind == "", F.lit("type: missing")).otherwise(F.lit("type: invalid"))
    return load_rejects(raw, "typed_trades").unionByName(other.select(F.lit("typed_trades").alias("source"), why.alias("reason"), row_text(raw).alias("row_text")))


def broker_ledger(raw: DataFrame) -> DataFrame:
    return broker_rows(normalize_typed_trades(dedupe_lines(raw)))
