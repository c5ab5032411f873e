"""The order-book exchange: fill lines and transfers to ledger rows priced in BTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from acbflow.functions.numbers import d37, exact_product, parse_decimal
from acbflow.functions.text import clean, lower_clean
from acbflow.functions.times import ORDER_CLOSE_DATE, ORDER_CLOSE_TIME, TRANSFER_DATE, parse_time
from acbflow.operators.asof import asof_join, quoted_in
from acbflow.operators.ledger import dedupe_lines
from acbflow.schemas import FEE, MONEY, ORDERS, PRICE, QTY, SUM8, SUM16, QUOTE_PRICE

LIMIT_TYPES = ("LIMIT_BUY", "LIMIT_SELL")

# Narrow operand types for exact products of quantities and BTC prices.
QTY_NARROW = DecimalType(24, 12)
PRICE_NARROW = DecimalType(13, 8)


def order_kind(t: F.Column) -> F.Column:
    """LIMIT_BUY is a buy, LIMIT_SELL a sell; other types pass through in lower case."""
    return F.when(t == "LIMIT_BUY", F.lit("buy")).when(t == "LIMIT_SELL", F.lit("sell")).otherwise(F.lower(t))


def close_time(type_col: F.Column, closed: F.Column) -> F.Column:
    """12-hour close time for LIMIT types; a bare date for the others."""
    return F.when(type_col.isin(*LIMIT_TYPES), parse_time(closed, ORDER_CLOSE_TIME)).otherwise(
        parse_time(closed, ORDER_CLOSE_DATE)
    )


def normalize_order_lines(raw: DataFrame) -> DataFrame:
    """Parse each fill line: market split, kind, close time, numbers. Repeats are kept."""
    market = F.upper(clean("market"))
    t = clean("type")
    return raw.select(
        F.col("account_id").alias("account"),
        (F.col("ref") if "ref" in raw.columns else clean("order_id")).alias("order_id"),
        F.substring_index(market, "-", -1).alias("asset"),
        F.substring_index(market, "-", 1).alias("quote"),
        order_kind(t).alias("kind"),
        close_time(t, F.col("closed")).alias("ts"),
        parse_decimal("quantity", 30, 16).alias("qty"),
        parse_decimal("limit", 30, 16).alias("unit_price"),
        parse_decimal("commission", 20, 8).alias("fee"),
        parse_decimal("price", 30, 16).alias("total"),
    )


def loadable(lines: DataFrame) -> DataFrame:
    """Lines whose required numbers and close time all parse; the others are listed as rejects."""
    return lines.dropna(subset=["qty", "unit_price", "total", "ts"])


def consolidate_fills(lines: DataFrame) -> DataFrame:
    """One row per order: summed quantity, fee and total, and the highest unit price.

    Groups on (account, order id, kind, close time, market); lines without a close
    time are left out. Partial aggregation merges fills before the shuffle.
    """
    return (
        lines.filter(F.col("ts").isNotNull())
        .groupBy("account", "order_id", "kind", "ts", "asset", "quote")
        .agg(
            F.sum("qty").cast(SUM16).alias("qty"),
            F.max("unit_price").alias("unit_price"),
            F.sum(F.coalesce(F.col("fee"), F.lit(0).cast(FEE))).cast(SUM8).alias("fee"),
            F.sum("total").cast(SUM16).alias("total"),
            F.count(F.lit(1)).alias("fills"),
        )
    )


def order_rows(orders: DataFrame) -> DataFrame:
    """Consolidated orders in the ledger shape; settle is the total net of fee on sells."""
    # Narrow both sums first: a 38-digit sum plus another would lose fraction digits.
    fee = F.coalesce(F.col("fee"), F.lit(0)).cast(DecimalType(20, 8))
    total = d37("total")
    settle = F.when(F.col("kind") == "sell", total - fee).otherwise(total + fee)
    return orders.select(
        "account",
        F.lit(ORDERS).alias("venue"),
        F.col("order_id").alias("ref"),
        "ts",
        "asset",
        "quote",
        "kind",
        F.col("qty").cast(QTY).alias("qty"),
        F.col("unit_price").cast(PRICE).alias("price"),
        F.col("fee").cast(FEE).alias("fee"),
        settle.cast(MONEY).alias("settle"),
    )


def normalize_transfers(raw: DataFrame) -> DataFrame:
    """Parse deposits and withdrawals; kind lower-cased, time at the date's midnight."""
    return raw.select(
        F.col("account_id").alias("account"),
        lower_clean("type").alias("kind"),
        parse_time("date", TRANSFER_DATE).alias("ts"),
        F.upper(clean("asset")).alias("asset"),
        parse_decimal("quantity", 30, 16).alias("qty"),
    )


def merge_transfers(transfers: DataFrame) -> DataFrame:
    """Like transfers of one account, kind, day and asset summed into one row."""
    return (
        transfers.filter(F.col("ts").isNotNull() & F.col("qty").isNotNull())
        .groupBy("account", "kind", "ts", "asset")
        .agg(F.sum("qty").cast(SUM16).alias("qty"))
    )


def price_transfers(merged: DataFrame, prices: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Value merged transfers in BTC at the latest earlier asset/BTC price; BTC is 1."""
    kw = {"bucket_seconds": bucket_seconds} if bucket_seconds else {}
    priced = asof_join(merged, {"asset_btc": quoted_in(prices, "BTC")}, by=["asset"], **kw)
    price = F.when(F.col("asset") == "BTC", F.lit(1).cast(QUOTE_PRICE)).otherwise(F.col("asset_btc_price"))
    return priced.select(
        "account",
        "kind",
        "ts",
        "asset",
        F.lit("BTC").alias("quote"),
        "qty",
        price.cast(QUOTE_PRICE).alias("price"),
    ).withColumn("settle", exact_product(F.col("qty"), F.col("price"), 16, a_type=QTY_NARROW, b_type=PRICE_NARROW).cast(SUM16))


def transfer_rows(priced: DataFrame) -> DataFrame:
    return priced.select(
        "account",
        F.lit(ORDERS).alias("venue"),
        F.lit(None).cast("string").alias("ref"),
        "ts",
        "asset",
        "quote",
        "kind",
        F.col("qty").cast(QTY).alias("qty"),
        F.col("price").cast(PRICE).alias("price"),
        F.lit(None).cast(FEE).alias("fee"),
        F.col("settle").cast(MONEY).alias("settle"),
    )


def order_ledger(order_lines: DataFrame, transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """The venue's ledger: one row per order and one per day's like transfers."""
    # The fills of an order come to lie in one partition when repeated lines are dropped, and are merged there.
    lines = dedupe_lines(order_lines.withColumn("ref", clean("order_id")), together=["account_id", "ref"])
    orders = order_rows(consolidate_fills(loadable(normalize_order_lines(lines))))
    moves = transfer_rows(price_transfers(merge_transfers(normalize_transfers(dedupe_lines(transfers))), prices))
    return orders.unionByName(moves)
