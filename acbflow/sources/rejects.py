"""Rows that do not load cleanly, with their source table and the first failing column.

Each table has required fields with a parsing rule; a field fails as
``'<column>: missing'`` when NULL or empty after trimming, else as
``'<column>: invalid'`` when it does not parse. Only the first failing column, in
table order, is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.functions.numbers import is_plain_decimal, parse_grouped_decimal
from acbflow.functions.text import clean, is_blank, joined_text
from acbflow.functions.times import (
    BROKER_TIME,
    FX_DATE,
    SHEET_DATE,
    TRANSFER_DATE,
    WALLET_TIME,
    parse_time,
)
from acbflow.operators.orders import close_time
from acbflow.operators.prices import bar_time


def _number(c: str) -> Column:
    return is_plain_decimal(c)


def _rules(source: str) -> list[tuple[str, Column]]:
    """(column, parses) in table order for the required fields of a table."""
    if source in ("price_bars", "major_bars"):
        return [(c, _number(c)) for c in ("open", "high", "low", "close")] + [
            ("time", bar_time(F.col("layout"), F.col("time")).isNotNull())
        ]
    if source == "fx_rates":
        return [("date", parse_time("date", FX_DATE).isNotNull()), ("rate", _number("rate"))]
    if source == "order_lines":
        return [
            ("quantity", _number("quantity")),
            ("limit", _number("limit")),
            ("price", _number("price")),
            ("closed", close_time(clean("type"), F.col("closed")).isNotNull()),
        ]
    if source == "transfers":
        return [("date", parse_time("date", TRANSFER_DATE).isNotNull()), ("quantity", _number("quantity"))]
    if source == "wallet_legs":
        return [("time", parse_time("time", WALLET_TIME).isNotNull()), ("amount", _number("amount"))]
    if source == "typed_trades":
        return [("date", parse_time("date", BROKER_TIME).isNotNull())]
    if source == "quote_sheets":
        return [
            ("date", parse_time("date", SHEET_DATE).isNotNull()),
            ("close", parse_grouped_decimal("close", 38, 10).isNotNull()),
        ]
    raise ValueError(f"no load rules for {source}")


def reason(source: str) -> Column:
    expr = None
    for col, ok in _rules(source):
        missing = is_blank(col)
        cond_missing, cond_invalid = missing, ~missing & ~F.coalesce(ok, F.lit(False))
        if expr is None:
            expr = F.when(cond_missing, F.lit(f"{col}: missing")).when(cond_invalid, F.lit(f"{col}: invalid"))
        else:
            expr = expr.when(cond_missing, F.lit(f"{col}: missing")).when(cond_invalid, F.lit(f"{col}: invalid"))
    return expr


def row_text(raw: DataFrame) -> Column:
    cols = []
    for name, dtype in raw.dtypes:
        if dtype == "timestamp":
            cols.append(F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss"))
        else:
            cols.append(F.col(name))
    return joined_text(cols)


def load_rejects(raw: DataFrame, source: str) -> DataFrame:
    """Every raw row of one table that fails its parsing rule; repeats kept."""
    return (
        raw.select(F.lit(source).alias("source"), reason(source).alias("reason"), row_text(raw).alias("row_text"))
        .filter(F.col("reason").isNotNull())
    )


REJECT_SOURCES = (
    "price_bars",
    "major_bars",
    "fx_rates",
    "quote_sheets",
    "order_lines",
    "transfers",
    "wallet_legs",
    "typed_trades",
)
