"""Price points from bar files, saved API downloads and the FX file, and the price table.

A price point is ``(asset, quote, ts, price)``: ``price`` units of ``quote`` per
unit of ``asset`` at instant ``ts``. A bar's price is the mean of its open,
high, low and close, dated at the bar's own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from acbflow.functions.numbers import parse_decimal, parse_grouped_decimal
from acbflow.functions.text import lower_clean, upper_clean
from acbflow.functions.times import (
    FX_DATE,
    ISO_BAR_TIME,
    SHEET_DATE,
    hours_between,
    parse_epoch_seconds,
    parse_time,
)
from acbflow.schemas import QUOTE_PRICE

# Width used to parse bar values: up to 12 integer and 20 fraction digits.
_BAR_VALUE = DecimalType(32, 20)
OHLC = ("open", "high", "low", "close")
RESOLUTION_SECONDS = {"hour": 3600, "day": 86400}


def mean_price(o, h, lo, c, scale: int) -> F.Column:
    """Mean of four decimals, exact, rounded half away from zero to ``scale`` places."""
    total = o + h + lo + c
    return F.round(total * F.lit(0.25).cast(DecimalType(2, 2)), scale)


def bar_time(layout, time) -> F.Column:
    """Epoch seconds, or ISO text when the layout says so; trailing white space ignored."""
    return F.when(lower_clean(layout) == "iso", parse_time(time, ISO_BAR_TIME)).otherwise(
        parse_epoch_seconds(time)
    )


def parse_bars(bars: DataFrame) -> DataFrame:
    """Raw bar rows with parsed ``open..close`` decimals and ``ts``; unparsable rows kept with NULLs."""
    return bars.select(
        "asset",
        "quote",
        "resolution",
        "layout",
        *[parse_decimal(c, 32, 20).alias(f"{c}_d") for c in OHLC],
        bar_time("layout", "time").alias("ts"),
    )


def _parsed(df: DataFrame) -> F.Column:
    cond = F.col("ts").isNotNull()
    for c in OHLC:
        cond = cond & F.col(f"{c}_d").isNotNull()
    return cond


def bar_prices(bars: DataFrame) -> DataFrame:
    """One price point per parsable bar row; repeats stay, volume is ignored."""
    parsed = parse_bars(bars)
    return parsed.filter(_parsed(parsed)).select(
        "asset",
        "quote",
        "resolution",
        "ts",
        mean_price(*[F.col(f"{c}_d") for c in OHLC], scale=8).cast(QUOTE_PRICE).alias("price"),
    )


def iso_bar_prices(bars: DataFrame) -> DataFrame:
    """Price points of the bars whose time is written as ISO text."""
    return bar_prices(bars.filter(lower_clean("layout") == "iso"))


def bar_sanity_violations(bars: DataFrame) -> DataFrame:
    """Parsable bars whose values contradict each other, with the first rule broken."""
    parsed = parse_bars(bars)
    o, h, lo, c = (F.col(f"{x}_d") for x in OHLC)
    rule = (
        F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("nonpositive"))
        .when(h < lo, F.lit("high_below_low"))
        .when((o < lo) | (o > h), F.lit("open_outside"))
        .when((c < lo) | (c > h), F.lit("close_outside"))
    )
    return (
        parsed.filter(_parsed(parsed))
        .select("asset", "quote", "resolution", "ts", rule.alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def fx_prices(fx: DataFrame) -> DataFrame:
    """USD priced in CAD at each listed date's midnight; rates are never inverted."""
    return (
        fx.select(
            F.lit("USD").alias("asset"),
            F.lit("CAD").alias("quote"),
            parse_time("date", FX_DATE).alias("ts"),
            parse_decimal("rate", 30, 20).alias("price"),
        )
        .filter(F.col("ts").isNotNull() & F.col("price").isNotNull())
    )


def download_bars(downloads: DataFrame) -> DataFrame:
    """One bar per element returned by a successful price-API request.

    Error responses and empty lists give nothing; all-zero bars (hours without
    trading) are dropped.
    """
    ok = downloads.filter((F.col("response") == "Success") & (F.size("data") > 0))
    flat = ok.select(
        "download_id",
        upper_clean("fsym").alias("asset"),
        upper_clean("tsym").alias("quote"),
        F.when(lower_clean("endpoint") == "histohour", F.col("aggregate") * 3600)
        .when(lower_clean("endpoint") == "histoday", F.lit(86400))
        .cast(IntegerType())
        .alias("resolution_s"),
        F.inline("data"),
    )
    return flat.filter(~((F.col("open") == 0) & (F.col("high") == 0) & (F.col("low") == 0) & (F.col("close") == 0))).select(
        "download_id",
        "asset",
        "quote",
        F.timestamp_seconds("time").alias("ts"),
        "resolution_s",
        "open",
        "high",
        "low",
        "close",
        F.col("volumefrom").alias("volume"),
    )


def _double_to_decimal(c: str) -> F.Column:
    # Through the double's shortest text form, so 0.1 stays 0.1.
    return F.col(c).cast("string").try_cast(_BAR_VALUE)


def bar_candidates(bars: DataFrame) -> DataFrame:
    """Price-table candidates from bar rows; assets and quotes trimmed and upper-cased."""
    parsed = parse_bars(bars)
    return parsed.filter(_parsed(parsed)).select(
        upper_clean("asset").alias("asset"),
        upper_clean("quote").alias("quote"),
        "ts",
        mean_price(*[F.col(f"{c}_d") for c in OHLC], scale=8).cast(QUOTE_PRICE).alias("price"),
        F.when(lower_clean("resolution") == "hour", F.lit(3600))
        .when(lower_clean("resolution") == "day", F.lit(86400))
        .cast(IntegerType())
        .alias("resolution_s"),
    ).filter(F.col("resolution_s").isNotNull())


def download_candidates(downloads: DataFrame) -> DataFrame:
    """Price-table candidates from the bars of successful API downloads."""
    return download_bars(downloads).select(
        "asset",
        "quote",
        "ts",
        mean_price(*[_double_to_decimal(c) for c in OHLC], scale=8).cast(QUOTE_PRICE).alias("price"),
        "resolution_s",
    ).filter(F.col("price").isNotNull() & F.col("resolution_s").isNotNull())


def fx_candidates(fx: DataFrame) -> DataFrame:
    """Price-table candidates from the FX file: daily resolution."""
    return fx_prices(fx).select(
        "asset", "quote", "ts", F.col("price").cast(QUOTE_PRICE), F.lit(86400).cast(IntegerType()).alias("resolution_s")
    )


def price_candidates(bars: DataFrame, downloads: DataFrame, fx: DataFrame) -> DataFrame:
    """Every candidate price point with its resolution in seconds, before deduplication.

    ``bars`` is the union of the bar tables.
    """
    return bar_candidates(bars).unionByName(download_candidates(downloads)).unionByName(fx_candidates(fx))


def price_table(candidates: DataFrame) -> DataFrame:
    """One price per pair and instant: the finest resolution wins, then the lowest price.

    A plain aggregation, so each task combines its own candidates before the shuffle.
    """
    best = F.min(F.struct("resolution_s", "price")).alias("best")
    return candidates.groupBy("asset", "quote", "ts").agg(best).select(
        "asset", "quote", "ts", F.col("best.price").alias("price"), F.col("best.resolution_s").alias("resolution_s")
    )


def price_point_conflicts(candidates: DataFrame) -> DataFrame:
    """Pair-instants with two or more distinct candidates, and the one the price table keeps."""
    distinct = candidates.select("asset", "quote", "ts", "resolution_s", "price").distinct()
    return (
        distinct.groupBy("asset", "quote", "ts")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.min(F.struct("resolution_s", "price")).alias("kept"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("candidates") >= 2)
        .select(
            "asset",
            "quote",
            "ts",
            "candidates",
            F.col("kept.price").alias("kept_price"),
            F.col("kept.resolution_s").alias("kept_resolution_s"),
            "min_price",
            "max_price",
        )
    )


def price_series_gaps(prices: DataFrame, factor: float = 2.0) -> DataFrame:
    """Consecutive points of a pair further apart than ``factor`` times the finer resolution.

    The window is per pair, which holds one row per instant of that pair's history.
    """
    w = Window.partitionBy("asset", "quote").orderBy("ts")
    nxt = prices.select(
        "asset",
        "quote",
        F.col("ts").alias("gap_start"),
        F.lead("ts").over(w).alias("gap_end"),
        F.least(F.col("resolution_s"), F.lead("resolution_s").over(w)).alias("_res"),
    )
    return (
        nxt.filter(F.col("gap_end").isNotNull())
        .filter(
            (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) > F.lit(factor) * F.col("_res")
        )
        .select("asset", "quote", "gap_start", "gap_end", hours_between(F.col("gap_end"), F.col("gap_start")).alias("gap_hours"))
    )


def quote_sheet_prices(sheets: DataFrame) -> DataFrame:
    """Daily USD points from market-cap sheets: full month names, thousands separators."""
    o, h, lo, c = (parse_grouped_decimal(x, 30, 10) for x in OHLC)
    parsed = sheets.select(
        "asset",
        "quote",
        parse_time("date", SHEET_DATE).alias("ts"),
        o.alias("o"),
        h.alias("h"),
        lo.alias("l"),
        c.alias("c"),
        parse_grouped_decimal("market_cap", 38, 2).alias("market_cap"),
    )
    return parsed.filter(
        F.col("ts").isNotNull() & F.col("o").isNotNull() & F.col("h").isNotNull() & F.col("l").isNotNull() & F.col("c").isNotNull()
    ).select(
        "asset",
        "quote",
        "ts",
        mean_price(F.col("o"), F.col("h"), F.col("l"), F.col("c"), scale=2).cast(DecimalType(30, 2)).alias("price"),
        "market_cap",
    )


def union_bars(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


__all__ = [
    "bar_prices",
    "bar_sanity_violations",
    "download_bars",
    "fx_prices",
    "iso_bar_prices",
    "price_candidates",
    "price_point_conflicts",
    "price_series_gaps",
    "price_table",
    "quote_sheet_prices",
    "union_bars",
]
