"""Strict as-of join: attach the latest quote strictly before each row, with no age limit.

Spark's DataFrame API has no public as-of join, and a correlated "max time
before" subquery plans as a nested-loop join. This operator is instead one sort:

1. Left rows and quotes are tagged and unioned, and partitioned by the lookup
   key and a time bucket, so a single hot pair (every row looks up BTC/USD)
   still spreads over many tasks.
2. Within a partition, rows are ordered by time with left rows *before* quotes
   at the same instant, which makes the match strict. ``last(..., ignorenulls)``
   carries the latest quote forward.
3. A bucket whose own quotes start after some of its rows needs the last quote
   of an earlier bucket. These "seed" quotes are found on a small table with one
   row per key and bucket (bucketing both sides, so empty buckets are bridged)
   and added to the union as extra quote rows.

A lookup without keys reads the same few series for every row. Their quotes are put
together per bucket, with the seed, and that small table is sent to all tasks: it grows
with the price history of the series only, and the left rows are neither shuffled nor
sorted.

No ledger row is ever compared with more than the quotes of its own bucket plus
one seed, and the result does not depend on the bucket width or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TAG = "_asof_tag"  # 0: left row, 1: quote
_BUCKET = "_asof_bucket"
_SLOT = "_asof_slot"
_SORT_TS = "_asof_ts"
_VAL = "_asof_val"

DEFAULT_BUCKET_SECONDS = 3_600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def asof_join(
    left: DataFrame,
    slots: dict[str, DataFrame],
    *,
    by: list[str] | None = None,
    ts: str = "ts",
    value: str = "price",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    times: DataFrame | None = None,
) -> DataFrame:
    """Add ``<slot>_ts`` and ``<slot>_<value>`` for every quote series in ``slots``.

    Each slot frame holds ``by + ['ts', value]`` with one row per key and instant
    (the price table guarantees it). For every left row, the slot columns come from
    the quote with the same ``by`` values and the greatest ``ts`` strictly below the
    row's ``ts``; they are NULL when there is none. Left rows are kept one for one,
    including rows with NULL ``ts`` (which never match).

    Several slots keyed alike are resolved in the same pass.

    The left rows are read once more for their times. Where they are costly to compute,
    ``times`` can be a cheaper frame that holds all of their keys and times, and maybe others.
    """
    by = list(by or [])
    names = list(slots)
    lcols = left.columns

    lt = left.withColumn(_BUCKET, _bucket(F.col(ts), bucket_seconds))
    quotes = None
    for name, q in slots.items():
        part = q.select(
            *by,
            F.col("ts").alias(_SORT_TS),
            F.struct(F.col("ts").alias("ts"), F.col(value).alias("v")).alias(_VAL),
            F.lit(name).alias(_SLOT),
        ).withColumn(_BUCKET, _bucket(F.col(_SORT_TS), bucket_seconds))
        quotes = part if quotes is None else quotes.unionByName(part)

    # Seeds: for each (key, slot, bucket holding left rows), the latest quote of an
    # earlier bucket. One aggregation gives each bucket's last quote and whether
    # left rows fall in it; the window then runs over one row per key and bucket, so
    # it stays small. The left rows are first reduced to their keys and buckets.
    marks = (left if times is None else times).filter(F.col(ts).isNotNull()).select(*by, _bucket(F.col(ts), bucket_seconds).alias(_BUCKET)).distinct().select(
        *by, _BUCKET, F.explode(F.array(*[F.lit(n) for n in names])).alias(_SLOT),
        F.lit(None).cast(quotes.schema[_VAL].dataType).alias(_VAL), F.lit(True).alias("_has_left"),
    )
    if not by:
        return _look_up_series(lt, lcols, marks, quotes, names, ts, value)
    per_bucket = (
        marks.unionByName(quotes.select(*by, _BUCKET, _SLOT, _VAL, F.lit(False).alias("_has_left")))
        .groupBy(*by, _SLOT, _BUCKET)
        .agg(F.max(_VAL).alias(_VAL), F.max("_has_left").alias("_has_left"))
    )
    seed_w = Window.partitionBy(*by, _SLOT).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        per_bucket.withColumn("_seed", F.last(_VAL, ignorenulls=True).over(seed_w))
        .filter(F.col("_has_left") & F.col("_seed").isNotNull())
        .select(*by, _SLOT, _BUCKET, F.col("_seed").alias(_VAL), F.col("_seed.ts").alias(_SORT_TS))
    )

    left_rows = lt.withColumn(_SORT_TS, F.col(ts)).withColumn(_TAG, F.lit(0))
    quote_rows = quotes.unionByName(seeds).withColumn(_TAG, F.lit(1))
    unioned = left_rows.unionByName(quote_rows, allowMissingColumns=True)

    w = (
        Window.partitionBy(*by, _BUCKET)
        .orderBy(F.col(_SORT_TS).asc_nulls_first(), _TAG)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = [F.last(F.when(F.col(_SLOT) == n, F.col(_VAL)), ignorenulls=True).over(w).alias(f"_m_{n}") for n in names]
    matched = unioned.select(*lcols, _TAG, *found).filter(F.col(_TAG) == 0)
    out_cols = [F.col(c) for c in lcols]
    for n in names:
        # A row with NULL time never matches.
        hit = F.col(ts).isNotNull()
        out_cols.append(F.when(hit, F.col(f"_m_{n}.ts")).alias(f"{n}_ts"))
        out_cols.append(F.when(hit, F.col(f"_m_{n}.v")).alias(f"{n}_{value}"))
    return matched.select(*out_cols)


def _look_up_series(
    left: DataFrame, columns: list[str], marks: DataFrame, quotes: DataFrame, names: list[str], ts: str, value: str
) -> DataFrame:
    """The as-of join without keys: each row picks from its bucket's quotes and the latest earlier one."""
    per_bucket = (
        marks.unionByName(quotes.select(_BUCKET, _SLOT, _VAL, F.lit(False).alias("_has_left")))
        .groupBy(_SLOT, _BUCKET)
        .agg(F.collect_list(_VAL).alias("_own"), F.max("_has_left").alias("_has_left"))
    )
    earlier = Window.partitionBy(_SLOT).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    seed = F.last(F.array_max("_own"), ignorenulls=True).over(earlier)
    known = per_bucket.withColumn("_known", F.array_compact(F.concat("_own", F.array(seed)))).filter("_has_left")
    known = known.groupBy(_BUCKET).agg(
        *[F.first(F.when(F.col(_SLOT) == n, F.col("_known")), ignorenulls=True).alias(f"_m_{n}") for n in names]
    )
    latest = [F.array_max(F.filter(f"_m_{n}", lambda q: q["ts"] < F.col(ts))).alias(f"_m_{n}") for n in names]
    found = left.join(F.broadcast(known), _BUCKET, "left").select(*columns, *latest)
    return found.select(
        *columns, *[c for n in names for c in (F.col(f"_m_{n}.ts").alias(f"{n}_ts"), F.col(f"_m_{n}.v").alias(f"{n}_{value}"))]
    )


def pair_series(prices: DataFrame, asset: str, quote: str) -> DataFrame:
    """The ``(ts, price)`` series of one pair from the price table."""
    return prices.filter((F.col("asset") == asset) & (F.col("quote") == quote)).select("ts", "price")


def quoted_in(prices: DataFrame, quote: str, key: str = "asset") -> DataFrame:
    """Every ``asset/quote`` series, keyed by asset under the column name ``key``."""
    return prices.filter(F.col("quote") == quote).select(F.col("asset").alias(key), "ts", "price")
