"""Operators on whole ledgers: deduplication, union, sequence numbers, keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.functions.text import joined_text
from acbflow.schemas import LEDGER_SCHEMA


def dedupe_lines(raw: DataFrame, pulled_at: str = "exported_at", together: list[str] | None = None) -> DataFrame:
    """Rows equal in every column but the pull time count once; the first pull time is kept.

    Lines alike in the ``together`` columns come to lie in one partition, so that later
    groupings and joins by these columns don't shuffle the lines again.
    """
    keys = [c for c in raw.columns if c != pulled_at]
    if together:
        raw = raw.repartition(*together)
    return raw.groupBy(*keys).agg(F.min(pulled_at).alias(pulled_at)).select(*raw.columns)


def export_line_copies(raw: DataFrame, source: str, pulled_at: str = "exported_at") -> DataFrame:
    """Per distinct line of one export table: copies and first and last pull time."""
    keys = [c for c in raw.columns if c != pulled_at]
    text = joined_text(
        [
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss") if dict(raw.dtypes)[c] == "timestamp" else F.col(c)
            for c in keys
        ]
    )
    return (
        raw.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(pulled_at).alias("first_exported"),
            F.max(pulled_at).alias("last_exported"),
        )
        .select(F.lit(source).alias("source"), text.alias("line_text"), "copies", "first_exported", "last_exported")
    )


def conform(df: DataFrame) -> DataFrame:
    """Select the common ledger columns in order and types; absent ones become NULL."""
    cols = []
    for f in LEDGER_SCHEMA.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def combine_ledgers(*frames: DataFrame) -> DataFrame:
    """Bag union of venue ledgers in the common shape; no row is added, removed or changed."""
    out = conform(frames[0])
    for f in frames[1:]:
        out = out.unionByName(conform(f))
    return out


def acquisitions_first(kind: str = "kind") -> F.Column:
    """0 for rows that add to a pool, 1 for sells; sorts acquisitions first at equal times."""
    return F.when(F.col(kind) == "sell", F.lit(1)).otherwise(F.lit(0))


def sequence_order(extra: list[str] | None = None) -> list[F.Column]:
    """Stable order of ledger rows: time, acquisitions before sells, ref, asset, qty, settle.

    Later columns only separate rows that are equal in all of these.
    """
    cols = [
        F.col("ts").asc_nulls_first(),
        acquisitions_first(),
        F.col("ref").asc_nulls_first(),
        F.col("asset").asc_nulls_first(),
        F.col("qty").asc_nulls_first(),
        F.col("settle").asc_nulls_first(),
    ]
    for c in extra or []:
        cols.append(F.col(c).asc_nulls_first())
    return cols


def assign_sequence(ledger: DataFrame) -> DataFrame:
    """Number rows 1, 2, ... per account and venue in the stable ledger order.

    Computed blockwise by day (``windows.sequence_numbers``), so even an account
    holding a large share of all rows is numbered by many tasks.
    """
    from acbflow.operators.windows import sequence_numbers

    return sequence_numbers(ledger, ["account", "venue"], sequence_order(["quote", "kind", "price", "fee"]), "seq")


def merge_columns(target: DataFrame, updates: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows whose key has an update, NULLs included.

    Updates with keys absent from the target are not inserted. Applying the same
    updates twice gives the same result.
    """
    upd = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = target.join(upd, on=key, how="left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
