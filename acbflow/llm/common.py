"""Helpers shared by the text operators: null-safe keys, size-checked joins and stored intermediate tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.session import materialize, scratch_dir

#: The most rows of a narrow key table (numbers and digests only) that is sent to every executor: about 64 MB.
BROADCAST_ROWS = 1_000_000

#: The most text that Spark hands to a Python worker at once. A batch is held several times over on both sides.
BATCH_BYTES = 4 << 20

WHITESPACE = r"[\x20\x09-\x0D]"

__all__ = ["BROADCAST_ROWS", "WHITESPACE", "documents", "exists", "join_on", "keys_for_join", "materialize", "scratch_dir", "small_batches", "text_or_empty", "words_lower"]


def documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; from now on the session sends texts to Python in batches of BATCH_BYTES, however long they are."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def exists(spark, path: str) -> bool:
    context = spark.sparkContext
    at = context._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(context._jsc.hadoopConfiguration()).exists(at)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def keys_for_join(keys: DataFrame) -> DataFrame:
    """Mark a stored key table for broadcasting if its counted rows stay below the bound; else leave it to a shuffle."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null keys match each other; the right side's key columns are left out."""
    renamed = reduce(lambda d, k: d.withColumnRenamed(k, f"__{k}"), keys, right)
    same = reduce(lambda a, b: a & b, (left[k].eqNullSafe(renamed[f"__{k}"]) for k in keys))
    return left.join(renamed, same, how).drop(*(f"__{k}" for k in keys))
