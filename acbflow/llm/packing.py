"""Deals a corpus into shards of like size in bytes, tokens and rows at once.

Equal texts form a group, and groups are placed whole. Each is a vector of its
shares of all bytes, tokens and rows. From the largest down, a vector goes to the
shard where its dot product with the residual capacity is highest among those it
fits. Only large groups are placed one by one; the many small ones are first
bundled by hash, so the number of vectors depends on the number of shards and
not on the corpus. A group larger than a shard is cut into pieces.

Nulls and odd rows: a null text is an empty one with no bytes; repeated rows are
rows of the same group; null ids are dealt like others. An empty table gives an
empty result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acbflow.llm.common import materialize, text_or_empty

BUNDLES_PER_SHARD = 256
ROWS_PER_BLOCK = 50_000
MEASURES = ("size", "tokens", "rows")


def place(shares: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector; every column of ``shares`` sums to 1."""
    residual, chosen = np.full((shards, shares.shape[1]), 1 / shards), np.zeros(len(shares), int)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        match = residual @ shares[i]
        fits = (residual >= shares[i]).all(axis=1)
        chosen[i] = np.argmax(np.where(fits, match, -np.inf) if fits.any() else match)
        residual[chosen[i]] -= shares[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), tokens, text_crc32, shard and slot (0, 1, ... within the shard)."""
    spark, body = docs.sparkSession, text_or_empty(text)
    rows = materialize(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.unhex(F.md5(body)).alias("group"),
    ))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "tokens", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*(F.col(m) / F.lit(float(total[m] or 1)) for m in MEASURES))
    groups = materialize(rows.groupBy("group").agg(*sums).withColumn("share", share))

    # At most 3 x shards x BUNDLES_PER_SHARD groups have so large a share.
    bundles = shards * BUNDLES_PER_SHARD
    large = [(r["group"], max(1, math.ceil(r["share"] * shards)), *(r[m] for m in MEASURES)) for r in groups.where(F.col("share") > 1 / bundles).collect()]
    small = groups.where(F.col("share") <= 1 / bundles).groupBy(F.pmod(F.xxhash64("group"), F.lit(bundles)).alias("bundle"))
    small = small.agg(*(F.sum(m).alias(m) for m in MEASURES)).collect()
    items = [(g, i, *(x / n for x in sizes)) for g, n, *sizes in large for i in range(n)]
    items += [(None, r["bundle"], *(r[m] for m in MEASURES)) for r in small]
    weights = np.array([i[2:] for i in items], float)
    chosen = place(weights / np.maximum(weights.sum(axis=0), 1), shards)

    placed = [(g, int(i), int(s)) for (g, i, *_), s in zip(items, chosen)]
    pieces = spark.createDataFrame([(g, n) for g, n, *_ in large], "group binary, pieces int")
    target = spark.createDataFrame(placed, "group binary, item long, shard int")
    dealt = rows.join(F.broadcast(pieces), "group", "left")
    item = F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("group"), F.lit(bundles))).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    dealt = dealt.select("doc_id", "size", "tokens", "text_crc32", F.when(F.col("pieces").isNotNull(), F.col("group")).alias("own"), item.alias("at"))
    same = F.col("own").eqNullSafe(F.col("group")) & (F.col("at") == F.col("item"))
    return _numbered(dealt.join(F.broadcast(target), same).drop("own", "at", "group", "item"), total["rows"], shards)


def _numbered(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Slots within shards: a number within a block of bounded size, plus the rows of the blocks before it."""
    blocks = math.ceil(total / shards / ROWS_PER_BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("within", within).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")
    )
