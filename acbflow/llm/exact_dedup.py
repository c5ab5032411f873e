"""Exact deduplication of documents as a stream over keyed state on disk.

Every distinct normalised text is one key of a streaming aggregation. Its state
lives in RocksDB, never expires, and holds the digest, the copy that stays (its
stable id and length, which locate the content in the corpus) and the number of
copies seen. Later arrivals continue from that state. Equal digests are only a
hit: the full texts are compared before a row counts as a copy.

Nulls and odd rows: a null text counts as empty; empty texts are copies of each
other; rows with a null id can be dropped but stay only if their group has no
other id; repeated rows count as copies and share one verdict.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import WHITESPACE, exists, join_on, keys_for_join, materialize, scratch_dir, text_or_empty

STORE = "spark.sql.streaming.stateStore"
#: State on disk for many small partitions: no space set aside ahead of use, only changes
#: written after each batch, and one bound on the memory of all partitions of an executor.
STATE_SETTINGS = {
    f"{STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STORE}.rocksdb.allowFAllocate": "false",
    f"{STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STORE}.rocksdb.maxMemoryUsageMB": "128",
}


def normalised(text: Column | str) -> Column:
    """The text without white space, which decides whether two texts are equal."""
    return F.regexp_replace(text_or_empty(text), f"{WHITESPACE}+", "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ExactDedup:
    """Groups of equal texts over all batches of documents added so far.

    ``folder`` is on storage that all executors share; a new object on the same
    folder goes on with the state found there.
    """

    def __init__(self, spark, folder: str | None = None, digest: Callable[[Column], Column] = sha256):
        self.spark, self.digest = spark, digest
        self.folder = folder or scratch_dir(spark, "exact-dedup")

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batch: str | None = None) -> None:
        """Take in one batch of documents. One that is added again under the same name counts once."""
        body = normalised(text)
        arrivals = docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            self.digest(body).alias("digest"),
            F.length(text_or_empty(text)).alias("n_chars"),
        )
        path = f"{self.folder}/arrivals/{batch or uuid.uuid4().hex}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            arrivals.write.mode("append").parquet(path)
        self._advance(arrivals.schema)

    def _advance(self, schema) -> None:
        # ~id reverses the order of ids, so that the greatest pair is the longest text with the smallest id.
        grouped = (
            self.spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.folder}/arrivals")
            .groupBy("digest")
            .agg(F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("rank"))).alias("best"), F.count("*").alias("group_size"))
        )
        groups = f"{self.folder}/groups"

        def store(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{groups}/batch={number}")  # a repeated batch replaces itself

        before = {key: self.spark.conf.get(key, None) for key in STATE_SETTINGS}
        for key, value in STATE_SETTINGS.items():
            self.spark.conf.set(key, value)
        try:
            run = (
                grouped.writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
                .option("checkpointLocation", f"{self.folder}/state").start()
            )
            run.awaitTermination()
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value) if value else self.spark.conf.unset(key)

    def arrivals(self) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.folder}/arrivals")

    def groups(self) -> DataFrame:
        """digest, keep_id and group_size of every distinct text."""
        latest = self.spark.read.parquet(f"{self.folder}/groups").groupBy("digest").agg(F.max(F.struct("batch", "best", "group_size")).alias("s"))
        return latest.select("digest", F.bitwise_not("s.best.rank").alias("keep_id"), F.col("s.group_size").alias("group_size"))

    def verdicts(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document added: doc_id, keep_id, group_size, kept, digest.

        ``docs`` are all documents added so far; their texts are read again only
        to compare those with equal digests.
        """
        groups = materialize(self.groups())
        by_digest = join_on(self.arrivals().select("doc_id", "digest"), groups, ["digest"])
        hits = materialize(by_digest.where("group_size > 1").select("doc_id", "digest", "keep_id").distinct())
        bodies = docs.select(F.col(doc_id).cast("long").alias("doc_id"), normalised(text).alias("body"))
        found = join_on(bodies, keys_for_join(hits), ["doc_id"])
        found = found.where(self.digest(F.col("body")) == F.col("digest"))  # an id may name several texts
        keepers = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("body").alias("kept_body"))
        mixed = materialize(found.join(keepers, "digest").where("body != kept_body").select("digest").distinct())
        if not mixed.isEmpty():
            by_digest = by_digest.join(mixed, "digest", "left_anti").unionByName(self._by_body(docs, mixed, doc_id, text))
        return by_digest.select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )

    def _by_body(self, docs: DataFrame, mixed: DataFrame, doc_id: str, text: str) -> DataFrame:
        """Group the texts of digests that stand for several texts by their full bytes."""
        rows = docs.select(
            F.col(doc_id).cast("long").alias("doc_id"), normalised(text).alias("body"), F.length(text_or_empty(text)).alias("n_chars")
        ).withColumn("digest", self.digest(F.col("body")))
        rows = rows.join(mixed, "digest", "left_semi")
        best = rows.groupBy("digest", "body").agg(
            F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("rank"))).alias("best"), F.count("*").alias("group_size")
        )
        return rows.join(best, ["digest", "body"]).select("doc_id", "digest", F.bitwise_not("best.rank").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Verdicts of one corpus, from an empty state."""
    job = ExactDedup(docs.sparkSession)
    job.add(docs, doc_id, text)
    return job.verdicts(docs, doc_id, text)


def keep_one_copy(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each group of equal texts, with their columns."""
    rows = docs.select(
        F.col(doc_id).cast("long").alias("id"), sha256(normalised(text)).alias("digest"), F.length(text_or_empty(text)).alias("n_chars"), F.struct("*").alias("row")
    )
    stays = materialize(exact_duplicates(docs, doc_id, text).where("kept").groupBy(F.col("doc_id").alias("id"), "digest").count())
    kept = join_on(rows, keys_for_join(stays.drop("count")), ["id", "digest"], "left_semi")
    repeated = materialize(stays.where("count > 1").drop("count"))
    if not repeated.isEmpty():  # rows that share their id too: the longest stays
        again = join_on(kept, keys_for_join(repeated), ["id", "digest"], "left_semi").groupBy("id", "digest").agg(F.max_by("row", "n_chars").alias("row"))
        kept = join_on(kept, keys_for_join(repeated), ["id", "digest"], "left_anti").select("row").unionByName(again.select("row"))
    return kept.select("row.*")
