"""From raw documents to encoded training text, in five stages.

Every stage reads what the one before it kept. Between stages the documents are
written to the shared folder, so that a lost executor costs one stage at most.
Ids may be null or shared, so the stages that drop documents first store their rows
with a unique key, and every verdict applies to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acbflow.llm import benchmark_overlap, exact_dedup, perplexity, pieces, simhash
from acbflow.llm.common import documents, keys_for_join, materialize
from acbflow.llm.queries import table, trusted_ids


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with a unique ``row_key``; stored, so that it stays the same each time it is read."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("row_key", "row.doc_id", "row.lang", "row.text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without those whose row key is the ``doc_id`` of ``dropped``."""
    keys = materialize(dropped.select(F.col("doc_id").alias("row_key")))
    return rows.join(keys_for_join(keys), "row_key", "left_anti").select("row.*")


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents whose perplexity is beyond their language's limit."""
    rows = _keyed(docs)
    trusted = _texts(rows).select("row_key", "doc_id").join(trusted_ids(spark, data_dir), "doc_id", "left_semi")
    return _without(rows, perplexity.quality(_texts(rows), trusted, doc_id="row_key").where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near duplicates; the smallest id stays, a null id only without others."""
    rows = _keyed(docs)
    groups = materialize(simhash.near_duplicates(_texts(rows), shingle=3, max_bits=3, doc_id="row_key").select(F.col("doc_id").alias("row_key"), "component_id"))
    ranked = groups.join(_texts(rows).select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    stays = materialize(ranked.groupBy("component_id").agg(first.alias("row_key")).select("row_key"))
    return _without(rows, groups.join(stays, "row_key", "left_anti").select(F.col("row_key").alias("doc_id")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that repeat a passage of a benchmark."""
    rows = _keyed(docs)
    return _without(rows, benchmark_overlap.overlaps(_texts(rows), table(spark, data_dir, "benchmark"), doc_id="row_key").where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Model ids of every document that is left, the source bytes they start at, and the text they decode to."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("quality", drop_poor_text),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
