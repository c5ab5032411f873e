"""Jobs over the text tables of a folder; each takes the session and the folder's path."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acbflow.llm import benchmark_overlap, exact_dedup, packing, perplexity, phrases, pieces, repeated_bytes, secret_scan, simhash, toxicity, vector_codes, vector_links, warc
from acbflow.llm.common import documents


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def archive_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of every fetched page."""
    return warc.derivatives(warc.responses(table(spark, data_dir, "pages")))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that reviewers labelled as good."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, its language's limit, and whether it is kept."""
    return perplexity.quality(documents(spark, data_dir), trusted_ids(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of like bytes, tokens and rows, with a gapless number in each."""
    dealt = packing.shard_documents(documents(spark, data_dir), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "tokens")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as model pieces and back, as counts and digests."""
    encoded = pieces.encode_documents(documents(spark, data_dir), pieces.read_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic; a fifth of the ids is held out of the training."""
    docs = documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of repeated 200-byte strings."""
    left = repeated_bytes.remove_repeated(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a window of a benchmark item, and the items."""
    found = benchmark_overlap.overlaps(documents(spark, data_dir), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials or strings that pass for random."""
    found = secret_scan.secrets(documents(spark, data_dir))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    found = exact_dedup.exact_duplicates(documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to five words that occur together most above chance."""
    return phrases.collocations(documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, how many others are nearly the same and the group they form; the smallest id of a group is kept."""
    found = vector_links.near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_part_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, and how far the codebooks are off it and off its label's vectors."""
    coded, books = vector_codes.encode_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    code = F.array_join(F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    return vector_codes.with_label_error(coded).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
