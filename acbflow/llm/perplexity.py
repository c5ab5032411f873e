"""Text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over the n-grams of UTF-8
bytes, so it needs no word list and covers every language. N-grams are counted
within each task first, then summed by key. Lower orders count in how many
contexts an n-gram occurs, and joins of these count tables give every n-gram its
probability and every context its back-off weight.

The finished table is cut into shards by the last two bytes of the context, which
all orders of one position share. One shard of bounded size at a time is sent to
the tasks that read the documents and joined to their n-grams there, so neither
the texts nor their n-grams are shuffled. Each shard adds its part of a document's
log-probability.

A document is rejected when its perplexity lies beyond its language's limit: the
``upper`` quantile over trusted texts held out from training. The mean of few bytes
varies more, so on the log scale the limit of a text of n bytes is wider by
``short / sqrt(n)``, which also lets most trusted texts above the quantile pass.
Languages with few such texts use the limit over all of them. Texts are held out by
their content, so that the model has not seen a copy of them.

Nulls and odd rows: a null or empty text has only its end to predict and is always
kept; a null language is a language of its own; without trusted texts everything
is kept. Repeated rows are scored alike, null ids like others.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import join_on, keys_for_join, materialize, small_batches, text_or_empty

ORDER = 5
EDGE = 0xFF  # never occurs in UTF-8; stands before the first byte and after the last
SHARD_ROWS = 4_000_000
COUNTS_HELD = 1_000_000
HELD_OUT = 5  # one in so many trusted texts sets the limits instead of teaching the model
ENOUGH = 20  # trusted texts that a language needs for a limit of its own
TEXT_BYTES_AT_ONCE = 1 << 18  # a dozen arrays of 8 bytes for each of these are held at a time


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of bounded size, with the number of the first one."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py().encode())
        size += len(held[-1])
        if size >= TEXT_BYTES_AT_ONCE or i + 1 == len(texts):
            yield start, held
            start, held, size = i + 1, [], 0


def positions(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``order`` bytes up to each byte and each end of the texts, packed into one number; and each text's length."""
    edge = bytes([EDGE]) * (order - 1)
    joined = np.frombuffer(edge + edge.join(texts) + edge[:1], np.uint8).astype(np.uint64)
    grams = np.zeros(len(joined) - order + 1, np.uint64)
    for i in range(order):
        grams = grams << np.uint64(8) | joined[i : len(joined) - order + 1 + i]
    lengths = np.array([len(t) + 1 for t in texts])  # with the end
    gaps = np.repeat(np.arange(len(texts)) * (order - 2), lengths)  # edges between texts are predicted once
    return grams[np.arange(lengths.sum()) + gaps], lengths


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def count_ngrams(trusted: DataFrame, order: int = ORDER, text: str = "text") -> DataFrame:
    """gram and count over all trusted texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["gram", "count"])
        for batch in batches:
            for _, texts in _chunks(batch.column(0)):
                new, n = np.unique(positions(texts, order)[0], return_counts=True)
                keys, counts = _merged(np.concatenate((keys, new)), np.concatenate((counts, n)))
            if len(keys) > COUNTS_HELD:
                yield out()
                keys, counts = keys[:0], counts[:0]
        yield out()

    parts = trusted.select(text_or_empty(text)).mapInArrow(counted, "gram long, count long")
    return parts.groupBy("gram").agg(F.sum("count").alias("count"))


def _suffix(gram: str, order: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * order) - 1))


def _discounts(level: DataFrame) -> list[float]:
    """What to take off counts of 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    n = level.agg(*(F.count_if(F.col("count") == i) for i in (1, 2, 3, 4))).first()
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.01), i + 0.99) for i in range(3)]


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """length, gram, log_p of every n-gram, and log_backoff of it as a context."""
    levels = {order: materialize(counts)}
    for n in range(order - 1, 0, -1):
        levels[n] = materialize(levels[n + 1].groupBy(_suffix("gram", n).alias("gram")).agg(F.count("*").alias("count")))
    lower, tables, backoffs = None, [], []
    for n in range(1, order + 1):
        d = _discounts(levels[n])
        less = F.when(F.col("count") == 1, d[0]).when(F.col("count") == 2, d[1]).otherwise(d[2])
        context = F.shiftright("gram", 8).alias("context")
        totals = levels[n].groupBy(context).agg(F.sum("count").alias("total"), F.sum(less).alias("taken"))
        grams = levels[n].select("gram", context, (F.col("count") - less).alias("left_over")).join(totals, "context")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            grams = grams.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), _suffix("gram", n - 1) == F.col("suffix"))
            below = F.col("below")
        lower = materialize(grams.select("gram", ((F.col("left_over") + F.col("taken") * below) / F.col("total")).alias("p")))
        tables.append(lower.select(F.lit(n).alias("length"), "gram", F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_backoff")))
        backoffs.append(totals.select(F.lit(n - 1).alias("length"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("log_p"), F.log(F.col("taken") / F.col("total")).alias("log_backoff")))
    rows = tables[0]
    for t in tables[1:] + backoffs:
        rows = rows.unionByName(t)
    return rows


def shard_of(context_end: np.ndarray, shards: int) -> np.ndarray:
    return context_end * np.uint64(40503) % np.uint64(65536) * np.uint64(shards) >> np.uint64(16)


class Shard:
    """One shard's n-grams and contexts, sorted for lookups, with all of the two shortest orders."""

    def __init__(self, tables: dict, order: int):
        self.tables, self.order = tables, order

    def log_p(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each position's last byte: the longest n-gram known, after the back-off weights of longer contexts."""
        result, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for n in range(self.order, 0, -1):
            own = grams[open_] & np.uint64((1 << 8 * n) - 1)
            value, known = self._find("p", n, own)
            result[open_[known]] += value[known]
            open_, own = open_[~known], own[~known]
            if not len(open_):
                return result
            weight, known = self._find("backoff", n - 1, own >> np.uint64(8))
            result[open_[known]] += weight[known]
        result[open_] -= math.log(256)
        return result

    def _find(self, kind: str, n: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.tables.get((kind, n), (np.zeros(0, np.uint64), np.zeros(0)))
        if not len(known):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return values[at], known[at] == keys


def _load(model: DataFrame, shard: int, shards: int, order: int) -> dict:
    """One shard as sorted arrays: at most about SHARD_ROWS rows, and the at most 65,792 of the two shortest orders."""
    end = F.when(F.col("log_p").isNotNull(), F.shiftright("gram", 8)).otherwise(F.col("gram")).bitwiseAND(F.lit(0xFFFF))
    mine = F.floor(end * 40503 % 65536 * shards / 65536) == shard
    size = F.col("length") + F.when(F.col("log_p").isNull(), 1).otherwise(0)
    rows = model.where((size <= 2) | mine).toArrow()
    length, gram = (rows[c].to_numpy() for c in ("length", "gram"))
    tables = {}
    for kind, column in (("p", "log_p"), ("backoff", "log_backoff")):
        values = rows[column].to_numpy()
        for n in range(order + 1):
            at = np.flatnonzero((length == n) & ~np.isnan(values))
            at = at[np.argsort(gram[at])]
            tables[kind, n] = gram[at].view(np.uint64), values[at].astype(np.float32)
    return tables


def log_probabilities(docs: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """``docs`` (doc_id, lang, held_out, text) with n_bytes and log_p instead of the text; stored."""
    spark, shards = docs.sparkSession, max(1, math.ceil(model.count() / SHARD_ROWS))
    parts = []
    for number in range(shards):
        shared = spark.sparkContext.broadcast(_load(model, number, shards, order))

        def scored(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            shard = Shard(shared.value, order)
            for batch in batches:
                texts, sums, sizes = batch.column(batch.num_columns - 1), [], []
                for _, chunk in _chunks(texts):
                    grams, lengths = positions(chunk, order)
                    mine = slice(None) if shards == 1 else shard_of(grams >> np.uint64(8) & np.uint64(0xFFFF), shards) == number
                    values = np.zeros(len(grams))
                    values[mine] = shard.log_p(grams[mine])
                    sums.append(np.add.reduceat(values, np.cumsum(lengths) - lengths))
                    sizes.append(lengths - 1)
                columns = [*batch.columns[:-1], *(pa.array(np.concatenate(x) if x else np.zeros(0, t), pa.from_numpy_dtype(t)) for x, t in ((sizes, np.int64), (sums, np.float64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "held_out", "n_bytes", "part"])

        parts.append(materialize(docs.select("doc_id", "lang", "held_out", "text").mapInArrow(scored, "doc_id long, lang string, held_out boolean, n_bytes long, part double")))
        shared.destroy()  # one shard at a time is held by the executors
    if shards == 1:
        return parts[0].withColumnRenamed("part", "log_p")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Rows that repeat add up in the same way in numerator and denominator.
    rows = rows.groupBy("doc_id", "lang", "held_out", "n_bytes").agg(F.sum("part").alias("sum"), (F.count("*") / shards).alias("copies"))
    return rows.select("doc_id", "lang", "held_out", "n_bytes", (F.col("sum") / F.col("copies")).alias("log_p"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")


def quality(docs: DataFrame, trusted_ids: DataFrame, upper: float = 0.95, short: float = 3.0, order: int = ORDER, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """doc_id, lang, n_bytes, perplexity (per byte), limit and kept of every document.

    ``trusted_ids`` has the ids of the texts that the model and the limits are learned from.
    """
    known = trusted_ids.select(F.col(doc_id).cast("long").alias("doc_id"), F.lit(True).alias("trusted")).where("doc_id is not null").distinct()
    rows = small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text"))
    known = materialize(known)
    rows = rows.join(keys_for_join(known), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    rows = rows.withColumn("held_out", F.col("trusted") & (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0))
    model = materialize(kneser_ney(count_ngrams(rows.where("trusted and not held_out"), order), order))
    scored = log_probabilities(rows, model, order).withColumn("surprise", -F.col("log_p") / (F.col("n_bytes") + 1))
    limit = F.percentile_approx("surprise", upper, 10000)
    held_out = scored.where("held_out and n_bytes > 0")
    limits = held_out.groupBy("lang").agg(limit.alias("own"), F.count("*").alias("n")).where(F.col("n") >= ENOUGH).drop("n")
    overall = held_out.agg(limit).first()[0]
    judged = join_on(scored, F.broadcast(limits) if limits.count() <= 10_000 else limits, ["lang"], "left")
    border = F.coalesce("own", F.lit(overall).cast("double")) + F.lit(short) / F.sqrt(F.col("n_bytes") + 1)
    return judged.select(
        "doc_id", "lang", "n_bytes", F.exp("surprise").alias("perplexity"), F.exp(border).alias("limit"),
        (border.isNull() | (F.col("n_bytes") == 0) | (F.col("surprise") <= border)).alias("kept"),
    )
