"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model learns online by FTRL-proximal: each coordinate has its own learning
rate, and an L1 penalty keeps all but the telling features at zero. What is left
is a short list of weights, which goes to every task that scores documents.

It is fitted on a bounded sample of the labelled rows, ``sample_rows`` on average,
chosen by a hash of the id. Scoring reads every whole text.

Nulls and odd rows: a null or empty text has no features, so its score is that of
the intercept; null labels are not learned from; without any labelled rows every
score is 0.5. Null ids and repeated rows are scored like others.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import text_or_empty
from acbflow.llm.rolling import MIX, Rolling, mixed

BITS = 20
SAMPLE_ROWS = 20_000
STEM_BYTES = 5
TEXT_BYTES_AT_ONCE = 1 << 20
#: Lower-case form of each byte; 0 ends a word. Digits, letters and all bytes above 127 belong to words.
FOLDED = np.array([c if c > 127 or chr(c).isalnum() and not chr(c).isupper() else ord(chr(c).lower()) if chr(c).isupper() else 0 for c in range(256)], np.uint64)


class Weights(NamedTuple):
    """The features with a weight other than zero, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float


def hashed_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, their stems, word pairs, and pairs that skip one word; and the text of each."""
    joined = b"\n".join(texts)
    folded = FOLDED[np.frombuffer(joined, np.uint8)]
    inside = np.concatenate(([False], folded > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    rolling = Rolling(folded)
    words = mixed(rolling.spans(starts, ends))
    stems = mixed(rolling.spans(starts, np.minimum(ends, starts + STEM_BYTES)) + MIX)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(text_starts, starts, side="right") - 1
    found, owners = [words, stems], [owner, owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(mixed(words[:-gap][same] * np.uint64(2 * gap + 1) + words[gap:][same]))
        owners.append(owner[gap:][same])
    return np.concatenate(found) >> np.uint64(64 - BITS), np.concatenate(owners)


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], alpha=0.1, beta=1.0, l1=8.0, l2=0.1, passes=4) -> Weights:
    """One pass after another over (features, counts, label), each weight with its own rate."""
    size = (1 << BITS) + 1  # the last one is the intercept, which has no penalty
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[-1] = 0

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0, (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for features, counts, label in examples:
            at, x = np.append(features, size - 1).astype(np.int64), np.append(counts, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(np.arange(size))
    kept = np.flatnonzero(w[:-1])
    return Weights(kept, w[kept], float(w[-1]))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    examples = []
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            features, _ = hashed_features([text.encode()])
            examples.append((*(a.astype(np.uint32) for a in np.unique(features, return_counts=True)), label))
    order = np.random.default_rng(7).permutation(len(examples))
    model = fit_ftrl([examples[i] for i in order])
    yield pd.DataFrame({"feature": np.append(model.features, -1), "weight": np.append(model.values, model.intercept)})


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "label") -> Weights:
    """Fit on about ``sample_rows`` of the labelled documents; ``labels`` has the id and a label 0 or 1."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    rate = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < rate * 1_000_000)
    texts = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label").mapInPandas(_fit, "feature long, weight double").toPandas()
    return Weights(rows["feature"].to_numpy()[:-1], rows["weight"].to_numpy()[:-1], float(rows["weight"].iloc[-1])) if len(rows) else Weights(np.zeros(0, int), np.zeros(0), 0.0)


def score(docs: DataFrame, model: Weights, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the probability of a toxic text, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # at most 2^BITS weights

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << BITS)
        places, values, intercept = shared.value
        weight[places] = values
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            sums, start, size = np.zeros(len(texts)), 0, 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= TEXT_BYTES_AT_ONCE or i + 1 == len(texts):
                    features, owner = hashed_features(texts[start : i + 1])
                    sums[start : i + 1] = np.bincount(owner, weight[features], i + 1 - start)
                    start, size = i + 1, 0
            scores = 1 / (1 + np.exp(-np.clip(sums + intercept, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")
