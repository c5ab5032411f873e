"""Near-duplicate groups by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` of each other share a variant that lies
within half that distance of both. So each fingerprint emits all its variants
within half the radius, and only fingerprints that meet on a variant are
compared. An odd radius leaves one bit over: the bits are then cut into blocks,
and each block in turn is left out of the variants; a pair that differs has a
differing bit in one of the blocks, and without it the rest is even.

Inside a variant's bucket the fingerprints are linked by a spanning forest, not
pair by pair, and every link is checked against the whole fingerprints. A bucket
holds distinct fingerprints only, and at most 2^16 times the number of variants.

Nulls and odd rows: a null or empty text has fingerprint zero and is linked like
any other; a text of fewer words than a shingle is one shingle; equal texts share
a fingerprint, however many there are; null ids belong to their component but
never name it.
"""

from __future__ import annotations

from itertools import combinations, repeat
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import join_on, materialize, text_or_empty
from acbflow.llm.components import connected

SEED = 42
BLOCKS = 4
WORDS_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the hashes of all word shingles, as a signed 64-bit number."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, WORDS_AT_ONCE):
        end = min(start + WORDS_AT_ONCE, total)
        texts = map(b" ".join, zip(*(words[start + i : end + i] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, texts, repeat(SEED)), np.uint64, end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), of(text_or_empty(text)).alias("fingerprint"))


def variant_masks(max_bits: int) -> list[tuple[int, list[int]]]:
    """Bits kept, and the flips within half the radius, for each way to leave out a block."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    width = 64 // BLOCKS
    dropped = [((1 << width) - 1) << (i * width) for i in range(BLOCKS)] if max_bits % 2 else [0]
    masks = []
    for gone in dropped:
        bits = [i for i in range(64) if not gone >> i & 1]
        flips = [sum(1 << i for i in c) for n in range(max_bits // 2 + 1) for c in combinations(bits, n)]
        masks.append((signed(~gone & (1 << 64) - 1), [signed(x) for x in flips]))
    return masks


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect whatever the pairs within ``max_bits`` connect; fewer than there are members."""
    links, rest = [], members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                links.append((at, rest[near]))
                frontier.extend(rest[near])
                rest = rest[~near]
    return links


def _links_of_buckets(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def closed(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            two = starts[sizes == 2]
            near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits
            us, vs = [prints[two][near]], [prints[two + 1][near]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                for u, found in spanning_links(prints[start : start + size], max_bits):
                    us.append(np.full(len(found), u, np.uint64))
                    vs.append(found)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (us, vs)], ["u", "v"])

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            prints = np.r_[prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            if len(keys):
                done = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
                if done:
                    yield closed(keys[:done], prints[:done])
                    keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield closed(keys, prints)

    return links


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(u, v)`` between distinct fingerprints; their components are those of all pairs within ``max_bits``."""
    def variants_of(kept: int, flips: list[int]) -> Column:
        rest = F.col("fingerprint").bitwiseAND(F.lit(kept))
        return F.transform(F.lit(flips), lambda flip: rest.bitwiseXOR(flip))

    variants = [variants_of(*mask) for mask in variant_masks(max_bits)]
    buckets = prints.select("fingerprint").distinct().select(F.explode(F.concat(*variants)).alias("variant"), "fingerprint")
    return buckets.repartition("variant").sortWithinPartitions("variant").mapInArrow(_links_of_buckets(max_bits), "u long, v long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest id in the component) of every document."""
    rows = materialize(fingerprints(docs, shingle, doc_id, text))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected(near_links(prints, max_bits))
    prints = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = prints.join(prints.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return join_on(rows, named, ["fingerprint"])
