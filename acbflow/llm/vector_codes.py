"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Components are turned into integers, so every distance and mean is exact and does not
depend on how the work is divided. Codebooks are refined in a few rounds over the
distinct parts of all vectors, each weighted by how often it occurs. Spark sums the
parts that fall to each entry; only the codebooks come to one place.

The nearest entries are found with a trie over the distinct parts in lexicographic
order. It is walked depth first. A node holds the squared distance to every entry over
the components that all parts below it begin with, so these are taken once for all of
them. Subtrees of few leaves are taken level by level in one go.

Nulls and odd rows: vectors that are null or hold null or non-finite components are left
out, like those with a component of 65,536 or more, whose distances could pass 64 bits,
and those of another length than the first vector's. A null id comes after all others
when the first codebook is chosen; null labels count as equal; repeated rows count
as often as they occur; fewer vectors than entries give a smaller codebook.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import join_on, keys_for_join, materialize

SCALE = 1024
LARGEST = 1 << 16
LEAVES = 512  # the most leaves that are taken in one go: 1 MB of distances to 256 entries


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each row, the first one if several are, and its squared distance."""
    rows, place = np.unique(parts, axis=0, return_inverse=True)
    width = rows.shape[1]
    entries, distances = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)

    def take(start: int, end: int, depth: int, sums: np.ndarray) -> None:
        own, node, new = rows[start:end], np.zeros(end - start, np.int64), np.arange(end - start) == 0
        sums = sums[None]
        for k in range(depth, width):
            new[1:] |= own[1:, k] != own[:-1, k]
            first = np.flatnonzero(new)
            sums = sums[node[first]] + (own[first, k, None] - book[:, k]) ** 2
            node = np.cumsum(new) - 1
        entries[start:end] = sums.argmin(axis=1)
        distances[start:end] = sums.min(axis=1)

    def walk(start: int, end: int, depth: int, sums: np.ndarray) -> None:
        column = rows[start:end, depth]
        edges = [start, *(np.flatnonzero(column[1:] != column[:-1]) + start + 1), end]
        waiting = start
        for a, b in zip(edges, edges[1:]):
            if b - waiting > LEAVES and a > waiting:
                take(waiting, a, depth, sums)
                waiting = a
            if b - a > LEAVES:
                walk(a, b, depth + 1, sums + (rows[a, depth] - book[:, depth]) ** 2)
                waiting = b
        if waiting < end:
            take(waiting, end, depth, sums)

    if len(rows):
        walk(0, len(rows), 0, np.zeros(len(book), np.int64))
    return entries[place.ravel()], distances[place.ravel()]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_numbers(vector: str) -> Column:
    """Components as integers, or null where the vector can't be used."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _entry_sums(parts: DataFrame, books: np.ndarray) -> DataFrame:
    """part, entry, n and the sum of each component of the parts nearest to every entry that has any."""
    width = books.shape[2]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, values, n = batch.column(0).to_numpy(), _matrix(batch.column(1), width), batch.column(2).to_numpy()
            for p in np.unique(part):
                own, weight = values[part == p], n[part == p]
                entry = nearest(own, books[p])[0]
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums = np.add.reduceat((own * weight[:, None])[order], first, axis=0)
                lists = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * width, pa.array(sums.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), p)), pa.array(used), pa.array(np.add.reduceat(weight[order], first)), lists], ["part", "entry", "n", "sums"])

    found = parts.mapInArrow(assigned, "part int, entry long, n long, sums array<long>")
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, entries (one number for each part) and error of every usable vector; and the codebooks.

    The codebooks have the axes part, entry and position. They start as the parts of
    the vectors with the smallest ids.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), whole_numbers(vector).alias("numbers")).where("numbers is not null")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).select("numbers").collect()
    length = len(first[0][0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    rows = rows.where(F.size("numbers") == length)
    books = np.array([r[0] for r in first if len(r[0]) == length], np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()

    cut = F.explode(F.array(*(F.struct(F.lit(p).alias("part"), F.slice("numbers", p * width + 1, width).alias("values")) for p in range(parts))))
    distinct = rows.select(cut.alias("c")).groupBy("c.part", "c.values").agg(F.count("*").alias("n"))
    distinct = materialize(distinct.repartitionByRange("part", "values"))  # neighbours share the beginnings that the trie joins
    for _ in range(rounds):
        for part, entry, n, sums in _entry_sums(distinct, books).collect():  # at most one row for each entry
            books[part, entry] = np.array(sums) // n

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(2), length)
            found = [nearest(values[:, p * width : (p + 1) * width], books[p]) for p in range(parts)]
            codes = np.column_stack([f[0] for f in found]).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, pa.array(sum(f[1] for f in found))], ["vec_id", "label", "entries", "error"])

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(coded, f"vec_id long, label {kind}, entries array<int>, error long"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with the errors of all vectors of a label added up; null labels are one."""
    coded = materialize(coded)
    totals = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return join_on(coded, keys_for_join(totals), ["label"])
