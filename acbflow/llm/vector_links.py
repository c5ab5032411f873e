"""Near-duplicate vectors, linked where their cosine reaches a threshold.

Vectors are dealt into blocks, and every pair of blocks is one task of bounded size.
There the vectors are rounded to 8 bits with a scale of their own, and all products of
a tile are taken on those integers. The length of what rounding took off a vector
bounds how far any product with it can be off, so a pair whose product stays below the
threshold by more than both bounds cannot be a link. Only the others are computed
again in double precision.

Copies of a vector are compared once. A tile gives the number of links of each vector
and the groups they form, never the pairs, so a large group of near copies stays small.

Nulls and odd rows: vectors that are null, zero or hold null or non-finite components
link with nothing; vectors of different lengths aren't compared; rows with a null id
link like others but never name a group; repeated rows link with each other.
"""

from __future__ import annotations

import math
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import join_on, keys_for_join, materialize
from acbflow.llm.components import connected

BLOCK_BYTES = 16 << 20  # of a block's vectors in double precision
LEAST_BLOCKS, LEAST_ROWS = 12, 1024  # small tables are cut finer, so that all cores have work
TILE = 1024
EXACT_DIMENSIONS = 1024  # as many products of 8-bit numbers add up exactly in single precision
FLOAT_ERROR = 1e-9  # more than rounding in double precision can add to a bound


class Vectors:
    """Unit vectors in double precision, their 8-bit form and the bound of its error."""

    def __init__(self, rows: np.ndarray):
        exponents = np.frexp(np.abs(rows).max(axis=1))[1]
        rows = np.ldexp(rows, -exponents[:, None])  # exact, and no square overflows or vanishes
        self.rows, self.norms = rows, np.sqrt(np.einsum("ij,ij->i", rows, rows))
        unit = rows / self.norms[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.small = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.small * self.step[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact sums of products of 8-bit numbers, by way of fast single-precision matrix products."""
    parts = [a[:, k : k + EXACT_DIMENSIONS].astype(np.float32) @ b[:, k : k + EXACT_DIMENSIONS].astype(np.float32).T for k in range(0, a.shape[1], EXACT_DIMENSIONS)]
    return parts[0] if len(parts) == 1 else sum(p.astype(np.float64) for p in parts)


def similar_pairs(a: Vectors, b: Vectors, at_least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` whose cosine is ``at_least`` or more."""
    # x.y = x'.y' + x'.(y - y') + (x - x').y for rounded x' and y', whose lengths are at most 1 plus their error.
    slack = a.error[:, None] + (1 + a.error[:, None]) * b.error + FLOAT_ERROR
    possible = _products(a.small, b.small) * a.step[:, None] * b.step >= at_least - slack
    i, j = np.nonzero(possible)
    found = np.zeros(len(i), bool)
    for k in range(0, len(i), 1 << 16):
        x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
        found[k : k + (1 << 16)] = np.einsum("ij,ij->i", a.rows[x], b.rows[y]) / (a.norms[x] * b.norms[y]) >= at_least
    return i[found], j[found]


def merge_groups(groups: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Let the groups of each pair (i, j) become one; ``groups`` holds the smallest row number of each row's group."""
    while True:
        a, b = groups[i], groups[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]


def _tile_links(at_least: float) -> Callable[[pa.Table], pa.Table]:
    def links(tile: pa.Table) -> pa.Table:
        """All links between two blocks, or within one: key, a key of the same group, and the number of links."""
        keys, side, copies = (tile[c].to_numpy() for c in ("key", "side", "copies"))
        rows = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(keys), -1)
        one_block = side.min() == side.max()
        order = np.argsort(side, kind="stable")
        keys, copies, rows = keys[order], copies[order], rows[order]
        middle = len(keys) if one_block else int((side == side.min()).sum())
        cut = lambda start, end: [(k, Vectors(rows[k : min(k + TILE, end)].astype(np.float64))) for k in range(start, end, TILE)]
        left = cut(0, middle)
        right = left if one_block else cut(middle, len(keys))
        groups, n = np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for x, a in left:
            for y, b in right:
                if one_block and y < x:
                    continue
                i, j = similar_pairs(a, b, at_least)
                if one_block and y == x:
                    i, j = i[i < j], j[i < j]
                i, j = i + x, j + y
                n += np.bincount(i, copies[j], len(keys)).astype(np.int64) + np.bincount(j, copies[i], len(keys)).astype(np.int64)
                merge_groups(groups, i, j)
        some = np.flatnonzero(n)
        return pa.table({"key": keys[some], "other": keys[groups[some]], "n": n[some]})

    return links


def near_vectors(vectors: DataFrame, at_least: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, n_links (other rows linked directly) and component_id (the smallest id reachable) of every row."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    digest = F.when(F.coalesce(finite, F.lit(False)), F.unhex(F.sha2(F.col(vector).cast("string"), 256)))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), digest.alias("digest"), F.col(vector).alias("vector"))
    distinct = rows.where("digest is not null").groupBy("digest").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("key", F.monotonically_increasing_id()))

    count, size = distinct.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0)) * 8).first()
    blocks = max(1, math.ceil(size / BLOCK_BYTES), min(LEAST_BLOCKS, count // LEAST_ROWS))
    dealt = distinct.select("key", "copies", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("digest"), F.lit(blocks)).alias("side"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = dealt.groupBy("length", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"))
    links = materialize(tiles.applyInArrow(_tile_links(at_least), "key long, other long, n long"))

    roots = connected(links.select(F.col("key").alias("u"), F.col("other").alias("v")))
    named = distinct.select("key", "digest", "least", "copies").join(links.groupBy("key").agg(F.sum("n").alias("n")), "key", "left")
    named = named.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    named = materialize(named.select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    result = join_on(rows.drop("vector"), keys_for_join(named), ["digest"], "left")
    alone = F.col("digest").isNull()
    return result.select("vec_id", F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"), F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
