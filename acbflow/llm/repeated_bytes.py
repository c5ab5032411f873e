"""Removes every byte of long strings that occur more than once in a corpus.

Suffixes are compared one bucket at a time, so no task holds more than a bucket.
A difference cover keeps most of them out: of any two places, some common distance
below ``PERIOD`` leads from both to places of the cover. Two equal strings of
``length`` bytes therefore share equal strings of ``length - PERIOD + 1`` bytes at
cover places. These are ranked first, and only suffixes that start shortly before a
tied cover place go on to be compared over the full length.

Buckets are ranges of hashes of the strings. Strings repeated within one task's texts
are settled there and sent on once, which bounds what a very frequent string can add to
its bucket. Places are sent as byte columns, which compress well.

At cover places a hash shared by chance only adds candidates. Over the full length,
strings count as equal if two hashes with keys drawn for the run agree in 96 bits and the
bucket. Among 10^14 strings, a pair that differs and still agrees is not to be expected.

Nulls and odd rows: a null text is empty; texts shorter than ``length`` stay whole;
equal texts of at least ``length`` bytes are removed in all their copies, repeated
rows included. Matches never cross texts. Bytes are judged on the input.
"""

from __future__ import annotations

import hashlib
import math
import secrets
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acbflow.llm.common import BROADCAST_ROWS, keys_for_join, materialize, text_or_empty
from acbflow.llm.rolling import Rolling, mixed, string_hashes

LENGTH = 200
PERIOD = 133
#: Every distance modulo PERIOD is the difference of two of these.
COVER = [1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128]
BUCKET_ROWS = 1_500_000
TEXT_BYTES_AT_ONCE = 1 << 20
BROADCAST_BYTES = 32 << 20


def _columns(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def merged_runs(places: np.ndarray, before: int, after: int) -> np.ndarray:
    """Sorted, disjoint runs (start, end) that cover ``before`` bytes ahead of each place and ``after`` from it on."""
    places = np.unique(places)
    starts, ends = np.maximum(places - before, 0), places + after
    first = np.concatenate(([True], starts[1:] > ends[:-1]))
    return np.column_stack((starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)])).astype(np.int32)


def _inside(runs: list[bytes | None], starts: np.ndarray, size: int) -> np.ndarray:
    """The places that the texts' runs cover, in the joined texts."""
    steps = np.zeros(size + 1, np.int32)
    for run, start in zip(runs, starts):
        if run:
            pairs = np.frombuffer(run, np.int32).reshape(-1, 2) + start
            steps[pairs[:, 0]] += 1
            steps[np.minimum(pairs[:, 1], size)] -= 1
    return np.flatnonzero(np.cumsum(steps[:-1]))


def _hashes(data: bytes, rows: int) -> np.ndarray:
    """Both hashes, as far as they were sent; the bucket stands for the high bytes of the first."""
    whole = np.zeros((rows, 16), np.uint8)
    if rows:
        sent = np.frombuffer(data, np.uint8).reshape(-1, rows)
        whole[:, : len(sent)] = sent.T
    return whole.view(np.uint64)


def _sorted_ties(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal pairs together, and whether each but the first equals the one before."""
    order = np.argsort(first)
    a, b = first[order], second[order]
    same = a[1:] == a[:-1]
    if (same & (b[1:] != b[:-1])).any():  # chance ties of the first hash
        order = np.lexsort((second, first))
        a, b = first[order], second[order]
        same = a[1:] == a[:-1]
    return order, same & (b[1:] == b[:-1])


def _strings(length: int, buckets: int, cover: bool):
    """Map side: hashes of the strings at the chosen places, by bucket; and places settled at once (bucket below 0).

    ``part`` names the texts that were read together.
    """
    is_cover = np.isin(np.arange(PERIOD), COVER)
    width = 5 if cover else 12  # bytes of the hashes that are sent
    random_keys = secrets.randbits(64), secrets.randbits(64)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, runs = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_pylist()
            edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data, done = np.frombuffer(texts.buffers()[2], np.uint8), 0
            while done < len(texts):
                upto = max(done + 1, int(np.searchsorted(edges, edges[done] + TEXT_BYTES_AT_ONCE)) - 1)
                yield from chunk(keys[done:upto], data[edges[done] : edges[upto]], runs[done:upto], np.diff(edges[done : upto + 1]))
                done = upto

    def chunk(keys, data, runs, sizes) -> Iterator[pa.RecordBatch]:
        starts = np.cumsum(sizes) - sizes
        if cover:
            local = np.arange(len(data)) - np.repeat(starts, sizes)
            places = np.flatnonzero(is_cover[local % PERIOD])
        else:
            places = _inside(runs, starts, len(data))
        doc = np.searchsorted(starts + sizes, places, side="right")
        fits = places + length <= (starts + sizes)[doc]
        places, doc = places[fits], doc[fits]
        if not len(places):
            return
        if cover:
            hashes = mixed(Rolling(data.astype(np.uint64) + np.uint64(1)).spans(places, places + length))
            more = np.zeros(len(hashes), np.uint64)
        else:
            hashes, more = (string_hashes(data, length, key)[places] for key in random_keys)
        local = (places - starts[doc]).astype(np.uint32)
        order, same = _sorted_ties(hashes, more)
        sent = np.sort(order[np.append(True, ~same)])
        tied = np.zeros(len(places), bool)
        tied[order] = np.append(False, same) | np.append(same, False)
        bucket = (hashes[sent] >> np.uint64(40)).astype(np.int64) * buckets >> 24
        # The 4 low bytes of the first hash and all of the second; for cover places 5 of the first.
        digits = hashes if cover else np.column_stack((hashes & np.uint64(0xFFFFFFFF) | more << np.uint64(32), more >> np.uint64(32)))
        out = [(number, sent[bucket == number]) for number in range(buckets)]
        out.append((-1 - int(keys[0]) % buckets, np.flatnonzero(tied)))
        rows = []
        for number, at in out:
            if len(at):
                docs, index = np.unique(doc[at], return_inverse=True)
                rows.append((number, int(keys[0]), keys[docs].tobytes(), _columns(index.astype(np.uint32)), _columns(local[at]), _columns(digits[at])[: width * len(at)] if number >= 0 else b"", np.packbits(tied[at]).tobytes() if number >= 0 else b""))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64()] + [pa.binary()] * 5)], ["bucket", "part", "docs", "doc", "place", "hash", "tied"])

    return made


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce side: sorts one bucket at a time and gives the places of strings that occur elsewhere, for each part."""

    def settled(rows: list[dict]) -> pa.RecordBatch:
        sizes = [len(r["place"]) // 4 for r in rows]
        tied = np.ones(sum(sizes), bool)
        if rows[0]["bucket"] >= 0:
            hashes = np.concatenate([_hashes(r["hash"], n) for r, n in zip(rows, sizes)])
            known = np.concatenate([np.unpackbits(np.frombuffer(r["tied"], np.uint8), count=n) for r, n in zip(rows, sizes)]).astype(bool)
            order, same = _sorted_ties(hashes[:, 0], hashes[:, 1])
            tied[order] = np.append(same, False) | np.append(False, same)
            tied &= ~known
        out = []
        for row, own in zip(rows, np.split(tied, np.cumsum(sizes)[:-1])):
            if own.any():
                docs = np.frombuffer(row["docs"], np.int64)[_values(row["doc"], np.uint32)[own]]
                out.append((row["part"], docs.tobytes(), _columns(_values(row["place"], np.uint32)[own])))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))], ["part", "docs", "places"])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["bucket"] != row["bucket"]:
                yield settled(held)
                held = []
            held.append(row)
    if held:
        yield settled(held)


def _repeated(texts: DataFrame, length: int, buckets: int, cover: bool, before: int, after: int) -> DataFrame:
    """doc_key and runs around the places whose string of ``length`` bytes occurs elsewhere too."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in batch.column(1).to_pylist():
                docs = np.concatenate([np.frombuffer(f["docs"], np.int64) for f in found])
                places = np.concatenate([_values(f["places"], np.uint32) for f in found]).astype(np.int64)
                order = np.argsort(docs, kind="stable")
                keys, starts = np.unique(docs[order], return_index=True)
                runs = [merged_runs(p, before, after).tobytes() for p in np.split(places[order], starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(runs, pa.binary())], ["doc_key", "runs"])

    strings = texts.mapInArrow(_strings(length, buckets, cover), "bucket int, part long, docs binary, doc binary, place binary, hash binary, tied binary")
    ties = strings.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_ties, "part long, docs binary, places binary")
    runs = ties.groupBy("part").agg(F.collect_list(F.struct("docs", "places"))).mapInArrow(joined, "doc_key long, runs binary")
    return materialize(runs.groupBy("doc_key").agg(F.first("runs").alias("runs")))  # rows that repeat with their id have the same runs


def _with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    size = runs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("runs")), F.lit(0))).first()
    small = size[0] <= BROADCAST_ROWS and size[1] <= BROADCAST_BYTES
    return texts.join(F.broadcast(runs) if small else runs, "doc_key", how)


def remove_repeated(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the remaining bytes) of every document; ``length`` is at least PERIOD."""
    short = length - PERIOD + 1
    body = text_or_empty(text)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("doc_key"), body.alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    buckets = lambda share: max(1, math.ceil(size * share / BUCKET_ROWS))

    def copies(texts: DataFrame) -> DataFrame:
        digest = F.sha2("text", 256)
        by_key = texts.where(F.octet_length("text") >= length).groupBy("doc_key")
        return materialize(by_key.agg(F.count("*").alias("copies"), F.min("doc_id").alias("one"), (F.min(digest) != F.max(digest)).alias("mixed")).where("copies > 1"))

    # Copies of a whole text go as a whole; one of them stands for all in the search.
    copied = copies(texts)
    mixed_keys = materialize(copied.where("mixed").select("doc_key", "mixed"))
    if not mixed_keys.isEmpty():  # different texts that share a key by chance get keys of their own
        texts = texts.join(keys_for_join(mixed_keys), "doc_key", "left")
        texts = texts.select("doc_id", F.when(F.col("mixed"), F.xxhash64(F.sha2("text", 256))).otherwise(F.col("doc_key")).alias("doc_key"), "text")
        copied = copies(texts)
    copied = copied.select("doc_key", "one", F.lit(True).alias("copied"))
    long_enough = texts.where(F.octet_length("text") >= length)
    long_enough = long_enough.join(keys_for_join(copied), "doc_key", "left").where(F.col("copied").isNull() | F.col("doc_id").eqNullSafe(F.col("one")))
    sample = long_enough.select("doc_key", "text", F.lit(None).cast("binary").alias("runs"))
    candidates = _repeated(sample, short, buckets(len(COVER) / PERIOD), True, length - short, 1)
    chosen = _with_runs(long_enough, candidates, "inner").select("doc_key", "text", "runs")
    removed = _repeated(chosen, length, buckets(0.25), False, 0, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs, copied in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                data = text.encode()
                pairs = [[0, len(data)]] if copied else np.frombuffer(runs or b"", np.int32).reshape(-1, 2).tolist()
                edges = [0, *(e for pair in pairs for e in pair), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(pairs), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    all_runs = _with_runs(texts, removed, "left").join(keys_for_join(copied), "doc_key", "left").select("doc_id", "text", "runs", "copied")
    return all_runs.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
