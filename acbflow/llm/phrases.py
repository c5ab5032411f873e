"""Phrases whose words occur together far more often than apart.

All phrases of a corpus are counted with a suffix tree over words, built in parts:

1. One scan counts the words. A second counts pairs of frequent words by hash, which
   gives the size of every prefix of one or two words. Both end in bit tables of fixed
   size, so what is broadcast does not grow with the corpus. A hash shared by chance
   only lets more suffixes through.
2. A third scan cuts every suffix at the first pair that is too rare to be part of a
   phrase, and at the longest phrase wanted. Suffixes are grouped by their first word;
   where a group would exceed the memory budget, by a longer prefix. Equal suffixes of
   a few megabytes of text are sent on once, with their number.
3. Each group's subtree is walked over its sorted suffixes. A phrase's count is the
   total of the leaves below its node, so only the open branch is held.

Nulls and odd rows: a null text is empty and a null language is ``und``; repeated rows
count as often as they occur; long texts are read in parts, across which phrases are
still seen; without phrases the result is empty.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acbflow.llm.common import materialize, text_or_empty

LONGEST = 5
GROUP_SUFFIXES = 100_000  # occurrences of a prefix beyond which its suffixes go to several tasks
TEXT_BYTES_AT_ONCE = 4 << 20
TABLE_BITS = 26

END = b"\xff"  # never occurs in UTF-8; closes every piece of text
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(range(65, 91))
READ = bytes.maketrans(b"\t" + PIECE_ENDS + LETTERS, b" " + END * len(PIECE_ENDS) + LETTERS.lower())
BREAK = re.compile(rb"[ \xff]")


class Words(dict):
    """Numbers the words of a language in the order in which they appear; END is 0."""

    def __init__(self, lang: str):
        self.names, self.hashes, self.seed = [], np.zeros(0, np.uint64), zlib.crc32(lang.encode())
        self[END]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number

    def read(self, text: bytes) -> np.ndarray:
        words = text.replace(END, b" \xff ").split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        new = self.names[len(self.hashes) :]
        self.hashes = np.append(self.hashes, np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in new), np.uint64, len(new)))
        return numbers

    def phrases(self, numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Rows of word numbers, each used up to its length, as lists of words."""
        names = pa.array(self.names[1:], pa.binary()).cast(pa.string())  # END is no text
        used = numbers[np.arange(numbers.shape[1]) < lengths[:, None]]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), names.take(pa.array(used - 1)))


def _read(batches: Iterator[pa.RecordBatch], ahead: int) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Language, its words and a few megabytes of text as word numbers, then the ``ahead`` numbers that follow."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            texts[lang].append(text.encode())
        for lang, own in texts.items():
            words, numbers, start = Words(lang), np.zeros(0, np.int64), 0
            data = END.join([*own, b""]).translate(READ)
            while start < len(data):
                cut = BREAK.search(data, start + TEXT_BYTES_AT_ONCE)
                end = cut.end() if cut else len(data)
                numbers, start = np.append(numbers, words.read(data[start:end])), end
                if start == len(data):
                    numbers = np.append(numbers, np.zeros(ahead, np.int64))
                if len(numbers) > ahead:
                    yield lang, words, numbers
                    numbers = numbers[len(numbers) - ahead :]


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _bit_table(rows: DataFrame) -> np.ndarray:
    """A table of 2^TABLE_BITS bits, set where a ``hash`` of ``rows`` points: 8 MB at every size."""
    at = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    parts = rows.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit(32767))).alias("bits"))
    table = np.zeros((1 << (TABLE_BITS - 15), 4096), np.uint8)
    for part, bits in parts.collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_words(texts: DataFrame) -> DataFrame:
    """lang, phrase (one word), its hash and how often it occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _read(batches, 0):
            n = np.bincount(numbers)
            seen = np.flatnonzero(n[1:]) + 1
            names = pa.array([words.names[i] for i in seen], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), names, pa.array(words.hashes[seen].view(np.int64)), pa.array(n[seen])], ["lang", "phrase", "hash", "n"])

    return texts.mapInArrow(counted, "lang string, phrase string, hash long, n long").groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"))


def _count_pairs(texts: DataFrame, frequent) -> DataFrame:
    """hash of every pair of frequent words, and how often it occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, numbers in _read(batches, 1):
            known = _is_set(frequent.value, words.hashes)
            known[0] = False
            both = known[numbers[:-1]] & known[numbers[1:]]
            found, n = np.unique(_pair_hashes(words.hashes[numbers])[both], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(counted, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _suffixes(texts: DataFrame, frequent, large, longest: int) -> DataFrame:
    """lang, words, prefix (how many words decide the group) and n of the suffixes of two words and more."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _read(batches, longest - 1):
            pairs = _pair_hashes(words.hashes[numbers])
            goes_on = _is_set(frequent.value, pairs) & (numbers[:-1] > 0) & (numbers[1:] > 0)
            starts = len(numbers) - longest + 1
            lengths, open_ = np.ones(starts, np.int64), np.ones(starts, bool)
            for k in range(longest - 1):
                open_ &= goes_on[k : k + starts]
                lengths += open_
            at = np.flatnonzero(lengths > 1)
            lengths = lengths[at]
            rows = numbers[at[:, None] + np.arange(longest)].astype(np.int32)
            rows[np.arange(longest) >= lengths[:, None]] = 0
            rows, first, n = np.unique(rows, axis=0, return_index=True, return_counts=True)
            at, lengths = at[first], lengths[first]
            prefix = np.where(_is_set(large.value, words.hashes)[rows[:, 0]], np.where(_is_set(large.value, pairs[at]), longest, 2), 1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), words.phrases(rows, lengths), pa.array(prefix.astype(np.int32)), pa.array(n)], ["lang", "words", "prefix", "n"])

    return texts.mapInArrow(made, "lang string, words array<string>, prefix int, n long")


def _subtrees(minimum: int):
    """Walks sorted suffixes depth first and gives each node of at least two words with its total."""

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, totals, split, out = [], [], 1, []

        def close(depth: int) -> None:
            while len(path) > depth:
                total = totals.pop()
                # Nodes above the words that decide the group have leaves in other groups too.
                if len(path) > 2 and (total >= minimum or len(path) - 1 < split):
                    out.append((path[0], path[1:], total))
                path.pop()
                if totals:
                    totals[-1] += total

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.string(), pa.list_(pa.string()), pa.int64()))], ["lang", "words", "n"])

        for batch in batches:
            for lang, words, prefix, n in zip(*(c.to_pylist() for c in batch.columns)):
                branch, same = [lang, *words], 0
                for a, b in zip(path, branch):
                    if a != b:
                        break
                    same += 1
                close(same)
                split = prefix
                path += branch[same:]
                totals += [0] * (len(branch) - same)
                totals[-1] += n
            yield found()
            out.clear()
        close(0)
        yield found()

    return walked


def count_phrases(docs: DataFrame, minimum: int, longest: int = LONGEST, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size (words) and n of every phrase that occurs ``minimum`` times or more; and lang and n, all its words."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), text_or_empty(text).alias("text"))
    words = materialize(count_words(texts))
    common_words = context.broadcast(_bit_table(words.where(F.col("n") >= minimum)))
    pairs = materialize(_count_pairs(texts, common_words).where(F.col("n") >= minimum))
    common_pairs = context.broadcast(_bit_table(pairs))
    large = context.broadcast(_bit_table(words.select("hash", "n").unionByName(pairs).where(F.col("n") > GROUP_SUFFIXES)))
    suffixes = _suffixes(texts, common_pairs, large, longest).repartition("lang", F.expr("slice(words, 1, prefix)")).sortWithinPartitions("lang", "words")
    nodes = suffixes.mapInArrow(_subtrees(minimum), "lang string, words array<string>, n long").groupBy("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size")).agg(F.sum("n").alias("n"))
    phrases = materialize(nodes.unionByName(words.select("lang", "phrase", F.lit(1).alias("size"), "n")).where(F.col("n") >= minimum))
    for table in (common_words, common_pairs, large):
        table.unpersist()
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, minimum: int = 100, longest: int = LONGEST, top: int = 2000, inside: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do where it is cut, and
    ``n`` the number of words. The score is 1000 * a * n / (l * r), rounded down, at the cut where that is least.
    A phrase is left out if a longer one that holds it occurs at least ``inside`` percent as often.
    """
    phrases, sizes = count_phrases(docs, minimum, longest, text, lang)
    known = phrases.select("lang", "phrase", "n")
    whole = phrases.where("size > 1").select("lang", "phrase", "size", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(sizes, "lang")
    score = F.expr("cast(1000 * cast(a as decimal(18,0)) * cast(n as decimal(16,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a", "n")).alias("least"))

    longer = whole.where("size > 2").withColumn("held", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("held") + 1)))
    longer = longer.groupBy("lang", _part(F.col("from"), F.col("held")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("least.a") * inside))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.select("lang", "phrase", "least.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
