"""Words of documents that repeat a window of a benchmark item.

A prefix-filtered set join: a window is the set of its word shingles, and a text
that contains the window contains all of them, so looking for one is enough. The
rarest in the corpus is looked for. Where it is found, the place must leave room
for the window on both sides, and then every other shingle must follow in place.
Shingles that no item has are dropped before anything is shuffled.

Shingles are compared by 64-bit hashes at fixed distances. Items shorter than a
window are one window; items shorter than a shingle are one shingle.

Nulls and odd rows: null texts have no words; items without words occur nowhere;
items without an id mark words but are not listed; items that share an id count
once. Repeated rows give repeated results, and rows that share an id but not a
text are judged apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acbflow.llm.common import join_on, keys_for_join, materialize, text_or_empty, words_lower

WINDOW = 10
SHINGLE = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # before lower-casing


def _words(text: Column) -> Column:
    return F.filter(F.split(words_lower(text), NOT_WORD), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """The hash of each run of ``size`` words, in order."""
    at = lambda i: F.xxhash64(F.lit(size), *(F.get(words, i + k) for k in range(size)))
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), at)).otherwise(F.array().cast("array<bigint>"))


def _items(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """item, item_id, size (words of a shingle), span (shingles of a window) and the item's shingles."""
    words = benchmark.select(F.xxhash64(item_id, text).alias("item"), F.col(item_id).cast("string").alias("item_id"), _words(text_or_empty(text)).alias("words"))
    words = words.where(F.size("words") > 0).dropDuplicates(["item"]).withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    by_size = F.when(F.col("size") == 1, _shingles(F.col("words"), 1)).when(F.col("size") == 2, _shingles(F.col("words"), 2)).otherwise(_shingles(F.col("words"), SHINGLE))
    return words.select("item", "item_id", "size", (F.least(F.size("words"), F.lit(window)) - F.col("size") + 1).alias("span"), by_size.alias("shingles"))


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, n_words, n_hit (words inside an occurring window) and items (ids with occurring windows, sorted)."""
    items = materialize(_items(benchmark, item_id, item_text, window))
    places = items.select("item", "size", "span", F.posexplode("shingles").alias("at", "shingle"))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # at most SHINGLE
    body = text_or_empty(text)
    key = [F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("text_key")]
    rows = docs.select(*key, F.regexp_count(body, F.lit(WORD)).alias("n_words"))

    wanted = materialize(places.select("shingle").distinct())
    words = docs.select(*key, _words(body).alias("words"))
    found = [words.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"), n)).alias("pos", "shingle")) for n in sizes]
    if not found:
        return rows.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    seen = found[0]
    for f in found[1:]:
        seen = seen.unionByName(f)
    seen = materialize(seen.join(keys_for_join(wanted), "shingle", "left_semi"))

    # The rarest shingle of each window, with its place in the item and the room that the window needs around it.
    counts = seen.groupBy("shingle").agg(F.count("*").alias("seen"))
    starts = F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("span") + 1), F.least(F.col("at"), F.col("last")))).alias("start")
    last = items.select("item", (F.size("shingles") - F.col("span")).alias("last"))
    in_windows = places.join(last, "item").select("item", "size", "span", "at", "shingle", starts).join(counts, "shingle", "left")
    rarest = in_windows.groupBy("item", "start", "size", "span").agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "at")).alias("r"))
    prefixes = rarest.where("r.seen > 0").select("item", "r.shingle", "r.at", (F.col("r.at") - F.col("start")).alias("before"), (F.col("start") + F.col("span") + F.col("size") - 1 - F.col("r.at")).alias("after"))
    prefixes = materialize(prefixes.groupBy("item", "shingle", "at").agg(F.min("before").alias("before"), F.min("after").alias("after")))

    room = (F.col("pos") >= F.col("before")) & (F.col("pos") + F.col("after") <= F.col("n_words"))
    lines = seen.join(keys_for_join(prefixes), "shingle").where(room).select("doc_id", "text_key", "item", (F.col("pos") - F.col("at")).alias("shift")).distinct()
    expected = lines.join(keys_for_join(materialize(places)), "item").withColumn("pos", F.col("shift") + F.col("at"))
    places_seen = seen.select("doc_id", "text_key", "pos", "shingle").distinct()
    matched = join_on(expected, places_seen, ["doc_id", "text_key", "pos", "shingle"])
    line = Window.partitionBy("doc_id", "text_key", "item", "shift").orderBy("at")
    runs = matched.withColumn("run", F.col("at") - F.row_number().over(line)).groupBy("doc_id", "text_key", "item", "shift", "size", "span", "run")
    runs = runs.agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.count("*").alias("n")).where("n >= span")
    hits = materialize(runs.select("doc_id", "text_key", "item", "first", (F.col("last") + F.col("size") - 1).alias("last")))

    same_text = ["doc_id", "text_key"]
    covered = hits.select(*same_text, F.explode(F.sequence("first", "last")).alias("pos")).distinct().groupBy(*same_text).agg(F.count("*").alias("n_hit"))
    listed = hits.join(items.select("item", "item_id"), "item").groupBy(*same_text).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    result = join_on(rows, materialize(join_on(covered, listed, same_text)), same_text, "left")
    return result.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
