"""Secrets in texts: known forms, and strings that pass for random.

Known forms are found by their patterns. Any other run of 20 or more letters,
digits and symbols of an encoding is put to three tests of randomness in the
alphabet it seems to use: a chi-squared test of uniform symbols, a runs test
around the middle of the alphabet, and the correlation of neighbouring symbols.
Fisher's method joins them to one probability that a random string looks like
this. Ordinary words and paths get tiny ones. A string is cleared as not random by
the Benjamini-Hochberg procedure within strings of like length, so that at most
the share ``missed`` of the strings cleared is expected to be random; the others
are reported.

Everything runs as built-in column functions.

Nulls and odd rows: a null text is an empty one, without spans; repeated rows get
the same spans; rows that share an id but not a text are scanned apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acbflow.llm.common import join_on, materialize, text_or_empty

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGN = rf"""(?i:{KEYWORDS})["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Kind, pattern, the fewest characters of a match, and what a text with such a match has to contain.
KINDS = [
    ("assign", ASSIGN + VALUE, 0, ASSIGN + r"[A-Za-z0-9+/_.=-]{6}"),
    ("access", "AKIA[A-Z0-9]+", 20, "AKIA[A-Z0-9]{16}"),
    ("hex", "[0-9a-f]+", 24, "[0-9a-f]{24}"),
    ("random", "[A-Za-z0-9+/_-]{20,}=*", 20, "[A-Za-z0-9+/_-]{20}"),
]
#: Encodings from the narrowest alphabet to the widest, in the order of their symbols.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [
    ("^[0-9]+$", DIGITS), ("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS), ("^[0-9A-Za-z_-]+$", UPPER + LOWER + DIGITS + "-_"),
]
BASE64 = UPPER + LOWER + DIGITS + "+/"
TENTHS = 3000


def _matches(text: Column, kind: str, pattern: str, needed: str) -> Column:
    """Each match with the length of the text between it and the one before."""
    split = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    both = F.arrays_zip(F.regexp_extract_all(text, split, F.lit(1)).alias("gap"), F.regexp_extract_all(text, split, F.lit(2)).alias("match"))
    found = F.transform(both, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"), m["match"].alias("match")))
    return F.when(text.rlike(needed), found).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,match:string>>"))


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z`` >= 0, to about one percent."""
    z = F.greatest(z, F.lit(1e-6))
    return F.greatest((1 - F.exp(-1.4 * z)) * F.exp(-z * z / 2) / (2.845 * z), F.lit(1e-300))


def randomness(strings: DataFrame, value: str) -> DataFrame:
    """Add ``chance``: how likely a random string of the inferred encoding departs from randomness as much as this one.

    Each step is a projection of its own, so that every sum is taken once.
    """
    body = F.regexp_replace(value, "=+$", "")
    alphabet = reduce(lambda w, a: w.when(body.rlike(a[0]), a[1]), ALPHABETS[1:], F.when(body.rlike(ALPHABETS[0][0]), ALPHABETS[0][1])).otherwise(BASE64)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    neighbours = lambda values, f: total(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), f))
    square = lambda x: x * x
    c = F.col
    rows = strings.withColumns({"body": F.translate(body, "-_", "+/"), "alphabet": F.translate(alphabet, "-_", "+/")})
    rows = rows.withColumns({"symbols": F.transform(F.split("body", ""), lambda s: F.instr(c("alphabet"), s).cast("double")), "size": F.length("alphabet"), "n": F.length("body").cast("double")})
    rows = rows.withColumns({
        "high": F.transform("symbols", lambda s: (s > c("size") / 2).cast("double")),
        "repeats": total(F.transform(F.array_distinct(F.split("body", "")), lambda s: square(c("n") - F.length(F.replace(c("body"), s, F.lit("")))))),
        "mean": total(c("symbols")) / c("n"),
    })
    rows = rows.withColumns({
        "above": total(c("high")),
        "turns": neighbours(c("high"), lambda a, b: F.abs(a - b)),
        "variance": total(F.transform("symbols", lambda s: square(s - c("mean")))),
        "joint": neighbours(c("symbols"), lambda a, b: (a - c("mean")) * (b - c("mean"))),
    })
    n, size = c("n"), c("size")
    excess = size / n * c("repeats") - n - (size - 1)
    expected = 2 * c("above") * (n - c("above")) / n
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))
    one_sided = F.greatest(F.pow(F.lit(2.0), 1 - n), F.lit(1e-300))
    rows = rows.withColumns({
        "uniform": F.when(excess <= 0, 1.0).otherwise(F.least(F.lit(1.0), 2 * _tail(excess / F.sqrt(2 * (size - 1) * (n - 1) / n)))),
        "runs": F.when(c("above").isin(0, n), one_sided).otherwise(F.least(F.lit(1.0), 2 * _tail(F.abs(c("turns") - expected) / spread))),
        "serial": F.when(c("variance") == 0, 1e-300).otherwise(F.least(F.lit(1.0), 2 * _tail(F.abs(c("joint") / F.greatest("variance", F.lit(1e-9))) * F.sqrt(n)))),
    })
    rows = rows.withColumn("half", -(F.log("uniform") + F.log("runs") + F.log("serial")))
    return rows.withColumn("chance", F.exp(-c("half")) * (1 + c("half") + c("half") * c("half") / 2)).select(*strings.columns, "chance")


def _cleared(strings: DataFrame, missed: float) -> DataFrame:
    """The greatest rank of improbability, per length class, up to which strings are cleared; from counts per tenth of a power of ten."""
    counts = strings.groupBy("length_class", "tenth").count()
    up_to = Window.partitionBy("length_class").orderBy(F.desc("tenth"))
    whole = Window.partitionBy("length_class")
    ranked = counts.withColumn("below", F.sum("count").over(up_to)).withColumn("all", F.sum("count").over(whole))
    passed = F.pow(F.lit(10.0), -F.col("tenth") / 10) <= F.lit(missed) * F.col("below") / F.col("all")
    return ranked.where(passed).groupBy("length_class").agg(F.min("tenth").alias("cleared"))


def secrets(docs: DataFrame, missed: float = 0.01, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans: structs of start, end (code points, end exclusive) and kind, in this order of the text."""
    body = text_or_empty(text)
    key = [F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("text_key")]
    found = docs.select(*key, F.inline(F.concat(*(_matches(body, kind, pattern, needed) for kind, pattern, _, needed in KINDS))))
    before = Window.partitionBy("doc_id", "text_key", "kind").orderBy("i")
    found = found.dropDuplicates(["doc_id", "text_key", "kind", "i"]).withColumn("end", F.sum(F.col("gap") + F.length("match")).over(before))
    value = F.regexp_extract("match", f"^{ASSIGN}({VALUE})", 1)
    enough = reduce(lambda a, k: a | ((F.col("kind") == k[0]) & (F.length("match") >= k[2])), KINDS[1:], (F.col("kind") == "assign") & (F.length(value) >= 6))
    found = found.where((F.col("match") != "") & enough)
    found = materialize(found.select("doc_id", "text_key", (F.col("end") - F.length("match")).alias("start"), "end", "kind", "match"))
    found = found.where("kind != 'random'").withColumn("chance", F.lit(None).cast("double")).unionByName(randomness(found.where("kind = 'random'"), "match"))
    found = found.withColumn("tenth", F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-299)))), F.lit(TENTHS)))
    found = materialize(found.withColumn("length_class", F.floor(F.log2(F.length("match").cast("double")) * 2)).drop("match", "chance"))

    limits = _cleared(found.where("kind = 'random'"), missed)
    kept = found.join(F.broadcast(limits), "length_class", "left").where("kind != 'random' or cleared is null or tenth < cleared")
    order = reduce(lambda w, k: w.when(F.col("kind") == k[1][0], k[0]), enumerate(KINDS), F.when(F.lit(False), -1))
    spans = kept.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("rank"), "end", "kind"))).alias("spans"))
    rows = join_on(docs.select(*key), spans, ["doc_id", "text_key"], "left")
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.select("doc_id", F.coalesce(plain, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")).alias("spans"))
