"""Each text operator against a plain version of the same rule, or a round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from acbflow.llm import benchmark_overlap, components, exact_dedup, packing, perplexity, pieces, repeated_bytes, secret_scan, simhash, toxicity, warc
from acbflow.llm.rolling import string_hashes
from tests.llm.conftest import prose

bag = lambda rows: Counter(tuple(map(repr, r)) for r in rows)


def test_exact_duplicates(docs, no_docs, texts):
    groups = defaultdict(list)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for i, t in texts:
        groups[plain(t)].append((-len(t or ""), float("inf") if i is None else i))
    keep = {k: min(v)[1] for k, v in groups.items()}
    want = [(i, None if keep[plain(t)] == float("inf") else keep[plain(t)], len(groups[plain(t)])) for i, t in texts]
    weak = lambda body: F.unhex(F.substring(F.sha2(body, 256), 1, 1).cast("string"))  # many texts share a digest
    for digest in (exact_dedup.sha256, weak):
        job = exact_dedup.ExactDedup(docs.sparkSession, digest=digest)
        job.add(docs)
        assert bag(job.verdicts(docs).select("doc_id", "keep_id", "group_size").collect()) == bag(want)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.keep_one_copy(docs).count() == len(groups)


def test_exact_duplicates_go_on_from_their_state(docs):
    job = exact_dedup.ExactDedup(docs.sparkSession)
    for half in (docs.where("doc_id < 21"), docs.where("doc_id >= 21")):
        job.add(half)
    known = docs.where("doc_id is not null")
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert bag(job.verdicts(known).select(columns).collect()) == bag(exact_dedup.exact_duplicates(known).select(columns).collect())


def test_near_duplicates(docs, no_docs):
    rows = simhash.near_duplicates(docs, shingle=3, max_bits=3).collect()
    prints = sorted({r["fingerprint"] for r in rows})
    bits = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    root = {p: p for p in prints}
    for _ in prints:
        root = {p: min(root[q] for q in prints if bits(p, q) <= 3) for p in prints}
    ids = lambda p: [r["doc_id"] for r in rows if root[r["fingerprint"]] == root[p] and r["doc_id"] is not None]
    assert all(r["component_id"] == min(ids(r["fingerprint"]), default=None) for r in rows)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_at_every_distance(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    pairs = [(b, b ^ sum(1 << i for i in pick.sample(range(64), 1 + n % 5))) for n, b in enumerate(base)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = spark.createDataFrame([(signed(x),) for p in pairs for x in p], "fingerprint long")
    found = {frozenset(r) for r in simhash.near_links(rows, 3).collect()}
    assert found == {frozenset(map(signed, p)) for n, p in enumerate(pairs) if 1 + n % 5 <= 3}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)]
    rows = components.connected(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r["node"]: r["root"] for r in rows} == {**{i: 0 for i in range(1, 51)}, 101: 100}


def test_repeated_bytes(docs, no_docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[k : k + 200] for _, t in data for k in range(len(t) - 199))
    want = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        want.append((i, int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(t, gone) if not g)))
    rows = repeated_bytes.remove_repeated(docs).select("doc_id", "n_removed", "n_spans", "kept").collect()
    assert bag((a, b, c, bytes(d)) for a, b, c, d in rows) == bag(want)
    assert repeated_bytes.remove_repeated(no_docs).count() == 0


def test_strings_that_share_a_polynomial_hash_stay(spark):
    """Two strings of 200 bytes, made up so that every polynomial hash modulo 2^64 is the same for both."""
    d = np.ones(1, np.int64)
    for power, times in ((2, 1), (4, 3), (8, 3), (16, 2), (32, 2), (64, 1)):
        for _ in range(times):
            d = np.convolve(d, np.append(np.append(-1, np.zeros(power - 1, np.int64)), 1))
    d = np.pad(d, (0, 200 - len(d)))
    a = 80 + np.maximum(d, 0)
    one, two = ("".join(map(chr, s)) for s in (a, a - d))
    texts = [one + " one", two + " two", "x" + one[:199] + "~", "y" + two[:199] + "~"]
    rows = repeated_bytes.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert one != two and [bytes(r["kept"]).decode() for r in sorted(rows)] == texts


@pytest.mark.parametrize("length", [1, 5, 68, 200])
def test_string_hashes(length):
    data = np.random.default_rng(1).integers(0, 2, 900).astype(np.uint8)
    data[500:800] = data[100:400]
    strings = [data[k : k + length].tobytes() for k in range(len(data) - length + 1)]
    hashes = string_hashes(data, length, 7)
    assert len(hashes) == len(strings) and len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_benchmark_overlap(docs, no_docs, texts, spark):
    items = [("a", prose(3, 30)), ("b", texts[7][1][:90]), ("c", "long long"), ("d", None), ("e", "..."), (None, texts[8][1]), ("f", prose(99, 60)), ("f", prose(1000, 20))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, t in texts:
        own, hit, names = words(t), set(), set()
        for name, item in items:
            w = words(item)
            for k in range(max(0, len(w) - 9) or len(w) > 0):
                window = w[k : k + 10]
                for at in (a for a in range(len(own) - len(window) + 1) if own[a : a + len(window)] == window):
                    hit |= set(range(at, at + len(window)))
                    names |= {name} - {None}
        want.append((i, len(own), len(hit), sorted(names)))
    assert bag(benchmark_overlap.overlaps(docs, bench).collect()) == bag(want)
    assert benchmark_overlap.overlaps(no_docs, bench).count() == 0
    assert benchmark_overlap.overlaps(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_secret_spans(spark):
    # Made-up credentials.
    rows = [(1, "é secret:token:abcdefgh TOKEN = 'abcdef'"), (2, None), (3, ""), (4, "AKIA" + "Q7" * 8 + " deadbeef " + "0123456789abcdef" * 2), (5, "api_key=short x"),
            (6, hashlib.sha256(b"x").hexdigest()), (7, "internationalization/of/ordinary/words/in/a/path"), (7, "a" * 5000)]
    found = {(r["doc_id"], s["start"], s["end"], s["kind"]) for r in secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() for s in r["spans"]}
    base = {(1, 24, 39, "assign"), (4, 0, 20, "access"), (4, 30, 62, "hex"), (6, 0, 64, "hex"), (7, 0, 5000, "hex")}
    assert {f for f in found if f[3] != "random"} == base
    assert (6, 0, 64, "random") in found and not any(f[0] == 7 and f[3] == "random" for f in found)


def test_shards(docs, no_docs, texts):
    rows = packing.shard_documents(docs, 4).collect()
    assert Counter(r["size"] for r in rows) == Counter(len((t or "").encode()) + 1 for _, t in texts)
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert packing.shard_documents(no_docs, 4).count() == 0
    shares = np.random.default_rng(1).random((2000, 3))
    shares /= shares.sum(axis=0)
    sums = np.zeros((16, 3))
    np.add.at(sums, packing.place(shares, 16), shares)
    assert abs(sums * 16 - 1).max() < 0.02


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_pieces_round_trip(docs, no_docs, texts):
    model = pieces.read_model()
    library = pieces.Codec(model).library
    for r in pieces.encode_documents(docs, model).collect():
        source = [t or "" for i, t in texts if i == r["doc_id"]][0]
        assert r["ids"] == library.encode(source, add_eos=True) and r["decoded"] == library.decode(r["ids"])
        assert r["starts"] == sorted(r["starts"]) and r["starts"][-1] == len(source.encode())
    assert pieces.encode_documents(no_docs, model).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_alignment_through_a_character_map():
    from sentencepiece import SentencePieceNormalizer

    compat = pieces.model_format.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto = pieces.model_format.ModelProto.FromString(pieces.read_model())
    proto.normalizer_spec.precompiled_charsmap = compat.normalizer_spec.precompiled_charsmap
    codec, pick = pieces.Codec(proto.SerializeToString()), random.Random(3)
    for _ in range(500):
        codec.encode("".join(pick.choice(" ab  ﬁ①Å㌀é　ｶﾞ\n") for _ in range(pick.randint(0, 12))))  # raises if the bytes don't line up
    ids, starts = codec.encode("xﬁy ①")
    assert codec.map.longest("ﬁ".encode(), 0) == (3, b"fi") and starts[0] == 0 and max(starts) <= len("xﬁy ①".encode())


def test_toxicity_learns_the_words(spark, no_docs):
    rude = ["slug", "toad", "newt"]  # stand-ins for insults
    rows = [(i, prose(i, 60) + (f" {rude[i % 3]} {rude[i % 2]}" if i % 4 == 0 else "") + " " + prose(i + 9000, 20), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows + [(5000, None, None), (5001, "", 0)], "doc_id long, text string, label int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 900").select("doc_id", "label"))
    scored = toxicity.score(docs, model).join(docs.select("doc_id", "label"), "doc_id").where("doc_id >= 900").collect()
    right = [(r["score"] >= 0.5) == bool(r["label"]) for r in scored]
    assert sum(right) / len(right) > 0.97 and len(model.features) < 5000
    assert toxicity.score(no_docs, toxicity.train(no_docs, no_docs.selectExpr("doc_id", "1 as label"))).count() == 0


def test_perplexity_is_a_distribution_and_separates(spark, no_docs, monkeypatch):
    rows = [(i, prose(i, 80), "en" if i % 2 else None) for i in range(300)] + [(1000 + i, "#$%^ " * 30 + prose(i, 5).upper(), "en") for i in range(20)] + [(2000, None, "en"), (2001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 250").select("doc_id")
    whole = {r["doc_id"]: r for r in perplexity.quality(docs, trusted, order=3).collect()}
    assert all(r["kept"] == (not 1000 <= i < 2000) for i, r in whole.items())
    monkeypatch.setattr(perplexity, "SHARD_ROWS", 500)  # several shards give the same sums
    parts = {r["doc_id"]: r for r in perplexity.quality(docs, trusted, order=3).collect()}
    assert all(abs(parts[i]["perplexity"] - r["perplexity"]) < 1e-3 for i, r in whole.items())
    model = perplexity.kneser_ney(perplexity.count_ngrams(docs.where("doc_id < 50"), 3), 3)
    shard = perplexity.Shard(perplexity._load(model, 0, 1, 3), 3)
    history = int.from_bytes(b"ab", "big") << 8
    assert abs(np.exp(shard.log_p(np.arange(256, dtype=np.uint64) | np.uint64(history))).sum() - 1) < 1e-3
    assert perplexity.quality(no_docs, trusted).count() == 0


def test_perplexity_limits_hold_on_labels_not_learned_from(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    learned = labels.where("quality = 1 and doc_id % 5 != 0").select("doc_id")
    judged = perplexity.quality(docs.join(labels.select("doc_id"), "doc_id", "left_semi"), learned).where("n_bytes > 0")
    same_word = F.col("text").rlike(r"^(\S+ )\1\1\1").alias("same_word")  # 'Der Der Der Der ...'
    rows = judged.join(labels, "doc_id").join(docs.select("doc_id", same_word), "doc_id").where("quality = 0 or doc_id % 5 = 0").collect()
    kept = lambda quality, *same: np.mean([r["kept"] for r in rows if r["quality"] == quality and r["same_word"] in (same or (True, False))])
    assert kept(1) > 0.98 and kept(0) < 0.07 and kept(0, True) < 0.25


def test_archive_derivatives(spark):
    page = '<html lang="en"><head><title>T &amp; x</title><style>p{}</style></head><body><!-- a --><p>One<br>two <b>bold</b><script>1<2</script><a href="/n">n</a></p></body></html>'
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    rows = warc.derivatives(warc.responses(pages)).collect()
    text = next(r for r in rows if r["type"] == "conversion" and r["target_uri"])
    facts = next(r for r in rows if r["type"] == "metadata" and r["target_uri"])
    assert text["block"] == "One\ntwo bold n" and text["refers_to"] == facts["refers_to"] != text["record_id"]
    assert "title: T & x\r\nlanguage: en\r\noutlink: /n\r\n" in facts["block"] and "source-content-type: text/html" in facts["block"]
    assert text["payload_digest"] == "sha256:" + hashlib.sha256(page.encode()).hexdigest() and f"WARC-Refers-To: {text['refers_to']}\r\n" in text["header"]
    assert len(rows) == 4 and {r["block"] for r in rows if r["target_uri"] is None and r["type"] == "conversion"} == {""}


def test_page_text_without_the_end_of_the_head():
    head = '<html><head><meta charset="utf-8"><title>T</title><style>p{}</style>'
    for page in (f"{head}<body><p>One</p>two</body></html>", f"{head}<p>One</p>two", f"{head}</head><body><p>One</p>two"):
        assert warc.page_text(page) == "One\ntwo"


@pytest.mark.parametrize("part", ["<a ", "<title>", "<title ", "<title/ ", "<html ", "<script", "<!-- ", "<p ", "</title", "href ", "<a href=x ", "< ", "\n ", "<a\n"])
def test_long_broken_pages_take_little_time(part):
    for page in (part * (1_000_000 // len(part)), part * (1_000_000 // len(part)) + "/>"):
        started = time.process_time()
        warc.page_text(page), warc.page_fields(page)
        assert time.process_time() - started < 3
