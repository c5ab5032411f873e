"""The stages that drop documents, on rows whose ids are null or shared."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
import pytest
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string"


def test_each_row_has_its_own_verdict(spark, tmp_path):
    good, junk, passage = [prose(i, 80) for i in range(300)], "#$%^ " * 60, prose(999, 30)
    spark.createDataFrame([(i, 1) for i in range(250)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda stage, rows: Counter(r["text"] for r in stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path)).collect())

    known = [(i, t, "en") for i, t in enumerate(good[:250])]
    clean = [(None, good[250], "en"), (None, good[251], "en"), (400, good[252], "en")]
    assert left(corpus_pipeline.drop_poor_text, known + clean + [(None, junk, "en"), (400, junk, "en")]) == Counter(t for _, t, _ in known + clean)
    leaked = [(i, f"{good[260]} {passage}", "en") for i in (None, 400)]
    assert left(corpus_pipeline.drop_benchmark_text, clean + leaked) == Counter(t for _, t, _ in clean)

    copies = [(None, good[270].upper(), "en"), (None, good[270], "en"), (None, good[271], "en"), (7, good[271].upper(), "en"), (7, good[272], "en"), (8, good[272].upper(), "en")]
    found = left(corpus_pipeline.drop_near_copies, clean + copies)
    assert sum(found.values()) == 6 and all(found[t] == 1 for t in (*(t for _, t, _ in clean), good[271].upper(), good[272]))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_all_stages(spark, tmp_path):
    good, passage = [prose(i, 80) for i in range(260)], prose(999, 30)
    rows = [(i, t, "en", "kept", 1) for i, t in enumerate(good)]
    rows += [(300, "#$%^ " * 60, "en", "k", 2), (301, good[3].replace(" ", "\n"), "en", "k", 2), (302, good[4].upper(), "en", "k", 2), (303, f"{good[5][:300]} {passage}", "en", "k", 2), (304, None, None, "k", 2)]
    spark.createDataFrame(rows, SCHEMA + ", row_key string, __id long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(250)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "row_key", "__id"]  # columns of such names stay as they are
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r[0] for r in encoded.select("doc_id").collect()) == [*range(260), 304] == sorted(r[0] for r in docs.select("doc_id").collect())
