"""The whole pipeline on odd corpora: what must stay stays, and every text keeps its pieces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revisa.llm import pieces

LABELS = "doc_id bigint, quality int, toxic int"


def _write(spark, folder, docs: list[tuple], labels: list[tuple]) -> str:
    docs = [(i, t, lang, "s1", len(t or ""), 7) for i, t, lang in docs]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, ids int"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(autouse=True)
def shorter_giants(monkeypatch):
    monkeypatch.setattr(pieces, "LONGEST_WHOLE", 20_000)
    # Each source has its own weight already, so every document stays about once.
    monkeypatch.setattr(corpus_pipeline, "damped_weights", lambda docs: docs.groupBy("source").agg(F.lit(1.0).alias("weight")))


def test_nulls_copies_and_a_giant_text_without_labels(spark, tmp_path):
    choose = random.Random(2)
    words = ["".join(choose.choices("abcdeilnorst", k=6)) for _ in range(400)]
    texts = [" ".join(choose.choices(words, k=30)) for _ in range(60)]
    docs = [(n, text, None if n % 7 == 0 else "en") for n, text in enumerate(texts)]
    docs += docs[:10] + [(100, texts[0] + " ", "en"), (101, None, "en"), (102, "", None), (103, " ".join(choose.choices(words, k=4000)), "en")]
    folder = _write(spark, tmp_path / "c", docs, [])
    # The stages before the mix keep one row of each text, whatever the labels.
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    ids = sorted(r.doc_id for r in kept.collect())
    assert len(ids) == 62 and set(range(1, 60)) | {103} <= set(ids)
    mix = corpus_pipeline.run(spark, folder).collect()
    assert mix and {r.doc_id for r in mix} <= set(ids) and all(r.decodes for r in mix)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path / "c", [], [])).collect() == []
