"""Languages of held-out documents, and odd texts."""

from __future__ import annotations

import os

import numpy as np

from revisa.llm import languages
from revisa.llm.languages import fit_languages, language_of, predicted_languages, presence


def test_kernel_counts_shared_sequences():
    found = presence(["Ab!", "ab", "ba", "", "12 \U0001f600", "a  b"])
    shared = found @ found.T
    # a, b and a gap; _a, ab, b_; _ab, ab_
    assert shared[0, 0] == shared[0, 1] == 8
    # Only the single letters and the gap.
    assert shared[0, 2] == 3
    assert not found[3].any() and not found[4].any()
    assert shared[0, 5] == 5


def test_held_out_documents_of_the_stored_corpus(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = predicted_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_repeated_rows(spark):
    rows = [(n, "the cat and the dog", "en") for n in range(40)] + [(n, "der Hund und die Katze", "de") for n in range(40, 80)]
    rows += rows[:5] + [(90, None, "en"), (91, "", "en"), (92, "123 ?!", "en"), (93, "the " * 100_000, None), (None, "und die", None)]
    docs = spark.createDataFrame([(*r, 0.5, "x") for r in rows], "doc_id bigint, text string, lang string, score double, kernel string")
    model = fit_languages(docs)
    got = {r.doc_id: r.p for r in docs.select("doc_id", language_of(model, spark).alias("p")).collect()}
    assert {got[n].lang for n in range(40)} == {"en"} and {got[n].lang for n in range(40, 80)} == {"de"}
    assert [got[n].lang for n in (90, 91, 92, 93, None)] == ["und", "und", "und", "en", "de"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    rows = docs.select(language_of(fit_languages(docs), spark).alias("p")).collect()
    assert [tuple(r.p) for r in rows] == [(languages.UNKNOWN, 0.0)]
    assert docs.limit(0).select(language_of(fit_languages(docs.limit(0)), spark)).collect() == []
