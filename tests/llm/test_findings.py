"""Labels of credential findings, and what a forest learns from them."""

from __future__ import annotations

import random
import string

from revisa.llm.credentials import find_credentials
from revisa.llm.findings import labelled_findings, leaked_credentials

HEX, LETTERS = "0123456789abcdef", string.ascii_letters + string.digits


def _texts(choose: random.Random) -> dict[str, str]:
    """One text for each format; all keys are made up for the test."""

    def some(of: str, n: int) -> str:
        return "".join(choose.choices(of, k=n))

    lines = "\n".join(some(LETTERS, 64) for _ in range(3))
    return {
        "cloud access key": f"use AKIA{some(string.ascii_uppercase + string.digits, 16)} here",
        "code host token": f"push with ghp_{some(LETTERS, 36)} today",
        "service key": f"call it by sk-{some(LETTERS, 40)} now",
        "web token": f"sent eyJ{some(LETTERS, 30)}.eyJ{some(LETTERS, 60)}.{some(LETTERS, 43)} along",
        "private key": f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----",
        "announced hex": f'the token = "{some(HEX, 40)}" here',
        "upper case": f'THE TOKEN = "{some(HEX, 40).upper()}"!! HERE',
        "commit": f"fixed in commit {some(HEX, 40)} last week",
        "prose": f"the {some('aeionrst', 24)} was long",
        "undecided": f"there was {some(HEX, 40)} alone",
    }


def test_labels_and_recall_of_each_format_on_held_out_documents(spark):
    choose = random.Random(11)
    kinds = [(kind, text) for _ in range(60) for kind, text in _texts(choose).items()]
    docs = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(kinds)], "doc_id bigint, text string")
    half = len(kinds) // 2
    findings = labelled_findings(docs.where(f"doc_id < {half}"))
    labels = {(kinds[r.doc_id][0], r.format, r.is_secret) for r in findings.collect()}
    secret = [kind for kind in _texts(choose) if kind not in ("upper case", "commit", "prose", "undecided")]
    expected = {(kind, kind, 1) for kind in secret} | {("upper case", "announced hex", 1)}
    assert labels == expected | {("commit", None, 0), ("prose", None, 0)}
    found = {r.doc_id for r in find_credentials(docs, findings).collect()}
    held_out = {kind: [n in found for n in range(half, len(kinds)) if kinds[n][0] == kind] for kind in _texts(choose)}
    recall = {kind: sum(hits) / len(hits) for kind, hits in held_out.items()}
    assert all(recall[kind] >= 0.9 for kind in [*secret, "upper case"]), recall
    assert recall["commit"] <= 0.1 and recall["prose"] == 0, recall


def test_findings_of_one_label_and_empty_tables(spark, corpus, tmp_path):
    commits = corpus([f"fixed in commit {n:040x} last week" for n in range(5)] + [None, "", "a " * 100_000])
    assert {r.is_secret for r in labelled_findings(commits).collect()} == {0}
    for name, docs in (("commits", commits), ("empty", commits.limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = leaked_credentials(spark, f"{tmp_path}/{name}")
        assert found.columns == ["doc_id", "word", "value", "probability"] and found.collect() == []
