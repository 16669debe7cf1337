"""Personal data, licences, credentials, toxicity and token ids of small texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pytest
import sentencepiece

from revisa.llm import licences, pieces
from revisa.llm.credentials import find_candidates, find_credentials
from revisa.llm.personal_data import find_personal_data, luhn
from revisa.llm.toxicity import fit_toxicity, toxicity_score

# Addresses and numbers below are made up for the tests.
PERSONAL = [
    "write to ann.b+c@mail.example.com, or a@b@c.d.e. now",
    "hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 not 4111-1111-1111-1112; 0000000000000",
    "call +49 (30) 555-01234 or +1 2 or ++12345678901",
    "see https://example.com/a?b=c. account no. 12-345678 @ +",
    None,
    "",
    "@" * 50 + "x" * 200 + "@y.z",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _base_spans(text: str) -> str:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def test_personal_data_equals_the_patterns(corpus, stored_texts):
    choose = random.Random(3)
    noise = ["".join(choose.choices("0123456789.@+- ab", k=120)) for _ in range(300)]
    texts = PERSONAL + noise + [text for _, text in stored_texts]
    for row in find_personal_data(corpus(texts)).collect():
        expected = _base_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[row.doc_id]
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))
    row = find_personal_data(corpus(PERSONAL)).where("doc_id = 4").first()
    assert (row.n_url, row.n_account, row.spans) == (1, 1, "url:4:29,account:43:52")


def test_accounts_in_usual_spellings(corpus):
    # Identifiers made up for the test, or printed in the IBAN standard as examples.
    texts = {
        "Customer ID: 12-345678": ["12-345678"],
        "my Tax ID: AB1234567.": ["AB1234567"],
        "İ Tax Id: AB1234567": ["AB1234567"],
        "IBAN DE89 3704 0044 0532 0130 00 BIC": ["DE89 3704 0044 0532 0130 00"],
        "IBAN: GB82 WEST 1234 5698 7654 32": ["GB82 WEST 1234 5698 7654 32"],
        "pay to DE89370400440532013000": ["DE89370400440532013000"],
        "pay to DE88 3704 0044 0532 0130 00": [],
        "HTTPS://example.com/a": ["HTTPS://example.com/a"],
    }
    found = {}
    for row in find_personal_data(corpus(list(texts))).collect():
        text = list(texts)[row.doc_id]
        spans = [span.split(":") for span in row.spans.split(",") if span]
        found[text] = [text[int(start) : int(end)] for kind, start, end in spans if kind in ("account", "url")]
    assert found == texts


def test_licences_of_small_texts(corpus):
    texts = [
        "Licensed under the GNU General Public License, version 3.",
        "MIT-License mit license; CC BY-NC 4.0",
        "This permits nothing. All rights reserved.",
        None,
        "Ünder Apache License and apache\nlicense",
    ]
    rows = [tuple(r)[1:] for r in licences.find_licences(corpus(texts)).orderBy("doc_id").collect()]
    assert rows[0][:6] == (9, 1, 3, 3, "gpl", "gpl")
    assert rows[1][:6] == (9, 3, 0, 4, "cc-by,mit", "cc-by,cc-by-nc,mit")
    assert rows[2][:5] == (6, 0, None, None, "") and rows[2][5] == "proprietary"
    assert rows[3] == (0, 0, None, None, "", "", 0.0)
    assert rows[4][:6] == (6, 2, 1, 4, "apache", "apache")
    assert len(licences.signature_rules()) > 200


def test_licences_by_short_names_and_over_line_breaks(corpus):
    texts = {
        "# SPDX-License-Identifier: MIT\nimport python and php": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: MPL-2.0": "mpl",
        "// SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause OR MIT": "bsd,gpl,mit",
        "SPDX-License-Identifier: MIT OR ISC OR Zlib OR GPL-2.0-or-later OR BSD-3-Clause OR MPL-2.0 OR CC-BY-SA-4.0": "bsd,cc-by,cc-by-sa,gpl,isc,mit,mpl,zlib",
        "Licensed under MIT or ISC or MPL 2.0 or EPL 2.0 or your own terms": "epl,isc,mit,mpl",
        "This is licensed under MIT.": "mit",
        "Released\nunder the ISC or MPL-2.0": "isc,mpl",
        "Code: Apache-2.0": "apache",
        "placed in the public-domain": "public-domain",
        "dedicated to the public\n  domain": "public-domain",
        "Creative\nCommons Attribution": "cc-by",
        "available under the Python folder, mit Apache 2.0.63": "",
    }
    found = {r.doc_id: r.labels for r in licences.find_licences(corpus(list(texts))).collect()}
    assert {text: found[n] for n, text in enumerate(texts)} == texts


def test_credentials_learn_from_findings(corpus):
    # Keys made up for the test.
    choose = random.Random(5)
    parts = ["tion", "ment", "ander", "heit", "ous"]
    pairs = [("".join(choose.choices("0123456789abcdef", k=40)), "".join(choose.choices(parts, k=6))) for _ in range(60)]
    texts = [f'the token = "{key}" and {prose} here' for key, prose in pairs] + [None, "", "short words only"]
    docs = corpus(texts)
    findings = find_candidates(docs.where("doc_id < 30"))
    findings = findings.selectExpr("*", "int(value rlike '^[0-9a-f]{40}$') as is_secret")
    found = find_credentials(docs, findings).collect()
    assert sorted(r.doc_id for r in found) == list(range(60))
    assert all(re.fullmatch("[0-9a-f]{40}", r.value) and r.word == 3 for r in found)


def test_toxicity_on_held_out_documents(spark, corpus):
    # An invented slur with varying endings stands for abusive words.
    choose = random.Random(7)
    plain = ["river", "house", "walking", "green", "table", "letters", "morning", "under", "stone"]
    texts = []
    for k in range(600):
        words = choose.choices(plain, k=choose.randrange(5, 60))
        if k % 3 == 0:
            words[choose.randrange(len(words))] = "grobnik" + choose.choice(["", "a", "ov", "ish", "en"])
        texts.append(" ".join(words))
    docs = corpus([*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(model, spark).alias("s")).collect()}
    right = [(scores[k] >= 0.5) == (k % 3 == 0) for k in range(400, 600)]
    assert sum(right) >= 195
    assert scores[600] == scores[601] < 0.5


def test_toxicity_counts_a_context_once_however_common(corpus, spark):
    # An invented slur stands for abusive words.
    choose = random.Random(8)
    plain = ["river", "house", "walking", "green", "table", "letters", "morning"]
    texts = [" ".join(choose.choices(plain, k=12) + ["grobnik"] * (k % 3 == 0)) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id bigint, toxic int")
    models = [fit_toxicity(corpus(texts + ["grobnik river"] * more), labels) for more in (1, 400)]
    asked = ["grobnov", "grobnik", "rivers and tables", "unheard"]
    assert list(models[0].scores(asked)) == pytest.approx(list(models[1].scores(asked)), abs=1e-9)


def test_toxicity_without_labels(spark, corpus):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = corpus(["some text", None])
    model = fit_toxicity(docs, labels)
    assert {r.s for r in docs.select(toxicity_score(model, spark).alias("s")).collect()} == {0.5}


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_pieces_equal_the_library_and_decode(monkeypatch, corpus, stored_texts, library):
    choose = random.Random(9)
    odd = ["", None, " ", "   a  b  ", "\0\t\n", "漢字 𝔘 <s>", "a" * 700, "".join(choose.choices("aehtn ", k=900))]
    texts = odd + [text for _, text in stored_texts[:60]]
    # Texts from 200 characters on take the way of giant ones, in small chunks.
    monkeypatch.setattr(pieces, "LONGEST_WHOLE", 200)
    monkeypatch.setattr(pieces, "CHUNK", 64)
    monkeypatch.setattr(pieces, "FAN", 3)
    rows = {r.doc_id: r for r in pieces.encoded_documents(corpus(texts)).collect()}
    for k, text in enumerate(texts):
        assert list(rows[k].ids) == library.encode(text or ""), text
        assert rows[k].decodes


def test_long_texts_name_licences_as_short_ones_do(spark, corpus, monkeypatch):
    parts = ["released under the MIT license today", "see SPDX-License-Identifier: Apache-2.0 OR ISC", "a GNU General Public License v3 text", "cc by and so on"]
    text = " filler ".join(parts * 50)
    whole = licences.find_licences(corpus([text, None, "", text])).collect()
    monkeypatch.setattr("revisa.llm.licences.WINDOW", 37)
    monkeypatch.setattr("revisa.llm.licences.AROUND", 40)
    assert licences.find_licences(corpus([text, None, "", text])).collect() == whole
    assert whole[0].n_base == 150 and whole[0].labels == whole[3].labels and whole[1].labels == ""
    monkeypatch.undo()
    started = time.monotonic()
    # One megabyte of nothing but licence statements.
    assert licences.find_licences(corpus(["available under the apache license " * 29_000])).first().n_base == 29_000
    assert time.monotonic() - started < 120
