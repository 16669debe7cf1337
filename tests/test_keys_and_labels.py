"""Student-number parsing and the text labels, on hand-picked odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revisa.functions import classify_verdict, percent_label, period_key, problem_label, verdict_label, with_clean_key

KEYS = [
    ("001003", 1003), ("1002.9", 1002), ("1e3", 1000), ("-5.7", -5), ("+7", 7), ("1.001", 1),
    ("9007199254740993", 9007199254740993), ("1,001", None), ("12d", None), ("0x1F", None), ("1_000", None),
    ("99999999999999999999", None), ("inf", None), ("NA", None), ("", None), (None, None), (" 1001 ", 1001),
    (" 1001", 1001), ("\t42\n", 42), ("1e999999999999", None), ("0e99999999999", 0), ("1e-99999999999", 0),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808), ("-9223372036854775809", None), (".5", 0), ("5.", 5),
    ("-0.9", 0), ("1002.99999999999999999999999", 1002), ("9.999999e+99", None), ("0" * 30 + "1", 1),
    ("1.5e1", 15), ("123e-2", 1), ("x123", None), ("sem número", None), ("1 2", None), ("--1", None),
]


def test_clean_key_values(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(KEYS)], "i int, raw string")
    got = {r.i: r.nusp for r in with_clean_key(df, "raw").collect()}
    assert [got[i] for i in range(len(KEYS))] == [want for _, want in KEYS]


@pytest.mark.parametrize(
    "verdict, cls",
    [
        ("Indeferido", "denied"), ("negado", "denied"), ("DEFERIDO", "approved"), ("Não aprovado", "approved"),
        ("Desaprovado", "approved"), ("Reprovado", "undecided"), ("Deferida", "undecided"), (None, "undecided"),
        ("Em análise", "undecided"), ("Naõ aprovado", "approved"),
    ],
)
def test_classify_verdict(spark, verdict, cls):
    df = spark.createDataFrame([(verdict,)], "v string")
    assert df.select(classify_verdict(F.col("v"))).first()[0] == cls


def test_labels(spark):
    df = spark.createDataFrame(
        [("qr", "Aprovado", "2019.0", "2.0"), ("QR ", None, None, "1º"), (None, "Negado", "2023", None),
         ("Ch", "talvez", "2.0.0", "1")],
        "p string, v string, y string, s string",
    )
    rows = df.select(
        problem_label(F.col("p")), verdict_label(F.col("v")), period_key(F.col("y"), F.col("s"))
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("🔴 Quebra de Requisito", "✅ Aprovado", "2019/2"),
        ("⚪ QR ", "📝 Pendente", "nan/1º"),
        ("⚪ Não especificado", "❌ Negado", "2023/nan"),
        ("🟡 Conflito de Horário", "📝 talvez", "2.0/1"),
    ]


def test_percent_label_rounds_half_to_even(spark):
    values = [0.25, 0.35, 57.142857142857146, 100.0, 0.05, 0.0, 62.75]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(percent_label(F.col("v"))).collect()]
    assert got == [f"{v:.1f}%" for v in values]
