"""Student numbers proposed for requests whose own number cannot be read."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revisa.functions import trim_ws
from revisa.operators.prepare import requests_with_keys
from revisa.profile import WHITESPACE_CLASS
from revisa.session import ship_package


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode composition (NFC), for which Spark has no function."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def name_key(name: Column) -> Column:
    """A name without regard to case, white space and decomposed accents; null if blank."""
    spaced = F.regexp_replace(trim_ws(composed(F.lower(name))), f"{WHITESPACE_CLASS}+", " ")
    return F.nullif(spaced, F.lit(""))


def suggest_student_numbers(requests_raw: DataFrame) -> DataFrame:
    """Each request with an unreadable number, and the number of its namesake if there is just one.

    ``candidates`` counts the different student numbers under the request's name. They are
    counted before names are looked up, so a name that many requests share is one row there.
    """
    ship_package(requests_raw.sparkSession)
    keyed = requests_with_keys(requests_raw).select("request_id", "raw_key", "nusp", "nome_completo")
    keyed = keyed.withColumn("name_key", name_key(F.col("nome_completo")))
    students = keyed.where("nusp IS NOT NULL AND name_key IS NOT NULL").select("name_key", "nusp").distinct()
    namesakes = students.groupBy("name_key").agg(F.count(F.lit(1)).alias("found"), F.min("nusp").alias("one"))
    return keyed.where("nusp IS NULL").join(namesakes, "name_key", "left").select(
        "request_id",
        "raw_key",
        F.col("nome_completo").alias("nome"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("found") == 1, F.col("one")).alias("suggested_nusp"),
    )
