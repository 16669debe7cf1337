"""From raw documents to a training mix in five stages.

Each stage reads what its predecessor kept. All but the last return the columns of
``documents``; the last returns token ids.

Null texts count as empty: one of them stays, and has no tokens. Without labels of both kinds no
document counts as toxic. An empty corpus gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import read_table, stored
from revisa.llm.exact_copies import drop_exact_copies
from revisa.llm.mixing import damped_weights, mix_sources
from revisa.llm.near_copies import drop_near_copies
from revisa.llm.pieces import encoded_documents
from revisa.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects toxic documents, learning from the corpus's labels."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its shingles of five words."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or skips documents so that small sources gain weight, in random order."""
    return mix_sources(docs, damped_weights(docs)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix, in random order.

    Very long texts are encoded apart from the others, so rows are dealt out anew.
    """
    dealt = encoded_documents(docs).withColumn("_place", F.rand(seed=1))
    return dealt.repartition("_place").sortWithinPartitions("_place").drop("_place")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the corpus in ``sf_dir``; each stage's result is kept in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
