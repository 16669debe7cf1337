"""Repeating documents so that their sources reach target weights.

A source's rate is how often its documents must appear on average for the source to
have its target share of the mix. Each document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number
hashed from its id: the draw needs no coordination, and a retried task repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisa.llm.corpus import read_table, stored, text_or_empty

#: Weight of a source in the query: the power of its size. Below 1, small sources gain.
SIZE_POWER = 0.7
#: Up to so many probabilities (8 bytes each), the sources' distributions go to every task instead
#: of being joined by shuffle.
MOST_BROADCAST_STEPS = 1_000_000


def uniform(*keys: str | Column) -> Column:
    """A number above 0 and below 1 hashed from ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") + 0.5) / float(1 << 53)


def poisson_steps(rates: DataFrame) -> DataFrame:
    """For each ``source`` and its ``rate``, the cumulative ``steps`` of its Poisson distribution.

    These are the probabilities of 0, of up to 1, up to 2, ... copies, up to a negligible
    tail. Computed from logarithms, so that large rates do not underflow, and as running
    sums, so that the work grows with the rate.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)).cast("double"))).over(so_far)
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    terms = terms.withColumn("p", F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial))
    totals = terms.select("source", F.sum("p").over(so_far).alias("total"))
    return totals.groupBy("source").agg(F.sort_array(F.collect_list("total")).alias("steps"))


def source_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean number of copies by source, for a mix as large as ``docs`` in characters.

    ``weights`` has ``source`` and ``weight`` (relative). A source gets no copies if its
    weight is missing, null, NaN or negative, or if it has no text. A null source is a
    source of its own.
    """
    given = F.greatest(F.sum(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))), F.lit(0.0))
    weights = weights.groupBy(F.col("source").alias("_source")).agg(given.alias("weight"))
    sizes = source_sizes(docs).join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
    usable = F.when(F.col("size") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0)
    sizes = stored(sizes.select("source", "size", usable.alias("weight")), "source-sizes")
    all_text, all_weight = (sizes.agg(F.sum(name)).scalar() for name in ("size", "weight"))
    rate = F.col("weight") / all_weight * all_text / F.col("size")
    return sizes.where("weight > 0").select("source", rate.alias("rate"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text by source."""
    return docs.groupBy("source").agg(F.sum(F.length(text_or_empty())).cast("double").alias("size"))


def damped_weights(docs: DataFrame, power: float = SIZE_POWER) -> DataFrame:
    """A weight for each source: its number of characters to ``power``."""
    return source_sizes(docs).select("source", F.pow("size", F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` repeated to meet ``weights``, in random order, with the number of each ``copy``.

    All other columns are kept; a column ``copy`` is replaced. Rows of one ``doc_id``
    draw the same number. The order is random across partitions and within each, and
    the same on every run with the same ``seed``.
    """
    steps = stored(poisson_steps(source_rates(docs, weights)).withColumnRenamed("source", "of"), "copies-of-sources")
    if (steps.agg(F.sum(F.size("steps"))).first()[0] or 0) <= MOST_BROADCAST_STEPS:
        steps = F.broadcast(steps)
    doc_id = F.coalesce(F.col("doc.doc_id"), F.lit(-1))
    copies = F.size(F.filter("steps", lambda step: step < uniform(doc_id, F.lit(seed))))
    docs = docs.drop("copy").select(F.struct("*").alias("doc"))
    dealt = (
        docs.join(steps, F.col("doc.source").eqNullSafe(F.col("of")))
        .select("doc", copies.alias("copies"))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(doc_id, F.col("copy"), F.lit(seed + 1)))
    )
    return dealt.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed so that small sources appear more often than their size gives them."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, damped_weights(docs))
