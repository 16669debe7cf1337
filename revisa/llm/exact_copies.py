"""Documents whose texts are equal but for white space.

Each text is cut at places that its content chooses, so that an unchanged passage
gives the same chunks wherever it stands. A table of the distinct chunks of the corpus
gives them short identifiers and proves that no two different chunks share one. A
document is then its recipe, the ordered list of identifiers: recipes are compared and
shuffled, texts are not.

White space is space, tab, line feed, vertical tab, form feed and carriage return.
Null texts count as empty, and all empty texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, stored

#: A cut falls where this many low bits of the rolling hash are zero: 4 KB apart on average.
CUT_BITS = 12
SHORTEST_CHUNK, LONGEST_CHUNK = 1 << 10, 1 << 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of a chunk's digest that may serve as its identifier; the last is the whole SHA-256.
IDENTIFIER_BYTES = (8, 16, 32)
#: A text is common if it makes up this share of all rows, so there are no more than 1000 common
#: ones. Their groups are broadcast, but for those with very long recipes.
COMMON_SHARE = 0.001
LONGEST_BROADCAST_RECIPE = 256

_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, chosen by the 16 bytes before each."""
    if len(data) <= SHORTEST_CHUNK:
        return [len(data)]
    rolling = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
    factor = 0x9E3779B1
    for width in (1, 2, 4, 8):
        wider = rolling.copy()
        wider[width:] += rolling[:-width] * np.uint32(factor)
        rolling, factor = wider, factor * factor % (1 << 32)
    places = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1
    ends, start = [], 0
    while len(data) - start > SHORTEST_CHUNK:
        k = np.searchsorted(places, start + SHORTEST_CHUNK)
        end = min(int(places[k]) if k < len(places) else len(data), start + LONGEST_CHUNK, len(data))
        ends.append(end)
        start = end
    return ends + [len(data)] * (start < len(data))


def chunk_digests(data: bytes) -> list[bytes]:
    """The SHA-256 digests of the chunks of ``data``, in order."""
    ends = cut_points(data)
    return [hashlib.sha256(data[start:end]).digest() for start, end in zip([0, *ends], ends)]


def _without_space(text: bytes | None) -> bytes:
    return (text or b"").translate(None, WHITE_SPACE)


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_without_space(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                batch.column("length").cast(pa.int64()),
                pa.array([chunk_digests(t) for t in texts], pa.list_(pa.binary())),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            ],
            names=["doc_id", "length", "chunks", "text_sha256"],
        )


def recipe_of(texts: pa.Array) -> pa.Array:
    """The recipe of each text, from whole digests."""
    return pa.array([b"".join(chunk_digests(_without_space(t))) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def text_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``length`` in code points, digests of the ``chunks`` and of the whole of each text."""
    python_workers(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.length(text).alias("length")).mapInArrow(
        _recipes, "doc_id bigint, length bigint, chunks array<binary>, text_sha256 string"
    )


def identifier_bytes(texts: DataFrame) -> int:
    """How many bytes of their digests tell all distinct chunks of ``texts`` apart.

    Each task sends an identifier once, with the least and greatest digest that it saw
    under it; these differ exactly if two chunks share the identifier.
    """
    chunks = texts.select(F.explode("chunks").alias("digest"))
    for width in IDENTIFIER_BYTES[:-1]:
        distinct = chunks.groupBy(F.substring("digest", 1, width)).agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
        if distinct.where("a != b").isEmpty():
            return width
    return IDENTIFIER_BYTES[-1]


def group_exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, the document that stays of those with an equal text.

    The longest original text stays, of equally long ones that with the smallest
    ``doc_id``. Rows with equal ``doc_id`` and text are all marked as kept;
    :func:`drop_exact_copies` keeps one of them.
    """
    texts = stored(text_chunks(docs), "text-chunks")
    width = identifier_bytes(texts)
    recipes = texts.withColumn("recipe", F.transform("chunks", lambda digest: F.substring(digest, 1, width))).drop("chunks")
    # Aggregated before the shuffle, so a text with many copies is one row for each task.
    groups = recipes.groupBy("recipe").agg(
        F.max_by("doc_id", F.struct("length", -F.col("doc_id"))).alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    groups = stored(groups, "equal-texts")
    least = COMMON_SHARE * (groups.agg(F.sum("group_size")).first()[0] or 0)
    is_common = (F.col("group_size") >= least) & (F.size("recipe") <= LONGEST_BROADCAST_RECIPE)
    # Rows of common texts need no shuffle, which would bring all copies of one to one task.
    found = recipes.join(F.broadcast(groups.where(is_common)), "recipe", "left")
    others = found.where("group_size is null").drop("keep_id", "group_size").join(groups.where(~is_common), "recipe")
    return found.where("group_size is not null").unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as above.

    Of rows that also share their ``doc_id``, any one stays. The aggregation keeps one
    row of a group for each task before anything is shuffled.
    """
    python_workers(docs.sparkSession)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    text = F.coalesce(F.col("text"), F.lit(""))
    best = F.max_by(row, F.struct(F.length(text), -F.col("doc_id")))
    return docs.groupBy(F.arrow_udf(recipe_of, "binary")(text).alias("_recipe")).agg(best.alias("_row")).select("_row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of the corpus."""
    return group_exact_copies(read_table(spark, folder, "documents"))
