"""Documents with nearly the same word shingles, joined by shingle-set similarity.

Two documents link when their sets' intersection is at least a given share of their
union. Every link is found, without comparing all documents or all copies:

1. Shingles are ordered from rare to frequent, by counts over all texts.
2. Documents with equal sets form a class, represented by its smallest id.
3. Linked sets share one of their first shingles (prefix filter). A shingle that only
   two classes have among their first makes them a candidate pair.
4. Classes with a more frequent shingle among their first extend the prefix to the
   whole set and are indexed by combinations of shingles instead. The shingles are
   dealt into more parts than two linked sets can have differences, and the parts with
   the rarest shingles are indexed, so many that linked sets share one. Classes that
   agree in a part are compared with the smallest of them.
5. Each set has a sketch of fixed size that bounds from below in how many shingles two
   sets differ. Pairs that can link by their sketches are verified on their whole sets.
6. Classes that agree in a part and are not yet connected are left to compare with each
   other. Their join tests the sketches, so that a large group of loose variants yields
   few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, stored
from revisa.llm.graph import components

#: Ids that are sent to every task, at most, to pick documents; more are joined by shuffle.
MOST_BROADCAST_IDS = 1_000_000
#: Shingles are counted in 2 ** COUNTER_BITS counters; more tell rare from frequent in larger corpora.
COUNTER_BITS = 18
#: A set's sketch has 64 times as many bits; more tell longer texts apart.
SKETCH_WORDS = 24
_SKETCH = ["size", *(f"bits{k}" for k in range(SKETCH_WORDS))]
#: Classes that agree in a part are compared with so many of them in one group, about.
BLOCK = 1000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 56
_HASH = (1 << _HASH_BITS) - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


_BYTES = np.arange(256, dtype=np.uint8)
_IN_WORD = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
_BYTE_VALUES = _mixed(_mixed(_BYTES.astype(np.uint64) + np.uint64(1)))


@lru_cache(4)
def _powers(bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, _MIX))


def _word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of ``text``: each byte's value times a power for its place in the word."""
    data = np.frombuffer(text.lower(), np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    values = _BYTE_VALUES[data[inside]] * _powers(int(lengths.max()).bit_length())[places]
    return _mixed(np.add.reduceat(values, starts))


def _shingles(text: bytes, words: int) -> np.ndarray:
    """64-bit hashes of the shingles of ``text``, in its order; all of a shorter text is one."""
    values = _word_hashes(text)
    if not len(values):
        return values
    words = min(words, len(values))
    shingles = np.full(len(values) - words + 1, words, np.uint64)
    for k in range(words):
        shingles = _mixed(shingles + values[k : len(values) - words + 1 + k])
    return shingles


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """For each counter, the frequency of its shingles in all of ``docs``, from 0 to 127.

    A step is a fifth more. Only the fixed number of counters reaches the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            found = [_shingles(text, words) for text in _texts(batch)]
            counts += np.bincount(_counter(np.concatenate([*found, np.zeros(0, np.uint64)])), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    totals = docs.select("text").mapInArrow(counted, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    totals = totals.toArrow()
    frequencies = np.zeros(1 << COUNTER_BITS, np.uint8)
    frequencies[totals["counter"].to_numpy()] = np.minimum(4 * np.log2(totals["n"].to_numpy()), 127)
    return frequencies


def shingle_set(text: bytes, words: int, frequencies: np.ndarray) -> np.ndarray:
    """The distinct shingles of ``text``, rare ones first: the frequency in the high bits, then the hash."""
    shingles = _shingles(text, words)
    ranks = frequencies[_counter(shingles)].astype(np.int64) << _HASH_BITS
    return np.unique(ranks | (shingles.view(np.int64) & _HASH))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of ``shingles`` falls on it.

    A shingle that only one of two sets has flips one bit, so the sets differ in at
    least as many shingles as their sketches in bits.
    """
    fallen = np.bincount((shingles & _HASH) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((fallen & 1).astype(bool)).view(np.int64)


def may_link(first: str, second: str, percent: int) -> Column:
    """Whether the sketches of two sets allow a link; ``first`` and ``second`` begin the names of their columns."""
    differing = " + ".join(f"bit_count({first}bits{k} ^ {second}bits{k})" for k in range(SKETCH_WORDS))
    m, n = f"{first}size", f"{second}size"
    alike = f"100 * least({m}, {n}) >= {percent} * greatest({m}, {n})"
    return F.expr(f"{alike} and {100 + percent} * ({differing}) <= {100 - percent} * ({m} + {n})")


def prefix_length(size: int, percent: int) -> int:
    """So many first shingles of a set cannot all be missing from a linked set."""
    return size - -(-percent * size // 100) + 1


def size_levels(largest: int, percent: int) -> list[int]:
    """Lower ends of size ranges such that linked sets lie in the same or neighbouring ranges."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return [*ends, ends[-1] * 100 // percent + 1]


def combinations(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of the parts of a set with the rarest shingles; two linked sets have one in common.

    A set is dealt out once for its own range of sizes and once for the next. Of two
    linked sets all parts but ``differences`` are equal, so the first ``differences + 1``
    in an order that both follow have one in common. Empty parts come last.
    """
    ends = size_levels(len(shingles), percent)
    level = int(np.searchsorted(ends, len(shingles), "right")) - 1
    signatures = []
    for k in (level, level + 1):
        differences = 2 * (ends[k + 1] - 1) * (100 - percent) // (100 + percent)
        parts = differences + differences // 2 + 1
        part = ((shingles & _HASH) >> 17) % parts
        # Small integers are sorted by their digits.
        order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
        present, starts = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(_mixed(shingles.view(np.uint64)[order]), starts)
        hashed = _mixed(sums + _mixed((present + (k << 32)).astype(np.uint64))).view(np.int64) & _HASH
        rarest = np.minimum.reduceat(shingles[order], starts) >> _HASH_BITS
        signatures.append(np.sort(rarest << _HASH_BITS | hashed)[: differences + 1])
        if len(present) <= differences:
            empty = np.setdiff1d(np.arange(parts), present)[: differences + 1 - len(present)]
            signatures.append(-1 - (empty + (k << 32)))
    return np.concatenate(signatures)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _pick(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids`` (one column ``id``), one for each."""
    ids = stored(ids, "picked-ids").withColumnRenamed("id", "doc_id")
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids, "doc_id", "left_semi")


def _whole_sets(docs: DataFrame, ids: DataFrame, words: int, frequencies: np.ndarray) -> DataFrame:
    """``id`` and ``shingles`` of the documents whose id is among ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, words, frequencies) for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(found)], names=["id", "shingles"])

    picked = _pick(docs, ids).select("doc_id", "text")
    return stored(picked.mapInArrow(sets, "id bigint, shingles array<bigint>"), "shingle-sets")


def _sketches(classes: DataFrame, begin: str) -> DataFrame:
    """``id`` and sketch of each class; the names of all columns begin with ``begin``."""
    return classes.select(*(F.col(name).alias(begin + name) for name in ("id", *_SKETCH)))


def _still_apart(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that agree in a part, are not connected and may yet link.

    ``placed`` has ``signature``, ``id`` and ``component``. Large groups are dealt out in blocks.
    """
    split = placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    placed = placed.join(split.where("low < high").select("signature", "blocks"), "signature")
    placed = stored(placed.join(_sketches(classes, ""), "id"), "split-parts")
    other = placed.select("signature", "blocks", *(F.col(name).alias(f"other_{name}") for name in ("id", "component", *_SKETCH)))
    # The work grows with pairs, not bytes, so the number of tasks is fixed here.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).repartition(tasks, "signature", "block")
    other = other.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).repartition(tasks, "signature", "block")
    apart = placed.drop("blocks").join(other.drop("blocks").hint("merge"), ["signature", "block"])
    apart = apart.where("component < other_component").where(may_link("", "other_", percent))
    return apart.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _verified(
    docs: DataFrame, pairs: DataFrame, classes: DataFrame, words: int, percent: int, frequencies: np.ndarray
) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: ids of classes) that link."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, keep = batch.column("x"), batch.column("y"), []
            for k in range(batch.num_rows):
                x, y = first[k].values.to_numpy(), second[k].values.to_numpy()
                common = len(np.intersect1d(x, y, True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = pairs.join(_sketches(classes, "x_"), F.col("a") == F.col("x_id")).join(_sketches(classes, "y_"), F.col("b") == F.col("y_id"))
    near = stored(near.where(may_link("x_", "y_", percent)).select("a", "b"), "near-pairs")
    ids = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    whole = _whole_sets(docs, ids, words, frequencies)
    near = near.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
    return stored(near.mapInArrow(linked, "a bigint, b bigint"), "links")


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Documents link when the shingles of ``words`` words that they share are at least
    ``percent`` % of those that either has. ``component_id`` is the smallest id that a
    document reaches by links, its own included. Words are lower-cased (A to Z) and
    parted by ASCII white space; a text with fewer words is one shingle. A text without
    words links with nothing. Ids must not repeat with different texts; rows without an
    id have no component.
    """
    python_workers(docs.sparkSession)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, words, frequencies) for text in _texts(batch)]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in found], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                _lists([s[: prefix_length(len(s), percent)] for s in found]),
                *np.array([sketch(s) for s in found], np.int64).reshape(-1, SKETCH_WORDS).T,
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "size", "digest", "first", *_SKETCH[1:]])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [combinations(shingle_set(text, words, frequencies), percent) for text in _texts(batch)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in found])
            signatures = np.concatenate([*found, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(signatures), pa.array(ids, pa.int64())], names=["signature", "id"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    frequencies = shingle_frequencies(docs, words)
    schema = ", ".join(["doc_id bigint, size bigint, digest binary, first array<bigint>", *(f"{name} bigint" for name in _SKETCH[1:])])
    sets = stored(docs.mapInArrow(first_shingles, schema), "first-shingles")
    classes = (
        sets.where("size > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *(F.first(name).alias(name) for name in ("first", *_SKETCH)))
    )
    classes = stored(classes, "shingle-classes")

    postings = classes.select("id", F.explode("first").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
    shared = stored(shared.where("n > 1"), "shared-shingles")
    frequent = postings.join(shared.where("n > 2").select("shingle"), "shingle", "left_semi").select("id").distinct()

    parts = stored(_pick(docs, frequent).mapInArrow(indexed, "signature bigint, id bigint"), "shingle-parts")
    agreeing = parts.groupBy("signature").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    agreeing = stored(parts.join(agreeing.select("signature", "a"), "signature"), "agreeing-parts")
    pairs = shared.where("n = 2").select("a", "b").union(agreeing.where("a < id").select("a", "id")).distinct()
    links = _verified(docs, pairs, classes, words, percent, frequencies)
    groups = components(links)

    # Left to compare: classes that agree in a part but are not connected so far.
    placed = agreeing.join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("signature", "id", F.coalesce("component", "id").alias("component"))
    apart = _still_apart(placed, classes, percent).join(pairs, ["a", "b"], "left_anti")
    rest = _verified(docs, apart, classes, words, percent, frequencies)
    groups = components(links.union(rest)) if rest.take(1) else groups

    found = classes.select("digest", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("digest", F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    joined = sets.select("doc_id", "size", "digest").join(found, "digest", "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Rows without an id and texts without words stay.
    """
    copies = group_near_copies(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles of four words."""
    return group_near_copies(read_table(spark, folder, "documents"), words=4, percent=85)
