"""Nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every vector. A query walks it
best bin first: a priority queue holds the branches seen so far by their distance, and
leaves are visited in that order. How many leaves a query visits is calibrated on the
sample, where the true neighbours are known, and widened until they are found.

The sample has no room for as many leaves as a very large table needs. A leaf with more
than :data:`BLOCK` vectors therefore gets a tree of its own, fitted on and calibrated with
a sample of that leaf, whose leaves are called bins here. All of these trees are made and
used by separate tasks.

Vectors that are equal answer a query alike, with ties going to smaller ids. So of each
group of equal vectors only the few smallest ids are indexed, and equal queries are
searched once; a vector that many rows share makes no leaf large.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, stored

#: Vectors that the tree is fitted on, at most, and about as many for the tree of a large leaf.
MOST_SAMPLED = 20_000
#: Vectors of a leaf to aim at, and those of a leaf that are compared at once. A leaf is
#: compared with its queries by one matrix product, so many small leaves cost more.
LEAF = 2048
BLOCK = 8192
#: Queries of a leaf that one task receives, about, and those compared by one matrix product.
ASKED = 8192
SLICE = 512
BRANCHES = 8
#: Share of the sample's true neighbours that the visited leaves must hold.
RECALL = 0.96
#: The same for the bins of a large leaf, which lose some of what its leaf holds.
RECALL_WITHIN = 0.98
_TESTED = 400


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _k_means(vectors: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = vectors[random.choice(len(vectors), k, replace=False)]
    for _ in range(12):
        nearest = (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres, (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)


class KMeansTree:
    """Nodes with the centres of their branches; a branch is a node or a numbered leaf."""

    def __init__(self, sample: np.ndarray, leaf: int):
        self.centres: list[np.ndarray] = []
        self.branches: list[list[int]] = []
        self.n_leaves = 0
        self.visits = 1
        self.root = self._grow(sample, max(leaf, 1), np.random.default_rng(0))

    def _grow(self, vectors: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        """The number of a new node, or -1 - the number of a new leaf."""
        if len(vectors) > max(leaf, BRANCHES):
            centres, nearest = _k_means(vectors, BRANCHES, random)
            if np.bincount(nearest).max() < len(vectors):
                node = len(self.centres)
                self.centres.append(centres)
                self.branches.append([])
                self.branches[node] = [self._grow(vectors[nearest == k], leaf, random) for k in range(BRANCHES)]
                return node
        self.n_leaves += 1
        return -self.n_leaves

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls in."""
        at = np.full(len(vectors), self.root)
        while (inner := np.flatnonzero(at >= 0)).size:
            for node in np.unique(at[inner]):
                own = inner[at[inner] == node]
                centres = self.centres[node]
                nearest = (vectors[own] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
                at[own] = np.array(self.branches[node])[nearest]
        return -1 - at

    def leaves(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, branch = heapq.heappop(queue)
            if branch < 0:
                yield -1 - branch
                continue
            distances = ((self.centres[branch] - vector) ** 2).sum(1).tolist()
            for item in zip(distances, self.branches[branch]):
                heapq.heappush(queue, item)

    def calibrate(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Visit as many leaves as hold the share ``recall`` of the ``k`` true neighbours in the sample."""
        tested = sample[:: max(1, len(sample) // _TESTED)]
        leaf, needed = self.leaf_of(sample), []
        for vector, near in zip(tested, np.argsort(-(tested @ sample.T), axis=1)[:, : k + 1]):
            order = {leaf: n for n, leaf in enumerate(self.leaves(vector), 1)}
            needed.extend(order[of] for of in leaf[near[1:]])
        self.visits = int(np.quantile(needed, recall, method="higher")) if needed else self.n_leaves

    def visited(self, vector: np.ndarray, sizes: dict[int, int], k: int) -> list[int]:
        """The leaves to search for ``k`` neighbours: more than calibrated if those hold too few."""
        found, held = [], 0
        for leaf in self.leaves(vector):
            if len(found) >= self.visits and held >= k:
                break
            if size := sizes.get(leaf, 0):
                held += size
            found.append(leaf)
        return found


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for a vector wherever it stands."""
    lengths = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / lengths


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(vectors):
        ids, own = vectors.vec_id.to_numpy(), np.stack(vectors.vector).astype(float)
        units = _unit(own).T
        for begin in range(0, len(queries), SLICE):
            some = queries.iloc[begin : begin + SLICE]
            asked = np.stack(some.vector).astype(float)
            rough = _unit(asked) @ units
            last = np.partition(rough, -min(k, len(own)), axis=1)[:, -min(k, len(own))]
            for query, of, row, least in zip(some["query"], asked, rough, last):
                # Near ties are measured again, so that equal vectors tie exactly.
                close = np.flatnonzero(row >= least - 1e-9)
                scores = cosines(of, own[close])
                best = np.lexsort((ids[close], -scores))[:k]
                found.append((np.full(len(best), query), ids[close][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
    return pd.DataFrame(dict(zip(("query", "vec_id", "score"), columns)))


def _dealt(sizes: dict[int, int], most: int) -> Column:
    """Into how many groups of about ``most`` rows each leaf is dealt."""
    groups = F.create_map(*(F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // most))))
    return F.coalesce(groups[F.col("leaf")], F.lit(0)) if sizes else F.lit(0)


def _trees_of(leaves: DataFrame, sizes: dict[int, int], k: int) -> DataFrame:
    """A calibrated ``tree`` for each ``leaf`` of ``leaves``, from a sample of its vectors."""

    def grow(sample: pd.DataFrame) -> pd.DataFrame:
        leaf, points = int(sample.leaf.iloc[0]), _unit(np.stack(sample.vector))
        tree = KMeansTree(points, max(8, LEAF * len(points) // sizes[leaf]))
        tree.calibrate(points, k, RECALL_WITHIN)
        return pd.DataFrame({"leaf": [leaf], "tree": [pickle.dumps(tree)]})

    # One in so many vectors of a leaf, by the hash of the id.
    sampled = leaves.where(F.pmod(F.xxhash64("id", F.lit(1)), _dealt(sizes, MOST_SAMPLED)) == 0)
    return stored(sampled.groupBy("leaf").applyInPandas(grow, "leaf int, tree binary"), "leaf-trees")


def _in_bins(
    rows: DataFrame, trees: DataFrame, counts: dict[int, int], choose: Callable[[KMeansTree, np.ndarray], list]
) -> DataFrame:
    """``rows`` (``leaf``, ``id``, ``vector``) once for each ``bin`` that ``choose`` finds in the tree of their leaf.

    ``counts`` has the number of rows of each leaf; a task receives a block of them.
    """

    def place(own: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return own.assign(bins=[])[["leaf", "id", "vector", "bins"]]
        found = choose(pickle.loads(trees.tree.iloc[0]), _unit(np.stack(own.vector)))
        return own[["leaf", "id", "vector"]].assign(bins=found)

    parts = _dealt(counts, BLOCK)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    trees = trees.where(parts > 0).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    found = rows.groupBy("leaf", "part").cogroup(trees.groupBy("leaf", "part"))
    found = found.applyInPandas(place, "leaf int, id bigint, vector array<double>, bins array<int>")
    return found.select("leaf", "id", "vector", F.explode("bins").alias("bin"))


def _rows_by_leaf(rows: DataFrame) -> dict[int, int]:
    return {row.leaf: row["count"] for row in rows.groupBy("leaf").count().collect()}


def _split_large_leaves(placed: DataFrame, asked: DataFrame, sizes: dict[int, int], k: int) -> tuple[DataFrame, DataFrame]:
    """``placed`` vectors and ``asked`` queries (``leaf``, ``id``, ``vector``) with their ``bin``, 0 in other leaves."""
    large = {leaf: size for leaf, size in sizes.items() if size > BLOCK}
    whole = [rows.withColumn("bin", F.lit(0)) for rows in (placed, asked)]
    if not large:
        return whole[0], whole[1]
    is_large = F.col("leaf").isin(list(large))
    trees = _trees_of(placed.where(is_large), large, k)
    visits = {leaf: n for leaf, n in _rows_by_leaf(asked).items() if leaf in large}
    held = _in_bins(placed.where(is_large), trees, large, lambda tree, units: [[leaf] for leaf in tree.leaf_of(units)])
    sought = _in_bins(
        asked.where(is_large), trees, visits, lambda tree, units: [list(islice(tree.leaves(u), tree.visits)) for u in units]
    )
    held, sought = (rows.where(~is_large).unionByName(split) for rows, split in zip(whole, (held, sought)))
    return stored(held, "bins"), stored(sought, "bin-visits")


def _largest_bins(rows: DataFrame) -> dict[int, int]:
    """By leaf, the number of rows in its largest bin."""
    bins = rows.groupBy("leaf", "bin").count().groupBy("leaf").agg(F.max("count").alias("most"))
    return {row.leaf: row.most for row in bins.collect()}


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, most_asked: int = ASKED) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (``vec_id``, ``embedding``) to each of ``queries``.

    ``queries`` has the same columns; a query is no neighbour of its own id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine. Vectors that are
    null or zero, that hold null or non-finite components or that differ in length from
    most take no part. Rows without an id take no part either. A task compares about
    ``most_asked`` queries with a block of a leaf.
    """
    spark = vectors.sparkSession
    python_workers(spark)
    embedding = F.col("embedding").cast("array<double>")
    size = vectors.agg(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")))).first()[0] or 0

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), embedding.alias("vector"))
        rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") == size) & finite)
        rows = rows.where(F.exists("vector", lambda x: x != 0))
        return rows.withColumn("same", F.struct(F.xxhash64("vector"), F.hash("vector"))).dropDuplicates(["vec_id"])

    order = Window.partitionBy("same").orderBy("vec_id")
    kept = stored(usable(vectors).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1), "vectors")
    sample = kept.where("n = 1").orderBy(F.xxhash64("vec_id")).limit(MOST_SAMPLED).select("vector").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    points = _unit(np.stack(sample.vector))
    tree = KMeansTree(points, max(8, LEAF * len(points) // kept.count()))
    tree.calibrate(points, k, RECALL)
    sent = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("vector").values.to_numpy().reshape(batch.num_rows, -1)
                leaf = pa.array(sent.value.leaf_of(_unit(own)), pa.int32())
                yield pa.RecordBatch.from_arrays([leaf, *batch.columns], names=["leaf", "id", "vector"])

    placed = stored(kept.select("vec_id", "vector").mapInArrow(place, "leaf int, id bigint, vector array<double>"), "leaves")
    sizes = _rows_by_leaf(placed)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vector in batch.vector:
                leaves = sent.value.visited(_unit(vector[None])[0], sizes, k + 1)
                found.append([leaf for leaf in leaves if leaf in sizes])
            yield batch.assign(leaves=found)

    asked = stored(usable(queries), "queries")
    # Equal queries are searched once, under the smallest of their ids.
    leaders = asked.withColumn("n", F.row_number().over(order)).where("n = 1").select("same", F.col("vec_id").alias("query"), "vector")
    walked = leaders.select("query", "vector").mapInPandas(walk, "query bigint, vector array<double>, leaves array<int>")
    walked = stored(walked, "visits").select(F.explode("leaves").alias("leaf"), F.col("query").alias("id"), "vector")
    placed, walked = _split_large_leaves(placed, walked, sizes, k)
    # Every group of a bin's queries meets every block of its vectors.
    blocks, groups = _dealt(_largest_bins(placed), BLOCK), _dealt(_largest_bins(walked), most_asked)
    walked = walked.withColumnRenamed("id", "query").withColumn("asked", F.pmod(F.xxhash64("query"), groups).cast("int"))
    walked = walked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.withColumnRenamed("id", "vec_id").withColumn("groups", groups).where("groups > 0")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    placed = placed.withColumn("asked", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    found = (
        walked.groupBy("leaf", "bin", "block", "asked")
        .cogroup(placed.groupBy("leaf", "bin", "block", "asked"))
        .applyInPandas(lambda q, v: _nearest(q, v, k + 1), "query bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    found = found.join(leaders.select("same", "query"), "query").drop("query")
    found = asked.select(F.col("vec_id").alias("query_id"), "same").join(found, "same").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
