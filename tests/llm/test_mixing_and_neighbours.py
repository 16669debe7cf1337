"""Source mixing and neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from revisa.llm import mixing, neighbours
from revisa.llm.mixing import mix_sources, poisson_steps
from revisa.llm.neighbours import SLICE, _nearest, cosines, nearest_neighbours


def test_poisson_steps(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 4.0), (None, 900.0), ("c", 40_000.0)], "source string, rate double")
    found = {row.source: row.steps for row in poisson_steps(rates).collect()}
    assert len(found) == 4
    for source, rate in rates.collect():
        steps = found[source]
        log_p = [k * math.log(rate) - rate - math.lgamma(k + 1) for k in range(len(steps))]
        assert np.allclose(steps, np.cumsum(np.exp(log_p)), atol=1e-9)
        assert steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark, corpus):
    docs = corpus(["ten chars."] * 6000 + [None])
    weights = spark.createDataFrame([("src0", 3.0), ("src1", 1.0), ("absent", 5.0), ("src0", None)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    share = mixed.groupBy("source").count().toPandas().set_index("source")["count"]
    assert abs(share["src0"] / share.sum() - 0.75) < 0.03 and abs(share.sum() / 6000 - 1) < 0.05
    ids = [r.doc_id for r in mixed.collect()]
    assert ids == [r.doc_id for r in mix_sources(docs, weights).collect()] and ids != sorted(ids)


def test_distributions_too_long_to_broadcast_give_the_same_copies(spark, corpus, monkeypatch):
    docs = corpus(["some text"] * 50)
    weights = spark.createDataFrame([("src0", 3.0), ("src1", 1.0)], "source string, weight double")
    whole = mix_sources(docs, weights).collect()
    monkeypatch.setattr(mixing, "MOST_BROADCAST_STEPS", 0)
    assert whole and sorted(whole) == sorted(mix_sources(docs, weights).collect())


def test_mixing_without_weights_or_documents(spark, corpus):
    weights = spark.createDataFrame([("src0", float("nan")), ("src1", -1.0)], "source string, weight double")
    assert mix_sources(corpus(["a", "b"]), weights).count() == 0
    assert mix_sources(corpus([]), weights).count() == 0


def test_neighbours_reach_their_recall(spark):
    points = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    points[100:900] = points[7]  # one vector that many rows share
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [math.nan] * 16), (5150, [1.0, None] * 8), (5200, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 50))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = cosines(points[query].astype(float), points.astype(float))
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len(set(best) & set(own.vec_id))
        assert list(own.sort_values("rank").score) == sorted(own.score, reverse=True) == list(np.sort(scores[own.vec_id])[::-1])
        if 100 <= query < 900:
            assert list(own.sort_values("rank").vec_id) == [7, *(k for k in range(100, 105) if k != query)][:5]
    assert hits >= 0.9 * 5 * 60


def test_queries_of_a_leaf_are_dealt_into_groups_and_slices(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(1500, 8))
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    queries = vectors.where("vec_id % 5 = 0")
    whole, dealt = (nearest_neighbours(vectors, queries, 5, most).orderBy("query_id", "rank").collect() for most in (10**6, 20))
    assert whole == dealt and len(whole) == 5 * 300
    frames = pd.DataFrame({"query": range(1200), "vector": list(points[:1200])}), pd.DataFrame({"vec_id": range(1500), "vector": list(points)})
    sizes = []
    partition = np.partition
    monkeypatch.setattr(np, "partition", lambda rough, *a, **b: sizes.append(len(rough)) or partition(rough, *a, **b))
    found = _nearest(*frames, 1)
    assert found.vec_id.tolist() == list(range(1200)) and max(sizes) <= SLICE


def test_large_leaves_are_split_again(spark, monkeypatch):
    random = np.random.default_rng(4)
    points = random.normal(size=(60, 12))[random.integers(0, 60, 8000)] + random.normal(size=(8000, 12)) / 2
    points[:2000] = points[0] * np.arange(1, 2001)[:, None]  # one direction, which no tree can split
    for name, value in {"MOST_SAMPLED": 400, "LEAF": 50, "BLOCK": 200}.items():
        monkeypatch.setattr(neighbours, name, value)
    split, compared = neighbours._split_large_leaves, {}

    def spy(*args):
        compared["held"], compared["sought"] = split(*args)
        return compared["held"], compared["sought"]

    monkeypatch.setattr(neighbours, "_split_large_leaves", spy)
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 40 = 0")).toPandas()
    sizes = compared["held"].where("id >= 2000").groupBy("leaf", "bin").count().toPandas()["count"]
    assert compared["held"].count() == 8000 and len(sizes) > 60 and sizes.max() <= 400
    assert compared["sought"].where("id >= 2000").groupBy("id").count().toPandas()["count"].mean() < len(sizes) / 2
    hits = total = 0
    for query, own in found.groupby("query_id"):
        scores = cosines(points[query], points)
        scores[query] = -2
        hits += (own.score.to_numpy() >= np.sort(scores)[-5] - 1e-12).sum()
        total += 5
    assert total == 5 * 200 and hits >= 0.9 * total


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
