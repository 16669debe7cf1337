"""Toxicity of whole texts by two Kneser-Ney character models, toxic and ordinary.

Each model gives the probability of a letter after the letters before it in its word.
Both take what they have not seen from one distribution: in how many different contexts
of the whole corpus a letter follows the two before it. So a rare inflection of an abusive word still scores by the stem it shares
with known ones, and ordinary rare words cancel out.

The log-likelihoods of the two models are compared for each word and normalised by
length, over the whole text and over its most toxic stretches. A logistic curve,
fitted on labelled documents that the models have not counted, turns them into a
score between 0 and 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, text_or_empty

#: Letters that a probability depends on, itself included.
ORDER = 6
#: Labelled documents of each class that the models learn from, at most.
MOST_LABELLED = 10_000
DISCOUNT = 0.75
#: Consecutive words in a stretch.
STRETCHES = (1, 8)

#: Words whose ratio a worker remembers, and words it counts before passing them on.
MOST_REMEMBERED = 500_000

_CODES = 128  # letter codes: 0 ends a word, 1 to 26 are Latin letters, the rest other letters
_SHARED_ORDER = 3
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter, it and those before it in its word as one number; where words start.

    A word's end counts as a letter, so that endings have a probability.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    points = np.frombuffer("".join(f"{w} " for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    latin = (points >= 97) & (points <= 122)
    codes = np.where(latin, points - 96, 27 + points % (_CODES - 27))
    codes[starts + lengths - 1] = 0
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    packed = codes.copy()
    for back in range(1, ORDER):
        packed[back:] |= np.where(place[back:] >= back, codes[:-back], 0) << (7 * back)
    # Marks a word's beginning, so that it differs from letters further inside.
    return packed | np.where(place < ORDER - 1, place + 1, 0) << (7 * ORDER), starts


def _sequence_counts(words: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
    packed, starts = letter_sequences(list(words))
    lengths = np.diff(np.append(starts, len(packed)))
    counts = np.repeat(np.fromiter(words.values(), np.int64, len(words)), lengths)
    sequences, of = np.unique(packed, return_inverse=True)
    return sequences, np.bincount(of, counts, len(sequences)).astype(np.int64)


def _seen_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different letter sequences of all texts; some come more than once."""
    words: set[str] = set()

    def seen() -> pa.RecordBatch:
        sequences = np.unique(letter_sequences(list(words))[0])
        words.clear()
        return pa.RecordBatch.from_arrays([pa.array(sequences, pa.int64())], names=["sequence"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            words.update(words_of(text))
            if len(words) > MOST_REMEMBERED:
                yield seen()
    yield seen()


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of sequences by class; a word counts once for each document."""
    for batch in batches:
        words: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words[toxic].update(set(words_of(text)))
        for toxic in (0, 1):
            sequences, counts = _sequence_counts(words[toxic])
            columns = [sequences, counts * (1 - toxic), counts * toxic]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["sequence", "ordinary", "toxic"])


class ToxicityModel:
    """Log-likelihood ratios of letter sequences, and the curve that turns texts into scores."""

    def __init__(self, sequences: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, shared: np.ndarray):
        order = np.argsort(sequences)
        sequences, counts = sequences[order], (ordinary[order], toxic[order])
        contexts, of = np.unique(sequences >> 7, return_inverse=True)
        backoff = shared[sequences % len(shared)]
        logs, unseen = [], []
        for count in counts:
            total = np.bincount(of, count, len(contexts)) + 1.0
            kinds = np.bincount(of, count > 0, len(contexts))
            # One imaginary letter in each context keeps both models defined everywhere.
            left = (DISCOUNT * kinds + 1.0) / total
            logs.append(np.log(np.maximum(count - DISCOUNT, 0) / total[of] + left[of] * backoff))
            unseen.append(np.log(left))
        self.sequences, self.ratios = sequences, (logs[1] - logs[0]).astype(np.float32)
        self.contexts, self.context_ratios = contexts, (unseen[1] - unseen[0]).astype(np.float32)
        self.weights = np.zeros(2 + len(STRETCHES))
        self._known: dict[str, float] = {}

    def _ratios(self, packed: np.ndarray) -> np.ndarray:
        """log(toxic / ordinary) of each letter; what neither model knows depends on its context alone."""
        ratios = np.zeros(len(packed), np.float32)
        if not len(self.sequences):
            return ratios
        at = np.minimum(np.searchsorted(self.sequences, packed), len(self.sequences) - 1)
        known = self.sequences[at] == packed
        ratios[known] = self.ratios[at[known]]
        rest = packed[~known] >> 7
        at = np.minimum(np.searchsorted(self.contexts, rest), len(self.contexts) - 1)
        ratios[~known] = np.where(self.contexts[at] == rest, self.context_ratios[at], 0)
        return ratios

    def _word_ratios(self, texts: list[list[str]]) -> dict[str, float]:
        """log(toxic / ordinary) of all words of ``texts``; most are remembered from earlier texts."""
        if len(self._known) > MOST_REMEMBERED:
            self._known.clear()
        new = list(set().union(*texts).difference(self._known))
        if new:
            packed, starts = letter_sequences(new)
            self._known.update(zip(new, np.add.reduceat(self._ratios(packed).astype(float), starts).tolist()))
        return self._known

    def features(self, texts: list[str]) -> np.ndarray:
        """1, the mean ratio of a word, and the highest mean in a stretch of each length."""
        rows = np.zeros((len(texts), 2 + len(STRETCHES)))
        rows[:, 0] = 1
        found = [words_of(text) for text in texts]
        known = self._word_ratios(found)
        for row, words in zip(rows, found):
            if words:
                ratios = np.fromiter(map(known.__getitem__, words), float, len(words))
                sums = np.concatenate(([0.0], np.cumsum(ratios)))
                row[1] = ratios.mean()
                for k, length in enumerate(STRETCHES, 2):
                    length = min(length, len(words))
                    row[k] = (sums[length:] - sums[:-length]).max() / length
        return rows

    def calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve by Newton's method, lightly regularised."""
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
            slope = features.T @ (toxic - p) - 0.1 * self.weights
            bend = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(self.weights))
            self.weights = self.weights + np.clip(np.linalg.solve(bend, slope), -2, 2)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Documents whose labels are never learnt from: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _sampled_labels(labels: DataFrame) -> DataFrame:
    """Up to :data:`MOST_LABELLED` labelled ids of each class, in the order of a hash."""
    labels = labels.where(~is_held_out() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id", F.lit(5))
    of_class = [labels.where(F.col("toxic") == k).distinct().orderBy(order).limit(MOST_LABELLED) for k in (0, 1)]
    return of_class[0].union(of_class[1]).withColumn("calibrates", order % 4 == 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    Labels of held-out documents are not read. Without usable labels every text gets
    the same score.
    """
    spark = docs.sparkSession
    python_workers(spark)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    contexts = texts.select("text").mapInArrow(_seen_sequences, "sequence bigint").distinct()
    rows = contexts.groupBy((F.col("sequence") % _CODES**_SHARED_ORDER).alias("sequence")).agg(F.count("*").alias("n")).toPandas()
    shared = np.full(_CODES**_SHARED_ORDER, 0.5)
    shared[rows.sequence] += rows.n
    shared = (shared.reshape(-1, _CODES) / shared.reshape(-1, _CODES).sum(1, keepdims=True)).ravel()

    # Broadcast: at most twice MOST_LABELLED ids.
    labelled = texts.join(F.broadcast(_sampled_labels(labels)), "doc_id")
    counted = (
        labelled.where("not calibrates")
        .select("text", "toxic")
        .mapInArrow(_count_labelled, "sequence bigint, ordinary bigint, toxic bigint")
        .groupBy("sequence")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toPandas()
    )
    model = ToxicityModel(*(counted[c].to_numpy() for c in ("sequence", "ordinary", "toxic")), shared)

    sent = spark.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = sent.value.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(features)), batch.column("toxic")], names=["x", "toxic"])

    rows = labelled.where("calibrates").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.mapInArrow(measured, "x array<double>, toxic int").toPandas()
    if len(rows):
        model.calibrate(np.stack(rows.x), rows.toxic.to_numpy())
    return model


def toxicity_score(model: ToxicityModel, spark: SparkSession) -> Column:
    """The score of column ``text`` by ``model``; null and empty texts score as texts without words."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts.to_pylist()))

    return score(text_or_empty())


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more.

    All stay if ``labels`` do not show both toxic and ordinary documents. Null and empty texts stay
    as ordinary ones do; repeated rows share their fate.
    """
    # At most MOST_LABELLED ids of each class.
    known = docs.select("doc_id").join(F.broadcast(_sampled_labels(labels)), "doc_id")
    if known.select("toxic").distinct().count() < 2:
        return docs
    return docs.where(toxicity_score(fit_toxicity(docs, labels), docs.sparkSession) < 0.5)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score(model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
