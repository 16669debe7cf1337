"""The language of whole texts, by a string kernel.

Two texts are alike by the letter sequences of one to three letters that both contain, whatever
their number (a blended-spectrum presence kernel, normalised). Comparing a text with all
labelled ones would be slow, so it is compared with a few landmarks (the Nyström method). Kernel
ridge regression learns one weight for each landmark and language, one language against the
rest. As the kernel is a product of presence vectors, weights and landmarks fold into one matrix
of sequences by languages, and a batch of texts is scored by one product with it.

Letters other than a-z share 37 codes; within Latin-1 each has its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, text_or_empty

#: Labelled documents of each language that are learnt from, at most, and landmarks among all of them.
MOST_LABELLED, LANDMARKS = 500, 128
RIDGE = 0.01
UNKNOWN = "und"

_CODES = 64  # 0 is a gap, 1 to 26 are Latin letters, the rest other letters
_SEQUENCES = _CODES + _CODES**2 + _CODES**3
_TEXTS_AT_ONCE = 32
_LAST_LETTER = 0x323B0


@cache
def _letter_codes() -> np.ndarray:
    """The code of every character; capitals have that of their small letter."""
    codes = np.zeros(_LAST_LETTER + 1, np.int64)
    for point in range(_LAST_LETTER):
        if chr(point).isalpha():
            small = ord(chr(point).lower()[0])
            codes[point] = small - 96 if 97 <= small <= 122 else 27 + small % (_CODES - 27)
    return codes


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text with 1 for every letter sequence in it; all zeros without letters."""
    table = _letter_codes()
    found = np.zeros((len(texts), _SEQUENCES), np.float32)
    for row, text in zip(found, texts):
        points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
        codes = table[np.minimum(points, _LAST_LETTER)]
        codes = codes[(codes > 0) | (np.append(codes[1:], 0) > 0)]
        if len(codes):
            codes = np.append(codes, 0)
            pairs = codes[:-1] * _CODES + codes[1:]
            row[codes] = 1
            row[_CODES + pairs] = 1
            row[_CODES + _CODES**2 + pairs[:-1] * _CODES + codes[2:]] = 1
    return found


def _normalised(products: np.ndarray, found: np.ndarray) -> np.ndarray:
    return products / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


class LanguageModel:
    """Weights of letter sequences for each language."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights.astype(np.float32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score; ``und`` and 0 without letters."""
        names, scores = [], np.zeros(len(texts))
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            found = presence(texts[start : start + _TEXTS_AT_ONCE])
            if not self.languages:
                names += [UNKNOWN] * len(found)
                continue
            products = _normalised(found @ self.weights, found)
            best = products.argmax(1)
            has_letters = found[:, 1:_CODES].any(1)
            names += [self.languages[k] if known else UNKNOWN for k, known in zip(best, has_letters)]
            scores[start : start + len(found)] = np.where(has_letters, products.max(1).clip(0, 1), 0)
        return names, scores


def is_held_out() -> Column:
    """Documents that are never learnt from: a quarter, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the documents of ``docs`` that are not held out.

    Up to :data:`MOST_LABELLED` documents of each language are taken in the order of a hash.
    Rows without language, id or text are not learnt from.
    """
    spark = docs.sparkSession
    python_workers(spark)
    usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull()
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(13)), "doc_id")
    place = docs.where(usable & ~is_held_out()).select("doc_id", "lang", F.row_number().over(first).alias("place"))
    chosen = place.where(F.col("place") <= MOST_LABELLED)
    # Broadcast: at most MOST_LABELLED ids of each language.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    languages = sorted(row.lang for row in chosen.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((_SEQUENCES, 0)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([np.packbits(presence([text]) > 0).tobytes()])], names=["bits"])

    of_each = max(LANDMARKS // len(languages), 1)
    rows = labelled.where(F.col("place") <= of_each).select("text").mapInArrow(packed, "bits binary").collect()
    bits = np.frombuffer(b"".join(sorted(row.bits for row in rows)), np.uint8).reshape(len(rows), -1)
    sent = spark.sparkContext.broadcast(bits)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = _landmarks(sent.value)
        for batch in batches:
            texts, kernels = batch.column("text").to_pylist(), []
            for start in range(0, len(texts), _TEXTS_AT_ONCE):
                found = presence(texts[start : start + _TEXTS_AT_ONCE])
                kernels += list(_normalised(found @ landmarks.T, found).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(kernels, pa.list_(pa.float64()))], names=["lang", "kernel"])

    known = labelled.select("lang", "text").mapInArrow(compared, "lang string, kernel array<double>").toPandas()
    kernel, landmarks = np.stack(known.kernel), _landmarks(bits)
    wanted = (known.lang.to_numpy()[:, None] == np.array(languages, object)).astype(float)
    # Each language weighs the same, however few documents it has.
    weighted = kernel * (wanted / wanted.sum(0)).sum(1, keepdims=True)
    among = (landmarks @ landmarks.T).astype(float)
    ridge = RIDGE * among + 1e-9 * np.eye(len(among))
    return LanguageModel(languages, landmarks.T @ np.linalg.solve(weighted.T @ kernel + ridge, weighted.T @ wanted))


def _landmarks(bits: np.ndarray) -> np.ndarray:
    found = np.unpackbits(bits, axis=1)[:, :_SEQUENCES].astype(np.float32)
    return _normalised(found, found)


def language_of(model: LanguageModel, spark: SparkSession) -> Column:
    """``lang`` and ``score`` of column ``text`` by ``model``; null texts have no letters."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = sent.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    return predict(text_or_empty())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the corpus, learnt from three quarters of it."""
    docs = read_table(spark, folder, "documents")
    predicted = docs.select("doc_id", is_held_out().alias("held_out"), language_of(fit_languages(docs), spark).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
