"""Spelling variants: words that differ from a far more frequent word by one letter.

Words one edit apart are found with asymmetric chunks. A word is cut into four parts. One edit
touches one part and leaves two disjoint chunks, before and after that part. So each word
offers its four pairs of chunks, and the other word looks up the pairs that it would keep:
the chunk at its start unmoved, the chunk at its end shifted by one letter if it is the longer
word. Spark joins on the chunks and verifies the edit distance within the join, so only true
pairs come out. As three quarters of a word must agree, few words meet without being near.

Null and empty texts have no words. Repeated rows count each time. An empty table gives no
rows. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, stored, text_or_empty

#: Different words that a task counts before it passes them on.
MOST_COUNTED = 500_000
_PARTS = 4
_WORD = re.compile("[a-zÀ-ÿ]+")


def words_of(text: str) -> list[str]:
    """Runs of Latin letters, A-Z in lower case."""
    return _WORD.findall(text.encode("utf-8", "replace").lower().decode())


def word_counts(docs: DataFrame, least_letters: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of some length and frequency."""
    python_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= least_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
            if len(counts) > MOST_COUNTED:
                yield counted()
        yield counted()

    counted = docs.select(text_or_empty().alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _chunks(shift: int) -> Column:
    """What ``word`` keeps if an edit touches one of four parts, for partners ``shift`` letters shorter."""
    length = F.length("word") - shift

    def without(part: int) -> Column:
        start, end = (F.floor(length * k / _PARTS).cast("int") for k in (part, part + 1))
        kept = F.concat(F.substring("word", F.lit(1), start), F.substring("word", end + shift + 1, F.length("word")))
        return F.struct(
            length.alias("length"), F.lit(part).alias("part"), F.lit(shift).alias("shift"), start.alias("start"), kept.alias("kept")
        )

    return F.array(*[without(part) for part in range(_PARTS)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) one edit apart, both ways round: ``word``, ``near``, ``near_n``.

    Words are different from each other and have four letters or more.
    """
    offered = words.select("word", "n", F.inline(_chunks(0))).drop("start", "shift")
    sought = words.select("word", "n", F.inline(F.concat(_chunks(0), _chunks(1))))
    a, b = offered.alias("a"), sought.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("length", "part", "kept")]
    # Words of equal length meet twice; a doubled letter can be missing in two parts.
    once = F.expr(
        "CASE WHEN b.shift = 0 THEN a.word < b.word"
        " ELSE b.part = 0 OR substring(a.word, b.start + 1) != substring(b.word, b.start + 2) END"
    )
    pairs = a.join(b, [*same, once, F.levenshtein("a.word", "b.word", 1) == 1])
    both = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*both)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to; each round doubles the steps taken.

    A form is at least twice as frequent as its word, so there are no circles, and a count of 64
    bits allows 63 steps, which six rounds cover.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, times: int = 2) -> DataFrame:
    """Every word of ``docs`` with the spelling that it is probably a variant of.

    ``form`` is the most frequent word one edit away (of equals, the first in code-point order)
    if it occurs ``times`` as often as the word, else null. ``root`` is where forms of forms end,
    the word itself without a form. ``n`` and ``form_n`` count occurrences, ``n_near`` the words
    one edit away.
    """
    words = stored(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "variants")
    rooted = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
