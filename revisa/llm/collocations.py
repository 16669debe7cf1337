"""Phrases whose words stand together more often than their parts suggest.

Counting follows the stripes pattern. A stripe belongs to a prefix, the first words of a
phrase, and counts the words that come next. The stripe of the empty prefix counts single
words. Tasks build stripes over blocks of text, Spark brings the stripes of one prefix
together and adds them up word by word. The merged table answers everything else: how often
a phrase and its parts occur, and which longer phrase covers most of a shorter one.

A frequent prefix has a long stripe, so stripes are cut into slices by a checksum of the
next word, and the slices of one prefix are added up in different tasks. Phrases of three
words or more are only counted where both phrases that are a word shorter may be frequent;
a bit map of bounded size tells. Where it fills up, more rare phrases are counted and then
dropped: the result stays the same.

Null texts are empty. Null languages are grouped as ``und``. Repeated rows count each time. An
empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, stored, text_or_empty

#: Slices of a stripe.
SLICES = 32
#: Bytes of text whose stripes a task builds at once.
BLOCK_BYTES = 1 << 24
#: Bits in the map of frequent phrases: this many for each phrase, within these bounds.
BITS_PER_PHRASE, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 28

_LETTER_CASE_AND_GAPS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" \n\n\n\n\n\n\n\n\n"
)
_STRIPE = "lang string, prefix string, slice int, next array<string>, n array<bigint>"
_STRIPE_ARROW = pa.schema(
    [("lang", pa.string()), ("prefix", pa.string()), ("slice", pa.int32()),
     ("next", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))]
)


def _blocks(texts: list[str]) -> Iterator[bytes]:
    """The texts in lower case, gaps as spaces and ends of pieces as line feeds, cut between pieces."""
    joined = "\n".join(texts).encode("utf-8", "replace").translate(_LETTER_CASE_AND_GAPS)
    start = 0
    while start < len(joined):
        end = joined.find(b"\n", start + BLOCK_BYTES)
        end = len(joined) if end < 0 else end
        yield joined[start:end]
        start = end


def _words(block: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's number in the vocabulary, the vocabulary, and the piece that each word is in."""
    data = np.frombuffer(block, np.uint8)
    ends_piece = data == 10
    inside = ~(ends_piece | (data == 32))
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    pieces = np.cumsum(ends_piece, dtype=np.int64)[starts] if len(starts) else starts
    return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string()), pieces


def _checksums(vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter((crc32(w.encode()) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary))


def _extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The checksum of a phrase with one more word."""
    return (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1)


def _place(checksum: np.ndarray, bits: int) -> np.ndarray:
    mixed = _extended(checksum, np.uint64(0))
    return ((mixed >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)


class FrequentPhrases:
    """A bit map that holds all frequent phrases of one length, and by chance some others."""

    def __init__(self, words: np.ndarray, marks: np.ndarray, bits: int):
        """``marks`` holds the 64 bits of each of ``words``; all other bits are unset."""
        self.bits = bits
        self.packed = np.zeros(-(-bits // 64), np.uint64)
        self.packed[words] = marks.view(np.uint64)

    def may_hold(self, checksums: np.ndarray) -> np.ndarray:
        place = _place(checksums, self.bits)
        return (self.packed[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def _stripes(lang: str, prefixes: pa.Array, first: np.ndarray, following: np.ndarray, counts: np.ndarray,
             vocabulary: pa.Array, slices: np.ndarray) -> pa.RecordBatch:
    """Stripes from phrases given as a prefix, the word after it and a count."""
    group = first * SLICES + slices[following]
    order = np.argsort(group, kind="stable")
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    offsets = pa.array(np.append(starts, len(group)), pa.int32())
    keys = group[starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(keys), pa.string()),
            prefixes.take(pa.array(keys // SLICES)),
            pa.array(keys % SLICES, pa.int32()),
            pa.ListArray.from_arrays(offsets, vocabulary.take(pa.array(following[order]))),
            pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int64())),
        ],
        schema=_STRIPE_ARROW,
    )


def _block_stripes(lang: str, block: bytes, length: int, frequent: FrequentPhrases | None) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``length`` words in a block; with two words, of single words too."""
    codes, vocabulary, pieces = _words(block)
    if not len(codes):
        return
    checksums = _checksums(vocabulary)
    slices = (checksums % np.uint64(SLICES)).astype(np.int64)
    if length == 2:
        counts = np.bincount(codes, minlength=len(vocabulary))
        nothing = np.zeros(len(vocabulary), np.int64)
        yield _stripes(lang, pa.array([""]), nothing, np.arange(len(vocabulary)), counts, vocabulary, slices)
    at = np.arange(max(len(codes) - length + 1, 0))
    at = at[pieces[at] == pieces[at + length - 1]]
    if frequent is not None:
        # The checksum of the phrase of length - 1 words that starts at each word.
        shorter = checksums[codes]
        for more in range(1, length - 1):
            shorter = _extended(shorter[: len(codes) - more], checksums[codes[more:]])
        may = frequent.may_hold(shorter)
        at = at[may[at] & may[at + 1]]
    if not len(at):
        return
    prefix, texts = codes[at], vocabulary
    for more in range(1, length - 1):
        pairs, prefix = np.unique(prefix * len(vocabulary) + codes[at + more], return_inverse=True)
        parts = [texts.take(pa.array(pairs // len(vocabulary))), vocabulary.take(pa.array(pairs % len(vocabulary)))]
        texts = pc.binary_join_element_wise(*parts, " ")
    phrases, counts = np.unique(prefix * len(vocabulary) + codes[at + length - 1], return_counts=True)
    yield _stripes(lang, texts, phrases // len(vocabulary), phrases % len(vocabulary), counts, vocabulary, slices)


def _merged_stripes(texts: DataFrame, length: int, least: int, frequent: FrequentPhrases | None) -> DataFrame:
    """Phrases with ``least`` occurrences or more: ``lang``, ``prefix``, ``next`` and ``n``."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in waiting.items():
                for block in _blocks(found):
                    yield from _block_stripes(lang, block, length, sent.value)
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting.setdefault(lang, []).append(text)
                size += len(text)
            if size >= BLOCK_BYTES:
                yield from flush()
                size = 0
        yield from flush()

    # Rows stay stripes while they travel; adding up needs no second exchange.
    stripes = texts.mapInArrow(build, _STRIPE).repartition("lang", "prefix", "slice")
    entries = stripes.select("lang", "prefix", "slice", F.explode(F.arrays_zip("next", "n")).alias("e"))
    merged = entries.groupBy("lang", "prefix", "slice", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n"))
    return merged.where(F.col("n") >= least).select("lang", "prefix", "next", "n")


def _frequent_phrases(phrases: DataFrame) -> FrequentPhrases:
    """The bit map of ``phrase``; at most :data:`MOST_BITS` bits reach the driver, 64 to a row."""
    wanted = phrases.count() * BITS_PER_PHRASE
    bits = min(max(1 << max(wanted - 1, 0).bit_length(), LEAST_BITS), MOST_BITS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[crc32(w.encode()) for w in p.split(" ")] for p in batch.column("phrase").to_pylist()]
            if not rows:
                continue
            words = np.array(rows, np.uint64)
            checksum = words[:, 0]
            for k in range(1, words.shape[1]):
                checksum = _extended(checksum, words[:, k])
            yield pa.RecordBatch.from_arrays([pa.array(_place(checksum, bits))], names=["place"])

    found = phrases.select("phrase").mapInArrow(places, "place bigint")
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    words = found.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("marks"))
    # Arrow whatever the session's settings: as Python rows a full map would take gigabytes.
    rows = words.toArrow()
    return FrequentPhrases(rows["word"].to_numpy(), rows["marks"].to_numpy(), bits)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Every phrase of up to ``longest`` words with ``least`` occurrences or more in its language.

    Columns are ``lang``, ``phrase``, ``words`` and ``n``. A phrase stands within a piece, between
    marks ``.,;:!?`` or line ends; A-Z count as small letters.
    """
    python_workers(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    words = F.when(F.col("prefix") == "", 1).otherwise(F.length("prefix") - F.length(F.replace("prefix", F.lit(" "))) + 2)
    found, frequent = None, None
    for length in range(2, longest + 1):
        merged = _merged_stripes(texts, length, least, frequent)
        level = stored(merged.select("lang", phrase.alias("phrase"), words.cast("int").alias("words"), "n"), "phrases")
        found = level if found is None else found.unionByName(level)
        if length < longest:
            frequent = _frequent_phrases(level.where(F.col("words") == length))
    return found


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50) -> DataFrame:
    """Scored phrases of two words or more.

    ``a`` is how often the phrase occurs. Cut in two, its parts occur ``l`` and ``r`` times, and the
    cut scores ``1000000 * a * a / (l * r)``, rounded down. The cut with the lowest score counts,
    among equals the first. Phrases go if a longer one covers ``covered_percent`` of their
    occurrences. Columns: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``.
    """
    counts = phrase_counts(docs, longest, least)
    phrases = counts.where("words > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    # Parts are at least as frequent as the phrase, so both have a row.
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Products may pass 64 bits; 15 digits are enough for any count.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    square = (a * a * F.lit(1_000_000).cast("decimal(7,0)")).alias("square")
    scored = cuts.select("lang", "phrase", "a", "l", "r", "k", square, (l * r).alias("parts"))
    scored = scored.withColumn("score", F.expr("square div parts"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    covering = phrases.where("words > 2").select("lang", F.split("phrase", " ").alias("w"), "n", "words")
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size ->"
        " transform(sequence(1, words - size + 1), start -> array_join(slice(w, start, size), ' '))))"
    )
    covering = covering.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = lowest.join(covering, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < covered_percent * F.col("cut.a"))
    )
    return kept.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def word_totals(docs: DataFrame) -> DataFrame:
    """All word occurrences of each language, as ``lang`` and ``n``."""
    words = F.regexp_count(text_or_empty(), F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+"))
    return docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(words).cast("bigint").alias("n"))


def top_collocations(spark: SparkSession, folder: str, most: int = 2000) -> DataFrame:
    """The highest-scoring phrases of two and three words in each language of the corpus."""
    docs = read_table(spark, folder, "documents")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so each part of it keeps its own best ones first.
    part = F.pmod(F.xxhash64("phrase"), F.lit(SLICES))
    top = collocations(docs)
    for keys in (["lang", part], ["lang"]):
        top = top.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    # Broadcast: at most ``most`` phrases of each language meet one row of it.
    return top.join(word_totals(docs), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
