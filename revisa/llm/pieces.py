"""Encoding texts with a SentencePiece model and decoding them, giant texts in parallel.

No piece holds a space behind another character, so each run of spaces with the word
behind it is encoded on its own, and workers remember the frequent ones.

Texts longer than :data:`LONGEST_WHOLE` are cut into chunks that separate tasks encode,
although a piece may lie across a cut and each piece depends on the one before it:

* A state is the last piece that ends at or before a cut. A piece may follow another
  exactly if the model encodes both strings together as these two pieces; a text's
  encoding is then the only path of allowed steps from its start to its end. That is a
  path problem over (max, +), where an allowed step weighs 0 and any other minus infinity.
* Each chunk gives a transfer matrix: the states at its end that each state at its
  beginning leads to. Matrices of neighbouring chunks are multiplied in groups, their
  products in groups again, until a text has one. Its end fixes the states at the cuts
  between the last groups, and these the cuts within them, down to the chunks.
* Each chunk then traces its own pieces back between its two known states.

The ids are those that the library gives for the whole text. The model must be of the
byte-pair kind and must not normalise texts.
"""

from __future__ import annotations

import os
import pickle
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, stored, text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
#: Characters of a text that one task encodes, at most, and of a chunk of a longer one.
LONGEST_WHOLE = 100_000
CHUNK = 1 << 14
#: Neighbouring transfer matrices that one task multiplies.
FAN = 64
#: Words whose ids a worker remembers.
MOST_REMEMBERED = 500_000

_SPACED_WORD = re.compile(r" +[^ ]*")

#: Where a piece ends, counted from the start of the text, and its characters.
State = tuple[int, str]
START: State = (0, "")
#: Pairs of a state before a stretch of text and a state at its end that it leads to.
Matrix = list[tuple[State, State]]


class PieceTable:
    """A SentencePiece model with the steps that it allows between pieces."""

    def __init__(self, model: bytes):
        self.model = model_ = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (model_.is_control, model_.is_byte, model_.is_unknown, model_.is_unused)
        ids = [i for i in range(model_.get_piece_size()) if not any(test(i) for test in special)]
        self.ids = {model_.id_to_piece(i).replace("▁", " "): i for i in ids}
        self.scores = {piece: model_.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("the model has pieces with a space behind another character")
        self.written = [b""] * model_.get_piece_size()
        for piece, i in self.ids.items():
            self.written[i] = piece.encode()
        for value in range(256):
            self.written[model_.piece_to_id(f"<0x{value:02X}>")] = bytes([value])
        self.follows = lru_cache(1 << 18)(self._follows)
        self.is_stable = lru_cache(1 << 16)(self._is_stable)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if len(self._known) > MOST_REMEMBERED:
            self._known.clear()
        words = [_SPACED_WORD.findall(f" {text}") if text else [] for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self._known))
        # The library puts a space before each text.
        found = self.model.encode([word[1:] for word in new], num_threads=1)
        self._known.update((word, array("i", ids or [self.ids[" "]]).tobytes()) for word, ids in zip(new, found))
        return [b"".join(map(self._known.__getitem__, own)) for own in words]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def merge(self, text: str) -> list[str]:
        """The pieces of a short string: the best-scored neighbours merge first, of equals the leftmost."""
        parts = list(text)
        while True:
            joined = [self.scores.get(a + b, -1e30) for a, b in zip(parts, parts[1:])]
            if max(joined, default=-1e30) == -1e30:
                return parts
            k = joined.index(max(joined))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _follows(self, piece: str, following: str) -> bool:
        return not piece or self.merge(piece + following) == [piece, following]

    def _is_stable(self, piece: str) -> bool:
        return self.merge(piece) == [piece]

    def endings(self, text: str, end: int) -> list[str]:
        """Pieces of ``text`` that may end at ``end``; any single character is one."""
        long = (text[start:end] for start in range(max(0, end - self.longest), end - 1))
        return [piece for piece in long if piece in self.ids and self.is_stable(piece)] + [text[end - 1 : end]]

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Ids of ``pieces``; characters that the model lacks become their bytes."""
        known = ([self.ids[p]] if p in self.ids else [self.model.piece_to_id(f"<0x{b:02X}>") for b in p.encode()] for p in pieces)
        return list(chain.from_iterable(known))


def entry_states(table: PieceTable, text: str, offset: int, cut: int) -> list[State]:
    """States that the text before ``cut`` may end in; ``text`` begins at ``offset``."""
    if cut == 0:
        return [START]
    ends = range(max(1, cut - table.longest + 1), cut + 1)
    return [(end, piece) for end in ends for piece in table.endings(text[: end - offset], end - offset)]


def steps(table: PieceTable, text: str, offset: int, cut: int, entries: list[State]) -> dict[int, dict[str, tuple[int, str]]]:
    """All states behind ``cut`` that ``entries`` lead to.

    By end and piece: the entries that lead there, as bits, and the piece before it.
    """
    reached: dict[int, dict[str, tuple[int, str]]] = {}
    for bit, (end, piece) in enumerate(entries):
        reached.setdefault(end, {})[piece] = (1 << bit, "")
    for end in range(cut + 1, offset + len(text) + 1):
        own = {}
        for piece in table.endings(text, end - offset):
            sources, before = 0, ""
            for earlier, (bits, _) in reached.get(end - len(piece), {}).items():
                if table.follows(earlier, piece):
                    sources, before = sources | bits, earlier
            if sources:
                own[piece] = (sources, before)
        reached[end] = own
    return reached


def transfer_matrix(table: PieceTable, text: str, offset: int, cut: int) -> Matrix:
    """The matrix of ``text`` from ``cut`` on."""
    entries, last = entry_states(table, text, offset, cut), offset + len(text)
    reached = steps(table, text, offset, cut, entries)
    return [
        (entry, (end, piece))
        for end in range(max(last - table.longest + 1, 0), last + 1)
        for piece, (bits, _) in reached.get(end, {}).items()
        for bit, entry in enumerate(entries)
        if bits >> bit & 1
    ]


def product(first: Matrix, second: Matrix) -> Matrix:
    """The matrix of two neighbouring stretches together; the order of multiplying does not matter."""
    leads: dict[State, list[State]] = {}
    for before, after in second:
        leads.setdefault(before, []).append(after)
    return sorted({(before, after) for before, between in first for after in leads.get(between, ())})


def states_at_cuts(matrices: list[Matrix], first: State, last: State) -> list[State]:
    """The state at each cut between stretches, with the known ``first`` and ``last``."""
    reached, came_from = {first}, []
    for matrix in matrices:
        came_from.append({after: before for before, after in matrix if before in reached})
        reached = set(came_from[-1])
    states = [last]
    for before in reversed(came_from):
        states.append(before[states[-1]])
    return states[::-1]


def trace(table: PieceTable, text: str, offset: int, cut: int, entry: State, leave: State) -> list[str]:
    """The pieces between the states ``entry`` and ``leave``."""
    reached, pieces = steps(table, text, offset, cut, [entry]), []
    end, piece = leave
    while end > entry[0]:
        pieces.append(piece)
        end, piece = end - len(piece), reached[end][piece][1]
    return pieces[::-1]


@lru_cache(2)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _spaced(text: str) -> str:
    """``text`` as the model reads it: with a space before it, and its mark for a space as one."""
    return f" {text}".replace("▁", " ")


def encode_texts(texts: Column, model: Broadcast[bytes]) -> Column:
    """The ids of texts of up to :data:`LONGEST_WHOLE` characters."""

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        ids = _table(model.value).encode(batch.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        values = np.frombuffer(b"".join(ids), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return encode(texts)


def decode_ids(ids: Column, model: Broadcast[bytes]) -> Column:
    """The text of each list of ids; null gives null."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        table = _table(model.value)
        values, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
        texts = [table.decode(values[begin:end].tolist()) for begin, end in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(False))

    return decode(ids)


def chunk_states(matrices: DataFrame) -> DataFrame:
    """The ``states`` before and after each chunk, from the transfer ``matrix`` of each.

    ``matrices`` has ``row`` and ``length`` of a text and the ``place`` of the chunk in it.
    A task holds :data:`FAN` matrices, however long the text.
    """
    group = (F.col("place") / FAN).cast("bigint").alias("group")

    def multiply(key: tuple[int, int, int], members: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(product, map(pickle.loads, members.sort_values("place").matrix))
        return pd.DataFrame([(*key, pickle.dumps(whole))], columns=["row", "length", "place", "matrix"])

    def end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [
                next(pair for pair in pickle.loads(matrix) if pair[0] == START and pair[1][0] == length)
                for matrix, length in zip(batch.matrix, batch.length)
            ]
            yield batch[["row", "place"]].assign(states=list(map(pickle.dumps, pairs)))

    def split(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("place")
        found = states_at_cuts(list(map(pickle.loads, members.matrix)), *pickle.loads(members["states"].iloc[0]))
        return members[["row", "place"]].assign(states=list(map(pickle.dumps, zip(found, found[1:]))))

    levels = [stored(matrices, "transfer-matrices")]
    while not levels[-1].where("place > 0").isEmpty():
        products = levels[-1].groupBy("row", "length", group).applyInPandas(multiply, matrices.schema)
        levels.append(stored(products, "transfer-matrices"))
    states = levels.pop().mapInPandas(end, "row bigint, place bigint, states binary")
    for level in reversed(levels):
        members = level.withColumn("group", group).join(states.withColumnRenamed("place", "group"), ["row", "group"])
        states = members.groupBy("row", "group").applyInPandas(split, "row bigint, place bigint, states binary")
    return states


def encode_giant_texts(texts: DataFrame, model: Broadcast[bytes]) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) with their ``ids``, each text encoded by many tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = _table(model.value).longest
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), map(_spaced, batch.column("text").to_pylist())):
                cuts = range(0, len(text), CHUNK)
                offsets = [max(0, c - 2 * longest) for c in cuts]
                parts = [text[o : c + CHUNK] for o, c in zip(offsets, cuts)]
                columns = [[row] * len(cuts), list(cuts), offsets, parts, [len(text)] * len(cuts)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["row", "cut", "offset", "part", "length"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer_matrix(_table(model.value), *x) for x in zip(batch.part, batch.offset, batch.cut)]
            yield batch[["row", "length"]].assign(place=batch.cut // CHUNK, matrix=list(map(pickle.dumps, found)))

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = _table(model.value)
            found = [
                table.ids_of(trace(table, part, offset, cut, *pickle.loads(pair)))
                for part, offset, cut, pair in zip(batch.part, batch.offset, batch.cut, batch["states"])
            ]
            yield batch[["row", "cut"]].assign(ids=found)

    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "giant-texts")
    parts = rows.select("row", "text").mapInArrow(cut, "row bigint, cut bigint, offset bigint, part string, length bigint")
    parts = parts.repartition("row", "cut")
    found = chunk_states(parts.mapInPandas(matrices, "row bigint, length bigint, place bigint, matrix binary"))
    pieces = parts.join(found.select("row", (F.col("place") * CHUNK).alias("cut"), "states"), ["row", "cut"]).mapInPandas(traced, "row bigint, cut bigint, ids array<int>")
    whole = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("cut", "ids"))), lambda chunk: chunk["ids"]))
    return rows.join(pieces.groupBy("row").agg(whole.alias("ids")), "row").select("doc_id", "text", "ids")


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` and piece ``ids`` of each row of ``docs``.

    ``model_path`` defaults to :data:`MODEL_FILE` in the folder that the environment
    variable TOKENIZER_DIR names. A null text counts as empty, and an empty text has
    no pieces.
    """
    spark = docs.sparkSession
    python_workers(spark)
    model = _model(spark, model_path)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_giant = F.length("text") > LONGEST_WHOLE
    whole = texts.where(~is_giant).withColumn("ids", encode_texts(F.col("text"), model))
    return whole.unionByName(encode_giant_texts(texts.where(is_giant), model))


def _model(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """The pieces of each text, their number, and whether they decode to the same text.

    Only texts that hold the model's own mark for a space do not.
    """
    encoded = encode_pieces(docs, model_path)
    decoded = decode_ids(F.col("ids"), _model(docs.sparkSession, model_path))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), (decoded == F.col("text")).alias("decodes"))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus as pieces of the default model."""
    return encoded_documents(read_table(spark, folder, "documents"))
