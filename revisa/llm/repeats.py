"""Bytes of passages that repeat across and within documents, by merging sorted suffixes.

A byte goes if it lies in a string of :data:`LENGTH` bytes that also starts earlier. To
find these strings without sorting a suffix for every byte, each of them picks an
anchor: the place in it whose next :data:`GRAM` bytes hash lowest. Equal strings pick
the same place, so only suffixes at anchors are compared, about one in forty.

1. A first pass marks, in a bitmap of fixed size, which anchors' grams occur twice.
   A wrong mark costs time only.
2. Each task sorts the suffixes at its marked anchors, with what stands before them
   appended, and settles equal ones itself. The sorted run is front-coded (each suffix
   without the prefix that it shares with the one before) and sent out by gram.
3. The receiving task merges the runs in a loser tree that knows how long a prefix each
   entry shares with the last winner, and compares only what follows.
4. Suffixes that share a gram but differ elsewhere are compared string by string.

A gram with very many anchors takes another way, so that no task receives them all: the
strings around it are hashed where they stand, and the hashes are grouped by Spark.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import python_workers, read_table, stored

LENGTH = 100
GRAM = 24
#: Bits in the map of repeated grams: 32 MB, whatever the input.
SLOT_BITS = 28
#: Suffixes that a task sorts at once.
RUN = 200_000
#: Pairs of strings whose bytes are compared at once.
COMPARED = 4096
#: Anchors of one gram from which on its strings are grouped by hash; below 2 ** 15.
MOST_ALIKE = 30_000

_BEFORE = LENGTH - GRAM  # bytes before an anchor that its strings may hold
_KEY = LENGTH + _BEFORE + 2  # the suffix, what stands before it, and its range of strings
_SLOT_PARTS = 64
_BYTES = np.random.default_rng(3).integers(0, 1 << 32, 256, dtype=np.uint32)
_WIDE_BYTES = np.random.default_rng(4).integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_OTHER_FACTOR = 0xC2B2AE3D27D4EB4F


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors in ``data``; the least and largest distance of a string's start before each."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    values = _BYTES[data]
    factor = 0x9E3779B1
    widths = {1: values}
    for width in (1, 2, 4, 8):
        values = values[:-width] * np.uint32(factor) + values[width:]
        factor = (factor * factor + 2) % (1 << 32)
        widths[2 * width] = values
    last = len(data) - GRAM + 1
    values = (widths[16][:last] * np.uint32(0x85EBCA6B)) ^ widths[8][16 : 16 + last]
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    places = np.arange(last, dtype=np.int32)
    width, window = 1, LENGTH - GRAM + 1
    while width < window:
        step = min(width, window - width)
        right = values[step:] < values[:-step]
        places = np.where(right, places[step:], places[:-step])
        values = np.minimum(values[step:], values[:-step])
        width += step
    first = np.flatnonzero(np.diff(places, prepend=-1))
    found = places[first].astype(np.int64)
    behind = np.append(first[1:], len(places)) - 1
    return found, found - behind, found - first


def _contexts(data: np.ndarray, at: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """One key for each anchor: equal keys have equal strings."""
    padded = np.zeros(len(data) + 2 * LENGTH, np.uint8)
    padded[_BEFORE : _BEFORE + len(data)] = data
    around = np.lib.stride_tricks.sliding_window_view(padded, LENGTH + _BEFORE)[at]
    edges = np.stack([near, far], 1).astype(np.uint8)
    return np.concatenate([around[:, _BEFORE:], around[:, :_BEFORE], edges], 1)


def _slots(keys: np.ndarray) -> np.ndarray:
    """The place of each gram in the bitmap."""
    words = np.ascontiguousarray(keys[:, :GRAM]).view(np.uint64)
    value = words[:, 0]
    for k in range(1, words.shape[1]):
        value = (value ^ (value >> np.uint64(29))) * np.uint64(_FACTOR) + words[:, k]
    return ((value ^ (value >> np.uint64(32))) * np.uint64(_FACTOR)) >> np.uint64(64 - SLOT_BITS)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
        yield doc_id, np.frombuffer(text or b"", np.uint8)


def _seen_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of all anchors, sorted, in parts by their highest bits."""
    for batch in batches:
        found = []
        for _, data in _documents(batch):
            at, _, _ = anchors(data)
            found.append(_slots(np.lib.stride_tricks.sliding_window_view(data, GRAM)[at]) if len(at) else at.astype(np.uint64))
        slots = np.sort(np.concatenate(found)).astype(np.uint32)
        ends = np.searchsorted(slots, np.arange(1, _SLOT_PARTS) << (SLOT_BITS - 6))
        parts = [zlib.compress(np.diff(p, prepend=np.uint32(0)).tobytes(), 1) for p in np.split(slots, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLOT_PARTS), pa.int32()), pa.array(parts)], names=["part", "slots"])


def _repeated_slots(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """For each part, a bitmap of the slots that came more than once, and the slots that came ``most`` times."""
    size = (1 << SLOT_BITS) // _SLOT_PARTS
    times: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("slots").to_pylist()):
            slots = np.cumsum(np.frombuffer(zlib.decompress(packed), np.uint32), dtype=np.uint32) % np.uint32(size)
            seen = times.setdefault(part, np.zeros(size, np.uint16))
            slots, counts = np.unique(slots, return_counts=True)
            seen[slots] = np.minimum(seen[slots] + np.minimum(counts, most), most)
    for part, seen in times.items():
        many = (np.flatnonzero(seen >= most) + part * size).astype(np.uint32)
        columns = [pa.array([part], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()]), pa.array([many.tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "bits", "many"])


Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _joined(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Spans by document with those that touch or overlap made one."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    fresh = np.diff(ids, prepend=ids[0] - 1) != 0
    # Spans are short, so only the furthest end within a document so far matters.
    document = np.cumsum(fresh)
    height = int(ends.max()) + 1
    reach = np.maximum.accumulate(ends + document * height) - document * height
    fresh[1:] |= starts[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    return ids[first], starts[first], reach[np.append(first[1:], len(ids)) - 1]


def _span_batch(spans: list[Spans]) -> pa.RecordBatch:
    columns = _joined(*(np.concatenate([s[k] for s in spans] or [np.zeros(0, np.int64)]) for k in range(3)))
    names = ["doc_id", "start", "end"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def sorted_run(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` and then places; where a key differs from the one before."""
    written = keys.view(f"V{keys.shape[1]}").ravel().tolist()
    order = np.lexsort((at, ids)).tolist()
    order.sort(key=written.__getitem__)
    order = np.array(order, np.int64)
    fresh = np.ones(len(order), bool)
    fresh[1:] = (keys[order[1:]] != keys[order[:-1]]).any(1)
    return order, fresh


def front_code(keys: np.ndarray) -> tuple[bytes, bytes]:
    """The length of the prefix that each sorted key shares with the one before, and the rests."""
    shared = np.zeros(len(keys), np.uint8)
    shared[1:] = (keys[1:] != keys[:-1]).argmax(1)
    rests = keys[np.arange(keys.shape[1]) >= shared[:, None]]
    return shared.tobytes(), rests.tobytes()


def front_decode(shared: bytes, rests: bytes) -> Iterator[bytes]:
    key, begin = b"", 0
    for length in shared:
        end = begin + _KEY - length
        key = key[:length] + rests[begin:end]
        begin = end
        yield key


def _first_difference(a: bytes, b: bytes, begin: int) -> int:
    """Where ``a`` and ``b`` differ, given that they agree up to ``begin``."""
    if a == b:
        return len(a)
    while not (differ := int.from_bytes(a[begin : begin + 32]) ^ int.from_bytes(b[begin : begin + 32])):
        begin += 32
    return min(begin + 32, len(a)) - 1 - (differ.bit_length() - 1) // 8


def merge_runs(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, int, int]]:
    """All keys of sorted ``runs`` in order: key, number of its run, prefix shared with the key before.

    A tree of losers holds each run's next key with the length of the prefix that it
    shares with the last winner. Of two keys the one that shares more comes first, and
    only if both share the same length are they compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    keys = [front_decode(*run) for run in runs]
    current = [next(k, None) for k in keys] + [None] * (size - len(runs))
    shared, places = [0] * size, [0] * len(runs)
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        place = _first_difference(x, y, shared[a])
        winner, loser = (a, b) if place == len(x) or x[place] < y[place] else (b, a)
        shared[loser] = place
        return winner, loser

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1) if size > 1 else 0
    while current[winner] is not None:
        yield current[winner], winner, shared[winner]
        places[winner] += 1
        following = next(keys[winner], None)
        current[winner] = following
        shared[winner] = runs[winner][0][places[winner]] if following is not None else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _string_hashes(keys: np.ndarray, factor: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distance before the anchors: the keys with a string that starts there, and its hash."""
    text = np.concatenate([keys[:, LENGTH:-2], keys[:, :LENGTH]], 1)
    sums = np.zeros((text.shape[1] + 1, len(keys)), np.uint64)
    for k in range(text.shape[1]):
        sums[k + 1] = sums[k] * np.uint64(factor) + _WIDE_BYTES[text[:, k]]
    power = np.uint64(pow(factor, LENGTH, 1 << 64))
    for back in range(_BEFORE + 1):
        rows = np.flatnonzero((keys[:, -2] <= back) & (back <= keys[:, -1]))
        yield rows, sums[_BEFORE - back + LENGTH][rows] - sums[_BEFORE - back][rows] * power


def first_strings(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two hashes, document and start of each different string around anchors, where it comes first."""
    order = np.lexsort((at, ids))
    keys, ids, at = keys[order], ids[order], at[order]
    found = []
    for back, ((rows, low), (_, high)) in enumerate(zip(_string_hashes(keys, _FACTOR), _string_hashes(keys, _OTHER_FACTOR))):
        by_hash = np.lexsort((high, low))
        low, high, rows = low[by_hash], high[by_hash], rows[by_hash]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        rows = rows[fresh]
        found.append((low[fresh].view(np.int64), high[fresh].view(np.int64), ids[rows], at[rows] - back))
    return tuple(np.concatenate(c) for c in zip(*found))


def _all_equal(strings: np.ndarray, some: np.ndarray, others: np.ndarray) -> bool:
    """Whether each of ``some`` rows equals its counterpart, byte by byte."""
    slices = range(0, len(some), COMPARED)
    return all(np.array_equal(strings[some[k : k + COMPARED]], strings[others[k : k + COMPARED]]) for k in slices)


def compare_strings(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> Spans:
    """Spans of the strings around anchors that also start at an earlier anchor of ``keys``."""
    order = np.lexsort((at, ids))
    keys, ids, at = keys[order], ids[order], at[order]
    repeated = np.zeros((len(keys), _BEFORE + 3), bool)
    text = np.concatenate([keys[:, LENGTH:-2], keys[:, :LENGTH]], 1)
    for back, (rows, values) in enumerate(_string_hashes(keys, _FACTOR)):
        by_value = np.argsort(values, kind="stable")
        again = np.flatnonzero(values[by_value][1:] == values[by_value][:-1]) + 1
        strings = text[:, _BEFORE - back : _BEFORE - back + LENGTH]
        if not _all_equal(strings, rows[by_value[again]], rows[by_value[again - 1]]):
            # Different strings share a hash, so the strings themselves are put in order.
            by_value = np.lexsort(strings[rows].T)
            ordered = strings[rows[by_value]]
            again = np.flatnonzero((ordered[1:] == ordered[:-1]).all(1)) + 1
        repeated[rows[by_value[again]], back + 1] = True
    steps = np.diff(repeated.astype(np.int8), axis=1)
    rows, least = np.nonzero(steps == 1)
    _, behind = np.nonzero(steps == -1)
    return ids[rows], at[rows] - behind + 1, at[rows] - least + LENGTH


def repeated_spans(docs: DataFrame, most_alike: int = MOST_ALIKE) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of bytes in strings that also start earlier; spans may overlap."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = docs.mapInArrow(_seen_slots, "part int, slots binary").repartition(_SLOT_PARTS, "part")
    slots = seen.mapInArrow(partial(_repeated_slots, most=most_alike), "part int, bits binary, many binary").collect()
    bits = {row.part: row.bits for row in slots}
    empty = bytes((1 << SLOT_BITS) // _SLOT_PARTS // 8)
    # Broadcast: 2 ** SLOT_BITS bits.
    repeated = spark.sparkContext.broadcast(b"".join(bits.get(part, empty) for part in range(_SLOT_PARTS)))

    many = np.sort(np.frombuffer(b"".join(row.many for row in slots), np.uint32))
    crowded = spark.sparkContext.broadcast(many)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(repeated.value, np.uint8)
        found: list[tuple[np.ndarray, ...]] = []

        def run() -> Iterator[pa.RecordBatch]:
            keys, ids, at, slots = (np.concatenate(c) for c in zip(*found))
            found.clear()
            order, fresh = sorted_run(keys, ids, at)
            again, order = order[~fresh], order[fresh]
            near, far = keys[again, -2].astype(np.int64), keys[again, -1].astype(np.int64)
            spans = _span_batch([(ids[again], at[again] - far, at[again] - near + LENGTH)])
            kinds = [pa.int32(), *[pa.binary()] * 4, *[pa.int64()] * 5]
            names = ["part", "shared", "rests", "ids", "places", "doc_id", "start", "end", "low", "high"]
            is_crowded = np.isin(slots[order], crowded.value)
            hashed, order = order[is_crowded], order[~is_crowded]
            for k in range(0, len(hashed), RUN // 10):
                own = hashed[k : k + RUN // 10]
                spans_of_own = compare_strings(keys[own], ids[own], at[own])
                low, high, of, start = (pa.array(c, pa.int64()) for c in first_strings(keys[own], ids[own], at[own]))
                nothing = [pa.nulls(len(low), kind) for kind in kinds[:5]]
                columns = [*nothing, of, start, pa.nulls(len(low), pa.int64()), low, high]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                columns = _span_batch([spans_of_own]).columns
                nothing = [pa.nulls(len(columns[0]), kind) for kind in kinds]
                yield pa.RecordBatch.from_arrays([*nothing[:5], *columns, *nothing[8:]], names=names)
            part = (slots[order] % np.uint64(parts)).astype(np.int64)
            rows = []
            for p in np.unique(part):
                own = order[part == p]
                shared, rests = front_code(keys[own])
                rows.append((int(p), shared, zlib.compress(rests, 1), ids[own].tobytes(), at[own].tobytes()))
            nothing = [None] * len(rows)
            columns = [[*c, *[None] * spans.num_rows] for c in zip(*rows)] or [[None] * spans.num_rows] * 5
            columns += [[*nothing, *c.to_pylist()] for c in spans.columns]
            columns += [[None] * len(columns[0])] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        waiting = 0
        for batch in batches:
            for doc_id, data in _documents(batch):
                at, near, far = anchors(data)
                if len(at):
                    slots = _slots(np.lib.stride_tricks.sliding_window_view(data, GRAM)[at])
                    marked = np.flatnonzero(marks[slots >> np.uint64(3)] >> (np.uint64(7) - slots % np.uint64(8)).astype(np.uint8) & 1)
                    if len(marked):
                        at, near, far = at[marked], near[marked], far[marked]
                        found.append((_contexts(data, at, near, far), np.full(len(at), doc_id, np.int64), at, slots[marked]))
                        waiting += len(at)
                if waiting >= RUN:
                    yield from run()
                    waiting = 0
        if found:
            yield from run()

    kinds = "part int, shared binary, rests binary, ids binary, places binary, doc_id bigint, start bigint, end bigint, low bigint, high bigint"
    found = stored(docs.mapInArrow(runs, kinds), "suffix-runs")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                by_part.setdefault(row["part"], []).append(row)
        while by_part:
            yield _span_batch(_merge_part(by_part.popitem()[1]))

    runs_only = found.where("part is not null").select("part", "shared", "rests", "ids", "places").repartition(parts, "part")
    spans = runs_only.mapInArrow(merged, "doc_id bigint, start bigint, end bigint")
    spans = spans.union(found.where("end is not null").select("doc_id", "start", "end"))
    if not len(many):
        return spans
    # A run sends a string once for each RUN / 10 anchors at most, so even a very common one has few rows.
    strings = found.where("low is not null").select("low", "high", F.struct("doc_id", "start").alias("place"))
    first = strings.groupBy("low", "high").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(first, ["low", "high"]).where("place != first")
    return spans.union(later.select("place.doc_id", "place.start", F.col("place.start") + LENGTH))


def _merge_part(rows: list[dict]) -> list[Spans]:
    """Spans of repeated strings among sorted runs."""
    ids = [np.frombuffer(row["ids"], np.int64).tolist() for row in rows]
    places = [np.frombuffer(row["places"], np.int64).tolist() for row in rows]
    taken, spans = [0] * len(rows), []
    again: list[tuple[int, int, int]] = []
    alike: list[tuple[bytes, int, int]] = []  # different keys that share the current gram
    differing: list[tuple[bytes, int, int]] = []

    def compare() -> None:
        keys = np.frombuffer(b"".join(k for k, _, _ in differing), np.uint8).reshape(-1, _KEY)
        spans.append(compare_strings(keys, *(np.array([d[k] for d in differing], np.int64) for k in (1, 2))))
        differing.clear()

    for key, run, shared in merge_runs([(row["shared"], zlib.decompress(row["rests"])) for row in rows]):
        place = ids[run][taken[run]], places[run][taken[run]]
        taken[run] += 1
        if shared == _KEY:
            # The same suffix in another run: all but the earliest go.
            _, *other = alike[-1]
            place, later = sorted((place, tuple(other)))
            alike[-1] = (key, *place)
            again.append((later[0], later[1] - key[-1], later[1] - key[-2] + LENGTH))
            continue
        if shared < GRAM:
            if len(alike) > 1:
                differing.extend(alike)
                if len(differing) > RUN // 10:
                    compare()
            alike.clear()
        alike.append((key, *place))
    if len(alike) > 1:
        differing.extend(alike)
    if differing:
        compare()
    if again:
        spans.append(tuple(np.array(again, np.int64).T))
    return spans


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for (doc_id, data), spans in zip(_documents(batch), batch.column("spans").to_pylist()):
            cuts = np.array([(s["start"], s["end"]) for s in spans or []], np.int64).reshape(-1, 2)
            _, starts, ends = _joined(np.zeros(len(cuts), np.int64), cuts[:, 0], cuts[:, 1])
            kept = np.ones(len(data), bool)
            for start, end in zip(starts, ends):
                kept[start:end] = False
            rest = data[kept].tobytes()
            rows.append((doc_id, len(data), len(data) - len(rest), len(starts), hashlib.sha256(rest).hexdigest(), rest))
        columns = [list(c) for c in zip(*rows)] or [[]] * 6
        kinds = [*[pa.int64()] * 4, pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def remove_repeats(docs: DataFrame, most_alike: int = MOST_ALIKE) -> DataFrame:
    """Each row of ``docs`` without the bytes that repeat an earlier passage.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same
    one. Strings are judged on the input, not on what is left. ``kept`` holds the
    remaining bytes, which may cut a character. Texts shorter than :data:`LENGTH` bytes
    stay whole, null counts as empty, and rows without an id stay whole and are no
    one's original. Rows with the same ``doc_id`` count as one document.
    Grams with ``most_alike`` anchors or more have their strings grouped by hash.
    """
    python_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans = repeated_spans(docs.where("doc_id is not null"), most_alike)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kinds = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return docs.join(spans, "doc_id", "left").mapInArrow(_without, kinds)


def repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of the corpus repeats earlier passages."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
