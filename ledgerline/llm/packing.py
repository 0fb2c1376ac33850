"""Packing tokenised documents into training sequences of a fixed length.

Only how many pieces have each length matters for packing, and a sequence of
2048 tokens knows 2048 lengths.  So the corpus is reduced to that histogram,
and the whole instance is solved on it: first Martello and Toth's dominance
reduction fixes sets that no other choice for their largest piece can beat,
then best fit, longest first, packs what is left.  The solution says which
ordinals of each length go where, and Spark numbers the pieces of each length.

A null text counts as empty: one piece that holds only the end id.  Repeated
rows are packed each on their own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import Encoder, Vocabulary, encoded, vocabulary_path
from ledgerline.llm.storage import checkpointed

SEQUENCE_LENGTH = 2048
END_ID = 0

#: Groups into which the pieces of one length are numbered, so that a frequent length is many tasks' work.
NUMBERING_GROUPS = 64

#: A kind of sequence: its pieces' lengths with how many of each one sequence holds.
Pattern = tuple[tuple[int, int], ...]


class _Lengths:
    """How many pieces of each length are left, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {w: n for w, n in counts.items() if n > 0}
        self.order = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            del self.order[bisect_left(self.order, length)]

    def put(self, length: int) -> None:
        if length not in self.counts:
            insort(self.order, length)
        self.counts[length] = self.counts.get(length, 0) + 1

    def smallest(self, n: int) -> list[int]:
        """The ``n`` shortest pieces left."""
        out: list[int] = []
        for w in self.order:
            out += [w] * min(n - len(out), self.counts[w])
            if len(out) == n:
                break
        return out

    def best_pair(self, room: int) -> int:
        """The most that two pieces can fill of ``room``, or 0."""
        best, low, high = 0, 0, bisect_right(self.order, room) - 1
        while low <= high:
            a, b = self.order[low], self.order[high]
            if a + b > room or (low == high and self.counts[a] < 2):
                high -= 1
            else:
                best = max(best, a + b)
                low += 1
        return best


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, Pattern]], dict[int, int]]:
    """Fixes sequences that an optimal packing can be taken to have; returns them with their number, and the rest.

    Lengths are tried from the longest.  A set is fixed if it fills the
    sequence, if at most one more piece fits and it is the longest that does, or
    if at most two fit and the longest single one fills at least as much as any
    two.  Pieces for which none of this holds stay, also as partners for others.
    """
    left, fixed = _Lengths(counts), []
    for w in sorted(left.counts, reverse=True):
        while n := left.counts.get(w, 0):
            left.take(w, 1)  # so that the partner is another piece
            room = capacity - w
            at = bisect_right(left.order, room)
            if not at:
                if n > 1:
                    left.take(w, n - 1)
                fixed.append((n, ((w, 1),)))
                break
            partner, few = left.order[at - 1], left.smallest(3)
            one_fits = len(few) < 2 or sum(few[:2]) > room
            two_fit = len(few) < 3 or sum(few) > room
            if not (partner == room or one_fits or (two_fit and partner >= left.best_pair(room))):
                left.put(w)
                break
            # While both lengths last, the same holds for the next pieces: fewer are left, so no new set appears.
            if partner == w:
                times = 1 + (n - 2) // 2
                left.take(w, 2 * times - 1)
                fixed.append((times, ((w, 2),)))
            else:
                times = min(n, left.counts[partner])
                if times > 1:
                    left.take(w, times - 1)
                left.take(partner, times)
                fixed.append((times, ((w, 1), (partner, 1))))
    return fixed, left.counts


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """Best fit with the longest pieces first; equal pieces are placed in one step."""
    done: list[tuple[int, Pattern]] = []
    open_: dict[int, list[tuple[int, Pattern]]] = defaultdict(list)  # sequences by the room that they have left
    rooms: list[int] = []

    def put(room: int, n: int, pattern: Pattern) -> None:
        if not room:
            done.append((n, pattern))
            return
        if not open_[room]:
            insort(rooms, room)
        open_[room].append((n, pattern))

    for w in sorted(counts, reverse=True):
        n = counts[w]
        while n:
            at = bisect_left(rooms, w)
            if at < len(rooms):
                room = rooms[at]
                many, pattern = open_[room].pop()
                if not open_[room]:
                    del rooms[at]
            else:
                room, pattern = capacity, ()
                many = max(1, n // (capacity // w))
            each = min(room // w, n)
            used = min(many, n // each)
            n -= used * each
            put(room - each * w, used, (*pattern, (w, each)))
            if many > used and pattern:
                put(room, many - used, pattern)
    return done + [x for room in rooms for x in open_[room]]


def solve(counts: dict[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """All kinds of sequences of the packing and how many there are of each."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(rest, capacity)


def _places(solution: list[tuple[int, Pattern]]) -> np.ndarray:
    """Rows of length, first ordinal, first sequence, offset and pieces a sequence, sorted by the first two."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for n, pattern in solution:
        offset = 0
        for w, each in pattern:
            rows.append((w, used[w], sequence, offset, each))
            used[w] += n * each
            offset += w * each
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row; ``length`` is from 1 to ``capacity``.

    ``pieces`` is read more than once and should be cheap to read again.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = _places(solve(counts, capacity))
    keys = places[:, 0] << 44 | places[:, 1]

    group = F.pmod(F.xxhash64(*[c for c in pieces.columns]), F.lit(NUMBERING_GROUPS))
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*[c for c in pieces.columns])
    numbered = grouped.withColumn("_within", F.row_number().over(within)).join(F.broadcast(sizes), ["length", "_group"])  # capacity * NUMBERING_GROUPS rows at most

    names = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, ordinal = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_ordinal"))
            row = places[np.searchsorted(keys, length << 44 | ordinal, side="right") - 1] if batch.num_rows else places[:0]
            sequence = row[:, 2] + (ordinal - row[:, 1]) // np.maximum(row[:, 4], 1)
            offset = row[:, 3] + (ordinal - row[:, 1]) % np.maximum(row[:, 4], 1) * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*names, (F.col("_before") + F.col("_within") - 1).alias("_ordinal")).mapInArrow(placed, schema)


def cut(encoder: Encoder, ids: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> list[tuple]:
    """A document's pieces: its ids and the end id, in full sequences after a first piece with what is over."""
    ids = np.append(ids, END_ID).astype("<u4")
    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]


def pack_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenises whole documents, cuts those longer than a sequence, and places every piece."""
    pieces = encoded(docs, vocabulary, cut, "piece int, start long, length long, ids_crc32 long")
    return pack(checkpointed(pieces))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), Vocabulary(vocabulary_path()))
