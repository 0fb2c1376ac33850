"""Sharding by histogram sort: find splitters by counting, then move every row once.

Rows are ordered by a hash of their text and then by id, so equal texts stand
together and a group of copies of any size can still be cut.  Each round counts
the exact bytes below candidate keys, in every partition at once, and narrows
the range around each splitter, until every splitter is within tolerance or has
one row left to choose a side for.  Only then are rows exchanged.

Null texts have no bytes; every row weighs its bytes plus one, so rows without
text are spread too.  Repeated rows may stand on either side of a splitter only
if their ids differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import checkpointed

SHARDS = 8
#: Ranges into which each shard is cut for numbering its rows in parallel.
RANGES_IN_SHARD = 32
#: How far a splitter between shards, and one inside a shard, may be off, as a share of a shard.
SHARD_TOLERANCE, RANGE_TOLERANCE = 0.0005, 0.005
PROBES = 15
_MIDDLE = 1 << 63


def _key(high: int, low: int) -> int:
    """Two signed 64-bit numbers as one number in the same order."""
    return (high + _MIDDLE) << 64 | (low + _MIDDLE)


def _halves(keys: list[int]) -> np.ndarray:
    """The keys as rows of two signed 64-bit numbers."""
    return np.array([((k >> 64) - _MIDDLE, (k & (2**64 - 1)) - _MIDDLE) for k in keys], dtype=[("high", np.int64), ("low", np.int64)])


def _below(bounds: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each row, the number of bounds that are not above it; bounds are sorted."""
    first = np.searchsorted(bounds["high"], high, side="left")
    last = np.searchsorted(bounds["high"], high, side="right")
    out = first.copy()
    # Several bounds share their first half only inside a large group of equal texts.
    for i in np.flatnonzero(np.bincount(first, last - first, len(bounds) + 1) > 0):
        rows = np.flatnonzero((first == i) & (last > first))
        out[rows] = i + np.searchsorted(bounds["low"][i : last[rows[0]]], low[rows], side="right")
    return out


def _between(rows: DataFrame, bounds: np.ndarray) -> np.ndarray:
    """Total size and number of the rows before the first bound, between each two, and after the last."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(bounds) + 1, 2), np.int64)
        for batch in batches:
            high, low, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            place = _below(bounds, high, low)
            np.add.at(total[:, 0], place, size)
            total[:, 1] += np.bincount(place, minlength=len(total))
        at = np.flatnonzero(total[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at, 0]), pa.array(total[at, 1])], names=["place", "size", "n"])

    found = rows.select("_high", "_low", "size").mapInArrow(histogram, "place long, size long, n long")
    total = np.zeros((len(bounds) + 1, 2), np.int64)
    for r in found.groupBy("place").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():  # one row for each bound at most
        total[r["place"]] = r["size"], r["n"]
    return total


def find_splitters(rows: DataFrame, shards: int, ranges: int) -> np.ndarray:
    """Keys that cut the rows into shards of equal size, and these into ranges; ``rows`` has _high, _low and size and is read once a round."""
    total = _between(rows, _halves([])).sum(axis=0)
    parts = shards * ranges
    wanted = [int(total[0]) * i // parts for i in range(1, parts)]
    slack = [(RANGE_TOLERANCE if i % ranges else SHARD_TOLERANCE) * total[0] / shards for i in range(1, parts)]
    # Rows below low[i] have at most the wanted size, and those below high[i] at least that.
    low, high = [0] * len(wanted), [1 << 128] * len(wanted)
    low_sums, high_sums = [(0, 0)] * len(wanted), [tuple(total.tolist())] * len(wanted)

    def is_open(i: int) -> bool:
        missing = min(wanted[i] - low_sums[i][0], high_sums[i][0] - wanted[i])
        return missing > slack[i] and high[i] - low[i] > 1 and high_sums[i][1] - low_sums[i][1] > 1

    while open_ := [i for i in range(len(wanted)) if is_open(i)]:
        probes = sorted({low[i] + (high[i] - low[i]) * j // (PROBES + 1) for i in open_ for j in range(1, PROBES + 1)} - {0})
        sums = np.cumsum(_between(rows, _halves(probes)), axis=0)[:-1]
        for i in open_:
            at = int(np.searchsorted(sums[:, 0], wanted[i], side="right"))
            if at and probes[at - 1] > low[i]:
                low[i], low_sums[i] = probes[at - 1], tuple(sums[at - 1].tolist())
            if at < len(probes) and probes[at] < high[i]:
                high[i], high_sums[i] = probes[at], tuple(sums[at].tolist())
    nearest = [lo if w - a[0] <= b[0] - w else hi for w, lo, hi, a, b in zip(wanted, low, high, low_sums, high_sums, strict=True)]
    return _halves(sorted(min(k, (1 << 128) - 1) for k in nearest))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """For each document its size, the CRC-32 of its text, its shard and its place in the shard.

    Shards hold nearly equal numbers of bytes.  Ids are numbers or texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    is_number = docs.schema["doc_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    low = F.coalesce(F.col("doc_id").cast("long") if is_number else F.xxhash64("doc_id"), F.lit(0))
    rows = checkpointed(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_high"), low.cast("long").alias("_low")))
    bounds = find_splitters(rows, shards, RANGES_IN_SHARD)
    names = ["doc_id", "size", "text_crc32", "_high", "_low"]

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _below(bounds, *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("_high", "_low")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.astype(np.int32))], names=[*names, "_range"])

    placed = rows.select(*names).mapInArrow(ranged, rows.select(*names).schema.add("_range", "integer"))
    shard = F.floor(F.col("_range") / RANGES_IN_SHARD).cast("int")
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_range").count().withColumn("shard", shard)
    counts = counts.select("_range", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))  # shards * RANGES_IN_SHARD rows
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_high", "_low", "size"))
    numbered = placed.withColumn("_within", within).join(F.broadcast(counts), "_range")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("_before") + F.col("_within") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there, with shards of nearly equal size."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
