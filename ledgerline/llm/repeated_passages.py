"""Removal of passages that occur more than once in a corpus, word for word.

A document is a sequence of factors, in which every window of WINDOW words occurs
elsewhere too, and of words of its own.  Windows are matched by hash.  A factor has no
single source: its windows may be copied from different places, unlike the factors of
relative Lempel-Ziv compression.

The corpus is indexed in blocks.  Every window of WINDOW words has an anchor,
the smallest hash among its short word groups, and neighbouring windows with one
anchor are a block.  Equal windows have equal anchors, so a passage can only be
copied from blocks under the same anchor, wherever they are stored.  Where all
blocks of an anchor are equal, they are inside a factor.  Where they differ, a
factor begins or ends somewhere, and their windows are checked one by one.
Neighbouring copied windows then join into the longest factors.

Windows are judged on the texts as they come.  Null and short texts have no
windows and stay.  Repeated rows are copies of each other and lose all windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.near_duplicates import text_node
from ledgerline.llm.storage import checkpointed
from ledgerline.llm.text_arrays import Texts, mix, ragged, slices, window_hashes

WINDOW = 35
#: Words in the groups from which anchors are taken.
ANCHOR_WORDS = 12
_PLACE_BITS = np.uint64(26)


def blocks(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and anchor of each block, in order; ``words`` are the word hashes."""
    starts, _ = texts.window_starts(WINDOW)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    groups = np.arange(len(words) - ANCHOR_WORDS + 1)
    hashes = mix(window_hashes(words, groups, ANCHOR_WORDS))
    # Of equal hashes the leftmost is taken, so a passage that repeats itself has an anchor for each time.
    least = hashes >> _PLACE_BITS << _PLACE_BITS | groups.astype(np.uint64)
    width, done = WINDOW - ANCHOR_WORDS + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    place = (least[starts] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return starts[first], np.diff(np.append(first, len(starts))), hashes[place[first]]


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each text: node, first word in the text, windows, anchor and a hash of all words of the block."""
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        words = texts.word_hashes()
        starts, sizes, anchors = blocks(texts, words)
        doc = np.searchsorted(texts.word_offsets, starts, side="right") - 1
        sums = window_hashes(words, starts, sizes + WINDOW - 1) if len(starts) else anchors
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        columns = [nodes[doc], (starts - texts.word_offsets[doc]).astype(np.int32), sizes.astype(np.int32), anchors.view(np.int64), sums.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "start", "windows", "anchor", "block"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the listed blocks: node, first word, anchor and hash."""
    texts = (pa.RecordBatch.from_arrays([b.column("node"), b.column("row").field("text"), b.column("listed")], names=["node", "text", "listed"]) for b in batches)
    for batch in slices(texts):
        texts = Texts(batch.column("text"))
        words = texts.word_hashes()
        listed = batch.column("listed")
        doc = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        start, sizes, anchor = (listed.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        sizes = sizes.astype(np.int64)
        starts = ragged(np.arange(len(words) + 1), start + texts.word_offsets[doc], sizes)
        owner = np.repeat(doc, sizes)
        columns = [batch.column("node").to_numpy(zero_copy_only=False)[owner], (starts - texts.word_offsets[owner]).astype(np.int32), np.repeat(anchor, sizes), window_hashes(words, starts, WINDOW).view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "start", "anchor", "window"])


def copied_windows(placed: DataFrame) -> DataFrame:
    """Runs of copied windows in each distinct text: node and an array of first word and number of windows.

    ``placed`` has the node of each text and ``row``, a struct that holds the text.
    """
    # The index is built twice: hashing again is cheaper than keeping it.
    index = placed.select("node", "row.text").mapInArrow(_indexed, "node long, start int, windows int, anchor long, block long")
    anchors = index.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("differs")).filter("n > 1")
    shared = checkpointed(index.drop("block").join(anchors.select("anchor", "differs"), "anchor"))

    whole = shared.filter("NOT differs").select("node", "start", "windows").distinct()
    edges = shared.filter("differs").groupBy("node").agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("listed"))
    # Every copy of a text lists its windows, so a window that only copies share is found twice too.
    # Whole rows go in, so that this join and the one that cuts the texts share one exchange of them.
    found = placed.join(edges, "node").mapInArrow(_windows, "node long, start int, anchor long, window long")
    twice = found.groupBy("anchor", "window").count().filter("count > 1").select("anchor", "window")
    single = found.join(twice, ["anchor", "window"], "left_semi").select("node", "start", F.lit(1).alias("windows")).distinct()
    return whole.unionByName(single).groupBy("node").agg(F.collect_list(F.struct("start", "windows")).alias("copied"))


def factors(copied: list | None) -> list[tuple[int, int]]:
    """The longest factors that the copied windows make, as first word and word after the last."""
    out: list[list[int]] = []
    for start, end in sorted((c["start"], c["start"] + c["windows"] + WINDOW - 1) for c in (copied if copied is not None else ())):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def parse_documents(docs: DataFrame, describe: Callable[[str, list[tuple[int, int]]], tuple], schema: T.StructType, whole_rows: bool = False) -> DataFrame:
    """For each document, its doc_id or whole ``row`` and what ``describe`` makes of its text and factors."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    placed = docs.select(text_node().alias("node"), F.struct(*(docs.columns if whole_rows else ["doc_id", "text"])).alias("row"))
    carried = "row" if whole_rows else "doc_id"
    joined = placed.join(copied_windows(placed), "node", "left").select("row" if whole_rows else "row.doc_id", F.col("row.text").alias("_text"), "copied")
    names = [carried, *schema.names]
    kinds = to_arrow_schema(schema).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows = [describe(t or "", factors(c)) for t, c in zip(batch.column("_text").to_pylist(), batch.column("copied").to_pylist(), strict=True)]
            # Typed, since a slice without any changed text holds only nulls.
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(carried), *columns], names=names)

    return joined.mapInArrow(run, T.StructType([joined.schema[carried], *schema.fields]))


_SPACES = str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))


def kept_words(text: str, copied: list[tuple[int, int]]) -> tuple[int, list[str]]:
    """The number of words in the text, and those outside all factors."""
    words = [w for w in text.translate(_SPACES).split(" ") if w]
    kept, at = [], 0
    for a, b in copied:
        kept += words[at:a]
        at = b
    return len(words), kept + words[at:]


def _digest(text: str, copied: list[tuple[int, int]]) -> tuple:
    n, kept = kept_words(text, copied)
    return n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """All documents without their factors; a text that loses words is its other words joined by spaces."""
    new = parse_documents(docs, lambda t, c: (" ".join(kept_words(t, c)[1]) if c else None,), T.StructType([T.StructField("changed", T.StringType())]), whole_rows=True)
    columns = {"text": F.coalesce("changed", "row.text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("changed").isNull(), F.col("row.n_chars")).otherwise(F.length("changed")).cast(docs.schema["n_chars"].dataType)
    return new.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of what is left."""
    schema = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())])
    return parse_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), _digest, schema)
