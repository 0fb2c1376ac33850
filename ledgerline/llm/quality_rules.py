"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule is evaluated once; the ledger keeps
the measurements and one bit for each failed rule.  A policy is a named version
of a set of rules, so changing what is filtered, or asking what each rule is
worth, is bitwise arithmetic on the ledger and never reads a text again.

Null and empty texts have no words and fail ``few_words``.  Columns of the
input other than the id and the text play no part.  Repeated rows are measured
each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text_arrays import Texts, slices, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LETTERS = _UPPER | np.isin(np.arange(256), list(range(97, 123)))
REPEAT_WINDOW = 5

#: Rule names and the condition on the measurements under which a text fails; bit i of the ledger is rule i.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "duplicate_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 25 * n_words)",
    "capitals": "n_letters >= 50 AND 10 * n_upper > 6 * n_letters",
}

#: Versions of the filter: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "duplicate_lines"),
    "v2": tuple(RULES),
}


def _repeat_words(texts: Texts) -> np.ndarray:
    """Per document, the words that lie in a window of REPEAT_WINDOW words found twice or more in it."""
    starts, docs = texts.window_starts(REPEAT_WINDOW)
    keys = window_hashes(texts.word_hashes(), starts, REPEAT_WINDOW) + docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(texts.starts) + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hit = starts[twice[at] == keys]
        np.add.at(change, hit, 1)
        np.add.at(change, hit + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[texts.word_offsets[1:]] - covered[texts.word_offsets[:-1]]


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per document, its lines that hold a word, and those among them that equal an earlier one."""
    n = len(texts.n_words)
    if not len(texts.data):
        return np.zeros(n, np.int64), np.zeros(n, np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - ((ends > starts) & (texts.data[ends - 1] == 10))
    words = np.searchsorted(texts.starts, ends) - np.searchsorted(texts.starts, starts)
    starts, ends = starts[words > 0], ends[words > 0]
    docs = np.searchsorted(texts.offsets, starts, side="right") - 1
    keys = np.stack([docs.astype(np.uint64), texts.byte_hashes(starts, ends)])
    distinct = np.unique(keys, axis=1)[0].astype(np.int64)
    lines = np.bincount(docs, minlength=n)
    return lines, lines - np.bincount(distinct, minlength=n)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        word_bytes = np.concatenate([[0], np.cumsum(texts.ends - texts.starts)])
        continued = texts.data & 0xC0 == 0x80  # bytes of a code point after its first; they only stand in words
        lines, repeated = _lines(texts)
        values = [
            texts.n_words,
            word_bytes[texts.word_offsets[1:]] - word_bytes[texts.word_offsets[:-1]] - texts.count(continued),
            texts.count(_SYMBOLS[texts.data]),
            repeated,
            _repeat_words(texts),
            lines,
            texts.count(_UPPER[texts.data]),
            texts.count(_LETTERS[texts.data]),
        ]
        columns = [batch.column(0), *(pa.array(v.astype(np.int64)) for v in values)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *MEASURES])


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def failed(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules)).cast("long")) != 0


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, as ``doc_id``, and the measurements of its text."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), *(T.StructField(m, T.LongType()) for m in MEASURES)])
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_measured, schema)


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of each document and ``failures``, the bits of the rules that it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measured(docs, id_column, text_column).withColumn("failures", total)


def ablation(rows: DataFrame, policy: str = "v2") -> DataFrame:
    """What each rule of a policy is worth: documents that fail it, and those that no other rule of the policy rejects."""
    bits = mask(POLICIES[policy])
    sets = rows.groupBy(F.col("failures").bitwiseAND(F.lit(bits).cast("long")).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = sets.select("failed", "count", F.explode(rules).alias("r"))
    return each.groupBy(F.lit(policy).alias("policy"), F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
    )


def filter_documents(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return ledger(rows, "row").filter(~failed(POLICIES[policy])).select("doc_id.*")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the newest policy."""
    rows = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed(POLICIES["base"]).alias("base_failed"), (~failed(POLICIES["v2"])).alias("kept"), "failures",
    )
