"""License notices in documents, found also when a few letters are wrong.

Texts become their lower-cased words, joined by single spaces.  Exact phrases
are searched as they are.  For a longer notice with at most k edits, the
pigeonhole principle says that one of k + 1 equal parts of it stands unchanged,
so a plain search for the parts finds every candidate place; the regex library's
bounded-error matching then verifies the surroundings of those places only.

Null texts have no words.  Repeated rows are scanned each on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import slices, text_bytes

#: Short phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """Words that may differ in up to ``edits`` letters, then words that must stand as they are."""

    label: str
    words: str
    edits: int
    then: str = ""


NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("apache-2", "apache license version", 2, " 2"),
    Notice("gpl-3", "gnu general public license version", 3, " 3"),
    Notice("gpl-2", "gnu general public license version", 3, " 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5),
    Notice("mpl-2", "mozilla public license version", 3, " 2"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
)

#: Lower-cases A to Z and turns every other ASCII byte that is no digit or letter into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class _Search:
    """A notice with its seeds and its bounded-error pattern."""

    def __init__(self, notice: Notice):
        self.notice = notice
        text, parts = notice.words, notice.edits + 1
        cuts = [len(text) * i // parts for i in range(parts + 1)]
        self.seeds = [(text[a:b].encode(), a) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rf"(?e)(?<![^ ])(?:{re.escape(text)}){{e<={notice.edits}}}{re.escape(notice.then)}(?![^ ])")

    def spans(self, words: bytes) -> list[tuple[int, int, int]]:
        """Begin, end and edits of every match, in bytes of the joined words."""
        reach = len(self.notice.words) + len(self.notice.then) + 4 * self.notice.edits + 2
        places: list[list[int]] = []
        begins = sorted(m.start() - at for seed, at in self.seeds for m in re.finditer(re.escape(seed), words))
        for b in begins:
            low, high = max(0, b - 4 * self.notice.edits - 2), b + reach
            if places and low <= places[-1][1]:
                places[-1][1] = high
            else:
                places.append([low, high])
        found = []
        for low, high in places:
            # Whole words only: a window that began inside one would take its rest for a word.
            low = words.rfind(b" ", 0, low) + 1
            high = end if (end := words.find(b" ", high)) >= 0 else len(words)
            text = words[low:high].decode("utf-8", "replace")
            for m in self.pattern.finditer(text):
                begin = low + len(text[: m.start()].encode())
                found.append((begin, begin + len(m[0].encode()), sum(m.fuzzy_counts)))
        return found


def scan(words: bytes, searches: list[_Search]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, int]]]:
    """First words and labels of the exact phrases, and first and last word, label and edits of the notices."""
    padded = b" " + words + b" "
    exact = []
    for phrase, label in PHRASES.items():
        at = padded.find(f" {phrase} ".encode())
        while at >= 0:
            exact.append((padded.count(b" ", 0, at), label))
            at = padded.find(f" {phrase} ".encode(), at + 1)
    fuzzy = []
    for search in searches:
        for begin, end, edits in search.spans(words):
            first = words.count(b" ", 0, begin)
            fuzzy.append((first, first + words.count(b" ", begin, end), search.notice.label, edits))
    return exact, fuzzy


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    searches = [_Search(n) for n in NOTICES]
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        data, rows = data.tobytes().translate(_WORD_BYTES), []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            found = data[a:b].split()
            exact, fuzzy = scan(b" ".join(found), searches)
            places = [p for p, _ in exact]
            rows.append({
                "n_words": len(found),
                "n_base": len(exact),
                "first_word": min(places, default=None),
                "last_word": max(places, default=None),
                "base_labels": ",".join(sorted({x for _, x in exact})),
                "labels": ",".join(sorted({x for _, x in exact} | {x for _, _, x, _ in fuzzy})),
                "score": 1.0 if exact else max((1 - e / len(NOTICES[0].words) / 2 for *_, e in fuzzy), default=0.0),
                "notices": [{"first_word": f, "last_word": t, "label": x, "edits": e} for f, t, x, e in sorted(fuzzy)],
            })
        made = pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made.columns], names=["doc_id", *_ARROW_SCHEMA.names])


_NOTICE = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()), ("edits", pa.int64())])
_ARROW_SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(_NOTICE)),
])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each document, the license phrases and notices in it, with their places counted in words.

    ``score`` says how sure it is that a license is named: 1 for an exact phrase,
    less for each edit of the best notice, 0 for none.
    """
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, notices array<struct<first_word: long, last_word: long, label: string, edits: long>>"
    )
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_scanned, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license phrases and notices."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
