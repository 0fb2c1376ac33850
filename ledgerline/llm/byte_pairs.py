"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

Texts are cut at single spaces and line ends, which no token can cross, and every
distinct piece is encoded once.  The pieces of a slice are encoded together:
an index maps each mergeable pair to all positions where it stands, ranks are
taken in ascending order, one merge is applied at all its positions at once,
and the pairs that this creates join the lists of their own, higher ranks.

Null texts count as empty and have no tokens.  Special tokens written out in a
text become their ids, as the tokenizers library has it by default.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import byte_range_hashes, ragged, slices, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"

SLICE_TEXT_BYTES = 2 << 20
#: Ids that a worker remembers, with their pieces, before it starts afresh.
REMEMBERED_IDS = 4_000_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Merges as arrays by rank, the bytes of every id, and the special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        letters = _byte_letters()
        values = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(values[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.of_byte = np.array([ids[c] for c in letters], np.int64)
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left * len(self.token_bytes) + self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]
        #: Ranks in their smallest type, which sorts fastest.
        self.rank_type = np.min_scalar_type(len(keys))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 for a pair that never merges."""
        keys = left * len(self.token_bytes) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_order[at], -1)


def _listed(ranks: np.ndarray, positions: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each rank with its positions; there is at least one."""
    order = np.argsort(ranks, kind="stable")
    ranks, positions = ranks[order], positions[order]
    cuts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ranks)], strict=True):
        yield int(ranks[a]), positions[a:b]


def merge_pairs(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Applies all merges to ``symbols``; -1 separates pre-tokens, and stands where a symbol was merged away."""
    symbols = np.append(symbols, -1)
    following = np.arange(1, len(symbols) + 1, dtype=np.int32)
    following[-1] = len(symbols) - 1
    previous = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    ranks = vocabulary.ranks(symbols[:-1], symbols[1:])
    found = np.flatnonzero(ranks >= 0).astype(np.int32)
    index = {r: [p] for r, p in _listed(ranks[found].astype(vocabulary.rank_type), found)} if len(found) else {}
    active = sorted(index)
    while active:
        rank = heapq.heappop(active)
        lists = index.pop(rank)
        left, right, new = vocabulary.left[rank], vocabulary.right[rank], vocabulary.merged[rank]
        first = lists[0] if len(lists) == 1 else np.concatenate(lists)
        first = first[(symbols[first] == left) & (symbols[following[first]] == right)]
        if left == right and len(first) > 1:  # in a run such as "aaa", pairs are taken from the left
            first = np.sort(first)
            starts = np.append(True, following[first[:-1]] != first[1:])
            place = np.arange(len(first))
            first = first[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
        if not len(first):
            continue
        second = following[first]
        after = following[second]
        symbols[first], symbols[second] = new, -1
        following[first], previous[after] = after, first
        before = previous[first]
        at = np.concatenate([before[(before >= 0) & (symbols[before] != new)], first])
        ranks = vocabulary.ranks(symbols[at], symbols[following[at]])
        known = ranks >= 0
        if known.any():
            for r, p in _listed(ranks[known].astype(vocabulary.rank_type), at[known]):
                if r in index:
                    index[r].append(p)
                else:
                    index[r] = [p]
                    heapq.heappush(active, r)
    return symbols[:-1]


#: What stands between pre-tokens, after pieces and for special tokens; each becomes one byte that no text holds.
_TOKEN_END, _PIECE_END, _SPECIAL = "\udcff", "\udcfe", "\udcfd"

#: How byte-level vocabularies split a text before merging; the marks above bound it like the ends of a text.
_PRE_TOKENS = regex.compile(rf"{_PIECE_END}|{_SPECIAL}|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}{_PIECE_END}{_SPECIAL}]+|\s+(?![^\s{_PIECE_END}{_SPECIAL}])|\s+")

#: White space beyond ASCII, as the bytes it has in UTF-8.
_WIDE_SPACE = [c.encode() for c in map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])]
_ASCII_SPACE = np.isin(np.arange(256), [32, *range(9, 14), *range(28, 32)])


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut: at their starts, and at spaces and line ends between two other characters.

    Runs of white space stay whole, since how they split depends on what follows.
    """
    white = _ASCII_SPACE[data]
    for first in {c[0] for c in _WIDE_SPACE}:
        at = np.flatnonzero(data == first)
        for c in (c for c in _WIDE_SPACE if c[0] == first):
            here = at[at + len(c) <= len(data)]
            for i, byte in enumerate(c[1:], 1):
                here = here[data[here + i] == byte]
            white[(here[:, None] + np.arange(len(c))).ravel()] = True
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-2] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & ~white[:-2] & ~white[2:]
    cuts[offsets] = True
    return np.flatnonzero(cuts[:-1])


class Encoder:
    """Encodes the distinct pieces of texts, and remembers their ids by the pieces' hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._specials = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))) if vocabulary.special else None
        sizes = np.fromiter(map(len, vocabulary.token_bytes), np.int64, len(vocabulary.token_bytes))
        self._token_data = np.frombuffer(b"".join(vocabulary.token_bytes), np.uint8)
        self._token_sizes, self._token_starts = sizes, np.cumsum(sizes) - sizes
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_pieces(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, each followed by the byte 0xFE, and where each piece's ids end."""
        text = data.decode("utf-8", "surrogateescape")
        specials: list[int] = []
        if self._specials and self._specials.search(text):
            specials = [self.vocabulary.special[s] for s in self._specials.findall(text)]
            text = self._specials.sub(_SPECIAL, text)
        tokens = np.frombuffer(_TOKEN_END.join(_PRE_TOKENS.findall(text)).encode("utf-8", "surrogateescape"), np.uint8)
        symbols = merge_pairs(np.where(tokens < 0xFD, self.vocabulary.of_byte[tokens], -1), self.vocabulary)
        symbols[tokens == 0xFD] = specials
        kept = symbols >= 0
        return symbols[kept].astype(np.uint32), np.cumsum(kept)[tokens == 0xFE]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ended = np.insert(ragged(data, starts, ends - starts), np.cumsum(ends - starts), 0xFE)
        ids, stops = self.encode_pieces(ended.tobytes())
        begins = np.append(0, stops[:-1])
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged)
        self._hashes = merged[order]
        self._starts = np.concatenate([self._starts, begins + len(self._ids)])[order]
        self._lengths = np.concatenate([self._lengths, stops - begins])[order]
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's bounds in them."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, hashes = pd.factorize(byte_range_hashes(data, starts, ends))
        at = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero((at == len(self._hashes)) | (self._hashes[np.minimum(at, len(self._hashes) - 1)] != hashes)) if len(self._hashes) else np.arange(len(hashes))
        if len(new):
            place = np.empty(len(hashes), np.int64)
            place[codes] = np.arange(len(codes))  # any piece with the hash
            self._learn(data, hashes[new], starts[place[new]], ends[place[new]])
            at = np.searchsorted(self._hashes, hashes)
        found = at[codes]
        lengths = self._lengths[found]
        totals = np.append(0, np.cumsum(lengths))
        return ragged(self._ids, self._starts[found], lengths), totals[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        return ragged(self._token_data, self._token_starts[ids], self._token_sizes[ids]).tobytes().decode("utf-8", "replace")


_encoders: dict[bytes, Encoder] = {}


def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """This process's encoder for a vocabulary: tasks that share a Python worker share the pieces it knows."""
    key = hashlib.sha256(vocabulary.merged.tobytes() + vocabulary.keys.tobytes() + repr(vocabulary.special).encode()).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def encoded(docs: DataFrame, vocabulary: Vocabulary, describe: Callable[[Encoder, np.ndarray], Iterable[tuple]], schema: str) -> DataFrame:
    """Encodes every ``text`` and returns, for each document, its id and the rows that ``describe`` makes of its ids.

    ``docs`` has the columns doc_id and text; ``schema`` names the columns after doc_id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    types = [arrow_types[c.split()[1]] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in slices(batches, most=SLICE_TEXT_BYTES):
            rows, owners = [], []
            ids, bounds = encoder.encode(batch.column("text"))
            for i, (begin, end) in enumerate(pairwise(bounds.tolist())):
                made = list(describe(encoder, ids[begin:end]))
                rows += made
                owners += [i] * len(made)
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, {schema}")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's ids as one binary value of little-endian unsigned 32-bit integers, and their number."""
    return encoded(docs, vocabulary, lambda _, ids: [(ids.astype("<u4").tobytes(), len(ids))], "ids binary, n_tokens long")


def decode_documents(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The text of each row of doc_id and ids, as ``encode_documents`` writes them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            texts = [None if x is None else encoder.decode(np.frombuffer(x, "<u4")) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")


def _round_trip(encoder: Encoder, ids: np.ndarray) -> list[tuple]:
    return [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())]


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and the SHA-256 digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoded(docs, Vocabulary(vocabulary_path()), _round_trip, "n_tokens long, ids_sha256 string, decoded_sha256 string")
