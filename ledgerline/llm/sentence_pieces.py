"""Encoding and decoding of whole documents with the pieces of a SentencePiece BPE model.

Texts are cut between characters that stand side by side in no piece, as no merge
can cross there, and every distinct word of a slice is merged once.  All words are
merged together, in rounds over flat arrays of symbols: each word finds the
lowest rank among its pairs and merges that pair wherever it stands, from the left;
the arrays are then compacted.  Words without pairs leave, until none is left.

Merging one pair everywhere equals merging from left to right unless the new
piece joins its neighbour before the next pair's turn, as in long runs of
spaces.  Such words are noticed, and finished one merge at a time.

Null texts count as empty and have no tokens.  Rows with equal ids or texts are
encoded each on its own, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import mix, ragged, range_hashes, slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
SLICE_TEXT_BYTES = 4 << 20

#: The character that stands for a space in pieces.
SPACE = "▁"

#: Slots of the table that tells which characters stand side by side in a piece.
NEIGHBOUR_SLOTS = 1 << 20

#: The rank of two symbols that never merge.
NEVER = np.iinfo(np.int32).max


class PieceModel:
    """The merges of a model as arrays, and the bytes of every piece.

    A symbol is the id of a piece, or the number of pieces plus the code point of
    a character that is no piece.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" a  b ") != f"{SPACE * 2}a{SPACE * 2}b{SPACE}" or model.piece_to_id("<0x00>") == model.unk_id():
            raise ValueError(f"{path} changes texts before it encodes them, or has no pieces for single bytes")
        self.n_pieces = n = model.vocab_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        pieces = {model.id_to_piece(i): i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        scores = np.full(n + 1, np.nan)
        scores[list(pieces.values())] = [model.get_score(i) for i in pieces.values()]
        _, ranks = np.unique(-scores, return_inverse=True)
        #: By piece, its place among the scores from the highest; pieces of equal score share it.
        self.ranks = np.where(np.isnan(scores), NEVER, ranks).astype(np.int32)

        def symbol(text: str) -> int | None:
            return pieces.get(text, n + ord(text) if len(text) == 1 else None)

        joins = [(symbol(p[:k]), symbol(p[k:]), i) for p, i in pieces.items() for k in range(1, len(p))]
        left, right, joined = np.array([j for j in joins if None not in j], np.int64).reshape(-1, 3).T
        order = np.argsort(self._key(left, right))
        self._pairs, self._joined = self._key(left, right)[order], joined[order]
        singles = sorted((ord(p), i) for p, i in pieces.items() if len(p) == 1)
        self._points, self._point_ids = np.array(singles, np.int64).reshape(-1, 2).T
        neighbours = np.array([(ord(a), ord(b)) for p in pieces for a, b in pairwise(p)], np.int64).reshape(-1, 2)
        self._neighbours = np.zeros(NEIGHBOUR_SLOTS, bool)
        self._neighbours[self._slot(*neighbours.T)] = True
        special = {model.unk_id(): " ⁇ ".encode()} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.piece_bytes = [special.get(i, b"") for i in range(n)]
        for piece, i in pieces.items():
            self.piece_bytes[i] = piece.replace(SPACE, " ").encode()

    @staticmethod
    def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 40_503 + right) % NEIGHBOUR_SLOTS

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left << 32 | right

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or the number of pieces if none."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._joined[at], self.n_pieces)

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """The symbol of each code point."""
        at = np.minimum(np.searchsorted(self._points, points), len(self._points) - 1)
        return np.where(self._points[at] == points, self._point_ids[at], self.n_pieces + points)

    def can_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """False if no piece has the two characters side by side; true also for a few others, which costs time only."""
        return self._neighbours[self._slot(left, right)]


def merge_one_by_one(symbols: np.ndarray, model: PieceModel) -> np.ndarray:
    """The symbols of one word after all its merges, made one at a time: lowest rank first, then leftmost."""
    symbols = symbols.copy()
    before, after = np.arange(-1, len(symbols) - 1).tolist(), np.arange(1, len(symbols) + 1).tolist()
    joined = model.joined(symbols[:-1], symbols[1:])
    found = np.flatnonzero(joined < model.n_pieces)
    known: dict[tuple[int, int], int] = {}
    agenda = list(zip(model.ranks[joined[found]].tolist(), found.tolist(), joined[found].tolist(), symbols[found].tolist(), symbols[found + 1].tolist(), strict=True))
    heapq.heapify(agenda)
    symbols, end = symbols.tolist(), len(symbols)
    while agenda:
        _, at, piece, left, right = heapq.heappop(agenda)
        other = after[at]
        if symbols[at] != left or other == end or symbols[other] != right:
            continue
        symbols[at], symbols[other], after[at] = piece, -1, after[other]
        if after[at] < end:
            before[after[at]] = at
        for a, b in ((before[at], at), (at, after[at])):
            if a >= 0 and b < end:
                pair = symbols[a], symbols[b]
                if pair not in known:
                    known[pair] = int(model.joined(np.array([pair[0]]), np.array([pair[1]]))[0])
                if known[pair] < model.n_pieces:
                    heapq.heappush(agenda, (int(model.ranks[known[pair]]), a, known[pair], *pair))
    return np.array([s for s in symbols if s >= 0], np.int64)


def _from_the_left(positions: np.ndarray) -> np.ndarray:
    """Of pairs at these positions, those that merge if overlapping ones are taken from the left."""
    place = np.arange(len(positions))
    starts = np.append(True, np.diff(positions) != 1)
    return positions[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]


def _order_matters(symbols: np.ndarray, joined: np.ndarray, chosen: np.ndarray, words: np.ndarray, model: PieceModel) -> np.ndarray:
    """The words with several chosen pairs in which a merged one could merge again before the next one's turn."""
    same = words[chosen[1:]] == words[chosen[:-1]]
    chosen = chosen[np.append(same, False) | np.append(False, same)]
    if not len(chosen):
        return chosen
    new, rank = joined[chosen], model.ranks[joined[chosen]]
    following, previous = np.minimum(chosen + 2, len(symbols) - 1), np.maximum(chosen - 1, 0)
    left = np.where(np.append(False, np.diff(chosen) == 2), np.roll(new, 1), symbols[previous])
    sooner = (words[following] == words[chosen]) & (following == chosen + 2) & (model.ranks[model.joined(new, symbols[following])] <= rank)
    sooner |= (words[previous] == words[chosen]) & (previous == chosen - 1) & (model.ranks[model.joined(left, new)] <= rank)
    return np.unique(words[chosen[sooner]])


def merge_words(symbols: np.ndarray, sizes: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Makes all merges within words of the given sizes; returns the symbols left and each word's number of them."""
    words = np.repeat(np.arange(len(sizes)), sizes)
    joined = np.append(model.joined(symbols[:-1], symbols[1:]), model.n_pieces)[: len(symbols)]
    joined[:-1][words[1:] != words[:-1]] = model.n_pieces
    done = []

    def leave(going: np.ndarray) -> None:
        nonlocal words, symbols, joined
        done.append((words[going], symbols[going]))
        words, symbols, joined = words[~going], symbols[~going], joined[~going]

    while len(symbols):
        ranks = model.ranks[joined]
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(words))))
        if (least == NEVER).any():
            leave(least == NEVER)
            continue
        chosen = _from_the_left(np.flatnonzero(ranks == least))
        for word in _order_matters(symbols, joined, chosen, words, model):
            rest = merge_one_by_one(symbols[words == word], model)
            done.append((np.full(len(rest), word), rest))
            keep = words != word
            chosen = (np.cumsum(keep) - 1)[chosen[keep[chosen]]]
            words, symbols, joined = words[keep], symbols[keep], joined[keep]
        symbols[chosen] = joined[chosen]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        words, symbols, joined = words[keep], symbols[keep], joined[keep]
        at = chosen - np.arange(len(chosen))
        at = np.concatenate([at, at[at > 0] - 1])
        after = np.minimum(at + 1, len(symbols) - 1)
        joined[at] = np.where((after > at) & (words[after] == words[at]), model.joined(symbols[at], symbols[after]), model.n_pieces)
    if not done:
        return symbols, np.zeros(len(sizes), np.int64)
    words, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    return symbols[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))


class PieceCodec:
    """Encodes columns of texts and decodes arrays of ids."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._sizes, self._starts, self._bytes = self._table(model.piece_bytes)
        self._digit_sizes, self._digit_starts, self._digits = self._table([b"%d," % i for i in range(model.n_pieces)])

    @staticmethod
    def _table(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        return sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(values), np.uint8)

    def _code_points(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts as code points, spaces replaced and one put before each text that is not empty; and the texts' bounds."""
        data, offsets = text_bytes(column)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        points[points == ord(" ")] = ord(SPACE)
        filled = np.diff(bounds) > 0
        return np.insert(points, bounds[:-1][filled], ord(SPACE)), bounds + np.append(0, np.cumsum(filled))

    def _spelled(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, with the bytes of characters that are no pieces, and each word's number of them."""
        unknown = symbols >= self.model.n_pieces
        if not unknown.any():
            return symbols, sizes
        points = symbols[unknown] - self.model.n_pieces
        lengths = np.ones(len(symbols), np.int64)
        lengths[unknown] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(symbols, lengths)
        data = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, lengths)] = self.model.byte_ids[np.frombuffer(data, np.uint8)]
        totals = np.append(0, np.cumsum(lengths))
        ends = np.cumsum(sizes)
        return ids, totals[ends] - totals[ends - sizes]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's bounds in them."""
        points, bounds = self._code_points(column)
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        cuts = np.append(True, ~self.model.can_join(points[:-1], points[1:]))
        cuts[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cuts)
        lengths = np.diff(np.append(starts, len(points)))
        _, first, codes = np.unique(range_hashes(mix(points), starts, starts + lengths), return_index=True, return_inverse=True)
        if not (np.array_equal(lengths[first][codes], lengths) and np.array_equal(ragged(points, starts[first][codes], lengths), points)):
            first, codes = np.arange(len(starts)), np.arange(len(starts))  # two words share a hash
        merged, sizes = merge_words(self.model.symbols(ragged(points, starts[first], lengths[first])), lengths[first], self.model)
        ids, sizes = self._spelled(merged, sizes)
        totals = np.append(0, np.cumsum(sizes[codes]))
        return ragged(ids, (np.cumsum(sizes) - sizes)[codes], sizes[codes]), totals[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> str:
        data = ragged(self._bytes, self._starts[ids], self._sizes[ids]).tobytes()
        # The space that encoding puts before a text goes again.
        spaced = len(ids) > 0 and ids[0] not in self.model.byte_ids and ids[0] != 0 and data.startswith(b" ")
        return data[spaced:].decode("utf-8", "replace")

    def digits(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers with commas between them."""
        return ragged(self._digits, self._digit_starts[ids], self._digit_sizes[ids]).tobytes()[:-1]


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _mapped(docs: DataFrame, model: PieceModel, describe: Callable[[PieceCodec, np.ndarray], tuple], fields: list[tuple[str, pa.DataType]], ddl: str) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in slices(batches, most=SLICE_TEXT_BYTES):
            ids, bounds = codec.encode(batch.column("text"))
            rows = [describe(codec, ids[a:b]) for a, b in pairwise(bounds.tolist())]
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            arrays = [pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *(n for n, _ in fields)])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, {ddl}")


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Each document's piece ids; ``docs`` has doc_id and text."""
    return _mapped(docs, model, lambda _, ids: (ids,), [("ids", pa.list_(pa.int32()))], "ids array<int>")


def decode_pieces(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """The text of each row of doc_id and ids; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = [None if x is None else codec.decode(np.array(x, np.int64)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")


def _digests(codec: PieceCodec, ids: np.ndarray) -> tuple:
    return len(ids), hashlib.sha256(codec.digits(ids)).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of pieces and the SHA-256 digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    return _mapped(docs, PieceModel(model_path()), _digests, fields, "n_tokens long, ids_sha256 string, decoded_sha256 string")
