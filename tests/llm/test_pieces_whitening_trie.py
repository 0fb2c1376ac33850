"""Piece encoding, whitening and the conversation trie against plain statements of what they compute."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece

from ledgerline.llm import conversation_trie, sentence_pieces, whitening
from tests.llm.cases import odd_texts, table

# ---- pieces ----------------------------------------------------------------


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.PieceModel(sentence_pieces.model_path())


def test_pieces_equal_the_library_and_decode_back(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path())
    rng = random.Random(3)
    # Made-up texts in which merges compete: runs of spaces, repeated letters, rare characters.
    letters = ["ab", "a ", "thearndios ", "é日本語ñ🙂 x", "0123. ", "▁ x", "Import and  \t\n", "".join(map(chr, range(0x250)))]
    made = [(100 + i, "".join(rng.choices(letters[i % len(letters)], k=rng.randint(0, 80)))) for i in range(800)]
    rows = odd_texts() + made + [(1000 + n, " " * n + "def  x") for n in range(40)]
    docs = table(spark, rows)
    encoded = sentence_pieces.encode_pieces(docs, model)
    expected = [(i, library.encode(t or "")) for i, t in rows]
    assert sorted(((r["doc_id"], r["ids"]) for r in encoded.collect()), key=repr) == sorted(expected, key=repr)
    decoded = sentence_pieces.decode_pieces(encoded, model).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in decoded), key=repr) == sorted(((i, library.decode(x)) for i, x in expected), key=repr)


def test_long_runs_end_in_good_time(model):
    library = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path())
    text = " " * 50_000 + "x" + "a" * 50_000
    symbols, _ = sentence_pieces.PieceCodec(model).encode(sentence_pieces.pa.array([text]))
    assert symbols.tolist() == library.encode(text)


def test_no_documents_have_no_pieces(spark, model):
    assert sentence_pieces.encode_pieces(table(spark, []), model).collect() == []


# ---- whitening -------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, x int, n string"


def vectors_table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "n") for i, v in rows], VECTORS)


def test_eigenpairs_of_close_equal_and_missing_directions():
    rng = np.random.default_rng(1)
    thin = rng.standard_normal((2, 9))
    for matrix, expected in [
        (np.diag([3.0, 3, 3, 3, 3, 1]), 4), (np.diag([2.0, 1, 1 + 1e-9, 1 - 1e-9, 0.5]), 4), (thin.T @ thin, 2), (np.zeros((3, 3)), 0), (np.array([[2.0]]), 1),
    ]:
        values, directions = whitening.leading_eigenpairs(matrix, 4)
        assert len(values) == expected
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:expected], rtol=1e-13)
        assert np.allclose(matrix @ directions, directions * values, atol=1e-13 * np.abs(matrix).max(initial=1))


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32).tolist()
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    rows = [*enumerate(vectors), *[(1000 + i, vectors[0]) for i in range(50)], (7, vectors[7]), (None, vectors[8]), *odd]
    found = whitening.whiten(vectors_table(spark, rows)).collect()

    used = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.unique([x for _, x in used], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = defaultdict(list)
    for i, x in used:
        for c in range(1, 5):
            expected[i, c].append((n, int(((n * x - sums) ** 2).sum()), abs((x - sums / n) @ directions[:, -c]) / values[-c] ** 0.5, values[-c] / np.trace(covariance)))
    assert len(found) == 4 * len(used)
    for r in found:
        n, deviation, white, explained = expected[r["vec_id"], r["component"]].pop()
        assert (r["n"], int(r["deviation"])) == (n, deviation)
        assert abs(r["whitened"]) == pytest.approx(white, abs=1e-9)
        assert r["explained"] == pytest.approx(explained, rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_too_few_vectors_or_directions(spark):
    assert whitening.whiten(vectors_table(spark, [])).collect() == []
    assert whitening.whiten(vectors_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    mixed = whitening.whiten(vectors_table(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, [1.0]), (4, [3.0])])).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in mixed) == [(i, 1, 1.0) for i in range(1, 5)]


def test_deviations_beyond_64_bits():
    x = np.array([[3_000_000_000, -5], [7, 9]])
    sums = np.array([10**15, -(10**14)])
    assert whitening.squared_deviations(x, 10**9, sums) == [sum((10**9 * int(a) - int(s)) ** 2 for a, s in zip(r, sums, strict=True)) for r in x]


# ---- conversations ---------------------------------------------------------


def plain_trie(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in conversations.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(own.items()):
        n = zlib.crc32(str(c).encode()) % 4
        rebuilt = tuple(own.get(c - c % 20, [])[:n] + turns[n:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    leaves, saved, nodes = {}, {}, []
    for key in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        leaves[key] = sum(leaves[k] for k in children[key]) or 1
        saved[key] = (len(members[key]) - 1) * words + sum(saved[k] for k in children[key])
        digest = hashlib.sha256(",".join(map(str, ends[key])).encode()).hexdigest()
        above = min(members[key[:-1]]) if key else None
        nodes.append((min(members[key]), len(key), above, len(members[key]), len(children[key]), leaves[key], saved[key], digest))
    return sorted(nodes, key=repr)


def trie_of(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, shard int, node string")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = conversation_trie.prefix_trie(conversation_trie.branched(conversation_trie.sequences(df)))
    return sorted((tuple(r) for r in found.select(columns).collect()), key=repr)


@pytest.mark.parametrize("shard_turns", [7, 100, 500_000])
def test_trie_equals_a_plain_one_however_it_is_sharded(spark, monkeypatch, shard_turns):
    """Made-up turns: many conversations begin alike, a third are the same, one is long, some have odd turns."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(4)
    rows = [(c, t, "user", f"turn {rng.randint(0, 2)} of  it\n") for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", f"turn {t}") for c in range(200, 230) for t in range(5)]
    rows += [(300, t, "assistant", "again") for t in range(150)] + [(301, t, "assistant", "again") for t in range(149)]
    rows += [(400, None, None, None), (400, 0, "user", None), (400, 0, "user", None), (-3, 1, "", "x"), (None, 0, "user", "without an id")]
    assert trie_of(spark, rows) == plain_trie(rows)


def test_no_conversations_have_no_trie(spark):
    assert trie_of(spark, []) == []
