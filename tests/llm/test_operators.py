"""Each operator against a plain statement of what it computes, over odd rows and over none."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import byte_pairs, language_model, license_scan, near_duplicates, packing, quality_rules, repeated_passages, rule_ensemble, shards, vector_search
from tests.llm.cases import odd_texts, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary(byte_pairs.vocabulary_path())


def test_measurements(spark):
    def measure(text):
        found = WORD.findall(text or "")
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(found), sum(map(len, found)), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)

    found = rows_of(quality_rules.ledger(table(spark)), "doc_id", *quality_rules.MEASURES[:5])
    assert found == sorted(((i, *measure(t)) for i, t in odd_texts()), key=repr)


def test_rule_bits_and_ablation_agree(spark):
    ledger = quality_rules.ledger(table(spark))
    names = list(quality_rules.RULES)
    bits = [r["failures"] for r in ledger.collect()]
    for r in quality_rules.ablation(ledger, "v2").collect():
        bit = 1 << names.index(r["rule"])
        assert r["n_failed"] == sum(b & bit > 0 for b in bits)
        assert r["n_failed_alone"] == sum(b == bit for b in bits)
    kept = quality_rules.filter_documents(table(spark))
    assert kept.columns == table(spark).columns
    assert kept.count() == sum(b == 0 for b in bits)


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    tokenizer = Tokenizer.from_file(byte_pairs.vocabulary_path())
    expected = []
    for i, text in odd_texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i, bytearray(np.array(ids, "<u4").tobytes()), len(ids)))
    encoded = byte_pairs.encode_documents(table(spark), vocabulary)
    assert rows_of(encoded, "doc_id", "ids", "n_tokens") == sorted(expected, key=repr)
    assert rows_of(byte_pairs.decode_documents(encoded, vocabulary), "doc_id", "text") == sorted(((i, t or "") for i, t in odd_texts()), key=repr)


def test_packing_fills_sequences_without_gaps(spark, vocabulary):
    placed = packing.pack_documents(table(spark), vocabulary).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == ends - placed["length"]).all()
    assert ends.max() <= packing.SEQUENCE_LENGTH
    assert len(placed[placed["piece"] == 0]) == len(odd_texts())


def test_dominance_reduction_keeps_an_optimal_packing():
    def optimal(items, capacity):
        best = len(items)
        for n in range(len(items) + 1):
            for rooms in itertools.product(range(n), repeat=len(items)) if n else [()] * (not items):
                if all(sum(w for w, r in zip(items, rooms, strict=True) if r == i) <= capacity for i in range(n)):
                    return min(best, n)
        return best

    rng = np.random.default_rng(3)
    for _ in range(60):
        items = rng.integers(1, 11, rng.integers(1, 6)).tolist()
        fixed, rest = packing.reduce_by_dominance(Counter(items), 10)
        left = [w for w, n in rest.items() for _ in range(n)]
        assert sum(n for n, _ in fixed) + optimal(left, 10) == optimal(items, 10)


def test_near_duplicate_classes(spark):
    found = dict(rows_of(near_duplicates.near_duplicate_classes(table(spark)), "doc_id", "class_id"))
    assert found == {None: None, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, 13: 13}
    kept = near_duplicates.keep_one_of_each_class(table(spark))
    assert kept.columns == table(spark).columns
    assert rows_of(kept, "doc_id") == sorted([(None,), *((i,) for i in (1, 4, 6, 7, 8, 9, 10, 11, 12, 13))], key=repr)


def test_bound_keeps_pairs_of_exactly_the_least_similarity(spark):
    # 4k common elements of bags with 9k together: 4k / (9k - 4k) = 0.8.
    sides = "{0}size long, {0}n_shared long, {0}shared array<long>"
    rows = []
    for k in range(1, 200):
        shared = [4 * k] + [0] * (near_duplicates.ELEMENT_GROUPS - 1)
        rows.append((4 * k + k // 2, 4 * k, shared, 5 * k - k // 2, 4 * k, shared))
    pairs = spark.createDataFrame(rows, f"{sides.format('')}, {sides.format('other_')}")
    assert pairs.filter(near_duplicates._may_link("", "other_")).count() == len(rows)
    apart = pairs.withColumn("other_size", pairs["other_size"] + 1)
    assert apart.filter(near_duplicates._may_link("", "other_")).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(150):
        keys = rng.integers(0, 2**63, 40).astype(np.uint64)
        a = rng.integers(0, 6, 40)
        b = np.where(rng.random(40) < 0.7, a, rng.integers(0, 6, 40))
        weights = np.concatenate([a, b])
        used = weights > 0
        one, two = near_duplicates.bag_signatures(np.repeat([0, 1], 40)[used], np.tile(keys, 2)[used], weights[used], 2)
        errors.append((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.015


def test_repeated_passages_equal_brute_force(spark):
    texts = [(i, WORD.findall(t or "")) for i, t in odd_texts()]
    times = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = []
    for doc, found in texts:
        copied = {j for i in range(len(found) - 34) if times[tuple(found[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for j, w in enumerate(found) if j not in copied)
        expected.append((doc, len(found), len(copied), hashlib.sha256(kept.encode()).hexdigest()))
    schema = "n_words long, n_removed long, kept_sha256 string"
    from pyspark.sql.types import StructType

    found = repeated_passages.parse_documents(table(spark), repeated_passages._digest, StructType.fromDDL(schema))
    assert rows_of(found, "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected, key=repr)
    assert repeated_passages.remove_repeated_passages(table(spark)).columns == table(spark).columns


def test_slices_with_and_without_repeated_passages(spark):
    # Each text is longer than a slice, so some slices hold no changed text.
    long = [(i, " ".join(f"{i}-{j}" for j in range(150_000))) for i in range(4)]
    passage = " ".join(f"shared{j}" for j in range(40))
    rows = [(i, f"{t} {passage}" if i > 1 else t) for i, t in long]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = repeated_passages.remove_repeated_passages(table(spark, rows)).select("doc_id", "text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(map(tuple, found)) == long


def test_license_notices(spark):
    texts = [(1, "Released under the MIT-License. under THE mit license"), (2, "the Apache Licence, Version 2.0"), (3, "CC BY-NC 4.0"), (4, None), (5, "apache license version 3")]
    found = rows_of(license_scan.scan_licenses(table(spark, texts)), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert found == [
        (1, 9, 2, 1, 5, "mit", "mit"), (2, 6, 0, None, None, "", "apache-2"), (3, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (4, 0, 0, None, None, "", ""), (5, 4, 0, None, None, "", ""),
    ]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i % 50)) for i in range(3000)] + [(i, "one text of a large group") for i in range(3000, 5000)]
    found = shards.assign_shards(table(spark, rows)).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 110
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert sorted(zip(found["doc_id"], found["text_crc32"], strict=True)) == sorted((i, zlib.crc32(t.encode())) for i, t in rows)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((900, 6)), 1)
    vectors[100:300] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [None] * 6), (1000, [float("nan")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole, expected = np.floor(256 * vectors), []
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(np.lexsort((np.arange(900), -scores))[:5], 1)]
    assert rows_of(vector_search.top_matches(df, df.filter("vec_id % 50 = 0")), "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)


def test_quality_scores_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = rule_ensemble.document_quality(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95


def test_network_gradients():
    network = language_model.Network()
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    rng = np.random.default_rng(0)
    words, targets = rng.integers(0, language_model.WORDS + 1, (2, 5, 3))
    state = rng.normal(size=(3, language_model.HIDDEN))

    def loss():
        at, states = state, []
        for w in words:
            at, _ = network.step(w, at)
            states.append(at)
        return -network.log_probabilities(np.concatenate(states), targets.ravel()).mean()

    for name, gradient in network.gradients(words, targets, state)[0].items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        network.weights[name][place] += 1e-5
        above = loss()
        network.weights[name][place] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[place], rel=1e-3)
        network.weights[name][place] += 1e-5


def test_language_model_beats_token_counts(spark, data_root):
    found = language_model.document_likelihoods(spark, os.path.join(data_root, "sf0.01")).filter("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum()


def test_language_model_learns_from_all_documents(spark):
    from pyspark.sql import functions as F

    # Made-up texts: many copies of one and, behind them by hash, texts in which each word tells the next.
    rng = np.random.default_rng(0)
    cycles = [" ".join(f"w{(start + i) % 50}" for i in range(60)) for start in rng.integers(0, 50, 600)]
    hashed = spark.createDataFrame([(f"copy {i} " * 30,) for i in range(500)], "text string").unionByName(spark.createDataFrame([(t,) for t in cycles], "text string"))
    lowest = hashed.orderBy(near_duplicates.text_node()).filter("text like 'copy%'").first()["text"]
    rows = list(enumerate([lowest] * 600 + cycles))
    found = language_model.score_documents(table(spark, rows), F.lit(True)).filter("doc_id >= 600").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.5 * found[1]


def test_empty_tables(spark, vocabulary):
    from pyspark.sql import functions as F

    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for made in (
        quality_rules.filter_documents(none), rule_ensemble.keep_good_documents(none, labels), byte_pairs.encode_documents(none, vocabulary),
        packing.pack_documents(none, vocabulary), near_duplicates.near_duplicate_classes(none), near_duplicates.keep_one_of_each_class(none),
        repeated_passages.remove_repeated_passages(none), license_scan.scan_licenses(none), shards.assign_shards(none),
        language_model.score_documents(none, F.lit(True)),
    ):
        assert made.count() == 0


def test_odd_rows_have_scores(spark):
    from pyspark.sql import functions as F

    assert language_model.score_documents(table(spark), F.lit(True)).filter("score < 0").count() == len(odd_texts())
    assert rule_ensemble.keep_good_documents(table(spark), spark.createDataFrame([(1, 1), (4, None)], "doc_id long, quality int")).columns == table(spark).columns
