"""The corpus pipeline as a whole, near-duplicate classes against brute force, and labels that teach nothing."""

import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from ledgerline.llm import near_duplicates, rule_ensemble
from tests.llm.cases import table, words


def test_every_stage_hands_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns, name
        left = {r["doc_id"] for r in docs.collect()}
        assert left <= ids and len(left) > len(ids) / 2, name
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == ids
    used = Counter()
    for r in packed:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 2048
    whole = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r["doc_id"], r["piece"], r["length"]) for r in whole) == sorted((r["doc_id"], r["piece"], r["length"]) for r in packed)


@pytest.mark.parametrize("labels", [[], [(1, None)], [(5000 + i, i % 2) for i in range(50)], [(i, 1) for i in range(100)]])
def test_labels_that_teach_nothing_remove_nothing(spark, labels):
    """No labels, only null ones, those of other documents, and labels of one kind."""
    docs = table(spark, [(i, " ".join(words(i, 60))) for i in range(100)])
    with pytest.warns(UserWarning, match="all are kept"):
        kept = rule_ensemble.keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert kept.count() == 100


def test_classes_equal_those_of_all_comparisons(spark):
    """Made-up texts: families of edited copies, with edits around the limit, and texts that share a passage only."""
    rng, rows = random.Random(8), []
    for family in range(12):
        first = words(family, 150)
        for _ in range(8):
            text = list(first)
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(150)] = "edited"
            rows.append((len(rows), " ".join(text)))
    passage = words(99, 60)
    rows += [(len(rows) + i, " ".join([*passage, *words(200 + i, rng.randint(5, 90))])) for i in range(60)]
    rows += [(1000 + i, "two words") for i in range(3)]

    found = re.compile(r"[^\x20\x09-\x0D]+").findall
    bags = {i: Counter(zip(*[found(t)[k:] for k in range(5)], strict=False)) or Counter([tuple(found(t))]) for i, t in rows}
    classes = {i: i for i in bags}
    for i, a in bags.items():
        for j, b in bags.items():
            if j < i and (a & b).total() >= 0.8 * (a | b).total() - 1e-9 and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = {k: low if c == high else c for k, c in classes.items()}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert got == classes
