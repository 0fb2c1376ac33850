"""Skew-safe ordered scans against plain per-key windows and brute force.

The rows are made up for the test: one key holds most rows (a hot key), one
key is NULL, and order values repeat so that ties exercise the tie-break.
"""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import prior_max_within, prior_value_within, rank_within


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        key = 1 if r < 0.6 else (None if r < 0.65 else rnd.randint(2, 60))
        ts = rnd.choice([None] + list(range(40)))
        rows.append((i, key, ts))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "lk bigint, k bigint, ts bigint").repartition(5)


def test_rank_within_matches_window(spark):
    df = _frame(spark)
    order = [F.col("ts").desc_nulls_last(), F.col("lk").desc()]
    got = {r["lk"]: r["rn"] for r in rank_within(df, ["k"], order).collect()}
    want_df = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    want = {r["lk"]: r["rn"] for r in want_df.collect()}
    assert got == want


def test_prior_max_within_brute_force(spark):
    rows = _rows()
    got = {r["lk"]: r["m"] for r in prior_max_within(_frame(spark), ["k"], [F.col("lk").asc()], "ts", "m").collect()}
    best = {}
    want = {}
    for lk, k, ts in sorted(rows):
        want[lk] = best.get(k)
        if ts is not None and (best.get(k) is None or ts > best[k]):
            best[k] = ts
    assert got == want


def test_prior_value_within_brute_force(spark):
    rows = _rows()
    got = {r["lk"]: r["p"] for r in prior_value_within(_frame(spark), ["k"], [F.col("lk").asc()], "ts", "p").collect()}
    last, want = {}, {}
    for lk, k, ts in sorted(rows):
        want[lk] = last.get(k)
        last[k] = ts
    assert got == want
