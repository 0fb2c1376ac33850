"""Approximate and validating jobs checked against brute-force computations on the same rows."""

import json
import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import landing_reports, runlog_jobs
from ledgerline.sources.landing import decode, landing_scan


def _within_rank(values, reported, q, tolerance=0.01):
    """``reported`` is a value of the group whose rank is within 1% of the group size of ceil(q*n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, tolerance * n)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_distinct_keys_per_day_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r["table_name"], r["day"]): (r["changes"], r["distinct_keys"])
           for r in landing_reports.approx_distinct_keys_per_day(spark, data_dir).collect()}
    exact = (
        landing_reports._keyed_all(spark, data_dir)
        .where(F.col("key_text").isNotNull())
        .groupBy("table_name", F.to_date("dw_created_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("key_text").alias("keys"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        changes, estimate = got[(r["table_name"], r["day"])]
        assert changes == r["changes"]
        assert abs(estimate - r["keys"]) <= 0.05 * r["keys"]


def test_hot_keys_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["member_id"]: r["est_changes"] for r in landing_reports.approx_hot_keys(spark, data_dir).collect()}
    changes, keys = landing_reports._member_changes(spark, data_dir)
    counts = {r["member_id"]: r["n"] for r in
              changes.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n


def test_lag_quantiles_are_ranked_values(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = landing_reports.replication_lag_quantiles(spark, data_dir).collect()
    rows = (
        decode(landing_reports.all_landing(spark, data_dir))
        .where(F.col("source_ts_ms").isNotNull())
        .select("table_name", F.to_date("dw_created_date").alias("day"),
                (F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                  "dw_created_date") - F.col("source_ts_ms")).alias("lag"))
        .collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault((r["table_name"], r["day"]), []).append(r["lag"])
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["table_name"], r["day"])]
        assert r["changes"] == len(values)
        for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _within_rank(values, r[name], q), (r["table_name"], r["day"], name)


def test_duration_quantiles_are_ranked_values(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = runlog_jobs.load_duration_quantiles(spark, data_dir).collect()
    groups = {}
    for r in spark.read.parquet(os.path.join(data_dir, "run_events.parquet")).collect():
        try:
            attrs = json.loads(r["record_attributes"]) if r["record_attributes"] else {}
        except ValueError:
            attrs = {}
        if r["value"] == "SUCCESS" and attrs.get("operation") == "STREAMS_PROCESSOR":
            groups.setdefault(attrs.get("table_name"), []).append(attrs.get("duration_seconds"))
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["table_name"]]
        assert r["loads"] == len(values)
        present = [float(v) for v in values if v is not None]
        if present:
            assert _within_rank(present, r["p50_seconds"], 0.5)
            assert _within_rank(present, r["p95_seconds"], 0.95)


def test_landing_scan_turns_blank_content_null_and_rejects_bad_json(spark, tmp_path):
    # The envelope texts below are made up for the test; the last one is deliberately broken JSON.
    schema = "t_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz"
    good = str(tmp_path / "good.parquet")
    spark.createDataFrame(
        [(1, '{"CreateTime": 1}', " \t\n", datetime(2024, 1, 1)), (2, '{"CreateTime": 2}', '{"a": 1}', datetime(2024, 1, 1))],
        schema,
    ).write.parquet(good)
    rows = {r["landing_key"]: r["record_content"] for r in landing_scan(spark, {"t": good}).collect()}
    assert rows == {1: None, 2: '{"a": 1}'}
    bad = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, '{"CreateTime": 1}', '{"a": ', datetime(2024, 1, 1))], schema).write.parquet(bad)
    with pytest.raises(Exception):
        landing_scan(spark, {"t": bad}).collect()
