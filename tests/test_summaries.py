"""Answers from daily summaries against exact counts and distributions in plain Python."""

import json
from bisect import bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.jobs import insight_jobs, landing_reports
from ledgerline.operators import summaries

START = datetime(2026, 3, 1, 12)


def _landing(spark, contents):
    """A landing log from (day, content) pairs."""
    rows = [("t", i, "{}", None if c is None else json.dumps(c), START + timedelta(days=day)) for i, (day, c) in enumerate(contents)]
    return spark.createDataFrame(rows, "table_name string, landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz")


def test_distinct_keys_of_every_span(spark, sf_small):
    days = defaultdict(lambda: defaultdict(list))
    for r in landing_reports._keyed_all(spark, sf_small).collect():
        days[r["table_name"]][r["dw_created_date"].date()].append(r["key_text"])
    got = {(r["table_name"], r["first_day"], r["last_day"]): r for r in insight_jobs.distinct_keys_any_range(spark, sf_small).collect()}
    assert len(got) == sum(len(d) * (len(d) + 1) // 2 for d in days.values())
    for (table, first, last), r in got.items():
        keys = [k for day, found in days[table].items() if first <= day <= last for k in found]
        exact = len(set(keys) - {None})
        assert r["changes"] == len(keys)
        assert abs(r["distinct_keys"] - exact) <= 0.05 * exact


def test_new_changes_are_added_without_the_older_ones(spark, sf_small, tmp_path):
    data, folder = str(tmp_path / "data"), str(tmp_path / "summaries")
    for name in ("ddl_control", "run_events", "table_groups"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    logs = {t: spark.read.parquet(f"{sf_small}/{t}_landing.parquet") for t in ("member", "agreement", "benefit")}

    def arrive(condition):
        for table, log in logs.items():
            half = log.agg(F.expr(f"percentile_approx({table}_landing_key, 0.5)")).first()[0]
            log.where(f"{table}_landing_key {condition} {half}").write.mode("overwrite").parquet(f"{data}/{table}_landing.parquet")

    arrive("<=")
    first = insight_jobs.summarise_new_changes(spark, data, folder).agg(F.sum("changes")).first()[0]
    # The older half is gone from the log, so only the stored summaries can account for it.
    arrive(">")
    both = insight_jobs.summarise_new_changes(spark, data, folder)
    whole = insight_jobs.distinct_keys_any_range(spark, sf_small)
    assert 0 < first < both.agg(F.sum("changes")).first()[0]
    assert sorted(map(tuple, summaries.distinct_keys_by_span(both).collect())) == sorted(map(tuple, whole.collect()))
    again = insight_jobs.summarise_new_changes(spark, data, folder)
    assert again.agg(F.sum("changes")).first() == both.agg(F.sum("changes")).first()


def test_days_with_null_keys_only(spark):
    keyed = spark.createDataFrame([("t", 1, START, None), ("t", 2, START + timedelta(days=1), "k")], "table_name string, landing_key bigint, dw_created_date timestamp_ntz, key_text string")
    stored = summaries.key_summaries(keyed)
    spans = {(r["first_day"].day, r["last_day"].day): (r["changes"], r["distinct_keys"]) for r in summaries.distinct_keys_by_span(stored).collect()}
    assert spans == {(1, 1): (1, 0), (1, 2): (2, 1), (2, 2): (1, 1)}
    assert [tuple(r) for r in summaries.distinct_keys_between(stored, date(2026, 3, 1), date(2026, 3, 2)).collect()] == [("t", 2, 1)]


def _distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in a + b)


def test_value_drift_of_the_logs(spark, sf_small):
    days = defaultdict(lambda: defaultdict(list))
    for table in ("member", "agreement", "benefit"):
        for r in spark.read.parquet(f"{sf_small}/{table}_landing.parquet").collect():
            content = json.loads(r["record_content"]) if (r["record_content"] or "").strip() else None
            for field, value in (content or {}).items():
                if type(value) in (int, float) and not field.startswith("__"):
                    days[table, field][r["dw_created_date"].date()].append(float(value))
    expected = {}
    for key, found in days.items():
        order = sorted(found)
        for before, day in zip(order, order[1:]):
            expected[*key, day, before] = (len(found[day]), len(found[before]), _distance(found[day], found[before]))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in insight_jobs.value_drift_report(spark, sf_small).collect()}
    assert got.keys() == expected.keys() and expected
    for key, (n, n_before, distance) in expected.items():
        assert got[key][:2] == (n, n_before)
        assert abs(got[key][2] - distance) <= 0.02


def test_value_drift_of_equal_apart_and_missing_days(spark):
    same = [(day, {"x": v, "text": "5", "none": None}) for day in (0, 2) for v in (1, 2.5, 2.5, -7)]
    apart = [(3, {"x": 10**30}), (3, None), (3, {}), (5, {"X": 1})]
    many = [(day, {"big": v + 2000 * day}) for day in (0, 1) for v in range(10_000)]
    got = {(r["field"], r["day"].day, r["previous_day"].day): r["distance"] for r in summaries.value_drift(_landing(spark, same + apart + many)).collect()}
    assert got.keys() == {("x", 3, 1), ("x", 4, 3), ("big", 2, 1)}
    assert got["x", 3, 1] == 0 and got["x", 4, 3] == 1 and abs(got["big", 2, 1] - 0.2) <= 0.02
