"""Runs that continue in one work folder, the live run log, and reports that follow loads."""

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from ledgerline.jobs import landing_reports, loads, runlog_jobs
from ledgerline.jobs.common import AS_OF, zone_for
from ledgerline.operators.profiles import orphans
from ledgerline.operators.runlog_reports import load_health
from ledgerline.sources.zone import RUN_LOG_SCHEMA, names_matching, shared_work_dir
from tests.helpers import rows_of


def test_second_load_in_a_folder_is_idle_and_both_are_monitored(spark, sf_small):
    folder = shared_work_dir(spark, "t")
    first = loads.cdc_incremental_load(spark, sf_small, work_dir=folder).collect()
    second = loads.cdc_incremental_load(spark, sf_small, work_dir=folder).collect()
    assert rows_of(first) == rows_of(second)
    seen = [json.loads(r["record_attributes"]) for r in runlog_jobs.recent_runs(spark, sf_small, work_dir=folder).collect()
            if r["timestamp"] == AS_OF]
    assert len(seen) == 2 and sorted(a["record_processed"] > 0 for a in seen) == [False, True]


def test_nights_continue_from_each_other(spark, sf_small):
    folder = shared_work_dir(spark, "t")
    whole = loads.nightly_sync_and_load(spark, sf_small).collect()
    parts = [r for nights in (loads.NIGHTS[:2], loads.NIGHTS[2:])
             for r in loads.nightly_sync_and_load(spark, sf_small, nights, work_dir=folder).collect()]
    assert rows_of(whole) == rows_of(parts)
    assert {(r["run_time"], r["table_name"]) for r in whole} == {(n, t) for n in loads.NIGHTS for t in ("member", "agreement")}
    stored = {r["table_name"]: r["last_landing_key"] for r in runlog_jobs.last_checkpoint(spark, sf_small).collect()
              if r["schema"] == "IMPORT"}
    for table in ("member", "agreement"):
        landing = spark.read.parquet(f"{sf_small}/{table}_landing.parquet").select(f"{table}_landing_key", "dw_created_date").collect()
        checkpoint = stored.get(table, 0)
        for night in loads.NIGHTS:
            row = next(r for r in whole if (r["run_time"], r["table_name"]) == (night, table))
            pending = [k for k, arrived in landing if arrived < night and k > checkpoint]
            checkpoint = max(pending, default=checkpoint)
            assert (row["sync_status"], row["load_status"], row["last_landing_key"]) == ("SUCCESS", "SUCCESS", checkpoint)
            if not pending:
                assert row["insert_count"] == row["update_count"] == row["delete_count"] == 0


def test_compaction_keeps_every_record_in_few_files(spark, data_root):
    odd = os.path.join(data_root, "odd")  # its log holds exact repeats and records without attributes
    zone = zone_for(spark, odd, "t")
    for n in range(12):
        zone.append_run_record(AS_OF + timedelta(minutes=n // 2), "INFO", "SUCCESS", {"table_name": "member", "n": n // 2})
    before = rows_of(zone.run_log().collect())
    zone.compact_run_log()
    assert rows_of(zone.run_log().collect()) == before
    assert len(zone.run_log().inputFiles()) <= 2
    zone.append_run_record(AS_OF, "INFO", "SUCCESS", {"table_name": "agreement"})
    assert zone.run_log().count() == len(before) + 1
    zone.compact_run_log()
    zone.compact_run_log()
    assert zone.run_log().count() == len(before) + 1


def test_record_finished_in_the_old_folder_is_not_lost(spark, sf_small):
    zone = zone_for(spark, sf_small, "t")
    zone.append_run_record(AS_OF, "INFO", "SUCCESS", {"table_name": "member"})
    total = zone.run_log().count()
    zone.compact_run_log()
    late = spark.createDataFrame([(AS_OF, "INFO", "SUCCESS", '{"table_name":"late"}')], RUN_LOG_SCHEMA)
    late.write.parquet(f"{zone.work_dir}/run_events/late")
    assert zone.run_log().count() == total + 1
    zone.compact_run_log()
    assert zone.run_log().count() == total + 1


def test_failed_compaction_leaves_the_old_log(spark, sf_small, monkeypatch):
    zone = zone_for(spark, sf_small, "t")
    zone.append_run_record(AS_OF, "INFO", "SUCCESS", {"table_name": "member"})
    total = zone.run_log().count()
    written = zone._output

    def refuse(name):
        if name.startswith("run_log_switches"):
            raise OSError("no space")
        return written(name)

    monkeypatch.setattr(zone, "_output", refuse)
    with pytest.raises(OSError):
        zone.compact_run_log()
    assert zone.run_log().count() == total
    assert len(names_matching(spark, f"{zone.work_dir}/run_events", "*")) == 1


def test_compacted_log_of_loads(spark, sf_small):
    rows = loads.run_log_compaction(spark, sf_small).collect()
    stored = spark.read.parquet(f"{sf_small}/run_events.parquet").count()
    assert len(rows) == stored + 4
    assert [r["table_name"] for r in rows if r["timestamp"] == AS_OF].count("member") == 2


def test_load_health_counts_failures_since_the_last_success(spark):
    def record(minute, kind, value, table, **more):
        attrs = {"table_name": table, "schema": "IMPORT", "operation": "STREAMS_PROCESSOR", **more}
        return datetime(2024, 1, 1, 0, minute), kind, value, json.dumps(attrs)

    log = [
        record(1, "ERROR", "FAILED", "a"), record(2, "INFO", "SUCCESS", "a"), record(3, "ERROR", "FAILED", "a"),
        record(3, "ERROR", "FAILED", "a"), record(4, "ERROR", "FAILED", "a"), record(5, "INFO", "SUCCESS", "a", schema="OTHER"),
        record(1, "ERROR", "FAILED", "b"), (datetime(2024, 1, 1), "INFO", "SUCCESS", None),
    ]
    tables = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "table_name string")
    got = {r[0]: tuple(r[1:]) for r in load_health(spark.createDataFrame(log, RUN_LOG_SCHEMA), tables).collect()}
    at = {m: datetime(2024, 1, 1, 0, m) for m in range(6)}
    assert got == {"a": (at[4], at[2], 2), "b": (at[1], None, 1), "c": (None, None, 0)}


def test_health_report_sees_the_loads_it_follows(spark, sf_small):
    got = {r["table_name"]: r for r in loads.load_health_report(spark, sf_small).collect()}
    assert len(got) == 6 and all(r["last_run"] == AS_OF for r in got.values())
    for table in ("member", "agreement", "benefit"):
        assert (got[table]["last_success"], got[table]["failures_since"], got[table]["pending_rows"]) == (AS_OF, 0, 0)
    assert got["claim"]["pending_rows"] is None and got["claim"]["failures_since"] >= 1


def test_orphans_by_reason(spark):
    children = spark.createDataFrame(
        [(1, 10, False), (2, 11, False), (3, 12, False), (4, None, False), (5, 12, True)], "id int, member_id int, is_deleted boolean")
    parents = spark.createDataFrame([(10, False), (11, True), (None, False)], "member_id int, is_deleted boolean")
    got = rows_of(orphans(children, parents, ["id"], "member_id").collect())
    assert got == rows_of([(2, 11, "deleted"), (3, 12, "missing"), (4, None, "no_member")])


def _landing(spark, data_dir, table):
    for r in spark.read.parquet(f"{data_dir}/{table}_landing.parquet").collect():
        content = json.loads(r["record_content"]) if r["record_content"] and r["record_content"].strip() else None
        if content is not None:
            yield r, json.loads(r["record_metadata"]), content


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_drift_equals_brute_force(spark, data_root, folder):
    data_dir, want = os.path.join(data_root, folder), []
    for table in ("member", "agreement", "benefit"):
        days = defaultdict(list)
        for r, _, content in _landing(spark, data_dir, table):
            for field in content:
                if field not in ("__op", "__deleted", "__source_ts_ms", "__lsn", "__table"):
                    days[field].append(r["dw_created_date"].date())
        first, last = min(map(min, days.values())), max(map(max, days.values()))
        want += [(table, min(d), "appeared", f, len(d)) for f, d in days.items() if min(d) > first]
        want += [(table, max(d), "quiet", f, len(d)) for f, d in days.items() if max(d) < last]
    assert rows_of(landing_reports.schema_drift_report(spark, data_dir).collect()) == rows_of(want)


def test_lag_by_key_is_exact_for_small_groups(spark, sf_small):
    groups = defaultdict(list)
    for r, meta, content in _landing(spark, sf_small, "member"):
        headers = meta.get("headers") or {}
        source = headers.get("__source_ts_ms", content.get("__source_ts_ms"))
        key = (meta.get("key") or {}).get("member_id", content.get("member_id"))
        if source is not None:
            arrived = (r["dw_created_date"] - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            groups[None if key is None else str(key)].append(arrived - int(source))
    got = {r["key_1"]: r for r in landing_reports.replication_lag_by_key(spark, sf_small).where("table_name = 'member'").collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        lags.sort()
        row = got[key]
        assert (row["changes"], row["max_ms"], row["key_2"]) == (len(lags), lags[-1], None)
        if len(lags) < 100:
            want = [lags[math.ceil(q * len(lags)) - 1] for q in (0.5, 0.95, 0.99)]
            assert [row["p50_ms"], row["p95_ms"], row["p99_ms"]] == want
