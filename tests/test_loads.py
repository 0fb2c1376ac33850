"""Checkpointed loads: publish, idle runs, replays, interrupted runs and failures."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import loads, merge_views
from ledgerline.jobs.common import AS_OF, zone_for
from ledgerline.plans.load import incremental_load
from ledgerline.sources.zone import LandingZone
from tests.helpers import rows_of


def test_load_then_idle_run(spark, sf_small):
    zone = zone_for(spark, sf_small, "t")
    checkpoint = zone.last_checkpoint("member")
    first = incremental_load(zone, "member", AS_OF)
    assert first.status == "SUCCESS" and first.logged
    top = zone.landing("member").agg(F.max("landing_key")).first()[0]
    assert first.last_landing_key == top
    assert zone.last_checkpoint("member") == top > checkpoint
    path = zone.target_version("member").path
    second = incremental_load(zone, "member", AS_OF)
    assert (second.insert_count, second.update_count, second.delete_count) == (0, 0, 0)
    assert second.last_landing_key == top
    assert zone.target_version("member").path == path


def test_counts_equal_merge_flags(spark, sf_small):
    zone = zone_for(spark, sf_small, "t")
    result = incremental_load(zone, "member", AS_OF, override=0)
    counts = merge_views.merge_counts(spark, sf_small).first()
    assert (result.insert_count, result.update_count, result.delete_count) == (
        counts["insert_count"], counts["update_count"], counts["delete_count"])
    published = zone.target("member")
    assert rows_of(published.collect()) == rows_of(merge_views.cdc_merge(spark, sf_small).select(published.columns).collect())


def test_interrupted_load_reruns_to_the_same_result(spark, sf_small):
    once = loads.cdc_incremental_load(spark, sf_small).collect()
    again = loads.load_crash_recovery(spark, sf_small).collect()
    assert rows_of(once) == rows_of(again)


def test_replay_from_zero_logs_top_key(spark, sf_small):
    zone = zone_for(spark, sf_small, "t")
    result = incremental_load(zone, "agreement", AS_OF, override=0)
    top = zone.landing("agreement").agg(F.max("landing_key")).first()[0]
    assert result.last_landing_key == top == zone.last_checkpoint("agreement")


#: Message key, content: a text in a number column, and fractions in a whole-number key, which must not hit row 1.
BROKEN = [({"id": 1}, {"id": 1, "qty": "not a number"}), ({"id": 1.5}, {"id": 1, "qty": 7}), (None, {"id": 1.5, "qty": 7})]


@pytest.fixture(params=BROKEN)
def broken_zone(spark, tmp_path, request):
    """A one-table zone whose single change holds a value that cannot be cast (made up for the test)."""
    data = str(tmp_path / "data")
    key, content = request.param
    meta = json.dumps({"CreateTime": 1700000000000, "key": key, "headers": {"__op": "u", "__source_ts_ms": 1, "__lsn": 1}})
    spark.createDataFrame(
        [(1, meta, json.dumps(content), datetime(2024, 1, 2))],
        "acct_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz",
    ).write.parquet(f"{data}/acct_landing.parquet")
    spark.createDataFrame(
        [("acct", ["id"], [{"name": "id", "type": "bigint"}, {"name": "qty", "type": "bigint"}], None,
          datetime(2024, 1, 1), "tester", None, None)],
        "table_name string, primary_keys array<string>, columns array<struct<name:string,type:string>>, "
        "guard_column string, created_at timestamp_ntz, created_by string, updated_at timestamp_ntz, updated_by string",
    ).write.parquet(f"{data}/ddl_control.parquet")
    spark.createDataFrame([], "timestamp timestamp_ntz, record_type string, value string, record_attributes string") \
        .write.parquet(f"{data}/run_events.parquet")
    spark.createDataFrame(
        [(1, 5, datetime(2024, 1, 1), None, None, False, "c")],
        "id bigint, qty bigint, dw_created_date timestamp_ntz, dw_updated_date timestamp_ntz, "
        "dw_deleted_date timestamp_ntz, is_deleted boolean, record_change_flag string",
    ).write.parquet(f"{data}/acct_import.parquet")
    return LandingZone(spark, data, str(tmp_path / "work"))


def test_failed_load_keeps_target_and_checkpoint(broken_zone):
    zone = broken_zone
    before = zone.target_version("acct").path
    with pytest.raises(Exception):
        incremental_load(zone, "acct", datetime(2024, 1, 3))
    assert zone.target_version("acct").path == before
    assert zone.last_checkpoint("acct") == 0
    records = zone.run_log().collect()
    assert [(r["record_type"], r["value"]) for r in records] == [("ERROR", "FAILED")]
    attrs = json.loads(records[0]["record_attributes"])
    assert attrs["insert_count"] == attrs["update_count"] == attrs["delete_count"] == 0
    assert attrs["error"]


def test_missing_landing_table_fails_alone(spark, sf_small):
    result = loads.multi_table_load(spark, sf_small).collect()
    status = {r["table_name"]: r["status"] for r in result}
    assert status["member"] == "SUCCESS" and status["agreement"] == "SUCCESS"
    for name in ("claim", "claim_line", "benefit_rider"):
        assert status[name] == "FAILED"
        row = next(r for r in result if r["table_name"] == name)
        assert row["record_processed"] == 0 and row["last_landing_key"] is None
    assert os.path.isdir(sf_small)
