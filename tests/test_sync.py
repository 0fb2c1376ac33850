"""Schema sync and target evolution are additive and idempotent; idle runs at checkpoint 0 log nothing."""

from datetime import datetime

from ledgerline.jobs.common import AS_OF, zone_for
from ledgerline.plans.load import idle_run
from ledgerline.plans.sync import evolve_target, schema_sync


def test_sync_twice_adds_nothing_the_second_time(spark, sf_small):
    zone = zone_for(spark, sf_small, "sync_twice")
    first = schema_sync(zone, "member", AS_OF)
    assert first.status == "SUCCESS" and first.new_columns > 0
    new_names = {n for n, _, is_new in first.columns if is_new}
    target_cols = set(zone.target("member").columns)
    assert new_names <= target_cols
    second = schema_sync(zone, "member", AS_OF)
    assert second.status == "SUCCESS" and second.new_columns == 0
    assert not any(is_new for _, _, is_new in second.columns)
    assert {(n, t) for n, t, _ in second.columns} == {(n, t) for n, t, _ in first.columns}
    assert set(zone.target("member").columns) == target_cols


def test_existing_rows_read_null_in_new_columns(spark, sf_small):
    zone = zone_for(spark, sf_small, "evolve")
    before = zone.target("member").count()
    assert evolve_target(zone, "member", [("zz_new", "string"), ("Balance", "double")], AS_OF) == 1
    assert evolve_target(zone, "member", [("zz_new", "string")], AS_OF) == 0
    evolved = zone.target("member")
    assert evolved.columns[-1] == "zz_new"
    assert evolved.count() == before
    assert evolved.where("zz_new IS NOT NULL").count() == 0


def test_idle_run_at_checkpoint_zero_logs_nothing(spark, sf_small):
    zone = zone_for(spark, sf_small, "idle0")
    result = idle_run(zone, "member", datetime(2026, 4, 1), "IMPORT", 0, 0.0)
    assert result.status == "SUCCESS" and not result.logged
    assert zone.run_log().count() == spark.read.parquet(f"{sf_small}/run_events.parquet").count()


def test_spec_rows_are_appended_and_old_rows_stay(spark, sf_small):
    from pyspark.sql import functions as F

    zone = zone_for(spark, sf_small, "specs")
    base = zone.control().count()
    for table in ("member", "agreement", "benefit"):
        schema_sync(zone, table, AS_OF)
    assert zone.control().count() == base + 3
    current = {r["table_name"]: r for r in zone.current_specs().collect()}
    assert current["agreement"]["guard_column"] == "chgts"
    assert current["member"]["guard_column"] is None
    assert current["benefit"]["primary_keys"] == ["benefit_code"]
    for table in ("member", "agreement", "benefit"):
        assert current[table]["updated_at"] == AS_OF
        names = [c["name"] for c in current[table]["columns"]]
        assert names == sorted(names)
    assert current["provider"]["updated_at"] is None
    assert zone.control().where(F.col("table_name") == "member").count() == 3


def test_later_of_two_syncs_at_one_time_wins(spark, sf_small):
    zone = zone_for(spark, sf_small, "tie")
    for mode in (None, "FULL"):
        latest = schema_sync(zone, "benefit", AS_OF, mode=mode)
        assert zone.spec("benefit").columns == tuple(sorted(latest.spec.columns))
