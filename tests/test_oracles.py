"""Every job with reference SQL against that SQL, on the small and the odd tables."""

import os

import pytest

from ledgerline.jobs import landing_reports, merge_views, runlog_jobs
from ledgerline.jobs.sql import ORACLES
from tests.helpers import rows_of

TABLES = [
    "member_landing", "agreement_landing", "benefit_landing", "member_import", "agreement_import",
    "ddl_control", "run_events", "table_groups",
]

JOBS = {
    "last_checkpoint": runlog_jobs.last_checkpoint,
    "recent_runs": runlog_jobs.recent_runs,
    "table_run_stats": runlog_jobs.table_run_stats,
    "run_status": runlog_jobs.run_status,
    "recent_failures": runlog_jobs.recent_failures,
    "daily_load_totals": runlog_jobs.daily_load_totals,
    "failure_streaks": runlog_jobs.failure_streaks,
    "stale_tables": runlog_jobs.stale_tables,
    "checkpoint_regressions": runlog_jobs.checkpoint_regressions,
    "run_log_summary": runlog_jobs.run_log_summary,
    "drop_tombstones": landing_reports.drop_tombstones,
    "envelope_decode": landing_reports.envelope_decode,
    "key_extract": landing_reports.key_extract,
    "keyed_count": landing_reports.keyed_count,
    "key_shape_profile": landing_reports.key_shape_profile,
    "change_volume_by_hour": landing_reports.change_volume_by_hour,
    "top_changed_keys": landing_reports.top_changed_keys,
    "late_change_report": landing_reports.late_change_report,
    "duplicate_deliveries": landing_reports.duplicate_deliveries,
    "rank_changes": landing_reports.rank_changes,
    "compact_changes": landing_reports.compact_changes,
    "null_key_changes": landing_reports.null_key_changes,
    "target_state_summary": landing_reports.target_state_summary,
    "discovery_window": landing_reports.discovery_window,
    "pending_count": runlog_jobs.pending_count,
    "batch_high_watermark": runlog_jobs.batch_high_watermark,
    "landing_incremental": landing_reports.landing_incremental,
    "cdc_merge": merge_views.cdc_merge,
    "audit_columns": merge_views.audit_columns,
    "cdc_update": merge_views.cdc_update,
    "cdc_insert": merge_views.cdc_insert,
    "cdc_soft_delete": merge_views.cdc_soft_delete,
    "merge_counts": merge_views.merge_counts,
    "field_presence_profile": landing_reports.field_presence_profile,
    "unavailable_columns": landing_reports.unavailable_columns,
    "unavailable_value_profile": landing_reports.unavailable_value_profile,
    "target_key_audit": landing_reports.target_key_audit,
    "cdc_delete_guard": merge_views.cdc_delete_guard,
}


@pytest.fixture(scope="module")
def duck():
    import duckdb

    cons = {}

    def get(data_dir):
        if data_dir not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
            cons[data_dir] = con
        return cons[data_dir]

    return get


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, duck, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = JOBS[name](spark, data_dir).collect()
    want = duck(data_dir).sql(ORACLES[name]).fetchall()
    assert rows_of(got) == rows_of(want)
