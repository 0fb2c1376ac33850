"""The Spark merge against an independent DuckDB statement of the same merge."""

import os

import pytest

from ledgerline.jobs import merge_views
from ledgerline.jobs.sql import MEMBER_MERGE_SQL
from tests.helpers import duck_rows, rows_of

COLUMNS = (
    "member_id, balance, email, first_name, last_name, legacy_tier, notes, opt_in, plan_code, points, status, "
    "updated_at, dw_created_date, dw_updated_date, dw_deleted_date, is_deleted, record_change_flag"
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_member_merge_matches_duckdb(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = merge_views.cdc_merge(spark, data_dir).collect()
    want = duck_rows(f"SELECT {COLUMNS} FROM ({MEMBER_MERGE_SQL})", data_dir, ["member_landing", "member_import"])
    assert rows_of(got) == rows_of(want)


def test_merge_counts_match_duckdb(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = merge_views.merge_counts(spark, data_dir).first()
    want = duck_rows(
        f"SELECT count_if(_inserted), count_if(_updated), count_if(_deleted) FROM ({MEMBER_MERGE_SQL})",
        data_dir,
        ["member_landing", "member_import"],
    )[0]
    assert (got["insert_count"], got["update_count"], got["delete_count"]) == tuple(want)
    assert got["record_processed"] == sum(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_broadcast_and_shuffle_merges_agree(spark, data_root, folder):
    from ledgerline.operators.changes import decoded_changes
    from ledgerline.operators.merge import compact_batch, merge_compacted
    from ledgerline.plans.load import merge_plan
    from ledgerline.sources.zone import LandingZone

    data_dir = os.path.join(data_root, folder)
    zone = LandingZone.reader(spark, data_dir)
    for table in ("member", "agreement"):
        spec = zone.spec(table)
        landing = zone.landing(table)
        plan = merge_plan(landing, spec)
        compacted = compact_batch(decoded_changes(landing, spec), plan)
        shuffled = merge_compacted(compacted, zone.target(table), plan, merge_views.AS_OF)
        broadcast = merge_compacted(compacted, zone.target(table), plan, merge_views.AS_OF, broadcast_batch=True)
        assert rows_of(shuffled.collect()) == rows_of(broadcast.collect())
        marked = merge_compacted(compacted, zone.target(table), plan, merge_views.AS_OF, changes=landing.count())
        assert rows_of(shuffled.collect()) == rows_of(marked.collect())
        joins = [line for line in marked._jdf.queryExecution().sparkPlan().toString().splitlines() if "BroadcastHashJoin" in line]
        assert joins and all("_word" in line for line in joins), "a batch itself is not broadcast, only marks of its keys"
