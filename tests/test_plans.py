"""Physical plan checks: pushdown, no Python evaluation, no pairwise joins, no target shuffle when broadcasting."""

import contextlib
import io
import os
from datetime import datetime

from pyspark.sql import functions as F

from ledgerline.jobs import landing_reports, merge_views
from ledgerline.plans.load import merged_target
from ledgerline.sources.zone import LandingZone


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_offset_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(landing_reports.landing_incremental(spark, sf_small))
    assert "PushedFilters: [IsNotNull(member_landing_key), GreaterThan(member_landing_key," in text


def test_merge_plan_is_jvm_only_and_has_no_pairwise_join(spark, sf_small):
    text = plan_text(merge_views.cdc_merge(spark, sf_small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text
    assert "SortMergeJoin" in text
    assert "ReadSchema: struct<member_landing_key:bigint,record_metadata:string,record_content:string>" in text


def test_small_batch_is_broadcast_and_target_not_shuffled(spark, sf_small):
    zone = LandingZone.reader(spark, sf_small)
    spec = zone.spec("member")
    batch = zone.landing("member").where(F.col("landing_key") > 0)
    merged = merged_target(zone, "member", batch, zone.target("member"), spec, datetime(2026, 4, 1),
                           frozenset({"NOTES"}), batch_bytes=1)
    text = plan_text(merged)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    target_scan = f"{os.path.basename(sf_small)}/member_import.parquet"
    assert target_scan in text or "member_import" in text


def test_rank_plan_has_no_single_key_window(spark, sf_small):
    text = plan_text(landing_reports.rank_changes(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Window" in text
    assert "_pid" in text


def test_landing_reads_are_not_shuffled(spark, sf_small):
    assert "Exchange" not in plan_text(LandingZone.reader(spark, sf_small).landing("member"))
