"""Jobs over the whole history of a source table, and checks of its target against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import envelope as E
from ledgerline.jobs.common import zone_for
from ledgerline.operators import history, reconcile
from ledgerline.operators.changes import flagged_columns
from ledgerline.plans.replay import replay_by_day
from ledgerline.sources.landing import decode
from ledgerline.sources.zone import LandingZone, new_run_id


def _counting(zone: LandingZone, table: str) -> DataFrame:
    spec = zone.spec(table)
    landing = zone.landing(table)
    return history.counting_changes(landing, zone.target(table), spec, flagged_columns(landing, spec.payload_columns))


def member_history(spark: SparkSession, data_dir: str, table: str = "member", work_dir: str | None = None) -> DataFrame:
    """Writes the history table, one row for each version of a member with its valid time, and reads it back."""
    zone = zone_for(spark, data_dir, "history", work_dir)
    path = f"{zone.work_dir}/history/{table}/{new_run_id()}"
    history.versions(_counting(zone, table), zone.spec(table)).write.parquet(path)
    return spark.read.parquet(path)


def agreements_with_member_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agreement change with the plan, status and balance that its member had at that moment."""
    zone = zone_for(spark, data_dir, "as-of")
    content = F.col("_content")
    changes = decode(zone.landing("agreement"), zone.spec("agreement").key_columns, combine_null_keys=False)
    moments = changes.where(F.col("_change.source_ts_ms").isNotNull()).select(
        F.col("_change.landing_key").alias("landing_key"), "agreement_id", "tenant_id",
        E.typed_value(F.variant_get(content, E.json_path("member_id"), "variant"), "bigint").alias("member_id"),
        F.col("_change.source_ts_ms").alias("_changed"),
    )
    found = history.state_at(moments, "member_id", "_changed", _counting(zone, "member"), zone.target("member"), ["plan_code", "status", "balance"], "member_")
    return found.select(
        "landing_key", "agreement_id", "tenant_id", "member_id", E.ntz_from_epoch_millis(F.col("_changed")).alias("changed_at"),
        "member_found", "member_valid_from", "member_plan_code", "member_status", "member_balance",
    )


def source_target_reconciliation(spark: SparkSession, data_dir: str, table: str = "agreement") -> DataFrame:
    """Keys at which the target, after its daily loads, differs from the source's newest state."""
    zone = zone_for(spark, data_dir, "reconcile")
    target = replay_by_day(zone, table).read(spark)
    return reconcile.disagreements(zone.landing(table), target, zone.spec(table))
