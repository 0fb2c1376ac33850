"""Jobs that show what one merge of a whole change log does, without publishing it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.common import AS_OF, ordered_target
from ledgerline.operators.changes import batch_profile, decoded_changes
from ledgerline.operators.merge import (
    MergePlan,
    compact_batch,
    join_to_target,
    key_columns_after_merge,
    merge_compacted,
    merged_value,
)
from ledgerline.plans.replay import state_as_of
from ledgerline.sources.zone import LandingZone
from ledgerline.spec import AUDIT_NAMES

# An arrival cutoff inside the bundled landing window, for the as-of rebuild.
REBUILD_CUTOFF = datetime(2026, 3, 20)


def _one_batch(spark: SparkSession, data_dir: str, table: str):
    """Spec, plan, compacted batch and current target for the whole log of ``table`` as one batch."""
    zone = LandingZone.reader(spark, data_dir)
    spec = zone.spec(table)
    landing = zone.landing(table)
    profile = batch_profile(landing, spec.payload_columns)
    plan = MergePlan(spec, profile.flagged)
    compacted = compact_batch(decoded_changes(landing, spec, profile.case_variants), plan)
    return zone, spec, plan, compacted, zone.target(table)


def _merged(spark, data_dir, table, as_of):
    zone, spec, plan, compacted, target = _one_batch(spark, data_dir, table)
    return spec, merge_compacted(compacted, target, plan, as_of)


def cdc_merge(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """The target after applying the whole change log as one batch."""
    spec, merged = _merged(spark, data_dir, table, as_of)
    return ordered_target(merged, spec)


def audit_columns(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Each resulting target row's key and audit columns after the one-batch merge."""
    spec, merged = _merged(spark, data_dir, table, as_of)
    return merged.select(*spec.primary_keys, *AUDIT_NAMES)


def cdc_update(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Target rows the merge overwrites, as they are after the update."""
    spec, merged = _merged(spark, data_dir, table, as_of)
    return ordered_target(merged.where(F.col("_updated")), spec)


def cdc_insert(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Rows the merge inserts, as they are after the whole merge."""
    spec, merged = _merged(spark, data_dir, table, as_of)
    return ordered_target(merged.where(F.col("_inserted")), spec)


def cdc_soft_delete(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Keys the merge soft-deletes, with the deletion time."""
    spec, merged = _merged(spark, data_dir, table, as_of)
    return merged.where(F.col("_deleted")).select(*spec.primary_keys, "dw_deleted_date")


def merge_counts(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Rows inserted, updated and deleted by the one-batch merge, and the input rows."""
    zone, spec, plan, compacted, target = _one_batch(spark, data_dir, table)
    jm = join_to_target(compacted, target, plan)
    return jm.frame.agg(
        F.count_if(F.col("_inserted")).alias("insert_count"),
        F.count_if(F.col("_updated")).alias("update_count"),
        F.count_if(F.col("_deleted")).alias("delete_count"),
        F.coalesce(F.sum("_b_rows"), F.lit(0)).cast("bigint").alias("batch_rows"),
    ).select(
        "insert_count",
        "update_count",
        "delete_count",
        (F.col("insert_count") + F.col("update_count") + F.col("delete_count")).alias("record_processed"),
        "batch_rows",
    )


def _key_select(jm, keys):
    return key_columns_after_merge(jm, keys)


def cdc_delete_guard(spark: SparkSession, data_dir: str, table: str = "agreement", as_of: datetime = AS_OF) -> DataFrame:
    """Delete candidates with the row's guard time, the delete's time and whether the delete applies."""
    zone, spec, plan, compacted, target = _one_batch(spark, data_dir, table)
    jm = join_to_target(compacted, target, plan)
    return jm.frame.where(F.col("_delete_candidate")).select(
        *_key_select(jm, plan.keys),
        F.col("_row_guard").alias("row_chgts"),
        F.col("_b_n.rcd").alias("delete_time"),
        F.col("_deleted").alias("applied"),
    )


def _flagged_payload(plan: MergePlan):
    return [(n, t) for n, t in plan.spec.payload_columns if plan.is_flagged(n)]


def unavailable_backfill(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """Per key with an upsert and per flagged column, the newest usable value in the batch."""
    zone, spec, plan, compacted, target = _one_batch(spark, data_dir, table)
    flagged = _flagged_payload(plan)
    keys = plan.keys
    if not flagged:
        return compacted.select(*keys, F.lit(None).cast("string").alias("column_name"),
                                F.lit(None).cast("string").alias("repaired_value")).limit(0)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_r_{n}").cast("string").alias("repaired_value"))
        for n, _ in flagged
    ])
    return compacted.where(F.col("_u").isNotNull()).select(*keys, F.explode(pairs).alias("_p")).select(
        *keys, "_p.column_name", "_p.repaired_value"
    )


def unavailable_keep_target(spark: SparkSession, data_dir: str, table: str = "member",
                            as_of: datetime = AS_OF) -> DataFrame:
    """For updated keys, flagged columns without a usable batch value, with the target value kept."""
    zone, spec, plan, compacted, target = _one_batch(spark, data_dir, table)
    jm = join_to_target(compacted, target, plan)
    flagged = [(n, t) for n, t in _flagged_payload(plan) if n.upper() in jm.target_upper]
    keys = plan.keys
    if not flagged:
        return jm.frame.select(*_key_select(jm, keys), F.lit(None).cast("string").alias("column_name"),
                               F.lit(None).cast("string").alias("kept_value")).limit(0)
    pairs = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"),
            merged_value(plan, n).isNull().alias("missing"),
            F.col(f"`{jm.target_upper[n.upper()]}`").cast("string").alias("kept_value"),
        )
        for n, _ in flagged
    ])
    return (
        jm.frame.where(F.col("_updated"))
        .select(*_key_select(jm, keys), F.explode(pairs).alias("_p"))
        .where(F.col("_p.missing"))
        .select(*keys, "_p.column_name", "_p.kept_value")
    )


def rebuild_state_as_of(spark: SparkSession, data_dir: str, table: str = "member",
                        cutoff: datetime = REBUILD_CUTOFF) -> DataFrame:
    """The target as it would stand at ``cutoff`` from the prior target and the changes arrived by then."""
    zone = LandingZone.reader(spark, data_dir)
    spec = zone.spec(table)
    return ordered_target(state_as_of(zone, table, cutoff, spec), spec)
