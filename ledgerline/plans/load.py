"""Checkpointed incremental load of one table.

Steps: read the checkpoint from the run log; count the rows past it and their
largest landing key in one aggregate (nothing pending: leave the target alone
and carry the checkpoint forward); bootstrap a table with no spec; find the
flagged columns; merge the batch onto the current target version; write the
result to a fresh folder; append the success record that publishes the
version and the new checkpoint together.

On any error the target version and the checkpoint stay as they were, a
failure record is appended and the error is raised.  A load stopped before its
success record leaves an unpublished folder that no reader follows, so rerunning
the same load gives the same result.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.operators.changes import batch_profile, decoded_changes, flagged_columns
from ledgerline.operators.merge import ACTION_FLAGS, MergePlan, compact_batch, merge_compacted, merge_count_columns, target_rows
from ledgerline.plans.sync import create_empty_target, schema_sync
from ledgerline.sources.zone import (
    DEFAULT_SCHEMA,
    ERROR,
    FAILED,
    INFO,
    LOAD_OPERATION,
    SKIPPED,
    SUCCESS,
    LandingZone,
    TargetVersion,
    columns_of,
    new_run_id,
    path_exists,
)
from ledgerline.spec import TableSpec

LOAD_RESULT_DDL = (
    "table_name string, status string, record_processed bigint, insert_count bigint, "
    "update_count bigint, delete_count bigint, last_landing_key bigint"
)


@dataclass
class LoadResult:
    table_name: str
    status: str
    insert_count: int = 0
    update_count: int = 0
    delete_count: int = 0
    last_landing_key: int | None = None
    target_path: str | None = None
    error: str | None = None
    logged: bool = False

    @property
    def record_processed(self) -> int:
        return self.insert_count + self.update_count + self.delete_count

    def row(self) -> tuple:
        return (
            self.table_name,
            self.status,
            self.record_processed,
            self.insert_count,
            self.update_count,
            self.delete_count,
            self.last_landing_key,
        )


def merge_plan(landing_batch: DataFrame, spec: TableSpec) -> MergePlan:
    return MergePlan(spec, flagged_columns(landing_batch, spec.payload_columns))


# Largest batch, in bytes of typed rows, whose compacted form is broadcast to the target scan.
DEFAULT_BROADCAST_BATCH_BYTES = 256 * 1024 * 1024
BROADCAST_BATCH_CONF = "spark.ledgerline.broadcastBatchBytes"


def broadcast_limit(spark) -> int:
    return int(spark.conf.get(BROADCAST_BATCH_CONF, str(DEFAULT_BROADCAST_BATCH_BYTES)))


def merged_target(zone: LandingZone, table: str, landing_batch: DataFrame, target: DataFrame,
                  spec: TableSpec, as_of: datetime, flagged: frozenset[str] | None = None,
                  batch_bytes: int | None = None, case_variants: frozenset[str] | None = None) -> DataFrame:
    """The merged target (with action flags) for one batch of landing rows.

    When the bound on the batch's typed rows is within the broadcast limit, the
    compacted batch (at most one row per change) is broadcast and the target
    is not shuffled; otherwise both sides are shuffled by key.
    """
    plan = MergePlan(spec, flagged) if flagged is not None else merge_plan(landing_batch, spec)
    small = batch_bytes is not None and batch_bytes <= broadcast_limit(zone.spark)
    compacted = compact_batch(decoded_changes(landing_batch, spec, case_variants), plan)
    if small:
        # The broadcast side, the key probe and the inserts all read the compacted
        # batch; materialising it once in the shared checkpoint folder parses the
        # batch once and cuts the lineage.
        compacted = compacted.checkpoint(eager=True)
    return merge_compacted(compacted, target, plan, as_of, broadcast_batch=small)


def write_version(zone: LandingZone, table: str, merged: DataFrame, run_id: int) -> tuple[TargetVersion, dict]:
    """Writes a merged target to a fresh folder, gathering the action counts during the write."""
    observation = Observation(f"merge_{table}_{run_id}")
    observed = merged.observe(observation, *merge_count_columns())
    path = zone.new_version_path(table, run_id)
    rows = target_rows(observed)
    rows.write.parquet(path)
    counts = {k: int(v or 0) for k, v in observation.get.items()}
    return TargetVersion(path, columns_of(rows)), counts


#: Applies changed rows to a target; returns the version to read from now on, or None if it changed the target in place.
RowWriter = Callable[[DataFrame, TargetVersion], TargetVersion | None]


def write_changes(zone: LandingZone, table: str, merged: DataFrame, run_id: int, version: TargetVersion,
                  writer: RowWriter) -> tuple[TargetVersion, dict]:
    """Hands ``writer`` each changed row once, as it stands after the merge, with ``_action`` insert, update or delete.

    The rows are stored first, so a writer may read them as often as it likes.
    """
    observation = Observation(f"changes_{table}_{run_id}")
    action = F.when(F.col("_inserted"), "insert").when(F.col("_deleted"), "delete").otherwise("update")
    changed = merged.observe(observation, *merge_count_columns()).where(" OR ".join(ACTION_FLAGS))
    path = f"{zone.work_dir}/changes/{table}/{run_id}"
    changed.withColumn("_action", action).drop(*ACTION_FLAGS).write.parquet(path)
    counts = {k: int(v or 0) for k, v in observation.get.items()}
    return writer(zone.spark.read.parquet(path), version) or version, counts


def success_attrs(table, schema, counts, last_key, version: TargetVersion, run_id, started) -> dict:
    return {
        "table_name": table,
        "schema": schema,
        "operation": LOAD_OPERATION,
        "record_processed": counts["insert_count"] + counts["update_count"] + counts["delete_count"],
        "insert_count": counts["insert_count"],
        "update_count": counts["update_count"],
        "delete_count": counts["delete_count"],
        "last_landing_key": last_key,
        "duration_seconds": round(time.time() - started, 3),
        "target_path": version.path,
        "target_columns": json.dumps([list(c) for c in version.columns]) if version.columns else None,
        "run_id": run_id,
    }


def failure_attrs(table: str, schema: str, error: Exception) -> dict:
    return {
        "table_name": table,
        "schema": schema,
        "operation": LOAD_OPERATION,
        "error": f"{type(error).__name__}: {error}",
        "record_processed": 0,
        "insert_count": 0,
        "update_count": 0,
        "delete_count": 0,
    }


def incremental_load(
    zone: LandingZone,
    table: str,
    as_of: datetime,
    schema: str = DEFAULT_SCHEMA,
    override: int = -1,
    before_publish: Callable[[TargetVersion], None] | None = None,
    bootstrap_mode: str = "FULL",
    writer: RowWriter | None = None,
) -> LoadResult:
    """Loads the changes past the table's checkpoint (or past ``override`` when above -1).

    A table without a spec is bootstrapped: synced in ``bootstrap_mode`` and
    then loaded from key 0 onto a new target.  The default discovers types
    over the whole log, i.e. over every row the bootstrap loads, so that no
    historical value overflows a type inferred from a recent sample.

    ``before_publish`` runs after the new version is written and before the
    success record is appended; it lets callers observe or interrupt that gap.

    With a ``writer``, for targets that support row-level changes, only the
    changed rows are written.  The checkpoint moves after the writer succeeds; a
    load stopped in between hands over its rows again, so writers match by key.
    """
    started = time.time()
    logged_checkpoint, version = zone.run_state(table, schema)
    checkpoint = override if override > -1 else logged_checkpoint
    try:
        if not zone.has_landing(table):
            raise FileNotFoundError(f"landing table for {table!r} not found")
        spec = zone.spec(table)
        spec_was_missing = spec is None
        if spec is None:
            # First sight of the table: discover it, then load its whole log onto a new target.
            sync = schema_sync(zone, table, as_of, mode=bootstrap_mode, schema=schema)
            if sync.status == FAILED:
                raise RuntimeError(f"schema sync failed: {sync.error}")
            spec = sync.spec if sync.status == SUCCESS else None
            if spec is None:
                return LoadResult(table, SKIPPED, last_landing_key=checkpoint, error=sync.error)
            if override <= -1:
                checkpoint = 0

        pending_rows = zone.landing(table).where(F.col("landing_key") > F.lit(checkpoint))
        profile = batch_profile(pending_rows, spec.payload_columns)
        if profile.rows == 0:
            return idle_run(zone, table, as_of, schema, checkpoint, started, version)

        # The slice is bounded by the largest key seen, so rows landing meanwhile wait for the next run.
        high = int(profile.high_key)
        batch = pending_rows.where(F.col("landing_key") <= F.lit(high))
        run_id = new_run_id()
        if spec_was_missing:
            version = zone.target_version(table, schema)
        if not path_exists(zone.spark, version.path):
            version = create_empty_target(zone, spec, run_id)
        merged = merged_target(zone, table, batch, version.read(zone.spark), spec, as_of, profile.flagged,
                               profile.typed_bytes, profile.case_variants)
        if writer is None:
            new_version, counts = write_version(zone, table, merged, run_id)
        else:
            new_version, counts = write_changes(zone, table, merged, run_id, version, writer)
        if before_publish is not None:
            before_publish(new_version)
        zone.append_run_record(
            as_of, INFO, SUCCESS, success_attrs(table, schema, counts, high, new_version, run_id, started)
        )
        return LoadResult(table, SUCCESS, counts["insert_count"], counts["update_count"],
                          counts["delete_count"], high, new_version.path, logged=True)
    except Exception as exc:
        zone.append_run_record(as_of, ERROR, FAILED, failure_attrs(table, schema, exc))
        raise


def idle_run(zone: LandingZone, table: str, as_of: datetime, schema: str, checkpoint: int, started: float,
             version: TargetVersion | None = None) -> LoadResult:
    """Nothing pending: the target stays; a checkpoint above 0 is carried forward in a zero-count record."""
    if checkpoint <= 0:
        return LoadResult(table, SUCCESS, last_landing_key=checkpoint)
    version = version or zone.target_version(table, schema)
    run_id = new_run_id()
    zero = {"insert_count": 0, "update_count": 0, "delete_count": 0}
    attrs = success_attrs(table, schema, zero, checkpoint, version, run_id, started)
    zone.append_run_record(as_of, INFO, SUCCESS, attrs)
    return LoadResult(table, SUCCESS, last_landing_key=checkpoint, target_path=version.path, logged=True)


def load_or_fail(zone: LandingZone, table: str, as_of: datetime, schema: str = DEFAULT_SCHEMA,
                 override: int = -1) -> LoadResult:
    """Runs one load and reports a failure as a result instead of raising (failure isolation)."""
    try:
        return incremental_load(zone, table, as_of, schema, override)
    except Exception as exc:
        return LoadResult(table, FAILED, error=f"{type(exc).__name__}: {exc}")


def results_frame(spark, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], LOAD_RESULT_DDL)
