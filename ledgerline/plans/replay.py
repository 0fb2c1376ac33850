"""Replays of a change log onto a target with chosen batch boundaries.

Results depend on batch boundaries (an update and a delete in one batch keep
the older payload), so replaying day by day differs from one big batch.  Each
day's result is written before the next day reads it, which keeps every
merge's lineage one step long.  The log itself is read and parsed once, for all
days together.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import functions as F

from ledgerline.operators.changes import daily_profiles, decoded_changes
from ledgerline.operators.merge import MergePlan, compact_batch, merge_compacted
from ledgerline.plans.load import merged_target, write_version
from ledgerline.sources.zone import DEFAULT_SCHEMA, LandingZone, TargetVersion, new_run_id
from ledgerline.spec import TableSpec


def replay_by_day(
    zone: LandingZone,
    table: str,
    spec: TableSpec | None = None,
    schema: str = DEFAULT_SCHEMA,
    start: TargetVersion | None = None,
    after_key: int = 0,
) -> TargetVersion:
    """Merges each arrival day's rows onto the previous day's result, stamped at the day's closing midnight.

    Only rows with a landing key above ``after_key`` are replayed.
    """
    spec = spec or zone.spec(table)
    landing = zone.landing(table).where(F.col("landing_key") > F.lit(after_key))
    version = start or zone.target_version(table, schema)
    profiles = daily_profiles(landing, spec.payload_columns)
    if not profiles:
        return version
    flagged = frozenset().union(*[p.flagged for p in profiles.values()])
    dated = landing.withColumn("_day", F.to_date("dw_created_date"))
    compacted = compact_batch(decoded_changes(dated, spec), MergePlan(spec, flagged), batch="_day")
    folder = f"{zone.work_dir}/days/{table}/{new_run_id()}"
    # Each day in files of its own, of the session's advisory partition size.
    compacted.hint("rebalance", F.col("_day")).write.partitionBy("_day").parquet(folder)
    days = zone.spark.read.schema(compacted.schema).parquet(folder)
    for d in sorted(profiles):
        profile = profiles[d]
        batch = days.where(F.col("_day") == F.lit(d)).drop("_day")
        closing = datetime.combine(d + timedelta(days=1), time())
        merged = merge_compacted(batch, version.read(zone.spark), MergePlan(spec, profile.flagged), closing, changes=profile.rows)
        version, _ = write_version(zone, table, merged, f"day-{d.isoformat()}-{new_run_id()}")
    return version


def state_as_of(zone: LandingZone, table: str, cutoff: datetime, spec: TableSpec | None = None,
                schema: str = DEFAULT_SCHEMA):
    """The target as it would stand at ``cutoff``: one batch of every change that had arrived by then."""
    spec = spec or zone.spec(table)
    batch = zone.landing(table).where(F.col("dw_created_date") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    return merged_target(zone, table, batch, zone.target(table, schema), spec, cutoff)
