"""Jobs that load, sync and replay tables.

They write to a fresh shared folder; jobs that take a ``work_dir`` continue from
the targets, specs and run log that earlier runs left there.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.common import AS_OF, LANDING_TABLES, ordered_target, zone_for
from ledgerline.operators import discovery as D
from ledgerline.operators.changes import payload_fields
from ledgerline.operators.profiles import orphans
from ledgerline.operators.runlog_reports import checkpoints_of, load_health
from ledgerline.plans import fleet
from ledgerline.plans.load import RowWriter, incremental_load, results_frame
from ledgerline.plans.replay import replay_by_day
from ledgerline.plans.sync import evolve_target, schema_sync as sync_table, spec_columns_frame
from ledgerline.sources.zone import (
    DEFAULT_SCHEMA,
    SUCCESS,
    LandingZone,
    TargetVersion,
    attr,
    attributes,
    checkpoint_value,
    columns_of,
    new_run_id,
    shared_work_dir,
)

def _target_report(zone: LandingZone, table: str) -> DataFrame:
    return ordered_target(zone.target(table), zone.spec(table))


def _appended_records(zone: LandingZone) -> DataFrame:
    """Run-log records this zone appended, with load attributes as columns."""
    df = (
        zone.spark.read.option("recursiveFileLookup", "true")
        .parquet(f"{zone.work_dir}/run_events")
        .withColumn("_attrs", attributes())
    )
    return df.select(
        "timestamp",
        "record_type",
        "value",
        attr("table_name").alias("table_name"),
        attr("schema").alias("schema"),
        attr("operation").alias("operation"),
        attr("record_processed", "bigint").alias("record_processed"),
        attr("insert_count", "bigint").alias("insert_count"),
        attr("update_count", "bigint").alias("update_count"),
        attr("delete_count", "bigint").alias("delete_count"),
        checkpoint_value().alias("last_landing_key"),
        attr("run_id", "bigint").alias("run_id"),
    )


def cdc_incremental_load(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF,
                         work_dir: str | None = None) -> DataFrame:
    """Checkpointed load of one table; returns the published target."""
    zone = zone_for(spark, data_dir, "load", work_dir)
    incremental_load(zone, table, as_of)
    return _target_report(zone, table)


def run_log_append(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """The run-log record one load appends."""
    zone = zone_for(spark, data_dir, "load")
    incremental_load(zone, table, as_of)
    return _appended_records(zone).drop("run_id")


def cdc_idle_run(spark: SparkSession, data_dir: str, table: str = "agreement", as_of: datetime = AS_OF) -> DataFrame:
    """A load rerun with nothing pending: the record carrying the checkpoint forward (empty if it is 0)."""
    zone = zone_for(spark, data_dir, "idle")
    incremental_load(zone, table, as_of)
    second = incremental_load(zone, table, as_of)
    records = _appended_records(zone).orderBy(F.col("run_id").desc()).limit(1)
    if not second.logged:
        records = records.limit(0)
    return records.select(
        "table_name", "schema", "record_processed", "insert_count", "update_count", "delete_count", "last_landing_key"
    )


def landing_replay(spark: SparkSession, data_dir: str, table: str = "agreement", as_of: datetime = AS_OF) -> DataFrame:
    """Reprocess the whole log (override 0) onto the current target."""
    zone = zone_for(spark, data_dir, "replay")
    incremental_load(zone, table, as_of, override=0)
    return _target_report(zone, table)


class _Interrupted(RuntimeError):
    """Raised to stop a load between writing its version and publishing it."""


def load_crash_recovery(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """A load stopped after writing its version but before publishing it, then rerun.

    Until the success record exists the previous version and checkpoint stay
    current, so the rerun merges the same batch onto the same target.
    """
    zone = zone_for(spark, data_dir, "recovery")

    def stop(_version: TargetVersion) -> None:
        raise _Interrupted("stopped before publishing")

    try:
        incremental_load(zone, table, as_of, before_publish=stop)
    except _Interrupted:
        pass
    incremental_load(zone, table, as_of)
    return _target_report(zone, table)


def target_write(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Publishes the one-batch merge of the whole log as a new target version and reads it back."""
    zone = zone_for(spark, data_dir, "publish")
    incremental_load(zone, table, as_of, override=0)
    return _target_report(zone, table)


def schema_sync(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF,
                mode: str | None = None) -> DataFrame:
    """Default-mode sync: the resulting spec columns and which are new."""
    zone = zone_for(spark, data_dir, "sync")
    result = sync_table(zone, table, as_of, mode=mode)
    return spec_columns_frame(spark, result)


def schema_sync_full(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """FULL-mode sync over the whole log."""
    return schema_sync(spark, data_dir, table, as_of, mode="full")


def _window_diff(zone: LandingZone, table: str, as_of: datetime) -> DataFrame:
    fields = payload_fields(D.discovery_window(zone.landing(table), None, as_of))
    return D.schema_diff(D.infer_types(fields), zone.target(table).schema)


def schema_diff(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Fields of the default window matched to the target's columns by upper-cased name."""
    return _window_diff(LandingZone.reader(spark, data_dir), table, as_of)


def schema_evolve(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Adds the fields found new by the diff to the target; returns the evolved column list."""
    zone = zone_for(spark, data_dir, "evolve")
    new = [(r["column_name"], r["landing_data_type"]) for r in
           _window_diff(zone, table, as_of).where(F.col("target_data_type").isNull()).collect()]
    before = {f.name for f in zone.target(table).schema.fields}
    evolve_target(zone, table, new, as_of)
    fields = zone.target(table).schema.fields
    rows = [(f.name, f.dataType.simpleString(), i + 1, f.name not in before) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, ordinal int, is_new boolean")


def table_spec_upsert(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Current control record of each landing table after a default-mode sync of all of them."""
    zone = zone_for(spark, data_dir, "specs")
    for table in LANDING_TABLES:
        sync_table(zone, table, as_of)
    return zone.current_specs().where(F.col("table_name").isin(*LANDING_TABLES)).select(
        "table_name", "primary_keys", "columns", "guard_column", "updated_at"
    )


def cdc_bootstrap(spark: SparkSession, data_dir: str, table: str = "benefit", as_of: datetime = AS_OF,
                  keys: tuple[str, ...] = ("benefit_code",)) -> DataFrame:
    """First load of a table without spec or target: discover, create, load the whole log.

    ``keys`` names the key columns of the empty result when there is nothing to discover.
    """
    zone = zone_for(spark, data_dir, "bootstrap")
    result = incremental_load(zone, table, as_of)
    spec = zone.spec(table)
    if spec is None or result.target_path is None:
        ddl = ", ".join([*[f"`{k}` string" for k in keys], "dw_created_date timestamp_ntz", "dw_updated_date timestamp_ntz",
                         "dw_deleted_date timestamp_ntz", "is_deleted boolean", "record_change_flag string"])
        return spark.createDataFrame([], ddl)
    return zone.target(table).select(*spec.primary_keys, "dw_created_date", "dw_updated_date", "dw_deleted_date",
                                     "is_deleted", "record_change_flag")


def multi_table_sync(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Sync every grouped table on its own; one status per table."""
    zone = zone_for(spark, data_dir, "fleet")
    return fleet.sync_status(spark, fleet.sync_all(zone, as_of))


def multi_table_load(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Load every grouped table on its own, failures isolated; status and counts per table."""
    zone = zone_for(spark, data_dir, "fleet")
    return results_frame(spark, fleet.load_all(zone, as_of))


def multi_table_replay(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, groups=("members",)) -> DataFrame:
    """Reload every table of the chosen groups from landing key 0."""
    zone = zone_for(spark, data_dir, "fleet")
    return results_frame(spark, fleet.load_all(zone, as_of, groups=groups, override=0))


def sync_then_load(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, groups=("members",)) -> DataFrame:
    """Sync, then load, the chosen groups so new fields are filled in the same run."""
    zone = zone_for(spark, data_dir, "fleet")
    return fleet.sync_then_load_frame(spark, fleet.sync_then_load(zone, as_of, groups=groups))


#: Starts of the scheduled runs around the close of the bundled landing window.
NIGHTS = tuple(datetime(2026, 3, 29, 1) + timedelta(days=n) for n in range(5))


def nightly_sync_and_load(spark: SparkSession, data_dir: str, starts=NIGHTS, groups=("members",),
                          work_dir: str | None = None) -> DataFrame:
    """Scheduled syncs and loads, each seeing what had arrived by its start and continuing from the one before."""
    work_dir = work_dir or shared_work_dir(spark, "nightly")
    rows = []
    for start in starts:
        zone = LandingZone(spark, data_dir, work_dir, arrived_before=start)
        for result in fleet.sync_then_load(zone, start, groups, mode="full"):
            load, added = result.load, result.sync.new_columns if result.sync.status == SUCCESS else 0
            counts = (load.status, load.insert_count, load.update_count, load.delete_count, load.last_landing_key) if load else (None,) * 5
            rows.append((start, result.sync.table_name, result.sync.status, added, *counts))
    return spark.createDataFrame(
        rows,
        "run_time timestamp_ntz, table_name string, sync_status string, new_columns bigint, load_status string, "
        "insert_count bigint, update_count bigint, delete_count bigint, last_landing_key bigint",
    )


def load_health_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, work_dir: str | None = None) -> DataFrame:
    """Loads every grouped table, then reports each one's health from the log the loads appended to."""
    zone = zone_for(spark, data_dir, "health", work_dir)
    fleet.load_all(zone, as_of)
    tables = zone.group_tables()
    checkpoints = checkpoints_of(zone.run_log(), tables)
    rows = []
    for table in tables:
        pending = None
        if zone.has_landing(table):
            pending = zone.landing(table).where(F.col("landing_key") > F.lit(checkpoints[table])).count()
        rows.append((table, checkpoints[table], pending))
    places = spark.createDataFrame(rows, "table_name string, checkpoint bigint, pending_rows bigint")
    return load_health(zone.run_log(), places).join(places, "table_name")


def run_log_compaction(spark: SparkSession, data_dir: str, tables=("member", "agreement"), as_of: datetime = AS_OF,
                       work_dir: str | None = None) -> DataFrame:
    """Loads the tables twice, rewrites the run log into few files and returns it as readers then see it."""
    zone = zone_for(spark, data_dir, "log", work_dir)
    for table in (*tables, *tables):
        incremental_load(zone, table, as_of)
    zone.compact_run_log()
    key = attr("last_landing_key", "decimal(38,6)").cast("bigint")
    counts = [attr(c, "decimal(38,6)").cast("bigint").alias(c) for c in ("record_processed", "insert_count", "update_count", "delete_count")]
    return zone.run_log().withColumn("_attrs", attributes()).select(
        "timestamp", "record_type", "value", *[attr(c).alias(c) for c in ("table_name", "schema", "operation")],
        *counts, key.alias("last_landing_key"),
    )


def row_level_load(spark: SparkSession, data_dir: str, table: str = "agreement", as_of: datetime = AS_OF,
                   writer: RowWriter | None = None, work_dir: str | None = None) -> DataFrame:
    """Loads pending changes through a row-level writer and returns the rows it was handed.

    The default writer serves plain Parquet targets, which have no row-level
    changes: it stores the untouched rows and the changed ones as a new version.
    """
    zone = zone_for(spark, data_dir, "rows", work_dir)
    spec = zone.spec(table)
    keys = list(spec.primary_keys)
    handed = []

    def replace_rows(rows: DataFrame, version: TargetVersion) -> TargetVersion:
        changed = rows.drop("_action")
        kept = version.read(spark).join(changed.select(*keys), keys, "left_anti")
        path = zone.new_version_path(table, new_run_id())
        kept.unionByName(changed, allowMissingColumns=True).select(*changed.columns).write.parquet(path)
        return TargetVersion(path, columns_of(changed))

    def hand_over(rows: DataFrame, version: TargetVersion) -> TargetVersion | None:
        handed.append(rows)
        return (writer or replace_rows)(rows, version)

    incremental_load(zone, table, as_of, writer=hand_over)
    rows = handed[0] if handed else zone.target(table).limit(0).withColumn("_action", F.lit("update"))
    others = [c for c in ordered_target(rows, spec).columns if c not in keys]
    return rows.select(*keys, F.col("_action").alias("action"), *others)


def orphan_agreements(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Live agreements whose member is missing or deleted once both tables are loaded."""
    zone = zone_for(spark, data_dir, "orphans")
    for table in ("member", "agreement"):
        incremental_load(zone, table, as_of)
    return orphans(zone.target("agreement"), zone.target("member"), list(zone.spec("agreement").primary_keys), "member_id")


def retry_failed_loads(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rerun the load of every landing table whose latest load record failed."""
    zone = zone_for(spark, data_dir, "retry")
    results = fleet.retry_failed(zone, LANDING_TABLES, as_of)
    rows = [(r.table_name, r.status, r.insert_count, r.update_count, r.delete_count, r.last_landing_key) for r in results]
    return spark.createDataFrame(
        rows,
        "table_name string, status string, insert_count bigint, update_count bigint, delete_count bigint, last_landing_key bigint",
    )


def new_column_backfill(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF,
                        column: str = "referral_code") -> DataFrame:
    """Sync, then replay the whole log so rows loaded earlier get the new fields."""
    zone = zone_for(spark, data_dir, "backfill")
    sync_table(zone, table, as_of)
    incremental_load(zone, table, as_of, override=0)
    spec = zone.spec(table)
    target = zone.target(table)
    if column not in target.columns:
        target = target.withColumn(column, F.lit(None).cast("string"))
    return target.select(*spec.primary_keys, F.col(column).cast("string").alias(column), "is_deleted")


def daily_batch_replay(spark: SparkSession, data_dir: str, table: str = "agreement") -> DataFrame:
    """Replays the log day by day onto the target and returns the final state."""
    zone = zone_for(spark, data_dir, "daily")
    version = replay_by_day(zone, table, schema=DEFAULT_SCHEMA)
    return ordered_target(version.read(spark), zone.spec(table))
