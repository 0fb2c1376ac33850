"""Jobs that report on the run log (and checkpoints against the landing logs).

With the ``work_dir`` that loads write to, the records they appended count too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.common import AS_OF, LANDING_TABLES, landing_of, read_table
from ledgerline.operators import runlog_reports as R
from ledgerline.sources.zone import LandingZone


def _run_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return LandingZone(spark, data_dir, work_dir).run_log()


def last_checkpoint(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per table and schema, the landing key of the newest successful load."""
    return R.last_checkpoints(_run_log(spark, data_dir, work_dir)).select(
        "table_name", "schema", "last_landing_key", "checkpoint_time"
    )


def _pending_frames(spark: SparkSession, data_dir: str):
    checkpoints = R.checkpoints_of(_run_log(spark, data_dir), LANDING_TABLES)
    frames = []
    for table in LANDING_TABLES:
        cp = checkpoints[table]
        # The checkpoint is a literal here, so the filter reaches the Parquet scan.
        pending = landing_of(spark, data_dir, table).where(F.col("landing_key") > F.lit(cp))
        frames.append(
            pending.agg(F.count(F.lit(1)).alias("pending_rows"), F.max("landing_key").alias("_hi")).select(
                F.lit(table).alias("table_name"), F.lit(cp).cast("bigint").alias("checkpoint"), "pending_rows", "_hi"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows past each landing table's checkpoint; zero means its load is skipped."""
    return _pending_frames(spark, data_dir).select(
        "table_name", "checkpoint", "pending_rows", (F.col("pending_rows") == 0).alias("skipped")
    )


def batch_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing table's next checkpoint: the largest landing key past the current one."""
    return _pending_frames(spark, data_dir).select(
        "table_name", "checkpoint", F.coalesce("_hi", "checkpoint").alias("next_checkpoint")
    )


def recent_runs(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, work_dir: str | None = None) -> DataFrame:
    """The newest 100 run-log records of the last hour."""
    return R.recent_runs(_run_log(spark, data_dir, work_dir), as_of)


def table_run_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Counts of the newest 50 run-log records that name a table."""
    return R.table_run_stats(_run_log(spark, data_dir, work_dir))


def run_status(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, work_dir: str | None = None) -> DataFrame:
    """Table, operation, status, time and record count of the newest 100 records of the last 7 days."""
    return R.run_status(_run_log(spark, data_dir, work_dir), as_of)


def recent_failures(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, work_dir: str | None = None) -> DataFrame:
    """Failed run-log records of the last day, newest first."""
    return R.recent_failures(_run_log(spark, data_dir, work_dir), as_of)


def daily_load_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Loads and changed rows per table, schema and day."""
    return R.daily_load_totals(_run_log(spark, data_dir, work_dir))


def failure_streaks(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Runs of consecutive failed loads per table and schema."""
    return R.failure_streaks(_run_log(spark, data_dir, work_dir))


def stale_tables(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, work_dir: str | None = None) -> DataFrame:
    """Grouped tables without a successful load in the 24 hours before ``as_of``."""
    return R.stale_tables(_run_log(spark, data_dir, work_dir), read_table(spark, data_dir, "table_groups"), as_of)


def checkpoint_regressions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Successful loads whose checkpoint went backwards."""
    return R.checkpoint_regressions(_run_log(spark, data_dir, work_dir))


def load_duration_quantiles(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Approximate median and 95th percentile of load durations per table."""
    return R.load_duration_quantiles(_run_log(spark, data_dir, work_dir))


def run_log_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run-log records per level, status and operation."""
    return R.run_log_summary(_run_log(spark, data_dir, work_dir))
