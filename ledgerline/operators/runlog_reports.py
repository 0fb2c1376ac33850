"""Monitoring queries over the run log.

The run log is ``timestamp, record_type, value, record_attributes`` with the
attributes as JSON text.  Attributes are parsed leniently: absent or unparsable
text gives NULL attributes rather than failing a report.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.envelope import ntz_literal
from ledgerline.operators.ordering import prior_max_within, prior_value_within
from ledgerline.sources.zone import (
    DEFAULT_SCHEMA,
    FAILED,
    INFO,
    LOAD_OPERATION,
    SUCCESS,
    attr,
    attributes,
    checkpoint_value,
)

QUANTILE_ACCURACY = 10000  # relative rank error 1/10000, well inside 1%


def with_attributes(run_log: DataFrame) -> DataFrame:
    """Adds typed attribute columns: table_name, schema, operation, counts, last_landing_key, duration."""
    return run_log.withColumn("_attrs", attributes()).withColumns(
        {
            "table_name": attr("table_name"),
            "schema": attr("schema"),
            "operation": attr("operation"),
            "record_processed": attr("record_processed", "bigint"),
            "insert_count": attr("insert_count", "bigint"),
            "update_count": attr("update_count", "bigint"),
            "delete_count": attr("delete_count", "bigint"),
            "last_landing_key": checkpoint_value(),
            "duration_seconds": attr("duration_seconds", "double"),
        }
    )


def newest_first_records() -> list[Column]:
    """Timestamp descending, then the stored columns ascending with NULLs last."""
    return [
        F.col("timestamp").desc(),
        F.col("record_type").asc_nulls_last(),
        F.col("value").asc_nulls_last(),
        F.col("record_attributes").asc_nulls_last(),
    ]


def last_checkpoints(run_log: DataFrame, as_of: datetime | None = None, hours_back: int | None = None) -> DataFrame:
    """Per (table_name, schema): ``last_landing_key`` of the newest successful record.

    The newest record counts, not the largest key; equal timestamps prefer the
    larger key.  By default there is no look-back limit; with ``hours_back``
    only records in the hours before ``as_of`` count.
    """
    ok = (
        with_attributes(run_log)
        .where((F.col("record_type") == INFO) & (F.col("value") == SUCCESS))
        .where(F.col("table_name").isNotNull() & F.col("schema").isNotNull())
    )
    if hours_back is not None:
        if as_of is None:
            raise ValueError("a look-back needs as_of")
        ok = ok.where(F.col("timestamp") >= ntz_literal(as_of - timedelta(hours=hours_back)))
    order = F.struct("timestamp", "last_landing_key")
    return ok.groupBy("table_name", "schema").agg(
        F.max_by("last_landing_key", order).alias("last_landing_key"),
        F.max("timestamp").alias("checkpoint_time"),
    )


def checkpoints_of(run_log: DataFrame, tables, schema: str = DEFAULT_SCHEMA) -> dict[str, int]:
    """Checkpoint per table for one schema (0 when a table has none); per-table rows only."""
    rows = (
        last_checkpoints(run_log)
        .where((F.col("schema") == schema) & F.col("table_name").isin(list(tables)))
        .select("table_name", "last_landing_key")
        .collect()
    )
    found = {r["table_name"]: int(r["last_landing_key"]) for r in rows}
    return {t: found.get(t, 0) for t in tables}


def recent_runs(run_log: DataFrame, as_of: datetime, limit: int = 100) -> DataFrame:
    """The newest ``limit`` records of the hour up to ``as_of``."""
    start = ntz_literal(as_of - timedelta(hours=1))
    end = ntz_literal(as_of)
    return (
        run_log.where((F.col("timestamp") >= start) & (F.col("timestamp") <= end))
        .orderBy(*newest_first_records())
        .limit(limit)
    )


def table_run_stats(run_log: DataFrame, limit: int = 50) -> DataFrame:
    """Counts of the newest ``limit`` records naming a table; no aggregation."""
    df = with_attributes(run_log).where(F.col("table_name").isNotNull())
    return (
        df.orderBy(*newest_first_records())
        .limit(limit)
        .select(
            "table_name",
            F.col("record_processed").alias("records"),
            F.col("insert_count").alias("inserts"),
            F.col("update_count").alias("updates"),
            F.col("delete_count").alias("deletes"),
            "timestamp",
        )
    )


def run_status(run_log: DataFrame, as_of: datetime, days: int = 7, limit: int = 100) -> DataFrame:
    """Table, operation, status, time and record count of the newest records of the last ``days``."""
    df = with_attributes(run_log).where(F.col("timestamp") >= ntz_literal(as_of - timedelta(days=days)))
    return (
        df.orderBy(*newest_first_records())
        .limit(limit)
        .select("table_name", "operation", "value", "timestamp", F.col("record_processed").alias("records"))
    )


def recent_failures(run_log: DataFrame, as_of: datetime, status: str | None = "FAILED") -> DataFrame:
    """Records of the last day, newest first; ``status=None`` lists every status."""
    df = run_log.where(F.col("timestamp") >= ntz_literal(as_of - timedelta(days=1)))
    if status is not None:
        df = df.where(F.col("value") == status)
    return df.orderBy(*newest_first_records())


def load_records(run_log: DataFrame) -> DataFrame:
    return with_attributes(run_log).where(
        (F.col("operation") == LOAD_OPERATION) & F.col("table_name").isNotNull()
    )


def daily_load_totals(run_log: DataFrame) -> DataFrame:
    """Per table, schema and day: successful and failed loads and the rows successes changed."""
    ok = F.col("value") == SUCCESS
    return load_records(run_log).groupBy("table_name", "schema", F.to_date("timestamp").alias("day")).agg(
        F.count_if(ok).alias("successes"),
        F.count_if(F.col("value") == "FAILED").alias("failures"),
        F.sum(F.when(ok, F.col("insert_count"))).alias("inserts"),
        F.sum(F.when(ok, F.col("update_count"))).alias("updates"),
        F.sum(F.when(ok, F.col("delete_count"))).alias("deletes"),
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive FAILED loads per table and schema.

    Loads are ordered by timestamp with successes first on ties.  A failure's
    streak is identified by the latest success before it (NULL before the
    first success), found with the skew-safe prior-maximum scan, so exact
    duplicate records cannot split a streak and a table dominating the log
    does not serialise the job.
    """
    loads = load_records(run_log).where(F.col("value").isin(SUCCESS, "FAILED"))
    order = [
        F.col("timestamp").asc(),
        (F.col("value") == "FAILED").asc(),
        F.col("record_attributes").asc_nulls_first(),
    ]
    keys = ["table_name", "schema"]
    marked = loads.select(
        "table_name", "schema", "timestamp", "value", "record_attributes",
        F.when(F.col("value") == SUCCESS, F.col("timestamp")).alias("_success_ts"),
    )
    with_island = prior_max_within(marked, keys, order, "_success_ts", "_island")
    return with_island.where(F.col("value") == "FAILED").groupBy("table_name", "schema", "_island").agg(
        F.min("timestamp").alias("streak_start"),
        F.max("timestamp").alias("streak_end"),
        F.count(F.lit(1)).alias("failures"),
    ).drop("_island")


def successful_imports(run_log: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return with_attributes(run_log).where(
        (F.col("record_type") == INFO)
        & (F.col("value") == SUCCESS)
        & (F.col("operation") == LOAD_OPERATION)
        & (F.col("schema") == schema)
    )


def stale_tables(run_log: DataFrame, tables: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Tables without a successful load in the ``hours`` before ``as_of``."""
    latest = successful_imports(run_log).groupBy("table_name").agg(F.max("timestamp").alias("last_success"))
    listed = tables.select("table_name").distinct()
    as_of_lit = ntz_literal(as_of)
    joined = listed.join(latest, "table_name", "left")
    hours_since = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("last_success"), as_of_lit) / F.lit(3_600_000_000)
    ).cast("bigint")
    return joined.where(
        F.col("last_success").isNull() | (F.col("last_success") < ntz_literal(as_of - timedelta(hours=hours)))
    ).select("table_name", "last_success", hours_since.alias("hours_since"))


def load_health(run_log: DataFrame, tables: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Per listed table: its latest load, its latest success, and the failures since (repeated records count once)."""
    columns = ["table_name", "timestamp", "record_type", "value", "record_attributes"]
    loads = load_records(run_log).where(F.col("schema") == schema).select(*columns)
    success = (F.col("record_type") == INFO) & (F.col("value") == SUCCESS)
    latest = loads.groupBy("table_name").agg(
        F.max("timestamp").alias("last_run"), F.max(F.when(success, F.col("timestamp"))).alias("last_success")
    )
    since = F.col("last_success").isNull() | (F.col("timestamp") > F.col("last_success"))
    failures = (
        loads.where(F.col("value") == FAILED).distinct().join(latest, "table_name").where(since)
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("_failures"))
    )
    return (
        tables.select("table_name").distinct().join(latest, "table_name", "left").join(failures, "table_name", "left")
        .select("table_name", "last_run", "last_success", F.coalesce("_failures", F.lit(0)).cast("bigint").alias("failures_since"))
    )


def checkpoint_regressions(run_log: DataFrame) -> DataFrame:
    """Successful loads whose checkpoint is below the previous successful load's."""
    ok = with_attributes(run_log).where(
        (F.col("record_type") == INFO)
        & (F.col("value") == SUCCESS)
        & (F.col("operation") == LOAD_OPERATION)
        & F.col("table_name").isNotNull()
    ).select("table_name", "schema", "timestamp", "last_landing_key", "record_attributes")
    order = [F.col("timestamp").asc(), F.col("last_landing_key").asc(), F.col("record_attributes").asc_nulls_first()]
    prev = prior_value_within(ok, ["table_name", "schema"], order, "last_landing_key", "previous_key")
    return prev.where(F.col("last_landing_key") < F.col("previous_key")).select(
        "table_name", "schema", "timestamp", "last_landing_key", "previous_key"
    )


def load_duration_quantiles(run_log: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of successful load durations per table."""
    df = with_attributes(run_log).where((F.col("value") == SUCCESS) & (F.col("operation") == LOAD_OPERATION))
    return df.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.percentile_approx("duration_seconds", 0.5, QUANTILE_ACCURACY).alias("p50_seconds"),
        F.percentile_approx("duration_seconds", 0.95, QUANTILE_ACCURACY).alias("p95_seconds"),
    )


def run_log_summary(run_log: DataFrame) -> DataFrame:
    """Records per level, status and operation (NULL operation is its own group)."""
    return with_attributes(run_log).groupBy("record_type", "value", "operation").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
