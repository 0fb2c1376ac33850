"""Jobs that read and profile the landing logs (no writes except quarantine tables)."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.common import (
    AS_OF,
    LANDING_TABLES,
    all_landing,
    key_columns_of,
    landing_of,
    read_table,
    zone_for,
)
from ledgerline.operators import discovery as D
from ledgerline.operators import profiles as P
from ledgerline.operators.changes import (
    compact_changes as compact_ranked,
    decoded_changes,
    payload_fields as explode_fields,
    placeholder_fields,
    rank_changes as rank_decoded,
)
from ledgerline.operators.runlog_reports import checkpoints_of
from ledgerline.sources.landing import decode, landing_scan as scan_landing
from ledgerline.sources.zone import LandingZone


def _paths(data_dir: str, tables=LANDING_TABLES) -> dict[str, str]:
    return {t: f"{data_dir.rstrip('/')}/{t}_landing.parquet" for t in tables}


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three landing logs as one validated envelope feed."""
    return scan_landing(spark, _paths(data_dir))


def landing_incremental(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """Rows not yet loaded: landing keys strictly above the logged checkpoint (pushed to the scan)."""
    checkpoint = checkpoints_of(read_table(spark, data_dir, "run_events"), [table])[table]
    return landing_of(spark, data_dir, table).where(F.col("landing_key") > F.lit(checkpoint)).select(
        "landing_key", "dw_created_date"
    )


def drop_tombstones(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """Landing keys of the rows that carry a change (tombstones removed)."""
    return decode(landing_of(spark, data_dir, table)).select("landing_key")


def envelope_decode(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """Operation, source time, log position and record time of each change."""
    return decode(landing_of(spark, data_dir, table)).select(
        "landing_key", "operation", "source_ts_ms", "lsn", "record_created_date", "dw_created_date"
    )


def key_extract(spark: SparkSession, data_dir: str, table: str = "agreement") -> DataFrame:
    """Each change's key parts, message key first, then content, each part on its own."""
    zone = LandingZone.reader(spark, data_dir)
    keys = key_columns_of(zone, table)
    df = decode(landing_of(spark, data_dir, table), keys, combine_null_keys=False)
    return df.select("landing_key", *[k for k, _ in keys])


def typed_projection(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """Each change's content projected onto the spec's typed columns."""
    spec = LandingZone.reader(spark, data_dir).spec(table)
    df = decoded_changes(landing_of(spark, data_dir, table), spec)
    return df.select("_change.landing_key", *[n for n, _ in spec.target_columns])


def discovery_window(spark: SparkSession, data_dir: str, table: str = "member", as_of: datetime = AS_OF) -> DataFrame:
    """Rows each discovery mode inspects: count and landing-key range per mode."""
    landing = landing_of(spark, data_dir, table)
    frames = []
    for mode in (D.DEFAULT_MODE, D.FULL_MODE, D.TEST_MODE):
        window = D.discovery_window(landing, mode, as_of)
        frames.append(
            window.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min("landing_key").alias("min_landing_key"),
                F.max("landing_key").alias("max_landing_key"),
            ).select(F.lit(mode).alias("mode"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def payload_fields(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """One row per top-level payload field of each change."""
    return explode_fields(landing_of(spark, data_dir, table)).select("landing_key", "field", "value_kind", "is_placeholder")


def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying a message key, and all rows, per landing table."""
    return D.keyed_count(all_landing(spark, data_dir))


def discover_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing table's key: the message-key fields of its latest keyed row."""
    return D.discover_primary_key(all_landing(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per payload field of each landing table, over all rows."""
    return D.field_types(all_landing(spark, data_dir)).select("table_name", "column_name", "data_type", "value_rows")


def type_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose values have several kinds, with the type chosen for them."""
    return (
        D.field_types(all_landing(spark, data_dir))
        .where(F.size("kinds") >= 2)
        .select("table_name", "column_name", "kinds", "data_type")
    )


def field_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names that differ only by letter case within a landing table."""
    return D.case_conflicts(explode_fields(all_landing(spark, data_dir)))


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each payload field is present, null or not sent, and when it was first and last seen."""
    return P.field_presence_profile(all_landing(spark, data_dir))


def unavailable_columns(spark: SparkSession, data_dir: str, table: str = "member") -> DataFrame:
    """Fields holding the not-sent placeholder anywhere in the log."""
    return placeholder_fields(landing_of(spark, data_dir, table))


def unavailable_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-sent placeholders per landing table, field and operation."""
    return P.placeholder_profile(all_landing(spark, data_dir))


def change_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per landing table, arrival hour and operation; tombstones counted apart."""
    return P.change_volume_by_hour(P.decoded_with_tombstones(all_landing(spark, data_dir)))


def replication_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate replication-lag quantiles per landing table and arrival day."""
    return P.replication_lag_quantiles(decode(all_landing(spark, data_dir)))


def replication_lag_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication lag of every key of each landing table, to see whether one producer lags."""
    zone = LandingZone.reader(spark, data_dir)
    frames = []
    for table in LANDING_TABLES:
        keys = key_columns_of(zone, table)
        frames.append(P.replication_lag_by_key(decode(zone.landing(table), keys), keys))
    return reduce(DataFrame.unionByName, frames)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields that appeared or went quiet, per landing table and day."""
    return P.schema_drift(all_landing(spark, data_dir))


def _keyed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded non-tombstone changes of every landing table with ``key_text``."""
    zone = LandingZone.reader(spark, data_dir)
    frames = []
    for table in LANDING_TABLES:
        keys = key_columns_of(zone, table)
        df = decode(landing_of(spark, data_dir, table), keys, combine_null_keys=False)
        frames.append(df.select("table_name", "landing_key", "dw_created_date", P.key_text(keys).alias("key_text")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_distinct_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and estimated distinct keys per landing table and arrival day."""
    return P.approx_distinct_keys_per_day(_keyed_all(spark, data_dir))


def _member_changes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    zone = LandingZone.reader(spark, data_dir)
    keys = key_columns_of(zone, "member")
    return decode(landing_of(spark, data_dir, "member"), keys), [k for k, _ in keys]


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member keys taking at least 1% of all member changes."""
    changes, keys = _member_changes(spark, data_dir)
    return P.hot_keys(changes, keys, 0.01)


def top_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 member keys with the most changes."""
    changes, keys = _member_changes(spark, data_dir)
    return P.top_changed_keys(changes, keys, 20)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member changes that arrived after a newer change of the same key."""
    changes, keys = _member_changes(spark, data_dir)
    return P.late_changes(changes, keys).select(
        "landing_key", *keys, "operation", "source_ts_ms", "newer_seen_ts_ms", "behind_ms"
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once to a landing table."""
    return P.duplicate_deliveries(all_landing(spark, data_dir))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member change ranked among its key's changes, newest first."""
    changes, keys = _member_changes(spark, data_dir)
    return rank_decoded(changes.select("landing_key", *keys, "operation", "source_ts_ms", "lsn"), keys).select(
        "landing_key", *keys, "operation", "rn_primary"
    )


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member key's newest change per operation class, with its overall rank."""
    changes, keys = _member_changes(spark, data_dir)
    ranked = rank_decoded(changes.select("landing_key", *keys, "operation", "source_ts_ms", "lsn"), keys)
    return compact_ranked(ranked, keys).select("landing_key", *keys, "op_class", "operation", "rn_primary")


def key_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which message-key field sets occur per landing table."""
    return P.key_shape_profile(all_landing(spark, data_dir))


def _quarantine_input(zone: LandingZone) -> list[tuple[DataFrame, tuple]]:
    out = []
    for table in LANDING_TABLES:
        keys = key_columns_of(zone, table)
        out.append((decode(zone.landing(table), keys, combine_null_keys=False), keys))
    return out


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def null_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose key cannot be resolved, written to a quarantine table."""
    zone = zone_for(spark, data_dir, "quarantine")
    frames = [P.null_key_changes(df, keys) for df, keys in _quarantine_input(zone)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return _write_and_read(spark, out, f"{zone.work_dir}/null_key_changes")


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing envelope checks, one row per failed check, written to a quarantine table."""
    zone = zone_for(spark, data_dir, "quarantine")
    frames = [P.quarantine_reasons(df, keys) for df, keys in _quarantine_input(zone)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return _write_and_read(spark, out, f"{zone.work_dir}/envelope_quarantine")


def target_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, live and deleted rows and latest stamps of each target."""
    a = P.target_state_summary(read_table(spark, data_dir, "member_import"), "member")
    b = P.target_state_summary(read_table(spark, data_dir, "agreement_import"), "agreement")
    return a.unionByName(b)


def target_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-key and duplicate-key rows of each target with a spec."""
    zone = LandingZone.reader(spark, data_dir)
    frames = []
    for table in ("member", "agreement"):
        spec = zone.spec(table)
        frames.append(P.target_key_audit(zone.target(table), list(spec.primary_keys), table))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
