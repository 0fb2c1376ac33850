"""Profiles of landing tables and targets: volumes, lag, keys, fields, duplicates, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import envelope as E
from ledgerline.operators.changes import payload_fields
from ledgerline.operators.ordering import prior_max_within
from ledgerline.sources.landing import decode, with_envelope

QUANTILE_ACCURACY = 10000  # relative rank error 1/10000
DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation


def key_text(key_columns) -> Column:
    """A key rendered as text: the value for one part, parts joined by '|' for several; NULL if any part is NULL."""
    parts = [F.col(name).cast("string") for name, _ in key_columns]
    return parts[0] if len(parts) == 1 else F.concat(*_interleave(parts))


def _interleave(parts):
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("|"))
        out.append(p)
    return out


def decoded_with_tombstones(landing: DataFrame, key_columns=()) -> DataFrame:
    """Decoded rows, tombstones kept with operation 'tombstone'."""
    df = decode(landing, key_columns, keep_tombstones=True)
    return df.withColumn("operation", F.when(F.col("_tombstone"), F.lit("tombstone")).otherwise(F.col("operation")))


def change_volume_by_hour(decoded: DataFrame) -> DataFrame:
    """Changes per table, arrival hour and operation; tombstones under operation 'tombstone'."""
    # Subtracting keeps the wall clock: date_trunc would go through the session's time zone.
    past = "make_dt_interval(0, 0, minute(dw_created_date), extract(SECOND FROM dw_created_date))"
    return decoded.groupBy(
        "table_name", F.expr(f"dw_created_date - {past}").alias("arrival_hour"), "operation"
    ).agg(F.count(F.lit(1)).alias("changes"))


def replication_lag_quantiles(decoded: DataFrame) -> DataFrame:
    """Approximate lag quantiles (arrival minus source time, ms) per table and arrival day."""
    lag = (E.epoch_millis_of_ntz(F.col("dw_created_date")) - F.col("source_ts_ms")).cast("bigint")
    df = decoded.where(F.col("source_ts_ms").isNotNull()).withColumn("lag_ms", lag)
    return df.groupBy("table_name", F.to_date("dw_created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.percentile_approx("lag_ms", 0.5, QUANTILE_ACCURACY).alias("p50_ms"),
        F.percentile_approx("lag_ms", 0.95, QUANTILE_ACCURACY).alias("p95_ms"),
        F.percentile_approx("lag_ms", 0.99, QUANTILE_ACCURACY).alias("p99_ms"),
    )


def replication_lag_by_key(decoded: DataFrame, key_columns) -> DataFrame:
    """Approximate lag quantiles (ms) for every key of one table with one or two key parts.

    Changes without a complete key form one group.  Quantile sketches are merged
    after a partial aggregation, so a key with very many changes costs one row per task.
    """
    parts = [F.col(name).cast("string") for name, _ in key_columns] + [F.lit(None).cast("string")] * 2
    lag = (E.epoch_millis_of_ntz(F.col("dw_created_date")) - F.col("_change.source_ts_ms")).cast("bigint")
    rows = decoded.where(F.col("_change.source_ts_ms").isNotNull()).select(
        "table_name", parts[0].alias("key_1"), parts[1].alias("key_2"), lag.alias("lag_ms")
    )
    return rows.groupBy("table_name", "key_1", "key_2").agg(
        F.count(F.lit(1)).alias("changes"),
        F.percentile_approx("lag_ms", 0.5, QUANTILE_ACCURACY).alias("p50_ms"),
        F.percentile_approx("lag_ms", 0.95, QUANTILE_ACCURACY).alias("p95_ms"),
        F.percentile_approx("lag_ms", 0.99, QUANTILE_ACCURACY).alias("p99_ms"),
        F.max("lag_ms").alias("max_ms"),
    )


def approx_distinct_keys_per_day(keyed: DataFrame) -> DataFrame:
    """Changes and estimated distinct keys per table and arrival day (``key_text`` column required)."""
    df = keyed.where(F.col("key_text").isNotNull())
    return df.groupBy("table_name", F.to_date("dw_created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("key_text", DISTINCT_RSD).alias("distinct_keys"),
    )


def key_counts(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Changes and deletes per non-NULL key; partial aggregation absorbs hot keys."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return changes.where(not_null).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("operation") == E.DELETE_OP).alias("deletes"),
    )


def hot_keys(changes: DataFrame, keys: list[str], share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all changes with a non-NULL key, with their counts.

    Counts are exact; only the total (one scalar) reaches the driver.
    """
    counts = key_counts(changes, keys)
    total = counts.agg(F.sum("changes").alias("n")).first()["n"] or 0
    return counts.where(F.col("changes") >= F.lit(share * total)).select(*keys, F.col("changes").alias("est_changes"))


def top_changed_keys(changes: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The ``n`` keys with most changes (ties by key ascending), ranked 1..n."""
    order = [F.col("changes").desc(), *[F.col(k).asc() for k in keys]]
    top = key_counts(changes, keys).orderBy(*order).limit(n)
    # The window runs over the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, "changes", "deletes")


def late_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Changes that arrived after a newer change of the same key had arrived.

    Per key in landing-key order, a change is late when its source time is
    below the largest source time among the key's earlier arrivals.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    df = changes.where(not_null).select(*keys, "landing_key", "operation", "source_ts_ms")
    seen = prior_max_within(df, keys, [F.col("landing_key").asc()], "source_ts_ms", "newer_seen_ts_ms")
    return seen.where(F.col("source_ts_ms") < F.col("newer_seen_ts_ms")).withColumn(
        "behind_ms", F.col("newer_seen_ts_ms") - F.col("source_ts_ms")
    )


def duplicate_deliveries(landing: DataFrame) -> DataFrame:
    """Groups of byte-identical metadata and content texts delivered under several landing keys.

    Rows are grouped by SHA-256 digests of the two texts, so only 64 bytes per
    row cross the shuffle however long the texts are.
    """
    digest_meta = F.sha2(F.col("record_metadata"), 256)
    digest_content = F.sha2(F.col("record_content"), 256)
    return (
        landing.groupBy("table_name", digest_meta.alias("_dm"), digest_content.alias("_dc"))
        .agg(
            F.min("landing_key").alias("first_landing_key"),
            F.max("landing_key").alias("last_landing_key"),
            F.count(F.lit(1)).alias("copies"),
            F.min_by("dw_created_date", "landing_key").alias("first_arrival"),
            F.max_by("dw_created_date", "landing_key").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
        .drop("_dm", "_dc")
    )


def null_key_changes(decoded_raw_keys: DataFrame, key_columns) -> DataFrame:
    """Non-tombstone changes with at least one key part unresolved."""
    any_null = F.lit(False)
    for name, _ in key_columns:
        any_null = any_null | F.col(name).isNull()
    return decoded_raw_keys.where(any_null).select(
        "table_name", "landing_key", "operation", E.has_message_key(F.col("_meta")).alias("in_metadata")
    )


def quarantine_reasons(decoded_raw_keys: DataFrame, key_columns) -> DataFrame:
    """One row per (non-tombstone row, failed envelope check)."""
    op = F.col("operation")
    any_null = F.lit(False)
    for name, _ in key_columns:
        any_null = any_null | F.col(name).isNull()
    members = F.try_variant_get(F.col("_content"), "$", "map<string,variant>")
    payload_names = F.filter(F.map_keys(members), lambda k: ~k.isin(*E.RESERVED_FIELDS))
    empty_image = members.isNotNull() & (F.size(payload_names) == 0) & (F.coalesce(op, F.lit("")) != E.DELETE_OP)
    checks = [
        ("no_operation", op.isNull()),
        ("unknown_operation", op.isNotNull() & ~op.isin(*E.KNOWN_OPERATIONS)),
        ("no_source_time", F.col("source_ts_ms").isNull()),
        ("no_record_time", F.variant_get(F.col("_meta"), E.json_path("CreateTime"), "bigint").isNull()),
        ("no_key", any_null),
        ("empty_after_image", empty_image),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return decoded_raw_keys.select("table_name", "landing_key", F.explode(reasons).alias("reason"))


def key_shape_profile(landing: DataFrame) -> DataFrame:
    """Which sets of message-key fields occur per table (tombstones included), and how often."""
    env = with_envelope(landing)
    key = F.variant_get(F.col("_meta"), E.json_path("key"), "variant")
    names = F.map_keys(F.try_variant_get(key, "$", "map<string,variant>"))
    fields = F.when(E.has_message_key(F.col("_meta")), F.array_sort(names))
    return env.groupBy("table_name", fields.alias("key_fields")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landing_key").alias("first_landing_key"),
        F.max("landing_key").alias("last_landing_key"),
    )


def field_presence_profile(landing: DataFrame) -> DataFrame:
    """Per table and payload field: rows carrying it, as null, as placeholder, first and last arrival."""
    return payload_fields(landing).groupBy("table_name", "field").agg(
        F.count(F.lit(1)).alias("present_rows"),
        F.count_if(F.col("value_kind") == "null").alias("null_rows"),
        F.count_if(F.col("is_placeholder")).alias("placeholder_rows"),
        F.min("dw_created_date").alias("first_seen"),
        F.max("dw_created_date").alias("last_seen"),
    )


def schema_drift(landing: DataFrame) -> DataFrame:
    """Payload fields first carried after their table's first day ('appeared') or last carried before its last ('quiet')."""
    day = F.to_date("dw_created_date")
    fields = payload_fields(landing).groupBy("table_name", "field").agg(
        F.count(F.lit(1)).alias("carried_rows"), F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    table = Window.partitionBy("table_name")  # one row per field by now
    appeared = F.when(F.col("_first") > F.min("_first").over(table), F.struct(F.col("_first").alias("day"), F.lit("appeared").alias("change")))
    quiet = F.when(F.col("_last") < F.max("_last").over(table), F.struct(F.col("_last").alias("day"), F.lit("quiet").alias("change")))
    events = fields.withColumn("_events", F.array_compact(F.array(appeared, quiet)))
    return events.select("table_name", F.inline("_events"), "field", "carried_rows")


def placeholder_profile(landing: DataFrame) -> DataFrame:
    """Placeholders per table, field and operation (text search first, then parse)."""
    candidates = landing.where(F.col("record_content").contains(E.PLACEHOLDER))
    fields = payload_fields(candidates).where(F.col("is_placeholder"))
    op = E.operation(F.col("_meta"), F.col("_content"))
    return fields.groupBy("table_name", "field", op.alias("operation")).agg(F.count(F.lit(1)).alias("rows"))


def target_state_summary(target: DataFrame, table_name: str) -> DataFrame:
    """Rows, live, deleted and NULL-flag rows, latest stamps and flags of one target."""
    return target.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_deleted") == F.lit(False)).alias("live_rows"),
        F.count_if(F.col("is_deleted") == F.lit(True)).alias("deleted_rows"),
        F.count_if(F.col("is_deleted").isNull()).alias("null_flag_rows"),
        F.max("dw_created_date").alias("last_created"),
        F.max("dw_updated_date").alias("last_updated"),
        F.max("dw_deleted_date").alias("last_deleted"),
        F.array_sort(F.collect_set("record_change_flag")).alias("flags"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def orphans(children: DataFrame, parents: DataFrame, child_keys: list[str], reference: str) -> DataFrame:
    """Live rows of ``children`` whose ``reference`` names no live row of ``parents``, with the reason."""
    live = F.coalesce(~F.col("is_deleted"), F.lit(False))
    known = parents.where(F.col(reference).isNotNull()).groupBy(reference).agg(F.max(live).alias("_live"))
    reason = (
        F.when(F.col(reference).isNull(), "no_" + reference.removesuffix("_id"))
        .when(F.col("_live").isNull(), "missing")
        .when(~F.col("_live"), "deleted")
    )
    rows = children.where(~F.col("is_deleted")).select(*child_keys, reference)
    return rows.join(known, reference, "left").select(*child_keys, reference, reason.alias("reason")).where("reason IS NOT NULL")


def target_key_audit(target: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Rows, NULL-key rows, keys held by more than one row, and the rows holding them, for one target.

    A change whose key cannot be resolved never matches a target row, so
    every batch holding one adds another NULL-key row; duplicate keys mean a
    target was loaded outside the merge.  One partial aggregation per key,
    then one row.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_null_key", any_null)
    repeated = ~F.col("_null_key") & (F.col("_rows") > 1)
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(repeated).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_rows"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")
