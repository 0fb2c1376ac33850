"""Reference SQL (DuckDB dialect) stating what jobs compute, used to test them.

Each statement reads the stored tables by their names and returns the job's
rows, as of 2026-04-01 00:00 where a time matters.  They are written
independently of the Spark code: plain SQL over the JSON texts.
"""

from pathlib import Path

_HERE = Path(__file__).parent

# The whole member log merged as one batch onto member_import, with action flags.
MEMBER_MERGE_SQL = (_HERE / "member_merge.sql").read_text()

_PLACEHOLDER = "'__debezium_unavailable_value'"

# A landing row is a tombstone when its content is NULL, under two characters
# once JSON white space is trimmed, or the JSON literal null.
_NOT_TOMBSTONE = (
    "NOT (record_content IS NULL OR length(trim(record_content, ' \t\r\n')) < 2 "
    "OR trim(record_content, ' \t\r\n') = 'null')"
)

# Run-log attributes as columns.
_RUN_ATTRS = """
    SELECT timestamp, record_type, value, record_attributes,
        json_extract_string(record_attributes, '$.table_name') AS table_name,
        json_extract_string(record_attributes, '$.schema') AS schema,
        json_extract_string(record_attributes, '$.operation') AS operation,
        TRY_CAST(json_extract_string(record_attributes, '$.record_processed') AS BIGINT) AS record_processed,
        TRY_CAST(json_extract_string(record_attributes, '$.insert_count') AS BIGINT) AS insert_count,
        TRY_CAST(json_extract_string(record_attributes, '$.update_count') AS BIGINT) AS update_count,
        TRY_CAST(json_extract_string(record_attributes, '$.delete_count') AS BIGINT) AS delete_count,
        coalesce(CAST(TRY_CAST(json_extract_string(record_attributes, '$.last_landing_key') AS DECIMAL(38, 6)) AS BIGINT), 0)
            AS last_landing_key
    FROM run_events
"""

_NEWEST_FIRST = (
    "timestamp DESC, record_type ASC NULLS LAST, value ASC NULLS LAST, record_attributes ASC NULLS LAST"
)

LAST_CHECKPOINT_SQL = f"""
SELECT table_name, schema, last_landing_key, timestamp AS checkpoint_time FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, schema ORDER BY timestamp DESC, last_landing_key DESC) AS rn
    FROM ({_RUN_ATTRS})
    WHERE record_type = 'INFO' AND value = 'SUCCESS' AND table_name IS NOT NULL AND schema IS NOT NULL
) WHERE rn = 1
"""

RECENT_RUNS_SQL = f"""
SELECT timestamp, record_type, value, record_attributes FROM run_events
WHERE timestamp >= TIMESTAMP '2026-03-31 23:00:00' AND timestamp <= TIMESTAMP '2026-04-01 00:00:00'
ORDER BY {_NEWEST_FIRST} LIMIT 100
"""

TABLE_RUN_STATS_SQL = f"""
SELECT table_name, record_processed AS records, insert_count AS inserts, update_count AS updates,
    delete_count AS deletes, timestamp
FROM ({_RUN_ATTRS}) WHERE table_name IS NOT NULL
ORDER BY {_NEWEST_FIRST} LIMIT 50
"""

RUN_STATUS_SQL = f"""
SELECT table_name, operation, value, timestamp, record_processed AS records
FROM ({_RUN_ATTRS}) WHERE timestamp >= TIMESTAMP '2026-03-25 00:00:00'
ORDER BY {_NEWEST_FIRST} LIMIT 100
"""

RECENT_FAILURES_SQL = f"""
SELECT timestamp, record_type, value, record_attributes FROM run_events
WHERE value = 'FAILED' AND timestamp >= TIMESTAMP '2026-03-31 00:00:00'
ORDER BY {_NEWEST_FIRST}
"""

DAILY_LOAD_TOTALS_SQL = f"""
SELECT table_name, schema, CAST(timestamp AS DATE) AS day,
    count(*) FILTER (WHERE value = 'SUCCESS') AS successes,
    count(*) FILTER (WHERE value = 'FAILED') AS failures,
    CAST(sum(insert_count) FILTER (WHERE value = 'SUCCESS') AS BIGINT) AS inserts,
    CAST(sum(update_count) FILTER (WHERE value = 'SUCCESS') AS BIGINT) AS updates,
    CAST(sum(delete_count) FILTER (WHERE value = 'SUCCESS') AS BIGINT) AS deletes
FROM ({_RUN_ATTRS}) WHERE operation = 'STREAMS_PROCESSOR' AND table_name IS NOT NULL
GROUP BY table_name, schema, CAST(timestamp AS DATE)
"""

FAILURE_STREAKS_SQL = f"""
WITH loads AS (
    SELECT * FROM ({_RUN_ATTRS})
    WHERE operation = 'STREAMS_PROCESSOR' AND table_name IS NOT NULL AND value IN ('SUCCESS', 'FAILED')
), marked AS (
    SELECT *, max(CASE WHEN value = 'SUCCESS' THEN timestamp END) OVER (
        PARTITION BY table_name, schema ORDER BY timestamp, value = 'FAILED'
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS island
    FROM loads
)
SELECT table_name, schema, min(timestamp) AS streak_start, max(timestamp) AS streak_end, count(*) AS failures
FROM marked WHERE value = 'FAILED'
GROUP BY table_name, schema, island
"""

STALE_TABLES_SQL = f"""
WITH ok AS (
    SELECT table_name, max(timestamp) AS last_success FROM ({_RUN_ATTRS})
    WHERE record_type = 'INFO' AND value = 'SUCCESS' AND operation = 'STREAMS_PROCESSOR' AND schema = 'IMPORT'
    GROUP BY table_name
)
SELECT g.table_name, ok.last_success,
    CAST(floor((epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(ok.last_success)) / 3600000000) AS BIGINT)
        AS hours_since
FROM (SELECT DISTINCT table_name FROM table_groups) g
LEFT JOIN ok ON g.table_name = ok.table_name
WHERE ok.last_success IS NULL OR ok.last_success < TIMESTAMP '2026-03-31 00:00:00'
"""

CHECKPOINT_REGRESSIONS_SQL = f"""
WITH ok AS (
    SELECT *, lag(last_landing_key) OVER (
        PARTITION BY table_name, schema ORDER BY timestamp, last_landing_key) AS previous_key
    FROM ({_RUN_ATTRS})
    WHERE record_type = 'INFO' AND value = 'SUCCESS' AND operation = 'STREAMS_PROCESSOR' AND table_name IS NOT NULL
)
SELECT table_name, schema, timestamp, last_landing_key, previous_key FROM ok WHERE last_landing_key < previous_key
"""

RUN_LOG_SUMMARY_SQL = f"""
SELECT record_type, value, operation, count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({_RUN_ATTRS}) GROUP BY record_type, value, operation
"""


def _decoded(table: str) -> str:
    """Non-tombstone rows of one landing table with the envelope fields decoded."""
    return f"""
    SELECT '{table}' AS table_name, {table}_landing_key AS landing_key, record_metadata AS m,
        record_content AS c, dw_created_date,
        coalesce(json_extract_string(record_metadata, '$.headers.__op'), json_extract_string(record_content, '$.__op'))
            AS operation,
        coalesce(CAST(json_extract_string(record_metadata, '$.headers.__source_ts_ms') AS BIGINT),
                 CAST(json_extract_string(record_content, '$.__source_ts_ms') AS BIGINT)) AS source_ts_ms,
        coalesce(CAST(json_extract_string(record_metadata, '$.headers.__lsn') AS BIGINT),
                 CAST(json_extract_string(record_content, '$.__lsn') AS BIGINT)) AS lsn,
        make_timestamp(CAST(json_extract_string(record_metadata, '$.CreateTime') AS BIGINT) * 1000) AS record_created_date
    FROM {table}_landing WHERE {_NOT_TOMBSTONE}
    """


_MEMBER = f"""
SELECT *, coalesce(CAST(json_extract_string(m, '$.key.member_id') AS BIGINT),
                   CAST(json_extract_string(c, '$.member_id') AS BIGINT)) AS member_id
FROM ({_decoded('member')})
"""

DROP_TOMBSTONES_SQL = f"SELECT member_landing_key AS landing_key FROM member_landing WHERE {_NOT_TOMBSTONE}"

ENVELOPE_DECODE_SQL = f"""
SELECT landing_key, operation, source_ts_ms, lsn, record_created_date, dw_created_date FROM ({_decoded('member')})
"""

KEY_EXTRACT_SQL = f"""
SELECT landing_key,
    coalesce(CAST(json_extract_string(m, '$.key.agreement_id') AS BIGINT),
             CAST(json_extract_string(c, '$.agreement_id') AS BIGINT)) AS agreement_id,
    coalesce(json_extract_string(m, '$.key.tenant_id'), json_extract_string(c, '$.tenant_id')) AS tenant_id
FROM ({_decoded('agreement')})
"""

_ALL_LANDING = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {t}_landing_key AS landing_key, record_metadata, record_content, dw_created_date "
    f"FROM {t}_landing"
    for t in ("member", "agreement", "benefit")
)

KEYED_COUNT_SQL = f"""
SELECT table_name,
    count(*) FILTER (WHERE json_type(record_metadata, '$.key') IS NOT NULL
                     AND json_type(record_metadata, '$.key') <> 'NULL') AS keyed_rows,
    count(*) AS total_rows
FROM ({_ALL_LANDING}) GROUP BY table_name
"""

KEY_SHAPE_PROFILE_SQL = f"""
SELECT table_name,
    CASE WHEN json_type(record_metadata, '$.key') = 'OBJECT'
         THEN list_sort(json_keys(record_metadata, '$.key')) END AS key_fields,
    count(*) AS rows, min(landing_key) AS first_landing_key, max(landing_key) AS last_landing_key
FROM ({_ALL_LANDING}) GROUP BY ALL
"""

CHANGE_VOLUME_BY_HOUR_SQL = f"""
SELECT table_name, date_trunc('hour', dw_created_date) AS arrival_hour,
    CASE WHEN record_content IS NULL OR length(trim(record_content, ' \t\r\n')) < 2
              OR trim(record_content, ' \t\r\n') = 'null' THEN 'tombstone'
         ELSE coalesce(json_extract_string(record_metadata, '$.headers.__op'),
                       json_extract_string(record_content, '$.__op')) END AS operation,
    count(*) AS changes
FROM ({_ALL_LANDING}) GROUP BY ALL
"""

TOP_CHANGED_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, member_id ASC) AS INTEGER) AS rank, member_id, changes, deletes
FROM (
    SELECT member_id, count(*) AS changes, count(*) FILTER (WHERE operation = 'd') AS deletes
    FROM ({_MEMBER}) WHERE member_id IS NOT NULL GROUP BY member_id
) ORDER BY changes DESC, member_id ASC LIMIT 20
"""

LATE_CHANGE_REPORT_SQL = f"""
SELECT landing_key, member_id, operation, source_ts_ms, newer_seen_ts_ms, newer_seen_ts_ms - source_ts_ms AS behind_ms
FROM (
    SELECT *, max(source_ts_ms) OVER (PARTITION BY member_id ORDER BY landing_key
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen_ts_ms
    FROM ({_MEMBER}) WHERE member_id IS NOT NULL
) WHERE source_ts_ms < newer_seen_ts_ms
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT table_name, min(landing_key) AS first_landing_key, max(landing_key) AS last_landing_key, count(*) AS copies,
    arg_min(dw_created_date, landing_key) AS first_arrival, arg_max(dw_created_date, landing_key) AS last_arrival
FROM ({_ALL_LANDING})
GROUP BY table_name, record_metadata, record_content HAVING count(*) >= 2
"""

RANK_CHANGES_SQL = f"""
SELECT landing_key, member_id, operation,
    CAST(row_number() OVER (PARTITION BY member_id ORDER BY source_ts_ms DESC NULLS LAST, lsn DESC NULLS LAST,
                                                       landing_key DESC) AS INTEGER) AS rn_primary
FROM ({_MEMBER})
"""

COMPACT_CHANGES_SQL = f"""
SELECT landing_key, member_id, op_class, operation, rn_primary FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, op_class ORDER BY rn_primary) AS rn_class FROM (
        SELECT *, CASE WHEN operation IS NULL THEN NULL WHEN operation = 'd' THEN 'd' ELSE 'rcu' END AS op_class
        FROM ({RANK_CHANGES_SQL})
    )
) WHERE rn_class = 1
"""

NULL_KEY_CHANGES_SQL = f"""
SELECT table_name, landing_key, operation,
    coalesce(json_type(m, '$.key') IS NOT NULL AND json_type(m, '$.key') <> 'NULL', false) AS in_metadata
FROM (
    SELECT *, coalesce(CAST(json_extract_string(m, '$.key.member_id') AS BIGINT),
                       CAST(json_extract_string(c, '$.member_id') AS BIGINT)) IS NULL AS no_key
    FROM ({_decoded('member')})
    UNION ALL
    SELECT *, (coalesce(CAST(json_extract_string(m, '$.key.agreement_id') AS BIGINT),
                        CAST(json_extract_string(c, '$.agreement_id') AS BIGINT)) IS NULL
               OR coalesce(json_extract_string(m, '$.key.tenant_id'), json_extract_string(c, '$.tenant_id')) IS NULL)
    FROM ({_decoded('agreement')})
    UNION ALL
    SELECT *, coalesce(json_extract_string(m, '$.key.benefit_code'), json_extract_string(c, '$.benefit_code')) IS NULL
    FROM ({_decoded('benefit')})
) WHERE no_key
"""

TARGET_STATE_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (WHERE is_deleted = false) AS live_rows,
        count(*) FILTER (WHERE is_deleted = true) AS deleted_rows,
        count(*) FILTER (WHERE is_deleted IS NULL) AS null_flag_rows,
        max(dw_created_date) AS last_created, max(dw_updated_date) AS last_updated,
        max(dw_deleted_date) AS last_deleted,
        list_sort(list(DISTINCT record_change_flag) FILTER (WHERE record_change_flag IS NOT NULL)) AS flags
    FROM {name}_import
    """
    for name in ("member", "agreement")
)

DISCOVERY_WINDOW_SQL = """
WITH latest AS (SELECT CAST(max(dw_created_date) AS DATE) AS d FROM member_landing)
SELECT 'DEFAULT' AS mode, count(*) AS row_count, min(member_landing_key) AS min_landing_key,
    max(member_landing_key) AS max_landing_key
FROM member_landing WHERE dw_created_date >= TIMESTAMP '2026-03-27 00:00:00'
UNION ALL
SELECT 'FULL', count(*), min(member_landing_key), max(member_landing_key) FROM member_landing
UNION ALL
SELECT 'TEST', count(*), min(member_landing_key), max(member_landing_key)
FROM member_landing WHERE dw_created_date >= (SELECT CAST(d AS TIMESTAMP) FROM latest)
"""

_IMPORT_CHECKPOINTS = f"""
SELECT table_name, last_landing_key FROM ({LAST_CHECKPOINT_SQL}) WHERE schema = 'IMPORT'
"""

PENDING_COUNT_SQL = f"""
WITH cp AS ({_IMPORT_CHECKPOINTS}),
t AS (SELECT * FROM (VALUES ('member'), ('agreement'), ('benefit')) AS v(table_name))
SELECT t.table_name, coalesce(cp.last_landing_key, 0) AS checkpoint,
    (SELECT count(*) FROM ({_ALL_LANDING}) l
     WHERE l.table_name = t.table_name AND l.landing_key > coalesce(cp.last_landing_key, 0)) AS pending_rows,
    (SELECT count(*) FROM ({_ALL_LANDING}) l
     WHERE l.table_name = t.table_name AND l.landing_key > coalesce(cp.last_landing_key, 0)) = 0 AS skipped
FROM t LEFT JOIN cp ON t.table_name = cp.table_name
"""

BATCH_HIGH_WATERMARK_SQL = f"""
WITH cp AS ({_IMPORT_CHECKPOINTS}),
t AS (SELECT * FROM (VALUES ('member'), ('agreement'), ('benefit')) AS v(table_name))
SELECT t.table_name, coalesce(cp.last_landing_key, 0) AS checkpoint,
    coalesce((SELECT max(l.landing_key) FROM ({_ALL_LANDING}) l
              WHERE l.table_name = t.table_name AND l.landing_key > coalesce(cp.last_landing_key, 0)),
             coalesce(cp.last_landing_key, 0)) AS next_checkpoint
FROM t LEFT JOIN cp ON t.table_name = cp.table_name
"""

LANDING_INCREMENTAL_SQL = f"""
SELECT member_landing_key AS landing_key, dw_created_date FROM member_landing
WHERE member_landing_key > coalesce((SELECT last_landing_key FROM ({_IMPORT_CHECKPOINTS}) WHERE table_name = 'member'), 0)
"""

_MERGE_COLUMNS = (
    "member_id, balance, email, first_name, last_name, legacy_tier, notes, opt_in, plan_code, points, status, "
    "updated_at, dw_created_date, dw_updated_date, dw_deleted_date, is_deleted, record_change_flag"
)

CDC_MERGE_SQL = f"SELECT {_MERGE_COLUMNS} FROM ({MEMBER_MERGE_SQL})"

AUDIT_COLUMNS_SQL = (
    "SELECT member_id, dw_created_date, dw_updated_date, dw_deleted_date, is_deleted, record_change_flag "
    f"FROM ({MEMBER_MERGE_SQL})"
)

CDC_UPDATE_SQL = f"SELECT {_MERGE_COLUMNS} FROM ({MEMBER_MERGE_SQL}) WHERE _updated"

CDC_INSERT_SQL = f"SELECT {_MERGE_COLUMNS} FROM ({MEMBER_MERGE_SQL}) WHERE _inserted"

CDC_SOFT_DELETE_SQL = f"SELECT member_id, dw_deleted_date FROM ({MEMBER_MERGE_SQL}) WHERE _deleted"

MERGE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE _inserted) AS insert_count, count(*) FILTER (WHERE _updated) AS update_count,
    count(*) FILTER (WHERE _deleted) AS delete_count,
    count(*) FILTER (WHERE _inserted) + count(*) FILTER (WHERE _updated) + count(*) FILTER (WHERE _deleted)
        AS record_processed,
    (SELECT count(*) FROM member_landing WHERE {_NOT_TOMBSTONE}) AS batch_rows
FROM ({MEMBER_MERGE_SQL})
"""

_FIELDS = " UNION ALL ".join(
    f"""
    SELECT '{t}' AS table_name, {t}_landing_key AS landing_key, record_content AS c, record_metadata AS m,
        dw_created_date, unnest(json_keys(record_content)) AS field
    FROM {t}_landing WHERE {_NOT_TOMBSTONE} AND json_type(record_content) = 'OBJECT'
    """
    for t in ("member", "agreement", "benefit")
)

_FIELD_VALUES = f"""
SELECT *, json_type(c, '$."' || field || '"') AS kind,
    json_extract_string(c, '$."' || field || '"') AS text_value
FROM ({_FIELDS}) WHERE field NOT IN ('__op', '__deleted', '__source_ts_ms', '__lsn', '__table')
"""

FIELD_PRESENCE_PROFILE_SQL = f"""
SELECT table_name, field, count(*) AS present_rows, count(*) FILTER (WHERE kind = 'NULL') AS null_rows,
    count(*) FILTER (WHERE kind = 'VARCHAR' AND text_value = {_PLACEHOLDER}) AS placeholder_rows,
    min(dw_created_date) AS first_seen, max(dw_created_date) AS last_seen
FROM ({_FIELD_VALUES}) GROUP BY table_name, field
"""

UNAVAILABLE_COLUMNS_SQL = f"""
SELECT field AS column_name, count(*) AS rows FROM ({_FIELD_VALUES})
WHERE table_name = 'member' AND kind = 'VARCHAR' AND text_value = {_PLACEHOLDER}
GROUP BY field
"""

UNAVAILABLE_VALUE_PROFILE_SQL = f"""
SELECT table_name, field,
    coalesce(json_extract_string(m, '$.headers.__op'), json_extract_string(c, '$.__op')) AS operation,
    count(*) AS rows
FROM ({_FIELD_VALUES}) WHERE kind = 'VARCHAR' AND text_value = {_PLACEHOLDER}
GROUP BY ALL
"""

TARGET_KEY_AUDIT_SQL = """
SELECT 'member' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
    CAST(coalesce(sum(n) FILTER (WHERE member_id IS NULL), 0) AS BIGINT) AS null_key_rows,
    count(*) FILTER (WHERE member_id IS NOT NULL AND n > 1) AS duplicate_keys,
    CAST(coalesce(sum(n) FILTER (WHERE member_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT member_id, count(*) AS n FROM member_import GROUP BY member_id)
UNION ALL
SELECT 'agreement', CAST(coalesce(sum(n), 0) AS BIGINT),
    CAST(coalesce(sum(n) FILTER (WHERE agreement_id IS NULL OR tenant_id IS NULL), 0) AS BIGINT),
    count(*) FILTER (WHERE agreement_id IS NOT NULL AND tenant_id IS NOT NULL AND n > 1),
    CAST(coalesce(sum(n) FILTER (WHERE agreement_id IS NOT NULL AND tenant_id IS NOT NULL AND n > 1), 0) AS BIGINT)
FROM (SELECT agreement_id, tenant_id, count(*) AS n FROM agreement_import GROUP BY agreement_id, tenant_id)
"""

# Guarded deletes of the whole agreement log as one batch: candidates are keys
# whose newest change is a delete and whose row is live in the target or
# inserted by the batch; the row's chgts (the inserted change's when inserted)
# must be strictly before the delete's record time.  A key with any NULL part
# is one NULL key, which never matches the target.
CDC_DELETE_GUARD_SQL = f"""
WITH dec AS (
    SELECT *,
        CASE WHEN agreement_id_raw IS NOT NULL AND tenant_id_raw IS NOT NULL THEN agreement_id_raw END AS agreement_id,
        CASE WHEN agreement_id_raw IS NOT NULL AND tenant_id_raw IS NOT NULL THEN tenant_id_raw END AS tenant_id
    FROM (
        SELECT *,
            coalesce(CAST(json_extract_string(m, '$.key.agreement_id') AS BIGINT),
                     CAST(json_extract_string(c, '$.agreement_id') AS BIGINT)) AS agreement_id_raw,
            coalesce(json_extract_string(m, '$.key.tenant_id'), json_extract_string(c, '$.tenant_id')) AS tenant_id_raw,
            json_extract_string(c, '$.chgts') AS chgts
        FROM ({_decoded('agreement')})
    )
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY agreement_id, tenant_id
        ORDER BY source_ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC) AS rn
    FROM dec
),
newest AS (SELECT agreement_id, tenant_id, operation AS n_op, record_created_date AS n_rcd FROM ranked WHERE rn = 1),
upserts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY agreement_id, tenant_id
            ORDER BY source_ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC) AS urn
        FROM dec WHERE operation IS NOT NULL AND operation <> 'd'
    ) WHERE urn = 1
),
batch AS (
    SELECT n.agreement_id, n.tenant_id, n.n_op, n.n_rcd, u.operation AS u_op, u.chgts AS u_chgts
    FROM newest n
    LEFT JOIN upserts u ON n.agreement_id IS NOT DISTINCT FROM u.agreement_id
                       AND n.tenant_id IS NOT DISTINCT FROM u.tenant_id
),
joined AS (
    SELECT b.*, t.agreement_id AS t_id, t.tenant_id AS t_tenant, t.chgts AS t_chgts, t.is_deleted,
        t.agreement_id IS NOT NULL AND t.tenant_id IS NOT NULL AS in_target
    FROM batch b
    LEFT JOIN agreement_import t ON t.agreement_id = b.agreement_id AND t.tenant_id = b.tenant_id
)
SELECT agreement_id, tenant_id, row_chgts, n_rcd AS delete_time,
    coalesce(row_chgts < n_rcd, false) AS applied
FROM (
    SELECT *,
        CASE WHEN in_target THEN CAST(t_chgts AS TIMESTAMP) ELSE CAST(u_chgts AS TIMESTAMP) END AS row_chgts
    FROM joined
    WHERE n_op = 'd' AND ((in_target AND is_deleted = false) OR (NOT in_target AND u_op IS NOT NULL))
)
"""

# Query name -> reference SQL.
ORACLES = {
    "last_checkpoint": LAST_CHECKPOINT_SQL,
    "recent_runs": RECENT_RUNS_SQL,
    "table_run_stats": TABLE_RUN_STATS_SQL,
    "run_status": RUN_STATUS_SQL,
    "recent_failures": RECENT_FAILURES_SQL,
    "daily_load_totals": DAILY_LOAD_TOTALS_SQL,
    "failure_streaks": FAILURE_STREAKS_SQL,
    "stale_tables": STALE_TABLES_SQL,
    "checkpoint_regressions": CHECKPOINT_REGRESSIONS_SQL,
    "run_log_summary": RUN_LOG_SUMMARY_SQL,
    "drop_tombstones": DROP_TOMBSTONES_SQL,
    "envelope_decode": ENVELOPE_DECODE_SQL,
    "key_extract": KEY_EXTRACT_SQL,
    "keyed_count": KEYED_COUNT_SQL,
    "key_shape_profile": KEY_SHAPE_PROFILE_SQL,
    "change_volume_by_hour": CHANGE_VOLUME_BY_HOUR_SQL,
    "top_changed_keys": TOP_CHANGED_KEYS_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "rank_changes": RANK_CHANGES_SQL,
    "compact_changes": COMPACT_CHANGES_SQL,
    "null_key_changes": NULL_KEY_CHANGES_SQL,
    "target_state_summary": TARGET_STATE_SUMMARY_SQL,
    "discovery_window": DISCOVERY_WINDOW_SQL,
    "pending_count": PENDING_COUNT_SQL,
    "batch_high_watermark": BATCH_HIGH_WATERMARK_SQL,
    "landing_incremental": LANDING_INCREMENTAL_SQL,
    "cdc_merge": CDC_MERGE_SQL,
    "audit_columns": AUDIT_COLUMNS_SQL,
    "cdc_update": CDC_UPDATE_SQL,
    "cdc_insert": CDC_INSERT_SQL,
    "cdc_soft_delete": CDC_SOFT_DELETE_SQL,
    "merge_counts": MERGE_COUNTS_SQL,
    "field_presence_profile": FIELD_PRESENCE_PROFILE_SQL,
    "unavailable_columns": UNAVAILABLE_COLUMNS_SQL,
    "unavailable_value_profile": UNAVAILABLE_VALUE_PROFILE_SQL,
    "target_key_audit": TARGET_KEY_AUDIT_SQL,
    "cdc_delete_guard": CDC_DELETE_GUARD_SQL,
}
