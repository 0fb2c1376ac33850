-- The whole member change log merged as one batch onto member_import, as of
-- 2026-04-01 00:00, written as plain DuckDB SQL over the stored JSON texts.
-- One row per resulting target row, with the action flags _inserted,
-- _updated and _deleted.  Member has no guard column, so deletes always pass.
WITH raw AS (
    SELECT member_landing_key AS landing_key, record_metadata AS m, record_content AS c
    FROM member_landing
    WHERE NOT (record_content IS NULL OR length(trim(record_content, ' 	
')) < 2
               OR trim(record_content, ' 	
') = 'null')
),
dec AS (
    SELECT
        landing_key,
        coalesce(json_extract_string(m, '$.headers.__op'), json_extract_string(c, '$.__op')) AS op,
        coalesce(CAST(json_extract_string(m, '$.headers.__source_ts_ms') AS BIGINT),
                 CAST(json_extract_string(c, '$.__source_ts_ms') AS BIGINT)) AS ts,
        coalesce(CAST(json_extract_string(m, '$.headers.__lsn') AS BIGINT),
                 CAST(json_extract_string(c, '$.__lsn') AS BIGINT)) AS lsn,
        make_timestamp(CAST(json_extract_string(m, '$.CreateTime') AS BIGINT) * 1000) AS rcd,
        coalesce(CAST(json_extract_string(m, '$.key.member_id') AS BIGINT),
                 CAST(json_extract_string(c, '$.member_id') AS BIGINT)) AS member_id,
        CAST(json_extract_string(c, '$.balance') AS DOUBLE) AS balance,
        json_extract_string(c, '$.email') AS email,
        json_extract_string(c, '$.first_name') AS first_name,
        json_extract_string(c, '$.last_name') AS last_name,
        json_extract_string(c, '$.legacy_tier') AS legacy_tier,
        json_extract_string(c, '$.notes') AS notes,
        CAST(json_extract_string(c, '$.opt_in') AS BOOLEAN) AS opt_in,
        json_extract_string(c, '$.plan_code') AS plan_code,
        CAST(json_extract_string(c, '$.points') AS BIGINT) AS points,
        json_extract_string(c, '$.status') AS status,
        json_extract_string(c, '$.updated_at') AS updated_at
    FROM raw
),
flags AS (
    SELECT
        coalesce(bool_or(email = '__debezium_unavailable_value'), false) AS f_email,
        coalesce(bool_or(first_name = '__debezium_unavailable_value'), false) AS f_first_name,
        coalesce(bool_or(last_name = '__debezium_unavailable_value'), false) AS f_last_name,
        coalesce(bool_or(legacy_tier = '__debezium_unavailable_value'), false) AS f_legacy_tier,
        coalesce(bool_or(notes = '__debezium_unavailable_value'), false) AS f_notes,
        coalesce(bool_or(plan_code = '__debezium_unavailable_value'), false) AS f_plan_code,
        coalesce(bool_or(status = '__debezium_unavailable_value'), false) AS f_status,
        coalesce(bool_or(updated_at = '__debezium_unavailable_value'), false) AS f_updated_at
    FROM dec
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id
                                 ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC) AS rn
    FROM dec
),
newest AS (SELECT member_id, op AS n_op, rcd AS n_rcd FROM ranked WHERE rn = 1),
upserts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id
                                     ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC) AS urn
        FROM dec WHERE op IS NOT NULL AND op <> 'd'
    ) WHERE urn = 1
),
repaired AS (
    SELECT member_id,
        first(email ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE email IS NOT NULL AND email <> '__debezium_unavailable_value') AS email,
        first(first_name ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE first_name IS NOT NULL AND first_name <> '__debezium_unavailable_value') AS first_name,
        first(last_name ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE last_name IS NOT NULL AND last_name <> '__debezium_unavailable_value') AS last_name,
        first(legacy_tier ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE legacy_tier IS NOT NULL AND legacy_tier <> '__debezium_unavailable_value') AS legacy_tier,
        first(notes ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE notes IS NOT NULL AND notes <> '__debezium_unavailable_value') AS notes,
        first(plan_code ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE plan_code IS NOT NULL AND plan_code <> '__debezium_unavailable_value') AS plan_code,
        first(status ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE status IS NOT NULL AND status <> '__debezium_unavailable_value') AS status,
        first(updated_at ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST, landing_key DESC)
            FILTER (WHERE updated_at IS NOT NULL AND updated_at <> '__debezium_unavailable_value') AS updated_at
    FROM dec WHERE op IS NOT NULL AND op <> 'd'
    GROUP BY member_id
),
batch AS (
    SELECT n.member_id, n.n_op, n.n_rcd, u.op AS u_op, fl.*,
        u.balance, u.opt_in, u.points,
        CASE WHEN fl.f_email THEN r.email ELSE u.email END AS email,
        CASE WHEN fl.f_first_name THEN r.first_name ELSE u.first_name END AS first_name,
        CASE WHEN fl.f_last_name THEN r.last_name ELSE u.last_name END AS last_name,
        CASE WHEN fl.f_legacy_tier THEN r.legacy_tier ELSE u.legacy_tier END AS legacy_tier,
        CASE WHEN fl.f_notes THEN r.notes ELSE u.notes END AS notes,
        CASE WHEN fl.f_plan_code THEN r.plan_code ELSE u.plan_code END AS plan_code,
        CASE WHEN fl.f_status THEN r.status ELSE u.status END AS status,
        CASE WHEN fl.f_updated_at THEN r.updated_at ELSE u.updated_at END AS updated_at
    FROM newest n
    LEFT JOIN upserts u ON n.member_id IS NOT DISTINCT FROM u.member_id
    LEFT JOIN repaired r ON n.member_id IS NOT DISTINCT FROM r.member_id
    CROSS JOIN flags fl
),
decided AS (
    SELECT t.*, b.*,
        t.present IS NOT NULL AS in_target,
        (t.present IS NOT NULL AND b.n_op IS NOT NULL AND b.n_op <> 'd') AS upd,
        (t.present IS NULL AND b.u_op IS NOT NULL) AS ins
    FROM (SELECT *, true AS present FROM member_import) t
    FULL OUTER JOIN batch b ON t.member_id = b.member_id
),
acted AS (
    SELECT *,
        coalesce(n_op = 'd', false)
            AND ((in_target AND coalesce(is_deleted = false, false)) OR ins) AS del
    FROM decided
)
SELECT
    CASE WHEN in_target THEN member_id ELSE member_id_1 END AS member_id,
    CASE WHEN upd OR ins THEN balance_1 ELSE balance END AS balance,
    CASE WHEN upd THEN CASE WHEN f_email THEN coalesce(email_1, email) ELSE email_1 END
         WHEN ins THEN email_1 ELSE email END AS email,
    CASE WHEN upd THEN CASE WHEN f_first_name THEN coalesce(first_name_1, first_name) ELSE first_name_1 END
         WHEN ins THEN first_name_1 ELSE first_name END AS first_name,
    CASE WHEN upd THEN CASE WHEN f_last_name THEN coalesce(last_name_1, last_name) ELSE last_name_1 END
         WHEN ins THEN last_name_1 ELSE last_name END AS last_name,
    CASE WHEN upd THEN CASE WHEN f_legacy_tier THEN coalesce(legacy_tier_1, legacy_tier) ELSE legacy_tier_1 END
         WHEN ins THEN legacy_tier_1 ELSE legacy_tier END AS legacy_tier,
    CASE WHEN upd THEN CASE WHEN f_notes THEN coalesce(notes_1, notes) ELSE notes_1 END
         WHEN ins THEN notes_1 ELSE notes END AS notes,
    CASE WHEN upd OR ins THEN opt_in_1 ELSE opt_in END AS opt_in,
    CASE WHEN upd THEN CASE WHEN f_plan_code THEN coalesce(plan_code_1, plan_code) ELSE plan_code_1 END
         WHEN ins THEN plan_code_1 ELSE plan_code END AS plan_code,
    CASE WHEN upd OR ins THEN points_1 ELSE points END AS points,
    CASE WHEN upd THEN CASE WHEN f_status THEN coalesce(status_1, status) ELSE status_1 END
         WHEN ins THEN status_1 ELSE status END AS status,
    CASE WHEN upd THEN CASE WHEN f_updated_at THEN coalesce(updated_at_1, updated_at) ELSE updated_at_1 END
         WHEN ins THEN updated_at_1 ELSE updated_at END AS updated_at,
    CASE WHEN ins THEN TIMESTAMP '2026-04-01 00:00:00' ELSE dw_created_date END AS dw_created_date,
    CASE WHEN upd THEN TIMESTAMP '2026-04-01 00:00:00'
         WHEN ins THEN CASE WHEN u_op = 'u' THEN TIMESTAMP '2026-04-01 00:00:00' END
         ELSE dw_updated_date END AS dw_updated_date,
    CASE WHEN del THEN n_rcd WHEN upd OR ins THEN NULL ELSE dw_deleted_date END AS dw_deleted_date,
    CASE WHEN del THEN true WHEN upd OR ins THEN false ELSE is_deleted END AS is_deleted,
    CASE WHEN del THEN 'd' WHEN upd OR ins THEN u_op ELSE record_change_flag END AS record_change_flag,
    ins AS _inserted,
    upd AS _updated,
    del AS _deleted
FROM acted
WHERE in_target OR ins
