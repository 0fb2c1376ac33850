"""Schema sync: discover a change log's key, fields and types; grow the spec and the target.

One table's sync: count keyed rows (none: skipped), find the key on first
sight, discover fields and types in the mode's window, reject fields that
differ only by case, then append a refreshed spec and publish a widened target.
Existing columns and their types always win; nothing is dropped, renamed or
widened, and a quiet old column stays in the spec.

Widening the target is metadata only: the new version points at the same
files with a wider schema, and Parquet reads the missing columns as NULL.  A
table with no target gets an empty one with the spec's columns and the audit
columns.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field
from datetime import datetime

from ledgerline.operators import discovery as D
from ledgerline.operators.changes import payload_fields
from ledgerline.sources.zone import (
    DEFAULT_SCHEMA,
    FAILED,
    INFO,
    SKIPPED,
    SUCCESS,
    SYNC_OPERATION,
    LandingZone,
    TargetVersion,
    columns_of,
    new_run_id,
    path_exists,
)
from ledgerline.spec import AUDIT_COLUMNS, TableSpec, guard_for


@dataclass
class SyncResult:
    table_name: str
    status: str
    new_columns: int = 0
    spec: TableSpec | None = None
    columns: list[tuple[str, str, bool]] = field(default_factory=list)  # (name, type, is_new)
    error: str | None = None


def empty_target_columns(spec: TableSpec) -> tuple[tuple[str, str], ...]:
    return spec.target_columns + AUDIT_COLUMNS


def create_empty_target(zone: LandingZone, spec: TableSpec, run_id: int) -> TargetVersion:
    cols = empty_target_columns(spec)
    ddl = ", ".join(f"`{n}` {t}" for n, t in cols)
    path = zone.new_version_path(spec.table_name, run_id)
    zone.spark.createDataFrame([], ddl).write.parquet(path)
    return TargetVersion(path, cols)


def schema_sync(
    zone: LandingZone,
    table: str,
    as_of: datetime,
    mode: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> SyncResult:
    started = time.time()
    if not zone.has_landing(table):
        return SyncResult(table, FAILED, error=f"landing table for {table!r} not found")
    landing = zone.landing(table)
    spec = zone.spec(table)
    first_time = spec is None

    if not D.has_keyed_row(landing):
        return SyncResult(table, SKIPPED, spec=spec)

    if first_time:
        row = D.discover_primary_key(landing).first()
        keys = [k for k in (row["primary_keys"] or [])] if row else []
        if not keys:
            raise ValueError(f"message key of {table!r} has no fields")
    else:
        keys = list(spec.primary_keys)

    window = D.discovery_window(landing, mode, as_of)
    # One row per field reaches the driver.
    names = sorted(r["field"] for r in D.field_names(window).collect())
    spellings: dict[str, set[str]] = {}
    for name in names:
        spellings.setdefault(name.upper(), set()).add(name)
    conflicts = sorted(name for name, spelled in spellings.items() if len(spelled) > 1)
    if conflicts:
        return SyncResult(table, FAILED, spec=spec, error=f"fields differing only by case: {', '.join(conflicts)}")
    if not names:
        return SyncResult(table, SKIPPED, spec=spec)

    existing = list(spec.columns) if spec else []
    known = {n.upper() for n, _ in existing}
    unknown = [name for name in names if name.upper() not in known]
    new = []
    if unknown:
        # Known columns keep their types, so only values of new fields are inspected.
        types = D.infer_types(payload_fields(window, only=unknown)).select("column_name", "data_type").collect()
        new = sorted((r["column_name"], r["data_type"]) for r in types)
        known |= {n.upper() for n, _ in new}
    for k in keys:
        if k.upper() not in known:
            new.append((k, "string"))
            known.add(k.upper())
    columns = tuple(existing + new)
    mode_name = D.normalise_mode(mode)
    refreshed = first_time or bool(new) or mode_name in (D.FULL_MODE, D.TEST_MODE)
    user = zone.spark.sparkContext.sparkUser()
    new_spec = TableSpec(
        table_name=table,
        primary_keys=tuple(keys),
        columns=columns,
        guard_column=guard_for(columns),
        created_at=spec.created_at if spec else as_of,
        created_by=spec.created_by if spec else user,
        updated_at=as_of if refreshed else (spec.updated_at if spec else None),
        updated_by=user if refreshed else (spec.updated_by if spec else None),
    )

    run_id = new_run_id()
    version = zone.target_version(table, schema)
    added = 0
    publish: TargetVersion | None = None
    if path_exists(zone.spark, version.path):
        current_cols = version.columns or columns_of(version.read(zone.spark))
        have = {n.upper() for n, _ in current_cols}
        extra = [(n, t) for n, t in sorted(new_spec.target_columns) if n.upper() not in have]
        if extra:
            publish = TargetVersion(version.path, tuple(current_cols) + tuple(extra))
            added = len(extra)
    else:
        publish = create_empty_target(zone, new_spec, run_id)
        added = len(new_spec.target_columns)

    if refreshed:
        zone.append_spec(new_spec)
    attrs = {
        "table_name": table,
        "operation": SYNC_OPERATION,
        "new_columns": added,
        "duration_seconds": round(time.time() - started, 3),
        "run_id": run_id,
    }
    if publish is not None:
        attrs.update(
            {"target": schema, "target_path": publish.path, "target_columns": json.dumps([list(c) for c in publish.columns])}
        )
    zone.append_run_record(as_of, INFO, SUCCESS, attrs)

    new_upper = {n.upper() for n, _ in new}
    listing = [(n, t, n.upper() in new_upper) for n, t in sorted(columns)]
    return SyncResult(table, SUCCESS, added, new_spec, listing)


def spec_columns_frame(spark, result: SyncResult):
    """The resulting spec columns as a DataFrame: ``column_name, data_type, is_new``."""
    return spark.createDataFrame(result.columns, "column_name string, data_type string, is_new boolean")


def sync_status_frame(spark, results: list[SyncResult]):
    rows = [(r.table_name, r.status, r.new_columns if r.status == SUCCESS else 0) for r in results]
    return spark.createDataFrame(rows, "table_name string, status string, new_columns bigint")


def evolve_target(
    zone: LandingZone, table: str, new_columns, as_of: datetime, schema: str = DEFAULT_SCHEMA
) -> int:
    """Publishes the current target widened by ``new_columns`` (appended by name); returns how many were added.

    Existing columns keep name, type and order, existing rows read NULL in the
    new ones, and columns already present (ignoring case) are not added again.
    """
    started = time.time()
    version = zone.target_version(table, schema)
    current_cols = version.columns or columns_of(version.read(zone.spark))
    have = {n.upper() for n, _ in current_cols}
    extra = []
    for name, typ in sorted(new_columns):
        if name.upper() not in have:
            extra.append((name, typ))
            have.add(name.upper())
    if not extra:
        return 0
    publish = TargetVersion(version.path, tuple(current_cols) + tuple(extra))
    run_id = new_run_id()
    zone.append_run_record(
        as_of,
        INFO,
        SUCCESS,
        {
            "table_name": table,
            "operation": SYNC_OPERATION,
            "new_columns": len(extra),
            "duration_seconds": round(time.time() - started, 3),
            "run_id": run_id,
            "target": schema,
            "target_path": publish.path,
            "target_columns": json.dumps([list(c) for c in publish.columns]),
        },
    )
    return len(extra)
