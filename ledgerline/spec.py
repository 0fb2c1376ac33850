"""Table specs: what the loader knows about one source table.

A spec is data, not SQL: the primary key, the typed payload columns and the
optional guard column.  Specs are stored as rows of the control table
(``table_name, primary_keys, columns, guard_column, created_at, created_by,
updated_at, updated_by``) and the newest row per table is current.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import types as T

# Audit columns every target carries after its payload columns.
AUDIT_COLUMNS = (
    ("dw_created_date", "timestamp_ntz"),
    ("dw_updated_date", "timestamp_ntz"),
    ("dw_deleted_date", "timestamp_ntz"),
    ("is_deleted", "boolean"),
    ("record_change_flag", "string"),
)
AUDIT_NAMES = tuple(name for name, _ in AUDIT_COLUMNS)

# The column name that, when present, guards deletes against stale rows.
GUARD_COLUMN = "chgts"

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("primary_keys", T.ArrayType(T.StringType())),
        T.StructField(
            "columns",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("type", T.StringType())]
                )
            ),
        ),
        T.StructField("guard_column", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("updated_by", T.StringType()),
    ]
)


class SpecError(ValueError):
    """A spec that cannot drive a load (no key, duplicate names ...)."""


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    primary_keys: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    guard_column: str | None = None
    created_at: datetime | None = None
    created_by: str | None = None
    updated_at: datetime | None = None
    updated_by: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        keys = tuple(k.strip() for k in self.primary_keys)
        if not keys or any(not k for k in keys):
            # An empty key would match every target row.
            raise SpecError(f"table {self.table_name!r} has no primary key")
        object.__setattr__(self, "primary_keys", keys)
        upper = [name.upper() for name, _ in self.columns]
        if len(set(upper)) != len(upper):
            raise SpecError(f"table {self.table_name!r} has columns differing only by case")

    @classmethod
    def from_row(cls, row) -> "TableSpec":
        d = row.asDict(recursive=True) if hasattr(row, "asDict") else dict(row)
        cols = tuple((c["name"], c["type"]) for c in (d.get("columns") or []))
        return cls(
            table_name=d["table_name"],
            primary_keys=tuple(d.get("primary_keys") or ()),
            columns=cols,
            guard_column=d.get("guard_column"),
            created_at=d.get("created_at"),
            created_by=d.get("created_by"),
            updated_at=d.get("updated_at"),
            updated_by=d.get("updated_by"),
        )

    def to_row(self) -> tuple:
        return (
            self.table_name,
            list(self.primary_keys),
            [{"name": n, "type": t} for n, t in sorted(self.columns, key=lambda c: c[0])],
            self.guard_column,
            self.created_at,
            self.created_by,
            self.updated_at,
            self.updated_by,
        )

    def column_type(self, name: str) -> str | None:
        for col_name, col_type in self.columns:
            if col_name.upper() == name.upper():
                return col_type
        return None

    @property
    def key_columns(self) -> tuple[tuple[str, str], ...]:
        """Key names with their types (string when the spec lists no type)."""
        return tuple((k, self.column_type(k) or "string") for k in self.primary_keys)

    @property
    def payload_columns(self) -> tuple[tuple[str, str], ...]:
        """Non-key columns, sorted by name."""
        keys = {k.upper() for k in self.primary_keys}
        return tuple(sorted((c for c in self.columns if c[0].upper() not in keys), key=lambda c: c[0]))

    @property
    def target_columns(self) -> tuple[tuple[str, str], ...]:
        """Key columns first, then payload columns by name: the target's payload layout."""
        return self.key_columns + self.payload_columns

    @property
    def guard(self) -> tuple[str, str] | None:
        """The guard column and its type, if the spec has one."""
        if not self.guard_column:
            return None
        typ = self.column_type(self.guard_column)
        return (self.guard_column, typ or "string") if typ else None


def guard_for(columns) -> str | None:
    """The guard column name if a column of that name exists, ignoring case."""
    for name, _ in columns:
        if name.upper() == GUARD_COLUMN.upper():
            return name
    return None
