"""Shared pieces of the ready-to-run jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.discovery import discover_primary_key
from ledgerline.sources.landing import read_landing
from ledgerline.sources.zone import LandingZone, shared_work_dir
from ledgerline.spec import AUDIT_NAMES, TableSpec

# The close of the bundled landing window (arrivals run up to the end of 2026-03-31).
AS_OF = datetime(2026, 4, 1)

# Source tables with a landing log in the bundled zone.
LANDING_TABLES = ("member", "agreement", "benefit")


def zone_for(spark: SparkSession, data_dir: str, name: str = "zone", work_dir: str | None = None) -> LandingZone:
    """A landing zone reading ``data_dir`` and continuing in ``work_dir``, by default a fresh shared folder."""
    return LandingZone(spark, data_dir, work_dir or shared_work_dir(spark, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landing_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landing(spark, f"{data_dir.rstrip('/')}/{table}_landing.parquet", table)


def all_landing(spark: SparkSession, data_dir: str, tables=LANDING_TABLES) -> DataFrame:
    frames = [landing_of(spark, data_dir, t) for t in tables]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    return df


def key_columns_of(zone: LandingZone, table: str) -> tuple[tuple[str, str], ...]:
    """A table's key parts with types: from its spec, else discovered from the message keys (as text)."""
    spec = zone.spec(table)
    if spec is not None:
        return spec.key_columns
    row = discover_primary_key(zone.landing(table)).first()
    if row is None or not row["primary_keys"]:
        return ()
    return tuple((k, "string") for k in row["primary_keys"])


def ordered_target(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Target columns in report order: key parts, payload by name, then audit columns."""
    by_upper = {c.upper(): c for c in df.columns}
    names = [by_upper[n.upper()] for n, _ in spec.target_columns if n.upper() in by_upper]
    rest = sorted(c for c in df.columns if c not in names and c not in AUDIT_NAMES and not c.startswith("_"))
    return df.select(*[F.col("`" + c.replace("`", "``") + "`") for c in names + rest + list(AUDIT_NAMES)])
