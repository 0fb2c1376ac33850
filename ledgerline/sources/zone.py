"""A landing zone: where one deployment's tables live and where the loader writes.

Inputs (``data_dir``): ``<table>_landing.parquet`` change logs, the initial
``<table>_import.parquet`` targets, ``ddl_control.parquet`` control records,
``run_events.parquet`` run log and ``table_groups.parquet``.

Outputs (``work_dir``, a shared folder): appended control rows, appended run-log
rows and target versions.  Inputs are never modified.  Parquet has no row-level
writes, so every load writes a complete new target version to a fresh folder
and then appends a run-log record naming it; readers follow the newest record.
The success record therefore publishes the target version and the checkpoint
together, and a version without a record is never read.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.envelope import ntz_literal
from ledgerline.sources.landing import read_landing
from ledgerline.spec import CONTROL_SCHEMA, TableSpec

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("record_attributes", T.StringType()),
    ]
)

#: Appended control records carry a rising id, since several can share one time.
APPENDED_CONTROL_SCHEMA = T.StructType([*CONTROL_SCHEMA.fields, T.StructField("record_id", T.LongType())])

#: One record for each compaction of the run log: the folder readers and writers
#: use from then on, the folder used before, and what was taken over from there.
LOG_SWITCH_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("previous", T.StringType()),
        T.StructField("taken_over", T.ArrayType(T.StringType())),
    ]
)

INFO, ERROR = "INFO", "ERROR"
SUCCESS, FAILED, SKIPPED = "SUCCESS", "FAILED", "SKIPPED"
LOAD_OPERATION = "STREAMS_PROCESSOR"
SYNC_OPERATION = "DDL_SYNC"
DEFAULT_SCHEMA = "IMPORT"

_last_run_id = 0
_run_id_lock = threading.Lock()


def new_run_id() -> int:
    """Strictly increasing id that orders records sharing one timestamp (safe across threads)."""
    global _last_run_id
    with _run_id_lock:
        _last_run_id = max(_last_run_id + 1, time.time_ns())
        return _last_run_id


def shared_work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The location comes from the session's ``spark.checkpoint.dir`` (or the
    context's checkpoint folder); runs without either must set one first.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return f"{base.rstrip('/')}/{name or 'ledgerline'}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def names_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """The first path part below ``folder`` of everything that matches the glob ``pattern`` there."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    depth = pattern.count("/") + 1
    return sorted(status.getPath().toString().split("/")[-depth] for status in found or [])


def attributes(column: str = "record_attributes"):
    """Parsed run-log attributes; NULL for absent or unparsable text."""
    return F.try_parse_json(F.col(column))


def attr(name: str, data_type: str = "string", column: str = "_attrs"):
    return F.try_variant_get(F.col(column), f"$['{name}']", data_type)


def checkpoint_value(column: str = "_attrs"):
    """``last_landing_key`` read as a number (``123.0`` gives 123); missing gives 0."""
    return F.coalesce(attr("last_landing_key", "decimal(38,6)", column).cast("bigint"), F.lit(0).cast("bigint"))


@dataclass
class TargetVersion:
    path: str
    columns: tuple[tuple[str, str], ...] | None = None  # None: read the files' own schema

    def read(self, spark: SparkSession) -> DataFrame:
        if self.columns is None:
            return spark.read.parquet(self.path)
        ddl = ", ".join(f"`{n}` {t}" for n, t in self.columns)
        return spark.read.schema(ddl).parquet(self.path)


@dataclass
class PublishedVersion:
    as_of: datetime
    version: TargetVersion


def parse_columns(text: str | None) -> tuple[tuple[str, str], ...] | None:
    """The columns of a version as its record names them."""
    return tuple(tuple(c) for c in json.loads(text)) if text else None


def columns_of(df: DataFrame) -> tuple[tuple[str, str], ...]:
    return tuple((f.name, f.dataType.simpleString()) for f in df.schema.fields)


class LandingZone:
    """Reads a zone's inputs and, when given a work folder, writes its outputs there.

    A zone without a work folder is read-only: every write raises.  A work
    folder used before continues from what earlier runs left there.  With
    ``arrived_before`` only landing rows that arrived earlier are seen.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None, arrived_before: datetime | None = None):
        self.arrived_before = arrived_before
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        #: Folders of target versions that this object has handed out for writing, by table.
        self._version_paths: dict[str, set[str]] = {}

    @classmethod
    def reader(cls, spark: SparkSession, data_dir: str) -> "LandingZone":
        """A read-only zone over ``data_dir``."""
        return cls(spark, data_dir, None)

    def _output(self, name: str) -> str:
        if self.work_dir is None:
            raise RuntimeError("this landing zone is read-only")
        return f"{self.work_dir}/{name}"

    # ---- paths -------------------------------------------------------------
    def landing_path(self, table: str) -> str:
        return f"{self.data_dir}/{table}_landing.parquet"

    def initial_target_path(self, table: str) -> str:
        return f"{self.data_dir}/{table}_import.parquet"

    def has_landing(self, table: str) -> bool:
        return path_exists(self.spark, self.landing_path(table))

    def landing(self, table: str) -> DataFrame:
        rows = read_landing(self.spark, self.landing_path(table), table)
        return rows if self.arrived_before is None else rows.where(F.col("dw_created_date") < ntz_literal(self.arrived_before))

    # ---- control records ---------------------------------------------------
    def _appended(self, name: str, schema: T.StructType) -> DataFrame | None:
        if self.work_dir is None:
            return None
        path = f"{self.work_dir}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def control(self) -> DataFrame:
        base = self.spark.read.parquet(f"{self.data_dir}/ddl_control.parquet")
        base = base.select(*[F.col(f.name).cast(f.dataType) for f in CONTROL_SCHEMA.fields], F.lit(0).cast("bigint").alias("record_id"))
        extra = self._appended("ddl_control", APPENDED_CONTROL_SCHEMA)
        return base if extra is None else base.unionByName(extra)

    def current_specs(self) -> DataFrame:
        """The control record appended last per table, else the stored one with the newest ``coalesce(updated_at, created_at)``."""
        stamp = F.struct("record_id", F.coalesce(F.col("updated_at"), F.col("created_at")))
        newest = F.max_by(F.struct(*CONTROL_SCHEMA.fieldNames()), stamp)
        return self.control().groupBy("table_name").agg(newest.alias("_s")).select("_s.*")

    def spec(self, table: str) -> TableSpec | None:
        rows = self.current_specs().where(F.col("table_name") == table).collect()
        return TableSpec.from_row(rows[0]) if rows else None

    def append_spec(self, spec: TableSpec) -> None:
        df = self.spark.createDataFrame([(*spec.to_row(), new_run_id())], APPENDED_CONTROL_SCHEMA)
        # One folder per record: concurrent writers never share a commit folder.
        df.coalesce(1).write.parquet(self._output(f"ddl_control/{uuid.uuid4().hex}"))

    # ---- run log -----------------------------------------------------------
    def _log_switch(self):
        """The newest compaction's record, None before the first."""
        switches = self._appended("run_log_switches", LOG_SWITCH_SCHEMA)
        return None if switches is None else switches.orderBy(F.col("number").desc()).first()

    def _stored_run_log(self) -> DataFrame:
        base = self.spark.read.parquet(f"{self.data_dir}/run_events.parquet")
        return base.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields])

    def _log_records(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)

    def _late_records(self, switch) -> list[str]:
        """Records whose writer had looked up the previous folder before the switch and finished after it."""
        before = f"{self.work_dir}/{switch['previous']}"
        return [f"{before}/{n}" for n in names_matching(self.spark, before, "*") if n not in set(switch["taken_over"])]

    def run_log(self) -> DataFrame:
        """The stored run log and everything appended since."""
        switch = self._log_switch()
        if switch is not None:
            return self._log_records([f"{self.work_dir}/{switch['folder']}", *self._late_records(switch)])
        base = self._stored_run_log()
        extra = self._appended("run_events", RUN_LOG_SCHEMA)
        return base if extra is None else base.unionByName(extra)

    def compact_run_log(self) -> None:
        """Rewrites the run log into few files in a new folder, which readers and writers use from then on.

        The old log stays current until the new one is complete, so a failed
        compaction changes nothing.  Old files are left for running readers.
        A record being appended meanwhile is read from the old folder until the
        next compaction takes it over; no append may last longer than that.
        Of two compactions at once, the second fails.
        """
        switch = self._log_switch()
        number = 1 if switch is None else switch["number"] + 1
        current = "run_events" if switch is None else switch["folder"]
        # Only finished records are taken over: those whose folder has the marker of a complete write.
        done = names_matching(self.spark, self._output(current), "*/_SUCCESS")
        paths = [self._output(f"{current}/{name}") for name in done]
        if switch is not None:
            paths += self._late_records(switch)
        records = self._log_records(paths) if paths else None
        if switch is None:
            stored = self._stored_run_log()
            records = stored if records is None else stored.unionByName(records)
        folder = f"run_events_{number}_{uuid.uuid4().hex[:12]}"
        if records is not None:
            # Files of the session's advisory partition size, however many records there are.
            records.hint("rebalance").write.parquet(self._output(f"{folder}/compacted"))
        made = self.spark.createDataFrame([(number, folder, current, done)], LOG_SWITCH_SCHEMA)
        made.coalesce(1).write.parquet(self._output(f"run_log_switches/{number}"))

    def append_run_record(self, timestamp: datetime, record_type: str, value: str, attrs: dict) -> dict:
        row = (timestamp, record_type, value, json.dumps(attrs, separators=(",", ":"), default=str))
        df = self.spark.createDataFrame([row], RUN_LOG_SCHEMA)
        # One folder per record: concurrent writers never share a commit folder.
        switch = self._log_switch()
        folder = "run_events" if switch is None else switch["folder"]
        df.coalesce(1).write.parquet(self._output(f"{folder}/{uuid.uuid4().hex}"))
        return attrs

    def run_state(self, table: str, schema: str = DEFAULT_SCHEMA) -> tuple[int, TargetVersion]:
        """The checkpoint and the current target version of a table, from one pass over the run log.

        The checkpoint is ``last_landing_key`` of the newest successful record
        for the table and schema (0 if none); the version is the one named by
        the newest successful record that publishes one (the initial target if
        none).  Records appended here, which have a run id, are newer than
        stored ones, whatever time they name.
        """
        ok = (
            self.run_log()
            .where((F.col("record_type") == INFO) & (F.col("value") == SUCCESS))
            .withColumn("_attrs", attributes())
            .where(attr("table_name") == table)
        )
        is_load = attr("schema") == schema
        publishes = (F.coalesce(attr("schema"), attr("target")) == schema) & attr("target_path").isNotNull()
        checkpoint_order = F.when(is_load, F.struct(attr("run_id", "bigint"), "timestamp", checkpoint_value()))
        version_order = F.when(publishes, F.struct(attr("run_id", "bigint"), "timestamp"))
        version = F.struct(attr("target_path").alias("p"), attr("target_columns").alias("c"))
        row = ok.agg(
            F.max_by(checkpoint_value(), checkpoint_order).alias("k"),
            F.max_by(version, version_order).alias("v"),
        ).first()
        checkpoint = int(row["k"]) if row is not None and row["k"] is not None else 0
        if row is None or row["v"] is None:
            return checkpoint, TargetVersion(self.initial_target_path(table))
        return checkpoint, TargetVersion(row["v"]["p"], parse_columns(row["v"]["c"]))

    def last_checkpoint(self, table: str, schema: str = DEFAULT_SCHEMA) -> int:
        """``last_landing_key`` of the newest successful record for the table and schema, else 0."""
        return self.run_state(table, schema)[0]

    def target_version(self, table: str, schema: str = DEFAULT_SCHEMA) -> TargetVersion:
        """The target version named by the newest record that publishes one."""
        return self.run_state(table, schema)[1]

    def has_target(self, table: str, schema: str = DEFAULT_SCHEMA) -> bool:
        version = self.target_version(table, schema)
        return path_exists(self.spark, version.path)

    def target(self, table: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
        return self.target_version(table, schema).read(self.spark)

    def new_version_path(self, table: str, run_id: int | str) -> str:
        path = self._output(f"targets/{table}/{run_id}")
        self._version_paths.setdefault(table, set()).add(path)
        return path

    def published_versions(self, table: str, schema: str = DEFAULT_SCHEMA) -> list[PublishedVersion]:
        """Every target version that loads have published, oldest first; the initial target is none of them.

        A version that is published again, as by an idle run, counts once.
        """
        rows = (
            self.run_log()
            .where((F.col("record_type") == INFO) & (F.col("value") == SUCCESS))
            .withColumn("_attrs", attributes())
            .where((attr("table_name") == table) & (F.coalesce(attr("schema"), attr("target")) == schema) & attr("target_path").isNotNull())
            .groupBy(attr("target_path").alias("path"), attr("target_columns").alias("columns"))
            .agg(F.min(F.struct(attr("run_id", "bigint").alias("run"), F.coalesce(attr("as_of").cast("timestamp_ntz"), F.col("timestamp")).alias("as_of"))).alias("first"))
            .orderBy("first.run")
            .collect()
        )
        initial = self.initial_target_path(table)
        return [PublishedVersion(r["first"]["as_of"], TargetVersion(r["path"], parse_columns(r["columns"]))) for r in rows if r["path"] != initial]

    def remove_outdated_versions(self, table: str, schema: str = DEFAULT_SCHEMA, keep: int = 2) -> list[str]:
        """Deletes the files of all but the newest ``keep`` versions, and returns the folders deleted.

        A version that only widened its target shares the folder of the one before, so a
        folder goes once no version that is kept reads it.  Only folders written through
        this object are deleted: older ones may belong to other runs.
        """
        if keep < 1:
            raise ValueError("the current version cannot be removed")
        versions = [v.version.path for v in self.published_versions(table, schema)]
        outdated = set(versions[:-keep]) - set(versions[-keep:])
        removed = sorted(outdated & self._version_paths.get(table, set()))
        for path in removed:
            delete_folder(self.spark, path)
            self._version_paths[table].discard(path)
        return removed

    # ---- groups ------------------------------------------------------------
    def group_tables(self, groups=None) -> list[str]:
        """Distinct table names of the chosen groups (all groups by default), in first-listed order."""
        df = self.spark.read.parquet(f"{self.data_dir}/table_groups.parquet")
        if groups is not None:
            df = df.where(F.col("group_name").isin(list(groups)))
        rows = df.select("table_name").collect()
        seen: list[str] = []
        for r in rows:
            if r["table_name"] not in seen:
                seen.append(r["table_name"])
        return seen
