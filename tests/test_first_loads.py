"""Field comparison, first loads and syncs of many tables, with the rows expected written by hand."""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import types as T

from ledgerline.jobs import loads
from ledgerline.operators.discovery import schema_diff

NOON = datetime(2026, 3, 31, 12)


def _log(spark, folder, table, changes):
    """Writes a landing log of (operation, source minute, key, content), one arrival a minute."""
    rows = []
    for i, (op, minute, key, content) in enumerate(changes, 1):
        meta = {"key": key, "headers": {"__op": op, "__source_ts_ms": minute * 60_000, "__lsn": i}, "CreateTime": minute * 60_000}
        rows.append((i, json.dumps(meta), None if content is None else json.dumps(content), NOON + timedelta(minutes=i)))
    ddl = f"{table}_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz"
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{table}_landing.parquet")


def _control_tables(spark, sf_small, folder):
    for name in ("ddl_control", "run_events", "table_groups"):
        os.makedirs(folder, exist_ok=True)
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_new_known_and_differently_spelled_fields(spark):
    types = spark.createDataFrame([("t", "Plan", "string"), ("plan", "plan", "bigint"), ("t", "score", "double")], "table_name string, column_name string, data_type string")
    target = T.StructType([T.StructField("PLAN", T.StringType()), T.StructField("gone", T.LongType())])
    got = [tuple(r) for r in schema_diff(types, target).collect()]
    assert got == [("Plan", "string", "string"), ("plan", "bigint", "string"), ("score", "double", None)]


def test_first_load_of_a_table_without_target(spark, sf_small, tmp_path):
    folder = str(tmp_path / "data")
    _control_tables(spark, sf_small, folder)
    _log(spark, folder, "benefit", [
        ("c", 1, {"benefit_code": "A"}, {"benefit_code": "A", "amount": 1}),
        ("u", 3, {"benefit_code": "A"}, {"benefit_code": "A", "amount": 3}),
        ("u", 2, {"benefit_code": "A"}, {"benefit_code": "A", "amount": 2}),
        ("c", 4, {"benefit_code": "B"}, {"benefit_code": "B", "amount": 4}),
        ("d", 5, {"benefit_code": "B"}, {"benefit_code": "B"}),
        ("c", 6, {"benefit_code": "C"}, None),
    ])
    as_of = datetime(2026, 4, 1)
    # A's newest change is an update; B was created and then deleted; C's only row carries no change.
    assert sorted(map(tuple, loads.cdc_bootstrap(spark, folder, as_of=as_of).collect())) == [
        ("A", as_of, as_of, None, False, "u"),
        ("B", as_of, None, datetime(1970, 1, 1, 0, 5), True, "d"),
    ]


def test_sync_states_status_and_new_columns_of_each_table(spark, sf_small):
    got = {r["table_name"]: (r["status"], r["new_columns"]) for r in loads.multi_table_sync(spark, sf_small).collect()}
    for table in ("benefit_rider", "claim", "claim_line"):
        assert got.pop(table) == ("FAILED", 0)
    recent = {}
    for table in ("member", "agreement", "benefit"):
        recent[table] = set()
        for r in spark.read.parquet(f"{sf_small}/{table}_landing.parquet").where("dw_created_date >= '2026-03-27'").collect():
            content = json.loads(r["record_content"]) if (r["record_content"] or "").strip() else None
            recent[table] |= {f.upper() for f in content or () if not f.startswith("__")}
    for table in ("member", "agreement"):
        known = {c.upper() for c in spark.read.parquet(f"{sf_small}/{table}_import.parquet").columns}
        assert got.pop(table) == ("SUCCESS", len(recent[table] - known))
    # The target of benefits is new, so all its columns are.
    assert got == {"benefit": ("SUCCESS", len(recent["benefit"]))}
