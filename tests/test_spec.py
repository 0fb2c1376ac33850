"""Table specs and table groups, following the original job's own test scenarios."""

from datetime import datetime

import pytest
from ledgerline.operators.runlog_reports import last_checkpoints
from ledgerline.spec import SpecError, TableSpec, guard_for


def test_key_names_are_trimmed():
    spec = TableSpec("t", (" id ", "tenant_id "), (("id", "bigint"), ("tenant_id", "string")))
    assert spec.primary_keys == ("id", "tenant_id")
    assert spec.key_columns == (("id", "bigint"), ("tenant_id", "string"))


def test_empty_key_is_rejected():
    with pytest.raises(SpecError):
        TableSpec("t", (), (("id", "bigint"),))


def test_columns_differing_only_by_case_are_rejected():
    with pytest.raises(SpecError):
        TableSpec("t", ("id",), (("id", "bigint"), ("Email", "string"), ("email", "string")))


def test_guard_only_with_chgts():
    assert guard_for([("id", "bigint"), ("CHGTS", "string"), ("name", "string")]) == "CHGTS"
    assert guard_for([("id", "bigint"), ("name", "string")]) is None
    assert guard_for([]) is None


def test_untyped_key_defaults_to_string():
    spec = TableSpec("t", ("id",), (("name", "string"),))
    assert spec.key_columns == (("id", "string"),)
    assert spec.payload_columns == (("name", "string"),)


def test_checkpoint_look_back(spark, sf_small):
    run_log = spark.read.parquet(f"{sf_small}/run_events.parquet")
    everything = {(r["table_name"], r["schema"]) for r in last_checkpoints(run_log).collect()}
    recent = {(r["table_name"], r["schema"]) for r in
              last_checkpoints(run_log, datetime(2026, 4, 1), hours_back=6).collect()}
    assert recent <= everything and len(recent) < len(everything)
