"""Type inference, key discovery, discovery windows and case conflicts on small made-up logs."""

import json
from datetime import datetime

import pytest

from ledgerline.functions.envelope import PLACEHOLDER
from ledgerline.operators import discovery as D
from ledgerline.operators.changes import payload_fields

LANDING_DDL = "table_name string, landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz"

# field name -> JSON value texts seen in separate rows, and the expected type
TYPE_CASES = {
    "ints": (["1", "2", "null"], "bigint"),
    "mixed_num": (["1.5", "2"], "double"),
    "exp": (["1", "1e3"], "double"),
    "huge": (["1", "123456789012345678901"], "decimal(38,0)"),
    "huge_fraction": (["1", "9223372036854775808.0"], "double"),
    "flags": (["true", "false"], "boolean"),
    "nothing": (["null"], "string"),
    "num_text": (["1", '"x"'], "string"),
    "with_ph": (["1", json.dumps(PLACEHOLDER)], "bigint"),
    "nested": (['{"a":1}', "[1]"], "variant"),
}


def _landing(spark, contents, keys=None, days=None):
    rows = []
    for i, content in enumerate(contents):
        meta = {"CreateTime": 1700000000000 + i}
        if keys is not None and keys[i] is not None:
            meta["key"] = keys[i]
        day = days[i] if days else datetime(2024, 1, 10)
        rows.append(("t", i + 1, json.dumps(meta), content, day))
    return spark.createDataFrame(rows, LANDING_DDL)


def test_type_inference(spark):
    contents = []
    for field, (values, _) in TYPE_CASES.items():
        for v in values:
            contents.append('{"%s": %s, "__op": "u", "__table": "t"}' % (field, v))
    types = {r["column_name"]: r["data_type"] for r in D.field_types(_landing(spark, contents)).collect()}
    for field, (_, expected) in TYPE_CASES.items():
        assert types[field] == expected, field
    assert "__op" not in types and "__table" not in types


def test_primary_key_is_latest_keyed_row_in_written_order(spark):
    landing = _landing(
        spark,
        ['{"a":1}', '{"a":2}', '{"a":3}'],
        keys=[{"old": 1}, {"\t tenant\u00a0\n": "x", "id": 2}, None],
        days=[datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)],
    )
    row = D.discover_primary_key(landing).first()
    assert row["primary_keys"] == ["tenant", "id"]


@pytest.mark.parametrize("mode,expected", [("", 2), ("FULL", 4), ("test", 1), ("Full", 4), ("bogus", 2)])
def test_discovery_window_modes(spark, mode, expected):
    days = [datetime(2024, 1, 1), datetime(2024, 1, 20), datetime(2024, 1, 27), datetime(2024, 1, 31, 8)]
    landing = _landing(spark, ['{"a":1}'] * 4, days=days)
    assert D.discovery_window(landing, mode, datetime(2024, 2, 1)).count() == expected


def test_case_conflicts(spark):
    contents = ['{"Email":"a"}', '{"email":"b"}', '{"Email":"x","email":"y","EMAIL":"z"}', '{"name":"c"}']
    landing = _landing(spark, contents)
    rows = D.case_conflicts(payload_fields(landing)).collect()
    assert [(r["column_name"], r["spellings"], r["rows"]) for r in rows] == [("EMAIL", ["EMAIL", "Email", "email"], 3)]


def test_empty_message_key_is_an_error(spark):
    landing = _landing(
        spark,
        ['{"a":1}', '{"a":2}'],
        keys=[{"id": 1}, {}],
        days=[datetime(2024, 1, 1), datetime(2024, 1, 2)],
    )
    with pytest.raises(Exception):
        D.discover_primary_key(landing).collect()


def test_names_and_types_of_fields_parse_each_text_once(spark):
    landing = _landing(spark, ['{"a":1,"b":null,"__op":"u"}', '{"A":2}', "", None, "[1]"])
    names, types = D.field_names(landing), D.infer_types(payload_fields(landing, only=["b", "A"]))
    assert {r["field"] for r in names.collect()} == {"a", "b", "A"}
    assert {(r["column_name"], r["data_type"]) for r in types.collect()} == {("b", "string"), ("A", "bigint")}
    for df in (names, types, D.field_types(landing)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(record_content") == 1
