"""Hand-built merge cases: one key per case, one batch, checked row by row.

Every row here is made up for the test.  Changes have record time
2024-01-02 and the merge runs as of 2024-01-03; existing target rows have
note 'old', were created 2024-01-01 with flag 'c' (or flag 'd' and deletion
2024-01-01 when deleted) and chgts 2024-01-01 unless a case says otherwise.
"""

import json
from datetime import datetime

import pytest

from ledgerline.functions.envelope import PLACEHOLDER
from ledgerline.operators.changes import decoded_changes, flagged_columns
from ledgerline.operators.merge import MergePlan, merge
from ledgerline.sources.landing import read_landing
from ledgerline.spec import TableSpec

SPEC = TableSpec("acct", ("id",), (("chgts", "string"), ("id", "bigint"), ("note", "string")), "chgts")
RECORD_MS = int((datetime(2024, 1, 2) - datetime(1970, 1, 1)).total_seconds() * 1000)
AS_OF = datetime(2024, 1, 3)
DAY1 = datetime(2024, 1, 1)
ASOF_TS = datetime(2024, 1, 3)
DEL_TS = datetime(2024, 1, 2)
PH = "?"

# case: (target state, changes); a change is (op, note, ts, lsn) with ts/lsn None for "rising with landing order",
# "tombstone" for a tombstone row.
CASES = {
    1: ("absent", [("c", "a")]),
    2: ("absent", [("u", "a")]),
    3: ("live", [("u", "a"), ("u", "b")]),
    4: ("live", [("u", "b", 1, 2), ("u", "a", 1, 1)]),
    5: ("live", [("u", "a", 2, 1), ("u", "b", 1, 2)]),
    6: ("live", [("u", "a"), ("d", None)]),
    7: ("absent", [("c", "a"), ("d", None)]),
    8: ("absent", [("d", None)]),
    9: ("deleted", [("c", "a")]),
    10: ("deleted", [("c", "a"), ("d", None)]),
    11: ("live:2024-01-09T00:00:00", [("d", None)]),
    12: ("live:null", [("d", None)]),
    13: ("live", [("u", PH)]),
    14: ("live", [("u", "a"), ("u", PH)]),
    15: ("absent", [("c", PH)]),
    16: ("live", [("u", "a"), (None, "x")]),
    17: ("live", ["tombstone"]),
    18: ("live", [("d", None), ("c", "a")]),
    19: ("live", []),
}

# case: (note, dw_updated_date, dw_deleted_date, is_deleted, flag)
EXPECTED = {
    1: ("a", None, None, False, "c"),
    2: ("a", ASOF_TS, None, False, "u"),
    3: ("b", ASOF_TS, None, False, "u"),
    4: ("b", ASOF_TS, None, False, "u"),
    5: ("a", ASOF_TS, None, False, "u"),
    6: ("old", None, DEL_TS, True, "d"),
    7: ("a", None, DEL_TS, True, "d"),
    9: ("a", ASOF_TS, None, False, "c"),
    10: ("old", None, DAY1, True, "d"),
    11: ("old", None, None, False, "c"),
    12: ("old", None, None, False, "c"),
    13: ("old", ASOF_TS, None, False, "u"),
    14: ("a", ASOF_TS, None, False, "u"),
    15: (None, None, None, False, "c"),
    16: ("old", None, None, False, "c"),
    17: ("old", None, None, False, "c"),
    18: ("a", ASOF_TS, None, False, "c"),
    19: ("old", None, None, False, "c"),
}


def _landing_rows():
    rows, key = [], 0
    for case, (_, changes) in CASES.items():
        for i, change in enumerate(changes):
            key += 1
            meta = {"CreateTime": RECORD_MS, "key": {"id": case}}
            if change == "tombstone":
                rows.append((key, json.dumps(meta), None, datetime(2024, 1, 2)))
                continue
            op, note = change[0], change[1]
            ts = change[2] if len(change) > 2 else 1000 + i
            lsn = change[3] if len(change) > 3 else 1000 + i
            headers = {"__source_ts_ms": ts, "__lsn": lsn}
            if op is not None:
                headers["__op"] = op
            meta["headers"] = headers
            content = {"__deleted": "true" if op == "d" else "false", "__table": "acct"}
            if op != "d":
                content.update({"id": case, "note": PLACEHOLDER if note == PH else note, "chgts": "2024-01-01T00:00:00"})
            rows.append((key, json.dumps(meta), json.dumps(content), datetime(2024, 1, 2)))
    return rows


def _target_rows():
    rows = []
    for case, (state, _) in CASES.items():
        if state == "absent":
            continue
        chgts = "2024-01-01T00:00:00"
        if state.startswith("live:"):
            chgts = None if state == "live:null" else state.split(":", 1)[1]
        deleted = state == "deleted"
        rows.append((case, "old", chgts, DAY1, None, DAY1 if deleted else None, deleted, "d" if deleted else "c"))
    return rows


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing") / "acct_landing.parquet")
    spark.createDataFrame(
        _landing_rows(),
        "acct_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz",
    ).write.parquet(path)
    landing = read_landing(spark, path, "acct")
    target = spark.createDataFrame(
        _target_rows(),
        "id bigint, note string, chgts string, dw_created_date timestamp_ntz, dw_updated_date timestamp_ntz, "
        "dw_deleted_date timestamp_ntz, is_deleted boolean, record_change_flag string",
    )
    plan = MergePlan(SPEC, flagged_columns(landing, SPEC.payload_columns))
    assert plan.flagged == frozenset({"NOTE"})
    return merge(decoded_changes(landing, SPEC), target, plan, AS_OF).collect()


def test_counts(merged):
    assert sum(r["_inserted"] for r in merged) == 4
    assert sum(r["_updated"] for r in merged) == 7
    assert sum(r["_deleted"] for r in merged) == 2
    assert len(merged) == 18


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(merged, case):
    rows = [r for r in merged if r["id"] == case]
    if case not in EXPECTED:
        assert rows == []
        return
    assert len(rows) == 1
    r = rows[0]
    got = (r["note"], r["dw_updated_date"], r["dw_deleted_date"], r["is_deleted"], r["record_change_flag"])
    assert got == EXPECTED[case]
    created = AS_OF if CASES[case][0] == "absent" else DAY1
    assert r["dw_created_date"] == created


def test_broadcast_join_gives_the_same_rows(spark, tmp_path_factory, merged):
    path = str(tmp_path_factory.mktemp("landing_b") / "acct_landing.parquet")
    spark.createDataFrame(
        _landing_rows(),
        "acct_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz",
    ).write.parquet(path)
    landing = read_landing(spark, path, "acct")
    target = spark.createDataFrame(
        _target_rows(),
        "id bigint, note string, chgts string, dw_created_date timestamp_ntz, dw_updated_date timestamp_ntz, "
        "dw_deleted_date timestamp_ntz, is_deleted boolean, record_change_flag string",
    )
    plan = MergePlan(SPEC, flagged_columns(landing, SPEC.payload_columns))
    broadcast = merge(decoded_changes(landing, SPEC), target, plan, AS_OF, broadcast_batch=True)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, merged))


def test_payload_columns_named_like_envelope_fields(spark):
    names = ("landing_key", "lsn", "operation", "record_created_date", "source_ts_ms")
    spec = TableSpec("wires", ("id",), (("id", "bigint"), *((n, "string") for n in names)))
    changes = [(1, 1, "c", "first"), (2, 1, "u", "second"), (3, 2, "c", "third"), (4, 2, "d", "fourth")]
    rows = [
        ("wires", n, json.dumps({"key": {"id": i}, "headers": {"__op": op, "__source_ts_ms": n, "__lsn": n}, "CreateTime": RECORD_MS}), json.dumps(dict.fromkeys(names, text)), AS_OF)
        for n, i, op, text in changes
    ]
    landing = spark.createDataFrame(rows, "table_name string, landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz")
    target = spark.createDataFrame([], "id bigint, operation string")
    merged = merge(decoded_changes(landing, spec), target, MergePlan(spec, frozenset()), AS_OF).collect()
    found = sorted((r["id"], *(r[n] for n in names), r["is_deleted"], r["record_change_flag"]) for r in merged)
    assert found == [(1, *["second"] * 5, False, "u"), (2, *["third"] * 5, True, "d")]
