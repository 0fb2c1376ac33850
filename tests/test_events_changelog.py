"""A change log derived from the shared events table, merged in one batch and in two.

The envelopes are built here from ``events`` (made up for the test, not real
change data): key (user_id, k % 20), operation from the event type, source
time cut to the day (three days earlier for every 17th event), log position
event_id, a not-sent note on every fifth update, a chgts guard ten days late
for every 7th event, a field that goes quiet, a field that appears late, and a
tombstone for every 50th event.  Headers sit in the metadata for even events
and in the content for odd ones; deletes carry their key only in the metadata.
The expected counts were computed independently from the flat events rows.
"""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.envelope import PLACEHOLDER
from ledgerline.operators.changes import batch_profile, compact_changes, decoded_changes, rank_changes
from ledgerline.operators.merge import MergePlan, compact_batch, merge_compacted
from ledgerline.sources.landing import read_landing
from ledgerline.spec import AUDIT_COLUMNS, TableSpec

EPOCH = datetime(1970, 1, 1)
OPS = {"signup": "c", "view": "r", "error": "d"}
SPEC = TableSpec(
    "account",
    ("slot", "user_id"),
    (("amount", "double"), ("chgts", "string"), ("coupon", "bigint"), ("note", "string"),
     ("slot", "bigint"), ("user_id", "bigint")),
    "chgts",
)
# scale: {batch: (raw rows, compacted rows, inserts, updates, deletes, target rows, deleted rows)}
EXPECTED = {
    "sf0.001": {
        1: (520, 317, 217, 0, 26, 217, 26),
        2: (480, 292, 55, 150, 33, 272, 41),
        "single": (1000, 417, 272, 0, 36, 272, 36),
    },
    "sf0.01": {
        1: (4985, 3025, 2165, 0, 220, 2165, 220),
        2: (5015, 3054, 605, 1433, 349, 2770, 430),
        "single": (10000, 4230, 2770, 0, 406, 2770, 406),
    },
}


def _ms(ts):
    return int((ts - EPOCH) / timedelta(milliseconds=1))


def _envelope(row):
    event_id, ts, user_id, event_type, value, props = row
    k = json.loads(props)["k"]
    op = OPS.get(event_type, "u")
    day = datetime(ts.year, ts.month, ts.day)
    source_ms = _ms(day - timedelta(days=3) if event_id % 17 == 0 else day)
    headers = {"__op": op, "__source_ts_ms": source_ms, "__lsn": event_id}
    meta = {"CreateTime": _ms(ts), "key": {"user_id": user_id, "slot": k % 20}}
    content = {"__table": "account"}
    if event_id % 2 == 0:
        meta["headers"] = headers
    else:
        content.update(headers)
    if op != "d":
        chgts = ts.replace(microsecond=0) + (timedelta(days=10) if event_id % 7 == 0 else timedelta())
        content.update({
            "user_id": user_id,
            "slot": k % 20,
            "amount": value,
            "note": PLACEHOLDER if op == "u" and event_id % 5 == 0 else f"n{event_id}",
            "chgts": chgts.isoformat(),
        })
        if ts < datetime(2024, 1, 10):
            content["legacy"] = True
        if ts >= datetime(2024, 1, 28):
            content["coupon"] = k
    text = None if event_id % 50 == 49 else json.dumps(content)
    return (event_id + 1, json.dumps(meta), text, ts)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def account(request, spark, data_root, tmp_path_factory):
    events = spark.read.parquet(os.path.join(data_root, request.param, "events.parquet")).orderBy("event_id").collect()
    path = str(tmp_path_factory.mktemp("account") / "account_landing.parquet")
    spark.createDataFrame(
        [_envelope(tuple(r)) for r in events],
        "account_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz",
    ).write.parquet(path)
    return request.param, read_landing(spark, path, "account")


def _empty_target(spark):
    cols = SPEC.target_columns + AUDIT_COLUMNS
    return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in cols))


def _merge(batch, target, as_of):
    profile = batch_profile(batch, SPEC.payload_columns)
    plan = MergePlan(SPEC, profile.flagged)
    changes = decoded_changes(batch, SPEC)
    compacted_rows = compact_changes(
        rank_changes(changes.select("landing_key", "slot", "user_id", "operation", "source_ts_ms", "lsn"),
                     ["slot", "user_id"]),
        ["slot", "user_id"],
    ).count()
    merged = merge_compacted(compact_batch(changes, plan), target, plan, as_of).persist()
    counts = merged.agg(
        F.count_if("_inserted"), F.count_if("_updated"), F.count_if("_deleted"),
        F.count(F.lit(1)), F.count_if("is_deleted"),
    ).first()
    return profile.rows, compacted_rows, tuple(counts), merged.drop("_inserted", "_updated", "_deleted")


def test_single_batch(spark, account):
    scale, landing = account
    raw, compacted, counts, _ = _merge(landing, _empty_target(spark), datetime(2024, 1, 31))
    assert (raw, compacted, *counts) == EXPECTED[scale]["single"]


def test_two_batches(spark, account):
    scale, landing = account
    cut = F.lit("2024-01-16 00:00:00").cast("timestamp_ntz")
    raw1, comp1, counts1, target1 = _merge(landing.where(F.col("dw_created_date") < cut), _empty_target(spark),
                                           datetime(2024, 1, 16))
    assert (raw1, comp1, *counts1) == EXPECTED[scale][1]
    raw2, comp2, counts2, _ = _merge(landing.where(F.col("dw_created_date") >= cut), target1, datetime(2024, 1, 31))
    assert (raw2, comp2, *counts2) == EXPECTED[scale][2]


@pytest.mark.parametrize("mode,extra", [("", set()), ("TEST", set()), ("FULL", {("legacy", "boolean")})])
def test_discovery(account, mode, extra):
    from ledgerline.operators import discovery as D
    from ledgerline.operators.changes import payload_fields

    _, landing = account
    keys = D.discover_primary_key(landing).first()["primary_keys"]
    assert set(keys) == {"slot", "user_id"}
    window = D.discovery_window(landing, mode, datetime(2024, 1, 31))
    types = {(r["column_name"], r["data_type"]) for r in D.infer_types(payload_fields(window)).collect()}
    base = {("amount", "double"), ("chgts", "string"), ("coupon", "bigint"), ("note", "string"),
            ("slot", "bigint"), ("user_id", "bigint")}
    assert types == base | extra
    assert batch_profile(landing, SPEC.payload_columns).flagged == frozenset({"NOTE"})
