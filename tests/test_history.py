"""Member history, values as of a moment and the target check, against plain Python over the same logs."""

import os
from collections import defaultdict

import pytest

from ledgerline.functions.envelope import PLACEHOLDER
from ledgerline.jobs import history_jobs, loads
from ledgerline.operators.reconcile import disagreements
from ledgerline.sources.zone import LandingZone
from tests.helpers import rows_of
from tests.plain_log import changes_of, moment, value_of


@pytest.fixture(params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def plain_states(spark, data_dir):
    """By member: the stored row and all counting changes, oldest first, as (time, deletes, values)."""
    spec = LandingZone.reader(spark, data_dir).spec("member")
    stored = {r["member_id"]: r for r in spark.read.parquet(f"{data_dir}/member_import.parquet").collect() if r["member_id"] is not None}
    by_member = defaultdict(list)
    for c in changes_of(spark, data_dir, "member", ["member_id"]):
        if c["key"][0] is not None and c["op"] is not None and c["ts"] is not None:
            by_member[c["key"][0]].append(c)
    states = {}
    for member, changes in by_member.items():
        changes.sort(key=lambda c: c["order"])
        known = {n: stored[member][n] if member in stored and n in stored[member] else None for n, _ in spec.payload_columns}
        found = []
        for i, c in enumerate(changes):
            if c["op"] != "d":
                for n, t in spec.payload_columns:
                    value = value_of(c, n, t)
                    if value != PLACEHOLDER:
                        known[n] = value
            if i + 1 == len(changes) or changes[i + 1]["ts"] > c["ts"]:
                found.append((c["ts"], c["op"] == "d", dict(known)))
        states[member] = found
    return spec, stored, states


def test_member_history(spark, data):
    spec, _, states = plain_states(spark, data)
    expected = []
    for member, found in states.items():
        for (ts, deletes, values), until in zip(found, [*[f[0] for f in found[1:]], None], strict=True):
            if not deletes:
                expected.append((member, moment(ts), moment(until), until is None, *[values[n] for n, _ in spec.payload_columns]))
    history = history_jobs.member_history(spark, data)
    assert history.columns == ["member_id", "valid_from", "valid_to", "is_current", *[n for n, _ in spec.payload_columns]]
    assert rows_of(history.collect()) == rows_of(expected)


def test_agreements_see_their_member_as_it_was(spark, data):
    _, stored, states = plain_states(spark, data)
    expected = []
    for c in changes_of(spark, data, "agreement", ["agreement_id", "tenant_id"]):
        if c["ts"] is None:
            continue
        member = c["content"].get("member_id")
        held = stored.get(member)
        state = (None, bool(held["is_deleted"]), held) if held else None
        for found in states.get(member, []):
            if found[0] <= c["ts"]:
                state = found
        valid = (True, moment(state[0]), state[2]["plan_code"], state[2]["status"], state[2]["balance"]) if state and not state[1] else (False, None, None, None, None)
        expected.append((c["landing_key"], *c["key"], member, moment(c["ts"]), *valid))
    assert rows_of(history_jobs.agreements_with_member_as_of(spark, data).collect()) == rows_of(expected)


def plain_disagreements(spark, data_dir, rows):
    spec = LandingZone.reader(spark, data_dir).spec("agreement")
    target, by_key = defaultdict(list), defaultdict(list)
    for r in rows:
        target[r["agreement_id"], r["tenant_id"]].append(r)
    for c in changes_of(spark, data_dir, "agreement", ["agreement_id", "tenant_id"]):
        if None not in c["key"] and c["op"] is not None:
            by_key[c["key"]].append(c)

    def problem_of(row, changes):
        if changes[0]["op"] == "d":
            return ("wrongly_live", []) if row and not row["is_deleted"] else None
        if not row or row["is_deleted"]:
            return ("wrongly_deleted" if row else "missing"), []
        stale = []
        for n, t in spec.payload_columns:
            sent = [v for c in changes if c["op"] != "d" and (v := value_of(c, n, t)) != PLACEHOLDER]
            if sent and sent[0] != row[n]:
                stale.append(n)
        return ("stale_values", sorted(stale)) if stale else None

    expected = []
    for key, changes in by_key.items():
        changes.sort(key=lambda c: c["order"], reverse=True)
        problems = [p for row in target.get(key, [None]) if (p := problem_of(row, changes))]
        if problems:
            expected.append((*key, *min(problems), changes[0]["landing_key"]))
    return rows_of(expected)


def test_target_after_daily_loads(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    expected = plain_disagreements(spark, data_dir, loads.daily_batch_replay(spark, data_dir).collect())
    assert rows_of(history_jobs.source_target_reconciliation(spark, data_dir).collect()) == expected


def test_every_kind_of_disagreement_with_an_unloaded_target(spark, data):
    zone = LandingZone.reader(spark, data)
    found = disagreements(zone.landing("agreement"), zone.target("agreement"), zone.spec("agreement")).collect()
    assert rows_of(found) == plain_disagreements(spark, data, zone.target("agreement").collect())
    assert {r["problem"] for r in found} == {"missing", "wrongly_deleted", "wrongly_live", "stale_values"}


def test_history_of_a_busy_member_is_split(spark, data_root):
    """With many small partitions a member's changes lie in several, and the result stays the same."""
    data_dir = os.path.join(data_root, "sf0.001")
    whole = rows_of(history_jobs.member_history(spark, data_dir).collect())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert rows_of(history_jobs.member_history(spark, data_dir).collect()) == whole
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
