"""Property test: the Spark merge against a brute-force Python statement of the merge rules.

Change logs and targets are generated (made up) by hypothesis: few keys so
keys collide, repeated and NULL source times and positions, NULL operations,
NULL keys, tombstones, placeholders and guard values on both sides.
"""

import json
from datetime import datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ledgerline.functions.envelope import PLACEHOLDER
from ledgerline.operators.changes import decoded_changes, flagged_columns
from ledgerline.operators.merge import MergePlan, merge
from ledgerline.sources.landing import read_landing
from ledgerline.spec import TableSpec

SPEC = TableSpec("acct", ("id",), (("chgts", "string"), ("id", "bigint"), ("note", "string")), "chgts")
AS_OF = datetime(2024, 1, 10)
EPOCH = datetime(1970, 1, 1)
DAYS = [datetime(2024, 1, d) for d in (1, 3, 5, 7)]

change = st.fixed_dictionaries(
    {
        "id": st.sampled_from([1, 2, 3, 4, 5, None]),
        "op": st.sampled_from(["c", "u", "r", "d", None]),
        "ts": st.sampled_from([None, 1, 2, 3]),
        "lsn": st.sampled_from([None, 1, 2]),
        "note": st.sampled_from(["a", "b", None, PLACEHOLDER]),
        "chgts": st.sampled_from([None] + [d.isoformat() for d in DAYS]),
        "rcd": st.sampled_from(DAYS),
        "tombstone": st.booleans(),
    }
)
target_row = st.fixed_dictionaries(
    {
        "note": st.sampled_from(["old", None]),
        "chgts": st.sampled_from([None] + [d.isoformat() for d in DAYS]),
        "deleted": st.sampled_from([False, True, None]),
    }
)


def _order(c):
    return (c["ts"] is not None, c["ts"] or 0, c["lsn"] is not None, c["lsn"] or 0, c["lk"])


def brute_force(changes, target):
    live = [c for c in changes if not c["tombstone"]]
    flagged = any(c["note"] == PLACEHOLDER for c in live)
    by_key = {}
    for c in live:
        by_key.setdefault(c["id"], []).append(c)
    out = [dict(r) for r in target]
    present = {r["id"]: r for r in out if r["id"] is not None}
    for key, rows in by_key.items():
        rows = sorted(rows, key=_order, reverse=True)
        n = rows[0]
        upserts = [c for c in rows if c["op"] not in (None, "d")]
        u = upserts[0] if upserts else None
        if u is not None and flagged:
            good = [c["note"] for c in upserts if c["note"] is not None and c["note"] != PLACEHOLDER]
            u_note = good[0] if good else None
        else:
            u_note = u["note"] if u else None
        row = present.get(key) if key is not None else None
        inserted = False
        if row is not None and n["op"] not in (None, "d"):
            row.update(note=(u_note if u_note is not None else row["note"]) if flagged else u_note,
                       chgts=u["chgts"], updated=AS_OF, deleted_at=None, deleted=False, flag=u["op"])
        elif row is None and u is not None:
            row = {"id": key, "note": u_note, "chgts": u["chgts"], "created": AS_OF,
                   "updated": AS_OF if u["op"] == "u" else None, "deleted_at": None, "deleted": False,
                   "flag": u["op"]}
            out.append(row)
            inserted = True
        if row is not None and n["op"] == "d" and (row["deleted"] is False or inserted):
            guard = row["chgts"]
            if guard is not None and datetime.fromisoformat(guard) < n["rcd"]:
                row.update(deleted_at=n["rcd"], deleted=True, flag="d")
    return sorted(
        ((r["id"], r["note"], r["chgts"], r["created"], r["updated"], r["deleted_at"], r["deleted"], r["flag"])
         for r in out),
        key=_row_key,
    )


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=st.lists(change, min_size=1, max_size=25), targets=st.dictionaries(st.sampled_from([1, 2, 3]), target_row))
def test_merge_matches_brute_force(spark, tmp_path_factory, changes, targets):
    for i, c in enumerate(changes):
        c["lk"] = i + 1
    rows = []
    for c in changes:
        meta = {"CreateTime": int((c["rcd"] - EPOCH).total_seconds() * 1000), "headers": {}}
        if c["id"] is not None:
            meta["key"] = {"id": c["id"]}
        for name, field in (("__op", "op"), ("__source_ts_ms", "ts"), ("__lsn", "lsn")):
            if c[field] is not None:
                meta["headers"][name] = c[field]
        content = None if c["tombstone"] else json.dumps({"note": c["note"], "chgts": c["chgts"], "__table": "acct"})
        rows.append((c["lk"], json.dumps(meta), content, c["rcd"]))
    target = []
    for key, t in targets.items():
        deleted_at = datetime(2023, 12, 1) if t["deleted"] else None
        target.append({"id": key, "note": t["note"], "chgts": t["chgts"], "created": datetime(2023, 1, 1),
                       "updated": None, "deleted_at": deleted_at, "deleted": t["deleted"],
                       "flag": "d" if t["deleted"] else "c"})
    path = str(tmp_path_factory.mktemp("prop") / "acct_landing.parquet")
    spark.createDataFrame(
        rows, "acct_landing_key bigint, record_metadata string, record_content string, dw_created_date timestamp_ntz"
    ).write.parquet(path)
    landing = read_landing(spark, path, "acct")
    target_df = spark.createDataFrame(
        [(r["id"], r["note"], r["chgts"], r["created"], r["updated"], r["deleted_at"], r["deleted"], r["flag"])
         for r in target],
        "id bigint, note string, chgts string, dw_created_date timestamp_ntz, dw_updated_date timestamp_ntz, "
        "dw_deleted_date timestamp_ntz, is_deleted boolean, record_change_flag string",
    )
    plan = MergePlan(SPEC, flagged_columns(landing, SPEC.payload_columns))
    for broadcast in (False, True):
        got = merge(decoded_changes(landing, SPEC), target_df, plan, AS_OF, broadcast_batch=broadcast)
        got_rows = sorted(
            (tuple(r[c] for c in ("id", "note", "chgts", "dw_created_date", "dw_updated_date", "dw_deleted_date",
                                  "is_deleted", "record_change_flag"))
             for r in got.collect()),
            key=_row_key,
        )
        assert got_rows == brute_force(changes, target), broadcast
