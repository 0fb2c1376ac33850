"""Versions of a target: what changed between two of them, and the removal of outdated ones."""

import random

from ledgerline.jobs.common import AS_OF, zone_for
from ledgerline.operators.version_diff import version_changes
from ledgerline.plans.load import incremental_load
from ledgerline.plans.sync import evolve_target
from ledgerline.sources.zone import path_exists
from tests.helpers import rows_of


def test_changes_lead_from_one_version_to_the_other(spark):
    """Made-up rows: unchanged, updated, deleted, revived, new and without a key; the later version has one more column."""
    rng = random.Random(6)
    earlier = [(k, rng.choice(["a", "A", None]), float(k), rng.random() < 0.2) for k in range(400)] + [(None, "x", 1.0, False)] * 2
    later = []
    for k, name, amount, deleted in earlier:
        change = rng.choice(["none"] * 12 + ["name", "amount", "deleted", "tier"]) if k is not None else "none"
        later.append((k, rng.choice(["b", None]) if change == "name" else name, None if change == "amount" else amount,
                      deleted ^ (change == "deleted"), "gold" if change == "tier" else None))
    later += [(k, "new", 0.0, False, None) for k in range(500, 505)] + [(None, "x", 1.0, False, None), (None, None, None, False, None)]
    ddl = "id long, name string, amount double, is_deleted boolean"
    before, after = spark.createDataFrame(earlier, ddl), spark.createDataFrame(later, f"{ddl}, tier string")

    columns, known, expected = after.columns, {r[0]: (*r, None) for r in earlier if r[0] is not None}, []
    for row in later:
        if row[0] is None:
            continue
        if row[0] not in known:
            expected.append(("insert", (), *row))
        elif row != known[row[0]]:
            changed = tuple(sorted(c for c, a, b in zip(columns, row, known[row[0]], strict=True) if a != b))
            expected.append(("delete" if row[3] and not known[row[0]][3] else "update", changed, *row))
    expected += [("insert", (), None, "x", 1.0, False, None), ("insert", (), None, None, None, False, None)]
    assert rows_of(version_changes(before, after, ["id"]).collect()) == rows_of(expected)
    assert version_changes(after, after, ["id"]).isEmpty()


def test_only_unread_versions_are_removed(spark, sf_small):
    zone = zone_for(spark, sf_small, "versions")
    first = incremental_load(zone, "member", AS_OF).target_path
    evolve_target(zone, "member", [("zz_new", "string")], AS_OF)  # a wider version that reads the same files
    second = incremental_load(zone, "member", AS_OF, override=0).target_path
    assert [v.version.path for v in zone.published_versions("member")] == [first, first, second]
    assert zone.remove_outdated_versions("member") == []
    third = incremental_load(zone, "member", AS_OF, override=0).target_path
    expected = rows_of(zone.target("member").collect())
    assert zone.remove_outdated_versions("member") == [first]
    assert [path_exists(spark, p) for p in (first, second, third)] == [False, True, True]
    assert path_exists(spark, zone.initial_target_path("member"))
    assert zone.remove_outdated_versions("member") == []
    assert rows_of(zone.target("member").collect()) == expected
    assert incremental_load(zone, "member", AS_OF, override=0).status == "SUCCESS"


def test_versions_of_other_runs_stay(spark, sf_small):
    zone = zone_for(spark, sf_small, "versions")
    paths = [incremental_load(zone, "member", AS_OF, override=0).target_path for _ in range(3)]
    later_run = zone_for(spark, sf_small, work_dir=zone.work_dir)
    assert later_run.remove_outdated_versions("member") == []
    assert all(path_exists(spark, p) for p in paths)
