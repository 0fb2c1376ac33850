"""Row-level difference between two versions of a target.

Most rows are equal in two versions.  Rows are dealt into small groups by key, and a
fingerprint of each group is compared first; only rows of groups that differ are
then joined by key.  So a copy elsewhere costs a shuffle of what changed, not of
two whole targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in a group of keys on average.
GROUP_ROWS = 16


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _comparable(df: DataFrame, name: str) -> Column:
    """A column in a form that can be hashed and compared; variants as text."""
    column = _quoted(name)
    return F.to_json(column) if df.schema[name].dataType.simpleString() == "variant" else column


def _fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    values = [_comparable(rows, c) for c in columns]
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    nulls = F.array(*[v.isNull() for v in values])
    return rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(nulls, *values)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), *reversed(values), nulls)).alias("b")
    )


def version_changes(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``later`` that differ from ``earlier``, with ``change`` and ``changed_columns``.

    ``change`` is insert for a key that ``earlier`` lacks, delete if the row became
    deleted, else update.  Columns that ``earlier`` lacks count as NULL there.  Rows
    without a full key cannot be matched: those that ``later`` has more often are inserts.
    """
    columns = later.columns
    names = {c.upper(): c for c in earlier.columns}
    earlier = earlier.select(*[
        (_quoted(names[c.upper()]) if c.upper() in names else F.lit(None)).cast(later.schema[c].dataType).alias(c) for c in columns
    ])
    groups = later.count() // GROUP_ROWS + 1
    group = F.pmod(F.xxhash64(*map(_quoted, keys)), F.lit(groups))
    keyed = reduce(lambda a, b: a & b, [_quoted(k).isNotNull() for k in keys])
    old, new = (df.where(keyed).withColumn("_group", group) for df in (earlier, later))
    before, after = _fingerprints(old, columns), _fingerprints(new, columns)
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("n", "a", "b")]
    differing = after.alias("n").join(before.alias("o"), "_group", "full").where(~reduce(lambda a, b: a & b, same)).select("_group")
    old, new = (df.join(differing, "_group", "left_semi") for df in (old, new))

    renamed = old.select(*[_comparable(old, c).alias(f"_o{i}") for i, c in enumerate(columns)], F.lit(True).alias("_known"))
    on = reduce(lambda a, b: a & b, [_quoted(k) == F.col(f"_o{columns.index(k)}") for k in keys])
    joined = new.join(renamed, on, "left")
    differs = [F.when(~_comparable(later, c).eqNullSafe(F.col(f"_o{i}")), F.lit(c)) for i, c in enumerate(columns)]
    changed = F.when(F.col("_known"), F.array_sort(F.array_compact(F.array(*differs)))).otherwise(F.array().cast("array<string>"))
    deleted = F.col("is_deleted") & ~F.coalesce(F.col(f"_o{columns.index('is_deleted')}"), F.lit(False))
    change = F.when(F.col("_known").isNull(), "insert").when(deleted, "delete").otherwise("update")
    found = joined.withColumn("changed_columns", changed).withColumn("change", change)
    found = found.where("_known is null or size(changed_columns) > 0").select("change", "changed_columns", *map(_quoted, columns))
    unkeyed = later.where(~keyed).exceptAll(earlier.where(~keyed))
    return found.unionByName(unkeyed.select(F.lit("insert").alias("change"), F.array().cast("array<string>").alias("changed_columns"), "*"))
