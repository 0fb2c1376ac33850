"""Search for keys and references in tables whose relations nobody has written down."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGERS = ("tinyint", "smallint", "int", "bigint")

#: Rows that rule out most sets of columns before the whole table is asked.
SAMPLE_ROWS = 10_000
#: Of the values that a set takes in the whole table, one in so many is checked before all are.
SHARE = 64
#: Sets checked in one pass over part of the values, and over all of them.
SETS_AT_ONCE, WHOLE_SETS_AT_ONCE = 40, 10
#: Pairs of rows looked up for each set that does not identify rows.
PAIRS = 32


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _codes(value: Column) -> list[Column]:
    """128 bits that stand for a value."""
    return [F.xxhash64(F.lit(seed), value.isNull(), value) for seed in (0, 1)]


def _coded(table: DataFrame, columns: list[str]) -> DataFrame:
    """Each row as codes ``a0``, ``b0``, ``a1`` ... of its columns and ``row``, a hash of them all."""
    codes = [c.alias(f"{n}{i}") for i, name in enumerate(columns) for c, n in zip(_codes(_quoted(name)), "ab")]
    return table.select(*codes).withColumn("row", F.xxhash64(*[f"a{i}" for i in range(len(columns))]))


def _equal_rows(rows: DataFrame, sets: list[frozenset[int]], share: int) -> DataFrame:
    """Two different rows, by their hashes, for each set's number and each of its values that such rows share.

    Only one in ``share`` of a set's values is checked, with all rows that have it.
    A row is shuffled once for each set, as hashes of the set's values and of the row.
    """
    shown = [F.struct(F.lit(i).alias("set"), *[F.xxhash64(F.lit(i), *[F.col(f"{n}{c}") for c in sorted(s)]).alias(n) for n in "ab"], "row")
             for i, s in enumerate(sets)]
    values = rows.select(F.inline(F.array(*shown))).where(F.pmod("a", F.lit(share)) == 0)
    return values.groupBy("set", "a", "b").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low <> high")


def _disagreements(rows: DataFrame, sets: list[frozenset[int]], n_columns: int, share: int) -> list[tuple[int, frozenset[int]]]:
    """For each set found not to identify rows, its number and columns that tell apart two rows equal in the set."""
    pairs = _equal_rows(rows, sets, share)
    some = pairs.groupBy("set", F.pmod("b", F.lit(PAIRS)).alias("pair")).agg(F.min(F.struct("low", "high")).alias("rows")).collect()
    if not some:
        return []
    wanted = rows.sparkSession.createDataFrame([(r["set"], r["pair"], row) for r in some for row in r["rows"]], "set int, pair bigint, row bigint")
    codes = rows.select("row", F.array(*[f"a{c}" for c in range(n_columns)]).alias("codes"))
    both = codes.join(F.broadcast(wanted), "row").groupBy("set", "pair").agg(F.min("codes").alias("a"), F.max("codes").alias("b"))
    differing = F.filter(F.array(*[F.when(F.col("a")[c] != F.col("b")[c], c) for c in range(n_columns)]), lambda c: c.isNotNull())
    # Few differences say most; one pair for each number of them keeps the answer small.
    found = both.select("set", differing.alias("differing")).groupBy("set", F.size("differing")).agg(F.min("differing").alias("differing"))
    return [(r["set"], frozenset(r["differing"])) for r in found.collect()]


def _also_told_apart(sets: set[frozenset[int]], differing: frozenset[int]) -> set[frozenset[int]]:
    """The smallest sets that hold one of ``sets`` and a column of ``differing``."""
    enough = {s for s in sets if s & differing}
    longer = {s | {c} for s in sets - enough for c in differing}
    return enough | {s for s in longer if not any(e <= s for e in enough)}


def candidate_keys(table: DataFrame, columns: list[str]) -> list[tuple[str, ...]]:
    """Every minimal set of columns in which no two different rows agree; none for fewer than two different rows.

    Rows equal in all ``columns`` count as one, and NULL equals NULL.  Each pair
    of rows that agrees in a set rules out all sets without a column in which the
    pair differs.  So only the smallest sets not yet ruled out are checked: against
    a few rows, then against all rows with some of the set's values, and those that
    pass against the whole table.  Only such pairs' column numbers reach the driver.
    """
    rows = _coded(table, columns)
    sample = rows.limit(SAMPLE_ROWS).persist()
    checks = [(sample, 1, SETS_AT_ONCE), (rows, SHARE, SETS_AT_ONCE), (rows, 1, WHOLE_SETS_AT_ONCE)]
    passed: list[set[frozenset[int]]] = [set() for _ in checks]
    sets = {frozenset()}
    while open_checks := [i for i, done in enumerate(passed) if sets - done]:
        check = open_checks[0]
        part, share, at_once = checks[check]
        unsure = sorted(sets - passed[check], key=lambda s: (len(s), sorted(s)))[:at_once]
        found = _disagreements(part, unsure, len(columns), share)
        passed[check] |= {s for i, s in enumerate(unsure) if i not in {n for n, _ in found}}
        for differing in {d for _, d in found}:
            sets = _also_told_apart(sets, differing)
    sample.unpersist()
    return sorted(tuple(sorted(columns[c] for c in s)) for s in sets if s)


def references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each integer or text column all of whose values stand in a key column of another table, with that column.

    A key column has values and none twice; NULLs are ignored on both sides.
    Integers compare by value whatever their width, text exactly, and never one
    with the other.  Every value is reduced to the columns that hold it, so a
    frequent value costs as much as a rare one.
    """
    columns = [(t, name, kind) for t, df in tables.items() for name, kind in df.dtypes if kind in INTEGERS or kind == "string"]
    frames = []
    for table, df in tables.items():
        values = []
        for number, (owner, name, kind) in enumerate(columns):
            if owner == table:
                value = _quoted(name) if kind == "string" else _quoted(name).cast("bigint")
                codes = F.when(value.isNotNull(), F.struct(*[c.alias(n) for c, n in zip(_codes(value), "ab")]))
                values.append(F.struct(F.lit(number).alias("column"), F.lit(kind == "string").alias("is_text"), codes.alias("value")))
        if values:
            frames.append(df.select(F.inline(F.array(*values))).where("value IS NOT NULL"))
    held = reduce(DataFrame.unionByName, frames).groupBy("is_text", "value", "column").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    sizes = held.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.max("times").alias("most")).collect()
    names = held.sparkSession.createDataFrame(
        [(r["column"], *columns[r["column"]][:2], r["n"], r["most"] == 1) for r in sizes],
        "column int, table_name string, column_name string, n bigint, is_key boolean",
    )
    keys = F.array(*[F.lit(r["column"]) for r in sizes if r["most"] == 1]).cast("array<int>")
    holders = held.groupBy("is_text", "value").agg(F.collect_list("column").alias("columns"))
    both = holders.select(F.explode("columns").alias("column"), F.array_intersect("columns", keys).alias("keys"))
    shared = both.select("column", F.explode("keys").alias("key")).groupBy("column", "key").agg(F.count(F.lit(1)).alias("shared"))
    referred = names.toDF("key", "ref_table", "ref_column", "key_values", "is_key").drop("is_key")
    found = shared.join(F.broadcast(names), "column").join(F.broadcast(referred), "key")
    return found.where("shared = n AND table_name <> ref_table").select(
        "table_name", "column_name", "ref_table", "ref_column", F.col("n").alias("distinct_values"), "key_values"
    )
