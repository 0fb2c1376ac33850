"""Keys and references found in tables, against plain Python that tries every set and every pair of columns."""

from itertools import combinations

from pyspark.sql import functions as F

from ledgerline.jobs import insight_jobs
from ledgerline.operators import column_search
from ledgerline.operators.column_search import candidate_keys, references
from ledgerline.spec import AUDIT_NAMES


def _keys_by_trial(rows, columns):
    rows = {tuple(r) for r in rows}
    found = []
    for size in range(1, len(columns) + 1):
        for picked in combinations(range(len(columns)), size):
            if len(rows) > 1 and not any(set(k) <= set(picked) for k in found) and len({tuple(r[c] for c in picked) for r in rows}) == len(rows):
                found.append(picked)
    return sorted(tuple(sorted(columns[c] for c in k)) for k in found)


def _references_by_trial(tables):
    columns = {}
    for table, df in tables.items():
        rows = df.collect()
        for name, kind in df.dtypes:
            if kind in ("tinyint", "smallint", "int", "bigint", "string"):
                columns[table, name] = (kind == "string", [r[name] for r in rows if r[name] is not None])
    return sorted(
        (*a, *b, len(set(va)), len(vb))
        for a, (text_a, va) in columns.items() for b, (text_b, vb) in columns.items()
        if a[0] != b[0] and text_a == text_b and va and vb and len(set(vb)) == len(vb) and set(va) <= set(vb)
    )


def test_keys_of_targets(spark, sf_small):
    expected = []
    for table in ("member", "agreement"):
        target = spark.read.parquet(f"{sf_small}/{table}_import.parquet")
        columns = [c for c in target.columns if c not in AUDIT_NAMES]
        expected += [(table, ",".join(k), len(k)) for k in _keys_by_trial(target.select(columns).collect(), columns)]
    assert expected
    assert sorted(map(tuple, insight_jobs.candidate_key_discovery(spark, sf_small).collect())) == sorted(expected)


def test_keys_with_nulls_repeated_rows_and_exact_text(spark):
    columns = ["a.b", "c", "d"]
    rows = [(None, "x", 1), (None, "x", 1), (None, "X", 1), ("", "x", 1), ("é", "x", 2), ("é", "x ", 2)]
    table = spark.createDataFrame(rows, "`a.b` string, c string, d int")
    assert candidate_keys(table, columns) == _keys_by_trial(rows, columns) == [("a.b", "c")]
    assert candidate_keys(table.limit(0), columns) == []
    assert candidate_keys(table.where("`a.b` IS NULL AND c = 'x'"), columns) == []


def test_nulls_in_different_columns_are_different(spark):
    rows = [("x", None), (None, "x"), (None, None)]
    assert candidate_keys(spark.createDataFrame(rows, "a string, b string"), ["a", "b"]) == [("a", "b")]


def test_references_between_tables(spark, sf_small):
    tables = {t: spark.read.parquet(f"{sf_small}/{t}.parquet") for t in insight_jobs.LOADED_TABLES}
    got = sorted(map(tuple, insight_jobs.reference_discovery(spark, sf_small).collect()))
    assert got == _references_by_trial(tables)
    assert any(r[:4] == ("orders", "o_custkey", "customer", "c_custkey") for r in got)


def test_references_by_value_and_exact_text(spark):
    tables = {
        "parent": spark.createDataFrame([(1, "a", None), (2, "A", None), (None, None, None)], "id bigint, code string, empty int"),
        "child": spark.createDataFrame([(1, "a", "1", "a "), (1, "a", "2", "A"), (None, None, None, "a")], "id int, code string, digits string, padded string"),
    }
    got = sorted(map(tuple, references(tables).collect()))
    assert got == _references_by_trial(tables)
    assert ("child", "id", "parent", "id", 1, 2) in got and ("child", "code", "parent", "code", 1, 2) in got
    assert not any(r[1] in ("digits", "empty") for r in got)


def test_rows_past_the_first_ones_rule_out_keys(spark):
    n = 2 * column_search.SAMPLE_ROWS
    table = spark.range(0, n, 1, 1).selectExpr("id", f"if(id = {n - 1}, 0, id) AS nearly", "id % 6 AS day", "id % 5 AS kind")
    rows = table.collect()
    assert candidate_keys(table, table.columns) == _keys_by_trial(rows, table.columns) == [("day", "nearly"), ("id",), ("kind", "nearly")]


def test_a_row_is_shuffled_as_a_few_numbers_however_wide_it_is(spark):
    columns = [f"c{i}" for i in range(30)]
    table = spark.range(100).select(*[F.concat(F.lit("text "), F.col("id") % (i + 2)).alias(c) for i, c in enumerate(columns)])
    pairs = column_search._equal_rows(column_search._coded(table, columns), [frozenset({0}), frozenset({1, 29})], 1)
    assert [t for _, t in pairs.dtypes] == ["int", "bigint", "bigint", "bigint", "bigint"]
    assert {(r["set"]) for r in pairs.collect()} == {0, 1}
