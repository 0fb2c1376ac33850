"""Comparison of a target with the newest state that its source has reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import envelope as E
from ledgerline.operators.history import is_unsent
from ledgerline.sources.landing import decode, typed_payload
from ledgerline.spec import TableSpec


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def newest_states(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, whether its newest change deletes, that change's landing key, and the newest value sent for each column.

    Value columns are named ``_v<i>`` and hold NULL if no value was ever sent, else a
    struct with the value.  One aggregate finds them all, and adds up each task's rows
    first, so a key with many changes costs one row for each task.
    """
    changes = typed_payload(decode(landing, spec.key_columns), spec.payload_columns)
    operation = F.col("_change.operation")
    known = reduce(lambda a, b: a & b, [_quoted(k).isNotNull() for k, _ in spec.key_columns], operation.isNotNull())
    order = F.struct("_change.source_ts_ms", "_change.lsn", "_change.landing_key")
    newest = F.max_by(F.struct((operation == E.DELETE_OP).alias("deletes"), F.col("_change.landing_key").alias("landing_key")), order)
    values = [
        F.max_by(F.struct(_quoted(n).alias("v")), F.when((operation != E.DELETE_OP) & ~is_unsent(n, t), order)).alias(f"_v{i}")
        for i, (n, t) in enumerate(spec.payload_columns)
    ]
    return changes.where(known).groupBy(*[_quoted(k) for k, _ in spec.key_columns]).agg(newest.alias("_newest"), *values)


def disagreements(landing: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """The keys whose target row is not what the source's newest change says, with one problem each.

    ``missing``: no target row; ``wrongly_deleted``: a deleted one, though the source has
    the row; ``stale_values``: a live one with other values, listed in
    ``stale_columns``; ``wrongly_live``: a live one that the source deleted.  If the
    target holds a key more than once, the first problem by name is reported.
    """
    names = {c.upper(): c for c in target.columns}
    keys = [k for k, _ in spec.key_columns]
    held = target.select(
        *[_quoted(names[k.upper()]).alias(f"_k{i}") for i, k in enumerate(keys)], F.coalesce("is_deleted", F.lit(False)).alias("_deleted"),
        *[(_quoted(names[n.upper()]).cast(t) if n.upper() in names else F.lit(None).cast(t)).alias(f"_t{i}") for i, (n, t) in enumerate(spec.payload_columns)],
    )
    on = reduce(lambda a, b: a & b, [_quoted(k) == F.col(f"_k{i}") for i, k in enumerate(keys)])
    joined = newest_states(landing, spec).join(held, on, "left")

    def comparable(value: Column, data_type: str) -> Column:
        return F.to_json(value) if data_type.lower() == "variant" else value

    stale = [
        F.when(F.col(f"_v{i}").isNotNull() & ~comparable(F.col(f"_v{i}.v"), t).eqNullSafe(comparable(F.col(f"_t{i}"), t)), F.lit(n))
        for i, (n, t) in enumerate(spec.payload_columns)
    ]
    stale = F.array_sort(F.array_compact(F.array(*stale))) if stale else F.array().cast("array<string>")
    missing, deletes = F.col("_deleted").isNull(), F.col("_newest.deletes")
    problem = (
        F.when(deletes, F.when(~F.col("_deleted"), "wrongly_live"))
        .when(missing, "missing")
        .when(F.col("_deleted"), "wrongly_deleted")
        .when(F.size("_stale") > 0, "stale_values")
    )
    found = joined.withColumn("_stale", stale).withColumn("problem", problem).where("problem is not null")
    columns = F.when(F.col("problem") == "stale_values", F.col("_stale")).otherwise(F.array().cast("array<string>"))
    first = F.min(F.struct("problem", columns.alias("stale_columns"), F.col("_newest.landing_key").alias("newest_landing_key")))
    return found.groupBy(*map(_quoted, keys)).agg(first.alias("_first")).select(*map(_quoted, keys), "_first.*")
