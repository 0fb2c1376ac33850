"""Ordered scans within key groups that stay parallel when one key is huge.

A window partitioned by key sends all of a key's rows to one task.  When one
key holds a large share of the log (a service account, a bulk re-sync) that
task becomes the whole job.  These helpers instead range-partition the rows by
``(key, order)``: a hot key is split across consecutive partitions.  Each
partition computes its local result with a window over ``(key, partition)``,
which is bounded by the partition size; a small per-``(key, partition)``
summary then carries counts or maxima across partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEY = "_gk"
PART = "_pid"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_segments(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows range-partitioned by key then order, tagged with ``_gk`` and ``_pid``.

    ``_gk`` is ``struct(keys)``: struct equality treats NULL fields as equal,
    so a NULL key is one group.  Range bounds come from sampling, and a
    recomputed exchange may sample differently, so the tagged rows are
    checkpointed to the shared checkpoint folder: every consumer then sees the
    same ``_pid``, and the lineage is cut, even if executors are lost.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if configured:
            context.setCheckpointDir(configured)
    sort_exprs = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    tagged = (
        df.repartitionByRange(_partitions(df), *sort_exprs)
        .withColumn(PART, F.spark_partition_id())
        .withColumn(GROUP_KEY, F.struct(*[F.col(k) for k in keys]))
    )
    return tagged.checkpoint(eager=True)


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rn") -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its key in ``order``.

    ``order`` must be a total order (end it with a unique column).
    """
    seg = range_segments(df, keys, order)
    local = seg.withColumn(
        "_local_rn", F.row_number().over(Window.partitionBy(GROUP_KEY, PART).orderBy(*order))
    )
    before = Window.partitionBy(GROUP_KEY).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        seg.groupBy(GROUP_KEY, PART)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        .drop("_cnt")
    )
    return (
        local.join(offsets, [GROUP_KEY, PART], "inner")
        .withColumn(name, (F.col("_local_rn") + F.col("_offset")).cast("int"))
        .drop("_local_rn", "_offset", GROUP_KEY, PART)
    )


def prior_max_within(
    df: DataFrame, keys: list[str], order: list[Column], value: str, name: str
) -> DataFrame:
    """Adds ``name``: the maximum of ``value`` over the key's earlier rows in ``order`` (NULL if none)."""
    seg = range_segments(df, keys, order)
    earlier = (
        Window.partitionBy(GROUP_KEY, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = seg.withColumn("_local_max", F.max(value).over(earlier))
    before = Window.partitionBy(GROUP_KEY).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        seg.groupBy(GROUP_KEY, PART)
        .agg(F.max(value).alias("_seg_max"))
        .withColumn("_carry", F.max("_seg_max").over(before))
        .drop("_seg_max")
    )
    return (
        local.join(carried, [GROUP_KEY, PART], "inner")
        .withColumn(name, F.greatest("_local_max", "_carry"))
        .drop("_local_max", "_carry", GROUP_KEY, PART)
    )


def prior_value_within(
    df: DataFrame, keys: list[str], order: list[Column], value: str, name: str
) -> DataFrame:
    """Adds ``name``: ``value`` of the key's immediately preceding row in ``order`` (NULL for the first)."""
    seg = range_segments(df, keys, order)
    local_w = Window.partitionBy(GROUP_KEY, PART).orderBy(*order)
    local = seg.withColumn("_local_prev", F.lag(value).over(local_w)).withColumn(
        "_local_rn", F.row_number().over(local_w)
    )
    before = Window.partitionBy(GROUP_KEY).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    last_of_segment = (
        local.groupBy(GROUP_KEY, PART)
        .agg(F.max_by(value, "_local_rn").alias("_seg_last"))
        .withColumn("_carry", F.last("_seg_last").over(before))
        .drop("_seg_last")
    )
    return (
        local.join(last_of_segment, [GROUP_KEY, PART], "inner")
        .withColumn(name, F.when(F.col("_local_rn") == 1, F.col("_carry")).otherwise(F.col("_local_prev")))
        .drop("_local_prev", "_local_rn", "_carry", GROUP_KEY, PART)
    )


def latest_within(segments: DataFrame, order: list[Column], place: Column, values: dict[str, str]) -> DataFrame:
    """Adds columns with the latest value that is not NULL, at each row or before it in its key.

    ``segments`` comes from :func:`range_segments` with the same ``order``, ``place``
    is that order as one value that can be compared, and ``values`` maps each new
    column to the one it is taken from.
    """
    so_far = Window.partitionBy(GROUP_KEY, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(GROUP_KEY).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = {f"_carry_{i}": v for i, v in enumerate(values.values())}
    ends = segments.groupBy(GROUP_KEY, PART).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(c) for c, v in carry.items()])
    ends = ends.withColumns({c: F.last(c, ignorenulls=True).over(before) for c in carry})
    local = segments.withColumns({name: F.last(v, ignorenulls=True).over(so_far) for name, v in values.items()})
    joined = local.join(ends, [GROUP_KEY, PART], "inner")
    return joined.withColumns({name: F.coalesce(name, c) for name, c in zip(values, carry, strict=True)}).drop(*carry)


def next_value_within(segments: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the key's following row (NULL for the last), for values that never fall in ``order``."""
    after = Window.partitionBy(GROUP_KEY).orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
    starts = segments.groupBy(GROUP_KEY, PART).agg(F.min(value).alias("_next")).withColumn("_next", F.min("_next").over(after))
    local = segments.withColumn(name, F.lead(value).over(Window.partitionBy(GROUP_KEY, PART).orderBy(*order)))
    return local.join(starts, [GROUP_KEY, PART], "inner").withColumn(name, F.coalesce(name, "_next")).drop("_next")
