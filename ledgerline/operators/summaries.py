"""Daily summaries of change logs: small sketches that are stored once and merged to answer questions over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.changes import payload_fields

KEY_SKETCH_BITS = 14  # 2^14 registers: a relative standard error of 0.8%
VALUE_SKETCH_K = 1600  # rank errors of about 0.2%
QUANTILES = 400  # distances between days are found in steps of 1/400


def key_summaries(keyed: DataFrame) -> DataFrame:
    """Changes, the last landing key and a sketch of the keys for each table and arrival day.

    ``keyed`` has table_name, landing_key, dw_created_date and key_text.
    Changes with a NULL key count as changes only.  Summaries of parts of a day
    can be stored side by side, as sketches merge.
    """
    return keyed.groupBy("table_name", F.to_date("dw_created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("landing_key").alias("last_landing_key"),
        F.hll_sketch_agg("key_text", F.lit(KEY_SKETCH_BITS)).alias("keys"),
    )


def distinct_keys_between(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """Changes and estimated distinct keys of each table from ``first_day`` to ``last_day``, both included."""
    return summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("table_name").agg(
        F.sum("changes").alias("changes"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys")
    )


def distinct_keys_by_span(summaries: DataFrame) -> DataFrame:
    """The same for every span that starts and ends on a day with changes.

    Each span adds one day to the span before it, so sketches are merged once for each span.
    """
    days = summaries.groupBy("table_name", "day").agg(F.sum("changes").alias("changes"), F.hll_union_agg("keys").alias("keys"))
    starts = days.select(F.col("table_name").alias("_table"), F.col("day").alias("first_day"))
    spans = days.join(starts, (F.col("table_name") == F.col("_table")) & (F.col("first_day") <= F.col("day")))
    so_far = Window.partitionBy("table_name", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "table_name",
        "first_day",
        F.col("day").alias("last_day"),
        F.sum("changes").over(so_far).alias("changes"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(so_far)).alias("distinct_keys"),
    )


def value_drift(landing: DataFrame) -> DataFrame:
    """How far the numbers of each payload field shift from one arrival day with numbers to the next.

    The distance is the largest difference between the two days' shares of
    numbers up to any value (Kolmogorov-Smirnov), from quantile sketches: 0 for
    equal distributions, 1 for ranges that do not overlap.  Only the sketches'
    quantiles are compared, so a busy field costs no more than a quiet one.
    """
    numbers = payload_fields(landing).where(F.col("value_kind").isin("integer", "decimal"))
    number = F.variant_get(F.col("value"), "$", "double")
    days = numbers.groupBy("table_name", "field", F.to_date("dw_created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("day_values"), F.kll_sketch_agg_double(number, F.lit(VALUE_SKETCH_K)).alias("_sketch")
    )
    ranks = F.array(*[F.lit(i / QUANTILES) for i in range(1, QUANTILES + 1)])
    days = days.withColumn("_values", F.kll_sketch_get_quantile_double("_sketch", ranks)).drop("_sketch")
    in_order = Window.partitionBy("table_name", "field").orderBy("day")
    pairs = days.select(
        "*",
        F.lag("day").over(in_order).alias("previous_day"),
        F.lag("day_values").over(in_order).alias("previous_values"),
        F.lag("_values").over(in_order).alias("_previous"),
    ).where("previous_day IS NOT NULL")
    pair = ["table_name", "field", "day", "previous_day", "day_values", "previous_values"]
    steps = F.concat(
        F.transform("_values", lambda v: F.struct(v.alias("at"), F.lit(1).alias("step"))),
        F.transform("_previous", lambda v: F.struct(v.alias("at"), F.lit(-1).alias("step"))),
    )
    # A range frame takes all steps at one value together.
    up_to = Window.partitionBy(*pair).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = pairs.select(*pair, F.inline(steps)).withColumn("_gap", F.abs(F.sum("step").over(up_to)))
    return gaps.groupBy(*pair).agg((F.max("_gap") / QUANTILES).alias("distance"))
