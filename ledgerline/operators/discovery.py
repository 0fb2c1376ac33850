"""Schema discovery over a change log: keys, fields, types and the diff to a target."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import envelope as E
from ledgerline.operators.changes import payload_fields

DEFAULT_MODE, FULL_MODE, TEST_MODE = "DEFAULT", "FULL", "TEST"
DEFAULT_LOOKBACK_DAYS = 5


def normalise_mode(mode: str | None) -> str:
    """Mode names are case-insensitive; anything unknown means the default window."""
    m = (mode or "").strip().upper()
    return m if m in (FULL_MODE, TEST_MODE) else DEFAULT_MODE


def discovery_window(landing: DataFrame, mode: str | None, as_of: datetime) -> DataFrame:
    """Rows a discovery mode inspects.

    Default: arrival date on or after ``as_of``'s date minus five days.  FULL:
    every row.  TEST: rows on or after the start of the latest arrival date
    present; that date is one scalar, read first so the filter reaches the scan.
    """
    m = normalise_mode(mode)
    if m == FULL_MODE:
        return landing
    if m == TEST_MODE:
        latest = landing.agg(F.max("dw_created_date").alias("d")).first()["d"]
        if latest is None:
            return landing.limit(0)
        start = latest.date().isoformat()
    else:
        start = (as_of.date() - timedelta(days=DEFAULT_LOOKBACK_DAYS)).isoformat()
    return landing.where(F.col("dw_created_date") >= F.lit(start).cast("timestamp_ntz"))


def has_keyed_row(landing: DataFrame) -> bool:
    """Whether any row carries a message key; reading stops at the first one."""
    return not landing.where(E.has_message_key(F.parse_json(F.col("record_metadata")))).isEmpty()


def keyed_count(landing: DataFrame) -> DataFrame:
    """Rows carrying a message key, and all rows, per landing table (tombstones included)."""
    meta = F.parse_json(F.col("record_metadata"))
    return landing.groupBy("table_name").agg(
        F.count_if(E.has_message_key(meta)).alias("keyed_rows"), F.count(F.lit(1)).alias("total_rows")
    )


def discover_primary_key(landing: DataFrame) -> DataFrame:
    """Per table, the trimmed member names of the message key of the latest keyed row.

    Only the winning row's metadata text leaves the aggregate; its key names
    are read from the text so that the written order is kept.
    """
    meta = F.parse_json(F.col("record_metadata"))
    keyed = landing.where(E.has_message_key(meta))
    newest = keyed.groupBy("table_name").agg(
        F.max_by("record_metadata", F.struct("dw_created_date", "landing_key")).alias("_m")
    )
    names = F.transform(F.json_object_keys(F.get_json_object(F.col("_m"), "$.key")), lambda n: F.regexp_replace(n, r"(?U)^\s+|\s+$", ""))
    # An empty key would match every target row: it is an error, not a result.
    checked = F.when(
        F.size(names) > 0, names
    ).otherwise(F.raise_error(F.concat(F.lit("message key has no fields in table "), F.col("table_name"))))
    return newest.select("table_name", checked.alias("primary_keys"))


def field_names(landing: DataFrame) -> DataFrame:
    """Names of the payload fields that occur in any row, as ``field``.

    Rows are grouped by the names they hold together, of which a log has few
    combinations, so no value is looked at.
    """
    content = F.col("record_content")
    together = landing.select(F.when(E.parse_content(content).isNotNull(), F.json_object_keys(content)).alias("names")).distinct()
    # A plain explode would have Spark test the names for NULL before the grouping, and so parse each text again.
    return together.select(F.explode_outer("names").alias("field")).where(~F.col("field").isin(*E.RESERVED_FIELDS)).distinct()


def infer_types(fields: DataFrame, group_cols=("table_name",)) -> DataFrame:
    """One Spark type per field from all its values (JSON nulls and placeholders ignored).

    No values: string.  Only booleans: boolean.  Only integers: bigint, or
    decimal(38,0) if any lies outside 64 bits.  Numbers with any fraction or
    exponent: double.  Any object or array: variant.  Otherwise string.
    The kind set per field is tiny, so the aggregate is partial and cheap.
    """
    valued = (F.col("value_kind") != "null") & ~F.col("is_placeholder")
    agg = fields.groupBy(*group_cols, F.col("field").alias("column_name")).agg(
        F.array_sort(F.collect_set(F.when(valued, F.col("value_kind")))).alias("kinds"),
        F.count_if(valued).alias("value_rows"),
        F.max(F.when(valued & (F.col("value_kind") == "integer"), E.exceeds_bigint(F.col("value")))).alias("_wide"),
        F.count_if(F.col("first_spelling")).alias("first_rows"),
    )
    return agg.withColumn("data_type", resolve_type(F.col("kinds"), F.coalesce(F.col("_wide"), F.lit(False)))).drop("_wide")


def resolve_type(kinds: Column, wide_integer: Column) -> Column:
    """The single type chosen for a set of value kinds."""
    numeric = F.array(F.lit("integer"), F.lit("decimal"))

    def only(allowed: Column) -> Column:
        return F.size(F.array_except(kinds, allowed)) == 0

    return (
        F.when(F.size(kinds) == 0, F.lit("string"))
        .when(F.array_contains(kinds, "object") | F.array_contains(kinds, "array"), F.lit("variant"))
        .when(only(F.array(F.lit("boolean"))), F.lit("boolean"))
        .when(only(F.array(F.lit("integer"))), F.when(wide_integer, F.lit("decimal(38,0)")).otherwise(F.lit("bigint")))
        .when(only(numeric), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def field_types(landing: DataFrame) -> DataFrame:
    """``table_name, column_name, kinds, value_rows, data_type`` for every payload field."""
    return infer_types(payload_fields(landing))


def case_conflicts(fields: DataFrame) -> DataFrame:
    """Field names equal after upper-casing but spelled differently within one table."""
    return conflicts_from_types(infer_types(fields))


def conflicts_from_types(types: DataFrame) -> DataFrame:
    """Case conflicts from per-field statistics (one row per spelling, so this step is small).

    ``rows`` counts rows carrying any spelling; a row holding two spellings
    counts once, because only its first spelling is counted in ``first_rows``.
    """
    spellings = types.select("table_name", F.col("column_name").alias("_spelling"), "first_rows")
    return (
        spellings.groupBy("table_name", F.upper("_spelling").alias("column_name"))
        .agg(
            F.array_sort(F.collect_set("_spelling")).alias("spellings"),
            F.sum("first_rows").cast("bigint").alias("rows"),
        )
        .where(F.size("spellings") > 1)
    )


def target_catalog(target_schema: T.StructType, spark) -> DataFrame:
    """The target's columns as rows: its catalog, bounded by the column count."""
    rows = [(f.name, f.dataType.simpleString()) for f in target_schema.fields]
    return spark.createDataFrame(rows, "target_column string, target_data_type string")


def schema_diff(types: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Discovered fields matched to target columns by upper-cased name; NULL target type means new."""
    catalog = target_catalog(target_schema, types.sparkSession)
    joined = types.join(
        F.broadcast(catalog), F.upper(types["column_name"]) == F.upper(catalog["target_column"]), "left"
    )
    return (
        joined.select(
            "column_name",
            F.col("data_type").alias("landing_data_type"),
            "target_data_type",
        )
        .distinct()
        .orderBy("column_name")
    )
