"""Landing tables: append-only change logs, one per source table.

Stored shape: ``<table>_landing_key bigint, record_metadata string,
record_content string, dw_created_date timestamp_ntz``.  Readers here rename the
per-table key to ``landing_key`` and add a constant ``table_name`` so several
logs can be unioned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import envelope as E


def read_landing(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """One landing table as envelope rows with a common ``landing_key`` column."""
    return spark.read.parquet(path).select(
        F.lit(table_name).alias("table_name"),
        F.col(f"{table_name}_landing_key").alias("landing_key"),
        "record_metadata",
        "record_content",
        "dw_created_date",
    )


#: Envelope fields that order and classify changes.
CHANGE_FIELDS = ("operation", "source_ts_ms", "lsn", "landing_key", "record_created_date")


def landing_scan(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union of several landing tables with validated envelope texts.

    Blank content becomes NULL.  Every metadata text and every non-blank content
    text must parse as JSON: a malformed one fails the scan rather than being
    dropped.  Repeated rows stay.
    """
    frames = [read_landing(spark, path, name) for name, path in paths.items()]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    content = F.when(F.btrim(F.col("record_content"), F.lit(E.JSON_WHITESPACE)) != "", F.col("record_content"))
    meta = F.col("record_metadata")
    # The parse results gate the output values, so validation cannot be pruned away.
    return df.select(
        "table_name",
        "landing_key",
        F.when(F.parse_json(meta).isNotNull(), meta).alias("record_metadata"),
        F.when(F.parse_json(content).isNotNull(), content).alias("record_content"),
        "dw_created_date",
    )


def with_envelope(landing: DataFrame) -> DataFrame:
    """Adds parsed ``_meta``, ``_content`` variants and the ``_tombstone`` flag."""
    return (
        landing.withColumn("_tombstone", E.is_tombstone(F.col("record_content")))
        .withColumn("_meta", E.parse_envelope_text(F.col("record_metadata")))
        .withColumn("_content", E.parse_content(F.col("record_content")))
    )


def decode(
    landing: DataFrame, key_columns=(), keep_tombstones: bool = False, combine_null_keys: bool = True
) -> DataFrame:
    """Decoded changes: operation, source time, log position, record time and key parts.

    Tombstones are dropped unless asked for.  Each key part is looked up on its
    own; with ``combine_null_keys`` a composite key with any NULL part becomes
    all NULL, so every unresolvable key falls into one NULL key.

    The struct ``_change`` repeats the envelope fields.  Key and payload columns
    may have the names of those fields and then replace the plain columns.
    """
    df = with_envelope(landing)
    if not keep_tombstones:
        df = df.where(~F.col("_tombstone"))
    meta, content = F.col("_meta"), F.col("_content")
    df = df.withColumns(
        {
            "operation": E.operation(meta, content),
            "source_ts_ms": E.source_ts_ms(meta, content),
            "lsn": E.log_position(meta, content),
            "record_created_date": E.record_created_date(meta),
        }
    )
    df = df.withColumn("_change", F.struct(*CHANGE_FIELDS))
    if key_columns:
        parts = {name: E.key_part(meta, content, name, typ) for name, typ in key_columns}
        df = df.withColumns(parts)
        if combine_null_keys and len(key_columns) > 1:
            complete = F.lit(True)
            for name, _ in key_columns:
                complete = complete & F.col(name).isNotNull()
            df = df.withColumns({name: F.when(complete, F.col(name)) for name, _ in key_columns})
    return df


def typed_payload(decoded: DataFrame, columns, keep_placeholder_text: bool = True,
                  case_variants: frozenset[str] | None = None) -> DataFrame:
    """Projects the content onto typed columns (key columns must already be present).

    Missing fields and JSON null give NULL, unknown fields are ignored, names
    match ignoring case (for the columns in ``case_variants``, or all when it
    is None), and a value that cannot be cast fails the job.
    """
    exprs = {}
    for name, typ in columns:
        any_case = case_variants is None or name.upper() in case_variants
        exprs[name] = E.typed_value(E.field_variant("_content", name, any_case), typ, keep_placeholder_text)
    return decoded.withColumns(exprs)
