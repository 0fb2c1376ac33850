"""Operators over decoded change logs: ranking, compaction, payload fields, placeholders."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import envelope as E
from ledgerline.operators.ordering import rank_within
from ledgerline.sources.landing import decode, with_envelope


def newest_first() -> list[Column]:
    """Source time, log position, landing key; descending, NULLs last."""
    return [
        F.col("source_ts_ms").desc_nulls_last(),
        F.col("lsn").desc_nulls_last(),
        F.col("landing_key").desc_nulls_last(),
    ]


def op_class(op: Column) -> Column:
    """Operation class used by compaction: 'd', NULL, or 'rcu' for any other code."""
    return F.when(op.isNull(), F.lit(None).cast("string")).when(op == E.DELETE_OP, F.lit("d")).otherwise(F.lit("rcu"))


def rank_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``rn_primary``: each change's 1-based rank among its key's changes, newest first."""
    return rank_within(changes, keys, newest_first(), "rn_primary")


def compact_changes(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Keeps each key's newest change per operation class, with its overall rank.

    The winner per (key, class) is found with a partial aggregation, then the
    ranked rows are semi-joined to the winners on the unique landing key.
    """
    classed = ranked.withColumn("op_class", op_class(F.col("operation")))
    order = F.struct("source_ts_ms", "lsn", "landing_key")
    winners = classed.groupBy(*keys, "op_class").agg(F.max_by("landing_key", order).alias("landing_key"))
    return classed.join(winners.select("landing_key"), "landing_key", "left_semi")


def payload_fields(landing: DataFrame, keep_reserved: bool = False, only: list[str] | None = None) -> DataFrame:
    """One row per top-level content field of every non-tombstone row whose content is an object.

    With ``only``, fields of other names are left out before their values are looked at.

    Columns: the landing row's columns plus ``field``, ``value`` (variant),
    ``value_kind`` and ``is_placeholder``.  Nested fields are not unnested.
    """
    env = with_envelope(landing).where(~F.col("_tombstone"))
    members = F.try_variant_get(F.col("_content"), "$", "map<string,variant>")
    names = F.map_keys(F.col("_members"))
    if not keep_reserved:
        names = F.filter(names, lambda k: ~k.isin(*E.RESERVED_FIELDS))
    wanted = F.col("_members") if only is None else F.map_filter("_members", lambda k, _: k.isin(*only))
    # A plain explode would have Spark test the members for NULL first, and so parse each text again.
    exploded = env.withColumn("_members", members).select(
        "*", F.transform(names, lambda k: F.upper(k)).alias("_uppers"), F.explode_outer(wanted).alias("field", "value")
    ).where(F.col("field").isNotNull())
    if not keep_reserved:
        exploded = exploded.where(~F.col("field").isin(*E.RESERVED_FIELDS))
    # True for the first field of the row whose upper-cased name is this one's, so a
    # row holding two spellings of one name counts once, decided within the row.
    first_spelling = F.array_position(F.col("_uppers"), F.upper("field")) == F.array_position(
        F.filter(F.map_keys(F.col("_members")), lambda k: ~k.isin(*E.RESERVED_FIELDS)), F.col("field")
    )
    kind = E.value_kind(F.col("value"))
    # Only integers beyond 64 bits need a look at how they are written.
    wide = (kind == "integer") & E.exceeds_bigint(F.col("value"))
    kind = F.when(wide & E.written_with_fraction(F.col("record_content"), F.col("field")), "decimal").otherwise(kind)
    return exploded.withColumns(
        {
            "value_kind": kind,
            "is_placeholder": E.is_placeholder_value(F.col("value")),
            "first_spelling": first_spelling,
        }
    ).drop("_members", "_uppers")


def placeholder_fields(landing: DataFrame) -> DataFrame:
    """Fields holding the not-sent placeholder, with the number of rows holding it there.

    A text search prunes rows before any JSON is parsed: the placeholder is
    rare, so the parse and explode run on a small fraction of the log.
    """
    candidates = landing.where(F.col("record_content").contains(E.PLACEHOLDER))
    return (
        payload_fields(candidates)
        .where(F.col("is_placeholder"))
        .groupBy(F.col("field").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


@dataclass(frozen=True)
class BatchProfile:
    rows: int
    high_key: int | None
    last_arrival: datetime | None
    flagged: frozenset[str]
    typed_bytes: int = 0  # upper bound for the batch's rows once typed
    case_variants: frozenset[str] | None = None  # columns known to need the any-case lookup; None: all


def _profile_frame(landing: DataFrame) -> DataFrame:
    has_placeholder = F.col("record_content").contains(E.PLACEHOLDER)
    return landing.withColumn(
        "_ph_content", F.when(has_placeholder & ~E.is_tombstone(F.col("record_content")), F.parse_json("record_content"))
    )


def _profile_aggs(payload_columns) -> list[Column]:
    flags = [
        F.max(E.is_placeholder_value(E.field_variant("_ph_content", name))).alias(f"_f{i}")
        for i, (name, _) in enumerate(payload_columns)
    ]
    return [
        F.count(F.lit(1)).alias("_n"),
        F.max("landing_key").alias("_hi"),
        F.max("dw_created_date").alias("_last"),
        F.sum(F.coalesce(F.octet_length("record_content"), F.lit(0)) + F.octet_length("record_metadata")).alias("_bytes"),
        *flags,
    ]


#: Most bytes that a typed row takes for a column besides its text: slot, padding and NULL bit.
COLUMN_BYTES = 24


def _profile_of(row, payload_columns) -> BatchProfile:
    names = [name for name, _ in payload_columns]
    flagged = frozenset(n.upper() for i, n in enumerate(names) if row[f"_f{i}"])
    # A short text still fills every column of a wide spec; eight more hold keys and envelope fields.
    typed_bytes = int(row["_bytes"] or 0) + int(row["_n"]) * COLUMN_BYTES * (len(names) + 8)
    return BatchProfile(int(row["_n"]), row["_hi"], row["_last"], flagged, typed_bytes)


def batch_profile(landing: DataFrame, payload_columns) -> BatchProfile:
    """Row count, largest landing key, latest arrival, typed size and flagged payload columns in one pass.

    A column is flagged when it holds the not-sent placeholder anywhere in the
    batch.  Only rows whose text contains the placeholder are parsed.
    """
    row = _profile_frame(landing).agg(*_profile_aggs(payload_columns)).first()
    return _profile_of(row, payload_columns)


def daily_profiles(landing: DataFrame, payload_columns) -> dict:
    """:func:`batch_profile` for every arrival day, in one grouped aggregate (one row per day)."""
    rows = (
        _profile_frame(landing)
        .groupBy(F.to_date("dw_created_date").alias("_day"))
        .agg(*_profile_aggs(payload_columns))
        .collect()
    )
    return {r["_day"]: _profile_of(r, payload_columns) for r in rows if r["_day"] is not None}


def flagged_columns(landing: DataFrame, payload_columns) -> frozenset[str]:
    """Upper-cased names of payload columns that hold the placeholder anywhere in the batch."""
    return batch_profile(landing, payload_columns).flagged


def decoded_changes(landing: DataFrame, spec, case_variants: frozenset[str] | None = None) -> DataFrame:
    """Non-tombstone changes with key parts and the spec's typed payload columns.

    ``case_variants`` names the columns that may appear in another letter
    case; only those get the case-insensitive lookup.  ``None`` (the
    default) means any column may.
    """
    from ledgerline.sources.landing import typed_payload

    changes = decode(landing, spec.key_columns)
    return typed_payload(changes, spec.payload_columns, case_variants=case_variants)
