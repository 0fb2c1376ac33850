"""Every state that a source row has had, and which of them was valid at a given moment.

Changes are ordered by source time, log position and landing key, whenever they
arrived.  Of changes at one source time only the newest counts.  A column that the
source did not send keeps its value from the next older change that has it, else
from the stored target row.  All of this is found in one ordered scan that is split
within keys, so a key with a large share of all changes takes many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import envelope as E
from ledgerline.operators.ordering import GROUP_KEY, PART, latest_within, next_value_within, range_segments
from ledgerline.sources.landing import decode, typed_payload
from ledgerline.spec import TableSpec

_TIME, _LSN, _PLACE = "_time", "_lsn", "_place"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _oldest_first() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in (_TIME, _LSN, _PLACE)]


def is_unsent(name: str, data_type: str) -> Column:
    """Whether a decoded change holds the not-sent placeholder in a payload column."""
    if data_type.lower() == "string":
        return F.coalesce(_quoted(name) == E.PLACEHOLDER, F.lit(False))
    return F.coalesce(E.is_placeholder_value(E.field_variant("_content", name)), F.lit(False))


def counting_changes(landing: DataFrame, target: DataFrame, spec: TableSpec, flagged: frozenset[str]) -> DataFrame:
    """The changes that decide a key's state from their source time on, deletes included, with complete values.

    Columns: the key, ``_time`` and ``_until`` (source times of the change and the
    next one, in milliseconds), ``_deletes`` and the payload.  ``flagged`` names, in
    upper case, the columns that hold the placeholder somewhere.
    """
    keys = [k for k, _ in spec.key_columns]
    partly = {n: f"_sent_{i}" for i, (n, _) in enumerate(spec.payload_columns) if n.upper() in flagged}
    plain = [n for n, _ in spec.payload_columns if n not in partly]
    changes = typed_payload(decode(landing, spec.key_columns), spec.payload_columns)
    usable = F.col("_change.operation").isNotNull() & F.col("_change.source_ts_ms").isNotNull()
    for key in keys:
        usable = usable & _quoted(key).isNotNull()
    deletes = F.col("_change.operation") == E.DELETE_OP
    types = dict(spec.payload_columns)
    # A value is wrapped, so that a NULL that was sent differs from one that was not.
    sent = {c: F.when(~deletes & ~is_unsent(n, types[n]), F.struct(_quoted(n).alias("v"))).alias(c) for n, c in partly.items()}
    rows = changes.where(usable).select(
        *map(_quoted, keys), F.col("_change.source_ts_ms").alias(_TIME), F.col("_change.lsn").alias(_LSN), F.col("_change.landing_key").alias(_PLACE),
        deletes.alias("_deletes"), *map(_quoted, plain), *sent.values(),
    )
    if partly:
        # The stored row goes before all changes of its key, so no join is needed to fall back on it.
        by_upper = {c.upper(): c for c in target.columns}
        have = {c: by_upper[n.upper()] for n, c in partly.items() if n.upper() in by_upper}
        stored = target.select(
            *[_quoted(by_upper[k.upper()]).cast(t).alias(k) for k, t in spec.key_columns],
            *[F.struct(_quoted(name).cast(types[n]).alias("v")).alias(c) for n, c in partly.items() if (name := have.get(c))],
        )
        rows = rows.unionByName(stored.dropna(subset=keys), allowMissingColumns=True)
    order = _oldest_first()
    segments = range_segments(rows, keys, order)
    if partly:
        segments = latest_within(segments, order, F.struct(_TIME, _LSN, _PLACE), {f"{c}_now": c for c in partly.values()})
    found = next_value_within(segments, order, _TIME, "_until")
    payload = [F.col(f"{partly[n]}_now.v").alias(n) if n in partly else _quoted(n) for n, _ in spec.payload_columns]
    counts = F.col("_until").isNull() | (F.col("_until") > F.col(_TIME))
    return found.where(F.col(_TIME).isNotNull() & counts).select(*map(_quoted, keys), _TIME, "_until", "_deletes", *payload)


def versions(counting: DataFrame, spec: TableSpec) -> DataFrame:
    """One row for each state of a key with the time span in which it was valid; a delete only ends one."""
    payload = [_quoted(n) for n, _ in spec.payload_columns]
    return counting.where(~F.col("_deletes")).select(
        *[_quoted(k) for k, _ in spec.key_columns],
        E.ntz_from_epoch_millis(F.col(_TIME)).alias("valid_from"), E.ntz_from_epoch_millis(F.col("_until")).alias("valid_to"),
        F.col("_until").isNull().alias("is_current"), *payload,
    )


def state_at(moments: DataFrame, key: str, time: str, counting: DataFrame, target: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Adds to each row of ``moments`` the values that the row with its ``key`` had at ``time`` (epoch milliseconds).

    ``counting`` comes from :func:`counting_changes` of a table with the one key column
    ``key``; before a key's first change its stored row in ``target`` holds, unless
    deleted.  New columns: ``<prefix>found``, ``<prefix>valid_from`` and one for each of
    ``columns``, all NULL where nothing was valid.
    """
    def state(found: Column, since: Column) -> Column:
        return F.struct(found.alias("found"), since.alias("valid_from"), *[_quoted(c) for c in columns]).alias("_state")

    changed = counting.select(_quoted(key).alias("_key"), F.col(_TIME).alias("_at"), state(~F.col("_deletes"), F.col(_TIME)))
    live = F.coalesce(~F.col("is_deleted"), F.lit(True))
    stored = target.where(_quoted(key).isNotNull()).select(_quoted(key).alias("_key"), state(live, F.lit(None).cast("long")))
    asked = moments.select(_quoted(key).alias("_key"), F.col(time).alias("_at"), F.struct("*").alias("_row"))
    # At equal times the change goes first, so that it holds from its own moment on.
    rows = changed.unionByName(stored, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    rows = rows.withColumn("_asks", F.col("_row").isNotNull())
    order = [F.col("_at").asc_nulls_first(), F.col("_asks").asc()]
    found = latest_within(range_segments(rows, ["_key"], order), order, F.struct("_at", "_asks"), {"_valid": "_state"})
    holds = F.col("_key").isNotNull() & F.coalesce(F.col("_valid.found"), F.lit(False))
    new = {"valid_from": E.ntz_from_epoch_millis(F.col("_valid.valid_from"))} | {c: F.col("_valid").getField(c) for c in columns}
    return found.where("_asks").select("_row.*", holds.alias(f"{prefix}found"), *[F.when(holds, v).alias(f"{prefix}{c}") for c, v in new.items()]).drop(GROUP_KEY, PART)
