"""The change merge: apply one batch of decoded changes to a current-state target.

For each key, after tombstones are dropped, let N be its newest change of any
kind and U its newest change whose operation is neither NULL nor a delete.
"Newest" orders by source time, then log position, then landing key, all
descending with NULLs last.  Then, per key:

* updated  -- the key is in the target and N is U: U's payload overwrites the
  row (flagged columns repaired, and still-NULL flagged values keep the target's
  value), the row is revived if it was deleted;
* inserted -- the key is not in the target and U exists: U is inserted, even if
  a newer delete follows;
* deleted  -- N is a delete, the row is live or was just inserted, and the guard
  passes (``guard < N's record time``; a NULL guard blocks): the row is flagged
  deleted and its payload is kept.

A NULL key never matches a target row, so a batch holding one inserts one more
NULL-key row.  Results depend on batch boundaries by design: an update followed
by a delete in one batch leaves the older payload.

Plan shape: one ``groupBy(keys)`` computes N, U and the repaired values with
``max_by`` (which aggregates partially before the shuffle, so a key holding a
large share of the batch costs one row per map task), then one key join to
the target and one projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.envelope import DELETE_OP, PLACEHOLDER, epoch_ntz, ntz_literal
from ledgerline.spec import AUDIT_COLUMNS, TableSpec

ACTION_FLAGS = ("_inserted", "_updated", "_deleted")


def newest_first_order() -> Column:
    """Ordering value whose maximum is the newest change (NULL fields sort lowest)."""
    return F.struct("_change.source_ts_ms", "_change.lsn", "_change.landing_key")


def is_upsert(op: Column) -> Column:
    return op.isNotNull() & (op != F.lit(DELETE_OP))


def usable(value: Column, data_type: str) -> Column:
    """A value that can repair a not-sent column: neither NULL nor the placeholder."""
    dt = data_type.lower()
    if dt == "string":
        return value.isNotNull() & (value != F.lit(PLACEHOLDER))
    if dt == "variant":
        return value.isNotNull() & F.coalesce(
            F.try_variant_get(value, "$", "string") != F.lit(PLACEHOLDER), F.lit(True)
        )
    return value.isNotNull()


def guard_instant(value: Column, data_type: str) -> Column:
    """A guard value as a timestamp: ISO text without zone, or epoch milliseconds for integers."""
    dt = data_type.lower()
    if dt in ("bigint", "int", "integer", "long") or dt.startswith("decimal"):
        return F.timestamp_add("MILLISECOND", value.cast("bigint"), epoch_ntz())
    if dt == "variant":
        return F.try_variant_get(value, "$", "string").cast("timestamp_ntz")
    return value.cast("timestamp_ntz")


@dataclass(frozen=True)
class MergePlan:
    spec: TableSpec
    flagged: frozenset[str]  # upper-cased names of payload columns holding the placeholder

    @property
    def keys(self) -> list[str]:
        return list(self.spec.primary_keys)

    def is_flagged(self, name: str) -> bool:
        return name.upper() in self.flagged


def compact_batch(changes: DataFrame, plan: MergePlan, batch: str | None = None) -> DataFrame:
    """One row per key: N's operation and record time, U's values, repaired flagged values.

    ``changes`` holds decoded, typed, non-tombstone changes.  If they belong to
    several batches, the column ``batch`` tells which; then each batch has its own
    rows, which suit every plan whose flagged columns are among this one's.
    """
    order = newest_first_order()
    op = F.col("_change.operation")
    upsert_order = F.when(is_upsert(op), order)
    plain = [name for name, _ in plan.spec.payload_columns if batch or not plan.is_flagged(name)]
    aggs = [
        F.max_by(F.struct(op.alias("op"), F.col("_change.record_created_date").alias("rcd")), order).alias("_n"),
        F.max_by(
            F.struct(op.alias("op"), *[_quoted(c) for c in plain]) if plain else F.struct(op.alias("op")),
            upsert_order,
        ).alias("_u"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    for name, typ in plan.spec.payload_columns:
        if plan.is_flagged(name):
            good = F.when(is_upsert(op) & usable(_quoted(name), typ), order)
            aggs.append(F.max_by(_quoted(name), good).alias(f"_r_{name}"))
    return changes.groupBy(*([batch] if batch else []), *plan.keys).agg(*aggs)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def batch_key(i: int) -> Column:
    return F.col(f"_bk_{i}")


def merged_value(plan: MergePlan, name: str) -> Column:
    """The batch's value for a payload column: U's value, or the repaired one if flagged."""
    if plan.is_flagged(name):
        return _quoted(f"_b_r_{name}")
    return F.col("_b_u").getField(name)


def _batch_side(compacted: DataFrame, plan: MergePlan) -> DataFrame:
    """The compacted batch with names that cannot clash with target columns."""
    renamed = [F.col(k).alias(f"_bk_{i}") for i, k in enumerate(plan.keys)]
    others = [_quoted(c).alias(f"_b{c}") for c in compacted.columns if c not in plan.keys]
    return compacted.select(*renamed, *others)


#: Types whose equal values have equal hashes.
HASHED_TYPES = ("tinyint", "smallint", "int", "bigint", "boolean", "date", "string")

#: Bits per change in the marks of a batch's keys, and most 64-bit words that they take.
MARK_BITS, MARK_WORDS = 16, 1 << 20

#: Words in one row of marks: a row for each word would take three times as much.
ROW_WORDS = 32


def _mark_place(keys: list[Column], changes: int) -> dict[str, Column]:
    """Where the marks of a batch with so many changes hold the bit of a key."""
    words = min(changes * MARK_BITS // 64 + 1, MARK_WORDS)
    code = F.xxhash64(*keys)
    word = F.pmod(F.shiftrightunsigned(code, 6), F.lit(words))
    return {
        "_word_row": F.shiftright(word, ROW_WORDS.bit_length() - 1),
        "_word": F.pmod(word, F.lit(ROW_WORDS)).cast("int"),
        "_bit": F.pmod(code, F.lit(64)).cast("int"),
    }


def key_marks(batch: DataFrame, keys: list[Column], changes: int) -> DataFrame:
    """One bit for each key of a batch, chosen by its hash, in rows of :data:`ROW_WORDS` words.

    At most 10 MB, however large the batch is.
    """
    places = batch.select(*[c.alias(n) for n, c in _mark_place(keys, changes).items()])
    bit = F.expr("shiftleft(1L, _bit)")
    words = [F.bit_or(F.when(F.col("_word") == i, bit)) for i in range(ROW_WORDS)]
    return places.groupBy("_word_row").agg(F.array(*words).alias("_marks"))


def _outer_join_of_touched(target: DataFrame, target_keys: list[str], batch: DataFrame, cond: Column, changes: int) -> DataFrame:
    """The full outer join of target and batch, in which only target rows that may have a match are shuffled.

    Only the marks of the batch's keys are broadcast.  A target row whose bit is
    not set has no match and stays where it is.
    """
    marks = key_marks(batch, [batch_key(i) for i in range(len(target_keys))], changes)
    places = _mark_place([_quoted(k) for k in target_keys], changes)
    marked = target.withColumns(places).join(F.broadcast(marks), "_word_row", "left")
    touched = F.coalesce(F.getbit(F.get("_marks", F.col("_word")), F.col("_bit")) == 1, F.lit(False))
    near, far = (marked.where(c).drop(*places, "_marks") for c in (touched, ~touched))
    return near.join(batch, cond, "full_outer").unionByName(far, allowMissingColumns=True)


@dataclass
class JoinedMerge:
    """The batch/target join with the per-key decisions as columns.

    Target columns keep their names; batch columns are ``_bk_<i>`` (key
    parts), ``_b_n``, ``_b_u``, ``_b_rows`` and ``_b_r_<column>``.  Decisions
    are ``_present_flag``, ``_updated``, ``_inserted``, ``_deleted``,
    ``_delete_candidate`` and ``_row_guard``.
    """

    frame: DataFrame
    layout: list[str]
    target_cols: list[str]
    target_types: dict
    target_upper: dict
    new_cols: list[tuple[str, str]]


def join_to_target(
    compacted: DataFrame, target: DataFrame, plan: MergePlan, broadcast_batch: bool = False, changes: int | None = None
) -> JoinedMerge:
    """Joins the compacted batch to the target by key and decides each key's action.

    With ``broadcast_batch`` (only for a batch of proven small size) the
    compacted batch is broadcast to the target scan, so the target is never
    shuffled: target rows take a broadcast left join, and batch keys missing
    from the target are found with a key-only semi join and appended.  Without
    it, one full outer sort-merge join shuffles both sides by key; if the number
    of ``changes`` in the batch is given, only target rows that may have a match
    are shuffled.  All give the same rows.
    """
    spec = plan.spec
    keys = plan.keys
    audit_names = [n for n, _ in AUDIT_COLUMNS]
    target_cols = [c for c in target.columns if c not in audit_names]
    target_upper = {c.upper(): c for c in target_cols}
    for name, typ in AUDIT_COLUMNS:
        if name not in target.columns:
            target = target.withColumn(name, F.lit(None).cast(typ))
    layout = list(target.columns)
    new_cols = [(n, t) for n, t in spec.target_columns if n.upper() not in target_upper]
    target_types = dict((f.name, f.dataType) for f in target.schema.fields)
    target_keys = [target_upper.get(k.upper(), k) for k in keys]

    t = target.withColumn("_present", F.lit(True))
    b = _batch_side(compacted, plan)
    cond = None
    for i, tk in enumerate(target_keys):
        c = _quoted(tk) == batch_key(i)
        cond = c if cond is None else cond & c
    # Plain equality throughout: a NULL key never matches a target row.
    if broadcast_batch:
        matched = t.join(F.broadcast(b), cond, "left")
        bkeys = [f"_bk_{i}" for i in range(len(keys))]
        target_key_rows = target.select(*[_quoted(tk).alias(f"_bk_{i}") for i, tk in enumerate(target_keys)])
        found = target_key_rows.join(F.broadcast(b.select(*bkeys)), bkeys, "left_semi")
        missing = b.join(found, bkeys, "left_anti")
        empty_target = [F.lit(None).cast(target_types[c]).alias(c) for c in layout]
        inserts = missing.select(*empty_target, F.lit(None).cast("boolean").alias("_present"), *b.columns)
        joined = matched.unionByName(inserts)
    elif changes is not None and all(
        target_types[tk] == compacted.schema[k].dataType and target_types[tk].simpleString() in HASHED_TYPES for tk, k in zip(target_keys, keys)
    ):
        joined = _outer_join_of_touched(t, target_keys, b, cond, changes)
    else:
        joined = t.join(b, cond, "full_outer")

    present = F.coalesce(F.col("_present"), F.lit(False))
    n_op = F.col("_b_n.op")
    u_op = F.col("_b_u.op")
    has_u = F.col("_b_u").isNotNull() & u_op.isNotNull()
    updated = present & F.coalesce(is_upsert(n_op), F.lit(False))
    inserted = ~present & has_u
    live = present & F.coalesce(F.col("is_deleted") == F.lit(False), F.lit(False))
    candidate = F.coalesce(n_op == F.lit(DELETE_OP), F.lit(False)) & (live | inserted)

    guard = spec.guard
    if guard is None:
        row_guard = F.lit(None).cast("timestamp_ntz")
        guard_ok = F.lit(True)
    else:
        g_name, g_type = guard
        t_guard = target_upper.get(g_name.upper())
        t_guard_type = target_types[t_guard].simpleString() if t_guard else g_type
        row_guard = F.when(inserted, guard_instant(merged_value(plan, g_name), g_type))
        if t_guard is not None:
            row_guard = row_guard.otherwise(guard_instant(_quoted(t_guard), t_guard_type))
        guard_ok = F.coalesce(row_guard < F.col("_b_n.rcd"), F.lit(False))
    frame = joined.select(
        "*",
        present.alias("_present_flag"),
        updated.alias("_updated"),
        inserted.alias("_inserted"),
        candidate.alias("_delete_candidate"),
        row_guard.alias("_row_guard"),
    ).withColumn("_deleted", F.col("_delete_candidate") & guard_ok)
    return JoinedMerge(frame, layout, target_cols, target_types, target_upper, new_cols)


def key_columns_after_merge(jm: JoinedMerge, keys: list[str]) -> list[Column]:
    """Each key part as it stands after the merge: the target's, else the batch's."""
    out = []
    for i, k in enumerate(keys):
        tk = jm.target_upper.get(k.upper(), k)
        out.append(F.when(F.col("_present_flag"), _quoted(tk)).otherwise(batch_key(i)).alias(k))
    return out


def merge_compacted(
    compacted: DataFrame, target: DataFrame, plan: MergePlan, as_of: datetime, broadcast_batch: bool = False,
    changes: int | None = None,
) -> DataFrame:
    """Applies a compacted batch to the target; returns the new target plus action flags.

    Output columns: the target's columns in their order (audit columns added if
    missing), then spec columns the target lacks (by name), then ``_inserted``,
    ``_updated`` and ``_deleted``.
    """
    jm = join_to_target(compacted, target, plan, broadcast_batch, changes)
    keys = plan.keys
    spec = plan.spec
    as_of_lit = ntz_literal(as_of)
    present = F.col("_present_flag")
    updated, inserted, deleted = F.col("_updated"), F.col("_inserted"), F.col("_deleted")
    u_op = F.col("_b_u.op")

    audit = {
        "dw_created_date": F.when(inserted, as_of_lit).otherwise(F.col("dw_created_date")),
        "dw_updated_date": F.when(updated, as_of_lit)
        .when(inserted, F.when(u_op == F.lit("u"), as_of_lit))
        .otherwise(F.col("dw_updated_date")),
        "dw_deleted_date": F.when(deleted, F.col("_b_n.rcd"))
        .when(updated | inserted, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("dw_deleted_date")),
        "is_deleted": F.when(deleted, F.lit(True))
        .when(updated | inserted, F.lit(False))
        .otherwise(F.col("is_deleted")),
        "record_change_flag": F.when(deleted, F.lit(DELETE_OP))
        .when(updated | inserted, u_op)
        .otherwise(F.col("record_change_flag")),
    }

    out = []
    spec_upper = {n.upper(): (n, typ) for n, typ in spec.target_columns}
    key_index = {k.upper(): i for i, k in enumerate(keys)}
    for col in jm.layout:
        if col in audit:
            out.append(audit[col].alias(col))
            continue
        tcol = _quoted(col)
        dtype = jm.target_types[col]
        if col.upper() in key_index:
            value = F.when(present, tcol).otherwise(batch_key(key_index[col.upper()]).cast(dtype))
        elif col.upper() in spec_upper:
            name, _ = spec_upper[col.upper()]
            batch_val = merged_value(plan, name).cast(dtype)
            upd_val = F.coalesce(batch_val, tcol) if plan.is_flagged(name) else batch_val
            value = F.when(updated, upd_val).when(inserted, batch_val).otherwise(tcol)
        else:
            value = F.when(inserted, F.lit(None).cast(dtype)).otherwise(tcol)
        out.append(value.alias(col))
    for name, typ in jm.new_cols:
        if name.upper() in key_index:
            value = batch_key(key_index[name.upper()])
        else:
            value = F.when(updated | inserted, merged_value(plan, name))
        out.append(value.cast(typ).alias(name))
    out += [inserted.alias("_inserted"), updated.alias("_updated"), deleted.alias("_deleted")]
    # Keys seen only in the batch without an upsert produce no row.
    return jm.frame.where(present | inserted).select(*out)


def merge(changes: DataFrame, target: DataFrame, plan: MergePlan, as_of: datetime,
          broadcast_batch: bool = False) -> DataFrame:
    """Compacts a batch of decoded changes and applies it to the target."""
    return merge_compacted(compact_batch(changes, plan), target, plan, as_of, broadcast_batch)


def target_rows(merged: DataFrame) -> DataFrame:
    return merged.drop(*ACTION_FLAGS)


def merge_count_columns():
    return [
        F.count_if(F.col("_inserted")).alias("insert_count"),
        F.count_if(F.col("_updated")).alias("update_count"),
        F.count_if(F.col("_deleted")).alias("delete_count"),
    ]
