"""Column expressions that decode change envelopes.

A landing row carries two JSON texts: ``record_metadata`` (the message envelope:
``key``, ``headers``, ``CreateTime`` ...) and ``record_content`` (the row's
after-image).  Every function here returns a :class:`pyspark.sql.Column`, so
decoding stays inside Spark's generated code: the texts are parsed once into
``VARIANT`` values and every field is read with ``variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The string a change-data-capture connector writes for a column whose value
# it did not send (typically a large text column on an update).
PLACEHOLDER = "__debezium_unavailable_value"

# Connector bookkeeping fields inside the content; they never become columns.
RESERVED_FIELDS = ("__op", "__deleted", "__source_ts_ms", "__lsn", "__table")

# Operation codes: create, snapshot read, update, delete.
KNOWN_OPERATIONS = ("c", "r", "u", "d")
DELETE_OP = "d"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def json_path(*names: str) -> str:
    """A variant path addressing nested object members by exact name.

    Bracket syntax keeps names with dots, spaces or quotes addressable.
    """
    parts = []
    for name in names:
        escaped = name.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def ntz_literal(instant) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime`` (wall clock, no zone shift)."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_from_epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", millis, epoch_ntz())


def epoch_millis_of_ntz(ts: Column) -> Column:
    """Milliseconds since the epoch of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), ts)


JSON_WHITESPACE = " \t\r\n"


def is_tombstone(content_text: Column) -> Column:
    """True for a tombstone: NULL content, trimmed text under two characters, or JSON ``null``.

    Trimming removes JSON white space (space, tab, carriage return, newline).
    ``{}`` is not a tombstone.  A tombstone is not a delete; it carries no change.
    """
    trimmed = F.btrim(content_text, F.lit(JSON_WHITESPACE))
    return content_text.isNull() | (F.length(trimmed) < 2) | (trimmed == F.lit("null"))


def parse_envelope_text(text: Column) -> Column:
    """Strict JSON parse; malformed text fails the job instead of silently dropping a row."""
    return F.parse_json(text)


def parse_content(content_text: Column) -> Column:
    """Parsed content, or NULL for a tombstone (never parsed, so never rejected)."""
    return F.when(~is_tombstone(content_text), F.parse_json(content_text))


def header_or_content(meta: Column, content: Column, field: str, data_type: str) -> Column:
    """``headers.<field>`` from the metadata if present and not null, else ``<field>`` from the content."""
    return F.coalesce(
        F.variant_get(meta, json_path("headers", field), data_type),
        F.variant_get(content, json_path(field), data_type),
    )


def operation(meta: Column, content: Column) -> Column:
    return header_or_content(meta, content, "__op", "string")


def source_ts_ms(meta: Column, content: Column) -> Column:
    return header_or_content(meta, content, "__source_ts_ms", "bigint")


def log_position(meta: Column, content: Column) -> Column:
    return header_or_content(meta, content, "__lsn", "bigint")


def record_created_date(meta: Column) -> Column:
    """The producer's ``CreateTime`` (epoch ms) as a UTC wall-clock timestamp."""
    return ntz_from_epoch_millis(F.variant_get(meta, json_path("CreateTime"), "bigint"))


def has_message_key(meta: Column) -> Column:
    """The metadata has a ``key`` member that is not JSON null."""
    key = F.variant_get(meta, json_path("key"), "variant")
    return key.isNotNull() & ~F.is_variant_null(key)


def key_part(meta: Column, content: Column, name: str, data_type: str) -> Column:
    """A key part from the message key if present and not null, else from the content.

    A value that does not fit the type fails the job, as a changed key would alter another row.
    """
    return F.coalesce(
        typed_value(F.variant_get(meta, json_path("key", name), "variant"), data_type),
        typed_value(F.variant_get(content, json_path(name), "variant"), data_type),
    )


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_variant(content_column: str, name: str, any_case: bool = True) -> Column:
    """The raw value of a top-level field of the named content column: exact spelling first, then any case.

    JSON ``null`` stays a variant null here.  The case-insensitive lookup only
    runs for rows that lack the exact spelling, and only when ``any_case``; it
    is one SQL higher-order expression so that wide specs stay cheap to plan.
    """
    exact = F.variant_get(F.col(content_column), json_path(name), "variant")
    if not any_case:
        return exact
    any_spelling = F.expr(
        f"try_element_at(map_values(map_filter(try_variant_get(`{content_column}`, '$', 'map<string,variant>'), "
        f"(k, v) -> upper(k) = {_sql_string(name.upper())})), 1)"
    )
    return F.coalesce(exact, any_spelling)


def is_placeholder_value(value: Column) -> Column:
    """A raw variant value is the not-sent placeholder string."""
    return F.coalesce(
        F.try_variant_get(value, "$", "string") == F.lit(PLACEHOLDER), F.lit(False)
    )


INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


def typed_value(value: Column, data_type: str, keep_placeholder_text: bool = True) -> Column:
    """Cast a raw variant value to a column type.

    JSON null gives NULL.  The placeholder stays as text in string columns (so
    the merge can recognise it) and is NULL in every other type, because it
    cannot be cast.  Any other value that cannot be cast fails the job, and so
    does a fraction in an integer column.
    """
    dt = data_type.strip().lower()
    if dt == "variant":
        return F.when(~F.is_variant_null(value), value)
    if dt == "string":
        text = F.variant_get(value, "$", "string")
        if keep_placeholder_text:
            return text
        return F.when(text != F.lit(PLACEHOLDER), text)
    typed = F.variant_get(value, "$", dt)
    if dt in INTEGER_TYPES:
        number = F.try_variant_get(value, "$", "double")
        lost = F.raise_error(F.concat(F.lit(f"a fraction does not fit a {dt} column: "), number.cast("string")))
        typed = F.when(number != F.floor(number), lost.cast(dt)).otherwise(typed)
    return F.when(~is_placeholder_value(value), typed)


def value_kind(value: Column) -> Column:
    """JSON kind of a raw value: null, boolean, integer, decimal, string, object or array.

    ``decimal`` means a number written with a fraction or exponent.  The
    variant encoding gives integers a ``BIGINT`` schema, or ``DECIMAL(p,0)`` beyond
    64 bits.  Smaller numbers with that schema were written as ``5.0``.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(schema.rlike(r"^DECIMAL\(\d+,0\)$") & exceeds_bigint(value), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(schema))
    )


def written_with_fraction(text: Column, field: Column) -> Column:
    """Whether the number in a top-level field of a JSON text is written with a fraction or exponent."""
    return F.from_json(text, "map<string,string>")[field].rlike("[.eE]")


def exceeds_bigint(value: Column) -> Column:
    """An integer value outside the signed 64-bit range."""
    as_decimal = F.try_variant_get(value, "$", "decimal(38,0)")
    return (as_decimal > F.lit(9223372036854775807)) | (as_decimal < F.lit(-9223372036854775808))
