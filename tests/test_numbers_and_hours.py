"""Kinds and casts of JSON numbers, and arrival hours in any session time zone."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.envelope import typed_value, value_kind
from ledgerline.operators.profiles import change_volume_by_hour


def test_number_kinds(spark):
    written = ["5", "5.0", "100.0", "12.5", "1e2", "9223372036854775807", "9223372036854775808"]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(written)], "i int, w string")
    kinds = [r["kind"] for r in df.select("i", value_kind(F.parse_json("w")).alias("kind")).orderBy("i").collect()]
    assert kinds == ["integer", "decimal", "decimal", "decimal", "decimal", "integer", "integer"]


def test_fraction_in_an_integer_column_fails(spark):
    whole = spark.createDataFrame([("12",), ("7.0",), ("null",)], "w string").select(typed_value(F.parse_json("w"), "bigint"))
    assert [r[0] for r in whole.collect()] == [12, 7, None]
    with pytest.raises(Exception, match="a fraction does not fit"):
        spark.createDataFrame([("12.5",)], "w string").select(typed_value(F.parse_json("w"), "bigint")).collect()


def test_arrival_hour_keeps_the_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = change_volume_by_hour(spark.sql("SELECT 'a' table_name, 'u' operation, timestamp_ntz'2026-03-29 02:30:15.25' dw_created_date")).first()
        assert row["arrival_hour"] == datetime(2026, 3, 29, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
