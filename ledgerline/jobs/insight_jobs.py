"""Jobs that answer questions from stored daily summaries and find keys and references in loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.common import LANDING_TABLES, all_landing, key_columns_of, landing_of, read_table
from ledgerline.operators import column_search, summaries
from ledgerline.operators.profiles import key_text
from ledgerline.sources.landing import decode
from ledgerline.sources.zone import LandingZone, path_exists, shared_work_dir
from ledgerline.spec import AUDIT_NAMES

LOADED_TABLES = ("member_import", "agreement_import", "customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def summarise_new_changes(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Adds summaries of the changes that arrived since the last call to those in ``folder``, and returns all.

    Older changes are not read again: landing keys up to the last one summarised
    are left out by the scan.  A call writes one file, which appears whole or not
    at all, so a call that failed can be repeated.
    """
    done = {}
    if path_exists(spark, folder):
        done = dict(spark.read.parquet(folder).groupBy("table_name").agg(F.max("last_landing_key")).collect())
    zone, frames = LandingZone.reader(spark, data_dir), []
    for table in LANDING_TABLES:
        landing, keys = landing_of(spark, data_dir, table), key_columns_of(zone, table)
        if table in done:
            landing = landing.where(F.col("landing_key") > done[table])
        changes = decode(landing, keys, combine_null_keys=False)
        frames.append(changes.select("table_name", F.col("_change.landing_key").alias("landing_key"), "dw_created_date", key_text(keys).alias("key_text")))
    summaries.key_summaries(reduce(DataFrame.unionByName, frames)).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def distinct_keys_any_range(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Changes and estimated distinct keys of each landing table for every span of days, from stored summaries."""
    folder = folder or shared_work_dir(spark, "key_summaries")
    return summaries.distinct_keys_by_span(summarise_new_changes(spark, data_dir, folder))


def value_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the numbers of each payload field shift from one arrival day to the next."""
    return summaries.value_drift(all_landing(spark, data_dir))


def candidate_key_discovery(spark: SparkSession, data_dir: str, tables=("member", "agreement")) -> DataFrame:
    """Every minimal set of payload columns that identifies a row of each target."""
    found = []
    for table in tables:
        target = read_table(spark, data_dir, f"{table}_import")
        keys = column_search.candidate_keys(target, [c for c in target.columns if c not in AUDIT_NAMES])
        found += [(table, ",".join(k), len(k)) for k in keys]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


def reference_discovery(spark: SparkSession, data_dir: str, tables=LOADED_TABLES) -> DataFrame:
    """The columns that refer to another table's key."""
    return column_search.references({t: read_table(spark, data_dir, t) for t in tables})
