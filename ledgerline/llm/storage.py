"""Intermediate results in the folder that driver and executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-"))
    return spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and reads it back from the session's checkpoint folder.

    Lost executors then cost a re-read at most.  The shuffle files of the
    computation are deleted as soon as it is done, not when the driver next
    collects garbage, so a long job needs disk for one step at a time.
    """
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        # The setting counts when a plan is made, so the plan is made anew here.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
