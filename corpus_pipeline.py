"""From a table of documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, data_dir) and returns
a DataFrame; all but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.byte_pairs import Vocabulary, vocabulary_path
from ledgerline.llm.near_duplicates import keep_one_of_each_class
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_rules import filter_documents
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.rule_ensemble import keep_good_documents
from ledgerline.llm.storage import shared_folder


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels table, finds good."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the newest quality policy."""
    return filter_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_of_each_class(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without passages that occur more than once."""
    return remove_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, Vocabulary(vocabulary_path()))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near-duplicate removal", remove_near_duplicates),
    ("repeated-passage removal", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written to the session's shared folder and read again."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
