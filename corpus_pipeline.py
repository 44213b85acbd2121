"""Prepares a corpus for training: filters, deduplicates, mixes and shards documents.

``run(spark, tables_dir)`` takes the ``documents`` table through all stages. Each
stage is written as Parquet under the session's shared checkpoint folder, and the
next one reads it back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm import decontaminate, mixing, sharding, simhash, toxicity
from epiframe.llm.common import read_table
from epiframe.session import fresh_folder

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = toxicity.fit(docs, toxicity.labels_to_learn(read_table(spark, tables_dir, "labels")))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.repeat_rows(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.add_shards(docs, SHARDS, fresh_folder(spark, "slot-map"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared corpus: the columns of ``documents`` and the shard of each row."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
