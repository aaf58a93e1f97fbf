"""Preparation of a training corpus in stages.

Every stage takes the documents that the stage before it kept, is written as
Parquet and read again, so no stage depends on executors that held an earlier one,
and a stopped run can go on in its folder with the stage that it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hemoflow.llm import decontamination, mixing, near_duplicates, quality, sharding
from hemoflow.llm.jobs import SHARDS
from hemoflow.session import work_dir
from hemoflow.sources.store import TableStore


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    work_dir(spark)
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score("text") >= quality.ACCEPT)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return near_duplicates.without_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources have their target weights."""
    work_dir(spark)
    return mixing.mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard."""
    return sharding.assign_shards(docs, list(SHARDS))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.  Stages are written to
    ``folder``, by default a new one under the session's checkpoint folder; given the
    folder of a stopped run, the stages that it finished are not run again."""
    stages = TableStore(spark, folder or f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stages.read(name) if stages.exists(name) else stages.write(name, stage(spark, docs, sf_dir))
    return docs
