"""Prepare a training corpus: each stage takes the documents that the one before it kept.

`run` writes every stage's result as Parquet under the session's checkpoint folder and reads it again,
so a lost executor never costs more than one stage. A stage's files are removed once the next one is written.

Null and empty texts have no language and go first. Repeated rows are copies of each other, of which one stays. An empty table gives
an empty corpus, and any further columns are carried along.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hotgrid.llm import decontamination, language, mixing, near_copies, sharding
from hotgrid.session import checkpoint_root, remove_folder


#: Languages to keep (None: all that occur as labels), and the certainty that a document's language needs.
LANGUAGES, CERTAINTY = None, language.CERTAIN


def keep_certain_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are, by their text and with enough certainty, in one of the wanted languages."""
    return language.keep_languages(docs, language.train(docs), LANGUAGES, CERTAINTY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat items of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mix_sources(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", keep_certain_languages),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
