"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
every result to the shared checkpoint folder and hands the written table on.
All stages return the columns of the documents; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import contaminated, find_passages
from ledgerflow.llm.mixing import mix_documents
from ledgerflow.llm.quality import CUT, quality_score
from ledgerflow.llm.sharding import shard_documents
from ledgerflow.llm.simhash import keep_one
from ledgerflow.operators.graph import saved, working_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, scores below its threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(quality_score(docs, labels) >= CUT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~contaminated(F.col("n_words"), F.col("n_hit"))).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining row in one of eight balanced shards."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; only the last result stays in the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with working_tables() as keep:
        for name, stage in STAGES:
            with working_tables() as keep_stage:
                docs = keep_stage(saved(stage(spark, docs, sf_dir), name.replace(" ", "-")))
        return keep(docs)
