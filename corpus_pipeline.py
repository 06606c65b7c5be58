"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return rows of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from callmeter.llm import attention_classifier, best_fit, jobs, minhash_join, mixing, quality_rules
from callmeter.session import shared_dir


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.passing(docs)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the learned classifier finds poor."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = attention_classifier.fit(docs, labels)
    return attention_classifier.keep_good(docs, model, 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash_join.first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.repeat_documents(docs, jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return best_fit.pack_documents(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's table stays in the shared folder."""
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
