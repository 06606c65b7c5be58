"""The operators of this package over the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from callmeter.llm import (attention_classifier, best_fit, minhash_join, mixing, neighbour_descent, personal_data,
                           pseudo_likelihood, quality_rules, token_counts, toxicity)

SOURCE_WEIGHTS = (5, 2, 1)
CONFIDENT = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int, held: int) -> Column:
    """Whether a document belongs to the fold whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def _labels(spark: SparkSession, tables_dir: str, name: str, held_out: Column) -> DataFrame:
    return _table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", F.col(name).alias("label"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality of every document, a quarter of them held out from training."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(4, 2)
    model = attention_classifier.fit(docs, _labels(spark, tables_dir, "quality", held_out))
    return attention_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CONFIDENT).cast("int").alias("predicted"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 512 to 8192 words."""
    return best_fit.pack_documents(_table(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with one document kept of each."""
    return minhash_join.near_duplicates(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned toxicity of every document, a third of them held out from training."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(3, 1)
    model = toxicity.fit(docs, _labels(spark, tables_dir, "toxic", held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CONFIDENT).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with the pieces of the tokenizer model in TOKENIZER_DIR."""
    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document, from a network trained on all of them."""
    docs = _table(spark, tables_dir, "documents")
    return pseudo_likelihood.score_likelihood(docs, pseudo_likelihood.fit(docs))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.93."""
    return neighbour_descent.link_vectors(_table(spark, tables_dir, "embeddings"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and a digest of the spans that are certain."""
    certain = F.filter("spans", lambda span: span["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(F.filter(certain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
