"""Mix sources to target weights by Pareto order sampling.

Every document gets an expected number of copies that grows mildly with its
length.  Its whole copies are certain; the fraction left is its chance of one
more.  Documents of a source are ranked by random odds divided by these
inclusion odds, and the lowest ranks are taken until the source's target is
met.  The result is a fixed-size sample with unequal chances.

Only totals are shuffled: one row per source and length, and one per source and
rank bucket.  What they give is one line of settings per source, with which
each document finds its own copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from callmeter.llm.components import stored

FEW_SOURCES = 100_000
RANK_BUCKETS = 4096
BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text column; null has none."""
    words = F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), BLANKS), "")
    return F.size(words).cast("long")


def _level(capacity: str, weight: str, total: str, *within: str) -> Column:
    """The level ``v`` at which ``sum(least(capacity, v * weight))`` meets ``total``.

    Members fill up in the order of capacity by weight.  The level found after
    passing over the full ones rises until all full ones are passed, so the
    highest is the answer.
    """
    order = Window.partitionBy(*within).orderBy(F.col(capacity) / F.col(weight), weight, *within)
    before = F.coalesce(F.sum(capacity).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (F.col(total) - before) / rest


def _targets(sized: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """One row per source: its size and its target."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    listed = (sources.withColumn("position", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("position") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", max_copies * F.col("source_size").cast("double"))
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("one", F.lit(0)))
    levelled = listed.withColumn("level", _level("most", "weight", "total", "one"))
    return levelled.select("source", "source_size", F.least(
        F.col("most"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def _appeal() -> Column:
    """How much likelier a document is than one word: longer texts carry more context."""
    return F.log(F.col("size") + F.lit(1.0))


def _expected(max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.col("level") * _appeal())


def _rank(max_copies: int, seed: int) -> Column:
    """Random odds by inclusion odds, between 0 (first) and 1 (last); null without a chance."""
    chance = _expected(max_copies) - F.floor(_expected(max_copies))
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    odds = random * (1 - chance)
    return F.when(chance > 0, odds / (odds + (1 - random) * chance))


def _beside_documents(plan: DataFrame) -> DataFrame:
    """Store settings per source, and have them broadcast if the sources are few.

    Documents then stay where they are, however many share a source.  With more
    than ``FEW_SOURCES`` they are joined by a shuffle, whose hot keys Spark splits.
    """
    plan = stored(plan)
    return F.broadcast(plan) if plan.count() <= FEW_SOURCES else plan


def source_plan(sized: DataFrame, weights: Sequence[float], max_copies: int, seed: int) -> DataFrame:
    """Settings of each source of ``sized(doc_id, source, size)``.

    ``source, source_size, target``, the ``level`` of expected copies and the
    highest rank ``last_rank`` that still gets one more copy.
    """
    targets = stored(_targets(sized, weights, max_copies))
    lengths = (sized.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
               .withColumn("most", max_copies * F.col("size") * F.col("n").cast("double"))
               .withColumn("weight", F.col("size") * F.col("n") * _appeal())
               .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))))
    levels = (lengths.withColumn("level", _level("most", "weight", "target", "source"))
              .groupBy(F.col("source").alias("of")).agg(F.max("level").alias("level")))
    plan = _beside_documents(targets.join(levels, F.col("source").eqNullSafe(F.col("of")), "left")
                             .select("source", "source_size", "target", F.coalesce("level", F.lit(0.0)).alias("level")))

    ranked = (sized.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("source", "size", _rank(max_copies, seed).alias("rank"),
                      (F.floor(_expected(max_copies)) * F.col("size")).alias("certain"), "target"))
    buckets = (ranked.groupBy("source", F.floor(F.col("rank") * RANK_BUCKETS).alias("bucket"))
               .agg(F.sum("certain").alias("certain"), F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("words"),
                    F.any_value("target").alias("target")))
    source = Window.partitionBy("source")
    upto = source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (buckets.withColumn("open", F.col("target") - F.sum("certain").over(source))
            .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)) - F.coalesce("words", F.lit(0)))
            .filter("bucket is not null and before <= open")
            .groupBy(F.col("source").alias("of")).agg(F.max("bucket").alias("edge"), F.max_by(F.col("open") - F.col("before"), "bucket").alias("open")))
    near = (ranked.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("rank") * RANK_BUCKETS) == F.col("edge")))
            .withColumn("taken", F.sum("size").over(source.orderBy("rank"))))
    # The last document is taken when that brings the source nearer to its target.
    cut = (near.filter("taken - size / 2.0 <= open").groupBy(F.col("source").alias("in")).agg(F.max("rank").alias("rank")))
    last = edge.join(cut, F.col("of").eqNullSafe(F.col("in")), "left").select(
        "of", F.coalesce("rank", F.col("edge") / float(RANK_BUCKETS)).alias("last_rank"))
    return _beside_documents(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "level", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank")))


def _with_copies(sized: DataFrame, plan: DataFrame, max_copies: int, seed: int) -> DataFrame:
    copies = F.floor(_expected(max_copies)) + F.when(_rank(max_copies, seed) <= F.col("last_rank"), 1).otherwise(0)
    return (sized.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", copies.cast("int")))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count().alias("size"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0,), max_copies: int = 3,
                seed: int = 20260401) -> DataFrame:
    """Say how much of each document the mix takes.

    Reads ``doc_id``, ``text`` and ``source``.  Sources take the ``weights`` in
    code point order, null last, repeating, and share the size of all documents
    in words by them; none is repeated more than ``max_copies`` times, and what
    it cannot take goes to the others.  Returns one row per input row:
    ``doc_id, size, source_size, target, taken``.  Equal input gives an equal
    mix.  Null and blank texts have size 0 and add nothing; rows equal in id and
    length are taken alike; other columns are ignored; an empty table gives an
    empty result.
    """
    sized = stored(_sized(docs))
    mixed = _with_copies(sized, source_plan(sized, weights, max_copies, seed), max_copies, seed)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (1.0,), max_copies: int = 3,
                     seed: int = 20260401) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, with its columns."""
    plan = source_plan(stored(_sized(docs)), weights, max_copies, seed)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
    mixed = _with_copies(rows, plan, max_copies, seed).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
