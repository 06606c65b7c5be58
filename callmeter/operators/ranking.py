"""Exact positions and quantiles without gathering a group into one task.

A window function with ``row_number()`` over a whole service, or an exact
``percentile`` aggregate, holds every value of a group in one task.  Here the
rows are range-partitioned on the full sort key instead, so even a group that
holds a third of all rows is spread over many tasks.  Each task numbers its
rows locally; a small table of per-task counts (one row per task and group)
turns the local numbers into exact positions within each group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def with_positions(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                   name: str = "position", num_partitions: int | None = None,
                   groups_are_few: bool = True) -> DataFrame:
    """Add a 1-based ``name`` (64 bits) numbering rows within each group in ``order``.

    ``order`` should be a total order (end it with a unique key) so the
    numbering is repeatable.  ``groups_are_few`` says the number of groups is
    small, which bounds the per-task count table and lets it be broadcast.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    # The range boundaries come from a sample.  The numbered rows are stored, so
    # that the counts below belong to the same boundaries as the rows.
    tagged = stored(df.repartitionByRange(parts, *keys)
                    .sortWithinPartitions(*keys)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_local", F.monotonically_increasing_id()
                                - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS)))
    stats = tagged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    if groups_are_few:
        stats = F.broadcast(stats)
    right = stats.alias("_s")
    joined = tagged.alias("_t").join(right, _null_safe_on(tagged.alias("_t"), right, ["_part", *group_cols]))
    position = (F.col("_s._before") + F.col("_t._local") - F.col("_s._first") + 1)
    keep = [F.col(f"_t.`{c}`") for c in df.columns]
    return joined.select(*keep, position.alias(name))


def exact_quantiles(values: DataFrame, group_col: str, value_col: str, tie_col: str,
                    probs: dict[str, float], rule: str = "midpoint") -> DataFrame:
    """Interpolated quantiles per group: ``group_col, n, <name>...`` for each ``name: p`` in ``probs``.

    ``rule="midpoint"`` places quantile ``p`` at zero-based rank ``n*p - 0.5``
    (the box-plot convention); ``rule="inclusive"`` uses ``(n-1)*p`` (the usual
    median).  The rank is clamped to ``[0, n-1]`` and values at the two
    neighbouring ranks are interpolated linearly.
    """
    ranked = with_positions(values.select(group_col, value_col, tie_col),
                            [F.col(value_col).asc(), F.col(tie_col).asc()], [group_col], name="_pos")
    counts = values.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
    targets = []
    for name, p in probs.items():
        n = F.col("n").cast("double")
        h = n * F.lit(p) - F.lit(0.5) if rule == "midpoint" else (n - F.lit(1.0)) * F.lit(p)
        h = F.least(F.greatest(h, F.lit(0.0)), n - F.lit(1.0))
        targets.append(F.struct(F.lit(name).alias("q"), h.alias("h")))
    wanted = (counts.select(group_col, "n", F.explode(F.array(*targets)).alias("t"))
              .select(group_col, "n", "t.q", "t.h",
                      F.floor("t.h").cast("long").alias("lo"), F.ceil("t.h").cast("long").alias("hi")))
    needed = wanted.select(group_col, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("rank0")).distinct()
    picked = (ranked.withColumn("rank0", (F.col("_pos") - 1).cast("long"))
              .join(F.broadcast(needed), [group_col, "rank0"])
              .select(group_col, "rank0", F.col(value_col).cast("double").alias("v")))
    lo = picked.select(group_col, F.col("rank0").alias("lo"), F.col("v").alias("v_lo"))
    hi = picked.select(group_col, F.col("rank0").alias("hi"), F.col("v").alias("v_hi"))
    q = (wanted.join(lo, [group_col, "lo"]).join(hi, [group_col, "hi"])
         .select(group_col, "n", "q",
                 (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("value")))
    out = q.groupBy(group_col, "n").pivot("q", list(probs)).agg(F.first("value"))
    return out
