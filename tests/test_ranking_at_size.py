"""Positions on more rows than the range partitioner samples, with a column that only the output needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callmeter.operators.ranking import with_positions


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_with_an_extra_column(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(120_000).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("v"), F.concat(F.lit("n"), "id").alias("name"))
        got = with_positions(rows, [F.col("v").desc(), F.col("id").asc()], num_partitions=16).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ordered = got.sort_values(["v", "id"], ascending=[False, True])
    assert (ordered["position"].to_numpy() == range(1, len(got) + 1)).all()
    assert (got["name"] == "n" + got["id"].astype(str)).all()
