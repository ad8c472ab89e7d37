"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, struct


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 18,
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named ``percentiles`` of integer ``value_col`` per group.

    A percentile is the smallest value with at least that percentage of values at or below it
    (nearest rank). A histogram locates its bucket, and only that bucket's distinct values are
    sorted. Set ``bucket_bits`` to about half the bit width of the value range to keep both the
    histogram and the buckets small; the default suits microseconds within a day.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .agg(count("*").alias("n"))
        .select(struct(*keys).alias("key"), "value", "n")
        .withColumn("bucket", shiftright("value", bucket_bits))
    )
    histogram = value_counts.groupBy("key", "bucket").agg(
        F.sum("n").alias("size"), expr("sum(CAST(value AS DECIMAL(19)) * n) AS amount")
    )
    key_window = Window.partitionBy("key")
    ranks = {
        name: f"(count * {percent} + 99) div 100"
        for name, percent in percentiles.items()
    }
    target_buckets = histogram.select(
        "key",
        "bucket",
        "size",
        (F.sum("size").over(key_window.orderBy("bucket")) - col("size")).alias("below"),
        F.sum("size").over(key_window).alias("count"),
        F.sum("amount").over(key_window).cast("double").alias("total"),
    ).filter(
        " OR ".join(
            f"{rank} BETWEEN below + 1 AND below + size" for rank in ranks.values()
        )
    )

    bucket_window = Window.partitionBy("key", "bucket").orderBy("value")
    percentile_aggs = [
        expr(f"min(IF(rank >= {rank}, value, NULL))").alias(name)
        for name, rank in ranks.items()
    ]
    return (
        value_counts.join(target_buckets, ["key", "bucket"])
        .withColumn("rank", col("below") + F.sum("n").over(bucket_window))
        .groupBy("key", "count", "total")
        .agg(*percentile_aggs)
        .select(
            "key.*", "count", (col("total") / col("count")).alias("mean"), *percentiles
        )
    )
