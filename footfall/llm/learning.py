"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, row_number, tanh

from footfall.llm.corpus import uniform
from footfall.plans.bounded import collect_bounded, create_local_dataframe


def bounded_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect a uniform sample of at most ``limit`` rows, selected and ordered by row hash."""
    fraction = limit / max(df.count(), 1)
    sample_key = uniform(0, *df.columns)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit).toArrow()


def stratified_sample(
    df: DataFrame, by: list[str], limit: int, max_strata: int
) -> pa.Table:
    """Collect all rows of the small strata and an equal-sized sample of each large stratum.

    Returns at most ``limit`` rows, or one row per stratum if there are more than ``limit`` strata.
    """
    keyed = df.withColumn("_draw", uniform(0, *df.columns))
    strata = keyed.groupBy(*by).agg(
        count("*").alias("_size"), F.min("_draw").alias("_lowest")
    )
    strata_rows = collect_bounded(strata, max_strata)
    sizes = np.sort([row["_size"] for row in strata_rows])
    candidate_quotas = (limit - np.cumsum(sizes) + sizes) // np.arange(
        len(sizes), 0, -1
    )
    quota = int(candidate_quotas.max(initial=1))
    strata = create_local_dataframe(df.sparkSession, strata_rows, strata.schema.toDDL())
    keyed = keyed.join(broadcast(strata), by)
    keyed = keyed.filter(col("_draw") <= greatest(quota / col("_size"), "_lowest"))
    keyed = keyed.withColumn(
        "_rank", row_number().over(Window.partitionBy(*by).orderBy("_draw"))
    )
    sample = keyed.filter(col("_rank") <= quota).select(*df.columns, "_draw").toArrow()
    return sample.sort_by("_draw").drop_columns("_draw")


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = init_weights.astype(float)
    m = 0.0
    v = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights -= rate * (1 - step / steps) * direction
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sigmoid_column(logit: Column) -> Column:
    """Return :func:`sigmoid` as a Spark expression."""
    return 0.5 + 0.5 * tanh(logit / 2)
