"""Sample a corpus to meet target token proportions by source, language and topic simultaneously.

Targets are set per margin, but a document counts towards all three, so reweighting one margin
shifts the others. Iterative proportional fitting, or raking (Deming and Stephan, 1940), rescales
the margins in turn until convergence. It runs on the token totals of each cell (a combination of
margin values) and uses only the DataFrame API.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    try_divide,
    when,
)

from footfall.llm.corpus import identified, keep_documents, uniform
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize

Weights = Mapping[str, Mapping[str | None, float]]

MARGINS = ("source", "lang", "topic")
GENERAL_TOPIC = "general"

# Keywords used to classify documents into broad topics.
TOPIC_KEYWORDS = {
    "business": "bank company customer investor market price profit revenue tax trade",
    "computing": "algorithm compiler database download linux password server software token",
    "health": "cancer diagnosis disease doctor hospital patient symptom therapy vaccine",
    "legal": "contract copyright court law license licensed plaintiff rights statute",
    "science": "chemistry equation experiment hypothesis molecule physics species theorem",
    "sport": "championship coach football league olympic referee stadium tennis tournament",
}


def profile_documents(
    docs: DataFrame, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens``.

    Tokens are runs of letters and digits; null text has none. The topic is the one with the most
    distinct keyword matches in the full text (alphabetically last on a tie), or "general" if none
    match. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are
    ignored.
    """
    base_cols = ["doc_id", "source", "lang"]
    tokens = regexp_extract_all(lower(coalesce("text", lit(""))), lit(r"[\pL\pN]+"), 0)
    hits = array_intersect("tokens", split(lit(" ".join(keywords.values())), " "))
    scores = [
        struct(size(array_intersect("hits", split(lit(words), " "))), lit(topic))
        for topic, words in keywords.items()
    ]
    topic = when(size("hits") > 0, array_max(array(*scores))["col2"])
    return (
        identified(docs.select(*base_cols, "text"))
        .select(*base_cols, tokens.alias("tokens"))
        .select(
            *base_cols,
            hits.alias("hits"),
            size("tokens").cast("long").alias("n_tokens"),
        )
        .select(*base_cols, topic.otherwise(GENERAL_TOPIC).alias("topic"), "n_tokens")
    )


def compute_mixture(
    profiles: DataFrame,
    keep_share: float = 0.5,
    weights: Weights | None = None,
    exponent: float = 0.7,
    margins: Sequence[str] = MARGINS,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add a sampling ``probability`` and ``selected`` flag to each :func:`profile_documents` row.

    The sample contains a fraction ``keep_share`` of all tokens, in expectation. ``weights`` gives a
    margin's relative targets by value, such as ``{"lang": {"en": 3, "fr": 1}}``; unlisted values
    get zero weight. A margin without weights is smoothed: targets are proportional to token counts
    raised to ``exponent``. Sampling is without replacement, so a value with fewer tokens than its
    target is kept in full and the shortfall is redistributed among the others.

    Null is treated as a regular value. A document with no tokens gets the probability of its cell.
    If the targets conflict, a warning is issued and the fit after ``max_sweeps`` is used.
    """
    weights = weights or {}
    if not 0 < keep_share <= 1 or not set(weights) <= set(margins):
        raise ValueError(
            "need a share above 0 and at most 1, and weights for margins only"
        )
    cell = struct(*margins).alias("cell")
    docs = profiles.select(
        "doc_id", cell, coalesce("n_tokens", lit(0)).alias("n_tokens")
    )
    docs = materialize(docs, "profiles")
    cells = materialize(
        docs.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), "cells"
    )

    cell_targets = cells.withColumn("weight", lit(float(keep_share)))
    for margin in margins:
        value = col("cell")[margin]
        targets = _compute_token_targets(
            cells, value, weights.get(margin), exponent, keep_share
        )
        targets = targets.toDF("value", f"target_{margin}")
        cell_targets = cell_targets.join(targets, value.eqNullSafe(col("value"))).drop(
            "value"
        )
    probabilities = _rake(cell_targets, margins, tolerance, max_sweeps)

    selected = (uniform(seed, "doc_id") < col("probability")).alias("selected")
    calibrated = salted_join(docs, probabilities, ["cell"], spread_by=["doc_id"])
    return calibrated.select("doc_id", "cell.*", "n_tokens", "probability", selected)


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """Return the documents selected by :func:`compute_mixture`, with all their columns."""
    docs = identified(docs)
    return keep_documents(
        docs, compute_mixture(profile_documents(docs), **options).filter("selected")
    )


def _compute_token_targets(
    cells: DataFrame,
    value: Column,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    keep_share: float,
) -> DataFrame:
    """Allocate tokens to each value in proportion to its weight, capped at its available tokens.

    Values saturate in ascending order of tokens per unit of weight (the ``wish`` column). Assuming
    that exactly the values before a given one are saturated yields a candidate scale for the rest,
    and the true scale is the largest candidate.
    """
    weight_col = F.pow("tokens", exponent) if weights is None else lit(0.0)
    for key, weight in (weights or {}).items():
        weight_col = when(col("value").eqNullSafe(key), float(weight)).otherwise(
            weight_col
        )
    totals = cells.groupBy(value.alias("value")).agg(F.sum("tokens").alias("tokens"))

    window = Window.orderBy(try_divide("tokens", "wish").asc_nulls_last(), "value")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def sum_remaining(column: str, fraction: float) -> Column:
        return (
            fraction * F.sum(column).over(unbounded)
            - F.sum(column).over(running)
            + col(column)
        )

    scale = try_divide(sum_remaining("tokens", keep_share), sum_remaining("wish", 1.0))
    totals = totals.withColumn("wish", weight_col).withColumn(
        "scale", when(col("wish") > 0, scale)
    )
    target = col("wish") * coalesce(F.max("scale").over(unbounded), lit(0.0))
    return totals.select("value", least(col("tokens").cast("double"), target))


def _rake(
    cells: DataFrame, margins: Sequence[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    """Fit a ``probability`` for each ``cell``: a product of one factor per margin, capped at 1."""
    weight, tokens = col("weight"), col("tokens")
    probability = least(weight, lit(1.0))
    for _ in range(max_sweeps):
        cells = cells.withColumn("error", lit(0.0))
        for margin in margins:
            window = Window.partitionBy(col("cell")[margin])
            target = col(f"target_{margin}")
            expected = F.sum(tokens * probability).over(window)
            # Cells capped at probability 1 cannot grow, so the others must cover any shortfall.
            capped = F.sum(when(weight >= 1, tokens).otherwise(0)).over(window)
            capped = when(target > expected, capped).otherwise(0)
            factor = coalesce(try_divide(target - capped, expected - capped), lit(1.0))
            relative_error = try_divide(
                F.abs(expected - target), greatest(expected, target)
            )
            updates = {
                "weight": weight * factor,
                "error": greatest("error", relative_error),
            }
            cells = cells.withColumns(updates)
        cells = materialize(cells, "raked")
        max_error = cells.agg(F.max("error")).first()[0] or 0.0
        if max_error <= tolerance:
            break
    else:
        warnings.warn(
            f"the targets are still missed by {max_error:.1%}",
            RuntimeWarning,
            stacklevel=3,
        )
    return cells.select("cell", probability.alias("probability"))
