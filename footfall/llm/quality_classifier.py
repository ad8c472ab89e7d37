"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text.

Treating a web crawl as the negative class would penalise the good pages that make up most of it. If
a fraction ``prior`` of the crawl is good, the loss on bad pages equals the loss on the crawl minus
``prior`` times the loss on trusted pages. The classifier minimises this unbiased risk with the
non-negative correction (Kiryo et al., 2017). The class prior comes from best-bin estimation
(Garg et al., 2021) over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, count, count_if, lit, zip_with

from footfall.llm.corpus import uniform
from footfall.llm.learning import (
    bounded_sample,
    minimise_with_adam,
    sigmoid,
    sigmoid_column,
)
from footfall.llm.text_features import FEATURES, text_features
from footfall.plans.lineage import materialize

MIN_SCORE = 0.3
SAMPLE_ROWS = 20_000

_L2_PENALTY = 1e-3
_TRAINING_STEPS = 400
# Added to the standard deviation so that standardising does not amplify near-constant features.
_MIN_SPREAD = 0.05
# Quantiles of the trusted documents' scores, used as lower bin edges when estimating the prior.
_BIN_EDGES = (0.0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`text_features`, with the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float = 1.0

    def margin(self, features: Column) -> Column:
        """Return the log-odds that a document is high quality."""
        products = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(products, lit(self.bias), lambda acc, x: acc + x)

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better."""
        return sigmoid_column(self.margin(features))


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, computed from its full text only.

    ``trusted`` holds the ``doc_id`` of documents known to be good. The weights are fitted on at
    most ``sample_rows`` trusted and ``sample_rows`` corpus documents; the prior uses all documents.

    Returns one row per input row, including null and duplicate ids. Null text is scored as empty,
    and other columns are ignored. If there are no trusted documents, every score is 0.5.
    """
    features_df = _extract_features(docs)
    model = fit_quality_model(features_df, trusted, sample_rows)
    return features_df.select("doc_id", model.score(col("features")).alias("score"))


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float = MIN_SCORE,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Filter on :func:`score_quality` >= ``min_score`` without a shuffle, keeping all columns."""
    model = fit_quality_model(_extract_features(docs), trusted, sample_rows)
    return docs.filter(model.score(text_features(col("text"))) >= min_score)


def fit_quality_model(
    features_df: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit the model on a materialized DataFrame of ``doc_id`` and ``features``."""
    positive_df = features_df.join(trusted.select("doc_id").distinct(), "doc_id")
    positive_df = positive_df.withColumn("probe", uniform(1, "doc_id") < 0.5)
    trusted_sample = bounded_sample(positive_df, sample_rows)
    positive, unlabelled = _to_feature_matrix(trusted_sample), _to_feature_matrix(
        bounded_sample(features_df, sample_rows)
    )
    if not len(positive) or not len(unlabelled):
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + _MIN_SPREAD
    positive, unlabelled = (
        np.column_stack([(features - mean) / scale, np.ones(len(features))])
        for features in (positive, unlabelled)
    )

    def build_model(weights: np.ndarray, prior: float = 1.0) -> QualityModel:
        coefs = weights[:-1] / scale
        return QualityModel(
            tuple(coefs.tolist()), float(weights[-1] - coefs @ mean), prior
        )

    # Hold out the half used to estimate the prior, or overfitting would be mistaken for bad text.
    ranker_weights = _fit_logistic_regression(
        positive[~trusted_sample["probe"].to_numpy()], unlabelled
    )
    bin_edges = np.quantile(positive @ ranker_weights, _BIN_EDGES) - 1e-9
    margin = build_model(ranker_weights).margin(col("features"))
    prior = _estimate_prior(positive_df.filter("probe"), features_df, margin, bin_edges)
    # The risk is non-convex, so start with a bias that classifies nearly all trusted text as good.
    ranker_weights[-1] -= np.quantile(positive @ ranker_weights, 0.01)
    return build_model(
        minimise_risk(positive, unlabelled, prior, ranker_weights), prior
    )


def minimise_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss. Return the weights, bias last."""

    def compute_mean_score_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_score, positive_grad = compute_mean_score_and_grad(positive, weights)
        unlabelled_score, unlabelled_grad = compute_mean_score_and_grad(
            unlabelled, weights
        )
        grad = _l2_gradient(weights) - prior * positive_grad
        if unlabelled_score > prior * positive_score:
            grad += unlabelled_grad - prior * positive_grad
        return grad

    return minimise_with_adam(
        compute_gradient, initial_weights, _TRAINING_STEPS, rate=0.05
    )


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, which ranks well but scores too low."""
    num_positive = max(len(positive), 1)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-(positive @ weights)) @ positive / num_positive
        unlabelled_term = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return (
            unlabelled_term
            - positive_term
            + _l2_gradient(weights, extra=10 / num_positive)
        )

    return minimise_with_adam(
        compute_gradient, np.zeros(positive.shape[1]), _TRAINING_STEPS, rate=0.05
    )


def _estimate_prior(
    positive_df: DataFrame, corpus_df: DataFrame, margin: Column, bin_edges: np.ndarray
) -> float:
    """Estimate the class prior as the ratio of corpus to trusted fractions above a bin edge.

    The ratio equals the prior in a bin with only good text. Bad text can only raise it, so the bin
    with the lowest upper confidence bound is used.
    """
    count_exprs = [count_if(col("rank") >= edge) for edge in bin_edges.tolist()]
    fractions, variance = [], 0.0
    for df in (positive_df, corpus_df):
        counts = (
            np.array(
                df.select(margin.alias("rank")).agg(count("*"), *count_exprs).first()
            )
            + 1
        )
        fractions.append(counts[1:] / counts[0])
        variance += (1 - fractions[-1]) / counts[1:]
    ratios = fractions[1] / fractions[0]
    return float(min(ratios[np.argmin(np.log(ratios) + 3 * np.sqrt(variance))], 1.0))


def _l2_gradient(weights: np.ndarray, extra: float = 0.0) -> np.ndarray:
    return (_L2_PENALTY + extra) * np.append(weights[:-1], 0.0)


def _extract_features(docs: DataFrame) -> DataFrame:
    features = text_features(col("text")).alias("features")
    return materialize(docs.select("doc_id", features), "features")


def _to_feature_matrix(sample: pa.Table) -> np.ndarray:
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return values.astype(float).reshape(-1, len(FEATURES))
