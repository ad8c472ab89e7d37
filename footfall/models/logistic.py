"""Logistic regression over SQL feature expressions, with one-hot encoded categorical features.

Examples with identical features are first aggregated into one weighted row. The coarse features
used in this package yield few distinct rows, so the event log is read once and MLlib iterates over
a small table. Vectors are sparse, and an L2 penalty shrinks the weights of rare categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from footfall.plans.bounded import collect_bounded
from footfall.plans.lineage import materialize

# MLlib broadcasts all weights to every task, so models with more categories than this are rejected.
MAX_WEIGHTS = 5_000_000


@dataclass(frozen=True)
class Feature:
    """A model feature defined by a SQL expression.

    ``prior`` is the prior standard deviation of its coefficient, on the log-odds scale. It
    controls regularization on small training sets and has negligible effect on large ones.
    """

    sql: str
    prior: float = 1.0
    categorical: bool = False


@dataclass(frozen=True)
class LogisticModel:
    """A ``fitted`` pipeline over ``features``, falling back to ``base_rate`` if there is none."""

    base_rate: float
    features: Sequence[Feature] = ()
    fitted: PipelineModel | None = None

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen categories have no effect."""
        if self.fitted is None:
            return df.withColumn(output_col, lit(self.base_rate))
        predictions = self.fitted.transform(
            df.selectExpr("*", *_build_feature_exprs(self.features))
        )
        return predictions.select(
            *df.columns, vector_to_array(col("_chances"))[1].alias(output_col)
        )


def fit_logistic(
    examples: DataFrame, label_col: str, features: Sequence[Feature]
) -> LogisticModel:
    """Fit a model to the 0/1 ``label_col``, or use a smoothed base rate if a class is missing."""
    inputs = examples.selectExpr(
        f"{label_col} AS label", *_build_feature_exprs(features)
    )
    weighted_examples = materialize(inputs.groupBy(inputs.columns).count(), "training")
    n_total, n_positive = (
        weighted_examples.selectExpr("sum(count)", "sum(count * label)")
        .fillna(0)
        .first()
    )
    base_rate = (n_positive + 0.5) / (n_total + 1)
    if n_positive in (0, n_total):
        return LogisticModel(base_rate)

    encoder = _fit_feature_encoder(weighted_examples, features)
    # MLlib averages the loss, so this penalty is a standard normal prior on each scaled weight.
    estimator = LogisticRegression(
        featuresCol="_scaled",
        weightCol="count",
        probabilityCol="_chances",
        rawPredictionCol="",
        predictionCol="",
        regParam=1 / n_total,
        standardization=False,
        maxIter=1_000,
    )
    regression = estimator.fit(encoder.transform(weighted_examples))
    return LogisticModel(
        base_rate, tuple(features), PipelineModel([encoder, regression])
    )


def _build_feature_exprs(features: Sequence[Feature]) -> list[str]:
    """Build SQL for each numeric feature and for ``_levels``, the categorical index=value pairs."""
    numeric_exprs, level_exprs = [], []
    for i, feature in enumerate(features):
        if feature.categorical:
            # concat_ws omits the "=" for null, which distinguishes it from the empty string.
            level_exprs.append(f"concat_ws('=', '{i}', string({feature.sql}))")
        else:
            numeric_exprs.append(f"coalesce(double({feature.sql}), 0) AS _number_{i}")
    return [
        *numeric_exprs,
        f"CAST(array({', '.join(level_exprs)}) AS ARRAY<STRING>) AS _levels",
    ]


def _fit_feature_encoder(
    examples: DataFrame, features: Sequence[Feature]
) -> PipelineModel:
    """Fit the feature vector pipeline. Entries are scaled by their priors to share one penalty."""
    priors = {
        f"_number_{i}": [f.prior] for i, f in enumerate(features) if not f.categorical
    }
    level_rows = collect_bounded(
        examples.select(explode("_levels")).distinct(), MAX_WEIGHTS
    )
    stages = []
    if levels := sorted(level for (level,) in level_rows):
        stages.append(
            CountVectorizerModel.from_vocabulary(levels, "_levels", "_one_hot")
        )
        priors["_one_hot"] = [
            features[int(level.partition("=")[0])].prior for level in levels
        ]
    scales = Vectors.dense(
        [prior for column_priors in priors.values() for prior in column_priors]
    )
    stages.append(VectorAssembler(inputCols=list(priors), outputCol="_vector"))
    stages.append(
        ElementwiseProduct(scalingVec=scales, inputCol="_vector", outputCol="_scaled")
    )
    return PipelineModel(stages)
