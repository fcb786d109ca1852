"""Logistic and ridge regression helpers shared by the models.

Both take training data with ``label`` and ``weight`` columns, so identical rows can be
pre-aggregated, and return a function that adds a ``prediction`` column to a DataFrame. If the
training data is empty or its labels do not vary, the prediction is a constant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_measuring, release

Predictor = Callable[[DataFrame], DataFrame]

NUM_HASH_BUCKETS = 2**20


def _constant_predictor(value: float) -> Predictor:
    return lambda df: df.withColumn("prediction", F.lit(float(value)))


def _prepare_training_data(
    training: DataFrame, default: float
) -> tuple[DataFrame, dict]:
    """Checkpoint the training data and return it with its label statistics."""
    label, weight = F.col("label"), F.col("weight")
    return checkpoint_measuring(
        training,
        count=F.count("*"),
        mean=F.coalesce(F.sum(label * weight) / F.sum(weight), F.lit(default)),
        varies=F.min(label) < F.max(label),
    )


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], default: float
) -> Predictor:
    """Fit a logistic regression on non-null numeric features, with labels in [0, 1]."""
    prepared, label_stats = _prepare_training_data(
        training.select(*features, "label", "weight"), default
    )
    if not label_stats["varies"]:
        return _constant_predictor(label_stats["mean"])
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        # Reweighted least squares (IRLS) converges in a few passes; gradient descent needs dozens.
        GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=1e-3, tol=1e-3
        ),
    ]
    model = Pipeline(stages=stages).fit(prepared)
    release(prepared)
    return model.transform


def fit_ridge_on_terms(
    training: DataFrame, default: float, penalty: float
) -> Predictor:
    """Fit a ridge regression on the strings in the ``terms`` column.

    There is no minimum term frequency. Terms are hashed into ``NUM_HASH_BUCKETS`` buckets to bound
    the model size, and each non-empty bucket becomes a feature.
    """
    prepared, label_stats = _prepare_training_data(
        _with_hashed_terms(training).select("slots", "label", "weight"), default
    )
    if not label_stats["varies"]:
        return _constant_predictor(label_stats["mean"])
    stages = [
        CountVectorizer(
            inputCol="slots", outputCol="counts", vocabSize=NUM_HASH_BUCKETS
        ),
        Normalizer(inputCol="counts", outputCol="features"),
        LinearRegression(weightCol="weight", regParam=penalty),
    ]
    model = Pipeline(stages=stages).fit(prepared)
    release(prepared)
    return lambda df: model.transform(_with_hashed_terms(df))


def _with_hashed_terms(df: DataFrame) -> DataFrame:
    """Add term hash buckets as ``slots``, appending an empty term to keep the vocabulary non-empty."""
    buckets = F.transform(
        F.array_append("terms", ""),
        lambda term: F.pmod(F.xxhash64(term), NUM_HASH_BUCKETS),
    )
    return df.withColumn("slots", buckets.cast("array<string>"))
