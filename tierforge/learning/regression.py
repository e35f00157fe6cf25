"""Feature scaling, and logistic regression that returns its prediction as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, lit, stddev_pop, struct

# A standard deviation below this fraction of a feature's absolute mean is floating-point noise.
_CONSTANT_FEATURE_THRESHOLD = 1e-9
# Just enough to keep the weights finite when features are collinear or perfectly separate labels.
_RIDGE_PENALTY = 1e-4


def standardize_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the non-constant features scaled to mean 0 and variance 1 on ``df``. Null becomes 0."""
    moments = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in features)
    ).first()
    return [
        coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, (mean, stddev) in zip(features, moments)
        if stddev and stddev > _CONSTANT_FEATURE_THRESHOLD * abs(mean)
    ]


def with_feature_vector(df: DataFrame, feature_columns: Sequence[Column]) -> DataFrame:
    """Assemble ``feature_columns`` into the ``features`` vector that Spark ML estimators expect."""
    named_columns = {
        f"_feature_{index}": column for index, column in enumerate(feature_columns)
    }
    assembler = VectorAssembler(inputCols=list(named_columns), outputCol="features")
    return assembler.transform(df.withColumns(named_columns)).drop(*named_columns)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_probability(
    training_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression to a binary or fractional label and return the prediction column.

    The prediction applies to any DataFrame with the same feature columns. It is the label's mean if
    the label or all features are constant, and null only if there are no training rows. Fitting
    scans ``training_df`` about six times, so it should be materialized first.
    """
    labelled_df = training_df.withColumn("label", label.cast("double"))
    mean, stddev = labelled_df.agg(avg("label"), stddev_pop("label")).first()
    scaled_features = standardize_features(training_df, features) if stddev else []
    if not scaled_features:
        return lit(mean).cast("double")
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(with_feature_vector(labelled_df, scaled_features))
    terms = (
        column * float(weight)
        for column, weight in zip(scaled_features, model.coefficients)
    )
    return logistic(sum(terms, lit(model.intercept)))
