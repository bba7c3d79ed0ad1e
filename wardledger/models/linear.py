"""L2-regularized (ridge) linear models over coarse-grained features.

Examples with identical features are aggregated into weighted rows before fitting, so the cost of each
iteration depends on feature cardinality rather than the number of examples. Features are hashed,
so null and unseen values need no special handling: they contribute nothing to the prediction.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log

from wardledger.sources.literals import create_literal_df
from wardledger.storage import materialize

# String features are treated as categorical and numeric features as continuous.
Features = Mapping[str, Column]

_NUM_HASHED_FEATURES = 1 << 14
# Strength of the shrinkage of each coefficient towards 0, as an equivalent number of examples.
_REGULARIZATION = 5.0
_MAX_ITERATIONS = 40
# Partial sums are combined in nondeterministic order, so digits beyond this precision are not reproducible.
_STABLE_DIGITS = 6


def categorical_features(*columns: str) -> dict[str, Column]:
    """Cast columns, including numeric codes, to strings so they are treated as categorical features."""
    return {name: col(name).cast("string") for name in columns}


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    label: Column,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on the boolean `label` and add its probability to `scoring_df` as `output_col`."""
    weighted_df = training_df.groupBy(
        *_alias_features(features), label.cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    # One featureless example per class keeps the model defined when the training set is empty or has a single class.
    weighted_df = weighted_df.unionByName(
        _build_prior_rows(training_df, [(0.0, 1.0), (1.0, 1.0)]),
        allowMissingColumns=True,
    )
    predictions = _fit_and_predict(
        LogisticRegression(), weighted_df, scoring_df, features
    )
    return predictions.select(
        *scoring_df.columns,
        F.round(vector_to_array("probability")[1], _STABLE_DIGITS).alias(output_col),
    )


def predict_amount(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a regression on the log of a positive `amount_col` and add the typical amount to `scoring_df` as `output_col`."""
    mean_log = avg(log(amount_col).cast("decimal(14,9)")).cast("double")
    weighted_df = training_df.groupBy(*_alias_features(features)).agg(
        mean_log.alias("label"), count("*").alias("weight")
    )
    # An example with negligible weight keeps the model defined when the training set is empty.
    weighted_df = weighted_df.unionByName(
        _build_prior_rows(training_df, [(1.0, 1e-9)]), allowMissingColumns=True
    )
    predictions = _fit_and_predict(
        LinearRegression(solver="l-bfgs"), weighted_df, scoring_df, features
    )
    return predictions.select(
        *scoring_df.columns,
        exp(F.round("prediction", _STABLE_DIGITS)).alias(output_col),
    )


def _alias_features(features: Features) -> list[Column]:
    return [value.alias(f"_{name}") for name, value in features.items()]


def _build_prior_rows(
    training_df: DataFrame, rows: list[tuple[float, float]]
) -> DataFrame:
    return create_literal_df(
        training_df.sparkSession, rows, "label double, weight double"
    )


def _fit_and_predict(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
) -> DataFrame:
    input_cols = [f"_{name}" for name in features]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    weighted_df = materialize(weighted_df.orderBy(*weighted_df.columns))
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    estimator.setParams(
        weightCol="weight",
        regParam=_REGULARIZATION / total_weight,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return estimator.fit(hasher.transform(weighted_df)).transform(
        hasher.transform(scoring_df.select("*", *_alias_features(features)))
    )
