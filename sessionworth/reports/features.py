"""Reports on feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features.preparation import FILLED_FEATURES
from sessionworth.features.table import LIST_FEATURES, Lag, feature_columns
from sessionworth.functions.numbers import correlation
from sessionworth.operators.medians import exact_medians
from sessionworth.operators.small import create_small_dataframe
from sessionworth.schema import LABEL


def compute_imputation_medians(
    features: DataFrame, columns: Sequence[str] = FILLED_FEATURES
) -> DataFrame:
    """Return each feature's present and missing counts and the exact median used for imputation."""
    stats_by_feature = {
        row.feature: row for row in exact_medians(features, columns).collect()
    }
    return create_small_dataframe(
        features.sparkSession,
        [stats_by_feature.get(name, (name, 0, 0, None)) for name in columns],
        "feature string, present_rows bigint, missing_rows bigint, median_value double",
    )


def drift(train: DataFrame, test: DataFrame, lag: Lag = Lag.ID) -> DataFrame:
    """Report null counts, means and standardized mean shift per unimputed scalar feature."""
    feature_names = [name for name in feature_columns(lag) if name not in LIST_FEATURES]
    stack_args = ", ".join(f"'{name}', double({name})" for name in feature_names)

    # A placeholder row per feature keeps it in the report when a table is empty.
    values = create_small_dataframe(
        train.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    for dataset, features in (("train", train), ("test", test)):
        unpivoted = features.selectExpr(
            f"stack({len(feature_names)}, {stack_args}) AS (feature, {dataset}_value)",
            f"true AS in_{dataset}",
        )
        values = values.unionByName(unpivoted, allowMissingColumns=True)
    agg_exprs = [
        "count(train_value) AS train_present",
        "count(in_train) - count(train_value) AS train_missing",
        "count(test_value) AS test_present",
        "count(in_test) - count(test_value) AS test_missing",
        "avg(train_value) AS train_mean",
        "avg(test_value) AS test_mean",
        "stddev_pop(train_value) AS train_stddev",
        "if(min(train_value) < max(train_value), "
        "try_divide(avg(test_value) - avg(train_value), stddev_pop(train_value)), NULL) "
        "AS mean_shift",
    ]
    return values.groupBy("feature").agg(*map(F.expr, agg_exprs))


def label_correlation(matrix: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation between each feature in ``matrix`` and the label."""
    correlations = (
        matrix.selectExpr("posexplode(features) AS (feature_index, value)", LABEL)
        .groupBy("feature_index")
        .agg(correlation("value", LABEL))
    )
    correlation_by_index = dict(correlations.collect())
    return create_small_dataframe(
        matrix.sparkSession,
        [
            (index, name, correlation_by_index.get(index))
            for index, name in enumerate(feature_names)
        ],
        "feature_index int, feature string, correlation double",
    )
