"""Tests for fold assignment and cross-validation."""

from collections import Counter
from itertools import pairwise
from math import sqrt

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from sessionworth.learning.folds import (
    contiguous_fold,
    assign_group_folds,
    shuffled_fold,
)
from sessionworth.learning.training import TrainingSet
from sessionworth.learning.trees import TreeSetting
from sessionworth.operators.small import create_small_dataframe
from sessionworth.reports.errors import fold_errors
from sessionworth.schema import LABEL
from tests.samples import event, make_events_df


def make_feature_matrix(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id) AS user_session",
        "'u' AS user_id",
        "array(sin(id), cos(3 * id)) AS features",
        f"10 * sin(id) + cos(7 * id) AS {LABEL}",
    )


@pytest.mark.parametrize(
    "expected",
    [[0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4], [0, 1, 2], []],
    ids=["12", "3", "0"],
)
def test_contiguous_fold_assigns_remainder_to_first_folds(crowded, expected):
    keys = [(f"s{i // 2}", [None, "u"][i % 2]) for i in range(len(expected))]
    df = create_small_dataframe(
        crowded, keys[::-1], "user_session string, user_id string"
    )
    folds_df = df.withColumn("fold", contiguous_fold(df))
    fold_by_key = {(session, user): fold for session, user, fold in folds_df.collect()}
    assert [fold_by_key[key] for key in keys] == expected


def test_shuffled_folds_are_balanced_seeded_and_independent_of_id_order(spark):
    num_sessions = 5_000
    sessions_df = spark.range(num_sessions).selectExpr(
        "format_string('s%05d', id) AS user_session"
    )

    def collect_folds(df, **options):
        folds_df = df.withColumn("fold", shuffled_fold(**options))
        return [fold for _, fold in sorted(folds_df.collect())]

    assignments = collect_folds(sessions_df)
    adjacent_matches = sum(a == b for a, b in pairwise(assignments))
    for count in [*(Counter(assignments)[fold] for fold in range(5)), adjacent_matches]:
        assert abs(count - num_sessions / 5) <= 2 * sqrt(num_sessions)
    assert (
        assignments
        == collect_folds(sessions_df.repartition(3))
        != collect_folds(sessions_df, seed=7)
    )


def test_group_folds_keep_linked_users_together_ignoring_shared_accounts(crowded):
    rows = [event("unlabelled", "a0")]
    for i in range(40):
        visits = [
            ("own", f"b{i}"),
            ("joint", f"b{i}"),
            ("joint", f"a{i}"),
            ("joint", "guest"),
        ]
        rows += [event(f"{prefix}{i}", user, value=1.0) for prefix, user in visits]
        rows.append(event(f"anonymous{i}", "guest", value=1.0))
    assignments = assign_group_folds(make_events_df(crowded, rows), ["guest"]).collect()
    actual = {session: (group, fold) for session, group, fold in assignments}
    assert len(actual) == len(assignments) == 120
    assert all(
        actual[f"own{i}"] == (f"a{i}", actual[f"joint{i}"][1]) for i in range(40)
    )
    assert {actual[f"own{i}"][1] for i in range(40)} == set(range(5))
    assert {actual[f"anonymous{i}"] for i in range(40)} == {
        (None, fold) for fold in range(5)
    }


def test_cross_validation_error_is_not_weighted_by_fold_size(spark):
    rows = [(0, 0.0, 1.0)] * 3 + [(1, 0.0, 3.0)]
    errors_df = fold_errors(
        create_small_dataframe(spark, rows, f"fold int, {LABEL} double, m double"),
        ["m"],
    )
    assert sorted(errors_df.collect()) == [("m", 0, 3, 1, 5, 3), ("m", 1, 1, 9, 5, 3)]


def test_cross_validation_of_custom_regressor_matches_manual_refit(spark):
    training_set = TrainingSet.of(make_feature_matrix(spark, 60), shuffled_fold(3))
    regressor = LinearRegression(labelCol=LABEL, solver="normal")
    predictions = training_set.out_of_fold({"line": regressor}).toPandas()
    ids = predictions.user_session.astype(int)
    y = predictions[LABEL]
    x = np.column_stack([np.ones(len(ids)), np.sin(ids), np.cos(3 * ids)])

    errors = []
    for fold in range(3):
        holdout_mask = predictions.fold == fold
        expected = (
            x[holdout_mask]
            @ np.linalg.lstsq(x[~holdout_mask], y[~holdout_mask], rcond=None)[0]
        )
        assert predictions.line[holdout_mask].tolist() == pytest.approx(expected)
        errors.append(np.mean((expected - y[holdout_mask]) ** 2))
    assert training_set.cross_validate(regressor) == pytest.approx(errors)


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    regressors = {"trees": TreeSetting(2, max_depth=2, row_fraction=0.7).regressor()}
    matrix_df = make_feature_matrix(spark, 400)
    fold = shuffled_fold(2)
    perturbed_df = matrix_df.withColumn(
        LABEL, F.when(fold == 0, -F.col(LABEL)).otherwise(F.col(LABEL))
    )
    before_df = TrainingSet.of(matrix_df, fold).out_of_fold(regressors).drop(LABEL)
    after_df = TrainingSet.of(perturbed_df, fold).out_of_fold(regressors).drop(LABEL)
    changed_folds = before_df.exceptAll(after_df).select("fold").distinct().collect()
    assert changed_folds == [(1,)]


def test_training_with_too_few_rows_raises(spark):
    with pytest.raises(ValueError, match="no labelled sessions"):
        TrainingSet.of(make_feature_matrix(spark, 0))
    with pytest.raises(ValueError, match="two folds"):
        TrainingSet.of(make_feature_matrix(spark, 1)).cross_validate(
            TreeSetting().regressor()
        )
