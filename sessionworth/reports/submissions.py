"""Evaluate a submission against labels that became available after it was generated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import formulas
from sessionworth.features.totals import LABEL_MEASURES, aggregate_totals
from sessionworth.functions.numbers import squared_error
from sessionworth.operators.key_filter import semi_join_by_keys
from sessionworth.operators.small import create_small_dataframe
from sessionworth.schema import LABEL, VISIT_KEY

_SEGMENTS = {None: "all", True: "known_user", False: "unknown_user"}


def submission_errors(
    submission: DataFrame,
    labelled_events: DataFrame,
    train_events: DataFrame | None = None,
) -> DataFrame:
    """Compute a submission's mean squared error, overall and for known and unknown users.

    A session has a known user if any of its users appears in ``train_events``. Sessions without
    a label in ``labelled_events`` are counted but not scored. Raises ``ValueError`` if a
    labelled session is missing from the submission.
    """
    labels = aggregate_totals(
        labelled_events, "user_session", LABEL_MEASURES
    ).withColumns(formulas.mean_label())
    visits = labelled_events.select(*VISIT_KEY).dropna().distinct()
    known_user_visits = (
        visits.limit(0)
        if train_events is None
        else semi_join_by_keys(visits, train_events, "user_id")
    )
    known_user_sessions = known_user_visits.selectExpr(
        "user_session", "true AS is_known"
    ).distinct()
    sessions = (
        submission.withColumnRenamed(LABEL, "prediction")
        .join(labels.filter(F.isnotnull(LABEL)), "user_session", "full")
        .join(known_user_sessions, "user_session", "left")
    )
    segments = sessions.rollup(F.isnotnull("is_known")).agg(
        F.min(F.when(F.isnull("prediction"), F.col("user_session"))),
        F.count("*"),
        F.count(LABEL),
        F.avg(F.when(F.isnotnull(LABEL), F.col("prediction"))),
        F.avg(LABEL),
        F.avg(squared_error(LABEL, "prediction")),
    )
    metrics_by_segment = dict.fromkeys(_SEGMENTS.values(), (0, 0, None, None, None))
    for is_known, missing_session, *metrics in segments.collect():
        if missing_session is not None:
            raise ValueError(
                f"the submission lacks the labelled session {missing_session!r}"
            )
        metrics_by_segment[_SEGMENTS[is_known]] = metrics
    return create_small_dataframe(
        submission.sparkSession,
        [(segment, *metrics) for segment, metrics in metrics_by_segment.items()],
        "segment string, session_count bigint, scored_sessions bigint, mean_prediction double, "
        "mean_label double, mse double",
    )
