"""Session-level views of an event log. Sessions come from logged ids, not inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import formulas
from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    LABEL_MEASURES,
    PRODUCT_MEASURES,
    TIME_MEASURES,
    DIVERSITY_COUNTS,
    aggregate_totals,
)
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.functions.times import event_timestamp
from sessionworth.operators.numbering import number_rows
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, VISIT_KEY, Funnel


def number_events_by_session(events: DataFrame) -> DataFrame:
    """Parse event timestamps and add ``row_no``, ordered by session and time with nulls last."""
    parsed_df = events.withColumn("event_time", event_timestamp(events))
    sort_cols = ["user_session", "event_time"]
    numbered_df, _ = number_rows(
        parsed_df, [F.asc_nulls_last(name) for name in sort_cols]
    )
    return numbered_df.select(
        "row_no", *sort_cols, *(c for c in events.columns if c not in sort_cols)
    )


def compute_session_activity(events: DataFrame) -> DataFrame:
    """Compute product event counts, distinct product and category counts, and diversity ratios."""
    return (
        aggregate_totals(events, "user_session", PRODUCT_MEASURES, DIVERSITY_COUNTS)
        .withColumns(formulas.activity_features())
        .select(
            "user_session",
            "total_events",
            *DIVERSITY_COUNTS,
            "product_diversity",
            "category_diversity"
        )
    )


def compute_session_timing(events: DataFrame) -> DataFrame:
    """Compute each session's start, end, duration, event rate and calendar fields.

    All are null if the session has no valid timestamp.
    """
    totals = aggregate_totals(events, "user_session", PRODUCT_MEASURES + TIME_MEASURES)
    return totals.withColumns(
        formulas.duration_features() | formulas.calendar_features()
    ).drop("product_events")


def compute_session_funnel(
    events: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute funnel counts and conversion rates per session; null if all event types are null."""
    counts = formulas.funnel_counts()
    totals = aggregate_totals(events, "user_session", FUNNEL_MEASURES, funnel=funnel)
    return totals.withColumns(counts | formulas.funnel_rates(counts)).drop(
        "typed_events"
    )


def labels(events: DataFrame) -> DataFrame:
    """Compute the mean event label per session and flag sessions with conflicting labels."""
    return (
        aggregate_totals(events, "user_session", LABEL_MEASURES)
        .withColumns(formulas.mean_label())
        .selectExpr(
            "user_session",
            "labelled_events",
            LABEL,
            "min_value",
            "max_value",
            "coalesce(min_value < max_value, false) AS conflicting",
        )
    )


def get_session_user_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct session-user pairs. A session produces one feature row per pair."""
    return Visits.of(events, build_visit_rollup()).pairs.selectExpr(
        *VISIT_KEY,
        "own_event_rows AS event_rows",
        "session_pairs",
        "user_count > 1 AS is_shared"
    )
