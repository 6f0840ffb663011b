"""Summary reports on the session value label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import formulas
from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    LABEL_MEASURES,
    TIME_MEASURES,
    aggregate_totals,
)
from sessionworth.functions.times import utc_date
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, Funnel


def summarize_by_start_time(
    events: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute session count, buying session count and mean value by UTC start weekday and hour."""
    return (
        aggregate_totals(
            events,
            "user_session",
            TIME_MEASURES + FUNNEL_MEASURES + LABEL_MEASURES,
            funnel=funnel,
        )
        .withColumns(formulas.calendar_features() | formulas.mean_label())
        .groupBy("start_day_of_week", "start_hour")
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr("count_if(buy_count > 0) AS buying_sessions"),
            F.expr(f"count({LABEL}) AS labelled_sessions"),
            F.expr(f"avg({LABEL}) AS mean_value"),
        )
    )


def daily_quantiles(events: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Count labelled sessions and approximate their p50, p90 and p99 values per UTC start date."""
    quantiles = F.percentile_approx(LABEL, [0.5, 0.9, 0.99], round(1 / relative_error))
    return (
        aggregate_totals(events, "user_session", TIME_MEASURES + LABEL_MEASURES)
        .filter("labelled_events > 0")
        .withColumns(formulas.mean_label())
        .groupBy(utc_date("start_time").alias("start_date"))
        .agg(F.count("*").alias("session_count"), quantiles.alias("q"))
        .selectExpr(
            "start_date", "session_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
