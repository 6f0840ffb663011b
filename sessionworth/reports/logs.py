"""Reports on raw event logs."""

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import formulas
from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    FUNNEL_COUNTS,
    LABEL_MEASURES,
    PRODUCT_MEASURES,
    ROWS,
    SESSION_COUNT,
    Measure,
    Rollup,
    count_measure,
)
from sessionworth.functions.sketches import estimate_distinct_count
from sessionworth.functions.times import event_timestamp, utc_date
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, VISIT_KEY, Funnel

_ID_COLUMNS = ("user_id", "user_session", "product_id", "category_id")

_ROW_QUALITY_METRICS = (
    count_measure("null_times", "event_time IS NULL"),
    count_measure("null_types", "event_type IS NULL"),
    count_measure("null_products", "product_id IS NULL"),
    count_measure("null_categories", "category_id IS NULL"),
    count_measure("null_users", "user_id IS NULL"),
    count_measure("null_sessions", "user_session IS NULL"),
    count_measure("unreadable_times", "event_time IS NOT NULL AND _instant IS NULL"),
    count_measure("misspelled_funnel_rows", "_funnel_step = 0 AND resembles_funnel"),
)
_SESSION_QUALITY_CHECKS = {
    "session_count": "true",
    "shared_sessions": "user_count > 1",
    "untimed_sessions": "null_times + unreadable_times = row_count",
    "unlabelled_sessions": "labelled_events = 0",
}


def summarize_data_quality(
    logs: Mapping[str, DataFrame], funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count the data quality issues that the feature job silently tolerates, one row per log."""
    reports = (
        _summarize_log_quality(events, name, funnel) for name, events in logs.items()
    )
    return reduce(DataFrame.unionByName, reports)


def compute_id_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """For each ID column, count the distinct values and rows in ``test`` that match ``train``."""
    stack_args = ", ".join(
        f"{index}, string({name})" for index, name in enumerate(_ID_COLUMNS)
    )
    unpivot_expr = f"stack({len(_ID_COLUMNS)}, {stack_args}) AS (column_no, value)"
    id_stats = (
        train.selectExpr(unpivot_expr, "true AS in_train")
        .unionByName(test.selectExpr(unpivot_expr, "false AS in_train"))
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(
            F.expr("max(in_train) AS known"),
            F.expr("count_if(NOT in_train) AS test_rows"),
        )
    )
    summary_structs = ", ".join(
        f"""struct(
            '{name}' AS id_column,
            count_if(column_no = {index} AND known) AS train_values,
            count_if(column_no = {index} AND test_rows > 0) AS test_values,
            count_if(column_no = {index} AND known AND test_rows > 0) AS shared_values,
            coalesce(sum(if(column_no = {index}, test_rows, 0)), 0) AS test_rows,
            coalesce(sum(if(column_no = {index} AND known, test_rows, 0)), 0) AS known_test_rows)"""
        for index, name in enumerate(_ID_COLUMNS)
    )
    return id_stats.selectExpr(f"array({summary_structs}) AS lines").selectExpr(
        "inline(lines)"
    )


def daily_reach(*logs: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sessions, users and products per UTC date across all logs."""
    id_columns = {"session": "user_session", "user": "user_id", "product": "product_id"}
    dated_logs = (
        log.select(
            utc_date(event_timestamp(log)).alias("event_date"), *id_columns.values()
        )
        for log in logs
    )
    return (
        reduce(DataFrame.unionByName, dated_logs)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            *(
                estimate_distinct_count(column).alias(f"{name}_estimate")
                for name, column in id_columns.items()
            ),
        )
    )


def daily_volume(dated_events: DataFrame) -> DataFrame:
    """Return exact row, product event, labelled row and session counts per ``event_date``."""
    daily_totals = Rollup(
        ["event_date"], ROWS + PRODUCT_MEASURES + LABEL_MEASURES, SESSION_COUNT
    ).total(dated_events)
    return daily_totals.selectExpr(
        "event_date",
        "event_rows AS row_count",
        "product_events",
        "labelled_events AS labelled_rows",
        "session_count",
    )


def category_funnel(events: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Compute funnel metrics and distinct sessions and products per category, including null."""
    distinct_counts = SESSION_COUNT | {"unique_products": "product_id"}
    totals = Rollup(
        ["category_id"], FUNNEL_MEASURES, distinct_counts, funnel=funnel
    ).total(events)
    counts = totals.select("category_id", *FUNNEL_COUNTS, *distinct_counts)
    return counts.withColumns(formulas.funnel_rates())


def _summarize_log_quality(
    events: DataFrame, dataset: str, funnel: Funnel
) -> DataFrame:
    """Roll up row-level quality metrics with the totals by visit, then session, then log."""
    has_label = "_label IS NOT NULL" if LABEL in events.columns else "false"
    measures = (
        Measure("row_count", "1L"),
        *_ROW_QUALITY_METRICS,
        count_measure("labelled_events", has_label),
    )
    rollup = Rollup(VISIT_KEY, measures, funnel=funnel)
    normalized_type = F.translate(
        F.trim("event_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    matches_funnel_step = normalized_type.isin([step.lower() for step in funnel])
    visits = rollup.total(events.withColumn("resembles_funnel", matches_funnel_step))
    sessions = rollup.merge(
        visits, ["user_session"], also=["count(user_id) AS user_count"]
    )

    distinct_rows = events.distinct().selectExpr("count(*) AS distinct_rows")
    return sessions.unionByName(distinct_rows, allowMissingColumns=True).agg(
        F.lit(dataset).alias("dataset"),
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("coalesce(sum(row_count) - sum(distinct_rows), 0) AS repeated_rows"),
        *(
            F.expr(f"coalesce(sum({metric.name}), 0) AS {metric.name}")
            for metric in _ROW_QUALITY_METRICS
        ),
        *(
            F.expr(
                f"count_if(user_session IS NOT NULL AND {condition}) AS {check_name}"
            )
            for check_name, condition in _SESSION_QUALITY_CHECKS.items()
        ),
    )
