"""Event type vocabulary. Types are inferred from the data, and each adds two model features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionworth.operators.small import (
    collect_at_most,
    constant_array,
    create_small_dataframe,
)

# Higher cardinality means that ids or free text have leaked into the event_type column.
MAX_EVENT_TYPES = 100_000


def event_types(events: DataFrame) -> list[str]:
    """Return the distinct non-null event types, sorted by code point."""
    distinct_types = (
        events.select("event_type").filter("event_type IS NOT NULL").distinct()
    )
    return sorted(
        name
        for (name,) in collect_at_most(distinct_types, MAX_EVENT_TYPES, "event types")
    )


def user_count_name(event_type: str) -> str:
    """Return the name of the user-level count feature for an event type."""
    return f"user_{event_type}_count"


def type_totals(
    df: DataFrame, key: str, count_column: Column | str = "event_rows"
) -> DataFrame:
    """Build a ``type_totals`` map per key, from event type to the sum of ``count_column``.

    Rows with a null key or event type are ignored.
    """
    return (
        df.filter(f"{key} IS NOT NULL AND event_type IS NOT NULL")
        .groupBy(key, "event_type")
        .agg(F.sum(count_column).alias("events"))
        .groupBy(key)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(event_type, events))) AS type_totals"
            )
        )
    )


def count_events_by_type(events: DataFrame, key: str) -> DataFrame:
    """Return ``(key, event_type, event_count)`` for every key and type, including zero counts.

    Keys that have only null event types are excluded.
    """
    return (
        type_totals(events, key, F.lit(1))
        .withColumn(
            "event_type", F.explode(constant_array(event_types(events), StringType()))
        )
        .selectExpr(
            key, "event_type", "coalesce(type_totals[event_type], 0) AS event_count"
        )
    )


def compare_event_types(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each event type's train and test row counts and its training vocabulary index.

    Scoring drops types unseen in training and uses a zero count for types absent from its input.
    """
    combined = train.selectExpr("event_type", "true AS in_train").unionByName(
        test.selectExpr("event_type", "false AS in_train")
    )
    counts_df = (
        combined.filter("event_type IS NOT NULL")
        .groupBy("event_type")
        .agg(F.expr("count_if(in_train)"), F.expr("count_if(NOT in_train)"))
    )
    type_counts = sorted(collect_at_most(counts_df, MAX_EVENT_TYPES, "event types"))
    train_types = (name for name, train_rows, _ in type_counts if train_rows)
    type_indices = {name: index for index, name in enumerate(train_types)}
    return create_small_dataframe(
        train.sparkSession,
        [
            (name, *counts, _alignment_status(*counts), type_indices.get(name))
            for name, *counts in type_counts
        ],
        "event_type string, train_rows bigint, test_rows bigint, status string, type_index int",
    )


def _alignment_status(train_rows: int, test_rows: int) -> str:
    if train_rows and test_rows:
        return "both"
    return "train_only" if train_rows else "test_only"
