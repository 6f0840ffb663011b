"""Streaming jobs. Each takes an event stream and an output directory and returns a writer.

No watermarks are used: session IDs come from the log and late events are never dropped. State is
one fixed-size row per key, plus one per distinct ID counted, so a hot key (a crawler's session or
a shared account) is spread across all state partitions instead of growing a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sessionworth.features import formulas
from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    FUNNEL_COUNTS,
    LABEL_MEASURES,
    PRODUCT_MEASURES,
    ROWS,
    SESSION_COUNT,
    TIME_MEASURES,
    DIVERSITY_COUNTS,
    Rollup,
)
from sessionworth.features.visits import build_visit_rollup
from sessionworth.functions.times import event_timestamp, utc_date, utc_hour_start
from sessionworth.incremental.reach import TOTALS, RecomputeScope
from sessionworth.learning.blend import aggregate_session_values
from sessionworth.learning.stack import Stack
from sessionworth.schema import DEFAULT_FUNNEL, EVENT_SCHEMA, LABEL, VISIT_KEY, Funnel
from sessionworth.sources.store import TableStore
from sessionworth.streaming.sink import CURRENT_TABLE, build_upsert_writer


def land_events(events: DataFrame, output: str) -> DataStreamWriter:
    """Append each event exactly once to ``<output>/events``, partitioned by UTC ``event_date``.

    Rebalancing keeps the file count per date low while still splitting skewed dates.
    """
    parsed_events = events.withColumn("parsed_time", event_timestamp(events))
    return (
        parsed_events.withColumn("event_date", utc_date("parsed_time"))
        .hint("rebalance", "event_date")
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", f"{output}/events")
        .option("checkpointLocation", f"{output}/checkpoint")
    )


def read_landed_events(
    spark: SparkSession, output: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Read the rows committed by ``land_events``, given the input stream's DDL schema."""
    reader = spark.read.schema(f"{schema}, parsed_time timestamp, event_date date")
    return reader.parquet(f"{output}/events")


def track_sessions(
    events: DataFrame, output: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataStreamWriter:
    """Maintain a table of each session's activity, timing, funnel rates and label."""
    rollup = Rollup(
        ["user_session"],
        PRODUCT_MEASURES + TIME_MEASURES + FUNNEL_MEASURES + LABEL_MEASURES,
        DIVERSITY_COUNTS,
        funnel=funnel,
    )
    rates = formulas.funnel_rates(formulas.funnel_counts())
    sessions = _compute_running_totals(
        rollup, events.filter("user_session IS NOT NULL")
    ).withColumns(
        formulas.activity_features()
        | formulas.duration_features()
        | rates
        | formulas.mean_label()
    )
    columns = [
        "total_events",
        *DIVERSITY_COUNTS,
        "start_time",
        "session_duration_sec",
        *rates,
        LABEL,
    ]
    return _upsert_current_table(sessions, "user_session", columns, output)


def track_users(
    events: DataFrame, output: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataStreamWriter:
    """Maintain a table of each user's session count, events per session and funnel counts."""
    rollup = Rollup(
        ["user_id"], PRODUCT_MEASURES + FUNNEL_MEASURES, SESSION_COUNT, funnel=funnel
    )
    users = _compute_running_totals(
        rollup, events.filter("user_id IS NOT NULL")
    ).withColumns(formulas.user_avg_events() | formulas.funnel_counts())
    columns = ["session_count", "product_events", "user_avg_events", *FUNNEL_COUNTS]
    return _upsert_current_table(users, "user_id", columns, output)


def track_hourly_funnel(
    events: DataFrame, output: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataStreamWriter:
    """Maintain funnel counts and rates per UTC hour, excluding events without a timestamp."""
    events_with_hour = events.withColumn(
        "hour_start", utc_hour_start(event_timestamp(events))
    )
    rollup = Rollup(["hour_start"], ROWS + FUNNEL_MEASURES, funnel=funnel)
    rates = formulas.funnel_rates()
    hourly_metrics = (
        _compute_running_totals(
            rollup, events_with_hour.filter("hour_start IS NOT NULL")
        )
        .withColumns(rates)
        .withColumnRenamed("event_rows", "row_count")
    )
    return _upsert_current_table(
        hourly_metrics, "hour_start", ["row_count", *FUNNEL_COUNTS, *rates], output
    )


def track_latest_values(events: DataFrame, output: str) -> DataStreamWriter:
    """Maintain a table of each user's latest labelled session.

    A late event can move a session's start time earlier, so the latest session is recomputed from
    all sessions of each affected user.
    """
    rollup = build_visit_rollup(TIME_MEASURES + LABEL_MEASURES)

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        scope = RecomputeScope(store, rollup, store.upsert(TOTALS, batch_df, VISIT_KEY))
        store.upsert(CURRENT_TABLE, scope.latest_values(), ["user_id"])

    return build_upsert_writer(
        _compute_running_totals(rollup, events.filter("user_session IS NOT NULL")),
        output,
        write_batch,
    )


def track_predictions(events: DataFrame, output: str, stack: Stack) -> DataStreamWriter:
    """Maintain one predicted value per session using a fixed model.

    A session is rescored whenever an event arrives for that session or for any of its users.
    """
    preparation = stack.preparation
    rollup = stack.preparation.rollup

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        scope = RecomputeScope(
            store, rollup, store.upsert(TOTALS, batch_df, rollup.keys)
        )
        scored_df = stack.score_features(
            scope.features_to_score(preparation.lag, preparation.history)
        )
        store.upsert(
            CURRENT_TABLE,
            aggregate_session_values(scored_df, "prediction"),
            ["user_session"],
        )

    model_uids = [model.uid for model in stack.models.values()]
    return build_upsert_writer(
        _compute_running_totals(rollup, events), output, write_batch, models=model_uids
    )


def _compute_running_totals(rollup: Rollup, events: DataFrame) -> DataFrame:
    """Compute totals since the stream started. On a stream, ``ids`` emits each ID only once."""
    new_ids = rollup.ids(events) if rollup.distinct else None
    return rollup.merge(rollup.increments(events, new_ids))


def _upsert_current_table(
    updates: DataFrame, key_col: str, columns: Sequence[str], output: str
) -> DataStreamWriter:
    output_df = updates.select(key_col, *columns)
    return build_upsert_writer(
        output_df,
        output,
        lambda store, batch_df: store.upsert(CURRENT_TABLE, batch_df, [key_col]),
    )
