"""Queries that backfill a streaming job from a stored log and return its output table.

An interrupted query resumes when it is called again with the same ``output``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features.table import summarize
from sessionworth.learning.stack import Stack
from sessionworth.learning.trees import TreeSetting
from sessionworth.plans.defaults import SETTING
from sessionworth.reports.logs import daily_volume
from sessionworth.schema import LABEL
from sessionworth.sources.files import exists
from sessionworth.sources.scratch import new_scratch_path
from sessionworth.sources.tables import read_logs, read_table
from sessionworth.streaming import jobs
from sessionworth.streaming.arrivals import Job, replay
from sessionworth.streaming.sink import read_current


def stream_ingest_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the training log partitioned by event date and return the table's daily counts."""
    output = output or new_scratch_path(spark, "stream")
    events = read_table(spark, data_dir, "train_events")
    replay(events, jobs.land_events, output)
    return daily_volume(jobs.read_landed_events(spark, output, events.schema.toDDL()))


def stream_session_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute each session's activity, timing and funnel features."""
    return _run_backfill(
        read_table(spark, data_dir, "train_events"), jobs.track_sessions, output
    )


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute each user's session and funnel counts."""
    return _run_backfill(
        read_table(spark, data_dir, "train_events"), jobs.track_users, output
    )


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute hourly funnel metrics for the test log."""
    return _run_backfill(
        read_table(spark, data_dir, "test_events"), jobs.track_hourly_funnel, output
    )


def stream_latest_user_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute each user's latest session value."""
    events = read_table(spark, data_dir, "train_events")
    return _run_backfill(events, jobs.track_latest_values, output)


def stream_score_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    setting: TreeSetting = SETTING,
) -> DataFrame:
    """Return the latest streaming prediction and the batch prediction for each test session.

    The model is saved to ``<output>/model`` so that a resumed run scores with the same model.
    """
    output = output or new_scratch_path(spark, "stream")
    train, test = read_logs(spark, data_dir)
    if not exists(spark, f"{output}/model"):
        Stack.fit_single(summarize(train), setting).save(spark, f"{output}/model")
    stack = Stack.load(spark, f"{output}/model")
    stream_predictions = _run_backfill(
        test, partial(jobs.track_predictions, stack=stack), output
    )
    batch_predictions = stack.predict(test).withColumnRenamed(LABEL, "batch_value")
    return stream_predictions.join(batch_predictions, "user_session", "full")


def _run_backfill(events: DataFrame, job: Job, output: str | None) -> DataFrame:
    output = output or new_scratch_path(events.sparkSession, "stream")
    replay(events, job, output)
    return read_current(events.sparkSession, output)
