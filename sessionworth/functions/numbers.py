"""Numeric expressions for labels, features and predictions."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), _to_column(value))


def funnel_rate(step_count: Column | str, previous_step_count: Column | str) -> Column:
    """Return the conversion rate between two funnel steps, adding 1 to the denominator."""
    return F.try_divide(step_count, _to_column(previous_step_count) + 1)


def events_per_second(event_count: Column | str, seconds: Column | str) -> Column:
    """Return the event rate. Only a duration of exactly zero is replaced with one second."""
    seconds = _to_column(seconds)
    return F.try_divide(event_count, F.when(seconds == 0, 1.0).otherwise(seconds))


def clip_non_negative(value: Column | str) -> Column:
    """Replace negative, null and non-finite values with 0."""
    return F.greatest(F.lit(0.0), finite_or_null(value))


def round_cents(value: Column | str) -> Column:
    """Round half to even at two decimals, using the binary float value: 1.015 becomes 1.01."""
    return F.rint(_to_column(value) * 100) / 100


def finalize_prediction(prediction: Column | str) -> Column:
    """Prepare a prediction for output: non-negative, non-null and rounded to cents."""
    return round_cents(clip_non_negative(prediction))


def squared_error(label: Column | str, prediction: Column | str) -> Column:
    """Return the squared error, or null if either input is null."""
    return F.pow(_to_column(label) - _to_column(prediction), 2)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return a Pearson correlation aggregate. A constant input yields null instead of an error."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the seed and keys.

    Unlike ``rand``, it is deterministic across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
