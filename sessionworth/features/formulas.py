"""Feature expressions over aggregated totals. Each function returns a dict for ``withColumns``.

Use ``prefix`` to select the user-level totals on rows that also contain session-level totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionworth.features.totals import FUNNEL_COUNTS
from sessionworth.functions.numbers import events_per_second, funnel_rate
from sessionworth.functions.times import seconds_between, utc_date, utc_hour
from sessionworth.operators.small import constant_array
from sessionworth.schema import LABEL

Columns = dict[str, Column]


def activity_features() -> Columns:
    """Return the product event count and distinct ids per product event (null if no events)."""
    return {
        "total_events": F.col("product_events"),
        "product_diversity": F.try_divide("unique_products", "product_events"),
        "category_diversity": F.try_divide("unique_categories", "product_events"),
    }


def duration_features() -> Columns:
    """Return seconds between the first and last valid timestamps, and product events per second."""
    duration = seconds_between("start_time", "end_time")
    return {
        "session_duration_sec": duration,
        "events_per_sec": events_per_second("product_events", duration),
    }


def calendar_features() -> Columns:
    """Return the UTC hour, weekday (Monday is 0) and month of the session start."""
    start_date = utc_date("start_time")
    return {
        "start_hour": utc_hour("start_time"),
        "start_day_of_week": F.weekday(start_date),
        "start_month": F.month(start_date),
    }


def funnel_counts() -> Columns:
    """Return the funnel counts, which are null rather than zero if all event types are null."""
    return {
        name: F.expr(f"if(typed_events > 0, {name}, NULL)") for name in FUNNEL_COUNTS
    }


def funnel_rates(counts: Columns | None = None) -> Columns:
    """Return view-to-cart and cart-to-buy rates from ``counts``, defaulting to the raw totals."""
    views, carts, buys = (counts[name] if counts else name for name in FUNNEL_COUNTS)
    return {
        "view_to_cart_rate": funnel_rate(carts, views),
        "cart_to_buy_rate": funnel_rate(buys, carts),
    }


def mean_label() -> Columns:
    """Return the mean of the finite labels, avoiding rounding error when they are all equal."""
    return {
        LABEL: F.expr(
            "if(min_value < max_value, label_sum / labelled_events, min_value)"
        )
    }


def user_avg_events(prefix: str = "") -> Columns:
    """Return a user's average product events per session, or null if they have no sessions."""
    return {
        "user_avg_events": F.try_divide(
            f"{prefix}product_events", f"{prefix}session_count"
        )
    }


def type_counts(event_types: Sequence[str], prefix: str = "") -> Columns:
    """Convert the ``type_totals`` map to counts in ``event_types`` order; null for a null map."""
    totals = F.col(f"{prefix}type_totals")
    counts = F.transform(
        constant_array(list(event_types), StringType()),
        lambda name: F.coalesce(totals[name], F.lit(0)),
    )
    return {f"{prefix}type_counts": F.when(totals.isNotNull(), counts)}
