"""User-level aggregations of an event log. Shared accounts such as ``guest`` count as one user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import formulas
from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    PRODUCT_MEASURES,
    SESSION_COUNT,
    TIME_MEASURES,
    Rollup,
    aggregate_totals,
)
from sessionworth.features.visits import (
    ORDER_BY_ID,
    ORDER_BY_TIME,
    Visits,
    build_visit_rollup,
)
from sessionworth.features.vocabulary import count_events_by_type, user_count_name
from sessionworth.functions.sketches import estimate_distinct_count
from sessionworth.functions.times import event_timestamp
from sessionworth.operators.components import connected_components
from sessionworth.operators.skew import KeySample
from sessionworth.operators.windows import (
    over_preceding_rows,
    over_all_rows,
    add_window_summaries,
)
from sessionworth.schema import DEFAULT_FUNNEL, VISIT_KEY, Funnel
from sessionworth.sources.scratch import materialize

_PRIOR_TOTALS = {
    "prior_sessions": over_preceding_rows("sum", "new_sessions"),
    "prior_product_events": over_preceding_rows("sum", "product_events"),
    "prior_views": over_preceding_rows("sum", "view_count"),
    "prior_carts": over_preceding_rows("sum", "add_to_cart_count"),
    "prior_buys": over_preceding_rows("sum", "buy_count"),
}


def compute_user_activity(events: DataFrame) -> DataFrame:
    """Return each user's session count, product event count and product events per session."""
    totals = aggregate_totals(events, "user_id", PRODUCT_MEASURES, SESSION_COUNT)
    counts = totals.select("user_id", "session_count", "product_events")
    return counts.withColumns(formulas.user_avg_events())


def estimate_user_activity(events: DataFrame) -> DataFrame:
    """Approximate ``compute_user_activity`` using a distinct-count sketch.

    Shuffles a sketch per user instead of every (user, session) pair.
    """
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("product_id").alias("product_events"),
            estimate_distinct_count("user_session").alias("session_estimate"),
        )
        .withColumn(
            "user_avg_events", F.try_divide("product_events", "session_estimate")
        )
    )


def type_counts(events: DataFrame) -> DataFrame:
    """Count events per user and event type, and add the feature name for each count."""
    feature_name = F.format_string(user_count_name("%s"), "event_type").alias(
        "feature_name"
    )
    return count_events_by_type(events, "user_id").select(
        "user_id", "event_type", feature_name, "event_count"
    )


def paginate_session_ids(events: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each user's session ids, in ascending order, into pages numbered from 1.

    Only a user's last page can have fewer than ``page_size`` ids.
    """
    visits = events.filter("user_id IS NOT NULL AND user_session IS NOT NULL").select(
        *VISIT_KEY
    )
    distinct_visits = materialize(visits.distinct())
    row_index = {"place": over_preceding_rows("sum", "1L")}
    return (
        add_window_summaries(
            distinct_visits,
            ["user_id"],
            ORDER_BY_ID,
            row_index,
            KeySample.of(distinct_visits),
        )
        .groupBy("user_id", F.expr(f"place div {page_size} + 1 AS page_no"))
        .agg(
            F.expr("sort_array(collect_list(user_session)) AS sessions"),
            F.expr("count(*) AS session_count"),
        )
    )


def collect_session_ids(events: DataFrame) -> DataFrame:
    """Collect each user's session ids into one array in ascending order.

    Pages are sorted in parallel and only concatenated here. The largest user's array must still
    fit in a single row; use ``paginate_session_ids`` if it is too large.
    """
    return (
        paginate_session_ids(events)
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(page_no, sessions))) AS pages"))
        .selectExpr("user_id", "flatten(pages.sessions) AS sessions")
        .selectExpr("*", "bigint(size(sessions)) AS session_count")
    )


def build_point_in_time_profiles(
    events: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """For each visit, aggregate the user's events from strictly before the session start.

    Events and visits are unioned into one timeline per user, so a running sum replaces a range
    join. Each visit is placed one microsecond before its start and sorts after the events at that
    timestamp, whose session is null. Rows with equal timestamps cannot be split across ranges,
    so events are pre-aggregated per user and timestamp.
    """
    timed_events = events.withColumn(
        "start_order", F.unix_micros(event_timestamp(events))
    )
    visits = Visits.of(events, build_visit_rollup(TIME_MEASURES))
    sample = visits.sample + KeySample.of(
        timed_events.select(*VISIT_KEY, "start_order")
    )
    timestamp_rollup = Rollup(
        ["user_id", "start_order"], PRODUCT_MEASURES + FUNNEL_MEASURES, funnel=funnel
    )
    first_seen = visits.totals.filter("user_session IS NOT NULL").selectExpr(
        "user_id", "unix_micros(start_time) AS start_order", "1L AS new_sessions"
    )
    increments = timestamp_rollup.per_event(timed_events).unionByName(
        first_seen, allowMissingColumns=True
    )
    timestamp_totals = timestamp_rollup.merge(
        increments.filter("user_id IS NOT NULL AND start_order IS NOT NULL"),
        also=["sum(new_sessions) AS new_sessions"],
    )
    visit_starts = visits.pairs.selectExpr(
        *VISIT_KEY,
        "start_order - 1 AS start_order",
        "start_time IS NOT NULL AS has_start",
    )
    timeline = visit_starts.unionByName(timestamp_totals, allowMissingColumns=True)
    if sample.cuts(["user_id"], ORDER_BY_TIME):
        timeline = materialize(timeline)
    prior_total_exprs = (
        f"if(has_start, {name}, NULL) AS {name}" for name in _PRIOR_TOTALS
    )
    return (
        add_window_summaries(
            timeline, ["user_id"], ORDER_BY_TIME, _PRIOR_TOTALS, sample
        )
        .filter("user_session IS NOT NULL")
        .selectExpr(*VISIT_KEY, *prior_total_exprs)
        .withColumn(
            "prior_avg_events", F.try_divide("prior_product_events", "prior_sessions")
        )
    )


def find_linked_user_groups(visits: Visits) -> DataFrame:
    """Group users into connected components linked by shared sessions.

    The group id is the smallest user id in the component. Each session links its users to its
    ``deciding_user`` rather than pairwise, so the edge count is linear in the number of visits
    instead of quadratic. The session is counted toward that same user.
    """
    user_visits = visits.stored().rows.filter("user_id IS NOT NULL")
    edges = user_visits.selectExpr("user_id AS node", "deciding_user AS neighbour")
    components = connected_components(edges)
    members = materialize(
        user_visits.groupBy("user_id")
        .agg(F.expr("count_if(user_id = deciding_user) AS sessions"))
        .join(components.toDF("user_id", "leader"), "user_id", "left")
        .withColumn("leader", F.coalesce("leader", "user_id"))
    )
    group_summaries = {
        "group_id": over_all_rows("min", "user_id"),
        "group_users": over_all_rows("sum", "1L"),
        "group_sessions": over_all_rows("sum", "sessions"),
    }
    user_groups = add_window_summaries(
        members, ["leader"], ["user_id"], group_summaries, KeySample.of(members)
    )
    return user_groups.select("user_id", *group_summaries)
