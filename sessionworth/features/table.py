"""Build the feature table: one row per visit, with session-level and user-level features.

A session with multiple users has multiple rows. All contribute to the medians and to training, and
their predictions are averaged in the final step. User features cover the user's entire log.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import formulas, history
from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    LABEL_MEASURES,
    PRODUCT_MEASURES,
    ROWS,
    TIME_MEASURES,
    DIVERSITY_COUNTS,
    Rollup,
)
from sessionworth.features.visits import Visits
from sessionworth.features.vocabulary import event_types, type_totals, user_count_name
from sessionworth.operators.windows import over_all_rows
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, VISIT_KEY, Funnel

SESSION_FEATURES = (
    "total_events",
    "unique_products",
    "unique_categories",
    "type_counts",
    "session_duration_sec",
    "events_per_sec",
    "view_to_cart_rate",
    "cart_to_buy_rate",
    "product_diversity",
    "category_diversity",
    "start_hour",
    "start_day_of_week",
    "start_month",
)
USER_FEATURES = ("user_avg_events", "user_type_counts")
LAG_FEATURE = "prev_session_value"

# Array features with one count per event type. All other features are scalars.
LIST_FEATURES = ("type_counts", "user_type_counts")

_USER_TOTALS = {
    "user_product_events": over_all_rows("sum", "own_product_events"),
    "user_session_count": over_all_rows(
        "sum", "bigint(user_session IS NOT NULL AND own_event_rows > 0)"
    ),
    "user_type_totals": over_all_rows("last", "user_type_totals"),
}


class Lag(StrEnum):
    """Strategy for selecting a user's previous session.

    ``ID`` uses the preceding session id within the same log. This causes training-serving skew,
    because the lag value is unavailable in an unlabelled log. ``TIME`` uses the most recent prior
    labelled session, which is looked up in the training history when scoring.
    """

    NONE = "none"
    ID = "id"
    TIME = "time"


def feature_columns(lag: Lag) -> list[str]:
    """Return the feature column names in model input order."""
    return [
        *SESSION_FEATURES,
        *USER_FEATURES,
        *([] if lag == Lag.NONE else [LAG_FEATURE]),
    ]


def feature_names(types: Sequence[str], lag: Lag) -> list[str]:
    """Return the feature names in model input order, expanding arrays by event type."""
    expanded_names = _count_column_names(types)
    return [
        name
        for column in feature_columns(lag)
        for name in expanded_names.get(column, [column])
    ]


def build_feature_rollup(
    types: Sequence[str], labelled: bool, funnel: Funnel = DEFAULT_FUNNEL
) -> Rollup:
    """Build the rollup by visit and event type from which all features are derived."""
    measures = (
        ROWS
        + PRODUCT_MEASURES
        + FUNNEL_MEASURES
        + TIME_MEASURES
        + (LABEL_MEASURES if labelled else ())
    )
    return Rollup([*VISIT_KEY, "event_type"], measures, DIVERSITY_COUNTS, types, funnel)


def summarize(events: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> Visits:
    """Aggregate a labelled or unlabelled log using the event types it contains."""
    visits = Visits.of(
        events, build_feature_rollup((), LABEL in events.columns, funnel)
    )
    return visits.listing(event_types(visits.totals))


def summarize_for_scoring(train_visits: Visits, events: DataFrame) -> Visits:
    """Aggregate a log for scoring using the training event types, ignoring any labels."""
    types = train_visits.rollup.event_types
    funnel = train_visits.rollup.funnel
    return Visits.of(events, build_feature_rollup(types, labelled=False, funnel=funnel))


def build_features(
    events: DataFrame, lag: Lag = Lag.ID, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Build the unimputed feature table from an event log, including the label if present."""
    return build_feature_table(summarize(events, funnel), lag)


def build_feature_table(
    visits: Visits,
    lag: Lag = Lag.ID,
    history_df: DataFrame | None = None,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Build unimputed features from aggregated visits, appending the SQL in ``extra_exprs``.

    With ``Lag.TIME``, lag values come from the labelled ``history_df`` if provided.
    """
    labelled = visits.rollup.has(LABEL_MEASURES)
    user_aggs = _USER_TOTALS
    lag_sql = f"previous.{LABEL}"
    user_type_totals = type_totals(visits.totals, "user_id").toDF(
        "user_id", "user_type_totals"
    )
    visits = visits.with_user_rows(user_type_totals)
    if lag == Lag.TIME and history_df is not None:
        visits = history.add_lag_from_history(visits, history_df, also=user_aggs)
    elif lag == Lag.TIME and labelled:
        visits = history.add_lag_by_time(visits, also=user_aggs)
    elif lag == Lag.ID and labelled:
        visits = history.add_session_lag_by_id(visits, also=user_aggs)
    else:
        visits = visits.across_user(user_aggs)
        lag_sql = "double(NULL)"

    features = visits.pairs.withColumns(
        _session_formulas(visits.rollup.event_types)
        | formulas.user_avg_events("user_")
        | formulas.type_counts(visits.rollup.event_types, "user_")
        | {LAG_FEATURE: F.expr(lag_sql)}
    )
    columns = feature_columns(lag)
    if labelled:
        columns.insert(len(SESSION_FEATURES), LABEL)
    return features.selectExpr(*VISIT_KEY, *columns, *extra_exprs)


def build_session_features(
    visits: Visits, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table for labelled visits with ``Lag.ID``, omitting user features.

    Features are smaller than their source totals, so they are computed before the shuffle by user.
    """
    features = visits.pairs.withColumns(_session_formulas(visits.rollup.event_types))
    columns = [*VISIT_KEY, *SESSION_FEATURES, LABEL]
    projected_df = features.selectExpr(
        *dict.fromkeys([*columns, *extra_exprs, "session_pairs", "deciding_user"])
    )
    projected_visits = replace(
        visits,
        rollup=replace(visits.rollup, measures=LABEL_MEASURES),
        rows=projected_df,
    )
    return history.add_session_lag_by_id(projected_visits).rows.selectExpr(
        *columns,
        f"previous.{LABEL} AS {LAG_FEATURE}",
        *features.selectExpr(*extra_exprs).columns,
    )


def expand_type_counts(features: DataFrame, types: Sequence[str]) -> DataFrame:
    """Expand each count array into one column per event type for downstream use.

    Raises ``ValueError`` if column names would collide, such as ``view`` and ``VIEW`` when
    ``spark.sql.caseSensitive`` is disabled.
    """
    expanded_names, columns = _count_column_names(types), []
    for name in features.columns:
        element_cols = [
            (alias, F.col(name)[index])
            for index, alias in enumerate(expanded_names.get(name, ()))
        ]
        columns += element_cols if name in expanded_names else [(name, F.col(name))]
    is_case_sensitive = (
        features.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    )
    name_counts = Counter(
        name if is_case_sensitive else name.lower() for name, _ in columns
    )
    if collisions := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"event types give ambiguous column names: {collisions}")
    return features.select([column.alias(name) for name, column in columns])


def _session_formulas(types: Sequence[str]) -> formulas.Columns:
    return (
        formulas.activity_features()
        | formulas.type_counts(types)
        | formulas.duration_features()
        | formulas.funnel_rates(formulas.funnel_counts())
        | formulas.calendar_features()
    )


def _count_column_names(types: Sequence[str]) -> dict[str, Sequence[str]]:
    return {
        "type_counts": types,
        "user_type_counts": [user_count_name(name) for name in types],
    }
