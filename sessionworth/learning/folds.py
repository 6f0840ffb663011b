"""Cross-validation folds, defined as expressions on the row key so that no join is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.features.totals import LABEL_MEASURES
from sessionworth.features.users import find_linked_user_groups
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.functions.numbers import seeded_uniform
from sessionworth.operators.numbering import number_rows
from sessionworth.operators.skew import salted_join
from sessionworth.schema import LABEL, VISIT_KEY
from sessionworth.sources.scratch import materialize

NUM_FOLDS = 5
SEED = 42


def get_labelled_visits(visits: Visits, *total_cols: str) -> DataFrame:
    """Return the training rows: labelled visits with their session label and the given totals."""
    return visits.rows.filter(f"{LABEL} IS NOT NULL").selectExpr(
        *VISIT_KEY, LABEL, *total_cols
    )


def contiguous_fold(df: DataFrame, folds: int = NUM_FOLDS) -> Column:
    """Return a fold expression that splits the materialized ``df`` into evenly sized key ranges.

    If the row count is not divisible by ``folds``, the first folds each get one extra row. Only
    the keys are sorted, and only the boundary keys are collected to the driver.
    """
    numbered_df, row_count = number_rows(df.select(*VISIT_KEY), VISIT_KEY)
    fold_size, remainder = divmod(row_count, folds)
    boundary_row_numbers = [
        1 + fold * fold_size + min(fold, remainder) for fold in range(1, folds)
    ]
    boundary_rows = numbered_df.filter(
        F.col("row_no").isin(boundary_row_numbers)
    ).collect()

    fold = F.lit(0)
    for row in boundary_rows:
        boundary = F.struct(*(F.lit(row[name]).alias(name) for name in VISIT_KEY))
        fold += (F.struct(*VISIT_KEY) >= boundary).cast("int")
    return fold


def shuffled_fold(
    folds: int = NUM_FOLDS, seed: int = SEED, split_key: Column | str = "user_session"
) -> Column:
    """Return a pseudo-random fold based only on ``split_key``, so a session never spans folds."""
    return (seeded_uniform(seed, split_key) * folds).cast("int")


def assign_contiguous_folds(
    visits: Visits, *total_cols: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return the labelled visits with a ``fold`` column computed by ``contiguous_fold``."""
    labelled_df = materialize(get_labelled_visits(visits, *total_cols))
    return labelled_df.withColumn("fold", contiguous_fold(labelled_df, folds))


def assign_group_folds(
    events: DataFrame,
    shared_accounts: Sequence[str] = (),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign labelled sessions to pseudo-random folds, keeping linked users in the same fold.

    This prevents a person's sessions from leaking across a split. ``shared_accounts`` represent
    many people and never link users. A session with no other user is assigned alone, ungrouped.
    """
    is_shared = F.col("user_id").isin(list(shared_accounts))
    masked_events = events.withColumn("user_id", F.when(~is_shared, F.col("user_id")))
    visits = Visits.of(masked_events, build_visit_rollup(LABEL_MEASURES)).stored()
    sessions = visits.sessions.filter(F.isnotnull(LABEL)).select(*VISIT_KEY)
    sessions_with_groups = salted_join(
        sessions,
        find_linked_user_groups(visits),
        "user_id",
        visits.sample,
        spread_by=["user_session"],
    )
    split_key = F.expr("coalesce(string(group_id), string(user_session))")
    fold = shuffled_fold(folds, seed, split_key)
    return sessions_with_groups.select("user_session", "group_id", fold.alias("fold"))
