"""Skew-tolerant window aggregates per key (totals, running sums, previous values).

A standard window processes all rows of a key in one task. Here a hot key is split into contiguous
ranges. Each range is windowed independently, then combined with the partial aggregates of the
key's other ranges. There is one aggregate row per range and the number of ranges is bounded, so
those rows can be broadcast.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.operators.skew import KeySample
from sessionworth.operators.small import constant_array

RANGE_ID = "_run"

# SQL templates that merge a range's running aggregate with the aggregate of all preceding ranges.
_CARRY_OVER_SQL = {
    "sum": "coalesce({within}, 0) + coalesce({carried}, 0)",
    "min": "least({within}, {carried})",
    "max": "greatest({within}, {carried})",
    "last": "coalesce({within}, {carried})",
}


class WindowSummary(NamedTuple):
    """The ``sum``, ``min``, ``max`` or ``last`` of the non-null values of an SQL expression."""

    function: str
    value: str
    earlier_only: bool

    def windowed(self, window_spec: str) -> str:
        """Return the SQL window expression over ``window_spec``."""
        frame_end = "1 PRECEDING" if self.earlier_only else "UNBOUNDED FOLLOWING"
        nulls_clause = " IGNORE NULLS" if self.function == "last" else ""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return (
            f"{self.function}({self.value}){nulls_clause} OVER ({window_spec} {frame})"
        )

    def aggregated(self, order_cols: Sequence[str]) -> str:
        """Return the SQL aggregate expression for an entire range."""
        if self.function != "last":
            return f"{self.function}({self.value})"
        sort_key = f"struct({', '.join(order_cols)})"
        return (
            f"max_by({self.value}, {sort_key}) FILTER (WHERE {self.value} IS NOT NULL)"
        )

    def corrected(self, range_expr: str, carry_over_expr: str) -> str:
        """Return SQL that merges the within-range result with the key's cross-range aggregate."""
        if self.earlier_only:
            return _CARRY_OVER_SQL[self.function].format(
                within=range_expr, carried=carry_over_expr
            )
        return f"coalesce({carry_over_expr}, {range_expr})"


def over_all_rows(function: str, value: str) -> WindowSummary:
    """Define an aggregate over all rows of a key."""
    return WindowSummary(function, value, earlier_only=False)


def over_preceding_rows(function: str, value: str) -> WindowSummary:
    """Define an aggregate over a key's rows before the current row. An empty frame sums to 0."""
    return WindowSummary(function, value, earlier_only=True)


def add_window_summaries(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    summaries: Mapping[str, WindowSummary],
    sample: KeySample,
) -> DataFrame:
    """Add or replace one column per summary, with a single shuffle of the rows.

    Within each key, rows are sorted by ``order_cols`` ascending, nulls first, and hot keys are
    split into ranges in that order. Key and order columns must be numeric or string. Rows with a
    null key belong to no group and get null results. If the sample contains a hot key, ``df`` is
    scanned twice and should be materialized first.
    """
    boundaries = sample.cuts(key_cols, order_cols)
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    ranged_df = assign_range_ids(df, [*key_cols, *order_cols], boundaries)
    salted_df = ranged_df.withColumn(
        RANGE_ID, F.expr(f"if({has_key}, {RANGE_ID}, hash({', '.join(order_cols)}))")
    )
    windowed_df = _apply_window(salted_df, [*key_cols, RANGE_ID], order_cols, summaries)
    if boundaries:
        join_condition = " AND ".join(
            f"{name} = _carried.{name}" for name in [*key_cols, RANGE_ID]
        )
        carry_over_df = F.broadcast(
            _carried(ranged_df, key_cols, order_cols, summaries, boundaries)
        )
        windowed_df = windowed_df.join(carry_over_df, F.expr(join_condition), "left")

    result_exprs = {
        name: summary.corrected(
            f"_w_{name}", f"_carried._w_{name}" if boundaries else "NULL"
        )
        for name, summary in summaries.items()
    }
    return windowed_df.selectExpr(
        *(name for name in df.columns if name not in summaries),
        *(
            f"if({has_key}, {expr}, NULL) AS {name}"
            for name, expr in result_exprs.items()
        ),
    )


def assign_range_ids(
    df: DataFrame, columns: Sequence[str], boundaries: Sequence[tuple]
) -> DataFrame:
    """Add ``RANGE_ID``, the number of ascending ``boundaries`` at or before each row.

    Uses a binary search expressed as a single ``F.aggregate``. If it were unrolled into columns,
    optimizer inlining would make the expression grow exponentially.
    """
    if not boundaries:
        return df.withColumn(RANGE_ID, F.lit(0))
    records = [dict(zip(columns, boundary, strict=True)) for boundary in boundaries]
    boundary_array = constant_array(records, df.select(*columns).schema)
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance_search(range_id: Column, step: Column) -> Column:
        boundary_reached = F.try_element_at(
            boundary_array, range_id + step
        ) <= F.struct(*columns)
        return F.when(boundary_reached, range_id + step).otherwise(range_id)

    return df.withColumn(RANGE_ID, F.aggregate(F.lit(steps), F.lit(0), advance_search))


def _apply_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    summaries: Mapping[str, WindowSummary],
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(key_cols)}"
    if any(
        summary.earlier_only or summary.function == "last"
        for summary in summaries.values()
    ):
        window_spec += f" ORDER BY {', '.join(order_cols)}"
    exprs = (
        f"{summary.windowed(window_spec)} AS _w_{name}"
        for name, summary in summaries.items()
    )
    return df.selectExpr("*", *exprs)


def _carried(
    ranged_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    summaries: Mapping[str, WindowSummary],
    boundaries: Sequence[tuple],
) -> DataFrame:
    """Compute the cross-range aggregates for each range of a split key.

    The size of the result is bounded by ``boundaries``.
    """
    for index, name in enumerate(key_cols):
        ranged_df = ranged_df.filter(
            F.col(name).isin(sorted({boundary[index] for boundary in boundaries}))
        )
    agg_exprs = (
        F.expr(f"{summary.aggregated(order_cols)} AS {name}")
        for name, summary in summaries.items()
    )
    per_range_df = ranged_df.groupBy(*key_cols, RANGE_ID).agg(*agg_exprs)
    range_summaries = {
        name: summary._replace(value=name) for name, summary in summaries.items()
    }
    return _apply_window(
        per_range_df, key_cols, [RANGE_ID], range_summaries
    ).selectExpr("struct(*) AS _carried")
