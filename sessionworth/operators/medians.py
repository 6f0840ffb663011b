"""Exact and approximate medians computed for multiple columns at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.operators.skew import KeySample
from sessionworth.operators.windows import (
    over_preceding_rows,
    over_all_rows,
    add_window_summaries,
)
from sessionworth.sources.scratch import materialize


def exact_medians(
    df: DataFrame, columns: Sequence[str], is_small: bool = False
) -> DataFrame:
    """Return ``(feature, present_rows, missing_rows, median_value)`` for each column.

    ``df`` must not be empty. Nulls are ignored and the two middle values are averaged. The
    built-in ``median`` collects all distinct values in one task, so this locates the median from
    cumulative value counts instead. Set ``is_small`` to skip skew handling when the row count is
    already known to be small.
    """
    stack_args = ", ".join(
        f"{index}, double({name})" for index, name in enumerate(columns)
    )
    value_counts = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_no, value)")
        .groupBy("column_no", "value")
        .agg(
            F.expr("count(value) AS present"),
            F.expr("count_if(value IS NULL) AS missing"),
        )
    )
    sample = KeySample()
    if not is_small:
        value_counts = materialize(value_counts)
        sample = KeySample.of(value_counts)
    summaries = {
        "below": over_preceding_rows("sum", "present"),
        "present_rows": over_all_rows("sum", "present"),
        "missing_rows": over_all_rows("sum", "missing"),
    }
    return (
        add_window_summaries(value_counts, ["column_no"], ["value"], summaries, sample)
        .filter("present_rows BETWEEN 2 * below AND 2 * (below + present)")
        .withColumn("feature", F.get(F.lit(list(columns)), "column_no"))
        .groupBy("feature", "present_rows", "missing_rows")
        .agg(F.expr("min(value) / 2 + max(value) / 2 AS median_value"))
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return ``(feature, present_rows, median_value)`` for each column, with estimated medians.

    Uses a single pass and one fixed-size quantile sketch per column.
    """
    accuracy = round(1 / rank_error)
    summary_exprs = ", ".join(
        f"named_struct('feature', '{name}', 'present_rows', count({name}), "
        f"'median_value', percentile_approx(double({name}), 0.5, {accuracy}))"
        for name in columns
    )
    return df.selectExpr(f"array({summary_exprs}) AS summaries").selectExpr(
        "inline(summaries)"
    )
