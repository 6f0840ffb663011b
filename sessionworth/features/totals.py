"""Mergeable event aggregates: sums, minima and maxima.

Every feature is derived from these totals. Because they are mergeable, one definition covers batch
processing, streaming state and late-arriving data, and hot keys are pre-aggregated before shuffles.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.functions.numbers import finite_or_null
from sessionworth.functions.times import event_timestamp
from sessionworth.operators.distinct import collect_id_sets, deduplicate_by_key
from sessionworth.operators.skew import KeySample
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, Funnel


class Measure(NamedTuple):
    """A per-event SQL expression and the aggregate function that merges its values.

    Besides the log's columns, ``per_event`` may use ``_instant``, ``_label`` and ``_funnel_step``.
    A ``per_visit`` measure is retained at the visit level as well as the session level.
    """

    name: str
    per_event: str
    merge: str = "sum"
    per_visit: bool = False


def count_measure(name: str, condition: str, per_visit: bool = False) -> Measure:
    """Create a measure that counts events matching a SQL condition."""
    return Measure(name, f"if({condition}, 1L, 0L)", per_visit=per_visit)


def own(name: str) -> str:
    """Return the visit-level column name for a ``per_visit`` measure."""
    return f"own_{name}"


FUNNEL_COUNTS = tuple(f"{step}_count" for step in Funnel._fields)

ROWS = (Measure("event_rows", "1L", per_visit=True),)
PRODUCT_MEASURES = (
    count_measure("product_events", "product_id IS NOT NULL", per_visit=True),
)
FUNNEL_MEASURES = (
    count_measure("typed_events", "event_type IS NOT NULL"),
    *(
        count_measure(name, f"_funnel_step = {step}")
        for step, name in enumerate(FUNNEL_COUNTS, 1)
    ),
)
TIME_MEASURES = (
    Measure("start_time", "_instant", "min"),
    Measure("end_time", "_instant", "max"),
)
LABEL_MEASURES = (
    count_measure("labelled_events", "_label IS NOT NULL"),
    Measure("label_sum", "_label"),
    Measure("min_value", "_label", "min"),
    Measure("max_value", "_label", "max"),
)

# Exact distinct counts, mapping each output column to the id column it counts.
DIVERSITY_COUNTS = {"unique_products": "product_id", "unique_categories": "category_id"}
SESSION_COUNT = {"session_count": "user_session"}


@dataclass(frozen=True)
class Rollup:
    """Aggregates to compute, grouped by ``keys``. Ids are deduplicated within the first key.

    Grouping by ``event_type`` produces a row per type rather than a column, so the plan's width is
    independent of vocabulary size. ``event_types`` lists the types included in the features.
    """

    keys: Sequence[str]
    measures: Sequence[Measure]
    distinct: Mapping[str, str] = field(default_factory=dict)
    event_types: Sequence[str] = ()
    funnel: Funnel = DEFAULT_FUNNEL

    @property
    def id_key(self) -> list[str]:
        """The columns that uniquely identify a row returned by ``ids``."""
        return [self.keys[0], "counted_in", "id"]

    def has(self, measures: Sequence[Measure]) -> bool:
        """Return whether this rollup includes all the given measures."""
        return set(measures) <= set(self.measures)

    def per_event(self, events: DataFrame, *also: str) -> DataFrame:
        """Select each event's keys, the columns in ``also``, and its value for every measure."""
        helper_builders: dict[str, Callable[[], Column]] = {
            "_instant": lambda: event_timestamp(events),
            "_label": lambda: finite_or_null(F.expr(f"try_cast({LABEL} AS double)")),
            "_funnel_step": lambda: F.array_position(
                F.lit(list(self.funnel)), F.col("event_type")
            ),
        }
        helper_cols = {
            name: build()
            for name, build in helper_builders.items()
            if any(name in measure.per_event for measure in self.measures)
        }
        measure_exprs = (
            f"{measure.per_event} AS {measure.name}" for measure in self.measures
        )
        return events.withColumns(helper_cols).selectExpr(
            *self.keys, *also, *measure_exprs
        )

    def total(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one row per key, including null keys."""
        distinct_exprs = [
            f"count(DISTINCT {column}) AS {name}"
            for name, column in self.distinct.items()
        ]
        per_event_df = self.per_event(events, *self.distinct.values())
        return per_event_df.groupBy(*self.keys).agg(
            *map(F.expr, self._merges() + distinct_exprs)
        )

    def ids(self, events: DataFrame) -> DataFrame:
        """Return deduplicated ids for the distinct counts, each with one source event's keys."""
        stack_args = ", ".join(
            f"'{name}', string({column})" for name, column in self.distinct.items()
        )
        stack_sql = f"stack({len(self.distinct)}, {stack_args}) AS (counted_in, id)"
        not_null_sql = f"{self.keys[0]} IS NOT NULL AND id IS NOT NULL"
        return deduplicate_by_key(
            events.selectExpr(*self.keys, stack_sql).filter(not_null_sql), self.id_key
        )

    def gathered_ids(self, events: DataFrame) -> DataFrame:
        """Compute ``ids`` for a full log, shuffling one set per first key instead of single ids.

        The remaining keys come from an arbitrary event with the same first key.
        """
        first_key, *other_keys = self.keys
        id_sets_df = collect_id_sets(
            events,
            first_key,
            self.distinct,
            KeySample.of(events.select(first_key)),
            other_keys,
        )
        stack_args = ", ".join(
            f"'{name}', CAST({name} AS array<string>)" for name in self.distinct
        )
        stack_sql = f"stack({len(self.distinct)}, {stack_args}) AS (counted_in, ids)"
        return id_sets_df.selectExpr(*self.keys, stack_sql).selectExpr(
            *self.keys, "counted_in", "explode(ids) AS id"
        )

    def increments(self, events: DataFrame, new_ids: DataFrame | None) -> DataFrame:
        """Build incremental rows to merge into existing totals.

        ``new_ids`` holds the previously unseen rows of ``ids``. Each increments its distinct count
        by one, so distinct counts can be merged as ordinary sums.
        """
        per_event_df = self.per_event(events)
        if new_ids is None:
            return per_event_df
        increment_exprs = (
            f"if(counted_in = '{name}', 1L, 0L) AS {name}" for name in self.distinct
        )
        return per_event_df.selectExpr(
            "*", *(f"0L AS {name}" for name in self.distinct)
        ).unionByName(
            new_ids.selectExpr(*self.keys, *increment_exprs), allowMissingColumns=True
        )

    def merge(
        self,
        totals: DataFrame,
        by: Sequence[str] | None = None,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Merge partial totals per key, or per coarser key ``by``; ``also`` adds SQL aggregates."""
        agg_exprs = [
            *self._merges(),
            *(f"sum({name}) AS {name}" for name in self.distinct),
            *also,
        ]
        return totals.groupBy(*(self.keys if by is None else by)).agg(
            *map(F.expr, agg_exprs)
        )

    def _merges(self) -> list[str]:
        return [
            f"{measure.merge}({measure.name}) AS {measure.name}"
            for measure in self.measures
        ]


def aggregate_totals(
    events: DataFrame,
    key: str,
    measures: Sequence[Measure],
    distinct: Mapping[str, str] | None = None,
    funnel: Funnel = DEFAULT_FUNNEL,
) -> DataFrame:
    """Aggregate events by non-null ``key``. Nulls in other key columns do not exclude an event."""
    rollup = Rollup([key], measures, distinct or {}, funnel=funnel)
    return rollup.total(events.filter(F.isnotnull(key)))
