"""Session, user and feature tables that are loaded once from a log and updated incrementally.

A delivery is a batch of late events with the same ``delivered_at``. Each table stores mergeable
totals, plus the ids seen so far for exact distinct counts. Applied deliveries are recorded in the
same commit as their rows, so replays and retries after a crash are idempotent. An upsert reads only
the buckets containing the delivery's keys, and writes only the changed rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.features import formulas
from sessionworth.features.table import (
    LAG_FEATURE,
    USER_FEATURES,
    build_feature_rollup,
    build_session_features,
)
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
    count_measure,
)
from sessionworth.features.visits import Visits
from sessionworth.features.vocabulary import event_types
from sessionworth.incremental.reach import TOTALS, RecomputeScope
from sessionworth.operators.concurrency import run_concurrently
from sessionworth.operators.skew import KeySample, salted_join
from sessionworth.operators.small import collect_at_most
from sessionworth.schema import DEFAULT_FUNNEL, EVENT_COLUMNS, LABEL, VISIT_KEY, Funnel
from sessionworth.sources.scratch import temporary_tables
from sessionworth.sources.store import TableStore

_IDS = "ids"
_FEATURES = "features"
_USER_TOTALS = "user_totals"
_USER_SESSIONS = "user_sessions"
_MAX_DELIVERIES = 100_000
_DELIVERY_TIME_SQL = "unix_micros(timestamp(delivered_at))"

_LATE_ROWS = (count_measure("late_rows", "is_late", per_visit=True),)
_USER_TYPE_ROLLUP = Rollup(
    ["user_id", "event_type"], ROWS + PRODUCT_MEASURES, SESSION_COUNT
)
_TYPE_COUNTS_SQL = (
    "collect_list(struct(event_type, event_rows)) FILTER (WHERE event_type IS NOT NULL)"
)
_USER_TYPE_TOTALS = f"if(size({_TYPE_COUNTS_SQL}) > 0, map_from_entries({_TYPE_COUNTS_SQL}), NULL) AS user_type_totals"
_IS_NEW = "own_late_rows = own_event_rows AS is_new"
_MERGE_ACTION = """
    CASE late_rows WHEN 0 THEN 'kept' WHEN event_rows THEN 'inserted' ELSE 'updated' END
    AS merge_action"""


class StoredTable(ABC):
    """A table persisted at ``path``. Instances are stateless, so any process can open it."""

    kind: str

    def __init__(self, spark: SparkSession, path: str, funnel: Funnel = DEFAULT_FUNNEL):
        self._spark = spark
        self._path = path
        self._funnel = funnel

    def load(self, events: DataFrame) -> None:
        """Run the initial load from a labelled log. An existing table is left unchanged."""
        store = self._store(bulk=True)
        if TOTALS not in store:
            with temporary_tables(self._spark):
                self._take_in(store, events.withColumn("is_late", F.lit(False)))
            store.commit(deliveries={})

    def apply(self, late_events: DataFrame, *, together: bool = False) -> int:
        """Upsert pending deliveries, oldest first, and return how many were applied.

        With ``together``, all are applied in a single upsert. If a delivery's rows have changed
        since it was applied, e.g. because it had only partially arrived, ``ValueError`` is raised
        and nothing is written. Resend the missing rows with a new ``delivered_at``.
        """
        store = self._open()
        incoming, applied = (
            _summarize_deliveries(late_events),
            store.progress["deliveries"],
        )
        for timestamp, summary in incoming.items():
            if applied.get(timestamp, summary) != summary:
                delivered_at = datetime.fromtimestamp(int(timestamp) / 1e6, UTC)
                details = (
                    f"{applied[timestamp]['rows']} rows then, {summary['rows']} now"
                )
                raise ValueError(
                    f"the delivery of {delivered_at} has changed since it was applied: {details}"
                )

        pending = [timestamp for timestamp in incoming if timestamp not in applied]
        for batch in (
            [pending]
            if together and pending
            else [[timestamp] for timestamp in pending]
        ):
            events = late_events.filter(
                F.expr(_DELIVERY_TIME_SQL).isin(list(map(int, batch)))
            )
            with temporary_tables(self._spark):
                self._take_in(store, events.withColumn("is_late", F.lit(True)))
            applied |= {timestamp: incoming[timestamp] for timestamp in batch}
            store.commit(deliveries=applied)
        return len(pending)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _rollup(self, store: TableStore) -> Rollup:
        """Return the rollup that defines the table's totals."""

    def _store(self, bulk: bool = False) -> TableStore:
        store = TableStore(self._spark, self._path, bulk=bulk)
        store.claim(kind=self.kind, funnel=list(self._funnel))
        return store

    def _open(self) -> TableStore:
        store = self._store()
        if TOTALS not in store:
            raise FileNotFoundError(f"no table has been loaded at {self._path}")
        return store

    def _take_in(self, store: TableStore, events: DataFrame) -> DataFrame:
        """Merge the events into the stored totals and return the updated totals for their keys."""
        add_ids = partial(self._add_ids, store, events)
        return _upsert_totals(store, TOTALS, self._rollup(store), events, add_ids)

    def _add_ids(self, store: TableStore, events: DataFrame) -> DataFrame:
        """Insert and return the ids not yet included in the distinct counts."""
        rollup = self._rollup(store)
        return store.add_new(_IDS, rollup.ids(events), rollup.id_key)


class SessionTable(StoredTable):
    """Activity metrics, start and end times, and label per session."""

    kind = "sessions"

    def read(self) -> DataFrame:
        totals = self._open().read(TOTALS).filter("user_session IS NOT NULL")
        return totals.withColumns(
            formulas.activity_features() | formulas.mean_label()
        ).selectExpr(
            "user_session",
            "total_events",
            *DIVERSITY_COUNTS,
            "start_time",
            "end_time",
            LABEL,
            _MERGE_ACTION,
        )

    def _rollup(self, store: TableStore) -> Rollup:
        return Rollup(
            ["user_session"],
            ROWS + _LATE_ROWS + PRODUCT_MEASURES + TIME_MEASURES + LABEL_MEASURES,
            DIVERSITY_COUNTS,
        )


class UserTable(StoredTable):
    """Session count, events per session and funnel counts per user."""

    kind = "users"

    def read(self) -> DataFrame:
        totals = self._open().read(TOTALS).filter("user_id IS NOT NULL")
        return totals.withColumns(
            formulas.user_avg_events() | formulas.funnel_counts()
        ).selectExpr(
            "user_id",
            "session_count",
            "product_events",
            "user_avg_events",
            *FUNNEL_COUNTS,
            _MERGE_ACTION,
        )

    def _rollup(self, store: TableStore) -> Rollup:
        measures = ROWS + _LATE_ROWS + PRODUCT_MEASURES + FUNNEL_MEASURES
        return Rollup(["user_id"], measures, SESSION_COUNT, funnel=self._funnel)


class FeatureTable(StoredTable):
    """The full feature table. Its event type vocabulary is fixed at the initial load.

    User features are stored once per user and joined at read time, so a new event for a shared
    account does not rewrite all of that account's rows.
    """

    kind = "features"

    def read(self) -> DataFrame:
        """Return the current features. ``is_new`` flags visits that consist only of late events."""
        store = self._open()
        visit_features = store.read(_FEATURES)
        user_totals = store.read(_USER_TOTALS)
        count_columns = formulas.type_counts(store.progress["event_types"], "user_")
        user_features = (
            _USER_TYPE_ROLLUP.merge(
                user_totals, by=["user_id"], also=[_USER_TYPE_TOTALS]
            )
            .withColumns(formulas.user_avg_events() | count_columns)
            .select("user_id", *USER_FEATURES)
        )
        sample = KeySample.of(store.keys(_FEATURES))
        trailing_columns = [LAG_FEATURE, "is_new"]
        return salted_join(
            visit_features, user_features, "user_id", sample, spread_by=["user_session"]
        ).select(
            *visit_features.drop(*trailing_columns).columns,
            *USER_FEATURES,
            *trailing_columns,
        )

    def _rollup(self, store: TableStore) -> Rollup:
        rollup = build_feature_rollup(
            store.progress["event_types"], labelled=True, funnel=self._funnel
        )
        return replace(rollup, measures=(*rollup.measures, *_LATE_ROWS))

    def _add_ids(self, store: TableStore, events: DataFrame) -> DataFrame:
        if _IDS in store:
            return super()._add_ids(store, events)
        # Co-locating a session's ids improves compression and allows counting before any shuffle.
        rollup = self._rollup(store)
        return store.add_new(
            _IDS, rollup.gathered_ids(events), rollup.id_key, ["user_session"]
        )

    def _take_in(self, store: TableStore, events: DataFrame) -> DataFrame:
        is_initial_load = _FEATURES not in store
        if is_initial_load:
            store.progress["event_types"] = event_types(events)
        user_events = events.filter("user_id IS NOT NULL")

        def insert_new_sessions() -> DataFrame:
            session_events = user_events.filter("user_session IS NOT NULL").select(
                *VISIT_KEY, "event_type"
            )
            visits = session_events.dropDuplicates(list(VISIT_KEY))
            new_visits = store.add_new(
                _USER_SESSIONS, visits, VISIT_KEY, bucket_by=["user_id"]
            )
            return new_visits.withColumn("counted_in", F.lit("session_count"))

        changed_totals, _ = run_concurrently(
            self._spark,
            partial(super()._take_in, store, events),
            partial(
                _upsert_totals,
                store,
                _USER_TOTALS,
                _USER_TYPE_ROLLUP,
                user_events,
                insert_new_sessions,
            ),
        )
        rollup = self._rollup(store)
        if is_initial_load:
            features = build_session_features(
                Visits.from_totals(changed_totals, rollup), [_IS_NEW]
            )
        else:
            features = RecomputeScope(store, rollup, changed_totals).session_features(
                _USER_SESSIONS, [_IS_NEW]
            )
        store.upsert(_FEATURES, features, VISIT_KEY)
        return changed_totals


def _upsert_totals(
    store: TableStore,
    table: str,
    rollup: Rollup,
    events: DataFrame,
    add_ids: Callable[[], DataFrame],
) -> DataFrame:
    """Upsert the totals for the events' keys. ``add_ids`` inserts and returns any new ids."""
    new_ids, existing_totals = run_concurrently(
        events.sparkSession,
        add_ids,
        lambda: store.lookup(table, events, *rollup.keys) if table in store else None,
    )
    increments = rollup.increments(events, new_ids)
    merged_totals = rollup.merge(
        increments
        if existing_totals is None
        else existing_totals.unionByName(increments)
    )
    return store.upsert(table, merged_totals, rollup.keys)


def _summarize_deliveries(late_events: DataFrame) -> dict[str, dict[str, int]]:
    """Return each delivery's row count and checksum, keyed by epoch microseconds, oldest first."""
    columns = [name for name in (*EVENT_COLUMNS, LABEL) if name in late_events.columns]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    summary_df = late_events.groupBy(F.expr(_DELIVERY_TIME_SQL)).agg(
        F.count("*"), F.sum(row_hash)
    )
    deliveries = collect_at_most(summary_df, _MAX_DELIVERIES, "deliveries")
    if any(timestamp is None for timestamp, _, _ in deliveries):
        raise ValueError("every late event needs a delivered_at")
    return {
        str(timestamp): {"rows": row_count, "checksum": int(checksum)}
        for timestamp, row_count, checksum in sorted(deliveries)
    }
