"""Preprocessing fitted on a training log so that later logs produce consistent model input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.features.history import build_labelled_history
from sessionworth.features.table import (
    LIST_FEATURES,
    Lag,
    feature_columns,
    feature_names,
    build_feature_rollup,
    build_feature_table,
    summarize,
)
from sessionworth.features.totals import Rollup
from sessionworth.features.visits import Visits
from sessionworth.operators.medians import exact_medians
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, Funnel
from sessionworth.sources.files import read_json, write_json
from sessionworth.sources.scratch import materialize

# Features whose missing values are imputed with the training median.
FILLED_FEATURES = (
    "session_duration_sec",
    "events_per_sec",
    "view_to_cart_rate",
    "cart_to_buy_rate",
    "product_diversity",
    "category_diversity",
    "user_avg_events",
    "prev_session_value",
)

# MLlib does not accept missing values. This sentinel is below every count and calendar value,
# so a single tree split can isolate it.
MISSING_VALUE = -1


@dataclass(frozen=True)
class Preparation:
    """Fitted event types, medians and column order, plus the history for ``Lag.TIME``."""

    event_types: Sequence[str]
    funnel: Funnel
    lag: Lag
    medians: Mapping[str, float | None]
    history: DataFrame | None = None

    @classmethod
    def fit(cls, visits: Visits, lag: Lag = Lag.ID) -> tuple["Preparation", DataFrame]:
        """Fit on training visits and also return their materialized, unimputed features."""
        history = None
        if lag == Lag.TIME:
            visits = visits.stored()
            history = build_labelled_history(visits)
        features = materialize(build_feature_table(visits, lag))
        impute_cols = [name for name in FILLED_FEATURES if name in features.columns]
        median_rows = exact_medians(
            features, impute_cols, visits.sample.table_is_small
        ).collect()
        medians = dict.fromkeys(impute_cols) | {
            row.feature: row.median_value for row in median_rows
        }
        return (
            cls(visits.rollup.event_types, visits.rollup.funnel, lag, medians, history),
            features,
        )

    @property
    def feature_names(self) -> list[str]:
        """The name of each element in the feature array built by ``matrix``."""
        return feature_names(self.event_types, self.lag)

    @property
    def rollup(self) -> Rollup:
        """The rollup used to aggregate a log for scoring. It never includes labels."""
        return build_feature_rollup(
            self.event_types, labelled=False, funnel=self.funnel
        )

    def summarize(self, events: DataFrame) -> Visits:
        """Aggregate by the training event types. Unseen types are dropped; missing ones get 0."""
        return Visits.of(events, self.rollup)

    def features(self, visits: Visits, extra_exprs: Sequence[str] = ()) -> DataFrame:
        """Build unimputed features for scoring; see ``build_feature_table``."""
        return build_feature_table(visits, self.lag, self.history, extra_exprs)

    def fill(self, features: DataFrame) -> DataFrame:
        """Impute missing values with the training medians, then apply log1p to the duration."""
        fill_values = {
            name: median for name, median in self.medians.items() if median is not None
        }
        imputed_df = features.fillna(fill_values) if fill_values else features
        return imputed_df.withColumn(
            "session_duration_sec", F.log1p("session_duration_sec")
        )

    def matrix(self, features: DataFrame) -> DataFrame:
        """Impute and assemble features into one numeric array per visit, keeping other columns."""
        missing_array_sql = f"array_repeat({MISSING_VALUE}, {len(self.event_types)})"
        arrays_sql = ", ".join(
            (
                f"CAST(coalesce({name}, {missing_array_sql}) AS array<double>)"
                if name in LIST_FEATURES
                else f"array(double(coalesce({name}, {MISSING_VALUE})))"
            )
            for name in feature_columns(self.lag)
        )
        other_cols = [
            name for name in features.columns if name not in feature_columns(self.lag)
        ]
        return self.fill(features).selectExpr(
            *other_cols, f"concat({arrays_sql}) AS features"
        )

    def labelled_matrix(self, features: DataFrame) -> DataFrame:
        """Build the training ``matrix`` from rows with a non-null label."""
        return self.matrix(features.filter(f"{LABEL} IS NOT NULL"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all state required for scoring to the directory ``path``."""
        if self.history is not None:
            self.history.write.parquet(f"{path}/history")
        state = {
            "event_types": list(self.event_types),
            "funnel": self.funnel._asdict(),
            "lag": self.lag,
            "medians": self.medians,
            "feature_order": self.feature_names,
        }
        write_json(spark, f"{path}/preparation.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load state written by ``save``. Raise ``ValueError`` if the feature order has changed."""
        state = read_json(spark, f"{path}/preparation.json")
        lag = Lag(state["lag"])
        history = spark.read.parquet(f"{path}/history") if lag == Lag.TIME else None
        funnel = Funnel(**state["funnel"])
        preparation = cls(state["event_types"], funnel, lag, state["medians"], history)
        if preparation.feature_names != state["feature_order"]:
            raise ValueError(
                f"{path} was saved with another feature order; train it again"
            )
        return preparation


def prepare_logs(
    train: DataFrame,
    test: DataFrame,
    lag: Lag = Lag.ID,
    funnel: Funnel = DEFAULT_FUNNEL,
) -> tuple[Preparation, DataFrame, DataFrame]:
    """Return the preparation fitted on ``train`` and aligned, unimputed features for both logs."""
    preparation, train_features = Preparation.fit(summarize(train, funnel), lag)
    return (
        preparation,
        train_features,
        preparation.features(preparation.summarize(test)),
    )


def build_training_matrix(
    train: DataFrame, lag: Lag = Lag.ID, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Build the labelled feature matrix for a log, imputed with its own medians."""
    preparation, features = Preparation.fit(summarize(train, funnel), lag)
    return preparation.labelled_matrix(features)
