"""Event log schema and constants shared across the library."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "user_id",
    "user_session",
)
LABEL = "session_value"
EVENT_SCHEMA = ", ".join(
    [*(f"{name} string" for name in EVENT_COLUMNS), f"{LABEL} double"]
)

# A visit is one user's activity within one session. Feature tables have one row per visit.
VISIT_KEY = ("user_session", "user_id")

BASE_MODELS = ("leaf_capped", "subsampled", "regularized")


class Funnel(NamedTuple):
    """The ``event_type`` values for the three purchase funnel stages, matched exactly."""

    view: str = "view"
    add_to_cart: str = "add_to_cart"
    buy: str = "buy"


DEFAULT_FUNNEL = Funnel()


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"{source} lacks the required column(s): {', '.join(self.missing)}"
        )


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` for ``source`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)
