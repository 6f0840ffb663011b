"""Approximate aggregates that trade a small, known error for bounded state per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimate_distinct_count(column: str, lg_nom_entries: int = 14) -> Column:
    """Estimate the number of distinct non-null values per group with a Theta sketch.

    The count is exact up to ``2**lg_nom_entries`` values, with a relative standard error of about
    ``2**(-lg_nom_entries / 2)`` above that. Sketches start small, so millions of small groups stay
    cheap, and the estimate is independent of duplicates and row order. Values are hashed first
    because the sketch would otherwise ignore empty strings.
    """
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, lg_nom_entries))
