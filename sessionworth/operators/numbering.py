"""Consecutive, globally ordered row numbers without an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sessionworth.operators.small import constant_array
from sessionworth.sources.scratch import materialize


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based ``row_no`` in the given order, along with the row count.

    Rows are range-partitioned, sorted and materialized, then each partition is offset by the
    total size of the preceding ones. Ties are broken by source partition ID so that a large group
    of equal rows does not end up in a single partition.
    """
    partitioned_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS _place",
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    row_no = F.get(constant_array(offsets, LongType()), "_range") + F.col("_place")
    return partitioned_df.select(row_no.alias("row_no"), *df.columns), sum(
        sizes.values()
    )
