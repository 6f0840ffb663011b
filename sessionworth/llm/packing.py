"""Bulk-synchronous best-fit packing of chunks into training sequences (after Ding et al., 2024).

Every chunk longer than half the capacity opens its own sequence. A *gap* is the free space left
in a sequence. The remaining chunks are assigned to gaps in supersteps:

1. Pending chunks and open gaps are range-sorted together by descending size.
2. Conceptually, a scan in that order pushes each gap onto a stack and each chunk pops the top one:
   the smallest gap that fits and was not taken by an earlier chunk. The stack height can be derived
   from a row's rank, so rows are matched by height and no single task scans all of them.
3. Gaps shrink by the size of their assigned chunks. Unmatched chunks go to the next superstep.

To reduce the number of supersteps, a gap that fits the longest pending chunk several times is
offered as a candidate that many times, with the extra candidates used last. New sequences are
opened according to a lower bound on how many are needed. Only counts per size are collected to
the driver.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sessionworth.operators.numbering import number_rows
from sessionworth.operators.small import constant_array
from sessionworth.sources.scratch import materialize


def pack_best_fit(
    chunks_df: DataFrame, capacity: int = 1024, *, slack: float = 0.0005
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    Chunks are contiguous from offset 0, and no sequence exceeds ``capacity``. ``slack`` is the
    fraction of extra sequences, beyond the known lower bound, that may be opened if doing so
    places all pending chunks.

    Existing ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved.
    Every row is a separate chunk, including duplicates, and ties in length are broken by stored
    order. Raises ``ValueError`` if a length is null, less than 1 or greater than ``capacity``.
    """
    input_df = materialize(
        chunks_df.select(
            F.struct("*").alias("row"),
            (2 * F.monotonically_increasing_id()).alias("id"),
        )
    )
    length = F.col("row.length").cast("long")
    opens_sequence = F.coalesce(2 * length > capacity, F.lit(False))
    size = F.when(
        length.between(1, capacity),
        F.when(opens_sequence, capacity - length).otherwise(length),
    )
    pool_df = input_df.select(
        "id", F.coalesce(size, F.lit(-1)).alias("size"), opens_sequence.alias("is_gap")
    )

    assignment_dfs, n_opened = [], 0
    pending_counts, gap_counts = _counts_by_size(pool_df, capacity)
    n_initial = gap_counts.sum()
    while pending_counts.any():
        n_new = _count_sequences_to_open(
            pending_counts, gap_counts, slack * (n_initial + n_opened)
        )
        # A sequence opened by a chunk reuses that chunk's even id, so empty sequences get odd ids.
        new_sequences_df = chunks_df.sparkSession.range(
            2 * n_opened + 1, 2 * (n_opened + n_new), 2
        )
        pool_df = pool_df.filter("size > 0").union(
            new_sequences_df.select("id", F.lit(capacity), F.lit(True))
        )
        gap_counts[capacity] += n_new
        n_opened += n_new

        step_df = materialize(
            _fill_gaps(
                _match_pieces_to_gaps(pool_df, pending_counts, gap_counts), capacity
            )
        )
        assignment_dfs.append(
            step_df.filter(F.isnotnull("offset")).select("id", "sequence_id", "offset")
        )
        pool_df = step_df.filter(F.isnull("offset")).select(*pool_df.columns)
        pending_counts, gap_counts = _counts_by_size(pool_df, capacity)

    packed_df = input_df.filter(opens_sequence).selectExpr(
        "row", "id AS sequence_id", "0L AS offset"
    )
    if assignment_dfs:
        assigned_df = input_df.filter(~opens_sequence).join(
            reduce(DataFrame.union, assignment_dfs), "id"
        )
        packed_df = packed_df.union(assigned_df.select(*packed_df.columns))
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    return packed_df.select(
        row.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_chunks`` rows into ``ids`` and ``pieces`` per sequence."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    token_ids = F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    chunk_metadata = F.transform("members", lambda member: member.dropFields("ids"))
    sequences_df = packed_df.groupBy("sequence_id").agg(members.alias("members"))
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), chunk_metadata.alias("pieces")
    )


def _counts_by_size(pool_df: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of the pending chunks (row 0) and the gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in pool_df.groupBy("is_gap", "size").count().collect():
        if size < 0:
            raise ValueError(f"every length must be between 1 and {capacity}")
        counts[int(is_gap), size] = count
    return counts


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return, for each size, the total count for that size and all larger sizes."""
    return np.cumsum(counts[::-1])[::-1]


def _max_pending_length(pending_counts: np.ndarray) -> int:
    return int(np.flatnonzero(pending_counts)[-1])


def _count_candidate_gaps(
    pending_counts: np.ndarray, gap_counts: np.ndarray
) -> np.ndarray:
    """Count the candidate gaps, including repeats, that fit each chunk size in this superstep."""
    return _reverse_cumsum(
        gap_counts
        * np.maximum(
            np.arange(len(gap_counts)) // _max_pending_length(pending_counts), 1
        )
    )


def _count_sequences_to_open(
    pending_counts: np.ndarray, gap_counts: np.ndarray, max_extra: float
) -> int:
    """Return the number of new sequences to open in this superstep.

    Uses a lower bound based on the volume and count of the chunks at or above each size. If at
    most ``max_extra`` additional sequences would place every pending chunk, returns enough to
    finish instead.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    cumulative_chunks = _reverse_cumsum(pending_counts)
    cumulative_gaps = _reverse_cumsum(gap_counts)
    volume_bound = (
        _reverse_cumsum((pending_counts - gap_counts) * sizes).max() / capacity
    )
    count_bound = max(
        (cumulative_chunks[size] - cumulative_gaps[size::size].sum())
        / (capacity // size)
        for size in np.flatnonzero(pending_counts)
    )
    n_to_finish = (
        cumulative_chunks - _count_candidate_gaps(pending_counts, gap_counts)
    )[1:].max() / (capacity // _max_pending_length(pending_counts))
    lower_bound, n_to_finish = np.ceil(
        [max(0, volume_bound, count_bound), max(0, n_to_finish)]
    )
    return int(n_to_finish if n_to_finish <= lower_bound + max_extra else lower_bound)


def _match_pieces_to_gaps(
    pool_df: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Add a ``gap`` column with each chunk's matched gap, if any. Gap rows reference themselves."""
    n_candidates = F.expr(
        f"if(is_gap, greatest(size div {_max_pending_length(pending_counts)}, 1), 1)"
    )
    exploded_df = pool_df.withColumn(
        "offer", F.explode(F.sequence(F.lit(1), n_candidates))
    )
    ranked_df, _ = number_rows(
        exploded_df, [F.desc("offer"), F.desc("size"), F.desc("is_gap"), "id"]
    )

    def lookup_by_size(totals: np.ndarray) -> Column:
        return F.get(
            constant_array(totals.tolist(), LongType()), F.col("size").cast("int")
        )

    n_popped = F.when(
        F.col("offer") == 1,
        lookup_by_size(_reverse_cumsum(pending_counts) - pending_counts),
    ).otherwise(0)
    stack_height = F.when(F.col("is_gap"), F.col("row_no") - 2 * n_popped).otherwise(
        2 * lookup_by_size(_count_candidate_gaps(pending_counts, gap_counts))
        - F.col("row_no")
        + 1
    )
    # Chunks of equal size all have different stack heights, so the window partitions stay small.
    height_window = Window.partitionBy("height").orderBy("row_no")
    entry = F.struct("id", "size")
    gap = F.when(F.col("is_gap"), entry).otherwise(F.lag(entry).over(height_window))
    return (
        ranked_df.withColumn("height", stack_height)
        .withColumn("gap", gap)
        .filter("offer = 1")
    )


def _fill_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Update gap sizes and assign a ``sequence_id`` and ``offset`` to each matched chunk."""
    running_window = Window.partitionBy("sequence_id").orderBy("row_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_gap, size = F.col("is_gap"), F.col("size")
    used_size = F.sum(F.when(is_gap, 0).otherwise(size))
    return matched_df.withColumn("sequence_id", F.coalesce("gap.id", "id")).select(
        "id",
        F.when(is_gap, size - used_size.over(full_window))
        .otherwise(size)
        .alias("size"),
        "is_gap",
        "sequence_id",
        F.when(
            ~is_gap,
            capacity - F.col("gap.size") + used_size.over(running_window) - size,
        ).alias("offset"),
    )
