"""Filter a large table by a set of keys without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_WORDS = 2**21


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return all ``rows`` whose key is in ``keys_df``, plus all rows of any false-positive keys.

    Each part of ``key`` is a SQL expression valid on both tables; matching is null-safe. The keys
    are broadcast as a Bloom filter of bounded size, so key skew adds no cost. With a million keys,
    the false-positive rate is under 1%.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {_WORDS})"
    bit_index = f"int(pmod({hash_expr}, 64))"
    bloom_filter_df = (
        keys_df.selectExpr(
            f"{word_index} AS _word", f"shiftleft(1L, {bit_index}) AS _bits"
        )
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS _bits"))
    )
    is_bit_set = F.expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return rows.join(F.broadcast(bloom_filter_df), is_bit_set, "left_semi")


def semi_join_by_keys(rows: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return exactly the ``rows`` whose key is in ``keys_df``.

    Only rows that pass ``prefilter_by_keys`` can be shuffled.
    """
    aliases = [f"_key_{index}" for index in range(len(key))]
    key_exprs = [f"{expr} AS {alias}" for expr, alias in zip(key, aliases, strict=True)]
    # Joining on a struct reshuffles the keys, so adaptive query execution can split hot ones.
    distinct_keys_df = (
        keys_df.selectExpr(*key_exprs)
        .distinct()
        .select(F.struct(*aliases).alias("_wanted"))
    )
    join_condition = F.expr(f"struct({', '.join(key_exprs)}) = _wanted")
    return prefilter_by_keys(rows, keys_df, *key).join(
        distinct_keys_df, join_condition, "left_semi"
    )
