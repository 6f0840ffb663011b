"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionworth.operators.components import connected_components
from sessionworth.operators.concurrency import map_concurrently
from sessionworth.operators.distinct import partial_distinct_counts, deduplicate_by_key
from sessionworth.operators.key_filter import prefilter_by_keys
from sessionworth.operators.least_squares import (
    fit_least_squares,
    cross_validation_errors,
    compute_group_moments,
)
from sessionworth.operators.medians import exact_medians
from sessionworth.operators.numbering import number_rows
from sessionworth.operators.skew import KeySample, salted_join
from sessionworth.operators.small import collect_at_most, create_small_dataframe
from sessionworth.operators.windows import (
    RANGE_ID,
    over_preceding_rows,
    over_all_rows,
    assign_range_ids,
    add_window_summaries,
)
from tests.comparing import assert_same_rows, index_by_key


def make_skewed_df(spark, num_rows):
    """Return a DataFrame where a third of the keys are 'hot' and a sixth are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id DIV 10) END AS key"
    return spark.range(0, num_rows, numPartitions=8).selectExpr("id", key_expr)


def max_group_size(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("is_split", [False, True])
def test_window_summaries_match_brute_force(crowded, is_split):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["", "", "", "a", "b", None]
    rows = [
        (rng.choice(keys), position, rng.randrange(99) if rng.random() < 0.06 else None)
        for position in [None, *range(600)]
    ]
    df = create_small_dataframe(
        crowded, rng.sample(rows, len(rows)), "key string, place int, value bigint"
    )
    sample = KeySample.of(df) if is_split else KeySample()
    assert set(sample.hot_keys(["key"])) >= ({("hot",), ("",)} if is_split else set())
    summaries = {
        name: over_preceding_rows(name, "value")
        for name in ("last", "sum", "min", "max")
    }
    summaries["total"] = over_all_rows("sum", "value")
    result_df = add_window_summaries(df, ["key"], ["place"], summaries, sample)

    actual = index_by_key(result_df, "place")
    seen = defaultdict(list)
    for key, position, value in rows:
        preceding = seen[key] or [None]
        values = [v for k, _, v in rows if k == key and v is not None]
        total = sum(values) if values else None
        expected = [
            preceding[-1],
            sum(seen[key]),
            min(preceding),
            max(preceding),
            total,
        ]
        assert list(actual[position].values())[3:] == (
            [None] * 5 if key is None else expected
        )
        seen[key] += [] if value is None else [value]


def test_hot_key_is_split_into_small_ranges(crowded):
    df = make_skewed_df(crowded, 60_000)
    sample = KeySample.of(df)
    ranges_df = assign_range_ids(
        df.dropna(), ["key", "id"], sample.cuts(["key"], ["id"])
    )
    assert len(sample.rows) < 1_000
    assert max_group_size(ranges_df, "key", RANGE_ID) < 60_000 / 8


def test_running_sum_is_correct_across_thousands_of_range_boundaries(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id")
    sample = KeySample(df.collect(), per_piece=2)
    result_df = add_window_summaries(
        df, ["key"], ["id"], {"before": over_preceding_rows("sum", "1")}, sample
    )
    assert result_df.filter("before = id").count() == 20_000


def test_small_tables_are_not_sampled(spark):
    assert KeySample.of(make_skewed_df(spark, 1_000)).table_is_small


def test_salted_join_matches_left_join_and_distributes_hot_keys(crowded):
    df = make_skewed_df(crowded, 6_000)
    lookup_df = df.filter("key NOT LIKE '%7'").groupBy("key").count()
    joined_df = salted_join(df, lookup_df, "key", KeySample.of(df), spread_by=["id"])
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    partitions_per_key = Counter(
        key for key, _ in set(joined_df.select("key", F.spark_partition_id()).collect())
    )
    assert partitions_per_key["hot"] > 1 and partitions_per_key[None] > 1


def test_row_numbers_are_consecutive_with_duplicate_rows(crowded):
    numbered_df, count = number_rows(
        make_skewed_df(crowded, 3_000).drop("id"), [F.asc_nulls_last("key")]
    )
    row_numbers, keys = zip(*sorted(numbered_df.collect()), strict=True)
    assert count == 3_000 and row_numbers == tuple(range(1, 3_001))
    assert list(keys) == sorted(keys, key=lambda key: (key is None, key))


@pytest.mark.parametrize("count", [1, 4, 301])
def test_exact_medians_match_statistics_median(crowded, count):
    rng = random.Random(count)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(count)],
        "lumpy": [float(rng.choice([0, 0, 0, 1, 9])) for _ in range(count)],
        "halves": [float(i % 2) for i in range(count)],
        "gappy": [None if i % 3 == 1 else rng.random() for i in range(count)],
        "absent": [None] * count,
    }
    ddl = ", ".join(f"{name} double" for name in columns)
    df = create_small_dataframe(crowded, zip(*columns.values(), strict=True), ddl)
    actual = {
        name: stats for name, *stats in exact_medians(df, list(columns)).collect()
    }
    for name, values in columns.items():
        non_null_values = [value for value in values if value is not None]
        median = statistics.median(non_null_values) if non_null_values else None
        assert actual[name] == [
            len(non_null_values),
            count - len(non_null_values),
            median,
        ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(400)]
    star_edges = [("s", f"s{i}") for i in range(200)]
    other_edges = [("p1", "p2"), ("p2", "p1"), ("alone", "alone"), ("lost", None)]
    edges_df = create_small_dataframe(
        spark, chain_edges + star_edges + other_edges, "node string, neighbour string"
    )
    component_sizes = Counter(
        (node[0], root) for node, root in connected_components(edges_df).collect()
    )
    assert sorted(
        (prefix, root[0], size) for (prefix, root), size in component_sizes.items()
    ) == [
        ("c", "c", 401),
        ("p", "p", 2),
        ("s", "s", 201),
    ]


def test_streaming_deduplication_drops_hot_key_duplicates_before_shuffle(
    spark, tmp_path
):
    df = make_skewed_df(spark, 30_000)
    df.write.parquet(f"{tmp_path}/in")
    deduplicated_df = deduplicate_by_key(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"), ["key"]
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()

    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        output_df.intersectAll(df).select("key"), df.select("key").distinct()
    )
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 100


def test_partial_distinct_counts_split_hot_key_and_sum_to_exact_counts(crowded):
    df = make_skewed_df(crowded, 6_000).selectExpr(
        "key", "string(id % 1000) AS item", "if(id % 20 < 10, NULL, id % 700) AS shelf"
    )
    sample = KeySample.of_counted(df.groupBy("key").count(), "key", "count")
    partials_df = partial_distinct_counts(
        df, "key", {"items": "item", "shelves": "shelf"}, sample
    )
    totals_df = partials_df.groupBy("key").agg(
        F.sum("items").alias("a"), F.sum("shelves").alias("b")
    )
    count_exprs = F.count_distinct("item").alias("a"), F.count_distinct("shelf").alias(
        "b"
    )
    assert_same_rows(
        totals_df, df.filter("key IS NOT NULL").groupBy("key").agg(*count_exprs)
    )
    assert max(partials_df.agg(F.max("items"), F.max("shelves")).first()) < 250


def test_prefilter_keeps_all_rows_with_matching_keys(spark):
    df = make_skewed_df(spark, 3_000)
    keys_df = create_small_dataframe(
        spark, [("hot",), (None,), ("17",), ("absent",)], "key string"
    )
    expected_df = df.filter("key IS NULL OR key IN ('hot', '17')")
    assert_same_rows(prefilter_by_keys(df, keys_df, "key"), expected_df)


@pytest.mark.parametrize(
    "mix",
    [(0, 0, 1, 0), (1, 0, 0, 0), (2, -1, 0, 1), (0, 0, 0, 0.1)],
    ids=["independent", "identical", "combined", "constant"],
)
def test_least_squares_returns_minimum_norm_solution(spark, mix):
    a, b, c, noise = np.random.default_rng(0).normal(50, 5, (4, 40))
    third_feature = mix[0] * a + mix[1] * b + mix[2] * c + mix[3]
    x = np.column_stack([a, b, third_feature])
    y = 3 * a - b + noise
    df = create_small_dataframe(
        spark, np.column_stack([x, y]), "a double, b double, c double, y double"
    )
    model = fit_least_squares(df, "abc", "y")
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    assert list(model.weights.values()) == pytest.approx(weights, abs=1e-9)
    assert model.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ weights)


def test_least_squares_handles_very_different_feature_scales(spark):
    df = spark.range(50).selectExpr("1e9 * sin(id) AS a", "1e-6 * cos(id) AS b")
    model = fit_least_squares(
        df.selectExpr("*", "1 + a / 1e9 + b * 2e6 AS y"), "ab", "y"
    )
    assert [model.intercept, *model.weights.values()] == pytest.approx([1, 1e-9, 2e6])


def test_cross_validation_errors_match_per_fold_refit(spark):
    x, y = np.random.default_rng(1).normal(size=(2, 30))
    folds = np.arange(30) ** 2 % 7
    df = create_small_dataframe(
        spark, zip(folds, x, y, strict=True), "fold bigint, x double, y double"
    )
    expected = {}
    for fold in set(folds.tolist()):
        coefficients = np.polyfit(x[folds != fold], y[folds != fold], 1)
        expected[fold] = np.mean((np.polyval(coefficients, x) - y)[folds == fold] ** 2)
    assert cross_validation_errors(
        compute_group_moments(df, "fold", ["x"], "y")
    ) == pytest.approx(expected)
    assert (
        cross_validation_errors(
            compute_group_moments(df.filter("fold = 0"), "fold", ["x"], "y")
        )
        == {}
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, abs, range(0, -20, -1)) == list(range(20))
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [2, 1, 0])
