from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boursekit.operators.components import connected_components
from boursekit.operators.pagerank import bipartite_pagerank
from boursekit.operators.ranking import (
    asc_nulls_last,
    top_and_bottom_k,
    get_latest_per_key,
    number_rows,
)
from boursekit.operators.rows import (
    get_max_literal,
    filter_to_latest,
    split_by_bloom_filter,
)
from boursekit.operators.series import (
    collect_date_axis,
    compute_principal_components,
    to_series,
)
from boursekit.operators.similarity import find_correlated_pairs, count_set_overlaps
from boursekit.operators.temporal import asof_join, with_previous_value
from tests.comparison import assert_same_rows, rows_of
from tests.samples import utc


def create_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def matrix_to_series(spark, matrix):
    rows, days = np.indices(matrix.shape).reshape(2, -1)
    long_df = create_dataframe(
        spark,
        name=[f"s{row:03}" for row in rows],
        day=days.astype("datetime64[D]"),
        value=matrix.ravel(),
    )
    return to_series(long_df, "name", "day", "value")


def test_filter_to_latest_is_empty_when_all_values_are_null(spark):
    assert rows_of(
        filter_to_latest(create_dataframe(spark, day=[1, 2, 2, None]), "day")
    ) == [(2,), (2,)]
    assert (
        rows_of(
            filter_to_latest(
                create_dataframe(spark, day=pa.array([None], pa.int32())), "day"
            )
        )
        == []
    )


def test_max_literal_is_exact_during_dst_overlap(spark):
    df = create_dataframe(
        spark, at=[utc("2021-11-07T05:30:00"), utc("2021-11-07T06:30:00")]
    )
    assert rows_of(df.filter(F.col("at") == get_max_literal(df, F.col("at")))) == [
        (utc("2021-11-07T06:30:00"),)
    ]


def test_latest_per_key_keeps_ties_and_null_keys(spark):
    loads_df = create_dataframe(
        spark, key=["a", "a", "a", None, None], load=[1, 2, 2, 5, 4]
    )
    assert rows_of(get_latest_per_key(loads_df, ["key"], "load")) == [
        ("a", 2),
        ("a", 2),
        (None, 5),
    ]


def test_top_and_bottom_k_sorts_nulls_last_and_allows_overlap(spark):
    scores_df = create_dataframe(spark, name=["b", "a", "c"], score=[1, 1, None])
    ranked_df = top_and_bottom_k(
        scores_df, "score", asc_nulls_last("name"), 3, ("high", "low")
    )
    assert rows_of(ranked_df, "side", "rank", "name") == [
        (s, n + 1, "abc"[n]) for s in ("high", "low") for n in range(3)
    ]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_row_numbers_are_consecutive_across_range_partitions(
    spark, configure, coalesce
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    keys = [-(2**63), *range(-50, 3000, 7), 2**62, 2**62 + 1, 2**63 - 1, None]
    shuffled_df = create_dataframe(
        spark, key=random.Random(0).sample(keys, len(keys))
    ).repartition(5)
    assert rows_of(number_rows(shuffled_df, asc_nulls_last("key"), "number")) == list(
        zip(keys, itertools.count(1))
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    left_df = create_dataframe(
        spark, key=["a", "a", "a", "a", "a", "b", None], at=[0, 1, 2, 9, None, 5, 5]
    )
    right_df = create_dataframe(
        spark,
        key=["a", "a", "a", None],
        since=[1, 3, None, 1],
        fact=["one", None, "never", "nobody's"],
    )
    joined_df = asof_join(
        left_df, right_df, "key", F.col("at"), F.col("since"), F.col("fact"), "found"
    )
    assert [row for row in rows_of(joined_df) if row[2]] == [
        ("a", 1, "one"),
        ("a", 2, "one"),
    ]
    assert joined_df.count() == 7


def test_previous_value_crosses_period_boundaries(spark):
    times = sorted(random.Random(1).sample(range(400), 90))
    df = create_dataframe(spark, key=["a"] * 90 + ["b"], at=[*times, 7])
    lagged_df = with_previous_value(
        df, ["key"], F.col("at"), F.floor(F.col("at") / 10), F.col("at"), "before"
    )
    assert rows_of(lagged_df) == [
        *zip(["a"] * 90, times, [None, *times]),
        ("b", 7, None),
    ]


@pytest.mark.parametrize("per_task", [1, 1000])
def test_connected_components_on_path_and_star_graphs(spark, per_task):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path_nodes),
        *((300, leaf) for leaf in range(200, 240)),
        (500, 500),
        (7, None),
    ]
    components_df = connected_components(
        create_dataframe(spark, a=[a for a, _ in edges], b=[b for _, b in edges]),
        "a",
        "b",
        per_task,
    )
    assert rows_of(components_df) == [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 240), 300]
    ]


def test_pagerank_is_within_tolerance_of_fixed_point(spark):
    choice = random.Random(3).choice
    pairs = sorted(
        {(choice(range(6)), right) for right in [*range(6, 30)] * 2}
        | {(30, 31), (32, 33)}
    )
    weights = np.zeros((34, 34))
    for left, right in pairs[:-1]:
        weights[left, right], weights[right, left] = choice([0, 1, 1000]), choice(
            [0, 2, 50]
        )
    edges_df = create_dataframe(
        spark,
        left=[left for left, _ in pairs],
        right=[right for _, right in pairs],
        rightward=[weights[pair] for pair in pairs],
        leftward=[weights.T[pair] for pair in pairs],
    )
    out_weights = weights.sum(1, keepdims=True)
    transition_matrix = np.divide(
        weights, out_weights, out=np.full_like(weights, 1 / 34), where=out_weights > 0
    )
    expected = np.linalg.solve(
        np.eye(34) - 0.85 * transition_matrix.T, np.full(34, 0.15 / 34)
    )
    scores = rows_of(bipartite_pagerank(edges_df), "node", "score")
    assert [score for _, score in scores] == pytest.approx(expected, rel=0.005)


def test_set_overlap_counts_are_exact_across_tiles(spark):
    rng = random.Random(4)
    sets = {
        name: set(rng.sample(range(60), rng.randint(1, 25)))
        for name in ["", "Ａ", "\U0001f4c8", *"abcdefghijk"]
    }
    rows = [(name, item) for name, items in sets.items() for item in items]
    overlaps_df = count_set_overlaps(
        create_dataframe(spark, owner=[r[0] for r in rows], item=[r[1] for r in rows]),
        tile_rows=3,
    )
    pairs = itertools.combinations(sorted(sets), 2)
    assert rows_of(overlaps_df) == [
        (a, b, len(sets[a] & sets[b])) for a, b in pairs if sets[a] & sets[b]
    ]


def test_finds_correlated_pairs_in_skewed_bucket(spark):
    noise = np.random.default_rng(5).standard_normal((150, 80))
    matrix = np.vstack(
        [noise[0] + 0.22 * noise[1:51], noise[51:], np.full((2, 80), 0.1)]
    )
    series_df = matrix_to_series(spark, matrix)
    actual = rows_of(
        find_correlated_pairs(
            series_df, collect_date_axis(series_df), 0.95, tile_rows=16
        )
    )

    correlations = np.corrcoef(matrix[:-2])
    expected = {
        (f"s{a:03}", f"s{b:03}"): correlations[a, b]
        for a, b in zip(*np.nonzero(np.triu(correlations >= 0.95, 1)))
    }
    assert_same_rows(actual, [(a, b, expected[a, b]) for a, b, _ in actual])
    assert len(expected) > 100
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)


def test_pca_converges_when_date_axis_exceeds_block_width(spark):
    rng = np.random.default_rng(6)
    matrix = rng.standard_normal((70, 3)) @ rng.standard_normal(
        (3, 50)
    ) + 2 * rng.standard_normal((70, 50))
    series_df = matrix_to_series(spark, matrix)
    components = compute_principal_components(
        series_df, collect_date_axis(series_df), 3, width=10
    )

    centred = matrix - matrix.mean(1, keepdims=True)
    assert components.T @ components == pytest.approx(np.eye(3))
    assert ((centred @ components) ** 2).sum(0) == pytest.approx(
        np.linalg.svd(centred).S[:3] ** 2, rel=1e-3
    )


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = create_dataframe(spark, key=[*range(0, 100_000, 10), None])
    split_dfs = split_by_bloom_filter(
        create_dataframe(spark, key=[*range(100_000), None]), keys_df, "key"
    )
    candidate_keys, unmatched_keys = (
        {key for (key,) in rows_of(df)} for df in split_dfs
    )
    assert (
        candidate_keys >= {*range(0, 100_000, 10), None}
        and len(candidate_keys) < 10_100
    )
    assert unmatched_keys == set(range(100_000)) - candidate_keys
