"""Test the operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starloom.operators import cooccurrence, graph
from starloom.operators.allocation import allocate
from starloom.operators.calendars import MONTH, fill_gaps
from starloom.operators.compare import compare_rows, diff_by_key
from starloom.operators.constraints import (
    exceeds_type,
    profile_foreign_keys,
    profile_key,
)
from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.lookups import skew_aware_join, profiling
from starloom.operators.merge import upsert
from starloom.operators.ordered import (
    lead_value,
    max_before,
    number_rows,
    lag_value,
    with_sliced_window_results,
    sum_before,
)
from starloom.operators.skew import (
    estimate_frequent_values,
    find_hot_keys,
    split_by_hot_keys,
)
from starloom.runtime.scratch import materialize
from starloom.runtime.session import create_literal_df
from tests.support import counting_jobs, get_query_plan, collect_sorted_rows, settings


def test_sliced_window_results_match_sequential_scan(spark, as_if_huge):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(-50, 50) for _ in range(size)]
        for key, size in ((None, 90), (1, 1), (2, 200))
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    value = col("value")
    window_exprs = {
        "a": sum_before(value),
        "b": max_before(value),
        "c": lag_value(value),
        "d": lead_value(value),
    }
    reversed_df = create_literal_df(spark, rows[::-1], "key int, place int, value int")
    result_df = with_sliced_window_results(
        reversed_df, ["key"], ["place"], **window_exprs
    )

    def compute_expected(key, position):
        preceding = groups[key][:position]
        following = groups[key][position + 1 :]
        return (
            sum(preceding),
            max(preceding, default=None),
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )

    assert collect_sorted_rows(result_df) == [
        (*row, *compute_expected(*row[:2])) for row in rows
    ]


def test_number_rows_orders_by_code_point_with_nulls_first(spark, as_if_huge):
    names = [None, "", "Z", "a", "é", "\uff21", "🏕"]
    df = create_literal_df(spark, [(name,) for name in reversed(names)], "name string")
    assert collect_sorted_rows(number_rows(df, ["name"], "key", first=5)) == list(
        zip(names, range(5, 12))
    )
    assert number_rows(df.where("false"), ["name"], "key").isEmpty()


@pytest.mark.parametrize("huge", [False, True])
def test_allocation_sums_weights_in_order(spark, as_if_huge, huge):
    rng = random.Random(3)
    groups = [
        [1.0, 1.0, 1.0],
        [0.0, 0.0],
        [5.0, -7.0],
        [rng.randrange(10**5) / 100 for _ in range(300)],
        # Summed in order, the small weights are lost to floating-point rounding. Reordering changes the total.
        [2.0**40, *[1e-4] * 40, -(2.0**40), 0.5],
        [0.1, 0.2, -0.3],
    ]
    rows = [
        (key, index * 3, weight)
        for key, weights in enumerate(groups)
        for index, weight in enumerate(weights)
    ]
    rng.shuffle(rows)
    df = create_literal_df(spark, rows, "key int, place int, weight double")
    allocated_df = allocate(df, "key", "place", lit(0.75), col("weight"), huge)

    expected = []
    for key, weights in enumerate(groups):
        *_, total = accumulate(weights)
        shares = [0.75 * weight / total if total > 0 else 0.75 for weight in weights]
        expected += [
            (key, position, Decimal(f"{share:.2f}"))
            for position, share in enumerate(shares, start=1)
        ]
    assert (
        collect_sorted_rows(allocated_df.select("key", "position", "share")) == expected
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(12_000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then null else id end as key"
    )
    lookup_df = spark.range(0, 12_000, 7).selectExpr("id as key", "-id as value")
    joined_df = skew_aware_join(
        skewed_df, lookup_df, "key", skewed_like=skewed_df
    ).select("id", "value", spark_partition_id())
    actual = collect_sorted_rows(joined_df)
    assert [row[:2] for row in actual] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left").select("id", "value")
    )
    assert (
        len({partition_id for row_id, _, partition_id in actual if row_id % 3 == 0})
        == 4
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < 12_000 * 0.4
    )


def test_skew_aware_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            spark.range(1), spark.range(1).selectExpr("int(id) as id"), "id"
        )


def test_split_by_hot_keys_keeps_groups_intact(spark, as_if_huge):
    df = create_literal_df(spark, [(None,)] * 5 + [(1,)] * 4 + [(2,)] * 6, "key int")
    regular_df, hot_df = split_by_hot_keys(df, "key", find_hot_keys(df, "key"))
    assert (collect_sorted_rows(regular_df), hot_df.count()) == ([(1,)] * 4, 11)
    assert find_hot_keys(regular_df, "key") is None


def test_frequent_value_estimates_are_within_error_bound(spark):
    value_expr = "case when id % 200 = 0 then -1 when id % 257 = 1 then -2 when id > 300000 then -3 else id end as value"
    df = (
        spark.range(400_000)
        .selectExpr(value_expr)
        .union(spark.range(50_000).selectExpr("bigint(null)"))
    )
    exact_counts = dict(
        collect_sorted_rows(df.where("value < 0").groupBy("value").count())
    )
    estimates = collect_sorted_rows(estimate_frequent_values(df, "value"))
    assert [(key, total) for key, _, total in estimates] == [
        (-3, 400_000),
        (-1, 400_000),
    ]
    assert all(
        abs(estimate - exact_counts[key]) <= 400 for key, estimate, _ in estimates
    )
    assert estimate_frequent_values(df.where("value is null"), "value").collect() == []


def test_fill_gaps_handles_null_keys(spark):
    totals_df = create_literal_df(
        spark,
        [(None, "2024-01-01", 2), (None, "2024-09-01", 9)],
        "key int, month date, n bigint",
    )
    filled_df = fill_gaps(
        totals_df, ["key"], "month", (date(2024, 1, 1), date(2024, 3, 1)), MONTH
    )
    assert collect_sorted_rows(filled_df) == [
        (None, date(2024, 1, 1), 2),
        (None, date(2024, 2, 1), 0),
        (None, date(2024, 3, 1), 0),
    ]
    assert fill_gaps(totals_df, ["key"], "month", (None, None)).isEmpty()


def test_comparisons_count_duplicates_and_are_null_safe(spark):
    schema = "id int, a int, b int"
    old_df = create_literal_df(spark, [(1, None, 1), (2, None, 1), (3, 1, 1)], schema)
    new_df = create_literal_df(
        spark, [(1, None, 1), (2, 5, 2), (4, None, None)], schema
    )
    assert collect_sorted_rows(compare_rows(old_df.union(old_df), new_df)) == [
        (6, 3, 5, 2)
    ]
    diff_df = diff_by_key(old_df, new_df, ["id"]).select(
        "id", "diff_type", "changed_columns"
    )
    assert collect_sorted_rows(diff_df) == [
        (2, "changed", "a,b"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_constraint_checks_detect_violations(spark):
    rows = [
        (1, "ab", 32767),
        (1, "🏕🏕", -32768),
        (None, "abc", 32768),
        (None, None, None),
        (9, "", 0),
    ]
    df = create_literal_df(spark, rows, "id int, code string, size int")
    assert collect_sorted_rows(profile_key(df, ["id"], required=["code"])) == [
        (5, 3, 2, 1)
    ]
    assert collect_sorted_rows(profile_foreign_keys(df, {"id": spark.range(3)})) == [
        ("id", 1, 2, False),
        ("id", 9, 1, True),
    ]
    for column, data_type in (("code", "varchar(2)"), ("size", "smallint")):
        assert collect_sorted_rows(df.where(exceeds_type(column, data_type))) == [
            rows[2]
        ]


@pytest.fixture
def baskets():
    """Return small baskets, large overlapping baskets, an isolated pair and an isolated item."""
    rng = random.Random(4)
    small_baskets = [set(rng.sample(range(12), rng.randrange(1, 5))) for _ in range(40)]
    return [
        *small_baskets,
        *(set(rng.sample(range(30), size)) for size in (25, 18, 14, 9, 7, 6)),
        {50, 51},
        {60},
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_literal_df(spark, rows, "basket bigint, item bigint")


def count_pairs(baskets):
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


def test_cooccurrence_counts_are_exact_with_bitmasks_and_tiling(
    spark, as_if_huge, baskets, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_MASK_BITS", 3)
    pair_counts = count_pairs(baskets)
    items_df = make_basket_items_df(spark, baskets)
    assert collect_sorted_rows(cooccurrence.count_pairs(items_df, 2)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )
    assert dict(
        collect_sorted_rows(cooccurrence.count_cooccurring_items(items_df))
    ) == Counter(item for pair in pair_counts for item in pair)


def test_large_overlapping_baskets_generate_each_bitmask_pair_once(spark, monkeypatch):
    rng = random.Random(3)
    baskets = [set(rng.sample(range(900), 300)) for _ in range(20)]
    items_df = create_literal_df(
        spark,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket long, item long",
    )
    captured_dfs = []
    original_tiled_pairs = cooccurrence._tiled_pairs
    monkeypatch.setattr(
        cooccurrence,
        "_tiled_pairs",
        lambda df: captured_dfs.append(original_tiled_pairs(df)) or captured_dfs[-1],
    )
    baskets_by_item = {
        item: [basket for basket in baskets if item in basket]
        for item in set().union(*baskets)
    }
    expected = {
        item: len(set().union(*item_baskets)) - 1
        for item, item_baskets in baskets_by_item.items()
    }
    assert (
        dict(collect_sorted_rows(cooccurrence.count_cooccurring_items(items_df)))
        == expected
    )
    num_masks = len(
        {tuple(map(id, item_baskets)) for item_baskets in baskets_by_item.values()}
    )
    assert (
        sum(pairs_df.count() for pairs_df in captured_dfs)
        == num_masks * (num_masks - 1) // 2
    )


def test_skew_profile_from_hot_key_scan_is_reused_by_later_joins(spark, as_if_huge):
    lines_df = materialize(
        spark.range(4000).selectExpr(
            "id div 2 as basket", "if(id % 2 = 0, 7L, id) as item"
        )
    )
    with profiling(lines_df, "item") as profiled_df:
        assert find_hot_keys(profiled_df, "basket") is None
    renamed_df = lines_df.selectExpr("item as id")
    with counting_jobs(spark) as get_job_count:
        joined_df = skew_aware_join(
            renamed_df, spark.range(10), "id", skewed_like=renamed_df
        )
    assert get_job_count() == 0 and "explode(sequence(0" in get_query_plan(joined_df)


def test_profiling_handles_empty_table(spark, as_if_huge):
    empty_df = spark.range(10).selectExpr("id as basket", "id as item").limit(0)
    for lines_df in (empty_df, materialize(empty_df)):
        with profiling(lines_df, "item") as profiled_df:
            assert find_hot_keys(profiled_df, "basket") is None


def test_upsert_salts_hot_key(spark, as_if_huge):
    target_df = materialize(
        spark.range(3000).selectExpr("if(id % 3 = 0, -1L, id) as key", "id as line")
    )
    updates_df = create_literal_df(spark, [(-1, 0)], "key bigint, line bigint")
    merged_df = upsert(target_df, updates_df, updates_df.select("key"))
    assert "explode(sequence(0" in get_query_plan(merged_df)
    assert collect_sorted_rows(merged_df) == [
        (-1, 0),
        *((line, line) for line in range(3000) if line % 3),
    ]


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L as basket", "id as item")
    items_df = large_basket_df.union(make_basket_items_df(spark, [{1, 2}, {1, 2, -7}]))
    assert collect_sorted_rows(cooccurrence.count_pairs(items_df, 3)) == [(1, 2, 3)]
    histogram_df = (
        cooccurrence.count_cooccurring_items(items_df).groupBy("partners").count()
    )
    assert collect_sorted_rows(histogram_df) == [
        (2, 1),
        (199_999, 199_998),
        (200_000, 2),
    ]


def test_finds_frequent_itemsets_of_any_size(spark, baskets):
    baskets = baskets[:40] + [set(range(3, 9))] * 3
    itemset_counts = Counter(
        itemset
        for items in baskets
        for n in range(2, 7)
        for itemset in combinations(sorted(items), n)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 3
    )
    assert (
        collect_sorted_rows(frequent_itemsets(make_basket_items_df(spark, baskets), 3))
        == expected
    )


def test_pagerank_matches_linear_system_solution(spark, baskets):
    pair_counts = count_pairs(baskets)
    nodes = sorted({item for pair in pair_counts for item in pair})
    adjacency = np.array(
        [[pair_counts[min(a, b), max(a, b)] for b in nodes] for a in nodes]
    )
    weights = adjacency.sum(axis=0)
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / weights,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual = collect_sorted_rows(
        graph.basket_pagerank(make_basket_items_df(spark, baskets))
    )
    assert [row[:2] for row in actual] == list(zip(nodes, weights))
    assert [row[2] for row in actual] == pytest.approx(expected_ranks, rel=0.001)


def test_connected_components_of_long_chain_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_CHUNK", 50)
    chain = random.Random(5).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(2000, 2300)),
        (5000, 5000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1000}):
        node_labels = collect_sorted_rows(
            graph.connected_components(
                create_literal_df(spark, edges, "a bigint, b bigint")
            )
        )
    components = {
        frozenset(node for node, label in node_labels if label == component_id)
        for _, component_id in node_labels
    }
    assert components == {frozenset(chain), frozenset([-1, *range(2000, 2300)])}
