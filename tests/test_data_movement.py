"""Tests that jobs keep shuffle volume, output size and partition size within bounds."""

import re

import pytest

from starloom.incremental.star import warehouse_incremental_refresh
from starloom.models.recommendations import product_recommendations
from starloom.operators.graph import basket_pagerank
from starloom.operators.intervals import flatten_versions
from starloom.operators.lookups import skew_aware_join, filter_by_keys
from starloom.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from starloom.plans.star import join_fact_to_dimensions
from starloom.reports.sales import sales_star, sales_summary
from starloom.runtime.files import SharedPath
from starloom.runtime.scratch import materialize
from starloom.runtime.session import estimate_size_bytes
from starloom.sources.json_stage import write_stage
from starloom.warehouse.store import RANGE_ROWS_SETTING
from starloom.warehouse.tables import open_star_schema
from tests.shop import make_edge_case_shop, make_change_event, make_order_line, order
from tests.support import (
    measuring_stages,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_merge_into_all_ranges_shuffles_few_existing_rows(
    spark, warehouse, broadcast_limit
):
    with settings(
        spark, {RANGE_ROWS_SETTING: 5000, BROADCAST_THRESHOLD_SETTING: broadcast_limit}
    ):
        warehouse.commit(
            warehouse.stage_ranged(
                "t", spark.range(20_000).selectExpr("id", "id as value"), "id"
            )
        )
        updates = spark.range(0, 20_000, 100).selectExpr("id", "-id as value")
        with measuring_stages(spark) as metrics:
            warehouse.commit(warehouse.stage_merge("t", updates, "id"))
    assert 200 <= sum(metrics("shuffleWriteRecords")) < 4000
    assert collect_sorted_rows(warehouse.read("t")) == [
        (key, key if key % 100 else -key) for key in range(20_000)
    ]


def test_change_counts_shuffle_only_recomputed_orders(spark, make_sources):
    table_overrides = {
        "sales_order_header": [order(n) for n in range(5000)],
        "sales_order_detail": [make_order_line(n, n) for n in range(5000)],
        "order_changes": [
            make_change_event(
                1, "detail", "update", make_order_line(60, 60, order_qty=5)
            )
        ],
        "product_csv": [],
    }
    counts = warehouse_incremental_refresh(
        spark, make_sources(**make_edge_case_shop() | table_overrides).folder
    )
    with measuring_stages(spark) as metrics:
        assert ("fact_online_sales", 0, 0, 1, 5000) in collect_sorted_rows(counts)
    assert sum(metrics("shuffleWriteRecords")) < 2500


def test_filter_by_many_keys_shuffles_few_unmatched_rows(spark, as_if_huge):
    df, keys_df = (
        spark.range(0, 20_000, step).selectExpr("nullif(id, 0) as id")
        for step in (1, 100)
    )
    with measuring_stages(spark) as metrics:
        assert collect_sorted_rows(filter_by_keys(df.union(df), keys_df)) == sorted(
            [(key,) for key in range(100, 20_000, 100)] * 2
        )
    assert sum(metrics("shuffleWriteRecords")) < 4000


def test_pagerank_does_not_shuffle_baskets_on_every_iteration(spark):
    purchases = spark.range(30_000).selectExpr(
        "id div 3 as basket", "bigint(sqrt(pmod(hash(id), 900))) as item"
    )
    items = materialize(purchases.distinct())
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: -1}), measuring_stages(
        spark
    ) as metrics:
        scores = [score for *_, score in collect_sorted_rows(basket_pagerank(items))]
    assert sum(metrics("shuffleWriteRecords")) < 4 * items.count()
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 2}):
        assert [
            score for *_, score in collect_sorted_rows(basket_pagerank(items))
        ] == pytest.approx(scores)


def make_costs_and_sales(spark, product_expr):
    """Build costs for 20,000 products, each equal to the product id, and 50,000 sales with ids from `product_expr`."""
    start = "timestamp_ntz'2024-01-01' as start"
    end = "cast(null as timestamp_ntz) as end"
    history = spark.range(20_000).selectExpr("id as product", start, end, "id as cost")
    sales = spark.range(50_000).selectExpr(
        "id", f"{product_expr} as product", "timestamp_ntz'2024-06-01' as sold"
    )
    return flatten_versions(
        history, "product", "start", "end", "cost"
    ).materialized(), materialize(sales)


def test_incremental_batch_shuffles_only_costs_of_referenced_products(spark):
    costs, sales = make_costs_and_sales(spark, "id % 100")
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "40k"}), measuring_stages(
        spark
    ) as metrics:
        assert (
            costs.only_keys_of(sales)
            .join_to(sales, "sold")
            .where("cost <=> product")
            .count()
            == 50_000
        )
    assert sum(metrics("shuffleWriteRecords")) < 5000


@pytest.mark.parametrize("range_rows", [50_000, 1_000_000])
def test_stored_ids_compress_to_under_one_byte_each(spark, warehouse, range_rows):
    with settings(spark, {RANGE_ROWS_SETTING: range_rows}), measuring_stages(
        spark
    ) as metrics:
        warehouse.stage_ranged("t", spark.range(200_000), "id")
    assert 0 < sum(metrics("outputBytes")) < 200_000


def test_skew_aware_join_adds_little_shuffle_overhead(spark, as_if_huge):
    df = spark.range(50_000)
    lookup_df = spark.range(60_000)
    with measuring_stages(spark) as baseline_metrics:
        expected = df.join(lookup_df, "id").count()
    with measuring_stages(spark) as skew_aware_metrics:
        assert skew_aware_join(df, lookup_df, "id", "inner").count() == expected
    assert sum(skew_aware_metrics("shuffleWriteBytes")) < 1.5 * sum(
        baseline_metrics("shuffleWriteBytes")
    )


def assert_partitions_scale_with_rows(spark, make_sources, job):
    source_dir = make_sources(
        sales_order_header=[
            order(n, customer_id=n, order_date="2024-01-10", freight=9)
            for n in range(100)
        ],
        sales_order_detail=[
            make_order_line(n, n % 100, product_id=n % 130, unit_price=n, line_total=n)
            for n in range(1000)
        ],
        product=[
            {"product_id": n, "product_subcategory_id": n % 2} for n in range(130)
        ],
    ).folder
    expected = collect_sorted_rows(job(spark, source_dir))
    with settings(spark, {TASK_ROWS_SETTING: 25}):
        result = job(spark, source_dir)
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"hashpartitioning\(.*?, (\d+)\), ", get_query_plan(result)
                    ),
                )
            )
            > 1000 / 25
        )
        assert collect_sorted_rows(result) == expected != []


def test_recommendation_partitions_scale_with_row_count(spark, make_sources):
    assert_partitions_scale_with_rows(spark, make_sources, product_recommendations)


def test_star_join_shuffles_lines_only_twice_and_keeps_duplicate_customers(
    spark, make_sources
):
    source_dir = make_sources(
        sales_order_header=[
            order(n, customer_id=n or None, freight=9) for n in range(50)
        ],
        sales_order_detail=[
            make_order_line(n, n % 50, product_id=n % 7, line_total=n)
            for n in range(5000)
        ],
        product=[
            {"product_id": n, "product_name": f"Part {n}", "standard_cost": n}
            for n in range(6)
        ],
        sales_customer=[{"customer_id": n, "person_id": n} for n in (*range(40), 1)],
        person=[
            {"business_entity_id": n, "last_name": f"Buyer {n}"} for n in range(30)
        ],
    ).folder
    expected = collect_sorted_rows(sales_star(spark, source_dir))
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: -1}), measuring_stages(
        spark
    ) as metrics:
        dimension_columns = {
            "customer_key": ["last_name"],
            "product_key": ["product_name"],
        }
        lines = join_fact_to_dimensions(
            open_star_schema(spark, source_dir),
            "order_line_number",
            "product_cost",
            **dimension_columns,
        )
        assert len(collect_sorted_rows(lines)) == 5100
    assert sum(records >= 5000 for records in metrics("shuffleWriteRecords")) == 2
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: -1}):
        assert collect_sorted_rows(sales_star(spark, source_dir)) == expected


def test_staged_json_compresses_better_than_lz4(spark, tmp_path):
    df = spark.range(50_000).selectExpr(
        "concat('SO', id div 4) as order_key", "int(id % 4) as order_line_number"
    )
    staged_path = write_stage(df, str(tmp_path), "extract")
    lz4_path = str(tmp_path / "lz4")
    df.write.json(lz4_path, compression="lz4")
    assert (
        SharedPath(spark, staged_path).size()
        < 0.75 * SharedPath(spark, lz4_path).size()
    )


def test_cost_lookup_does_not_shuffle_sales_of_hot_products(spark):
    costs, sales = make_costs_and_sales(
        spark, "if(id % 10 = 0, nullif(id, 0), id % 500)"
    )
    with settings(
        spark, {BROADCAST_THRESHOLD_SETTING: estimate_size_bytes(costs.periods) // 3}
    ):
        with measuring_stages(spark) as baseline_metrics:
            expected = collect_sorted_rows(costs.join_to(sales, "sold"))
        with measuring_stages(spark) as skew_aware_metrics:
            assert (
                collect_sorted_rows(costs.join_to(sales, "sold", skewed_like=sales))
                == expected
            )
    # Both joins shuffle the cost timeline, so compare the difference.
    assert (
        sum(baseline_metrics("shuffleWriteRecords"))
        - sum(skew_aware_metrics("shuffleWriteRecords"))
        > 30_000
    )


def test_sales_summary_partitions_scale_with_row_count(spark, make_sources):
    assert_partitions_scale_with_rows(spark, make_sources, sales_summary)


@pytest.mark.parametrize(("range_rows", "shuffled"), [(5000, False), (250, True)])
def test_initial_load_shuffles_only_when_range_count_is_high(
    spark, warehouse, range_rows, shuffled
):
    df = spark.range(20_000).selectExpr("id * 7919 % 20000 as id")
    with settings(
        spark, {RANGE_ROWS_SETTING: range_rows, BROADCAST_THRESHOLD_SETTING: "10k"}
    ), measuring_stages(spark) as metrics:
        staged = warehouse.stage_ranged("t", df, "id")
    assert (sum(metrics("shuffleWriteRecords")) >= 20_000) == shuffled
    assert collect_sorted_rows(warehouse.scan_between(staged, 4000, 6000)) == [
        (key,) for key in range(4000, 6001)
    ]
