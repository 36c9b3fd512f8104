"""Tests for warehouse commits, merges, catalog registration, validation and resumable loads."""

import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error, spark_partition_id, when
from starloom.plans.model import (
    DIM_CUSTOMER,
    DIM_DELIVERY_METHOD,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_ONLINE_SALES,
)
from starloom.plans.star import with_attributes
from starloom.quality.constraints import check_type_bounds
from starloom.runtime.scratch import materialize
from starloom.runtime.session import create_literal_df
from starloom.sources.json_stage import (
    IncompleteStageError,
    read_stage_text,
    write_stage,
)
from starloom.sources.structure import Expected, SourceSchemaError, check_schemas
from starloom.warehouse import staged
from starloom.warehouse.refresh import (
    Dependents,
    refresh,
    get_refresh_progress,
    refresh_table,
)
from starloom.warehouse.store import TableNotFoundError, ConcurrentModificationError
from starloom.warehouse.tables import Warehouse
from tests.shop import order
from tests.support import get_query_plan, collect_sorted_rows


def get_changed_tables(warehouse, snapshots_before):
    return {
        name
        for name, snapshot in warehouse.snapshots().items()
        if snapshot != snapshots_before.get(name)
    }


def with_failing_column(df, column):
    """Return `df` with `column` set to raise a task error when a non-null value is read."""
    return df.withColumn(
        column, when(isnull(column), col(column)).otherwise(raise_error("disk on fire"))
    )


def test_commit_is_atomic_and_readers_keep_their_snapshot(spark, warehouse):
    warehouse.commit(warehouse.stage("a", spark.range(1)))
    snapshot_df = warehouse.read("a")
    staged_tables = warehouse.stage("a", spark.range(2)), warehouse.stage(
        "b", spark.range(3)
    )
    assert warehouse.read("a").count() == 1 and "b" not in warehouse
    warehouse.commit(*staged_tables, marks={"step": 2})
    reopened = Warehouse(spark, warehouse.location)
    assert (
        snapshot_df.count(),
        reopened.read("a").count(),
        reopened.read("b").count(),
    ) == (1, 2, 3)
    assert reopened.marks() == {"step": 2}
    assert [
        spark.read.parquet(folder).count() for folder in reopened.unused_folders()
    ] == [1]
    reopened.commit(marks={"step": 3})
    assert warehouse.marks() == {"step": 3}


def test_merge_splits_large_range_partitions_and_drops_empty_ones(
    spark, warehouse, small_ranges
):
    schema, expected = "id bigint, value bigint", {}
    steps = [
        (range(10), ()),
        (range(100), ()),
        (range(90, 200), range(60)),
        ([-(2**63), 2**63 - 1], ()),
        ((), None),
    ]
    folder_counts = []
    for step, (upsert_keys, delete_keys) in enumerate(steps):
        updates, delete_keys = dict.fromkeys(upsert_keys, step), set(
            expected if delete_keys is None else delete_keys
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | updates
        replaced_keys_df = create_literal_df(
            spark, [(key,) for key in (*updates, *delete_keys)], "id bigint"
        )
        updates_df = create_literal_df(spark, updates.items(), schema)
        warehouse.commit(
            warehouse.stage_merge(
                "t", updates_df, "id", replaced=materialize(replaced_keys_df)
            )
        )
        assert collect_sorted_rows(warehouse.read("t")) == sorted(expected.items())
        folder_counts.append(len(warehouse.snapshots()["t"].folders))
    assert (
        folder_counts[0] == 1 < folder_counts[1] < folder_counts[2]
        and folder_counts[-1] == 1
    )
    with pytest.raises(ValueError, match="other columns"):
        warehouse.stage_merge("t", spark.range(1), "id")


def test_merge_reads_and_rewrites_only_affected_range_partition(
    spark, warehouse, small_ranges
):
    before = warehouse.stage_ranged(
        "t", spark.range(200).selectExpr("id", "id as value"), "id"
    )
    warehouse.commit(before)
    single_key_df = spark.range(110, 111)
    assert len(warehouse.read("t", among=single_key_df).inputFiles()) == 1
    warehouse.commit(
        after := warehouse.stage_merge(
            "t", single_key_df.selectExpr("id", "-id as value"), "id"
        )
    )
    (rewritten,) = {*before.folders} - {*after.folders}
    assert len(before.folders) == len(
        after.folders
    ) == 8 and warehouse.unused_folders() == [warehouse.path(rewritten)]
    assert collect_sorted_rows(warehouse.scan_between(after, 109, 110)) == [
        (109, 109),
        (110, -110),
    ]
    assert "Exchange" not in get_query_plan(warehouse.read("t"))


def test_commit_fails_on_concurrent_modification(spark, warehouse):
    warehouse.commit(warehouse.stage("t", spark.range(1)))
    first_merge, second_merge = (
        warehouse.stage_merge("t", spark.range(key, key + 1), "id") for key in (1, 2)
    )
    Warehouse(spark, warehouse.location).commit(first_merge)
    with pytest.raises(ConcurrentModificationError, match="changed t"):
        warehouse.commit(second_merge, marks={"done": True})
    assert (
        collect_sorted_rows(warehouse.read("t")) == [(0,), (1,)]
        and warehouse.marks() == {}
    )


def test_filtered_read_reflects_merged_updates_to_filter_column(spark, warehouse):
    warehouse.commit(
        warehouse.stage("t", spark.range(4).selectExpr("id", "id % 2 as side"))
    )
    warehouse.commit(
        warehouse.stage_merge(
            "t", spark.range(2).selectExpr("id", "1 - id as side"), "id"
        )
    )
    assert collect_sorted_rows(
        warehouse.read("t", among=spark.range(1).toDF("side"))
    ) == [(1, 0), (2, 0)]


def test_catalog_tables_reflect_every_commit(spark, warehouse, small_ranges):
    warehouse.create("named_")
    warehouse.commit(warehouse.stage("bystander", spark.range(1)))
    assert (
        spark.table("named_fact.fact_online_sales").columns == FACT_ONLINE_SALES.columns
    )
    table = DIM_DELIVERY_METHOD
    qualified_name = "named_dim.dim_delivery_method"
    warehouse.publish(table, create_literal_df(spark, [(1, "a"), (2, "b")], table.ddl))
    warehouse.commit(
        warehouse.stage_merge(
            table.name, create_literal_df(spark, [(2, "c")], table.ddl), table.key[0]
        )
    )
    assert collect_sorted_rows(spark.table(qualified_name)) == [(1, "a"), (2, "c")]
    spark.sql("DROP SCHEMA named_dim CASCADE")
    Warehouse(spark, warehouse.location).attach()
    assert collect_sorted_rows(spark.table(qualified_name)) == [(1, "a"), (2, "c")]
    bulk_df = spark.range(100).selectExpr("id", "'x'").toDF(*table.columns)
    warehouse.commit(warehouse.stage_merge(table.name, bulk_df, *table.key))
    assert (
        spark.table(qualified_name).count() == 100
        and len(warehouse.snapshots()[table.name].folders) > 1
    )
    warehouse.reset()
    assert (
        spark.table(qualified_name).isEmpty()
        and warehouse.read("bystander").count() == 1
    )


def test_refresh_reports_all_missing_source_tables_and_columns_before_writing(
    shop, warehouse
):
    invalid_sources = shop.replacing(
        person=None, product=shop["product"].drop("product_number")
    )
    with pytest.raises(
        SourceSchemaError,
        match=r"product.product_number \(missing_column\).*person.last_name",
    ):
        refresh(invalid_sources, warehouse)
    assert warehouse.snapshots() == {}


def test_check_schemas_validates_warehouse_tables(spark, loaded):
    expected = [
        Expected("dim_order_channel", ["CHANNEL_NAME", "colour"], exact=True),
        Expected("dim_moon", ["id"]),
    ]
    assert collect_sorted_rows(
        check_schemas(spark, loaded.columns_found, expected)
    ) == [
        ("dim_moon", "id", "missing_table"),
        ("dim_order_channel", "channel_name", "ok"),
        ("dim_order_channel", "colour", "missing_column"),
        ("dim_order_channel", "order_channel_key", "unexpected_column"),
    ]


def test_failed_refresh_resumes_without_rewriting_completed_tables(
    spark, shop, loaded, warehouse
):
    with pytest.raises(PySparkException, match="disk on fire"):
        refresh(
            shop.replacing(
                sales_customer=with_failing_column(
                    shop["sales_customer"], "customer_id"
                )
            ),
            warehouse,
        )
    completed = warehouse.snapshots()
    refresh(shop, Warehouse(spark, warehouse.location), resume=True)
    assert get_changed_tables(warehouse, completed) == {
        "dim_customer",
        "fact_online_sales",
    }
    expected = [
        (name, 1 if name in completed else 2, count)
        for _, name, count in collect_sorted_rows(loaded.status())
    ]
    assert collect_sorted_rows(get_refresh_progress(warehouse)) == expected


def test_refresh_table_rejects_unknown_table_or_missing_dimension(shop, warehouse):
    with pytest.raises(ValueError, match="choose from dim_date, .*fact_online_sales"):
        refresh_table(shop, warehouse, "dim_moon")
    with pytest.raises(TableNotFoundError, match="dim_geography is not stored"):
        refresh_table(shop, warehouse, "dim_customer")
    assert warehouse.snapshots() == {}


def test_newly_created_tables_are_treated_as_not_loaded(shop, warehouse):
    warehouse.reset()
    with pytest.raises(TableNotFoundError, match="dim_geography"):
        refresh_table(shop, warehouse, "dim_customer")
    before = warehouse.snapshots()
    refresh_table(shop, warehouse, "dim_delivery_method")
    assert get_changed_tables(warehouse, before) == {"dim_delivery_method"}


def test_refresh_table_is_idempotent_and_logs_row_count(shop, loaded_copy, caplog):
    before = loaded_copy.snapshots()
    expected_rows = collect_sorted_rows(loaded_copy.table(DIM_PRODUCT))
    with caplog.at_level(logging.INFO, "starloom"):
        assert (
            collect_sorted_rows(
                refresh_table(shop, loaded_copy, "dim_product", Dependents.KEEP)
            )
            == expected_rows
        )
    assert f"loaded {len(expected_rows)} rows into dim_product" in caplog.text
    assert get_changed_tables(loaded_copy, before) == {"dim_product"}


def test_reassigned_surrogate_keys_are_published_atomically_with_dependents(
    shop, loaded_copy
):
    before = loaded_copy.snapshots()
    original_customers = collect_sorted_rows(loaded_copy.table(DIM_CUSTOMER))
    filtered_sources = shop.modified_before("2024-01-01", "postal_address")
    with pytest.raises(PySparkException, match="disk on fire"):
        refresh_table(
            filtered_sources.replacing(
                person=with_failing_column(shop["person"], "last_name")
            ),
            loaded_copy,
            "dim_geography",
        )
    assert get_changed_tables(loaded_copy, before) == set()
    refresh_table(filtered_sources, loaded_copy, "dim_geography")
    assert get_changed_tables(loaded_copy, before) == {"dim_geography", "dim_customer"}
    assert collect_sorted_rows(loaded_copy.table(DIM_CUSTOMER)) != original_customers


def test_staged_load_resumes_after_extract_without_source_tables(
    shop, loaded, loaded_copy
):
    before = loaded_copy.snapshots()
    staged.run_stages(shop, loaded_copy, last_stage="extract")
    assert get_changed_tables(loaded_copy, before) == set()
    staged.run_stages(
        shop.replacing(sales_order_header=None, sales_order_detail=None), loaded_copy
    )
    assert get_changed_tables(loaded_copy, before) == {"fact_online_sales"}
    assert collect_sorted_rows(
        loaded_copy.table(FACT_ONLINE_SALES)
    ) == collect_sorted_rows(loaded.table(FACT_ONLINE_SALES))


def test_incomplete_and_malformed_stages_fail(spark, loaded, tmp_path):
    extract_df = spark.sql(
        "SELECT 'SO1' AS order_key, 1 AS order_line_number, 'a lot' AS unit_price"
    )
    extract_df.write.json(str(tmp_path / "unfinished"))
    with pytest.raises(IncompleteStageError):
        read_stage_text(spark, str(tmp_path / "unfinished"), staged.EXTRACT_COLUMNS)
    with pytest.raises(PySparkException, match="malformed unit_price: a lot"):
        staged.transform(
            write_stage(extract_df, str(tmp_path), "extract"), loaded, str(tmp_path)
        )


def test_staged_transform_rejects_empty_payment_method_dimension(shop, warehouse):
    warehouse.reset()
    with pytest.raises(TableNotFoundError, match="dim_payment_method"):
        staged.run_stages(shop, warehouse)


def test_skewed_join_key_is_distributed_across_partitions(spark, warehouse, as_if_huge):
    cities_df = spark.range(50).selectExpr(
        "id as geography_key", "string(id) as city_name"
    )
    warehouse.commit(warehouse.stage(DIM_GEOGRAPHY.name, cities_df))
    customers_df = spark.range(4000).selectExpr(
        "id", "if(id % 10 = 0, id % 50, 7) as geography_key"
    )
    joined_df = with_attributes(customers_df, warehouse, "geography_key", "city_name")
    partition_ids = [
        partition_id
        for key, _, city, partition_id in collect_sorted_rows(
            joined_df.select("*", spark_partition_id())
        )
        if city == str(key)
    ]
    assert (
        len(partition_ids) == 4000
        and max(map(partition_ids.count, {*partition_ids})) < 2000
    )
