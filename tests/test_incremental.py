"""Tests that incremental loads match a full reload regardless of batching, ordering, replays or interruptions."""

import pytest
from pyspark.sql.functions import lit

from starloom.definitions import load_definition
from starloom.incremental import orders, products
from starloom.incremental.geography import assign_geography_keys
from starloom.incremental.replicas import (
    HEADER_REPLICA,
    LINE_REPLICA,
    filter_active_rows,
    get_affected_orders,
    find_invalid_changes,
)
from starloom.incremental.star import warehouse_incremental_refresh
from starloom.incremental.watermark import HIGH_WATER_MARK_KEY, WatermarkLoad
from starloom.operators.lookups import filter_by_keys
from starloom.plans.model import DIM_PAYMENT_METHOD, DIM_PRODUCT, FACT_ONLINE_SALES
from starloom.quality.reloads import check_product_sync
from starloom.warehouse.refresh import refresh
from starloom.warehouse.store import ConcurrentModificationError
from tests.shop import (
    make_edge_case_shop,
    make_change_event,
    make_csv_lines,
    make_order_line,
    order,
)
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows


def test_out_of_order_changes_and_replay_after_interruption_match_full_reload(
    shop, warehouse, small_ranges
):
    changes = shop["order_changes"]
    sync = orders.OrderSync(shop, warehouse).track(
        orders.FACT_TABLE, orders.MONTHLY_SALES_TABLE
    )
    initial_origin = warehouse.snapshots()[orders.FACT_TABLE].origin
    sync.apply(changes.where("change_id > 130"))
    assert warehouse.snapshots()[orders.FACT_TABLE].origin == initial_origin

    committed_snapshots = warehouse.snapshots()
    sync.stage(changes)
    assert warehouse.snapshots() == committed_snapshots
    orders.OrderSync(shop, warehouse).track(orders.FACT_TABLE).apply(changes)

    assert_matches_sql(
        warehouse.read(orders.FACT_TABLE),
        load_definition("fact_incremental_merge"),
        shop.folder,
    )
    assert_matches_sql(
        filter_active_rows(warehouse.read(HEADER_REPLICA.name)),
        load_definition("order_headers_merge"),
        shop.folder,
    )
    assert_matches_sql(
        filter_active_rows(warehouse.read(LINE_REPLICA.name)),
        load_definition("order_lines_merge"),
        shop.folder,
    )
    summary_sql = f"SELECT * EXCLUDE (revenue_change) FROM ({load_definition('monthly_summary_maintenance')})"
    assert_matches_sql(
        warehouse.read(orders.MONTHLY_SALES_TABLE), summary_sql, shop.folder
    )
    assert collect_sorted_rows(
        warehouse.read(orders.QUARANTINE_TABLE)
    ) == collect_sorted_rows(find_invalid_changes(changes))


def test_single_order_change_reads_and_rewrites_one_range_per_table(
    make_sources, warehouse, small_ranges
):
    sources = make_sources(
        sales_order_header=[order(n) for n in range(150)],
        sales_order_detail=[make_order_line(1000 - n, n) for n in range(150)],
        order_changes=[
            make_change_event(
                1, "detail", "update", make_order_line(940, 60, order_qty=5)
            )
        ],
    )
    sync = orders.OrderSync(sources, warehouse).track(orders.FACT_TABLE)
    snapshots_before = warehouse.snapshots()
    opened_folders = set()
    original_open = warehouse._open
    warehouse._open = lambda schema, *folders: opened_folders.update(
        folders
    ) or original_open(schema, *folders)
    sync.apply(sources["order_changes"])
    for name in (
        orders.FACT_TABLE,
        HEADER_REPLICA.name,
        LINE_REPLICA.name,
        orders.LINE_TO_ORDER_TABLE,
    ):
        old_folders = {*snapshots_before[name].folders}
        new_folders = {*warehouse.snapshots()[name].folders}
        assert (
            len(old_folders) == 6
            and len(new_folders - old_folders) == 1
            and old_folders - new_folders == old_folders & opened_folders
        )
    assert collect_sorted_rows(
        warehouse.read(orders.FACT_TABLE).where("quantity = 5").select("order_key")
    ) == [("SO60",)]
    assert "Exchange" not in get_query_plan(warehouse.read(orders.FACT_TABLE))


def test_merge_after_reload_keeps_newer_orders(spark, make_sources, warehouse):
    old_sources = make_sources(
        sales_order_header=[order(1)], sales_order_detail=[make_order_line(1, 1)]
    )
    new_sources = make_sources(
        sales_order_header=[order(1), order(2)],
        sales_order_detail=[make_order_line(1, 1), make_order_line(2, 2)],
    )
    stale_sync = orders.OrderSync(old_sources, warehouse).track(
        orders.FACT_TABLE, orders.MONTHLY_SALES_TABLE
    )
    refresh(new_sources, warehouse, [DIM_PAYMENT_METHOD, FACT_ONLINE_SALES])
    with pytest.raises(ConcurrentModificationError):
        stale_sync.apply(old_sources["order_changes"])
    merged = orders.fact_incremental_merge(
        spark, new_sources.folder, warehouse.location
    )
    assert collect_sorted_rows(merged.select("order_key")) == [("SO1",), ("SO2",)]
    assert collect_sorted_rows(
        warehouse.read(orders.MONTHLY_SALES_TABLE).select("line_count")
    ) == [(2,)]


def test_new_product_cost_propagates_to_unchanged_orders_once(
    spark, make_sources, warehouse
):
    table_overrides = {
        "sales_order_header": [order(1), order(2, order_date="2024-01-10")],
        "sales_order_detail": [
            make_order_line(1, 1, product_id=1),
            make_order_line(2, 2, product_id=1),
        ],
        "product": [
            {"product_id": 1, "standard_cost": 3, "modified_date": "2024-01-01"}
        ],
        "product_cost_history": [
            {"product_id": 1, "start_date": "2024-05-01", "standard_cost": 4}
        ],
        "product_csv": make_csv_lines("1,,,,9,2025-01-02 00:00:00"),
        "order_changes": [
            make_change_event(1, "header", "insert", order(3, order_date="2025-01-02"))
        ],
    }
    source_dir = make_sources(**make_edge_case_shop() | table_overrides).folder

    def refresh_and_count_changes():
        counts = collect_sorted_rows(
            warehouse_incremental_refresh(spark, source_dir, warehouse.location).drop(
                "row_count"
            )
        )
        return [row for row in counts if any(row[1:])]

    assert refresh_and_count_changes() == [
        ("dim_date", 365, 0, 0),
        ("fact_online_sales", 0, 0, 1),
    ]
    assert refresh_and_count_changes() == []
    assert collect_sorted_rows(
        warehouse.table(FACT_ONLINE_SALES, "order_key", "product_cost")
    ) == [("SO1", 4), ("SO2", 9)]


def test_moved_line_affects_both_orders_and_invalid_changes_affect_none(make_sources):
    invalid_changes = [
        make_change_event(2, "detail", "update", make_order_line(None, 3)),
        make_change_event(3, "detail", "insert", make_order_line(2, 4, order_qty=None)),
        make_change_event(4, "header", "upsert", order(5)),
        make_change_event(5, "invoice", "delete", order(6)),
    ]
    sources = make_sources(
        sales_order_detail=[make_order_line(1, 1), make_order_line(2, 9)],
        order_changes=[
            make_change_event(1, "detail", "update", make_order_line(1, 2)),
            *invalid_changes,
            *invalid_changes,
        ],
    )
    changes = sources["order_changes"]
    current_lines = filter_by_keys(
        LINE_REPLICA.seed(sources), LINE_REPLICA.changed_keys(changes)
    )
    assert collect_sorted_rows(get_affected_orders(changes, current_lines)) == [
        (1,),
        (2,),
    ]
    reasons = collect_sorted_rows(
        find_invalid_changes(changes).select("change_id", "reject_reason")
    )
    assert reasons == [
        (2, "missing_key"),
        (3, "missing_value"),
        (4, "unknown_change_type"),
        (5, "unknown_table"),
    ]


def test_watermark_load_picks_up_late_lines_and_headers(
    make_sources, warehouse, monkeypatch
):
    early, late = "2024-01-01", "2024-06-01"
    sources = make_sources(
        sales_order_header=[
            order(n, freight=9, modified_date=modified_at)
            for n, modified_at in ((1, early), (2, early), (3, late))
        ],
        sales_order_detail=[
            make_order_line(n, order_id, line_total=1, modified_date=modified_at)
            for n, order_id, modified_at in (
                (1, 1, early),
                (2, 2, late),
                (3, 2, early),
                (4, 3, early),
            )
        ],
    )
    load = WatermarkLoad(sources, warehouse)

    def collect_stored_rows():
        return collect_sorted_rows(
            load.stored_rows().select("order_key", "delivery_cost", "written_by_run")
        )

    def fail_commit(*_args, **_kwargs):
        raise OSError("stopped")

    load.run(limit=late)
    assert collect_stored_rows() == [("SO1", 9, 1), ("SO2", 9, 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse, "commit", fail_commit)
        load.run()
    assert warehouse.marks()[HIGH_WATER_MARK_KEY] == "2024-01-01 00:00:00"
    for _ in range(2):
        load.run()
        assert collect_stored_rows() == [
            ("SO1", 9, 1),
            ("SO2", 4.5, 2),
            ("SO2", 4.5, 2),
            ("SO3", 9, 2),
        ]


def test_line_at_watermark_is_loaded_without_reloading_other_orders(
    make_sources, warehouse
):
    headers = [order(1), order(2)]
    lines = [make_order_line(1, 1), make_order_line(2, 2), make_order_line(3, 2)]
    for line_count in (2, 3, 3):
        load = WatermarkLoad(
            make_sources(
                sales_order_header=headers, sales_order_detail=lines[:line_count]
            ),
            warehouse,
        )
        load.run()
    assert collect_sorted_rows(
        load.stored_rows().select("order_key", "written_by_run")
    ) == [("SO1", 1), ("SO2", 2), ("SO2", 2)]


def test_geography_surrogate_keys_are_stable_across_runs(shop, warehouse):
    old_sources = shop.modified_before("2024-01-01", "postal_address")
    first_rows = collect_sorted_rows(
        assign_geography_keys(old_sources, warehouse).drop("is_new")
    )
    second_rows = collect_sorted_rows(assign_geography_keys(shop, warehouse))
    assert [row[:-1] for row in second_rows if not row[-1]] == first_rows
    assert [row[0] for row in second_rows] == list(
        range(1, len(second_rows) + 1)
    ) and len(second_rows) > len(first_rows)
    rerun_df = assign_geography_keys(shop, warehouse)
    assert collect_sorted_rows(rerun_df) == [(*row[:-1], False) for row in second_rows]
    members_sql = f"SELECT city_name, state_province_id, country_code FROM ({load_definition('geography_members')})"
    assert_matches_sql(
        rerun_df.drop("geography_key", "is_new"), members_sql, shop.folder
    )


def test_product_file_ingestion_is_idempotent(spark, shop, warehouse):
    first_df = products.dim_product_upsert(spark, shop.folder, warehouse.location)
    rerun_df = products.dim_product_upsert(spark, shop.folder, warehouse.location)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        first_df.withColumn("merge_action", lit("unchanged"))
    )
    history = products.dim_product_history(spark, shop.folder, warehouse.location)
    assert_matches_sql(history, load_definition("dim_product_history"), shop.folder)
    current = history.where("valid_to is null").select(
        "product_key", *products.VERSIONED_COLUMNS
    )
    assert collect_sorted_rows(current) == collect_sorted_rows(
        warehouse.table(DIM_PRODUCT, *current.columns)
    )
    quarantined = collect_sorted_rows(
        warehouse.read(products.QUARANTINE).select(
            "file_name", "csv_line", "reject_reason"
        )
    )
    assert len(quarantined) == 4 and ("products.csv", "1,P", "shape") in quarantined


def test_sync_check_detects_product_insert_and_delete(make_sources, warehouse):
    existing = {"product_id": 1, "product_number": "P-1"}
    probe = {"product_id": 2, "product_number": " PROBE "}
    original = make_sources(product=[existing])
    phases = {
        "1 before": original,
        "2 added": make_sources(product=[existing, probe]),
        "3 removed": original,
    }
    actual = collect_sorted_rows(check_product_sync(warehouse, phases, "PROBE"))
    assert actual == [
        ("1 before", 1, 0, 0, 0),
        ("2 added", 2, 1, 1, 0),
        ("3 removed", 1, 0, 0, 1),
    ]
