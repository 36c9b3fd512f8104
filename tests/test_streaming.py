"""Test that streaming jobs match their batch results across restarts and replayed micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException

from starloom.definitions import load_definition
from starloom.incremental.orders import FACT_TABLE
from starloom.incremental.products import QUARANTINE
from starloom.plans.model import DIM_PRODUCT, FACT_ONLINE_SALES
from starloom.runtime.scratch import materialize
from starloom.streaming import monitors, tables
from starloom.streaming.runner import read_landing_stream, start_job
from tests.shop import make_change_event, order
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one file to the landing directory and returns a stream over that directory."""

    def append_landing_file(df, table):
        df.coalesce(1).write.parquet(str(tmp_path / "landing"), mode="append")
        return read_landing_stream(
            spark, str(tmp_path / "landing"), table, files_per_batch=1
        )

    return append_landing_file


@pytest.fixture
def run_with_a_crash(shop, warehouse, deliver, monkeypatch, small_ranges):
    """Run a job on half of a table, crash just after that batch is committed, and restart with the rest."""
    original_commit = warehouse.commit

    def commit_and_crash(*staged, marks=None):
        original_commit(*staged, marks=marks)
        if any(mark.startswith("stream.") for mark in marks or ()):
            raise OSError("power cut")

    def run(start_query, table):
        first_half_predicate = f"hash({', '.join(shop[table].columns)}, monotonically_increasing_id()) % 2 = 0"
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(warehouse, "commit", commit_and_crash)
            start_query(
                deliver(shop[table].where(first_half_predicate), table)
            ).awaitTermination()
        start_query(
            deliver(shop[table].where(f"not ({first_half_predicate})"), table)
        ).awaitTermination()

    return run


def test_fact_from_lines(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda lines_df: tables.load_fact_from_lines(lines_df, shop, warehouse),
        "sales_order_detail",
    )
    assert_matches_sql(
        warehouse.table(FACT_ONLINE_SALES),
        load_definition("fact_online_sales"),
        shop.folder,
    )


def test_fact_from_changes(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda changes_df: tables.follow_order_changes(changes_df, shop, warehouse),
        "order_changes",
    )
    assert_matches_sql(
        warehouse.read(FACT_TABLE),
        load_definition("fact_incremental_merge"),
        shop.folder,
    )


def test_product_upserts(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda lines_df: tables.upsert_products(lines_df, shop, warehouse),
        "product_csv",
    )
    expected_sql = f"SELECT * EXCLUDE (merge_action) FROM ({load_definition('dim_product_upsert')})"
    assert_matches_sql(warehouse.table(DIM_PRODUCT), expected_sql, shop.folder)
    assert warehouse.read(QUARANTINE).count() == 4


def test_daily_sales(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda lines_df: tables.sum_daily_sales(lines_df, shop, warehouse),
        "sales_order_detail",
    )
    assert_matches_sql(
        warehouse.read(tables.DAILY_SALES), load_definition("daily_sales"), shop.folder
    )


def test_change_monitor(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda changes_df: monitors.monitor_changes(changes_df, warehouse),
        "order_changes",
    )
    assert_matches_sql(
        monitors.change_windows(warehouse),
        load_definition("change_windows"),
        shop.folder,
    )


def test_line_matches(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda changes_df: monitors.match_inserts(changes_df, warehouse),
        "order_changes",
    )
    assert_matches_sql(
        warehouse.read(monitors.LINE_MATCHES),
        load_definition("order_line_matches"),
        shop.folder,
    )


def test_shipping_alerts(shop, warehouse, run_with_a_crash):
    run_with_a_crash(
        lambda changes_df: monitors.alert_on_late_shipping(changes_df, warehouse),
        "order_changes",
    )
    assert_matches_sql(
        warehouse.read(monitors.SHIPPING_ALERTS),
        load_definition("shipping_alerts"),
        shop.folder,
    )


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_shipment(
    make_sources, warehouse, deliver
):
    steps = [
        (make_change_event(1, "header", "insert", order(1)), []),
        (make_change_event(3, "header", "update", order(2), hours=168), []),
        (make_change_event(4, "header", "update", order(2), hours=169), [(1,)]),
        (
            make_change_event(
                2, "header", "update", order(1, ship_date="2025-01-08"), hours=168
            ),
            [],
        ),
    ]
    for event, expected_alerts in steps:
        changes_df = deliver(
            make_sources(order_changes=[event])["order_changes"], "order_changes"
        )
        monitors.alert_on_late_shipping(changes_df, warehouse).awaitTermination()
        assert (
            collect_sorted_rows(
                warehouse.read(monitors.SHIPPING_ALERTS).select("sales_order_id")
            )
            == expected_alerts
        )


def test_processing_time_trigger_picks_up_new_files_without_leaking_scratch_data(
    shop, warehouse, deliver, scratch_root
):
    batch_stats = []

    def record_batch_stats(batch_df):
        batch_stats.append(
            (materialize(batch_df).count(), len([*scratch_root.glob("*/*")]))
        )
        return []

    query = start_job(
        "cards",
        deliver(shop["credit_card"], "credit_card"),
        warehouse,
        record_batch_stats,
        every="0 seconds",
    )
    try:
        query.processAllAvailable()
        for _ in range(9):
            deliver(shop["credit_card"], "credit_card")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        batch_stats == [(shop["credit_card"].count(), 2)] * 10
        and len([*scratch_root.rglob("*")]) == 1
    )


def test_batch_fails_on_landing_file_with_missing_column(shop, warehouse, deliver):
    lines_df = deliver(
        shop["sales_order_detail"].withColumnRenamed("unit_price", "price"),
        "sales_order_detail",
    )
    with pytest.raises(StreamingQueryException, match="lacks unit_price"):
        tables.sum_daily_sales(lines_df, shop, warehouse).awaitTermination()
    assert tables.DAILY_SALES not in warehouse


def test_change_monitor_rejects_file_with_missing_column(shop, warehouse, deliver):
    changes_df = deliver(shop["order_changes"].drop("landed_at"), "order_changes")
    with pytest.raises(StreamingQueryException, match="lacks landed_at"):
        monitors.monitor_changes(changes_df, warehouse).awaitTermination()
    assert monitors.CHANGE_WINDOWS not in warehouse


def test_batch_that_fails_before_commit_is_replayed(shop, warehouse, deliver):
    def stage_and_crash(batch_df):
        warehouse.stage("cards", batch_df)
        raise OSError("power cut")

    cards_df = deliver(shop["credit_card"], "credit_card")
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_job("cards", cards_df, warehouse, stage_and_crash).awaitTermination()
    assert "cards" not in warehouse
    start_job(
        "cards",
        cards_df,
        warehouse,
        lambda batch_df: [warehouse.stage("cards", batch_df)],
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("cards")) == collect_sorted_rows(
        shop["credit_card"]
    )
