"""Streaming monitors for the order CDC feed: feed health, lines without a header, and late shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import to_micros
from starloom.operators.lookups import SALT_COLUMN, skew_aware_join, add_join_salt
from starloom.runtime.scratch import materialize
from starloom.runtime.session import create_literal_df
from starloom.streaming.runner import start_job
from starloom.warehouse.store import Snapshot, TableStore

CHANGE_WINDOWS = "change_windows"
ORDER_INSERTS = "order_inserts"
LINE_MATCHES = "order_line_matches"
HEADER_EVENTS = "header_events"
ORDER_OPENINGS = "order_openings"
SHIPPING_CLOCK = "shipping_clock"
SHIPPING_ALERTS = "shipping_alerts"

WINDOW_DURATION = "5 minutes"
LATENESS_THRESHOLD = "interval 5 minutes"
SHIPPING_SLA_MICROS = 168 * 3600 * 10**6
MATCH_TOLERANCE_MICROS = 3600 * 10**6


def monitor_changes(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Track volume, redeliveries and delays per five-minute commit-time window. Read them with `change_windows`.

    The state store retains every change id, so a redelivery is detected however late it arrives. Only the
    windows updated by a batch are written. All five input columns are required, so a null, such as one
    from a file missing that column, fails the batch.
    """
    not_null_template = "coalesce({0}, raise_error('a landed change lacks {0}')) as {0}"
    required_columns = (
        "change_id",
        "source_table",
        "change_type",
        "changed_at",
        "landed_at",
    )
    deliveries_df = changes.selectExpr(*map(not_null_template.format, required_columns))
    deduplicated_df = deliveries_df.dropDuplicates(["change_id"]).withColumn(
        "is_first", lit(True)
    )
    combined_df = deduplicated_df.unionByName(
        deliveries_df.withColumn("is_first", lit(False))
    )
    window_metrics_df = combined_df.groupBy(
        window("changed_at", WINDOW_DURATION), "source_table"
    ).agg(
        expr("count_if(is_first) as change_count"),
        expr("count_if(not is_first) - count_if(is_first) as redeliveries"),
        expr("count_if(is_first and change_type = 'delete') as delete_count"),
        expr(
            f"count_if(is_first and landed_at - changed_at > {LATENESS_THRESHOLD}) as late_count"
        ),
        expr(
            "double(cast(max(landed_at - changed_at) as decimal(18,6))) as max_delay_seconds"
        ),
    )

    def merge_windows(batch_df: DataFrame) -> list[Snapshot]:
        key_expr = "struct(window.start as window_start, source_table) as window_key"
        keyed_df = batch_df.selectExpr(
            key_expr, "window.start as micros", "* except (window, source_table)"
        )
        keyed_df = keyed_df.withColumn("micros", to_micros("micros"))
        return [store.stage_merge(CHANGE_WINDOWS, keyed_df, "micros", "window_key")]

    return start_job(
        "change_monitor", window_metrics_df, store, merge_windows, every, mode="update"
    )


def change_windows(store: TableStore) -> DataFrame:
    return store.read(CHANGE_WINDOWS).selectExpr(
        "window_key.*", "* except (window_key, micros)"
    )


def match_lines_to_headers(
    header_changes: DataFrame,
    line_changes: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Join line inserts to header inserts of the same order committed up to an hour earlier or later.

    An unmatched line is stored with null header columns until its header arrives. A stream-stream outer
    join would require a watermark, so the inserts are persisted and affected orders are rematched instead.
    """
    inserts_df = header_changes.withColumn("is_header", lit(True)).unionByName(
        line_changes.withColumn("is_header", lit(False))
    )
    inserts_df = inserts_df.where("change_type = 'insert'")

    def rematch_orders(batch_df: DataFrame) -> list[Snapshot]:
        new_inserts_df = batch_df.select(
            "change_id",
            "is_header",
            "sales_order_id",
            "changed_at",
            "product_id",
            "customer_id",
        )
        inserts_snapshot = store.stage_merge(
            ORDER_INSERTS,
            new_inserts_df.distinct(),
            "sales_order_id",
            "change_id",
            "is_header",
        )
        affected_orders_df = batch_df.select("sales_order_id").distinct()
        matches_df = _join_header_and_line_inserts(
            store.scan(inserts_snapshot, among=affected_orders_df)
        )
        return [
            inserts_snapshot,
            store.stage_merge(
                LINE_MATCHES, matches_df, "sales_order_id", replaced=affected_orders_df
            ),
        ]

    return start_job("order_line_match", inserts_df, store, rematch_orders, every)


def match_inserts(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Run `match_lines_to_headers` on a feed that contains both header and line changes."""
    headers_df = changes.where("source_table = 'header'")
    lines_df = changes.where("source_table = 'detail'")
    return match_lines_to_headers(headers_df, lines_df, store, every)


def _join_header_and_line_inserts(inserts_df: DataFrame) -> DataFrame:
    """Join on order and hour bucket, so that a high-volume order compares only inserts that are close in time."""
    bucketed_df = inserts_df.withColumn("at", to_micros("changed_at"))
    bucketed_df = bucketed_df.withColumn(
        "hour", expr(f"at div {MATCH_TOLERANCE_MICROS}")
    )
    lines_df = bucketed_df.where("not is_header").selectExpr(
        "sales_order_id",
        "hour",
        "at",
        "change_id as line_change_id",
        "product_id",
        "changed_at as line_changed_at",
    )
    headers_df = bucketed_df.where("is_header").selectExpr(
        "sales_order_id",
        "explode(sequence(hour - 1, hour + 1)) as hour",
        "at as header_at",
        "change_id as header_change_id",
        "customer_id",
        "changed_at as header_changed_at",
    )
    lines_df, headers_df = add_join_salt(
        lines_df, headers_df, ["sales_order_id", "hour"], skewed_like=lines_df
    )
    join_keys = {
        name: f"header_{name}" for name in ("sales_order_id", "hour", SALT_COLUMN)
    }
    key_conditions = [
        col(line_key) == col(header_key) for line_key, header_key in join_keys.items()
    ]
    within_tolerance = expr(f"abs(at - header_at) <= {MATCH_TOLERANCE_MICROS}")
    return lines_df.join(
        headers_df.withColumnsRenamed(join_keys),
        [*key_conditions, within_tolerance],
        "left",
    ).select(
        "line_change_id",
        "header_change_id",
        "sales_order_id",
        "product_id",
        "line_changed_at",
        "customer_id",
        "header_changed_at",
    )


def alert_on_late_shipping(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain alerts for new online orders that were neither shipped nor deleted within seven days.

    The event-time clock is the latest commit time seen. Each batch evaluates its own orders and those whose
    deadline has just passed, so a late-arriving event for an on-time shipment retracts the alert. Events are
    range-partitioned by order id and order openings by time, so neither lookup scans the full history.
    """
    event_columns = (
        "change_id",
        "sales_order_id",
        "changed_at",
        "change_type = 'insert' and online_order_flag is true as opens",
        "change_type = 'delete' or ship_date is not null as settles",
    )

    def update_alerts(batch_df: DataFrame) -> list[Snapshot]:
        new_events_df = batch_df.selectExpr(*event_columns).distinct()
        events_snapshot = store.stage_merge(
            HEADER_EVENTS, new_events_df, "sales_order_id", "change_id"
        )
        new_openings_df = new_events_df.where("opens").select(
            to_micros("changed_at").alias("at"), "change_id", "sales_order_id"
        )
        openings_snapshot = store.stage_merge(
            ORDER_OPENINGS, new_openings_df, "at", "change_id"
        )

        previous_micros = (
            store.read(SHIPPING_CLOCK).first()[0] if SHIPPING_CLOCK in store else None
        )
        current_micros = batch_df.agg(
            greatest(F.max(to_micros("changed_at")), lit(previous_micros))
        ).first()[0]
        affected_orders_df = batch_df.select("sales_order_id")
        if previous_micros is not None:
            newly_due_df = store.scan_between(
                openings_snapshot,
                previous_micros - SHIPPING_SLA_MICROS,
                current_micros - SHIPPING_SLA_MICROS,
            )
            affected_orders_df = affected_orders_df.union(
                newly_due_df.select("sales_order_id")
            )
        affected_orders_df = materialize(affected_orders_df.distinct())
        alerts_df = _find_missed_deadlines(
            store.scan(events_snapshot, among=affected_orders_df)
        ).where(to_micros("due_at") < lit(current_micros))
        return [
            events_snapshot,
            openings_snapshot,
            store.stage(
                SHIPPING_CLOCK,
                create_literal_df(store.spark, [[current_micros]], "micros bigint"),
            ),
            store.stage_merge(
                SHIPPING_ALERTS,
                alerts_df,
                "sales_order_id",
                replaced=affected_orders_df,
            ),
        ]

    return start_job(
        "shipping_alerts",
        changes.where("source_table = 'header'"),
        store,
        update_alerts,
        every,
    )


def _find_missed_deadlines(events_df: DataFrame) -> DataFrame:
    openings_df = (
        events_df.where("opens")
        .groupBy("sales_order_id")
        .agg(F.min("changed_at").alias("opened_at"))
    )
    joined_df = skew_aware_join(
        events_df, openings_df, "sales_order_id", "inner", skewed_like=events_df
    )
    orders_df = joined_df.groupBy("sales_order_id", "opened_at").agg(
        expr(f"opened_at + interval {SHIPPING_SLA_MICROS} microseconds as due_at"),
        expr(
            "min(changed_at) filter (where settles and changed_at >= opened_at) as settled_at"
        ),
    )
    return orders_df.where("settled_at is null or settled_at > due_at")
