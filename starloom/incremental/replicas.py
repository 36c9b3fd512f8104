"""Apply CDC inserts, updates and deletes to replicas of the order header and order line tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from starloom.operators.compare import union_all
from starloom.operators.lookups import last_per_key
from starloom.sources.schemas import HEADER_STATE_COLUMNS, LINE_STATE_COLUMNS
from starloom.sources.tables import Sources


@dataclass(frozen=True)
class Replica:
    """A replica of a source table, maintained from the change feed.

    Each row stores the id of the last change applied to it, and deletes are soft deletes. An older change
    therefore never overwrites a newer one, even if they arrive out of order.
    """

    name: str
    source: str
    feed_name: str
    key: str
    columns: tuple[str, ...]
    required: tuple[str, ...]

    def seed(self, sources: Sources) -> DataFrame:
        """Return the initial state of the replica, before any change is applied."""
        return sources[self.source].selectExpr(
            *self.columns, "bigint(null) as last_change_id", "false as is_deleted"
        )

    def problem(self) -> Column:
        """Return the reject reason for a change to this table, or null if the change is valid."""
        return (
            when(isnull(self.key), "missing_key")
            .when(expr("change_type = 'delete'"), None)
            .when(
                expr("change_type not in ('insert', 'update')"), "unknown_change_type"
            )
            .when(
                expr(" or ".join(f"{name} is null" for name in self.required)),
                "missing_value",
            )
        )

    def usable(self, changes: DataFrame) -> DataFrame:
        """Return this table's valid changes, projected to the replica schema."""
        valid_changes = changes.where(
            (col("source_table") == self.feed_name) & self.problem().isNull()
        )
        return valid_changes.selectExpr(
            *self.columns,
            "change_id as last_change_id",
            "change_type = 'delete' as is_deleted",
        )

    def changed_keys(self, changes: DataFrame) -> DataFrame:
        return self.usable(changes).select(self.key).distinct()

    def changed_rows(self, current_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge `changes` into `current_df`, keeping the row with the highest change id per key.

        `current_df` must include the existing rows of all changed keys.
        """
        return last_per_key(
            self.usable(changes).unionByName(current_df), [self.key], ["last_change_id"]
        )


HEADER_REPLICA = Replica(
    name="order_headers",
    source="sales_order_header",
    feed_name="header",
    key="sales_order_id",
    columns=tuple(HEADER_STATE_COLUMNS),
    required=("sales_order_number", "online_order_flag", "order_date"),
)
LINE_REPLICA = Replica(
    name="order_lines",
    source="sales_order_detail",
    feed_name="detail",
    key="sales_order_detail_id",
    columns=tuple(LINE_STATE_COLUMNS),
    required=("product_id", "order_qty"),
)
REPLICAS = (HEADER_REPLICA, LINE_REPLICA)


def filter_active_rows(replica_df: DataFrame) -> DataFrame:
    return replica_df.where("not is_deleted").drop("is_deleted")


def sources_with_replicas(
    sources: Sources, headers: DataFrame, lines: DataFrame
) -> Sources:
    """Return `sources` with the order tables replaced by the active rows of their replicas."""
    return sources.replacing(
        sales_order_header=filter_active_rows(headers),
        sales_order_detail=filter_active_rows(lines),
    )


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that can't be applied, each with its `reject_reason`."""
    reason = lit("unknown_table")
    for replica in REPLICAS:
        reason = when(
            col("source_table") == replica.feed_name, replica.problem()
        ).otherwise(reason)
    return (
        changes.withColumn("reject_reason", reason)
        .where("reject_reason is not null")
        .distinct()
    )


def get_affected_orders(changes: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
    """Return the distinct order ids in the valid `changes` and in `extra_dfs` (e.g. the changed lines' current rows)."""
    order_dfs = (
        HEADER_REPLICA.usable(changes),
        LINE_REPLICA.usable(changes),
        *extra_dfs,
    )
    return union_all(df.select("sales_order_id") for df in order_dfs).distinct()
