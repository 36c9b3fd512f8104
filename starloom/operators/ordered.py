"""Window calculations that stay parallel when a group, or the whole table, is very large.

A large group is range-partitioned into slices by its sort order. The window is evaluated within each slice,
and per-slice aggregates are carried over to the group's other slices to complete the result.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.skew import split_by_hot_keys
from starloom.runtime.scratch import materialize


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation whose partial results can be merged across slices.

    `over` evaluates it over a window of either rows or slice summaries. `summary` aggregates a slice,
    given the value and the sort order. `merge` combines a row's local result with its slice's carryover.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowCalculation:
    """Sum `value` over the group's preceding rows. The first row gets 0."""
    return WindowCalculation(
        value,
        over=lambda v, window: coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), lit(0)
        ),
        summary=lambda v, _order: F.sum(v),
        merge=operator.add,
    )


def max_before(value: Column) -> WindowCalculation:
    """Take the maximum `value` over the group's preceding rows. The first row gets null."""
    return WindowCalculation(
        value,
        over=lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        summary=lambda v, _order: F.max(v),
        merge=greatest,
    )


def lag_value(value: Column) -> WindowCalculation:
    """Take the previous row's `value`, or null for the first row. Wrap nullable values in a struct."""
    return WindowCalculation(
        value,
        over=lambda v, window: lag(v).over(window),
        summary=max_by,
        merge=coalesce,
    )


def lead_value(value: Column) -> WindowCalculation:
    """Take the next row's `value`, or null for the last row. Wrap nullable values in a struct."""
    return WindowCalculation(
        value,
        over=lambda v, window: lead(v).over(window),
        summary=min_by,
        merge=coalesce,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def scan_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    hot: DataFrame | None,
    **results: WindowCalculation,
) -> DataFrame:
    """Add the window columns in `results` per `key`. Keys in `hot` are sliced; the rest use a regular window."""
    if hot is not None:
        regular_df, hot_df = split_by_hot_keys(rows, key, hot)
        hot_results_df = with_sliced_window_results(hot_df, [key], order, **results)
        return scan_groups(regular_df, key, order, None, **results).unionByName(
            hot_results_df
        )
    window = Window.partitionBy(key).orderBy(*order)
    return rows.withColumns(
        {name: calc.over(calc.value, window) for name, calc in results.items()}
    )


def with_sliced_window_results(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **results: WindowCalculation,
) -> DataFrame:
    """Add the window columns in `results`, slicing every group. If `keys` is empty, the table is a single group.

    `order` sorts ascending with nulls first, and should be unique within a group.
    """
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    partitioned_df = rows.repartitionByRange(*keys, *order)
    group_key = struct(*keys) if keys else lit(0)
    sliced_df = materialize(
        partitioned_df.withColumns(
            {"_group": group_key, "_slice": spark_partition_id()}
        )
    )

    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    result_df = sliced_df.withColumns(
        {name: calc.over(calc.value, window) for name, calc in results.items()}
    )
    if len(sliced_df.inputFiles()) > 1:
        # Only a slice's first and last groups can span slices, so at most two rows per shuffle partition are broadcast.
        result_df = result_df.join(
            broadcast(_compute_slice_carryover(sliced_df, order, results)),
            ["_group", "_slice"],
            "left",
        )
        for name, calc in results.items():
            local = col(name)
            carryover = col(f"_carried_{name}")
            result_df = result_df.withColumn(
                name,
                when(carryover.isNull(), local).otherwise(calc.merge(local, carryover)),
            )
    return result_df.select(*rows.columns, *results)


def _compute_slice_carryover(
    sliced_df: DataFrame, order: Sequence[str], results: dict[str, WindowCalculation]
) -> DataFrame:
    """For each slice of a multi-slice group, compute the contribution of the group's other slices."""
    summaries_df = sliced_df.groupBy("_group", "_slice").agg(
        *(
            calc.summary(calc.value, struct(*order)).alias(name)
            for name, calc in results.items()
        )
    )
    group_window = Window.partitionBy("_group")
    carryover_columns = [
        calc.over(col(name), group_window.orderBy("_slice")).alias(f"_carried_{name}")
        for name, calc in results.items()
    ]
    carryover_df = summaries_df.select(
        "_group",
        "_slice",
        *carryover_columns,
        count("*").over(group_window).alias("_pieces"),
    )
    return carryover_df.where("_pieces > 1")


def number_rows(
    rows: DataFrame, order: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order`, starting at `first`, for use as surrogate keys."""
    indexed_df = with_sliced_window_results(
        rows, [], order, **{output_column: sum_before(lit(1))}
    )
    return indexed_df.withColumn(output_column, col(output_column) + first)
