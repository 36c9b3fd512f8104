"""Allocate a group-level amount, such as an order's freight, across the group's rows by weight."""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from starloom.functions.money import with_money_columns
from starloom.operators.lookups import skew_aware_join
from starloom.operators.ordered import with_sliced_window_results, sum_before
from starloom.operators.skew import get_max_group_rows
from starloom.runtime.scratch import materialize


def allocate(
    rows: DataFrame,
    key: str,
    order: str,
    amount: Column,
    weight: Column,
    large_groups: bool = False,
) -> DataFrame:
    """Add each row's 1-based `position` in its group by `order`, and its `share` of the amount rounded to cents.

    `amount` and `weight` are doubles. The share is `(amount * weight) / total`, where the total is the sequential
    sum of the group's weights in order. Without a positive total, every row gets the full amount. Rounding
    remainders are not redistributed. With `large_groups`, each group is distributed across many tasks.
    """
    weighted = rows.withColumns({"_amount": amount, "_weight": weight})
    with_totals = (_with_totals_by_slices if large_groups else _with_totals_by_window)(
        weighted, key, order
    )
    return with_money_columns(
        with_totals, {"share": _proportional_share(col("_total"))}
    ).drop("_amount", "_weight", "_total")


def _proportional_share(total: Column) -> Column:
    return when(total > 0, expr("_amount * _weight") / total).otherwise(col("_amount"))


def _with_totals_by_window(rows: DataFrame, key: str, order: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy(order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": row_number().over(window),
            "_total": F.sum("_weight").over(unbounded_window),
        }
    )


def _with_totals_by_slices(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add row positions and weight totals for very large groups.

    A parallel sum of doubles differs from the sequential sum by at most a known error bound. The parallel sum is
    used when both ends of the error interval round every row's share to the same cents, which is nearly always.
    """
    indexed = with_sliced_window_results(
        rows, [key], [order], position=sum_before(lit(1))
    )
    numbered = indexed.withColumn("position", expr("int(position + 1)"))
    error_bound = 2 * sys.float_info.epsilon * count("*") * F.sum(F.abs("_weight"))
    totals = materialize(
        numbered.groupBy(key).agg(
            F.sum("_weight").alias("_total"), error_bound.alias("_slack")
        )
    )

    low = expr("_total - _slack")
    high = expr("_total + _slack")
    estimated = skew_aware_join(numbered, totals, key, skewed_like=numbered)
    with_bounds = with_money_columns(
        estimated,
        {"_low": _proportional_share(low), "_high": _proportional_share(high)},
    )
    is_ambiguous = ((low > 0) != (high > 0)) | expr("_low is distinct from _high")
    ambiguous_keys = materialize(with_bounds.where(is_ambiguous).select(key).distinct())
    totals = totals.drop("_slack")
    if not ambiguous_keys.isEmpty():
        sequential_totals = _sum_sequentially(
            numbered.join(ambiguous_keys, key, "left_semi"), key
        )
        totals = materialize(
            totals.join(ambiguous_keys, key, "left_anti").unionByName(sequential_totals)
        )
    return skew_aware_join(numbered, totals, key, skewed_like=numbered)


def _sum_sequentially(numbered: DataFrame, key: str) -> DataFrame:
    """Sum each group's weights in order. Blocks are collected in parallel, so only the final sum is sequential."""
    block_id = expr(f"position div {get_max_group_rows(numbered.sparkSession)}").alias(
        "_block"
    )
    ordered_weights = sort_array(collect_list(struct("position", "_weight")))["_weight"]
    blocks = numbered.groupBy(key, block_id).agg(ordered_weights.alias("_weights"))
    sorted_blocks = blocks.repartition(key).sortWithinPartitions(key, "_block")
    weights = sorted_blocks.select(key, explode("_weights").alias("_weight"))
    return weights.groupBy(key).agg(F.sum("_weight").alias("_total"))
