"""Detection of hot keys, which have too many rows for a single task.

Partial aggregation handles a skewed `groupBy`, but a window partition, a collected group or a shuffle join
key is processed by a single task. Operators that use these check for hot keys first, and process them on a
separate code path that distributes each key across many tasks. Both paths produce the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from starloom.runtime.scratch import materialize
from starloom.runtime.session import estimate_size_bytes, get_shuffle_partitions

MAX_GROUP_ROWS_SETTING = "spark.starloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

TASK_ROWS_SETTING = "spark.starloom.taskRows"
DEFAULT_TASK_ROWS = 750_000

# A value is frequent if it occurs in at least 0.5% of rows. The sketch's count error is below 0.03% of the
# rows, so a 0.45% threshold has no false negatives, and at most 1 / 0.42% values can reach it.
_MIN_FREQUENT_SHARE = 0.0045
_MAX_FREQUENT_VALUES = 250
_SKETCH_SIZE = 10_000
_SKETCH_MERGE_GROUPS = 64

# Up to this many hot keys are collected to the driver, which takes only one pass. Larger sets are materialized.
_MAX_INLINE_KEYS = 1_000

_REPARTITION_TARGET_BYTES = 2**20


def get_max_group_rows(spark: SparkSession, at_most: int | None = None) -> int:
    """Return the maximum rows per group that a task may hold. Operators with quadratic cost cap it with `at_most`."""
    limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    return min(limit, at_most or limit)


def find_hot_keys(
    df: DataFrame, key: str, at_most: int | None = None
) -> DataFrame | None:
    """Return the values of `key` whose row count exceeds `get_max_group_rows`, or None if there are none."""
    limit = get_max_group_rows(df.sparkSession, at_most)
    hot_keys_df = df.groupBy(key).count().where(f"count > {limit}").select(key)
    collected_keys = hot_keys_df.limit(_MAX_INLINE_KEYS + 1).toArrow()
    if collected_keys.num_rows > _MAX_INLINE_KEYS:
        return materialize(hot_keys_df)
    return (
        df.sparkSession.createDataFrame(collected_keys, hot_keys_df.schema)
        if collected_keys.num_rows
        else None
    )


def split_by_hot_keys(
    df: DataFrame, key: str, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows whose key is in `hot`."""
    hot = hot.withColumnRenamed(key, "_hot")
    is_hot = expr(f"`{key}` <=> _hot")
    return df.join(hot, is_hot, "left_anti"), df.join(hot, is_hot, "left_semi")


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across at least all cores, up to the shuffle partition count, before a step that multiplies rows.

    Spark sizes tasks by their input, so it would otherwise run that step in only a few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _REPARTITION_TARGET_BYTES,
    )
    return df.repartition(min(num_partitions, get_shuffle_partitions(spark)), *columns)


def repartition_by_row_count(df: DataFrame, row_count: int, *columns: str) -> DataFrame:
    """Repartition about `row_count` rows by `columns`, before a step that holds each task's rows in memory.

    Spark sizes tasks by compressed bytes, and never creates more tasks than there are shuffle partitions. Here the
    partition count scales with the row count. Input small enough for one task per core is returned unchanged.
    """
    spark = df.sparkSession
    num_partitions = (
        row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))) + 1
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        df.repartition(num_partitions, *columns) if num_partitions > parallelism else df
    )


def approx_most_frequent(value_expr: str) -> Column:
    """Aggregate the most frequent values and their counts, using a sketch small enough for `DataFrame.observe`."""
    return expr(
        f"approx_top_k({value_expr}, {_MAX_FREQUENT_VALUES}, {_SKETCH_SIZE // 10})"
    )


def estimate_frequent_values(df: DataFrame, column: str) -> DataFrame:
    """Return each `key_value` that makes up at least 0.5% of a column's non-null `total_rows`, with its `estimated_rows`.

    Returns at most 250 values. Takes one scan, which shuffles only a fixed-size frequent-items sketch per task.
    """
    non_null_df = df.where(col(column).isNotNull())
    # Merge the sketches in two stages, so that no single task has to read every sketch in the cluster.
    partial_sketches_df = non_null_df.groupBy(
        (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
    ).agg(
        expr(f"approx_top_k_accumulate(`{column}`, {_SKETCH_SIZE}) as sketch"),
        count("*").alias("rows"),
    )
    # Spark fails when merging zero sketches. With a grouping key, tasks with no input skip the merge.
    merged_df = partial_sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_SKETCH_SIZE}) as sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {_MAX_FREQUENT_VALUES}))", "total_rows"
    )
    frequent_df = top_k_df.where(f"count >= {_MIN_FREQUENT_SHARE} * total_rows")
    return frequent_df.selectExpr(
        "item as key_value", "count as estimated_rows", "total_rows"
    )
