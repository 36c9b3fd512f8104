"""Union and compare DataFrames."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, expr, lit, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending a `label_col` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def count_rows(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the `table_name` and exact row count of each table, including empty ones, in a single query plan."""
    return union_with_label(
        {table: df.agg(count("*").alias(count_col)) for table, df in tables.items()},
        "table_name",
    )


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with the counts `first_rows`, `second_rows`, `only_in_first` and `only_in_second`.

    The comparison is null-safe, uses all columns and counts duplicates. Both directions share one shuffle.
    """
    combined = first.withColumn("_first", lit(True)).unionByName(
        second.withColumn("_first", lit(False))
    )
    row_counts = combined.groupBy(*first.columns).agg(
        expr("count_if(_first) as _in_first"),
        expr("count_if(not _first) as _in_second"),
    )
    return row_counts.selectExpr(
        "coalesce(sum(_in_first), 0) as first_rows",
        "coalesce(sum(_in_second), 0) as second_rows",
        "coalesce(sum(greatest(_in_first - _in_second, 0)), 0) as only_in_first",
        "coalesce(sum(greatest(_in_second - _in_first, 0)), 0) as only_in_second",
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order, or '' if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose row was 'added', 'removed' or 'changed', with both rows as structs `old` and `new`.

    `changed_columns` lists the columns that differ, and is null unless the row changed.
    """
    value_cols = [name for name in old.columns if name not in key]
    before = old.select(*key, struct(*value_cols).alias("old"))
    after = new.select(*key, struct(*value_cols).alias("new"))
    diffs = before.join(after, list(key), "full").where("old is distinct from new")
    diff_type = expr(
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end"
    )
    changed_cols = concat_matching_names(
        {
            name: expr(f"old.`{name}` is distinct from new.`{name}`")
            for name in value_cols
        }
    )
    return diffs.withColumns(
        {
            "diff_type": diff_type,
            "changed_columns": when(diff_type == "changed", changed_cols),
        }
    )
