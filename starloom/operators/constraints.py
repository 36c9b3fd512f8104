"""Database constraint checks, implemented as queries because Parquet does not enforce constraints."""

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, expr, inline, lit, struct

from starloom.operators.compare import union_with_label

# Optional column listing the columns of a row whose values overflowed even their storage type and are null.
OVERFLOWS_COLUMN = "overflows"

_INTEGER_BITS = {"smallint": 16, "int": 32}


def profile_key(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return one row with `total_rows`, `distinct_keys`, `repeated_keys` and `incomplete_rows`, in a single scan.

    Key comparison is null-safe. A row is incomplete if it has a null in a `required` column.
    """
    has_null = " or ".join(f"`{name}` is null" for name in required) or "false"
    key_counts = df.groupBy(*key).agg(
        expr("count(*) as _rows"), expr(f"count_if({has_null}) as _incomplete")
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) as total_rows",
        "count(*) as distinct_keys",
        "count_if(_rows > 1) as repeated_keys",
        "coalesce(sum(_incomplete), 0) as incomplete_rows",
    )


def profile_foreign_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `column_name` and non-null `key_value`, with its `key_rows` count and `is_orphan` flag.

    `parents` maps each integer foreign key column to a one-column table of unique valid keys. All columns are
    counted in one scan, and only their distinct values are joined, so hot keys do not skew the join.
    """
    foreign_keys = df.selectExpr(*(f"bigint(`{name}`) as `{name}`" for name in parents))
    key_values = foreign_keys.unpivot(
        [], list(parents), "column_name", "key_value"
    ).where("key_value is not null")
    key_counts = key_values.groupBy("column_name", "key_value").agg(
        F.count("*").alias("key_rows")
    )
    parent_keys = union_with_label(
        {name: parent.toDF("key_value") for name, parent in parents.items()},
        "column_name",
    )
    joined = key_counts.join(
        parent_keys.withColumn("is_orphan", lit(False)),
        ["column_name", "key_value"],
        "left",
    )
    return joined.fillna({"is_orphan": True})


def count_violations(
    df: DataFrame, label_cols: Sequence[str], rules: Mapping[tuple[str, ...], Column]
) -> DataFrame:
    """Return one row per rule, with its `label_cols` and `violations` count. Rules are aggregates sharing one scan."""
    rule_results = [
        struct(
            *(lit(label).alias(name) for name, label in zip(label_cols, labels)),
            count.alias("violations"),
        )
        for labels, count in rules.items()
    ]
    return df.agg(array(*rule_results).alias("findings")).select(inline("findings"))


def violates_type(df: DataFrame, column: str, data_type: str) -> Column:
    """Like `exceeds_type`, but also true for rows that list `column` in `OVERFLOWS_COLUMN`."""
    exceeds = exceeds_type(column, data_type)
    return (
        exceeds | array_contains(OVERFLOWS_COLUMN, column)
        if OVERFLOWS_COLUMN in df.columns
        else exceeds
    )


def exceeds_type(column: str, data_type: str) -> Column:
    """Return whether a value is too long or out of range for a SQL type. Null is valid for every type."""
    if char_match := re.fullmatch(r"(?:var)?char\((\d+)\)", data_type):
        return expr(f"coalesce(length(`{column}`), 0) > {char_match[1]}")
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        max_value = Decimal(10**precision - 1).scaleb(-scale)
        min_value = -max_value
    elif data_type in _INTEGER_BITS:
        min_value = -(2 ** (_INTEGER_BITS[data_type] - 1))
        max_value = -min_value - 1
    else:
        return lit(False)
    return expr(f"(`{column}` < {min_value} or `{column}` > {max_value}) is true")
