"""Pre-load profiling of the order tables: null counts, cardinality and skewed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from starloom.functions.text import is_blank
from starloom.operators.compare import union_with_label, union_all
from starloom.operators.skew import estimate_frequent_values
from starloom.runtime.session import create_literal_df
from starloom.sources.tables import Sources

PROFILED_TABLES = ("sales_order_header", "sales_order_detail")
MONITORED_KEYS = {
    "product_id": "sales_order_detail",
    "customer_id": "sales_order_header",
}


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the order headers and lines."""
    sources = Sources(spark, source_dir)
    return union_with_label(
        {table: profile_columns(sources[table]) for table in PROFILED_TABLES},
        "table_name",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's rows, nulls, blanks, exact distinct values and occurrences of its most frequent value.

    Columns of the same type are counted together, so each is read once and no value is cast to string.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    frequencies = union_all(
        _count_value_frequencies(df, names, data_type)
        for data_type, names in columns_by_type.items()
    )
    profiles = frequencies.groupBy("column_name").agg(
        expr("sum(count) as total_rows"),
        expr("sum(count) filter (where is_null) as null_rows"),
        expr("sum(count) filter (where is_blank and not is_null) as blank_rows"),
        expr("count_if(not is_null) as distinct_values"),
        expr("max(count) filter (where not is_null) as top_value_rows"),
    )
    column_names_df = create_literal_df(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return column_names_df.join(profiles, "column_name", "left").fillna(0)


def _count_value_frequencies(
    df: DataFrame, columns: list[str], data_type: str
) -> DataFrame:
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    blank_flag = is_blank("value") if data_type == "string" else lit(False)
    return value_counts.select(
        "column_name",
        "count",
        isnull("value").alias("is_null"),
        blank_flag.alias("is_blank"),
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the products and customers that account for at least 0.5% of rows, with estimated row counts."""
    sources = Sources(spark, source_dir)
    return union_with_label(
        {
            key: estimate_frequent_values(sources[table], key)
            for key, table in MONITORED_KEYS.items()
        },
        "column_name",
    )
