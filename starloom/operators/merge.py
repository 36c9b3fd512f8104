"""Key-based upserts."""

from pyspark.sql import DataFrame

from starloom.operators.lookups import skew_aware_join, filter_by_keys
from starloom.operators.sieve import split_by_bloom_filter
from starloom.runtime.scratch import materialize
from starloom.runtime.session import fits_broadcast


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Remove the rows of `target_df` whose key is in `keys_df`, then append `updates_df`.

    `keys_df` contains only the key columns. A key with no corresponding update is deleted, and one key
    may match several rows, such as all lines of an order.
    """
    unchanged_df = skew_aware_join(
        target_df, keys_df, keys_df.columns, "left_anti", skewed_like=target_df
    )
    return unchanged_df.select(*target_df.columns).unionByName(updates_df)


def split_upsert(
    target_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `upsert` result in two parts: rows that stay in their `target_df` partition, and all other rows."""
    if fits_broadcast(keys_df):
        return (
            target_df.join(keys_df, keys_df.columns, "left_anti").select(
                *target_df.columns
            ),
            updates_df,
        )
    candidates_df, unmatched_df = split_by_bloom_filter(target_df, keys_df)
    false_positives_df = materialize(
        candidates_df.select(*keys_df.columns)
        .distinct()
        .join(keys_df, keys_df.columns, "left_anti")
    )
    return unmatched_df, filter_by_keys(candidates_df, false_positives_df).unionByName(
        updates_df
    )
