"""Many-to-one joins, and helpers that deduplicate their right side.

These joins use no hints. Spark broadcasts a side whose size is below the session's threshold. Otherwise the
join is shuffled, and its hot keys are salted.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, row_number, struct

from starloom.operators.sieve import split_by_bloom_filter
from starloom.operators.skew import estimate_frequent_values, approx_most_frequent
from starloom.runtime.session import (
    fits_broadcast,
    get_observed_metrics,
    plan_fingerprint,
    get_shuffle_partitions,
)

SALT_COLUMN = "_route"

# Each salt bucket holds about 1/N of an average partition, so that the buckets distribute evenly.
_SPLITS_PER_PARTITION = 16


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows`, which may contain hot keys, to a lookup table with the same join key names.

    `skewed_like` should be cheap to scan and have roughly the same key distribution as `rows`. See `add_join_salt`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows, lookup_df = add_join_salt(rows, lookup_df, keys, skewed_like, salt_by)
    return rows.join(lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def add_join_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    skewed_like: DataFrame | None,
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides of a join on `keys`, as an extra join key that lets hot keys be split.

    A lookup table that Spark will broadcast gets a constant salt. Otherwise each hot key in `skewed_like` gets
    several salt values. Its rows are distributed across them by hashing `salt_by` (all columns by default), and
    its lookup rows are replicated once per salt value.

    All other keys get a single salt value and are left to adaptive query execution (AQE). AQE splits a skewed key
    only if both sides come directly from a shuffle and the next operator doesn't rely on the join's partitioning,
    as an aggregate or a second join on the same key would. Joining on the salt ensures this, because no adjacent
    operator is partitioned by it.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"both sides of a lookup need the same types for {', '.join(keys)}"
        )
    if fits_broadcast(lookup_df):
        return rows.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    key_hash = f"xxhash64({', '.join(keys)})"
    salt_counts = (
        {} if skewed_like is None else _compute_salt_counts(skewed_like, key_hash)
    )
    if not salt_counts:
        # The optimizer would remove a constant salt. One bit of the key hash is kept, and adds little shuffle data.
        default_salt = expr(f"{key_hash} & 1")
        return rows.withColumn(SALT_COLUMN, default_salt), lookup_df.withColumn(
            SALT_COLUMN, default_salt
        )

    map_entries = ", ".join(
        f"{value}L, {count}" for value, count in salt_counts.items()
    )
    salt_count_expr = f"if({key_hash} in ({', '.join(f'{value}L' for value in salt_counts)}), map({map_entries})[{key_hash}], 1)"
    salt_expr = f"pmod(hash({', '.join(salt_by or rows.columns)}), {salt_count_expr})"
    replicated_df = lookup_df.withColumn(
        SALT_COLUMN, expr(f"explode(sequence(0, {salt_count_expr} - 1))")
    )
    return rows.withColumn(SALT_COLUMN, expr(salt_expr)), replicated_df


def _compute_salt_counts(rows: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the salt count for each key hash that would fill at least half a shuffle partition (at most 250 keys)."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashes_df = rows.selectExpr(f"{key_hash} as key")
    profile = _get_skew_profile(plan_fingerprint(hashes_df))
    if profile.shares is None:
        profile.shares = {
            key: count / total
            for key, count, total in estimate_frequent_values(
                hashes_df, "key"
            ).collect()
        }
    partitions_per_key = {
        key: num_partitions * share for key, share in profile.shares.items()
    }
    return {
        key: math.ceil(size * _SPLITS_PER_PARTITION)
        for key, size in partitions_per_key.items()
        if size >= 0.5
    }


@contextmanager
def profiling(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield `rows` for a job that aggregates all of them, using that scan to profile `key` skew for later joins."""
    if fits_broadcast(rows):
        yield rows
        return
    observation = Observation()
    key_hash = f"xxhash64({key})"
    yield rows.observe(
        observation,
        approx_most_frequent(key_hash).alias("top"),
        F.count("*").alias("total"),
    )
    metrics = get_observed_metrics(observation)
    shares = {
        value: count / metrics["total"] for value, count in metrics.get("top", ())
    }
    _get_skew_profile(
        plan_fingerprint(rows.selectExpr(f"{key_hash} as key"))
    ).shares = shares


@dataclass
class _SkewProfile:
    shares: dict[int, float] | None = None


@functools.lru_cache(maxsize=256)
def _get_skew_profile(_plan: int) -> _SkewProfile:
    """Return a plan's cached hot key profile, shared by its joins. A stale one affects balance, not correctness."""
    return _SkewProfile()


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows`, which should be cheap to scan, to `keys_df`, which must be distinct and have only key columns."""
    candidates_df = (
        rows if fits_broadcast(keys_df) else split_by_bloom_filter(rows, keys_df)[0]
    )
    return skew_aware_join(
        candidates_df, keys_df, keys_df.columns, "left_semi", skewed_like=rows
    ).select(*rows.columns)


def lookup_max_surrogate_key(
    rows: DataFrame,
    dim_df: DataFrame,
    natural_keys: Sequence[str],
    key: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Look up a dimension's surrogate `key` by natural key, taking the highest if several members match."""
    return skew_aware_join(
        rows,
        dim_df.groupBy(*natural_keys).agg(F.max(key).alias(key)),
        natural_keys,
        skewed_like=skewed_like,
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`, nulls first. Rows are partially aggregated before the shuffle."""
    return _select_row_per_key(
        rows, keys, min_by(_pack_non_key_columns(rows, keys), struct(*order))
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order`. Nulls sort first, so non-null values take precedence."""
    return _select_row_per_key(
        rows, keys, max_by(_pack_non_key_columns(rows, keys), struct(*order))
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `k` rows per key with a 1-based `rank_column`. Each task shuffles only its local top `k`."""
    ranked_df = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col(rank_column) <= k)


def _pack_non_key_columns(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(agg_expr.alias("_row"))
        .select(*keys, "_row.*")
        .select(*rows.columns)
    )
