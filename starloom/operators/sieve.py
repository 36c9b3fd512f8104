"""Bloom filtering to prune rows before a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starloom.runtime.scratch import materialize

_KEYS_PER_WORD = 6
_MAX_BLOOM_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely don't.

    Each key sets three bits in one word of a Bloom filter. The filter's size is capped, so it can always be broadcast.
    Beyond a few million keys, the false positive rate increases.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(
        f"pmod(shiftright({key_hash}, 18), {min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter_df = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask}) as _bits")
        )
    )
    probed_df = df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
    keys_not_null = " and ".join(f"{name} is not null" for name in keys_df.columns)
    may_match = expr(f"{keys_not_null} and ({bitmask}) & ~coalesce(_bits, 0L) = 0")
    return probed_df.where(may_match).select(*df.columns), probed_df.where(
        ~may_match
    ).select(*df.columns)
