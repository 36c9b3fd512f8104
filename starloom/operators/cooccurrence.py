"""Exact co-occurrence counts of items in baskets. Input is one row per distinct `basket` and `item`.

A basket of n items has n^2 / 2 pairs, so large baskets are handled separately. Membership in the largest baskets
is encoded as a bitmask per item, and counts are derived from the masks. That cost is quadratic in the number of
distinct masks, which is high only if those baskets overlap in many ways. Any other large basket is split into tiles,
which bounds the number of pairs that a task explodes from one row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from starloom.operators.compare import union_all
from starloom.operators.lookups import skew_aware_join
from starloom.operators.skew import (
    get_max_group_rows,
    find_hot_keys,
    repartition_for_fanout,
)
from starloom.runtime.scratch import materialize

TILE_ITEMS = 256
_MASK_BITS = 62


@dataclass(frozen=True)
class _LargeBaskets:
    """The largest baskets' `members` (item, bit, mask; lower bits are larger baskets) and the `rest` of the input."""

    members: DataFrame
    masks: DataFrame
    rest: DataFrame

    def shared_by(self, pairs: DataFrame) -> DataFrame:
        """Add `shared_giants`, the number of these baskets that contain both items of a pair."""
        with_masks = skew_aware_join(
            skew_aware_join(pairs, self.masks.toDF("a", "mask_a"), "a"),
            self.masks.toDF("b", "mask_b"),
            "b",
        )
        return with_masks.selectExpr(
            *pairs.columns, "coalesce(bit_count(mask_a & mask_b), 0) as shared_giants"
        )


def count_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each item pair `a` < `b` that occurs in at least `min_baskets` baskets, with the count as `baskets`."""
    large_baskets = _find_large_baskets(items)
    if large_baskets is None:
        pair_counts = (
            _generate_small_basket_pairs(items)
            .groupBy("a", "b")
            .agg(count("*").alias("baskets"))
        )
    else:
        # Prefix filtering: a frequent pair found only in large baskets must occur outside each item's `min_baskets` - 1 largest.
        candidate_members = large_baskets.members.where(
            f"bit_count(mask & (shiftleft(1L, bit) - 1)) >= {min_baskets - 1}"
        )
        large_basket_pairs = _tiled_pairs(
            candidate_members.selectExpr("bit as basket", "item")
        ).withColumn("seen", lit(0))
        other_pairs = _tiled_pairs(large_baskets.rest).withColumn("seen", lit(1))
        candidates = (
            other_pairs.unionByName(large_basket_pairs)
            .groupBy("a", "b")
            .agg(F.sum("seen").alias("seen"))
        )
        pair_counts = large_baskets.shared_by(candidates).selectExpr(
            "a", "b", "seen + shared_giants as baskets"
        )
    return pair_counts.where(col("baskets") >= min_baskets)


def count_cooccurring_items(items: DataFrame) -> DataFrame:
    """Return each `item` that shares a basket, with its number of distinct co-occurring items as `partners`."""
    large_baskets = _find_large_baskets(items)
    if large_baskets is None:
        partial_counts = _explode_pair_items(
            _generate_small_basket_pairs(items).distinct()
        )
    else:
        other_pairs = large_baskets.shared_by(
            _tiled_pairs(large_baskets.rest).distinct()
        ).where("shared_giants = 0")
        partial_counts = _explode_pair_items(other_pairs).unionByName(
            _count_partners_in_large_baskets(large_baskets)
        )
    return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _explode_pair_items(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) as item", "1L as partners")


def _count_partners_in_large_baskets(large_baskets: _LargeBaskets) -> DataFrame:
    """Count partners per item. Equal masks have equal counts, so each pair of distinct masks is compared only once."""
    mask_counts = large_baskets.masks.groupBy("mask").count()
    mask_pairs = _tiled_pairs(
        mask_counts.selectExpr("0 as basket", "struct(mask, count) as item")
    )
    overlapping = mask_pairs.where("a.mask & b.mask != 0")
    overlap_counts = overlapping.selectExpr(
        "stack(2, a.mask, b.count, b.mask, a.count) as (mask, count)"
    )
    partner_counts = (
        overlap_counts.unionByName(mask_counts)
        .groupBy("mask")
        .agg((F.sum("count") - 1).alias("partners"))
    )
    return skew_aware_join(large_baskets.masks, partner_counts, "mask", "inner").select(
        "item", "partners"
    )


def _find_large_baskets(items: DataFrame) -> _LargeBaskets | None:
    hot_keys = find_hot_keys(items, "basket", at_most=TILE_ITEMS)
    if hot_keys is None:
        return None
    basket_sizes = items.join(hot_keys, "basket", "left_semi").groupBy("basket").count()
    largest = basket_sizes.orderBy(desc("count"), "basket").limit(_MASK_BITS)
    sorted_baskets = largest.agg(
        sort_array(collect_list(struct("count", "basket")), asc=False).alias("widest")
    )
    basket_bits = materialize(
        sorted_baskets.select(posexplode("widest.basket").alias("bit", "basket"))
    )
    members = items.join(basket_bits, "basket").select("item", "bit")
    masks = materialize(
        members.groupBy("item").agg(expr("bit_or(shiftleft(1L, bit)) as mask"))
    )
    return _LargeBaskets(
        members.join(masks, "item"),
        masks,
        items.join(basket_bits, "basket", "left_anti"),
    )


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    return _generate_pairs_within_tiles(
        items.groupBy("basket").agg(sort_array(collect_list("item")).alias("items"))
    )


def _generate_pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.selectExpr("items", "posexplode(items) as (place, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) as b"
    )


def _tiled_pairs(items: DataFrame) -> DataFrame:
    """Generate one row per basket and item pair, by pairing items within and across a basket's bounded-size tiles."""
    tile_size = get_max_group_rows(items.sparkSession, TILE_ITEMS)
    tile_counts = items.groupBy("basket").agg(
        expr(f"int(ceil(count(*) / {tile_size})) as tile_count")
    )
    tiled_items = skew_aware_join(items, tile_counts, "basket").withColumn(
        "tile", expr("int(pmod(xxhash64(item), tile_count))")
    )
    grouped = tiled_items.groupBy("basket", "tile", "tile_count").agg(
        sort_array(collect_list("item")).alias("items")
    )
    tiles = materialize(grouped)
    low_tiles = tiles.where("tile < tile_count - 1").selectExpr(
        "basket",
        "tile as low",
        "explode(sequence(tile + 1, tile_count - 1)) as high",
        "items as low_items",
    )
    high_tiles = tiles.where("tile > 0").selectExpr(
        "basket",
        "explode(sequence(0, tile - 1)) as low",
        "tile as high",
        "items as high_items",
    )
    tile_pairs = repartition_for_fanout(
        low_tiles.join(high_tiles, ["basket", "low", "high"]), "basket", "low", "high"
    )
    cross_tile_pairs = tile_pairs.selectExpr(
        "explode(low_items) as x", "high_items"
    ).selectExpr("x", "explode(high_items) as y")
    return union_all(
        [
            _generate_pairs_within_tiles(tiles),
            cross_tile_pairs.selectExpr("least(x, y) as a", "greatest(x, y) as b"),
        ]
    )
