"""Frequent itemset mining for itemsets of any size. Input is one row per distinct `basket` and `item`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, sort_array

from starloom.operators.compare import union_all
from starloom.operators.cooccurrence import count_pairs
from starloom.operators.lookups import skew_aware_join
from starloom.runtime.scratch import materialize


def frequent_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs `a` < `b` in at least `min_baskets` `baskets`, with per-item counts `baskets_a` and `baskets_b`.

    An infrequent item can't be part of a frequent pair, so it is pruned before pairs are generated.
    """
    frequent_items = materialize(
        items.groupBy("item").count().where(col("count") >= min_baskets)
    )
    pairs = count_pairs(
        skew_aware_join(items, frequent_items, "item", "left_semi", skewed_like=items),
        min_baskets,
    )
    return skew_aware_join(
        skew_aware_join(pairs, frequent_items.toDF("a", "baskets_a"), "a"),
        frequent_items.toDF("b", "baskets_b"),
        "b",
    )


def frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every `itemset` of two or more items, as a sorted array, found in at least `min_baskets` `baskets`.

    Itemsets grow one item at a time, from least to most frequent, so a very frequent item is added last and causes
    no fan-out. An itemset is a candidate only if both itemsets it is generated from are frequent (Apriori; Agrawal
    and Srikant, 1994). Unlike a tree-based miner, this never collects a whole basket into one row.
    """
    pairs = materialize(frequent_pairs(items, min_baskets))
    ordered_pairs = pairs.selectExpr(
        "if(baskets_a <= baskets_b, array(a, b), array(b, a)) as itemset", "baskets"
    )
    successors = ordered_pairs.selectExpr("itemset[0] as last", "itemset[1] as item")
    singletons = items.selectExpr("basket", "array(item) as itemset")
    occurrences = _extend_itemsets(
        singletons, successors.selectExpr("array(last) as itemset", "item"), items
    )

    levels = [ordered_pairs]
    while not (
        candidates := materialize(_generate_candidates(levels[-1], successors))
    ).isEmpty():
        occurrences = materialize(_extend_itemsets(occurrences, candidates, items))
        support_counts = occurrences.groupBy("itemset").agg(count("*").alias("baskets"))
        levels.append(support_counts.where(col("baskets") >= min_baskets))
    return union_all(levels).withColumn("itemset", sort_array("itemset"))


def _generate_candidates(frequent: DataFrame, successors: DataFrame) -> DataFrame:
    """Pair each frequent `itemset` with each candidate `item` that may extend it."""
    extended = frequent.selectExpr("itemset", "element_at(itemset, -1) as last").join(
        successors, "last"
    )
    sibling = expr("array_append(slice(itemset, 1, size(itemset) - 1), item)")
    frequent_siblings = frequent.selectExpr("itemset as sibling")
    return (
        extended.withColumn("sibling", sibling)
        .join(frequent_siblings, "sibling", "left_semi")
        .select("itemset", "item")
    )


def _extend_itemsets(
    occurrences: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend each itemset occurrence with each candidate item that is in the same basket."""
    extensions = skew_aware_join(
        occurrences, candidates, "itemset", "inner", skewed_like=occurrences
    )
    matched = extensions.join(items, ["basket", "item"], "left_semi")
    return matched.selectExpr("basket", "array_append(itemset, item) as itemset")
