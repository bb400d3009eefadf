"""Frequent itemset mining for market basket analysis.

Itemsets grow by one product per level, as in Agrawal and Srikant's AprioriTid (1994): within a basket,
two frequent itemsets that differ only in their last product form a candidate. Infrequent products and
itemsets are pruned before the next level, and no level's result is collected to the driver.

Prefix filtering limits candidate generation in large baskets, such as a wholesaler's. With a minimum
support of n, each product skips up to n - 1 of the large baskets that contain it, largest first. No
product in a frequent itemset can skip the itemset's smallest basket, so the candidate is still generated
there. Each skipped basket is then checked for the itemset, which keeps support counts exact for any
number of large baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from ordermill.functions.rows import union_by_name
from ordermill.operators.joins import Lookup
from ordermill.sources.scratch import materialize

_ITEMSET_KEYS = ("prefix", "product_id")


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 10, large_basket_threshold: int = 100
) -> DataFrame:
    """Find itemsets of two or more products in at least ``min_baskets`` baskets, with one basket per customer and day."""
    items = materialize(
        orders.select(
            struct("customer_id", "order_day").alias("basket"), "product_id"
        ).distinct()
    )
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = Lookup(
        basket_sizes.filter(col("size") > large_basket_threshold), ["basket"], "size"
    )
    large_basket_items = large_baskets.join_onto(items)
    basket_itemsets = _build_singleton_itemsets(
        large_baskets.join_onto(items, "left"), large_basket_items, min_baskets
    )
    basket_itemsets = basket_itemsets.withColumn(
        "blocks", coalesce(ceil(col("size") / large_basket_threshold), lit(1))
    )
    levels = []
    while True:
        candidates = _generate_candidates(
            basket_itemsets, in_blocks=not large_baskets.is_empty
        )
        support_counts = candidates.groupBy(*_ITEMSET_KEYS, "sat_out").agg(
            count("*").alias("basket_count")
        )
        if not large_baskets.is_empty:
            support_counts = _add_skipped_basket_counts(
                support_counts, large_basket_items, min_baskets
            )
        frequent_itemsets = support_counts.filter(
            col("basket_count") >= min_baskets
        ).drop("sat_out")
        frequent_lookup = Lookup(
            frequent_itemsets, _ITEMSET_KEYS, "basket_count", sets=count("*")
        )
        levels.append(frequent_lookup.table)
        # Apriori property: a frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if frequent_lookup.measures["sets"] < len(levels) + 2:
            break
        basket_itemsets = frequent_lookup.join_onto(candidates, "left_semi")
    itemset = array_append("prefix", col("product_id"))
    return union_by_name(*levels).select(
        array_join(itemset, "|").alias("product_set"),
        size(itemset).alias("set_size"),
        "basket_count",
    )


def _build_singleton_itemsets(
    items: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Build each basket's frequent 1-itemsets after prefix filtering, listing the skipped baskets in ``sat_out``."""
    largest_first = Window.partitionBy("product_id").orderBy(desc("size"), "basket")
    largest_baskets = large_basket_items.withColumn(
        "place", row_number().over(largest_first)
    ).filter(col("place") < min_baskets)
    skipped_baskets = largest_baskets.groupBy("product_id").agg(
        collect_list("basket").alias("sat_out")
    )
    frequent_products = (
        items.groupBy("product_id").count().filter(col("count") >= min_baskets)
    )
    frequent_products = frequent_products.join(
        skipped_baskets, "product_id", "left"
    ).withColumn("sat_out", coalesce("sat_out", array()))
    frequent_items = Lookup(frequent_products, ["product_id"], "count").join_onto(items)
    filtered_items = frequent_items.filter(~array_contains("sat_out", col("basket")))
    return filtered_items.withColumn("prefix", array().cast("array<string>"))


def _generate_candidates(basket_itemsets: DataFrame, in_blocks: bool) -> DataFrame:
    """Generate candidate (k + 1)-itemsets from each basket's frequent k-itemsets, stored as ``prefix`` and last product.

    Large baskets are hashed into blocks that are self-joined, so they are never collected into a single row.
    """
    group_keys = ["basket", "blocks", "prefix"]
    blocks = basket_itemsets.groupBy(
        *group_keys, pmod(xxhash64("product_id"), "blocks").alias("block")
    )
    blocks = blocks.agg(
        collect_list(struct("product_id", "sat_out")).alias("ends")
    ).drop("block")
    blocks = materialize(blocks.filter(size("ends") * col("blocks") > 1))
    block_pairs = blocks.filter(col("blocks") == 1).withColumn("nexts", col("ends"))
    if in_blocks:
        split_blocks = blocks.filter(col("blocks") > 1)
        block_pairs = union_by_name(
            block_pairs,
            split_blocks.join(
                split_blocks.withColumnRenamed("ends", "nexts"), group_keys
            ).hint("rebalance"),
        )
    item_pairs = block_pairs.withColumn("end", explode("ends")).select(
        *group_keys, "end", explode("nexts").alias("next")
    )
    return item_pairs.filter(col("end.product_id") < col("next.product_id")).select(
        "basket",
        "blocks",
        array_append("prefix", col("end.product_id")).alias("prefix"),
        col("next.product_id").alias("product_id"),
        array_union("end.sat_out", "next.sat_out").alias("sat_out"),
    )


def _add_skipped_basket_counts(
    support_counts: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Prune candidates that cannot reach ``min_baskets``, then add support from skipped baskets containing the itemset."""
    viable_candidates = materialize(
        support_counts.filter(col("basket_count") + size("sat_out") >= min_baskets)
    )
    required_items = viable_candidates.select(
        *_ITEMSET_KEYS, explode("sat_out").alias("basket")
    )
    required_items = required_items.withColumn(
        "member", explode(array_append("prefix", col("product_id")))
    )
    matched_items = required_items.join(
        large_basket_items.withColumnRenamed("product_id", "member"),
        ["basket", "member"],
        "left_semi",
    )
    supporting_baskets = (
        matched_items.groupBy(*_ITEMSET_KEYS, "basket")
        .count()
        .filter(col("count") > size("prefix"))
    )
    partial_counts = union_by_name(
        viable_candidates.drop("sat_out"),
        supporting_baskets.select(*_ITEMSET_KEYS, lit(1).alias("basket_count")),
    )
    return partial_counts.groupBy(*_ITEMSET_KEYS).agg(
        F.sum("basket_count").alias("basket_count")
    )
