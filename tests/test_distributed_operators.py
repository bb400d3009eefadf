"""Tests for operators that split large groups across tasks, checked against simple reference implementations."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    format_string,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from ordermill.operators.baskets import find_frequent_itemsets
from ordermill.operators.clipping import clip_prices
from ordermill.operators.duplicates import connected_components
from ordermill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    null_safe_join,
)
from ordermill.operators.ordering import exact_percentiles, with_running_totals
from ordermill.session import overriding
from tests.support import assert_same_rows, table


def get_largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 70% of rows have key 0 and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 10 < 7, 0).when(row_id % 10 > 7, row_id % 500)
    return spark.range(6000, numPartitions=8).select(
        key.alias("key"), "id", (row_id * 37 % 101).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_null_safe_join(spark, as_if_large, skewed, how):
    lookup_df = table(
        spark,
        "key long, fact string",
        [(key, f"about {key}") for key in (None, *range(0, 700, 2))],
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        null_safe_join(skewed, lookup_df, ["key"], how),
    )


def test_large_lookup_without_hot_keys_uses_single_sort_merge_join(
    spark, skewed, capsys
):
    lookup_df = skewed.select("id", col("value").alias("fact"))
    with overriding(spark, {BROADCAST_LIMIT_SETTING: 100_000}):
        joined_df = lookup_join(skewed, lookup_df, ["id"])
    joined_df.explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]
    assert_same_rows(joined_df, skewed.withColumn("fact", col("value")))


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="bigint in the rows but int"):
        lookup_join(skewed, table(spark, "key int", [[0]]), ["key"])


def test_lookup_join_spreads_hot_key_across_tasks(spark, as_if_large, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("fact"))
    assert get_largest_task_share(null_safe_join(skewed, lookup_df, ["key"])) > 0.7
    assert get_largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 0.2


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_running_totals_match_window_sums(as_if_large, skewed, group_by):
    order_by = [desc("value"), "id"]
    amount = nullif(col("value"), lit(3))
    group_window = Window.partitionBy(*group_by)
    expected_df = skewed.select(
        "*",
        *(
            coalesce(F.sum(amount).over(window), lit(0))
            for window in (group_window.orderBy(*order_by), group_window)
        ),
    )
    assert_same_rows(
        with_running_totals(skewed, order_by, {"sum": amount}, group_by), expected_df
    )


def test_exact_percentiles_use_nearest_rank(as_if_large, skewed):
    values_by_key = {}
    for row in skewed.orderBy("value").collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = [
        (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in (1, 50, 100)
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        exact_percentiles(
            skewed, ["key"], "value", {"low": 1, "middle": 50, "high": 100}
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, n) for n in range(2000, 2400)] + [(9000, 9000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    ]
    assert_same_rows(
        connected_components(table(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize("max_prices_per_task", [0, 30, 1_000_000])
def test_sigma_clipping_is_independent_of_task_size(spark, max_prices_per_task):
    rng = random.Random(1)
    prices_by_category = {
        None: [round(rng.gauss(20, 2), 2) for _ in range(200)] + [0.01, 90.0, 4000.0],
        "equal": [0.1] * 30,
        "equal after clipping": [0.1] * 30 + [50.0],
        "single": [3.0],
        "large and close": [1e9 + step / 100 for step in range(20)] + [1e9 + 50],
    }
    expected = []
    for category, prices in prices_by_category.items():
        inliers, iterations = prices, 0
        while len(set(inliers)) > 1:
            mean, max_deviation = statistics.mean(inliers), 3 * statistics.stdev(
                inliers
            )
            if all(abs(price - mean) <= max_deviation for price in inliers):
                break
            inliers, iterations = [
                price for price in inliers if abs(price - mean) <= max_deviation
            ], iterations + 1
        expected.append(
            (
                category,
                len(prices),
                len(inliers),
                iterations,
                min(inliers),
                max(inliers),
                statistics.mean(inliers),
            )
        )
    rows = [
        (category, price)
        for category, prices in prices_by_category.items()
        for price in prices
    ]
    orders_df = table(spark, "category string, unit_price double", rows)
    assert_same_rows(
        clip_prices(orders_df, max_prices_per_task=max_prices_per_task), expected
    )


def create_basket_orders_df(spark, baskets):
    rows = [
        (f"C{i}", dt.date(2025, 1, 1), item)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    return table(spark, "customer_id string, order_day date, product_id string", rows)


@pytest.mark.parametrize("huge_basket_size", [3, 100])
def test_frequent_itemsets_match_brute_force_counts(spark, huge_basket_size):
    rng = random.Random(2)
    baskets = [rng.choices(["", *"ABCDEFG"], k=rng.randint(1, 10)) for _ in range(50)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 9)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        ("|".join(itemset), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(size for _, size, _ in expected) >= 5
    assert_same_rows(
        find_frequent_itemsets(
            create_basket_orders_df(spark, baskets), 4, huge_basket_size
        ),
        expected,
    )


def test_huge_baskets_count_toward_support_without_pair_explosion(spark):
    products = [f"P{i:05}" for i in range(30_000)]
    baskets = [products, products, products[:2], *([product] for product in products)]
    assert_same_rows(
        find_frequent_itemsets(create_basket_orders_df(spark, baskets), min_baskets=3),
        [("P00000|P00001", 2, 3)],
    )


def test_many_huge_baskets_count_toward_support_without_pair_explosion(spark):
    # Twenty baskets of 30,000 products. Each product appears in two of them and in one single-item basket.
    products_df = spark.range(300_000).select(
        format_string("P%06d", "id").alias("product_id"), "id"
    )
    customer_ids = array(
        *(
            concat(lit(prefix), (col("id") % modulus).cast("string"))
            for prefix, modulus in zip("abc", (10, 10, 10**6))
        )
    )
    day = lit(dt.date(2025, 1, 1))
    orders_df = products_df.select(explode(customer_ids), day, "product_id").toDF(
        "customer_id", "order_day", "product_id"
    )
    orders_df = orders_df.union(
        create_basket_orders_df(spark, [["P000001", "P000002", "P000011", "P000021"]])
    )
    itemsets = [
        "P000001|P000011",
        "P000001|P000021",
        "P000011|P000021",
        "P000001|P000011|P000021",
    ]
    assert_same_rows(
        find_frequent_itemsets(orders_df, min_baskets=3),
        [(itemset, itemset.count("P"), 3) for itemset in itemsets],
    )
