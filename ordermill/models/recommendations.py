"""Item-to-item product recommendations based on consecutive purchases.

Products that are adjacent in a customer's purchase history are linked, so the number of links is
linear in the number of purchases, whereas an all-pairs comparison would be quadratic. A product's
score for a customer is its popularity (the fraction of all customers who bought it) plus the total
strength of its links to that customer's purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ordermill.functions.dates import parse_day
from ordermill.functions.rows import explode_records, alias_columns, union_by_name
from ordermill.operators.joins import Lookup, lookup_join
from ordermill.operators.ordering import with_row_numbers
from ordermill.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count added to the link strength denominator to down-weight rare products.
_SHRINKAGE = 10
# Multiples of this step sum exactly in floating point, so scores and ties do not depend on row order.
_STRENGTH_STEP = 2.0**-36


def recommend(
    orders: DataFrame,
    top_k: int = 5,
    min_strength: float = 0.01,
    max_products_per_task: int = 50_000,
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, with their rank (``place``) and ``score``.

    Links below ``min_strength`` are dropped as noise; the default gave the most hits on a held-out
    month. The ranking is exact: products with no link to the customer's purchases are scored by
    popularity alone, so only the most popular of them can reach the top k.

    Each customer's candidates are generated and ranked in a single task. For customers with more than
    ``max_products_per_task`` purchased products, they are shuffled across all tasks, with the same result.
    """
    first_day = F.min(parse_day(col("order_date"))).alias("first_day")
    purchases = materialize(orders.groupBy("customer_id", "product_id").agg(first_day))
    customers, metrics = materialize_with_metrics(
        purchases.groupBy("customer_id").agg(
            count("*").alias("products"),
            ceil(count("*") / max_products_per_task).alias("parts"),
        ),
        customers=count("*"),
        divided=count_if(col("parts") > 1),
    )
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    # From here on, products are keyed by popularity rank, which is also cheaper to shuffle.
    catalogue = Lookup(
        with_row_numbers(buyer_counts, [desc("buyers"), "product_id"], "item"),
        ["product_id"],
    )
    skewed_customers = customers.filter(col("parts") > 1).drop("products")
    purchased_items = lookup_join(
        catalogue.join_onto(purchases), skewed_customers, ["customer_id"], "left"
    ).fillna(1, ["parts"])

    candidates = _generate_candidates(
        purchased_items,
        customers,
        _build_item_links(purchased_items, min_strength),
        top_k,
    )
    groups = [candidates.filter(col("parts") == 1).repartition("customer_id")]
    if metrics["divided"]:
        groups.append(candidates.filter(col("parts") > 1))
    return union_by_name(
        *(
            _rank_candidates(
                group, catalogue.keyed_by(["item"]), metrics["customers"], top_k
            )
            for group in groups
        )
    )


def _build_item_links(purchased_items: DataFrame, min_strength: float) -> DataFrame:
    """Build each item's ``links``: the items bought directly before or after it, weighted by relative frequency."""
    # Same-day purchases are unordered, so break ties with a hash that varies by customer.
    tiebreaker = xxhash64("customer_id", "item")
    numbered = with_row_numbers(
        purchased_items,
        ["first_day", tiebreaker, "item"],
        "step",
        group_by=["customer_id"],
    )
    product = struct("item", "buyers")
    next_purchases = numbered.select(
        "customer_id", (col("step") - 1).alias("step"), product.alias("second")
    )
    transitions = numbered.select("customer_id", "step", product.alias("first")).join(
        next_purchases, ["customer_id", "step"]
    )
    first, second = col("first"), col("second")
    neighbours = transitions.select(
        explode_records(
            {"item": source.item, "buyers": source.buyers, "neighbour": target.item}
            for source, target in ((first, second), (second, first))
        )
    )
    return (
        neighbours.groupBy("item", "buyers", "neighbour")
        .agg((count("*") / (2 * col("buyers") + _SHRINKAGE)).alias("strength"))
        .filter(col("strength") >= min_strength)
        .withColumn("strength", rint(col("strength") / _STRENGTH_STEP) * _STRENGTH_STEP)
        .groupBy("item")
        .agg(
            collect_list(
                _build_candidate_struct(col("neighbour"), col("strength"))
            ).alias("links")
        )
    )


def _generate_candidates(
    purchased_items: DataFrame, customers: DataFrame, links: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidate ``items`` per customer: purchases, their links, and enough best sellers to fill ``top_k``."""
    self_candidate = array(_build_candidate_struct(col("item"), is_owned=True))
    linked_candidates = lookup_join(
        purchased_items, links, ["item"], "left"
    ).withColumn("items", coalesce(concat(self_candidate, "links"), self_candidate))
    best_sellers = customers.withColumn(
        "item", explode(sequence(lit(1), col("products") + top_k))
    )
    popular_candidates = best_sellers.withColumn(
        "items", array(_build_candidate_struct(col("item")))
    )
    return union_by_name(
        *(
            df.select("customer_id", "parts", "items")
            for df in (linked_candidates, popular_candidates)
        )
    )


def _rank_candidates(
    candidate_lists: DataFrame, catalogue: Lookup, customer_count: int, top_k: int
) -> DataFrame:
    """Score unpurchased candidates by total link strength plus popularity, and keep the ``top_k`` per customer."""
    candidates = (
        candidate_lists.select("customer_id", inline("items"))
        .groupBy("customer_id", "item")
        .agg(F.sum("strength").alias("affinity"), bool_or("is_owned").alias("is_owned"))
        .filter(~col("is_owned"))
    )
    score = col("affinity") + col("buyers") / max(customer_count, 1)
    scored = catalogue.join_onto(candidates).withColumn("score", score)
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "item")
    )
    return scored.select(
        "customer_id", rank.alias("place"), "product_id", "score"
    ).filter(col("place") <= top_k)


def _build_candidate_struct(
    item: Column, strength: Column | float = 0.0, is_owned: bool = False
) -> Column:
    return struct(
        *alias_columns({"item": item, "strength": strength, "is_owned": is_owned})
    )
