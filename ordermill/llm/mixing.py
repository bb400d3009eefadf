"""Mix data sources according to target weights, capping epochs to avoid oversampling small sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from ordermill.functions.numbers import is_positive_finite, sum_or_zero
from ordermill.functions.text import column_named
from ordermill.llm.columns import columns_by_name, nest_columns, unnest_columns
from ordermill.operators.joins import Lookup, null_safe_join
from ordermill.operators.ordering import with_row_numbers, with_running_totals
from ordermill.sources.scratch import materialize, materialize_with_metrics


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``weights`` must have ``source`` and ``weight`` columns. The total target is ``budget`` times the corpus size
    and is allocated across sources by ``water_fill``. Each document gets one copy per full epoch of its source.
    For the remaining partial epoch, documents are sampled in seeded random order until the target is reached,
    so each source ends within half a document of its target. The result is independent of input partitioning.

    A null source is treated as a regular source. Sources without a positive weight get no copies, and multiple
    weights for one source are summed. Null or negative sizes count as 0, and there is no size limit. Within a
    source, rows with the same id, or a null id, all count toward the size and get the same number of copies.
    Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    keyed_docs = nest_columns(
        documents,
        source=column_named(source_column),
        draw=xxhash64(lit(seed), column_named(id_column)),
        size=greatest(size.cast("long"), lit(0)),
    )
    draws = materialize(
        keyed_docs.groupBy("source", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )
    sources = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("rows").alias("source_rows")
    )
    valid_weights = (
        weights.filter(is_positive_finite(col("weight")))
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    targets = water_fill(
        null_safe_join(sources, valid_weights, ["source"], "left"), budget, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    allocations = targets.withColumn("epochs", epochs)

    sampling_plan = null_safe_join(
        allocations, _compute_sampling_cutoffs(draws, allocations), ["source"], "left"
    )
    copies = col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    mixed = Lookup(sampling_plan, ["source"], "source_rows").join_onto(keyed_docs)
    return unnest_columns(
        mixed,
        columns_by_name("size", "source_size", "target")
        | {"copies": copies.cast("int")},
    )


def water_fill(
    sources: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` size for each source based on its ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Sources that would exceed ``max_epochs`` are capped, and the
    excess is redistributed until none exceeds its cap. If every source is capped, the total is below the budget.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be 1 or more"
        )
    sources, metrics = materialize_with_metrics(
        sources, total=sum_or_zero("source_size")
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_size, uncapped_weight = sources.agg(
            sum_or_zero(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget * metrics["total"] - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    return unnest_columns(
        nest_columns(mixed, repetition=explode(array_repeat(lit(0), col("copies")))), {}
    )


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(
        documents.select(column_named(source_column).alias("source")).distinct()
    )
    ranked = with_row_numbers(sources, [col("source").asc_nulls_last()])
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _compute_sampling_cutoffs(draws: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return ``last_draw`` per source: the sampling key of the last document whose midpoint fits the partial epoch."""
    running_totals = with_running_totals(
        draws, ["draw"], {"reached": col("size")}, ["source"]
    )
    remaining_size = col("target") - col("epochs") * col("source_size")
    joined = Lookup(allocations, ["source"], "source_rows").join_onto(running_totals)
    sampled = joined.filter(col("reached") - col("size") / 2 < remaining_size)
    return sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
