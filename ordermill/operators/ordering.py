"""Running totals, row numbers and exact quantiles over groups of any size.

A window function processes each group in a single task. To avoid that bottleneck, rows are split into
evenly sized range partitions. Each partition is summed independently, and groups that span partitions
are adjusted with offsets from their other partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ordermill.sources.scratch import materialize_with_metrics


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` for each amount.

    ``order_by`` must be unique within each group. Null amounts are treated as 0.
    """
    partitioned, is_multi_partition = _range_partition(df, [*group_by, *order_by])
    return _with_totals(
        partitioned, is_multi_partition, order_by, amounts, group_by
    ).drop("_slice", "_whole")


def with_row_numbers_by_grouping(
    df: DataFrame, order_by: Sequence[Column | str], **groupings: Sequence[str]
) -> DataFrame:
    """Add a row number column for each grouping from a single sort. Groupings must have low cardinality."""
    partitioned, is_multi_partition = _range_partition(df, order_by)
    for name, group_by in groupings.items():
        partitioned = _with_totals(
            partitioned, is_multi_partition, order_by, {name: lit(1)}, group_by
        ).drop(f"{name}_total")
    return partitioned.drop("_slice", "_whole")


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, bool]:
    """Return the range-partitioned rows and whether they span multiple partitions.

    Adds the partition ID as ``_slice`` and a constant grouping key as ``_whole``.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_whole": lit(0)}
        ),
        has_cuts=F.min("_slice") < F.max("_slice"),
    )
    return partitioned, bool(metrics["has_cuts"])


def _with_totals(
    partitioned: DataFrame,
    is_multi_partition: bool,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_by: Sequence[str],
) -> DataFrame:
    zero_filled = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    partitioned = partitioned.withColumns(
        {"_group": struct(*group_by) if group_by else col("_whole")} | zero_filled
    )
    local_window = Window.partitionBy("_slice", "_group")
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = {name: F.sum(name).over(running_window) for name in amounts}
    totals = {name: F.sum(name).over(local_window) for name in amounts}
    if is_multi_partition:
        partitioned = partitioned.join(
            broadcast(_compute_partition_offsets(partitioned, list(amounts))),
            ["_slice", "_group"],
            "left",
        )
        running = {
            name: coalesce(col("_before")[name], lit(0)) + local_sum
            for name, local_sum in running.items()
        }
        totals = {
            name: coalesce(col("_overall")[name], local_sum)
            for name, local_sum in totals.items()
        }
    result = partitioned.withColumns(
        running | {f"{name}_total": total for name, total in totals.items()}
    )
    return result.drop("_group", "_before", "_overall")


def _compute_partition_offsets(
    partitioned: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets (``_before``) and group totals (``_overall``) for groups that span partitions.

    If rows are sorted by group, only a partition's first and last groups qualify: at most two rows per partition.
    """
    partial_sums = partitioned.groupBy("_slice", "_group").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partial_sums.select(
        "_slice",
        "_group",
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in columns)
        ).alias("_before"),
        struct(*(F.sum(name).over(group_window).alias(name) for name in columns)).alias(
            "_overall"
        ),
        count("*").over(group_window).alias("_pieces"),
    )
    return offsets.filter(col("_pieces") > 1).drop("_pieces")


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "place",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_totals(df, order_by, {name: lit(1)}, group_by).drop(
        f"{name}_total"
    )


def percentile_value(
    value: Column, cumulative_count: Column, total_count: Column, percent: int
) -> Column:
    """Return an aggregate selecting the value at rank ceil(total_count * percent / 100) of a cumulative histogram."""
    return F.min(when(cumulative_count * 100 >= total_count * percent, value))


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the named nearest-rank percentiles of each group's non-null values."""
    histogram = df.filter(col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative = with_running_totals(
        histogram, [column], {"rows": col("count")}, group_by
    )
    return cumulative.groupBy(*group_by).agg(
        F.sum("count").alias("value_count"),
        *(
            percentile_value(
                col(column), col("rows"), col("rows_total"), percent
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
