"""Global prefix sums that avoid moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from zoneplan.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over all preceding rows by ``order_cols``.

    ``order_cols`` must form a unique key. Each range partition is summed in its own task, and only
    the per-partition totals are combined and broadcast.
    """
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df.withColumn("_amount", amount), "ranges")
    totals_df = partitioned_df.groupBy("_range").agg(F.sum("_amount").alias("_amount"))
    offsets_df = totals_df.select(
        "_range", _exclusive_prefix_sum(Window.orderBy("_range")).alias("_offset")
    )
    partition_prefix_sum = _exclusive_prefix_sum(
        Window.partitionBy("_range").orderBy(*order_cols)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_offset") + partition_prefix_sum)
        .drop("_range", "_amount", "_offset")
    )


def _exclusive_prefix_sum(window: Window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_amount").over(cumulative_window) - col("_amount")
