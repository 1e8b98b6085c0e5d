"""Assign row numbers within groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def with_row_number(
    df: DataFrame,
    group_key: str,
    bucket_keys: Sequence[str],
    sort_key: str,
    output_column: str = "place",
) -> DataFrame:
    """Add a 1-based row number per ``group_key``, ordered by ``bucket_keys`` then ``sort_key``.

    Rows are only sorted within their bucket, then offset by the row count of preceding buckets.
    ``bucket_keys`` should therefore split each group into a bounded number of similarly sized
    buckets. ``df`` is scanned twice and must have no nulls in the key columns.
    """
    partition_keys = [group_key, *bucket_keys]
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_key).orderBy(*bucket_keys)
    ) - col("count")
    offsets = (
        df.groupBy(partition_keys)
        .count()
        .select(*partition_keys, preceding_count.alias("ahead"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(partition_keys).orderBy(sort_key)
    )
    return df.join(offsets, partition_keys).select(
        *df.columns, (col("ahead") + bucket_row_number).alias(output_column)
    )
