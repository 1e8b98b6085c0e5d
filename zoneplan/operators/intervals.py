"""Time interval operations: overlap joins and concurrency counts.

A span is a row with a half-open interval [span_start, span_end) in wall-clock time. All arithmetic
uses integer microseconds and is independent of the session time zone.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from zoneplan.periods import DateRange

START, END = "span_start", "span_end"

HOUR = timedelta(hours=1)

_BOUNDARY_DELTAS = ((START, 1), (END, -1))


def spans(df: DataFrame, start: Column, end: Column, dates: DateRange) -> DataFrame:
    """Return the rows that overlap the closed range ``dates``, with their spans clipped to it.

    Rows with a null bound or ``end <= start`` are dropped.
    """
    range_start = _start_of_day(dates.first)
    range_end = _start_of_day(dates.last + timedelta(1))
    overlapping_df = df.filter(
        (start < end) & (start < range_end) & (end > range_start)
    )
    return overlapping_df.withColumns(
        {START: greatest(start, range_start), END: least(end, range_end)}
    )


def generate_hourly_spans(spark: SparkSession, dates: DateRange) -> DataFrame:
    """Generate one span per hour of ``dates``, keyed by hour_start."""
    hour_offsets = spark.range(
        24 * ((dates.last - dates.first).days + 1), numPartitions=1
    )
    start = _start_of_day(dates.first) + lit(HOUR) * col("id")
    return hour_offsets.select(
        start.alias("hour_start"), start.alias(START), (start + HOUR).alias(END)
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    dates: DateRange,
    on: Sequence[str] = (),
    bin_length: timedelta = HOUR,
) -> DataFrame:
    """Join spans that match on the ``on`` keys and overlap within ``dates``.

    Each output row has the remaining columns of both sides, with the intersection as its span.
    A plain range join would compare all spans of a key in one task. Instead, each span is exploded
    into the time bins it overlaps and the bin is added to the join key, which distributes a hot
    key across the whole period. To avoid duplicates, a pair is kept only in the bin where its
    overlap starts. ``bin_length`` does not affect the result and works best near the typical span
    length. ``dates`` limits the number of bins for an unbounded span.
    """
    if duplicate_columns := set(left.columns) & set(right.columns) - {*on, START, END}:
        raise ValueError(f"both sides have the columns {sorted(duplicate_columns)}")

    def get_bin_index(timestamp: Column) -> Column:
        return _integer_divide(timestamp - _start_of_day(dates.first), bin_length)

    def explode_to_bins(df: DataFrame) -> DataFrame:
        bin_indices = sequence(
            get_bin_index(col(START)), get_bin_index(col(END) - timedelta.resolution)
        )
        return spans(df, col(START), col(END), dates).withColumn(
            "_bin", explode(bin_indices)
        )

    right_binned = explode_to_bins(right).withColumnsRenamed(
        {START: "_start", END: "_end"}
    )
    start = greatest(START, "_start")
    end = least(END, "_end")
    return (
        explode_to_bins(left)
        .join(right_binned, [*on, "_bin"])
        .filter((start < end) & (get_bin_index(start) == col("_bin")))
        .withColumns({START: start, END: end})
        .drop("_bin", "_start", "_end")
    )


def merge_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key.

    One task sorts all distinct start times of a key, so use this for calendars, not fact tables.
    """
    window = Window.partitionBy(*keys).orderBy(START)
    max_prior_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.groupBy(*keys, START)
        .agg(F.max(END).alias(END))
        .withColumn("after_gap", col(START) > max_prior_end)
        .withColumn("gaps", count_if("after_gap").over(window))
        .groupBy(*keys, "gaps")
        .agg(F.min(START).alias(START), F.max(END).alias(END))
        .drop("gaps")
    )


def compute_running_counts(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count active spans per key in each interval between consecutive span boundaries.

    ``conditions`` maps output names to row predicates. ``<name>`` counts the matching spans that
    are active in the interval, and ``<name>_begun`` counts those that begin at its start. Deltas
    with the same timestamp are pre-aggregated before the shuffle. All timestamps of a key are
    sorted in one partition, so ``keys`` should include a time bin.
    """
    boundaries = [
        struct(col(column).alias("at"), lit(delta).alias("by"))
        for column, delta in _BOUNDARY_DELTAS
    ]
    net_deltas = [
        F.sum(when(cond, col("by")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    start_counts = [
        count_if(cond & (col("by") > 0)).alias(f"{name}_begun")
        for name, cond in conditions.items()
    ]
    window = Window.partitionBy(*keys).orderBy(START)
    running_counts = {name: F.sum(name).over(window) for name in conditions}
    return (
        df.select("*", inline(array(*boundaries)))
        .groupBy(*keys, col("at").alias(START))
        .agg(*net_deltas, *start_counts)
        .withColumns({END: lead(START).over(window), **running_counts})
        .filter(col(END).isNotNull())
    )


def total_minutes(weight: Column | int = 1) -> Column:
    """Sum span durations in minutes, each multiplied by ``weight``. Only the total is rounded."""
    microseconds = _integer_divide(col(END) - col(START), timedelta.resolution)
    return (
        F.sum(microseconds.cast("decimal(20, 0)") * weight).cast("double") / 60_000_000
    )


def _integer_divide(duration: Column, unit: timedelta) -> Column:
    return call_function("div", duration, lit(unit))


def _start_of_day(day: date) -> Column:
    return lit(day).cast("timestamp_ntz")
