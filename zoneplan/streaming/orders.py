"""Streaming jobs for the order loads feed. None of them drops late-arriving rows."""

from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, expr, isnull, lit

from zoneplan.operators import lateness
from zoneplan.operators.demand import ORDER_HOUR_KEYS, hourly_orders, get_served_orders
from zoneplan.operators.orders import get_delivered_orders, deduplicate_orders
from zoneplan.sources import files
from zoneplan.sources.tables import KeyedTable
from zoneplan.streaming.job import StreamJob
from zoneplan.streaming.ledger import (
    BATCH,
    PERIOD,
    IncrementalAggregate,
    period_start_date,
    periods_within,
)

ID_RANGE = "id_range"

# The number of consecutive order ids per partition; it cannot change once a job has run.
IDS_PER_RANGE = 1_000_000
# A partition that reaches this many files is compacted by the next batch that changes it.
FILES_PER_RANGE = 32
_QUANTILES = 32


def current_orders(
    loads: DataFrame, folder: str, ids_per_range: int = IDS_PER_RANGE
) -> StreamJob:
    """Maintain a table with the most recently loaded record for each order.

    The table is partitioned by id range, so an order's partition is known without a lookup. Each
    batch appends new orders as separate files and rewrites only the partitions that contain updated
    orders or are due for compaction.
    """
    id_range = expr(f"id DIV {ids_per_range}")
    schema = loads.withColumn(ID_RANGE, id_range).schema
    table = KeyedTable(
        loads.sparkSession, f"{folder}/table", schema, ["id"], partition_by=ID_RANGE
    )

    def needs_compaction(range_id: int) -> bool:
        file_names = files.list_visible_entries(
            table.spark, f"{table.path}/{ID_RANGE}={range_id}"
        )
        return len(file_names) >= FILES_PER_RANGE

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.recover()
        ranges_df = batch_df.select(id_range).distinct()
        affected_ranges = (
            [row[0] for row in ranges_df.collect()] if table.exists() else []
        )
        ranges_to_compact = [
            range_id for range_id in affected_ranges if needs_compaction(range_id)
        ]
        stored_df = table.read().filter(col(ID_RANGE).isin(affected_ranges))
        stored_df = stored_df.selectExpr("id AS stored_id", "loaded_at AS stored_load")
        table.upsert(
            deduplicate_orders(batch_df)
            .join(stored_df, expr("id = stored_id"), "left")
            .filter("stored_load IS NULL OR loaded_at > stored_load")
            .withColumn(ID_RANGE, id_range),
            is_new=isnull("stored_id") & ~col(ID_RANGE).isin(ranges_to_compact),
        )

    writer = loads.writeStream.foreachBatch(upsert_batch)
    return StreamJob(writer, folder, lambda: table.read().drop(ID_RANGE))


def estimate_id_range_width(loads: DataFrame, min_ranges: int) -> int:
    """Estimate a suitable ``ids_per_range`` from the distribution of ids in ``loads``.

    Ids may be sparse. The median gap between quantiles reflects their typical density and is robust
    to outliers and heavily duplicated ids.
    """
    fractions = lit([n / _QUANTILES for n in range(1, _QUANTILES)])
    count, quantiles = loads.agg(
        F.count("id"), approx_percentile("id", fractions)
    ).first()
    gaps = [
        upper - lower for lower, upper in pairwise(quantiles or []) if upper > lower
    ]
    n_ranges = max(count // IDS_PER_RANGE, min_ranges)
    return min(median_low(gaps or [0]) * _QUANTILES // n_ranges + 1, 2**62)


def order_volume(loads: DataFrame, folder: str, **layout: int) -> StreamJob:
    """Maintain the count of distinct delivered orders per zone, operating date and hour.

    ``layout`` may set ``period_days`` and ``recent_batches`` on the ``IncrementalAggregate``.
    """
    return IncrementalAggregate(
        entries=get_served_orders(loads),
        identity=[*ORDER_HOUR_KEYS, "id"],
        date="op_date",
        tally=hourly_orders,
        keys=ORDER_HOUR_KEYS,
        folder=folder,
        **layout,
    ).job()


def lateness_rates(loads: DataFrame, folder: str, **layout: int) -> StreamJob:
    """Maintain each zone's trailing late-order rates for every date.

    Daily sums per zone are aggregated incrementally. Each batch then recomputes its zones' rates
    for the periods whose lookback window includes an updated sum. See ``order_volume`` for
    ``layout``.
    """
    days = lateness.LONGEST_WINDOW_DAYS
    daily_agg = IncrementalAggregate(
        entries=lateness.select_lateness_flags(get_delivered_orders(loads)),
        identity=[*lateness.ZONE_KEYS, "id"],
        date="order_dt",
        tally=lateness.daily_sums,
        keys=lateness.SUM_KEYS,
        folder=folder,
        table="daily_sums",
        reach_days=days,
        **layout,
    )
    period = period_start_date("as_of_date", daily_agg.period_days)
    schema = (
        lateness.compute_trailing_rates(daily_agg.read())
        .withColumn(PERIOD, period)
        .schema
    )
    keys = [*lateness.ZONE_KEYS, "as_of_date"]
    table = KeyedTable(loads.sparkSession, f"{folder}/table", schema, keys, PERIOD)

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        if not (periods := daily_agg.absorb(batch_df, batch_id)):
            return
        lookback = periods_within(
            periods, daily_agg.period_days, days_before=days, days_after=0
        )
        sums = daily_agg.sums.read().filter(col(PERIOD).isin(lookback))
        changed = sums.filter(col(BATCH) == batch_id).groupBy(*lateness.ZONE_KEYS)
        changed = changed.agg(F.min("order_dt").alias("since"))
        rates = lateness.compute_trailing_rates(
            sums.join(changed, lateness.ZONE_KEYS, "left_semi")
        )
        updated_rates = rates.join(changed, lateness.ZONE_KEYS).filter(
            "as_of_date > since"
        )
        table.upsert(
            updated_rates.withColumn(PERIOD, period).filter(col(PERIOD).isin(periods))
        )

    writer = daily_agg.entries.writeStream.foreachBatch(update_rates)
    return StreamJob(writer, folder, lambda: table.read().drop(PERIOD))
