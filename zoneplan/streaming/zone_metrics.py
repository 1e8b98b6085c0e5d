"""Streaming jobs for the hourly zone metrics feed.

They set no watermark, so late-arriving rows are never dropped. The state store holds one entry per
output row, so it grows with the number of zones and days, not with order volume.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, trunc, xxhash64

from zoneplan.operators.target_review import ACCEPTED_CHANGE_PCT, find_missed_targets
from zoneplan.operators.utilisation import HISTORY_KEYS, Holiday, utilisation_history
from zoneplan.periods import ALL_DATES
from zoneplan.sources.tables import KeyedTable, read_partitioned
from zoneplan.streaming.job import StreamJob


def running_history(
    zone_hourly: DataFrame,
    folder: str,
    zone_clusters: DataFrame,
    holidays: Sequence[Holiday] = (),
) -> StreamJob:
    """Maintain the full utilisation history, upserting the groups that each batch changes."""
    history = utilisation_history(zone_hourly, zone_clusters, ALL_DATES, holidays)
    history = history.withColumn("month", trunc("dt", "month"))
    spark = history.sparkSession
    path = f"{folder}/table"
    table = KeyedTable(spark, path, history.schema, HISTORY_KEYS, partition_by="month")
    update_writer = history.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
    return StreamJob(writer, folder, lambda: table.read().drop("month"))


def target_alerts(
    zone_hourly: DataFrame,
    folder: str,
    accepted_pct: float = ACCEPTED_CHANGE_PCT,
    writers: int = 8,
) -> StreamJob:
    """Append one alert for every zone hour whose throughput misses the active target.

    Within a batch, each month's alerts are hashed by zone across up to ``writers`` tasks and files.
    """
    alerts = find_missed_targets(zone_hourly, accepted_pct)
    path = f"{folder}/table"
    with_month_df = alerts.withColumn("month", trunc("start_of_period_local", "month"))
    # Without this shuffle, every state partition would write a small file in every batch.
    repartitioned_df = with_month_df.repartition(
        "month", pmod(xxhash64("zone_id"), writers)
    )
    writer = repartitioned_df.writeStream.partitionBy("month").format("parquet")
    read_alerts = partial(read_partitioned, alerts.sparkSession, path, alerts.schema)
    return StreamJob(
        writer.outputMode("append").option("path", path), folder, read_alerts
    )
