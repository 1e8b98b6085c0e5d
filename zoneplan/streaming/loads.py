"""Exactly-once streaming ingestion of a file feed into a named fact table."""

from pyspark.sql import DataFrame

from zoneplan.sources.facts import Delivery, FactTable
from zoneplan.streaming.job import StreamJob


def continuous_load(
    feed: DataFrame, folder: str, facts: FactTable, sender: str = "feed"
) -> StreamJob:
    """Append each micro-batch of ``feed`` to ``facts`` with the label ``<sender>-<batch id>``.

    Spark replays an unfinished batch with the same id and files, and each label is written once, so
    restarts never lose or duplicate rows. Batches become visible atomically. The stream has no
    state or watermark: late rows go to their own date, without rewriting existing files.

    Feeds writing to the same table need distinct senders. If the checkpoint in ``folder`` is lost,
    batch ids restart and the job fails at the first batch that differs from the stored one. Each
    batch adds a partition per date it contains, so trigger hourly rather than every minute.
    The job's output table is the per-date summary of ``facts``.
    """

    def build_batch(df: DataFrame, batch_id: int) -> Delivery:
        return Delivery(facts.source, f"{sender}-{batch_id:09d}", df)

    # Fail fast on an invalid feed or sender instead of waiting for the first file to arrive.
    build_batch(feed, 0)
    facts.prepare()
    writer = feed.writeStream.foreachBatch(
        lambda df, epoch: facts.add(build_batch(df, epoch))
    )
    return StreamJob(writer, folder, facts.account)
