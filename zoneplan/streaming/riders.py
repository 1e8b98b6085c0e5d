"""Streaming job for the rider contracts feed. It never drops late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zoneplan.operators.demand import (
    BOOKING_HOUR_KEYS,
    booked_minutes,
    get_bookings,
    with_worked_share,
)
from zoneplan.streaming.job import StreamJob
from zoneplan.streaming.ledger import IncrementalAggregate


def attendance(
    contracts: DataFrame, folder: str, agencies: Sequence[str], **layout: int
) -> StreamJob:
    """Maintain the agencies' booked and worked minutes and distinct rider count per zone and hour.

    ``layout`` may set ``period_days`` and ``recent_batches`` on the ``IncrementalAggregate``.
    """
    return IncrementalAggregate(
        entries=get_bookings(contracts, agencies),
        identity=[*BOOKING_HOUR_KEYS, "rider_id"],
        date="hour_start",
        tally=booked_minutes,
        keys=BOOKING_HOUR_KEYS,
        folder=folder,
        finish=with_worked_share,
        **layout,
    ).job()
