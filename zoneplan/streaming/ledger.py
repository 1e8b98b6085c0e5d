"""Exact distinct counts over arbitrarily late data, without keeping every id in the state store.

A distinct count must retain each id for as long as a duplicate can arrive, which here is
indefinitely. Ids are therefore stored in a Parquet ledger partitioned by period. Each micro-batch
looks up its own ids, computes a delta and updates only the affected aggregates.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, pmod, unix_date

from zoneplan.sources import files
from zoneplan.sources.tables import KeyedTable, overwrite_table
from zoneplan.streaming.job import StreamJob

PERIOD = "period_start"
BATCH = "batch_id"

# The number of days per partition of a streaming table, and the number of batches stored separately
# before compaction. Neither can change once a job has run.
PERIOD_DAYS = 1
RECENT_BATCHES = 16


def period_start_date(column: str, period_days: int) -> Column:
    """Return the first day of the period containing a date or timestamp."""
    day = col(column).cast("date")
    return date_sub(day, pmod(unix_date(day), period_days))


def periods_within(
    periods: Iterable[date], period_days: int, days_before: int, days_after: int
) -> list[date]:
    """Return the periods that overlap the given window of days around any of ``periods``."""
    offsets = range(
        -ceil(days_before / period_days), ceil(days_after / period_days) + 1
    )
    return sorted(
        {period + timedelta(n * period_days) for period in periods for n in offsets}
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """Incrementally maintains ``finish(tally(all entries so far))`` as a table in ``folder``.

    ``tally`` aggregates by ``keys``, which must include ``date``. Its measures must be additive
    across entries with different ``identity`` values. An entry's contribution may depend on other
    entries only through the dates of those with the same identity, up to ``reach_days`` away.
    ``finish`` adds columns derived from the aggregates.
    """

    entries: DataFrame
    identity: Sequence[str]
    date: str
    tally: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    folder: str
    table: str = "table"
    finish: Callable[[DataFrame], DataFrame] | None = None
    period_days: int = PERIOD_DAYS
    reach_days: int = 0
    recent_batches: int = RECENT_BATCHES

    def job(self) -> StreamJob:
        """Return the streaming job that updates the ledger and the aggregates."""
        return StreamJob(
            self.entries.writeStream.foreachBatch(self.absorb), self.folder, self.read
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Store a batch, merge it into the aggregates and return the potentially affected periods.

        Entries and aggregates are tagged with their batch id, so replaying a batch is idempotent.
        """
        spark = self.entries.sparkSession
        slot = batch_id % self.recent_batches
        self.sums.recover()
        if batch_id and not slot:
            self._compacted.upsert(
                self._recent(batch_id, self.recent_batches).distinct()
            )
        staged_df = overwrite_table(
            self._stamped(batch_df, batch_id), self._slot_path(slot)
        )
        batch_periods = [
            row[0] for row in staged_df.select(PERIOD).distinct().collect()
        ]
        if not batch_periods:
            return []
        periods = periods_within(
            batch_periods, self.period_days, self.reach_days, self.reach_days
        )

        new = spark.read.schema(self.entries.schema).parquet(self._slot_path(slot))
        seen = self._compacted.read().unionByName(self._recent(batch_id, slot))
        seen = seen.filter(col(PERIOD).isin(periods)).drop(PERIOD)
        seen = seen.join(
            new.select(*self.identity).distinct(), list(self.identity), "left_semi"
        )
        seen = new.limit(0).unionByName(seen, allowMissingColumns=True)
        before = self.tally(seen)
        after = self.tally(seen.unionByName(new))
        self.sums.upsert(self._added_up(before, after, periods, batch_id))
        return periods

    def read(self) -> DataFrame:
        """Return the current aggregates without the period and batch id columns."""
        return self.sums.read().drop(PERIOD, BATCH)

    @cached_property
    def sums(self) -> KeyedTable:
        """The aggregate table, with each row's period and the last batch that updated it."""
        agg_df = self.tally(self._no_entries())
        schema = self._stamped(self.finish(agg_df) if self.finish else agg_df, 0).schema
        path = f"{self.folder}/{self.table}"
        return KeyedTable(agg_df.sparkSession, path, schema, self.keys, PERIOD)

    @cached_property
    def _compacted(self) -> KeyedTable:
        keys = list(dict.fromkeys([*self.identity, self.date]))
        empty_df = self._stamped(self._no_entries(), 0).select(*keys, PERIOD)
        path = f"{self.folder}/ledger/compacted"
        return KeyedTable(empty_df.sparkSession, path, empty_df.schema, keys, PERIOD)

    def _recent(self, batch_id: int, n_slots: int) -> DataFrame:
        """Read the ids seen in earlier batches from the first ``n_slots`` ring buffer folders."""
        spark = self.entries.sparkSession
        schema = self._stamped(self._no_entries(), 0).schema
        paths = [
            path
            for path in map(self._slot_path, range(n_slots))
            if files.exists(spark, path)
        ]
        recent_df = (
            spark.read.schema(schema).parquet(*paths).filter(col(BATCH) < batch_id)
        )
        return recent_df.select(self._compacted.schema.names)

    def _added_up(
        self, before: DataFrame, after: DataFrame, periods: list[date], batch_id: int
    ) -> DataFrame:
        """Add ``after - before`` to the stored sums, skipping rows that include this batch."""
        measures = after.drop(*self.keys).columns
        retractions = before.select(
            *self.keys, *((-col(name)).alias(name) for name in measures)
        )
        delta = after.unionByName(retractions).groupBy(*self.keys)
        delta = delta.agg(*(F.sum(name).alias(f"more_{name}") for name in measures))
        exprs = (
            f"coalesce({name}, 0) + coalesce(more_{name}, 0) AS {name}"
            for name in measures
        )
        stored_df = self.sums.read().filter(col(PERIOD).isin(periods))
        updated_df = (
            delta.join(stored_df, list(self.keys), "left")
            .filter(f"{BATCH} IS NULL OR {BATCH} < {batch_id}")
            .selectExpr(*self.keys, *exprs)
        )
        return self._stamped(
            self.finish(updated_df) if self.finish else updated_df, batch_id
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        period = period_start_date(self.date, self.period_days)
        return df.withColumns({PERIOD: period, BATCH: lit(batch_id).cast("bigint")})

    def _no_entries(self) -> DataFrame:
        null_columns = (
            lit(None).cast(f.dataType).alias(f.name) for f in self.entries.schema
        )
        return self.entries.sparkSession.range(0).select(*null_columns)

    def _slot_path(self, slot: int) -> str:
        return f"{self.folder}/ledger/recent/{slot}"
