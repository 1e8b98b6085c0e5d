"""Load job: ingest fact batches into date-partitioned catalog tables and summarise the result."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneplan.operators.profiling import union_with_label
from zoneplan.periods import ALL_DATES, DateRange
from zoneplan.session import run_concurrently
from zoneplan.sources.catalog import NamedTable
from zoneplan.sources.facts import Delivery, FactTable


def ingest_batches(
    spark: SparkSession,
    batches: Sequence[Delivery],
    names: Mapping[str, str],
    account_dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Ingest each batch exactly once into the table that ``names`` maps its source to.

    Returns a summary row per table and stored date within ``account_dates``, read back from the
    catalog. No batch is written unless all batches and their tables pass validation. To resume an
    interrupted run, call again with the same batches. Other jobs read the tables through
    ``Warehouse(spark, names=names)``.
    """
    if unmapped_sources := {batch.source for batch in batches} - names.keys():
        raise ValueError(f"no table is named for {sorted(unmapped_sources)}")
    tables = [
        FactTable(source, NamedTable(spark, name)) for source, name in names.items()
    ]
    for table in tables:
        table.prepare()
    batch_counts = Counter((batch.source, batch.label) for batch in batches)

    def load_table(table: FactTable) -> DataFrame:
        for batch in batches:
            if batch.source == table.source:
                table.add(
                    batch, comes_again=batch_counts[table.source, batch.label] > 1
                )
        return table.account(account_dates)

    summaries = run_concurrently(
        spark, (partial(load_table, table) for table in tables)
    )
    return union_with_label("table_name", dict(zip(names, summaries)))
