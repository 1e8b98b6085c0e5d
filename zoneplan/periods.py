"""Date ranges that parameterise the jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Spark cannot push filters on wall-clock timestamps down to Parquet. To enable partition pruning,
# partition large tables by the date of the filtered timestamp, using this column name.
DATE_PARTITION = "local_date"


def month_start(day: date, months_later: int = 0) -> date:
    """Return the first day of the month of ``day``, offset by ``months_later`` (may be negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"date range starts on {self.first}, after its end {self.last}"
            )

    @classmethod
    def days_up_to(cls, as_of: date, days: int) -> "DateRange":
        """Return the last ``days`` days, up to and including ``as_of``."""
        return cls(as_of - timedelta(days - 1), as_of)

    @classmethod
    def months_before(cls, as_of: date, months: int) -> "DateRange":
        """Return the last ``months`` full calendar months before the month of ``as_of``."""
        return cls(month_start(as_of, -months), month_start(as_of) - timedelta(1))

    @classmethod
    def spanning(cls, ranges: Sequence["DateRange"]) -> "DateRange":
        """Return the smallest range containing all ``ranges``, which must be bounded."""
        return cls(
            min(dates.first for dates in ranges), max(dates.last for dates in ranges)
        )

    def covers(self, column: str) -> Column:
        """Build a predicate that a date or wall-clock timestamp column is non-null and in range.

        The bounds are string literals, which Spark casts to the column's type. Leaving the column
        uncast allows predicate pushdown and avoids time zone conversion.
        """
        value = col(column)
        in_range = value.isNotNull()
        if self.first:
            in_range &= value >= self.first.isoformat()
        if self.last:
            in_range &= value < (self.last + timedelta(1)).isoformat()
        return in_range

    def rows_of(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter ``df`` to this range on ``time_column``, pruning date partitions if present."""
        filtered = df.filter(self.covers(time_column))
        return (
            filtered.filter(self.covers(DATE_PARTITION))
            if DATE_PARTITION in df.columns
            else filtered
        )


ALL_DATES = DateRange()
