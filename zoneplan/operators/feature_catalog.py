"""Definitions of the minutes-per-order model's 25 features and their three table grains."""

from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from zoneplan.periods import DateRange, month_start

HOUR_COLUMN = "delivered_hour_of_day"
WEEKDAY_COLUMN = "week_of_day"


class Statistic(Enum):
    """A feature's aggregation. A rate is a flag's sum divided by the distinct order count."""

    MEAN = auto()
    PERCENTILE = auto()
    RATE = auto()


@dataclass(frozen=True)
class Feature:
    """A statistic of one order measure over a lookback of ``days`` days before the month starts."""

    name: str
    statistic: Statistic
    measure: str
    days: int
    fraction: float | None = None


@dataclass(frozen=True)
class Grain:
    """The definition of one feature table.

    The table has one row per city, zone, month and combination of ``slots``. Features aggregate
    orders grouped by the ``cell`` columns. ``history_months`` is the order history needed to
    cover the longest lookback window.
    """

    name: str
    slots: tuple[str, ...]
    cell: tuple[str, ...]
    history_months: int
    features: tuple[Feature, ...]

    @property
    def keys(self) -> list[str]:
        """The table's primary key columns."""
        return ["city_name", "zone_code", "order_month", *self.slots]

    @property
    def window_keys(self) -> list[str]:
        """The grouping keys that determine a row's feature values."""
        return [*self.cell, "order_month"]

    @property
    def feature_names(self) -> list[str]:
        """The table's feature column names."""
        return [feature.name for feature in self.features]

    @property
    def schema(self) -> str:
        """The saved table's schema as a DDL string."""
        key_types = {"order_month": "DATE", HOUR_COLUMN: "INT"}
        key_fields = [f"{key} {key_types.get(key, 'STRING')}" for key in self.keys]
        return ", ".join(
            [*key_fields, *(f"{name} DOUBLE" for name in self.feature_names)]
        )

    def features_of(self, statistic: Statistic) -> list[Feature]:
        """Return the features that use ``statistic``."""
        return [feature for feature in self.features if feature.statistic is statistic]


@dataclass(frozen=True)
class FeaturePeriod:
    """The input order dates and output months of a feature table.

    Orders are read from ``start`` through ``end``. If ``start`` is unset, each grain reads enough
    history for its lookback windows. The output covers ``first_month`` onward, or only the month
    of ``end`` if ``first_month`` is unset.
    """

    end: date
    start: date | None = None
    first_month: date | None = None

    @classmethod
    def as_of(cls, day: date) -> "FeaturePeriod":
        """Return the period for planning the month that contains ``day``."""
        return cls(end=month_start(day))

    def order_dates(self, grain: Grain) -> DateRange:
        """Return the range of order dates to read for ``grain``."""
        return DateRange(
            self.start or month_start(self.end, -grain.history_months), self.end
        )

    @property
    def months(self) -> DateRange:
        """The output months, as a range of month start dates."""
        if self.first_month:
            return DateRange(month_start(self.first_month))
        return DateRange(month_start(self.end), month_start(self.end))


def _mean_feature(measure: str, days: int, suffix: str = "") -> Feature:
    return Feature(
        f"avg_{measure}_last_{days}_dys{suffix}", Statistic.MEAN, measure, days
    )


def _percentile_feature(
    percent: int, measure: str, days: int, suffix: str = ""
) -> Feature:
    name = f"p{percent}_{measure}_last_{days}_dys{suffix}"
    return Feature(name, Statistic.PERCENTILE, measure, days, percent / 100)


def _rate_feature(flag: str, days: int) -> Feature:
    return Feature(f"{flag}_perc_last_{days}_dys", Statistic.RATE, flag, days)


ZONE_GRAIN = Grain(
    name="zone",
    slots=(),
    cell=("zone_code", "city_name"),
    history_months=3,
    features=(
        _rate_feature("late_by_5_mins", 14),
        _percentile_feature(50, "resto_customer_mins", 90),
        _mean_feature("wait_at_customer", 90),
        _mean_feature("rider_to_restaurant_mins", 90),
        _mean_feature("temperature", 90),
        _percentile_feature(10, "rider_to_restaurant_mins", 30),
        _mean_feature("fpt", 21),
        _mean_feature("erat", 5),
        _rate_feature("late_by_10_mins", 3),
    ),
)

HOUR_GRAIN = Grain(
    name="hour",
    slots=(HOUR_COLUMN,),
    cell=("zone_code", "city_name", HOUR_COLUMN),
    history_months=6,
    features=(
        _percentile_feature(90, "aod", 180, "_same_hr"),
        _mean_feature("erat", 90, "_same_hr"),
        _percentile_feature(70, "rider_to_restaurant_mins", 90, "_same_hr"),
        _mean_feature("erat", 21, "_same_hr"),
        _percentile_feature(50, "aod", 14, "_same_hr"),
        _mean_feature("erat", 14, "_same_hr"),
        _percentile_feature(70, "resto_customer_mins", 14, "_same_hr"),
        _mean_feature("temperature", 14, "_same_hr"),
        _mean_feature("temperature", 5, "_same_hr"),
        _mean_feature("wait_at_customer", 3, "_same_hr"),
    ),
)

# This grain aggregates a zone's orders regardless of their city.
WEEKDAY_GRAIN = Grain(
    name="weekday",
    slots=(HOUR_COLUMN, WEEKDAY_COLUMN),
    cell=("zone_code", HOUR_COLUMN, WEEKDAY_COLUMN),
    history_months=6,
    features=(
        _percentile_feature(50, "eod", 180, "_same_hr_wod"),
        _percentile_feature(20, "rider_to_restaurant_mins", 180, "_same_hr_wod"),
        _percentile_feature(10, "erat", 90, "_same_hr_wod"),
        _percentile_feature(70, "resto_customer_mins", 90, "_same_hr_wod"),
        _percentile_feature(10, "rider_to_restaurant_mins", 14, "_same_hr_wod"),
        _percentile_feature(10, "fpt", 5, "_same_hr_wod"),
    ),
)

GRAINS = (ZONE_GRAIN, HOUR_GRAIN, WEEKDAY_GRAIN)
FEATURE_NAMES = tuple(name for grain in GRAINS for name in grain.feature_names)
