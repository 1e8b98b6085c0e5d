"""Build model-ready feature sets by joining the three feature tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc

from zoneplan.functions.arithmetic import ratio_of_sums
from zoneplan.operators.feature_catalog import (
    FEATURE_NAMES,
    HOUR_COLUMN,
    FeaturePeriod,
    Grain,
)
from zoneplan.operators.features import OrderHistory
from zoneplan.operators.zone_hours import IS_ACTIVE, get_open_hours
from zoneplan.periods import DateRange, month_start

# A slot is one hour of the week in one zone. The label is its observed minutes per order.
SLOT_KEYS = ("zone_code", "city_name", "hour_of_day", "week_of_day")
MONTHLY_SLOT_KEYS = (
    "zone_code",
    "city_name",
    "order_month",
    "hour_of_day",
    "week_of_day",
)
LABEL = "ret_avg"

PREDICTION_SET_SCHEMA = ", ".join(
    ["zone_code STRING, city_name STRING, hour_of_day INT, week_of_day STRING"]
    + [f"{name} DOUBLE" for name in FEATURE_NAMES]
)

RECENTLY_OPEN_DAYS = 11


@dataclass(frozen=True)
class FeatureSetSpec:
    """Defines a feature set: the slots open on ``slot_dates`` and the features for ``period``."""

    period: FeaturePeriod
    slot_dates: DateRange
    labelled: bool

    @classmethod
    def for_prediction(cls, as_of: date) -> "FeatureSetSpec":
        """Create a spec for recently open slots, with features for the month being planned."""
        recent_dates = DateRange.days_up_to(as_of, RECENTLY_OPEN_DAYS)
        return cls(FeaturePeriod.as_of(as_of), recent_dates, labelled=False)

    @classmethod
    def for_validation(cls, month: date) -> "FeatureSetSpec":
        """Create a spec for one past month's labelled slots, with features as of its start."""
        month_dates = DateRange.months_before(month_start(month, 1), 1)
        return cls(FeaturePeriod.as_of(month), month_dates, labelled=True)

    @classmethod
    def for_training(
        cls, orders_from: date, label_dates: DateRange
    ) -> "FeatureSetSpec":
        """Create a spec for monthly labelled slots. Lookback windows stop at ``orders_from``."""
        period = FeaturePeriod(
            month_start(label_dates.last), orders_from, label_dates.first
        )
        return cls(period, label_dates, labelled=True)

    @property
    def schema(self) -> str:
        """The DDL schema of the saved feature set."""
        key_types = {"order_month": "DATE", "hour_of_day": "INT"}
        key_fields = [f"{key} {key_types.get(key, 'STRING')}" for key in self.keys]
        value_columns = (LABEL, *FEATURE_NAMES) if self.labelled else FEATURE_NAMES
        return ", ".join([*key_fields, *(f"{name} DOUBLE" for name in value_columns)])

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return MONTHLY_SLOT_KEYS if self.period.first_month else SLOT_KEYS

    def slots(self, zone_hourly: DataFrame) -> DataFrame:
        """Return the slot rows without features. Labelled sets only use hours with orders."""
        open_hours = get_open_hours(zone_hourly, self.slot_dates)
        month = (
            [trunc("dt", "month").alias("order_month")]
            if self.period.first_month
            else []
        )
        keys = ["zone_code", "city_name", *month, "hour_of_day", "week_of_day"]
        if not self.labelled:
            return open_hours.select(keys).distinct()
        label = F.round(ratio_of_sums("ret_mins_sum", "ret_mins_cnt"), 2)
        return open_hours.filter(IS_ACTIVE).groupBy(keys).agg(label.alias(LABEL))


def join_feature_tables(
    slots: DataFrame, tables: Mapping[Grain, DataFrame]
) -> DataFrame:
    """Left join each feature table to ``slots``, keeping every slot exactly once.

    If ``slots`` has no ``order_month`` column, each table must cover a single month.
    """
    df = slots.withColumnRenamed("hour_of_day", HOUR_COLUMN)
    has_month = "order_month" in slots.columns
    for grain, table in tables.items():
        join_keys = [key for key in grain.keys if has_month or key != "order_month"]
        df = df.join(table.select(*join_keys, *grain.feature_names), join_keys, "left")
    return df.withColumnRenamed(HOUR_COLUMN, "hour_of_day").select(
        *slots.columns, *FEATURE_NAMES
    )


def compute_slot_features(
    slots: DataFrame, histories: Mapping[Grain, OrderHistory], month: date
) -> DataFrame:
    """Compute each slot's features for ``month`` directly from the order history.

    Feature tables only include zones that already have an order in the month, so
    ``join_feature_tables`` returns null features for a zone with no orders on the first day.
    This function covers those zones too.
    """
    df = slots.withColumnRenamed("hour_of_day", HOUR_COLUMN).withColumn(
        "order_month", lit(month)
    )
    for grain, history in histories.items():
        df = history.with_features(df, grain, DateRange(month, month))
    return df.withColumnRenamed(HOUR_COLUMN, "hour_of_day").select(
        *slots.columns, *FEATURE_NAMES
    )
