"""Filter orders and derive the times, durations and flags used for planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, hour, row_number, trunc

from zoneplan.functions.timeparts import minutes_between, weekday_name
from zoneplan.periods import ALL_DATES, DateRange

# Matches orders successfully delivered by the company's own delivery service.
OWN_DELIVERY_FILTER = "status = 'DELIVERED' AND fulfillment_type = 'OWN'"

ORDER_DATE_COLUMNS = ("order_date", "local_time_prep_for")


def service_hour() -> Column:
    """Return the hour a rider is needed: target ready time, else delivery or creation time."""
    return hour(
        coalesce(
            "local_time_target_ready_at",
            "local_time_delivered_at",
            "local_time_created_at",
        )
    )


def is_in_date_range(dates: DateRange) -> Column:
    """Check whether an order's business date and preparation slot are both within ``dates``."""
    order_date_in_range, prep_date_in_range = map(dates.covers, ORDER_DATE_COLUMNS)
    return order_date_in_range & prep_date_in_range


def get_delivered_orders(
    orders: DataFrame,
    dates: DateRange = ALL_DATES,
    extra_columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Return own-rider deliveries in ``dates`` with their feature measures, excluding redeliveries.

    Rows are not deduplicated. Durations may be negative because timestamps can be out of order.
    ``extra_columns`` lists additional columns to select from the fact table.
    """
    created_at = col("local_time_created_at")
    created_date = created_at.cast("date")

    def get_duration_minutes(start: str, end: str) -> Column:
        return minutes_between(col(f"local_time_{start}"), col(f"local_time_{end}"))

    own_rider_filter = "order_type != 'REDELIVERY' AND order_fulfillment = 'OWN_RIDER'"
    delivered_orders = orders.filter(
        expr(f"{OWN_DELIVERY_FILTER} AND {own_rider_filter}") & is_in_date_range(dates)
    )
    return delivered_orders.select(
        "id",
        "zone_code",
        "city_name",
        created_date.alias("order_dt"),
        trunc(created_date, "month").alias("order_month"),
        trunc(created_date, "week").alias("order_week"),
        weekday_name(created_date).alias("week_of_day"),
        hour(created_at).alias("order_created_hour"),
        service_hour().alias("delivered_hour_of_day"),
        col("asap_order_duration").alias("aod"),
        col("asap_estimated_order_duration").alias("eod"),
        get_duration_minutes("ra_acknowledged_at", "ra_confirmed_at").alias(
            "rider_to_restaurant_mins"
        ),
        get_duration_minutes("submitted_at", "target_ready_at").alias("fpt"),
        get_duration_minutes("oa_received_at", "delivered_at").alias(
            "resto_customer_mins"
        ),
        "wait_at_customer",
        "lateness",
        "temperature",
        "erat",
        expr("IF(lateness >= 5, 1, 0)").alias("late_by_5_mins"),
        expr("IF(lateness >= 10, 1, 0)").alias("late_by_10_mins"),
        *extra_columns,
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each order id.

    Spark limits each partition to one row per id before the shuffle, so heavily duplicated ids
    do not cause skew.
    """
    window = Window.partitionBy("id").orderBy(desc("loaded_at"))
    ranked_df = orders.withColumn("load_rank", row_number().over(window))
    return ranked_df.filter("load_rank = 1").drop("load_rank")
