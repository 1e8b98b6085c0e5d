"""Throughput targets: the orders that a rider should deliver per hour, by zone, weekday and hour.

The hourly facts are aggregated first. Everything downstream has one row per zone and hour of the
week, so a city's window partition holds at most 168 rows per zone, regardless of order volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    bround,
    coalesce,
    col,
    dayofweek,
    expr,
    lit,
    lower,
    try_divide,
    when,
)

from zoneplan.functions.arithmetic import orders_per_rider_hour, total
from zoneplan.functions.timeparts import (
    PEAK_DINNER,
    PEAK_LUNCH,
    shift_label,
    weekday_number,
)
from zoneplan.operators.cities import with_city_rules
from zoneplan.operators.equation_sheet import match_key
from zoneplan.operators.zone_hours import get_open_hours, with_cluster
from zoneplan.periods import DateRange

TARGET_KEYS = (
    "zone_id",
    "zone_code",
    "country_name",
    "city_name",
    "weekday_no",
    "hour_of_day",
)
TARGET_COLUMNS = (*TARGET_KEYS, "shift_name", "current_target", "throughput_target")

# Days of plan history used to derive the current target.
CURRENT_TARGET_DAYS = 31

# Under a lunch ban, weekday 6 copies weekday 5's lunch target because it has no 'Peak Dinner'.
LUNCH_COPIED_TO, LUNCH_COPIED_FROM = 6, 5


def compute_zone_shift_aod(
    zone_hourly: DataFrame, zone_clusters: DataFrame, as_of: date
) -> DataFrame:
    """Return the cluster's average order duration in the last full month for each zone and shift."""
    zone_shifts = (
        get_open_hours(zone_hourly, DateRange.months_before(as_of, 1))
        .withColumn("shift_name", shift_label(col("hour_of_day"), col("week_of_day")))
        .groupBy("city_name", "zone_code", "shift_name")
        .agg(
            total("aod_mins_sum").alias("minutes"),
            F.sum("aod_mins_cnt").alias("orders"),
        )
    )
    cluster_window = Window.partitionBy(
        lower("city_name"), "cluster_assigned", "shift_name"
    )
    avg_duration = try_divide(
        F.sum("minutes").over(cluster_window), F.sum("orders").over(cluster_window)
    )
    return (
        with_cluster(zone_shifts, zone_clusters)
        .withColumn("aod_avg", F.round(avg_duration, 2))
        .select("city_name", "zone_code", "shift_name", "cluster_assigned", "aod_avg")
    )


def propose_targets(
    scores: DataFrame,
    equations: DataFrame,
    durations: DataFrame,
    city_settings: DataFrame,
) -> DataFrame:
    """Propose a target for each scored slot that has a match in the equation sheet.

    The equation predicts utilisation from last month's order duration; if either is unusable, the
    mean utilisation of the city and shift is imputed. Weekdays follow the city's numbering.
    """
    weekday = col("week_of_day")
    slots = with_city_rules(
        scores, city_settings, "equations_by_zone", "sunday_first"
    ).withColumns(
        {
            "match_key": match_key(),
            "shift_name": shift_label(col("hour_of_day"), weekday),
            "weekday_no": weekday_number(weekday, col("sunday_first")),
        }
    )
    predicted_utilisation = expr("constant + coefficient * aod_avg")
    mean_utilisation = avg(predicted_utilisation).over(
        Window.partitionBy("city_name", "shift_name")
    )
    return (
        slots.join(equations, "match_key")
        .join(durations, ["city_name", "zone_code", "shift_name"], "left")
        .withColumn("ur", coalesce(predicted_utilisation, mean_utilisation))
        .select(
            "zone_code",
            "city_name",
            "weekday_no",
            "hour_of_day",
            "week_of_day",
            "shift_name",
            "ret_pred",
            "aod_avg",
            "ur",
            orders_per_rider_hour(col("ur"), col("ret_pred")).alias(
                "throughput_target"
            ),
        )
    )


def get_planned_hours(
    zone_hourly: DataFrame, as_of: date, countries: Sequence[str]
) -> DataFrame:
    """Return the recent open hours used to derive current targets, with Sunday as weekday 1."""
    return (
        get_open_hours(zone_hourly, DateRange.days_up_to(as_of, CURRENT_TARGET_DAYS))
        .filter(col("country_name").isin(*countries))
        .withColumn("weekday_no", dayofweek("dt"))
    )


def number_weekdays_by_city(
    planned_hours: DataFrame, city_settings: DataFrame
) -> DataFrame:
    """Apply each city's weekday numbering to ``planned_hours`` so that it matches the proposals."""
    city_weekday = weekday_number(col("week_of_day"), col("sunday_first"))
    return with_city_rules(planned_hours, city_settings, "sunday_first").withColumn(
        "weekday_no", city_weekday
    )


def aggregate_planned_hours(planned_hours: DataFrame) -> DataFrame:
    """Sum ``planned_hours`` per slot and cluster, as a drop-in input for targets and reviews."""
    sums = (
        F.sum(c).alias(c)
        for c in ("v_hat_raw_0day", "r_star_raw_0day", "orders_delivered")
    )
    return planned_hours.groupBy(*TARGET_KEYS, "cluster_name").agg(*sums)


def compute_current_targets(planned_hours: DataFrame) -> DataFrame:
    """Compute each slot's current target as forecast orders divided by planned riders."""
    target = F.round(try_divide(F.sum("v_hat_raw_0day"), F.sum("r_star_raw_0day")), 2)
    return planned_hours.groupBy(*TARGET_KEYS).agg(target.alias("current_target"))


def fill_targets(
    current: DataFrame, proposed: DataFrame, city_settings: DataFrame
) -> DataFrame:
    """Assign a new target to each current slot, excluding cities marked ``no_targets``.

    A row without a proposal takes the shift of its city's other zones at that hour, and the
    city's mean target for that weekday and shift. ``target_source`` records which case applied.
    """
    slot_keys = ["city_name", "zone_code", "weekday_no", "hour_of_day"]
    proposals = proposed.selectExpr(
        *slot_keys, "shift_name", "throughput_target AS proposal"
    )
    hour_window = Window.partitionBy("city_name", "weekday_no", "hour_of_day")
    shift_window = Window.partitionBy("city_name", "weekday_no", "shift_name")
    filled_target = coalesce("proposal", avg("proposal").over(shift_window))
    target_source_sql = """
        CASE WHEN proposal IS NOT NULL THEN 'model'
             WHEN throughput_target IS NOT NULL THEN 'filled'
             ELSE 'missing' END
    """
    return (
        current.join(city_settings.filter("no_targets"), "city_name", "left_anti")
        .join(proposals, slot_keys, "left")
        .repartition("city_name", "weekday_no")  # Both windows reuse this shuffle.
        .withColumn(
            "shift_name", coalesce("shift_name", F.max("shift_name").over(hour_window))
        )
        .withColumn("throughput_target", bround(filled_target, 2))
        .selectExpr(*TARGET_COLUMNS, f"{target_source_sql} AS target_source")
    )


def apply_lunch_ban(targets: DataFrame, city_settings: DataFrame) -> DataFrame:
    """Replace lunch targets with the same day's dinner target where midday riding is restricted."""
    is_banned_lunch = col("lunch_ban") & (col("shift_name") == PEAK_LUNCH)
    weekday = col("weekday_no")
    by_zone = targets.repartition(
        "city_name", "zone_code"
    )  # Both overrides reuse this shuffle.
    df = with_city_rules(by_zone, city_settings, "lunch_ban")
    df = _impute_target_from_donors(
        df, is_banned_lunch, col("shift_name") == PEAK_DINNER, same="weekday_no"
    )
    df = _impute_target_from_donors(
        df,
        borrower=is_banned_lunch & (weekday == LUNCH_COPIED_TO),
        lender=is_banned_lunch & (weekday == LUNCH_COPIED_FROM),
        same="hour_of_day",
    )
    return df.select(*TARGET_COLUMNS)


def format_for_export(targets: DataFrame) -> DataFrame:
    """Select the four columns that the scheduling system imports."""
    return targets.selectExpr(
        "zone_id",
        "weekday_no AS iso_weekday",
        "hour_of_day AS hour",
        "throughput_target",
    )


def initialise_live_table(current: DataFrame) -> DataFrame:
    """Build the initial rows of the live target table from the current targets."""
    return current.selectExpr(
        *TARGET_KEYS,
        "current_target AS previous_target",
        "current_target AS live_target",
        "'kept' AS merge_action",
        "date(NULL) AS published_on",
    )


def compute_live_changes(live: DataFrame, targets: DataFrame, as_of: date) -> DataFrame:
    """Return the rows to upsert into the live table when publishing ``targets`` for ``as_of``.

    Republishing the same date can correct a target, but preserves ``previous_target``. Slots
    already published for a later date are not overwritten.
    """
    is_republish = col("published_on").eqNullSafe(as_of)
    is_newer = coalesce(col("published_on") < as_of, lit(True))
    previous_target = when(is_republish, col("previous_target")).otherwise(
        col("live_target")
    )
    initial_action = expr("IF(merge_action IS NULL, 'inserted', 'updated')")
    return (
        targets.filter("throughput_target IS NOT NULL")
        .join(live, list(TARGET_KEYS), "left")
        .filter(is_newer | is_republish & expr("live_target != throughput_target"))
        .withColumns(
            {
                "previous_target": previous_target,
                "live_target": col("throughput_target"),
                "merge_action": when(is_republish, col("merge_action")).otherwise(
                    initial_action
                ),
                "published_on": lit(as_of),
            }
        )
        .select(live.columns)
    )


def with_publication_status(live: DataFrame, as_of: date) -> DataFrame:
    """Return the live table with each row's merge action for the ``as_of`` publication."""
    in_publication = f"published_on = DATE '{as_of}'"
    return live.selectExpr(
        *TARGET_KEYS,
        f"IF({in_publication}, previous_target, live_target) AS previous_target",
        "live_target",
        f"IF({in_publication}, merge_action, 'kept') AS merge_action",
    )


def _impute_target_from_donors(
    df: DataFrame, borrower: Column, lender: Column, same: str
) -> DataFrame:
    """Set ``borrower`` rows to the mean target of donor (``lender``) rows, per zone and column ``same``.

    If all donor targets are null, the result is null. Rows with no donors keep their own target.
    """
    donor_window = Window.partitionBy("city_name", "zone_code", same)
    target = col("throughput_target")
    donor_mean = avg(when(lender, target)).over(donor_window)
    should_impute = borrower & bool_or(lender).over(donor_window)
    return df.withColumn(
        "throughput_target", when(should_impute, donor_mean).otherwise(target)
    )
