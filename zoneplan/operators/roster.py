"""Prepare the rider roster, zone preferences and shift history for allocation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    nullif,
    sort_array,
    when,
)

from zoneplan.functions.text import first_word, city_to_market
from zoneplan.operators.profiling import union_with_label

RIDER_KEYS = ["market", "rider_id"]

# Zone code for the placeholder shift of a rider who did not work last week.
NEW_RIDER_ZONE = "virtual_zone"


def classify_roster_lines(roster: DataFrame, agencies: Sequence[str]) -> DataFrame:
    """Label each roster row with its exclusion reason or 'kept', and set empty strings to null."""
    first_row_ids = (
        filter_active_lines(roster, agencies)
        .groupBy(RIDER_KEYS)
        .agg(F.min("row_id").alias("first_line"))
    )
    verdict = (
        when(~coalesce(_is_in_agencies(agencies), lit(False)), "other_agency")
        .when(expr("coalesce(rider_id, 0) <= 0"), "bad_rider_id")
        .when(col("first_line").isNull(), "repeat")
        .otherwise("kept")
    )
    cleaned_columns = [
        nullif(name, lit("")).alias(name) if dtype == "string" else name
        for name, dtype in roster.dtypes
    ]
    # Join on the unique row id to avoid skew when one rider accounts for much of the sheet.
    joined = roster.join(
        first_row_ids.select("first_line"), expr("row_id = first_line"), "left"
    )
    return joined.select(*cleaned_columns, verdict.alias("verdict"))


def filter_active_lines(roster: DataFrame, agencies: Sequence[str]) -> DataFrame:
    """Keep the roster rows that have a positive rider id and belong to one of ``agencies``."""
    return roster.filter(_is_in_agencies(agencies) & (col("rider_id") > 0))


def filter_mapped_zones(zone_regions: DataFrame) -> DataFrame:
    """Keep the zone sheet rows that map a zone to a region."""
    mapped_zones = zone_regions.filter(
        "zone_code IS NOT NULL AND region_name IS NOT NULL"
    )
    return mapped_zones.select("market", "region_name", "zone_code")


def build_rider_preferences(
    roster: DataFrame, zone_regions: DataFrame, agencies: Sequence[str]
) -> DataFrame:
    """Return each active rider's two preferred regions, from their first row, and those regions' zones.

    The zones are sorted arrays, or null if the region is missing from the market's zone sheet.
    """
    zones_by_region = (
        filter_mapped_zones(zone_regions)
        .groupBy("market", "region_name")
        .agg(sort_array(collect_set("zone_code")))
    )
    riders = (
        filter_active_lines(roster, agencies)
        .groupBy(RIDER_KEYS)
        .agg(
            count("*").alias("listings"),
            min_by(first_word("first_pref"), "row_id").alias("first_region"),
            min_by(first_word("second_pref"), "row_id").alias("second_region"),
        )
    )
    for choice in ("first", "second"):
        join_keys = ["market", f"{choice}_region"]
        riders = riders.join(
            zones_by_region.toDF(*join_keys, f"{choice}_zones"), join_keys, "left"
        )
    return riders.select(
        *RIDER_KEYS,
        "listings",
        "first_region",
        "second_region",
        "first_zones",
        "second_zones",
    )


def ranked_zone_preferences() -> Column:
    """Return a rider's zones in order of preference, or null unless both regions are known."""
    return concat("first_zones", "second_zones")


def format_preference_sheet(preferences: DataFrame) -> DataFrame:
    """Format the preferred zone arrays as comma-separated strings."""
    zone_columns = ("first_zones", "second_zones")
    return preferences.withColumns(
        {column: array_join(column, ",") for column in zone_columns}
    )


def get_active_shift_history(shifts: DataFrame, riders: DataFrame) -> DataFrame:
    """Return the shifts of ``riders`` in their market, with one placeholder per rider who has none."""
    active_riders = riders.select(RIDER_KEYS).distinct()
    worked_shifts = shifts.select(
        city_to_market("city_name").alias("market"),
        "rider_id",
        "zone_code",
        "starts_at_local",
        "slot_id",
        "hod",
        "dow_num",
        lit(False).alias("is_new"),
    )
    # Avoid an outer join from riders to shifts: Spark could not split skewed shift partitions.
    placeholders = active_riders.join(
        worked_shifts.select(RIDER_KEYS).distinct(), RIDER_KEYS, "left_anti"
    ).selectExpr(
        *RIDER_KEYS,
        f"'{NEW_RIDER_ZONE}' AS zone_code",
        "0L AS slot_id",
        "0 AS hod",
        "true AS is_new",
    )
    active_shifts = worked_shifts.join(active_riders, RIDER_KEYS, "left_semi")
    return active_shifts.unionByName(placeholders, allowMissingColumns=True)


def with_last_week(riders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add a summary of each rider's shifts in their market.

    ``shifts_by_zone`` maps each zone to its count of shifts with a non-null hour. ``main_zone`` is
    the zone with the most shifts overall, with ties broken alphabetically.
    """
    per_zone = shifts.groupBy(
        city_to_market("city_name").alias("market"), "rider_id", "zone_code"
    ).agg(count("*").alias("shifts"), count("hod").alias("timed_shifts"))
    zone_filter = "FILTER (WHERE zone_code IS NOT NULL)"
    per_rider = per_zone.groupBy(RIDER_KEYS).agg(
        expr(f"collect_list(struct(zone_code, timed_shifts)) {zone_filter} AS worked"),
        expr(
            f"min_by(zone_code, struct(-shifts, zone_code)) {zone_filter} AS main_zone"
        ),
    )
    return riders.join(per_rider, RIDER_KEYS, "left").selectExpr(
        *riders.columns,
        "worked IS NULL AS is_new",
        "map_from_entries(worked) AS shifts_by_zone",
        f"IF(worked IS NULL, '{NEW_RIDER_ZONE}', main_zone) AS main_zone",
    )


def find_zone_sheet_errors(
    preferences: DataFrame, zone_regions: DataFrame, market_zones: DataFrame
) -> DataFrame:
    """Find zone sheet errors that break preference matching in markets that have riders.

    ``n`` counts a zone's regions, or the riders who list an unknown region.
    """
    region_counts = (
        filter_mapped_zones(zone_regions)
        .groupBy("market", col("zone_code").alias("subject"))
        .agg(count_distinct("region_name").alias("n"))
    )
    expected_zones = market_zones.selectExpr(
        "market", "zone_code AS subject", "0L AS n"
    )
    unmatched_regions_sql = """
        array_distinct(array(IF(first_zones IS NULL, first_region, NULL),
                             IF(second_zones IS NULL, second_region, NULL)))
    """
    unknown_regions = (
        preferences.selectExpr("market", f"explode({unmatched_regions_sql}) AS subject")
        .filter("subject IS NOT NULL")
        .groupBy("market", "subject")
        .agg(count("*").alias("n"))
    )
    errors_by_type = {
        "zone_without_region": expected_zones.join(
            region_counts, ["market", "subject"], "left_anti"
        ),
        "zone_in_several_regions": region_counts.filter("n > 1"),
        "unknown_region": unknown_regions,
    }
    active_markets = preferences.select("market").distinct()
    errors = union_with_label("problem", errors_by_type).join(active_markets, "market")
    return errors.select("market", "problem", "subject", "n")


def _is_in_agencies(agencies: Sequence[str]) -> Column:
    return col("agency").isin(*agencies)
