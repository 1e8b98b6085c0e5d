"""Format the utilisation equation sheet and match its lines to zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    when,
)

from zoneplan.functions.text import parse_equation, is_equation
from zoneplan.operators.cities import with_city_rules


def format_equation_sheet(equations: DataFrame) -> DataFrame:
    """Format fitted equations like the manual sheet, with line numbers increasing by cluster."""
    return equations.orderBy("cluster_assigned").select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        "cluster_assigned",
        "equation",
    )


def find_unparsable_lines(sheet: DataFrame) -> DataFrame:
    """Return the lines whose equation is missing or malformed."""
    return sheet.filter(~is_equation(col("equation")))


def parse_zone_equations(sheet: DataFrame, zone_clusters: DataFrame) -> DataFrame:
    """Return one parsed equation per ``match_key``, which is a zone code or a city.

    A line that lists clusters applies to the zones of the alphabetically first one; any other
    line uses its raw cell value as the key. Duplicate keys resolve to the last line, even if its
    equation is malformed, in which case the parsed columns are null.
    """
    exploded = sheet.filter("cluster_assigned != ''").selectExpr(
        "line_no",
        "equation",
        "cluster_assigned AS cell",
        "explode(split(cluster_assigned, ', ')) AS cluster_assigned",
    )
    matched_cluster = when(col("zone_code").isNotNull(), col("cluster_assigned"))
    first_cluster = F.min(matched_cluster).over(Window.partitionBy("line_no"))
    return (
        exploded.join(zone_clusters, "cluster_assigned", "left")
        .withColumn("applies", matched_cluster.eqNullSafe(first_cluster))
        .filter("applies")
        .groupBy(coalesce("zone_code", "cell").alias("match_key"))
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("equation", "line_no").alias("equation"),
        )
        .select("match_key", "line_no", *parse_equation(col("equation")))
    )


def match_key() -> Column:
    """Return the join key for a zone's equation. Requires the ``equations_by_zone`` city rule."""
    return expr("IF(equations_by_zone, zone_code, city_name)")


def find_zones_without_equation(
    slots: DataFrame, equations: DataFrame, city_settings: DataFrame
) -> DataFrame:
    """Return the zones in ``slots`` whose ``parse_zone_equations`` row is missing or malformed."""
    zones = slots.groupBy("city_name", "zone_code").agg(count("*").alias("open_slots"))
    return (
        with_city_rules(zones, city_settings, "equations_by_zone")
        .withColumn("match_key", match_key())
        .join(equations, "match_key", "left")
        .filter("constant IS NULL")
        .selectExpr(
            "city_name",
            "zone_code",
            "match_key",
            "IF(line_no IS NULL, 'no_equation', 'invalid_equation') AS problem",
            "open_slots",
        )
    )
