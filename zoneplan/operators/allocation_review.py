"""Summary reports for a completed allocation."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    spark_partition_id,
    struct,
)

from zoneplan.operators.allocation import flag_mismatches, zone_gaps
from zoneplan.operators.profiling import union_with_label
from zoneplan.operators.quotas import riders_to_hours
from zoneplan.operators.ranking import with_row_number
from zoneplan.operators.roster import RIDER_KEYS
from zoneplan.sources.scratch import materialize


def audit_markets(
    riders: DataFrame,
    before_repair: DataFrame,
    final: DataFrame,
    hours_per_rider: Fraction,
) -> DataFrame:
    """Count each market's riders by roster status, placement method and reassignment."""
    markets_per_rider = count("*").over(Window.partitionBy("rider_id"))
    conditions = {
        "listed_twice": "listings > 1",
        "in_other_markets": "markets > 1",
        "new_riders": "is_new",
        "placed_greedy": "placed_by = 'greedy'",
        "placed_leftover": "placed_by = 'leftover'",
        "unplaced": "placed_by = 'unplaced'",
        "repaired": "repaired",
    }
    return (
        riders.withColumn("markets", markets_per_rider)
        .join(before_repair.select(*RIDER_KEYS, "placed_by"), RIDER_KEYS)
        .join(final, RIDER_KEYS)
        .groupBy("market")
        .agg(
            count("*").alias("riders"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
            riders_to_hours(count("zone_code"), hours_per_rider).alias(
                "allocated_hours"
            ),
        )
    )


def count_zone_moves(riders: DataFrame, final: DataFrame) -> DataFrame:
    """Count riders by last week's main zone and newly allocated zone."""
    return (
        riders.join(final, RIDER_KEYS)
        .selectExpr("market", "main_zone AS from_zone", "zone_code AS to_zone")
        .groupBy("market", "from_zone", "to_zone")
        .agg(count("*").alias("riders"))
    )


def measure_repair_effect(
    riders: DataFrame, final: DataFrame, demand: DataFrame, zone_regions: DataFrame
) -> DataFrame:
    """Report preference mismatches and rider shortage per market, before and after repair.

    Repair resolves mismatches by moving riders out of their assigned zones, so it can increase
    ``shortage``, the total gap across understaffed zones.
    """

    def compute_metrics(zone_col: str) -> DataFrame:
        allocation = final.selectExpr(*RIDER_KEYS, f"{zone_col} AS zone_code")
        flags = flag_mismatches(allocation, riders, zone_regions).groupBy("market")
        gaps = zone_gaps(demand, allocation).filter("gap > 0").groupBy("market")
        return (
            flags.agg(count("*").alias("riders"), count_if("flagged").alias("flagged"))
            .join(gaps.agg(F.sum("gap").alias("shortage")), "market", "left")
            .fillna(0, ["shortage"])
        )

    return union_with_label(
        "stage",
        {
            "before": compute_metrics("zone_before"),
            "after": compute_metrics("zone_code"),
        },
    )


def measure_draw_effect(
    riders: DataFrame, by_id: DataFrame, by_draw: DataFrame, n_bands: int = 4
) -> DataFrame:
    """Compare final allocations under id and lottery tie-breaking, per market and rider id band.

    Band 1 holds the market's lowest ids, which win every tie without the lottery. For each
    strategy, the report counts riders allocated to their first-choice region and riders
    reassigned by repair. ``moved`` counts riders whose zone differs between the two allocations.
    """
    ranges = riders.select(*RIDER_KEYS, "first_zones").repartitionByRange(*RIDER_KEYS)
    ranges = materialize(
        ranges.withColumn("id_range", spark_partition_id()), "id-ranges"
    )
    ranked = with_row_number(ranges, "market", ["id_range"], "rider_id")
    ranked = ranked.join(ranges.groupBy("market").count(), "market")
    counts = [count("*").alias("riders")]
    for strategy, allocation in {"by_id": by_id, "by_draw": by_draw}.items():
        outcome = struct("zone_code", "repaired").alias(strategy)
        ranked = ranked.join(allocation.select(*RIDER_KEYS, outcome), RIDER_KEYS)
        in_first_region = array_contains("first_zones", col(f"{strategy}.zone_code"))
        counts.append(count_if(in_first_region).alias(f"first_region_{strategy}"))
        counts.append(count_if(f"{strategy}.repaired").alias(f"repaired_{strategy}"))
    moved_count = expr("count_if(NOT by_id.zone_code <=> by_draw.zone_code) AS moved")
    band = expr(f"int({n_bands} * (place - 1) DIV count + 1) AS id_band")
    return ranked.groupBy("market", band).agg(*counts, moved_count)
