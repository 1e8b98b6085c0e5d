"""Rider-to-zone allocation based on demand, stated preferences and last week's shifts.

``riders`` is the output of ``build_rider_preferences`` plus the columns from ``with_last_week``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from zoneplan.operators.draft import MAX_TASK_SCORES, draft_riders
from zoneplan.operators.quotas import CLUSTER_KEYS
from zoneplan.operators.roster import (
    RIDER_KEYS,
    filter_mapped_zones,
    ranked_zone_preferences,
)
from zoneplan.sources.scratch import materialize

# Preference ranks for a rider's first-choice zone (decreasing by 1 per position), for an unlisted
# zone, and for any zone when the rider's preference list is incomplete.
FIRST_CHOICE_RANK = 100
UNWANTED_RANK = -1000
NO_PREFERENCE_RANK = 1

ZONE_KEYS = ["market", "zone_code"]


def preference_rank(zone: Column) -> Column:
    """Return the rider's preference rank for ``zone``; higher means more preferred."""
    position = array_position(ranked_zone_preferences(), zone).cast("int")
    return (
        when(position.isNull(), NO_PREFERENCE_RANK)
        .when(position == 0, UNWANTED_RANK)
        .otherwise(FIRST_CHOICE_RANK + 1 - position)
    )


def shift_count_in_zone(zone: Column) -> Column:
    """Return the number of shifts the rider had in ``zone`` last week."""
    return coalesce(try_element_at("shifts_by_zone", zone), lit(0))


def compute_zone_affinity(riders: DataFrame, market_zones: DataFrame) -> DataFrame:
    """Score each rider against each zone listed for their market. Assumes few zones per market."""
    zone = col("zone_code")
    return (
        riders.join(market_zones.select(ZONE_KEYS), "market")
        .select(
            *RIDER_KEYS,
            zone,
            preference_rank(zone).alias("preference_rank"),
            shift_count_in_zone(zone).alias("shifts_in_zone"),
        )
        .withColumn("affinity", expr("preference_rank + shifts_in_zone"))
    )


def greedy_allocation(
    riders: DataFrame,
    targets: DataFrame,
    use_preferences: bool = True,
    max_task_scores: int = MAX_TASK_SCORES,
    tie_break: str = "rider_id",
) -> DataFrame:
    """Fill each zone from ``compute_hour_targets`` in order with the top-scoring unassigned riders.

    A rider's score for a turn is their preference rank for its first zone plus their shift count
    across all its zones. A zone turn covers one zone; a pool turn covers every zone in the
    cluster. Ties are broken by ascending ``tie_break``.
    """

    def score_turn(turn: Column) -> Column:
        rank = preference_rank(turn["zones"][0]) if use_preferences else lit(0)
        return aggregate(
            turn["zones"],
            rank.cast("long"),
            lambda acc, z: acc + shift_count_in_zone(z),
        )

    markets = materialize(_build_market_turns(targets), "draft-turns")
    scored = riders.join(markets, "market").withColumn(
        "scores", transform("turns", score_turn)
    )
    turns = markets.select("market", posexplode("turns").alias("turn", "taken_by"))
    return (
        draft_riders(scored, markets, max_task_scores, tie_break)
        .join(turns, ["market", "turn"])
        .selectExpr(
            *RIDER_KEYS,
            "taken_by.cluster_name",
            "taken_by.zone_code",
            "score AS affinity",
        )
    )


def zone_gaps(demand: DataFrame, allocation: DataFrame) -> DataFrame:
    """Rank each market's zones by rider shortage, largest first."""
    gap_window = Window.partitionBy("market").orderBy(desc("gap"), "zone_code")
    return (
        demand.join(allocation.groupBy(ZONE_KEYS).count(), ZONE_KEYS, "left")
        .selectExpr(
            *ZONE_KEYS, "expected_rider_count", "coalesce(count, 0) AS riders_assigned"
        )
        .withColumn("gap", expr("expected_rider_count - riders_assigned"))
        .withColumn("gap_rank", row_number().over(gap_window))
    )


def place_leftovers(
    riders: DataFrame, greedy: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return all riders; unassigned ones get their most understaffed preferred zone, if any."""
    placed_by = """
        CASE WHEN zone_code IS NOT NULL THEN 'greedy'
             WHEN neediest_zone IS NOT NULL THEN 'leftover'
             ELSE 'unplaced' END
    """
    return (
        _with_highest_priority_zone(riders, zone_gaps(demand, greedy))
        .join(greedy, RIDER_KEYS, "left")
        .selectExpr(
            *RIDER_KEYS,
            "coalesce(zone_code, neediest_zone) AS zone_code",
            f"{placed_by} AS placed_by",
        )
    )


def flag_mismatches(
    allocation: DataFrame, riders: DataFrame, zone_regions: DataFrame
) -> DataFrame:
    """Add each rider's two preferred regions, and set ``flagged`` if their zone is in neither.

    A null or unmapped zone only matches riders who left a preference blank.
    """
    regions = (
        filter_mapped_zones(zone_regions)
        .groupBy(ZONE_KEYS)
        .agg(collect_set("region_name").alias("regions"))
    )
    is_match = """
        exists(coalesce(regions, array(NULL)),
               region -> region <=> first_region OR region <=> second_region)
    """
    return (
        allocation.join(
            riders.select(*RIDER_KEYS, "first_region", "second_region"), RIDER_KEYS
        )
        .join(regions, ZONE_KEYS, "left")
        .selectExpr(
            *allocation.columns,
            "first_region",
            "second_region",
            f"NOT {is_match} AS flagged",
        )
    )


def reassign_flagged_riders(
    flagged: DataFrame, riders: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Move flagged riders to their most understaffed preferred zone, if any; keep others as is."""
    should_reassign = "flagged AND neediest_zone IS NOT NULL"
    return (
        flagged.select(*RIDER_KEYS, "zone_code", "flagged")
        .join(_with_highest_priority_zone(riders, gaps), RIDER_KEYS)
        .selectExpr(
            *RIDER_KEYS,
            "zone_code AS zone_before",
            f"IF({should_reassign}, neediest_zone, zone_code) AS zone_code",
            f"{should_reassign} AS repaired",
        )
    )


def _build_market_turns(targets: DataFrame) -> DataFrame:
    """Build each market's turns: for each cluster, a pool turn and then its zone turns in order."""
    sorted_zones = sort_array(
        collect_list(struct("zone_order", "zone_code", "rider_quota"))
    )
    pool_turn = """
        struct(cluster_name, string(NULL) AS zone_code, listed.zone_code AS zones,
               pool_size AS seats)
    """
    zone_turn = """
        struct(cluster_name, zone.zone_code AS zone_code, array(zone.zone_code) AS zones,
               zone.rider_quota AS seats)
    """
    clusters = (
        targets.groupBy(*CLUSTER_KEYS, "listings", "pool_size")
        .agg(sorted_zones.alias("listed"))
        .selectExpr(
            "market",
            "listings AS size",
            "listed[0] AS first_zone",
            f"array({pool_turn}) || transform(listed, zone -> {zone_turn}) AS turns",
        )
    )
    by_first_zone = sort_array(collect_list(struct("first_zone", "turns")))
    return clusters.groupBy("market", "size").agg(
        flatten(by_first_zone["turns"]).alias("turns")
    )


def _with_highest_priority_zone(riders: DataFrame, gaps: DataFrame) -> DataFrame:
    """Pick each rider's preferred zone by gap rank; unranked zones sort last, in preference order.

    The result depends only on the market and two preferred regions, so it is computed once per key.
    """
    preference_keys = ["market", "first_region", "second_region"]
    zone_lists = riders.select(
        *preference_keys, ranked_zone_preferences().alias("zones")
    ).distinct()
    sort_key = expr("struct(gap_rank IS NULL, gap_rank, position)")
    top_zones = (
        zone_lists.select(
            *preference_keys, posexplode("zones").alias("position", "zone_code")
        )
        .join(gaps.select(*ZONE_KEYS, "gap_rank"), ZONE_KEYS, "left")
        .groupBy(preference_keys)
        .agg(min_by("zone_code", sort_key).alias("neediest_zone"))
    )
    return riders.join(top_zones, preference_keys, "left").select(
        *RIDER_KEYS, "neediest_zone"
    )
