"""The allocation queries in DuckDB SQL; the greedy pass is implemented as a recursive CTE."""

from zoneplan.queries.demand_sql import (
    ACTIVE_RIDERS_EXACT_SQL,
    RIDERS_NEEDED_OF_OWN_FLEET_SQL,
    RIDERS_NEEDED_SINGLE_AGENCY_SQL,
    RIDERS_NEEDED_SQL,
)

_ACTIVE = "SELECT * FROM roster WHERE agency IN ('FLEET_A', 'FLEET_B') AND rider_id > 0"
_MAPPED = """
SELECT DISTINCT market, region_name, zone_code FROM zone_regions
WHERE region_name IS NOT NULL AND zone_code IS NOT NULL
"""
_WORD = r"'[^\s\v\x{85}\p{Z}]+'"

ROSTER_SHEET_RECORDS_SQL = r"""
SELECT *,
    len(string_split_regex(concat_ws(',', market, agency, first_pref, second_pref, notes),
                           '\r\n|\r|\n')) AS n_lines,
    7 AS n_cells, NULL::VARCHAR AS bad_cells, NULL::VARCHAR AS fault
FROM roster
"""

ROSTER_SHEET_IMPORT_SQL = f"""
SELECT row_id, nullif(market, '') AS market, rider_id, nullif(agency, '') AS agency,
    nullif(first_pref, '') AS first_pref, nullif(second_pref, '') AS second_pref,
    nullif(notes, '') AS notes,
    CASE WHEN r.agency IS NULL OR r.agency NOT IN ('FLEET_A', 'FLEET_B') THEN 'other_agency'
         WHEN rider_id IS NULL OR rider_id <= 0 THEN 'bad_rider_id'
         WHEN EXISTS (
             SELECT 1 FROM ({_ACTIVE}) e
             WHERE e.market = r.market AND e.rider_id = r.rider_id AND e.row_id < r.row_id
         ) THEN 'repeat'
         ELSE 'kept' END AS verdict
FROM roster r
"""

RIDER_PREFERENCES_SQL = f"""
WITH lists AS (
    SELECT market, region_name, string_agg(zone_code, ',' ORDER BY zone_code) AS zones
    FROM ({_MAPPED}) GROUP BY ALL
)
SELECT r.*, a.zones AS first_zones, b.zones AS second_zones
FROM (
    SELECT market, rider_id, count(*) OVER (PARTITION BY market, rider_id) AS listings,
        nullif(regexp_extract(first_pref, {_WORD}), '') AS first_region,
        nullif(regexp_extract(second_pref, {_WORD}), '') AS second_region
    FROM ({_ACTIVE})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY market, rider_id)
) r
LEFT JOIN lists a ON a.market = r.market AND a.region_name = first_region
LEFT JOIN lists b ON b.market = r.market AND b.region_name = second_region
"""

ACTIVE_SHIFT_HISTORY_SQL = f"""
WITH shifts AS (SELECT *, upper(trim(city_name, ' ')) AS market FROM shift_history)
SELECT market, rider_id, zone_code, starts_at_local, slot_id, hod, dow_num, false AS is_new
FROM shifts SEMI JOIN ({_ACTIVE}) USING (market, rider_id)
UNION ALL
SELECT DISTINCT market, rider_id, 'virtual_zone', NULL, 0, 0, NULL, true
FROM ({_ACTIVE}) ANTI JOIN shifts USING (market, rider_id)
"""

_WISHES = f"""
SELECT *, string_split(first_zones || ',' || second_zones, ',') AS wishes
FROM ({RIDER_PREFERENCES_SQL})
"""

RIDER_ZONE_AFFINITY_SQL = f"""
SELECT market, rider_id, zone_code,
    if(wishes IS NULL, 1, coalesce(101 - list_position(wishes, zone_code), -1000))::INT
        AS preference_rank,
    coalesce(n, 0) AS shifts_in_zone, preference_rank + shifts_in_zone AS affinity
FROM ({_WISHES}) JOIN market_zones USING (market)
LEFT JOIN (
    SELECT market, rider_id, zone_code, count(hod) AS n
    FROM ({ACTIVE_SHIFT_HISTORY_SQL}) WHERE NOT is_new GROUP BY ALL
) USING (market, rider_id, zone_code)
"""

ZONE_REGION_SHEET_AUDIT_SQL = f"""
WITH riders AS ({RIDER_PREFERENCES_SQL})
SELECT * FROM (
    SELECT market, 'zone_without_region' AS problem, zone_code AS subject, 0::BIGINT AS n
    FROM market_zones ANTI JOIN ({_MAPPED}) USING (market, zone_code)
    UNION ALL
    SELECT market, 'zone_in_several_regions', zone_code, count(*)
    FROM ({_MAPPED}) GROUP BY market, zone_code HAVING count(*) > 1
    UNION ALL
    SELECT market, 'unknown_region', named, count(DISTINCT rider_id)
    FROM (
        SELECT market, rider_id, first_region AS named FROM riders WHERE first_zones IS NULL
        UNION ALL
        SELECT market, rider_id, second_region FROM riders WHERE second_zones IS NULL
    )
    WHERE named IS NOT NULL GROUP BY market, named
)
WHERE market IN (SELECT market FROM riders)
"""


def _zone_demand_sql(demand_sql: str) -> str:
    return f"""
    SELECT market, cluster_name, zone_code, coalesce(sum(riders_needed), 0) AS need
    FROM market_zones LEFT JOIN ({demand_sql}) USING (market, zone_code) GROUP BY ALL
    """


def _cluster_targets_sql(demand_sql: str) -> str:
    return f"""
    WITH needs AS ({_zone_demand_sql(demand_sql)})
    SELECT market, cluster_name, lines * 4704 / 100 AS fleet_hours, own::BIGINT AS cluster_need,
        if(whole = 0, 0, own / whole) AS need_share,
        if(whole = 0, 0, own * lines * 4704 // (whole * 100))::BIGINT AS cluster_hours
    FROM (SELECT market, cluster_name, sum(need) AS own FROM needs GROUP BY ALL)
    JOIN (SELECT market, sum(need) AS whole FROM needs GROUP BY ALL) USING (market)
    JOIN (SELECT market, count(*) AS lines FROM ({_ACTIVE}) GROUP BY ALL) USING (market)
    """


def _zone_targets_sql(demand_sql: str) -> str:
    return f"""
    SELECT market, cluster_name, zone_code, need::BIGINT AS zone_need,
        if(cluster_need = 0, 0, cluster_hours * need / cluster_need) AS zone_hours,
        if(cluster_need = 0, 0, cluster_hours * need * 100 // (cluster_need * 4704))::BIGINT
            AS rider_quota
    FROM ({_zone_demand_sql(demand_sql)}) JOIN ({_cluster_targets_sql(demand_sql)}) USING (market, cluster_name)
    """


def _greedy_allocation_sql(
    demand_sql: str, rank: str = "preference_rank", ties: str = "b.rider_id"
) -> str:
    return f"""
    WITH RECURSIVE ordered AS (
        SELECT *, row_number() OVER (PARTITION BY market ORDER BY zone_order, zone_code) AS place
        FROM market_zones JOIN ({_zone_targets_sql(demand_sql)}) USING (market, cluster_name, zone_code)
        JOIN ({_cluster_targets_sql(demand_sql)}) USING (market, cluster_name)
    ),
    zones AS MATERIALIZED (
        SELECT *, min(place) OVER (PARTITION BY market, cluster_name) AS first_place FROM ordered
    ),
    pairs AS MATERIALIZED (
        SELECT * FROM zones JOIN ({RIDER_ZONE_AFFINITY_SQL}) USING (market, zone_code)
    ),
    bids AS MATERIALIZED (
        SELECT *, dense_rank() OVER (PARTITION BY market ORDER BY first_place, place) AS turn
        FROM (
            SELECT market, rider_id, cluster_name, zone_code, first_place, place,
                rider_quota AS seats, {rank} + shifts_in_zone AS score
            FROM pairs
            UNION ALL
            SELECT market, rider_id, cluster_name, NULL, first_place, 0,
                max(cluster_hours) * 100 // 4704,
                sum(if(place = first_place, {rank}, 0) + shifts_in_zone)::BIGINT
            FROM pairs GROUP BY market, rider_id, cluster_name, first_place
        )
    ),
    play AS (
        SELECT DISTINCT market, rider_id, 0::BIGINT AS turn, false AS in_pool, false AS placed
        FROM bids
        UNION ALL
        SELECT market, rider_id, turn, if(pooling, taken, in_pool), taken AND NOT pooling
        FROM (
            SELECT b.market, b.rider_id, b.turn, p.in_pool, b.zone_code IS NULL AS pooling,
                (b.zone_code IS NULL OR p.in_pool) AND b.seats >= row_number() OVER (
                    PARTITION BY b.market, b.zone_code IS NULL OR p.in_pool
                    ORDER BY b.score DESC, {ties}
                ) AS taken
            FROM play p
            JOIN bids b ON b.market = p.market AND b.rider_id = p.rider_id AND b.turn = p.turn + 1
            WHERE NOT p.placed
        )
    )
    SELECT market, rider_id, cluster_name, zone_code, score AS affinity
    FROM play JOIN bids USING (market, rider_id, turn) WHERE placed
    """


def _zone_gaps_sql(demand_sql: str, allocation_sql: str) -> str:
    return f"""
    SELECT *,
        (row_number() OVER (PARTITION BY market ORDER BY gap DESC, zone_code))::INT AS gap_rank
    FROM (
        SELECT market, zone_code, expected_rider_count, count(rider_id) AS riders_assigned,
            expected_rider_count - riders_assigned AS gap
        FROM (SELECT DISTINCT market, zone_code, expected_rider_count FROM ({demand_sql}))
        LEFT JOIN ({allocation_sql}) USING (market, zone_code)
        GROUP BY market, zone_code, expected_rider_count
    )
    """


def _best_preference_sql(gaps_sql: str) -> str:
    return f"""
    SELECT market, rider_id, zone_code AS best
    FROM (
        SELECT market, rider_id,
            unnest(wishes) AS zone_code, generate_subscripts(wishes, 1) AS place
        FROM ({_WISHES})
    )
    LEFT JOIN ({gaps_sql}) USING (market, zone_code)
    QUALIFY row_number() OVER (
        PARTITION BY market, rider_id ORDER BY gap_rank NULLS LAST, place
    ) = 1
    """


def _assign_remaining_riders_sql(demand_sql: str, **greedy_kwargs: str) -> str:
    return f"""
    WITH greedy AS MATERIALIZED ({_greedy_allocation_sql(demand_sql, **greedy_kwargs)})
    SELECT market, rider_id, coalesce(g.zone_code, best) AS zone_code,
        CASE WHEN g.zone_code IS NOT NULL THEN 'greedy'
             WHEN best IS NOT NULL THEN 'leftover'
             ELSE 'unplaced' END AS placed_by
    FROM ({RIDER_PREFERENCES_SQL})
    LEFT JOIN greedy g USING (market, rider_id)
    LEFT JOIN ({_best_preference_sql(_zone_gaps_sql(demand_sql, "SELECT * FROM greedy"))}) USING (market, rider_id)
    """


def _preference_flags_sql(allocation_sql: str) -> str:
    return f"""
    SELECT market, rider_id, zone_code, placed_by, first_region, second_region,
        bool_and(region_name IS DISTINCT FROM first_region
                 AND region_name IS DISTINCT FROM second_region) AS flagged
    FROM ({allocation_sql}) JOIN ({RIDER_PREFERENCES_SQL}) USING (market, rider_id)
    LEFT JOIN ({_MAPPED}) USING (market, zone_code)
    GROUP BY ALL
    """


CLUSTER_HOUR_TARGETS_SQL = _cluster_targets_sql(RIDERS_NEEDED_SQL)
ZONE_HOUR_TARGETS_SQL = _zone_targets_sql(RIDERS_NEEDED_SQL)
ALLOCATION_GREEDY_SQL = _greedy_allocation_sql(RIDERS_NEEDED_SQL)
ALLOCATION_HISTORY_ONLY_SQL = _greedy_allocation_sql(RIDERS_NEEDED_SQL, rank="0")
ALLOCATION_WITH_LEFTOVERS_SQL = _assign_remaining_riders_sql(RIDERS_NEEDED_SQL)
ALLOCATION_ZONE_GAPS_SQL = _zone_gaps_sql(
    RIDERS_NEEDED_SQL, ALLOCATION_WITH_LEFTOVERS_SQL
)

ALLOCATION_PREFERENCE_FLAGS_SQL = f"""
SELECT * EXCLUDE (placed_by) FROM ({_preference_flags_sql(ALLOCATION_WITH_LEFTOVERS_SQL)})
"""

RIDER_ALLOCATION_SINGLE_AGENCY_SQL = f"""
SELECT * EXCLUDE (first_region, second_region)
FROM ({_preference_flags_sql(_assign_remaining_riders_sql(RIDERS_NEEDED_SINGLE_AGENCY_SQL))})
"""

ALLOCATION_CLUSTER_ERROR_SQL = f"""
SELECT market, cluster_name, cluster_hours, count(rider_id) AS riders_placed,
    riders_placed * 4704 / 100 AS allocated_hours,
    ((riders_placed * 4704 - cluster_hours * 100) // nullif(cluster_hours, 0))::INT AS error_pct
FROM ({CLUSTER_HOUR_TARGETS_SQL}) LEFT JOIN ({ALLOCATION_GREEDY_SQL}) USING (market, cluster_name)
GROUP BY market, cluster_name, cluster_hours
"""


def _repaired_allocation_sql(demand_sql: str, **greedy_kwargs: str) -> str:
    return f"""
    WITH unrepaired AS MATERIALIZED ({_assign_remaining_riders_sql(demand_sql, **greedy_kwargs)})
    SELECT market, rider_id, f.zone_code AS zone_before,
        if(flagged AND best IS NOT NULL, best, f.zone_code) AS zone_code,
        flagged AND best IS NOT NULL AS repaired, placed_by
    FROM ({_preference_flags_sql("SELECT * FROM unrepaired")}) f
    LEFT JOIN ({_best_preference_sql(_zone_gaps_sql(demand_sql, "SELECT * FROM unrepaired"))}) USING (market, rider_id)
    """


_REPAIRED = _repaired_allocation_sql(RIDERS_NEEDED_SQL)

RIDER_ALLOCATION_SQL = f"SELECT * EXCLUDE (placed_by) FROM ({_REPAIRED})"

ALLOCATION_LOTTERY_SQL = f"""
SELECT market, rider_id,
    row_number() OVER (PARTITION BY market ORDER BY sha256('20240915:' || rider_id)) AS draw_no,
    placed_by, zone_before, zone_code, repaired
FROM ({_repaired_allocation_sql(RIDERS_NEEDED_SQL, ties="sha256('20240915:' || b.rider_id)")})
"""

ALLOCATION_DRAW_EFFECT_SQL = f"""
SELECT market, id_band, count(*) AS riders,
    count(*) FILTER (WHERE list_contains(wished, i.zone_code)) AS first_region_by_id,
    count(*) FILTER (WHERE i.repaired) AS repaired_by_id,
    count(*) FILTER (WHERE list_contains(wished, d.zone_code)) AS first_region_by_draw,
    count(*) FILTER (WHERE d.repaired) AS repaired_by_draw,
    count(*) FILTER (WHERE i.zone_code IS DISTINCT FROM d.zone_code) AS moved
FROM (
    SELECT market, rider_id, string_split(first_zones, ',') AS wished,
        (4 * (row_number() OVER (PARTITION BY market ORDER BY rider_id) - 1)
            // count(*) OVER (PARTITION BY market) + 1)::INT AS id_band
    FROM ({RIDER_PREFERENCES_SQL})
)
JOIN ({RIDER_ALLOCATION_SQL}) i USING (market, rider_id)
JOIN ({ALLOCATION_LOTTERY_SQL}) d USING (market, rider_id)
GROUP BY market, id_band
"""

WEEKLY_RIDER_PLAN_SQL = f"""
WITH needed AS MATERIALIZED ({RIDERS_NEEDED_OF_OWN_FLEET_SQL})
SELECT market, rider_id, coalesce(riders, 0) AS fleet_size, placed_by, zone_before, zone_code,
    repaired, expected_rider_count
FROM ({_repaired_allocation_sql("SELECT * FROM needed")})
LEFT JOIN (SELECT DISTINCT market, zone_code, expected_rider_count FROM needed)
    USING (market, zone_code)
LEFT JOIN (
    SELECT market, riders FROM ({ACTIVE_RIDERS_EXACT_SQL})
    WHERE week_start = DATE '2024-09-08' AND zone_code IS NULL
) USING (market)
"""

SHIFT_COVERAGE_SQL = f"""
SELECT market, zone_code, weekday_no, op_hour, coalesce(max(wanted), 0) AS riders_needed,
    count(DISTINCT rider_id) AS riders_scheduled, riders_needed - riders_scheduled AS gap
FROM (
    SELECT market, zone_code, weekday_no, op_hour, riders_needed AS wanted, NULL AS rider_id
    FROM ({RIDERS_NEEDED_SQL})
    UNION ALL
    SELECT market, zone_code, (dayofweek(starts_at_local - INTERVAL 7 HOUR) + 1)::INT,
        (hour(starts_at_local - INTERVAL 7 HOUR) + 7)::INT, NULL, rider_id
    FROM ({ACTIVE_SHIFT_HISTORY_SQL})
    WHERE NOT is_new AND zone_code IS NOT NULL AND starts_at_local IS NOT NULL
)
GROUP BY market, zone_code, weekday_no, op_hour
"""

ALLOCATION_AUDIT_SQL = f"""
WITH riders AS ({RIDER_PREFERENCES_SQL})
SELECT market, count(*) AS riders,
    count(*) FILTER (WHERE listings > 1) AS listed_twice,
    count(*) FILTER (WHERE markets > 1) AS in_other_markets,
    count(is_new) AS new_riders,
    count(*) FILTER (WHERE placed_by = 'greedy') AS placed_greedy,
    count(*) FILTER (WHERE placed_by = 'leftover') AS placed_leftover,
    count(*) FILTER (WHERE placed_by = 'unplaced') AS unplaced,
    count(*) FILTER (WHERE a.repaired) AS repaired,
    count(zone_code) * 4704 / 100 AS allocated_hours
FROM riders JOIN ({_REPAIRED}) a USING (market, rider_id)
JOIN (SELECT rider_id, count(*) AS markets FROM riders GROUP BY ALL) USING (rider_id)
LEFT JOIN (SELECT market, rider_id, is_new FROM ({ACTIVE_SHIFT_HISTORY_SQL}) WHERE is_new)
    USING (market, rider_id)
GROUP BY market
"""

ALLOCATION_MOVES_SQL = f"""
SELECT market, from_zone, zone_code AS to_zone, count(*) AS riders
FROM ({RIDER_ALLOCATION_SQL})
LEFT JOIN (
    SELECT market, rider_id, zone_code AS from_zone
    FROM ({ACTIVE_SHIFT_HISTORY_SQL}) WHERE zone_code IS NOT NULL
    GROUP BY market, rider_id, zone_code
    QUALIFY row_number() OVER (PARTITION BY market, rider_id ORDER BY count(*) DESC, zone_code) = 1
) USING (market, rider_id)
GROUP BY ALL
"""


def _flags_and_shortage_sql(stage: str, zone_col: str) -> str:
    allocation_sql = (
        f"SELECT market, rider_id, {zone_col} AS zone_code, placed_by FROM repaired"
    )
    return f"""
    SELECT '{stage}' AS stage, market, count(*) AS riders,
        count(*) FILTER (WHERE f.flagged) AS flagged, coalesce(max(lacking), 0)::BIGINT AS shortage
    FROM ({_preference_flags_sql(allocation_sql)}) f
    LEFT JOIN (
        SELECT market, sum(greatest(gap, 0)) AS lacking
        FROM ({_zone_gaps_sql(RIDERS_NEEDED_SQL, allocation_sql)}) GROUP BY market
    ) USING (market)
    GROUP BY market
    """


ALLOCATION_REPAIR_CHECK_SQL = f"""
WITH repaired AS MATERIALIZED ({_REPAIRED})
{_flags_and_shortage_sql("before", "zone_before")} UNION ALL {_flags_and_shortage_sql("after", "zone_code")}
"""
