"""The demand queries in DuckDB SQL."""

HOURLY_ORDERS_SQL = """
SELECT upper(trim(city_name, ' ')) AS market, zone_code,
    if(h <= 6, order_date - 1, order_date) AS op_date, if(h <= 6, h + 24, h)::INT AS op_hour,
    count(DISTINCT id) AS n_orders
FROM (
    SELECT *, hour(coalesce(local_time_target_ready_at, local_time_delivered_at,
                            local_time_created_at)) AS h
    FROM orders_fact
)
WHERE status = 'DELIVERED' AND fulfillment_type = 'OWN' AND cluster_name <> 'OUTSKIRTS'
    AND zone_code IS NOT NULL AND city_name IS NOT NULL
GROUP BY ALL
"""


def _hourly_attendance_sql(agencies: str) -> str:
    return f"""
    SELECT zone_code, date_trunc('hour', starts_at_local) AS hour_start,
        coalesce(sum(contract_duration_mins), 0) AS planned_mins,
        coalesce(sum(contract_duration_worked_mins), 0) AS worked_mins,
        if(planned_mins = 0, 0, worked_mins / planned_mins) AS worked_share,
        count(DISTINCT rider_id) AS rider_count
    FROM rider_contracts
    WHERE is_cancelled = false AND rider_ops_code IN ({agencies}) AND zone_code IS NOT NULL
    GROUP BY 1, 2
    """


def _attendance_sql(last: str, agencies: str) -> str:
    return f"""
    SELECT zone_code, (dayofweek(hour_start - INTERVAL 7 HOUR) + 1)::INT AS weekday_no,
        (hour(hour_start - INTERVAL 7 HOUR) + 7)::INT AS op_hour,
        avg(worked_share) AS avg_worked_share, avg(rider_count) AS avg_rider_count,
        avg(worked_share * rider_count) AS attended_riders
    FROM ({_hourly_attendance_sql(agencies)})
    WHERE hour_start::DATE BETWEEN DATE '2024-09-01' AND DATE '{last}'
    GROUP BY ALL
    """


def _order_volume_sql(last: str) -> str:
    return f"""
    SELECT market, zone_code, (dayofweek(op_date) + 1)::INT AS weekday_no, op_hour,
        sum(n_orders)::BIGINT AS total_orders, avg(n_orders) AS avg_orders
    FROM ({HOURLY_ORDERS_SQL})
    WHERE op_date + op_hour // 24 BETWEEN DATE '2024-09-01' AND DATE '{last}'
    GROUP BY ALL
    """


def _fleet_share_sql(volume: str, fleet: int | str) -> str:
    return f"""
    SELECT market, zone_code, own::BIGINT AS total_orders, own / whole AS order_share,
        ((2 * {fleet} * own + whole) // (2 * whole))::BIGINT AS expected_rider_count
    FROM (SELECT market, zone_code, sum(total_orders) AS own FROM ({volume}) GROUP BY ALL)
    JOIN (SELECT market, sum(total_orders) AS whole FROM ({volume}) GROUP BY ALL) USING (market)
    """


def _riders_needed_sql(volume: str, attendance: str, fleet: int | str) -> str:
    return f"""
    SELECT market, zone_code, weekday_no, op_hour, expected_rider_count,
        coalesce(round(expected_rider_count * avg_worked_share), 0)::BIGINT AS riders_needed
    FROM ({_fleet_share_sql(volume, fleet)})
    JOIN (SELECT DISTINCT market, weekday_no FROM ({volume})) USING (market)
    JOIN (SELECT DISTINCT market, op_hour FROM ({volume})) USING (market)
    LEFT JOIN ({attendance}) USING (zone_code, weekday_no, op_hour)
    """


HOURLY_ATTENDANCE_SQL = _hourly_attendance_sql("'FLEET_A', 'FLEET_B'")
RIDER_ATTENDANCE_SQL = _attendance_sql("2024-09-15", "'FLEET_A', 'FLEET_B'")
ORDER_VOLUME_PROFILE_SQL = _order_volume_sql("2024-09-15")
ZONE_FLEET_SHARE_SQL = _fleet_share_sql(ORDER_VOLUME_PROFILE_SQL, 378)
RIDERS_NEEDED_SQL = _riders_needed_sql(
    ORDER_VOLUME_PROFILE_SQL, RIDER_ATTENDANCE_SQL, 378
)
RIDERS_NEEDED_SINGLE_AGENCY_SQL = _riders_needed_sql(
    _order_volume_sql("2024-09-07"), _attendance_sql("2024-09-07", "'FLEET_A'"), 323
)

# Exact counts used to validate the approximate weekly active rider counts.
ACTIVE_RIDERS_EXACT_SQL = """
SELECT market, week_start, zone_code, count(*) AS n_contracts, count(DISTINCT rider_id) AS riders
FROM (
    SELECT *, upper(trim(city_name, ' ')) AS market,
        starts_at_local::DATE - dayofweek(starts_at_local)::INT AS week_start
    FROM rider_contracts
    WHERE is_cancelled = false AND rider_ops_code IN ('FLEET_A', 'FLEET_B')
        AND rider_id IS NOT NULL AND zone_code IS NOT NULL AND city_name IS NOT NULL
)
GROUP BY GROUPING SETS ((market, week_start, zone_code), (market, week_start))
"""

_OWN_FLEET = f"""coalesce((
    SELECT riders FROM (SELECT * RENAME (market AS fleet_of) FROM ({ACTIVE_RIDERS_EXACT_SQL})) f
    WHERE fleet_of = market AND week_start = DATE '2024-09-08' AND f.zone_code IS NULL
), 0)"""
RIDERS_NEEDED_OF_OWN_FLEET_SQL = _riders_needed_sql(
    ORDER_VOLUME_PROFILE_SQL, RIDER_ATTENDANCE_SQL, _OWN_FLEET
)

_BOOKINGS = """
SELECT zone_code, rider_id, starts_at_local AS starts,
    starts + to_minutes(floor(least(contract_duration_mins, 1e9))::BIGINT) AS ends
FROM rider_contracts WHERE NOT is_cancelled AND contract_duration_mins >= 1
"""

ZONE_HOUR_WORKLOAD_SQL = f"""
WITH spans AS (
    SELECT zone_code, starts, ends, false AS trip FROM ({_BOOKINGS})
    UNION ALL
    SELECT zone_code, local_time_ra_acknowledged_at, local_time_delivered_at, true
    FROM (SELECT DISTINCT ON (id) * FROM orders_fact ORDER BY id, loaded_at DESC)
    WHERE status = 'DELIVERED' AND order_fulfillment = 'OWN_RIDER'
),
pieces AS MATERIALIZED (
    SELECT zone_code, hour_start, trip,
        epoch_us(greatest(starts, hour_start)) AS since,
        epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) AS till
    FROM spans
    JOIN range(TIMESTAMP '2024-09-01', TIMESTAMP '2024-09-16', INTERVAL 1 HOUR) hours(hour_start)
        ON starts < hour_start + INTERVAL 1 HOUR AND ends > hour_start
    WHERE zone_code IS NOT NULL AND starts < ends
),
instants AS (
    SELECT *, lead(instant) OVER (PARTITION BY zone_code, hour_start ORDER BY instant) - instant
        AS lasting
    FROM (SELECT DISTINCT zone_code, hour_start, unnest([since, till]) AS instant FROM pieces)
),
loads AS (
    SELECT zone_code, hour_start, max(trips) AS peak_trips,
        sum(if(trips > bookings, lasting, 0)) / 6e7 AS short_mins
    FROM (
        SELECT zone_code, hour_start, instant, lasting,
            count(*) FILTER (WHERE trip) AS trips, count(*) FILTER (WHERE NOT trip) AS bookings
        FROM instants JOIN pieces USING (zone_code, hour_start)
        WHERE since <= instant AND instant < till GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT * FROM (
    SELECT zone_code, hour_start,
        count(*) FILTER (WHERE NOT trip) AS n_bookings, count(*) FILTER (WHERE trip) AS n_trips,
        sum(if(trip, 0, till - since)) / 6e7 AS booked_mins,
        sum(if(trip, till - since, 0)) / 6e7 AS trip_mins
    FROM pieces GROUP BY ALL
)
JOIN loads USING (zone_code, hour_start)
"""

CLOSED_ZONE_BOOKINGS_SQL = f"""
WITH closed AS (
    SELECT *, began - to_hours(row_number() OVER (PARTITION BY zone_code ORDER BY began)) AS run
    FROM (
        SELECT DISTINCT zone_code, date_trunc('hour', start_of_period_local) AS began
        FROM zone_hourly
        WHERE NOT is_within_zone_hours
            AND start_of_period_local::DATE BETWEEN DATE '2024-09-01' AND DATE '2024-09-15'
    )
)
SELECT zone_code, closed_from, closed_until, count(*) AS n_bookings,
    count(DISTINCT rider_id) AS n_riders,
    sum(epoch_us(least(ends, closed_until)) - epoch_us(greatest(starts, closed_from))) / 6e7
        AS booked_mins
FROM (
    SELECT zone_code, min(began) AS closed_from, max(began) + INTERVAL 1 HOUR AS closed_until
    FROM closed GROUP BY zone_code, run
)
JOIN ({_BOOKINGS}) USING (zone_code)
WHERE starts < closed_until AND ends > closed_from
GROUP BY ALL
"""
