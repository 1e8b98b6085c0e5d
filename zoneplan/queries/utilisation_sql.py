"""The utilisation queries in DuckDB SQL."""


def _history(first: str, last: str) -> str:
    return f"""
    SELECT * EXCLUDE (per_rider),
        coalesce(ur_zone_corrected * 60 / nullif(ret_avg, 0), per_rider) AS tp_zone_corrected
    FROM (
        SELECT lower(h.city_name) AS city_name,
            coalesce(c.cluster_assigned, h.city_name) AS cluster_assigned,
            t::DATE AS dt,
            CASE WHEN hour(t) IN (12, 13) AND isodow(t) <= 5 THEN 'Peak_lunch'
                 WHEN hour(t) IN (19, 20) AND isodow(t) <= 4 THEN 'Peak Dinner'
                 WHEN hour(t) IN (19, 20) THEN 'Super Peak Dinner'
                 ELSE 'Other' END AS shift_name,
            coalesce(sum(orders_delivered), 0) AS orders_delivered,
            coalesce(sum(ret_mins_sum), 0) / nullif(sum(ret_mins_cnt), 0) AS ret_avg,
            coalesce(sum(aod_mins_sum), 0) / nullif(sum(aod_mins_cnt), 0) AS aod_avg,
            nullif(sum(rider_hours_on_orders_dhw_sum), 0) / nullif(sum(rider_hours_worked), 0)
                AS utilisation_rate_1,
            coalesce(sum(total_order_time_physical_zone_hours), 0)
                / nullif(sum(total_time_physical_zone_hours), 0) AS ur_zone_corrected,
            nullif(sum(orders_asap), 0) / nullif(sum(riders_available_in_hour), 0) AS per_rider
        FROM (SELECT *, start_of_period_local AS t FROM zone_hourly) h
        LEFT JOIN zone_clusters c USING (zone_code)
        WHERE cnt_erat > 0 AND t::DATE BETWEEN DATE '{first}' AND DATE '{last}'
            AND (upper(country_name) IS DISTINCT FROM 'KARVESSA'
                 OR t::DATE NOT BETWEEN DATE '2024-03-10' AND DATE '2024-04-10')
        GROUP BY 1, 2, 3, 4
    )
    """


UTILISATION_HISTORY_SQL = _history("2023-09-01", "2024-05-30")
UTILISATION_HISTORY_RECENT_SQL = _history("2024-05-01", "2024-06-30")
WHOLE_UTILISATION_HISTORY_SQL = _history("-infinity", "infinity")

_USABLE = "aod_avg IS NOT NULL AND ur_zone_corrected IS NOT NULL"
_HISTORY_COLUMNS = """
    city_name cluster_assigned dt shift_name orders_delivered ret_avg aod_avg
    utilisation_rate_1 ur_zone_corrected tp_zone_corrected
""".split()
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, count(*) AS n FROM usable"
    for c in _HISTORY_COLUMNS
)

UTILISATION_NULL_PROFILE_SQL = f"""
WITH usable AS (SELECT * FROM ({UTILISATION_HISTORY_RECENT_SQL}) WHERE {_USABLE})
SELECT column_name, n_null, 100 * n_null / nullif(n, 0) AS null_pct,
    (row_number() OVER (ORDER BY n_null DESC, column_name))::INT AS null_rank
FROM ({_NULL_COUNTS})
"""

UTILISATION_WINSORISED_SQL = f"""
WITH small AS (SELECT city_name FROM city_settings WHERE is_small),
chosen AS (
    SELECT *, 'small' AS segment FROM ({UTILISATION_HISTORY_RECENT_SQL})
    WHERE {_USABLE} AND cluster_assigned IN (SELECT * FROM small)
    UNION ALL
    SELECT *, 'big' FROM ({UTILISATION_HISTORY_SQL})
    WHERE {_USABLE} AND cluster_assigned NOT IN (SELECT * FROM small)
),
limits AS (
    SELECT cluster_assigned,
        if(segment = 'small', quantile_cont(aod_avg, [0.01, 0.9999]),
           quantile_cont(aod_avg, [0.05, 0.95])) AS x,
        if(segment = 'small', quantile_cont(ur_zone_corrected, [0.01, 0.9999]),
           quantile_cont(ur_zone_corrected, [0.05, 0.95])) AS y
    FROM chosen GROUP BY cluster_assigned, segment
)
SELECT city_name, cluster_assigned, dt, shift_name, segment,
    cluster_assigned || shift_name || strftime(dt, '%Y-%m-%d') AS row_label,
    aod_avg, ur_zone_corrected,
    least(greatest(aod_avg, x[1]), x[2]) AS aod_capped,
    least(greatest(ur_zone_corrected, y[1]), y[2]) AS ur_capped
FROM chosen JOIN limits USING (cluster_assigned)
"""

_FITTED = f"""
WITH clipped AS ({UTILISATION_WINSORISED_SQL}),
lines AS (
    SELECT cluster_assigned,
        if(count(DISTINCT aod_capped) > 1 AND count(DISTINCT ur_capped) > 1,
           covar_pop(ur_capped, aod_capped) / var_pop(aod_capped), 0) AS slope,
        avg(ur_capped) - slope * avg(aod_capped) AS intercept
    FROM clipped GROUP BY cluster_assigned
)
SELECT *, intercept + slope * aod_capped AS ur_predicted,
    if(abs(ur_predicted - ur_capped) < 1e-9, 0, ur_predicted - ur_capped) AS err
FROM clipped JOIN lines USING (cluster_assigned)
"""

UTILISATION_EQUATIONS_SQL = f"""
SELECT cluster_assigned, segment, count(*) AS n_rows, intercept, slope,
    printf('UR_ZONE_CORRECTED = %.4f + %.4f * AOD_AVG', intercept, slope) AS equation,
    avg(abs(err)) AS mae,
    avg(abs(err) / greatest(abs(ur_capped), pow(2, -52))) AS mape,
    CASE WHEN count(*) = 1 THEN NULL
         WHEN count(DISTINCT ur_capped) = 1 THEN 1
         ELSE 1 - sum(err * err) / (count(*) * var_pop(ur_capped)) END AS r2,
    sqrt(avg(err * err)) AS rmse,
    100 * avg((err >= 0)::INT) AS overprediction_pct,
    100 * avg((err < 0)::INT) AS underprediction_pct
FROM ({_FITTED})
GROUP BY cluster_assigned, segment, intercept, slope
"""

UTILISATION_PREDICTIONS_SQL = f"""
SELECT city_name, cluster_assigned, dt, shift_name, segment,
    aod_avg, ur_zone_corrected, ur_predicted
FROM ({_FITTED})
"""

UTILISATION_SHIFT_MEANS_SQL = f"""
SELECT cluster_assigned, shift_name, segment, count(*) AS n_rows,
    avg(ur_zone_corrected) AS ur_actual_mean, avg(ur_predicted) AS ur_predicted_mean
FROM ({_FITTED})
GROUP BY ALL
"""

_PUBLISHED = f"""
SELECT cluster_assigned, segment,
    split_part(equation, ' ', 3)::DOUBLE AS a, split_part(equation, ' ', 5)::DOUBLE AS b
FROM ({UTILISATION_EQUATIONS_SQL})
"""

UTILISATION_WHAT_IF_SQL = f"""
SELECT cluster_assigned, aod_value, a + b * aod_value AS ur_predicted
FROM (SELECT *, unnest([20, 25, 30, 35, 40, 45, 50, 55, 60]) AS aod_value FROM ({_PUBLISHED}))
"""

UTILISATION_HOLDOUT_SQL = f"""
SELECT cluster_assigned, count(*) AS n_rows,
    avg(err) AS bias, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse
FROM (
    SELECT cluster_assigned, a + b * aod_avg - ur_zone_corrected AS err
    FROM ({UTILISATION_HISTORY_RECENT_SQL}) JOIN ({_PUBLISHED}) USING (cluster_assigned)
    WHERE {_USABLE} AND segment = 'big' AND dt >= DATE '2024-06-01'
)
GROUP BY ALL
"""
