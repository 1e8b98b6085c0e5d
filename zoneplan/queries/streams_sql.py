"""Expected final output of the streaming jobs, in DuckDB SQL over the full input.

The SQL for hourly orders, hourly attendance and utilisation history is next to their batch queries.
"""

from zoneplan.queries.features_sql import ALL_DELIVERED_ORDERS_SQL

LATEST_ORDER_LOADS_SQL = """
SELECT DISTINCT id, zone_code, city_name, order_date, status,
    asap_order_duration, wait_at_customer, loaded_at
FROM orders_fact
JOIN (SELECT id, max(loaded_at) AS loaded_at FROM orders_fact GROUP BY id) USING (id, loaded_at)
"""

DAILY_LATENESS_SQL = f"""
SELECT city_name, zone_code, order_dt + days_later::INT AS as_of_date,
    count(DISTINCT id) AS n_orders_14,
    sum(late_by_5_mins) / count(DISTINCT id) AS late_by_5_mins_perc_last_14_dys,
    sum(late_by_10_mins) FILTER (WHERE days_later <= 3)
        / count(DISTINCT id) FILTER (WHERE days_later <= 3) AS late_by_10_mins_perc_last_3_dys
FROM (SELECT *, unnest(generate_series(1, 14)) AS days_later FROM ({ALL_DELIVERED_ORDERS_SQL}))
WHERE city_name IS NOT NULL AND zone_code IS NOT NULL
GROUP BY 1, 2, 3
"""

MISSED_TARGET_ALERTS_SQL = """
SELECT DISTINCT zone_id, start_of_period_local, zone_code, city_name,
    v_hat_raw_0day / r_star_raw_0day AS target,
    (total_order_time_physical_zone_hours / total_time_physical_zone_hours) * 60
        / (ret_mins_sum / ret_mins_cnt) AS achieved,
    (achieved - target) / target * 100 AS perc_diff
FROM zone_hourly
WHERE is_within_zone_hours AND cnt_erat > 0 AND v_hat_raw_0day > 0 AND r_star_raw_0day > 0
    AND total_order_time_physical_zone_hours > 0 AND total_time_physical_zone_hours > 0
    AND ret_mins_sum > 0 AND ret_mins_cnt > 0 AND abs(perc_diff) - 15 > 1e-9
"""
