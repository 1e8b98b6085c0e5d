"""Expected output of the warehouse jobs, in DuckDB SQL run directly on the source tables."""

from zoneplan.queries.targets_sql import MONTHLY_TARGET_REFRESH_SQL

WAREHOUSE_TARGET_REFRESH_SQL = MONTHLY_TARGET_REFRESH_SQL

WAREHOUSE_LOAD_SQL = """
SELECT table_name, local_date, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    count(DISTINCT zone_code) AS n_zones, min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT 'orders_fact' AS table_name, order_date AS local_date, id, zone_code, loaded_at AS moment
    FROM orders_fact
    UNION ALL
    SELECT 'zone_hourly', start_of_period_local::DATE, zone_id, zone_code, start_of_period_local
    FROM zone_hourly
    UNION ALL
    SELECT 'rider_contracts', starts_at_local::DATE, contract_id, zone_code, starts_at_local
    FROM rider_contracts
)
GROUP BY table_name, local_date
"""
