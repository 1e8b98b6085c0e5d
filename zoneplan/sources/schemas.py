"""Explicit schemas for tables and sheets. Schemas are never inferred from Parquet or CSV."""

ORDERS_FACT = """
    id BIGINT, zone_code STRING, city_name STRING, country_name STRING, cluster_name STRING,
    status STRING, order_type STRING, fulfillment_type STRING, order_fulfillment STRING,
    order_date DATE,
    local_time_created_at TIMESTAMP_NTZ, local_time_submitted_at TIMESTAMP_NTZ,
    local_time_oa_received_at TIMESTAMP_NTZ, local_time_prep_for TIMESTAMP_NTZ,
    local_time_target_ready_at TIMESTAMP_NTZ, local_time_ra_acknowledged_at TIMESTAMP_NTZ,
    local_time_ra_confirmed_at TIMESTAMP_NTZ, local_time_delivered_at TIMESTAMP_NTZ,
    asap_order_duration DOUBLE, asap_estimated_order_duration DOUBLE, lateness DOUBLE,
    erat DOUBLE, wait_at_customer DOUBLE, temperature DOUBLE,
    loaded_at TIMESTAMP_NTZ
"""

ZONE_HOURLY = """
    zone_id BIGINT, zone_code STRING, city_name STRING, country_name STRING, cluster_name STRING,
    start_of_period_local TIMESTAMP_NTZ, is_within_zone_hours BOOLEAN,
    orders_delivered DOUBLE, orders_asap DOUBLE,
    ret_mins_sum DOUBLE, ret_mins_cnt DOUBLE, aod_mins_sum DOUBLE, aod_mins_cnt DOUBLE,
    cnt_erat DOUBLE, riders_available_in_hour DOUBLE,
    rider_hours_on_orders_dhw_sum DOUBLE, rider_hours_worked DOUBLE,
    total_order_time_physical_zone_hours DOUBLE, total_time_physical_zone_hours DOUBLE,
    v_hat_raw_0day DOUBLE, r_star_raw_0day DOUBLE
"""

RIDER_CONTRACTS = """
    contract_id BIGINT, rider_id BIGINT, zone_code STRING, city_name STRING, country_name STRING,
    starts_at_local TIMESTAMP_NTZ, is_cancelled BOOLEAN, rider_ops_code STRING,
    contract_duration_mins DOUBLE, contract_duration_worked_mins DOUBLE
"""

SHIFT_HISTORY = """
    slot_id BIGINT, rider_id BIGINT, zone_code STRING, city_name STRING, country_name STRING,
    starts_at_local TIMESTAMP_NTZ, hod INT, dow_num INT
"""

ROSTER = """
    row_id BIGINT, market STRING, rider_id BIGINT, agency STRING,
    first_pref STRING, second_pref STRING, notes STRING
"""

ZONE_REGIONS = """
    market STRING, zone_name STRING, region_name STRING, zone_code STRING,
    open_hours STRING, close_hours STRING, weekend_open_hours STRING, weekend_close_hours STRING
"""

MARKET_ZONES = "zone_code STRING, market STRING, cluster_name STRING, zone_order INT"

ZONE_CLUSTERS = "zone_code STRING, cluster_assigned STRING"

CITY_SETTINGS = """
    city_name STRING, is_small BOOLEAN, equations_by_zone BOOLEAN, sunday_first BOOLEAN,
    lunch_ban BOOLEAN, no_targets BOOLEAN
"""

EQUATIONS = "line_no BIGINT, cluster_assigned STRING, equation STRING"

RET_MODEL = """
    tree_id BIGINT,
    nodes ARRAY<STRUCT<
        feature: STRING, threshold: DOUBLE,
        yes_node: INT, no_node: INT, missing_node: INT, leaf_value: DOUBLE
    >>
"""

# Sheet written by the demand job and read by the allocation job.
RIDERS_NEEDED = """
    market STRING, zone_code STRING, weekday_no INT, op_hour INT,
    expected_rider_count BIGINT, riders_needed BIGINT
"""

# The table that each month's targets are merged into.
LIVE_TARGETS = """
    zone_id BIGINT, zone_code STRING, country_name STRING, city_name STRING,
    weekday_no INT, hour_of_day INT,
    previous_target DOUBLE, live_target DOUBLE, merge_action STRING, published_on DATE
"""

TABLE_SCHEMAS = {
    "orders_fact": ORDERS_FACT,
    "zone_hourly": ZONE_HOURLY,
    "rider_contracts": RIDER_CONTRACTS,
    "shift_history": SHIFT_HISTORY,
    "roster": ROSTER,
    "zone_regions": ZONE_REGIONS,
    "market_zones": MARKET_ZONES,
    "zone_clusters": ZONE_CLUSTERS,
    "city_settings": CITY_SETTINGS,
    "equations": EQUATIONS,
    "ret_model": RET_MODEL,
}
