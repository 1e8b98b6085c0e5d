"""Feature queries in DuckDB SQL, using a single range join per feature table."""

from datetime import date

from zoneplan.periods import month_start
from zoneplan.queries.utilisation_sql import UTILISATION_HISTORY_SQL

# Feature name -> (aggregate template, lookback days). {0} is the window's FILTER clause.
_ZONE_FEATURES = {
    "late_by_5_mins_perc_last_14_dys": (
        "sum(late_by_5_mins) {0} / count(DISTINCT id) {0}",
        14,
    ),
    "p50_resto_customer_mins_last_90_dys": (
        "quantile_cont(resto_customer_mins, 0.5) {0}",
        90,
    ),
    "avg_wait_at_customer_last_90_dys": ("avg(wait_at_customer) {0}", 90),
    "avg_rider_to_restaurant_mins_last_90_dys": (
        "avg(rider_to_restaurant_mins) {0}",
        90,
    ),
    "avg_temperature_last_90_dys": ("avg(temperature) {0}", 90),
    "p10_rider_to_restaurant_mins_last_30_dys": (
        "quantile_cont(rider_to_restaurant_mins, 0.1) {0}",
        30,
    ),
    "avg_fpt_last_21_dys": ("avg(fpt) {0}", 21),
    "avg_erat_last_5_dys": ("avg(erat) {0}", 5),
    "late_by_10_mins_perc_last_3_dys": (
        "sum(late_by_10_mins) {0} / count(DISTINCT id) {0}",
        3,
    ),
}
_HOUR_FEATURES = {
    "p90_aod_last_180_dys_same_hr": ("quantile_cont(aod, 0.9) {0}", 180),
    "avg_erat_last_90_dys_same_hr": ("avg(erat) {0}", 90),
    "p70_rider_to_restaurant_mins_last_90_dys_same_hr": (
        "quantile_cont(rider_to_restaurant_mins, 0.7) {0}",
        90,
    ),
    "avg_erat_last_21_dys_same_hr": ("avg(erat) {0}", 21),
    "p50_aod_last_14_dys_same_hr": ("quantile_cont(aod, 0.5) {0}", 14),
    "avg_erat_last_14_dys_same_hr": ("avg(erat) {0}", 14),
    "p70_resto_customer_mins_last_14_dys_same_hr": (
        "quantile_cont(resto_customer_mins, 0.7) {0}",
        14,
    ),
    "avg_temperature_last_14_dys_same_hr": ("avg(temperature) {0}", 14),
    "avg_temperature_last_5_dys_same_hr": ("avg(temperature) {0}", 5),
    "avg_wait_at_customer_last_3_dys_same_hr": ("avg(wait_at_customer) {0}", 3),
}
_WEEKDAY_FEATURES = {
    "p50_eod_last_180_dys_same_hr_wod": ("quantile_cont(eod, 0.5) {0}", 180),
    "p20_rider_to_restaurant_mins_last_180_dys_same_hr_wod": (
        "quantile_cont(rider_to_restaurant_mins, 0.2) {0}",
        180,
    ),
    "p10_erat_last_90_dys_same_hr_wod": ("quantile_cont(erat, 0.1) {0}", 90),
    "p70_resto_customer_mins_last_90_dys_same_hr_wod": (
        "quantile_cont(resto_customer_mins, 0.7) {0}",
        90,
    ),
    "p10_rider_to_restaurant_mins_last_14_dys_same_hr_wod": (
        "quantile_cont(rider_to_restaurant_mins, 0.1) {0}",
        14,
    ),
    "p10_fpt_last_5_dys_same_hr_wod": ("quantile_cont(fpt, 0.1) {0}", 5),
}
FEATURE_COLUMNS = ", ".join([*_ZONE_FEATURES, *_HOUR_FEATURES, *_WEEKDAY_FEATURES])


def _delivered_orders_sql(start: str, end: str) -> str:
    return f"""
    SELECT id, zone_code, city_name,
        local_time_created_at::DATE AS order_dt,
        date_trunc('month', local_time_created_at)::DATE AS order_month,
        date_trunc('week', local_time_created_at)::DATE AS order_week,
        strftime(local_time_created_at, '%a') AS week_of_day,
        hour(local_time_created_at)::INT AS order_created_hour,
        hour(coalesce(local_time_target_ready_at, local_time_delivered_at,
                      local_time_created_at))::INT AS delivered_hour_of_day,
        asap_order_duration AS aod,
        asap_estimated_order_duration AS eod,
        date_diff('minute', local_time_ra_acknowledged_at, local_time_ra_confirmed_at)
            AS rider_to_restaurant_mins,
        date_diff('minute', local_time_submitted_at, local_time_target_ready_at) AS fpt,
        date_diff('minute', local_time_oa_received_at, local_time_delivered_at)
            AS resto_customer_mins,
        wait_at_customer, lateness, temperature, erat,
        CASE WHEN lateness >= 5 THEN 1 ELSE 0 END AS late_by_5_mins,
        CASE WHEN lateness >= 10 THEN 1 ELSE 0 END AS late_by_10_mins
    FROM orders_fact
    WHERE status = 'DELIVERED' AND order_type <> 'REDELIVERY'
        AND fulfillment_type = 'OWN' AND order_fulfillment = 'OWN_RIDER'
        AND order_date BETWEEN DATE '{start}' AND DATE '{end}'
        AND local_time_prep_for::DATE BETWEEN DATE '{start}' AND DATE '{end}'
    """


def _table(
    features: dict, slots: list[str], match: list[str], orders_sql: str, months: str
) -> str:
    columns = ", ".join(
        f"({aggregate.format(f'FILTER (WHERE o.order_dt >= s.order_month - {days})')})::DOUBLE"
        f" AS {name}"
        for name, (aggregate, days) in features.items()
    )
    zone_months_sql = "SELECT DISTINCT city_name, zone_code, order_month FROM kept"
    spine_sql = f"{zone_months_sql} WHERE order_month {months}"
    if slots:
        distinct_slots_sql = (
            f"SELECT list(DISTINCT struct_pack({', '.join(slots)})) FROM kept"
        )
        spine_sql = f"SELECT *, unnest(({distinct_slots_sql}), recursive := true) FROM ({spine_sql})"
    return f"""
    WITH kept AS ({orders_sql})
    SELECT s.*, {columns}
    FROM ({spine_sql}) s
    LEFT JOIN kept o
        ON {" AND ".join(f"o.{key} = s.{key}" for key in match + slots)}
        AND o.order_dt < s.order_month
    GROUP BY ALL
    """


def _zone_features_sql(start: str, end: str, months: str) -> str:
    return _table(
        _ZONE_FEATURES,
        [],
        ["city_name", "zone_code"],
        _delivered_orders_sql(start, end),
        months,
    )


def _hour_features_sql(start: str, end: str, months: str) -> str:
    slot_keys = ["delivered_hour_of_day"]
    join_keys = ["city_name", "zone_code"]
    return _table(
        _HOUR_FEATURES, slot_keys, join_keys, _delivered_orders_sql(start, end), months
    )


def _weekday_features_sql(start: str, end: str, months: str) -> str:
    slot_keys = ["delivered_hour_of_day", "week_of_day"]
    return _table(
        _WEEKDAY_FEATURES,
        slot_keys,
        ["zone_code"],
        _delivered_orders_sql(start, end),
        months,
    )


def _labels_sql(first: str, last: str, month: str = "") -> str:
    return f"""
    SELECT zone_code, city_name, {month}
        hour(start_of_period_local)::INT AS hour_of_day,
        strftime(start_of_period_local, '%a') AS week_of_day,
        round(coalesce(sum(ret_mins_sum), 0) / nullif(sum(ret_mins_cnt), 0), 2) AS ret_avg
    FROM zone_hourly
    WHERE is_within_zone_hours AND cnt_erat > 0
        AND start_of_period_local::DATE BETWEEN DATE '{first}' AND DATE '{last}'
    GROUP BY ALL
    """


def _feature_set_sql(
    base_sql: str, zone_sql: str, hour_sql: str, weekday_sql: str, keys: list[str]
) -> str:
    def build_join_condition(alias: str) -> str:
        return " AND ".join(f"{alias}.{key} = b.{key}" for key in keys)

    return f"""
    SELECT b.*, {FEATURE_COLUMNS}
    FROM ({base_sql}) b
    LEFT JOIN ({zone_sql}) z ON {build_join_condition("z")}
    LEFT JOIN ({hour_sql}) h ON {build_join_condition("h")} AND h.delivered_hour_of_day = b.hour_of_day
    LEFT JOIN ({weekday_sql}) w ON {build_join_condition("w")} AND w.delivered_hour_of_day = b.hour_of_day
        AND w.week_of_day = b.week_of_day
    """


def _july_windows_sql(features: dict, keys: str, start: str) -> str:
    columns = []
    for name, (aggregate, days) in features.items():
        window_filter = (
            f"FILTER (WHERE DATE '2024-07-01' - order_dt BETWEEN 1 AND {days})"
        )
        columns.append(f"({aggregate.format(window_filter)})::DOUBLE AS {name}")
    orders_sql = _delivered_orders_sql(start, "2024-07-01")
    return f"SELECT {keys}, {', '.join(columns)} FROM ({orders_sql}) GROUP BY ALL"


DELIVERED_ORDERS_SQL = _delivered_orders_sql("2023-08-01", "2024-05-01")
ALL_DELIVERED_ORDERS_SQL = _delivered_orders_sql("-infinity", "infinity")

FEATURES_ZONE_PREDICTION_SQL = _zone_features_sql(
    "2024-04-01", "2024-07-01", "= DATE '2024-07-01'"
)
FEATURES_HOUR_PREDICTION_SQL = _hour_features_sql(
    "2024-01-01", "2024-07-01", "= DATE '2024-07-01'"
)
FEATURES_WEEKDAY_PREDICTION_SQL = _weekday_features_sql(
    "2024-01-01", "2024-07-01", "= DATE '2024-07-01'"
)

FEATURES_ZONE_OOT_SQL = _zone_features_sql(
    "2024-03-01", "2024-06-01", "= DATE '2024-06-01'"
)
FEATURES_HOUR_OOT_SQL = _hour_features_sql(
    "2023-12-01", "2024-06-01", "= DATE '2024-06-01'"
)
FEATURES_WEEKDAY_OOT_SQL = _weekday_features_sql(
    "2023-12-01", "2024-06-01", "= DATE '2024-06-01'"
)

FEATURES_ZONE_TRAINING_SQL = _zone_features_sql(
    "2023-08-01", "2024-05-01", ">= DATE '2023-12-01'"
)
FEATURES_HOUR_TRAINING_SQL = _hour_features_sql(
    "2023-08-01", "2024-05-01", ">= DATE '2023-12-01'"
)
FEATURES_WEEKDAY_TRAINING_SQL = _weekday_features_sql(
    "2023-08-01", "2024-05-01", ">= DATE '2023-12-01'"
)

_BACKFILLED = [
    _hour_features_sql(str(month_start(month, -6)), str(month), f"= DATE '{month}'")
    for month in (date(2024, month_number, 1) for month_number in range(2, 10))
]
FEATURE_BACKFILL_RESUME_SQL = " UNION ALL ".join(
    f"({month_sql})" for month_sql in _BACKFILLED
)

OPEN_SLOTS_SQL = """
SELECT DISTINCT zone_code, city_name,
    hour(start_of_period_local)::INT AS hour_of_day,
    strftime(start_of_period_local, '%a') AS week_of_day
FROM zone_hourly
WHERE is_within_zone_hours
    AND start_of_period_local::DATE BETWEEN DATE '2024-07-13' AND DATE '2024-07-23'
"""

FEATURE_SET_PREDICTION_SQL = _feature_set_sql(
    OPEN_SLOTS_SQL,
    FEATURES_ZONE_PREDICTION_SQL,
    FEATURES_HOUR_PREDICTION_SQL,
    FEATURES_WEEKDAY_PREDICTION_SQL,
    ["zone_code", "city_name"],
)

_JUNE_PREDICTION_SET = _feature_set_sql(
    OPEN_SLOTS_SQL.replace("2024-07-", "2024-06-"),
    FEATURES_ZONE_OOT_SQL,
    FEATURES_HOUR_OOT_SQL,
    FEATURES_WEEKDAY_OOT_SQL,
    ["zone_code", "city_name"],
)

FEATURE_TABLES_PUBLISH_SQL = f"""
SELECT 'stopped' AS read_at, * FROM ({_JUNE_PREDICTION_SET})
UNION ALL
SELECT 'finished', * FROM ({FEATURE_SET_PREDICTION_SQL})
"""

_FEATURE_COMPARISONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature_name, count(l.zone_code) AS n_live, count(n.zone_code) AS n_new,
        100 * (n_live - count(l.{name})) / nullif(n_live, 0) AS live_null_pct,
        100 * (n_new - count(n.{name})) / nullif(n_new, 0) AS new_null_pct,
        avg(l.{name}) AS live_mean, avg(n.{name}) AS new_mean,
        if(stddev_pop(l.{name}) > 1e-9, (new_mean - live_mean) / stddev_pop(l.{name}), NULL)
            AS shift,
        count(n.{name} - l.{name}) AS n_shared, avg(abs(n.{name} - l.{name})) AS mean_change
    FROM live l FULL JOIN prepared n USING (zone_code, city_name, hour_of_day, week_of_day)
    HAVING count(*) > 0
    """ for name in FEATURE_COLUMNS.split(", "))

FEATURE_RELEASE_REVIEW_SQL = f"""
WITH live AS MATERIALIZED ({_JUNE_PREDICTION_SET}),
    prepared AS MATERIALIZED ({FEATURE_SET_PREDICTION_SQL})
SELECT *, CASE WHEN 5 * n_new < 4 * n_live THEN 'rows lost'
               WHEN new_null_pct - live_null_pct > 20 + 1e-9 THEN 'values lost'
               WHEN abs(shift) > 3 + 1e-9 THEN 'level moved' END AS problem
FROM ({_FEATURE_COMPARISONS})
"""

FEATURE_SET_OOT_SQL = _feature_set_sql(
    _labels_sql("2024-06-01", "2024-06-30"),
    FEATURES_ZONE_OOT_SQL,
    FEATURES_HOUR_OOT_SQL,
    FEATURES_WEEKDAY_OOT_SQL,
    ["zone_code", "city_name"],
)

FEATURE_SET_TRAINING_SQL = _feature_set_sql(
    _labels_sql(
        "2023-12-01",
        "2024-05-30",
        "date_trunc('month', start_of_period_local)::DATE AS order_month,",
    ),
    FEATURES_ZONE_TRAINING_SQL,
    FEATURES_HOUR_TRAINING_SQL,
    FEATURES_WEEKDAY_TRAINING_SQL,
    ["zone_code", "city_name", "order_month"],
)

LABELLED_SETS_PUBLISH_SQL = f"""
SELECT 'training' AS feature_set, * FROM ({FEATURE_SET_TRAINING_SQL})
UNION ALL BY NAME
SELECT 'oot' AS feature_set, DATE '2024-06-01' AS order_month, * FROM ({FEATURE_SET_OOT_SQL})
"""

_HOUR = "delivered_hour_of_day AS hour_of_day"
FEATURE_SET_ALL_OPEN_ZONES_SQL = f"""
SELECT zone_code, city_name, hour_of_day, week_of_day, {FEATURE_COLUMNS}
FROM ({OPEN_SLOTS_SQL})
LEFT JOIN ({_july_windows_sql(_ZONE_FEATURES, "city_name, zone_code", "2024-04-01")})
    USING (city_name, zone_code)
LEFT JOIN ({_july_windows_sql(_HOUR_FEATURES, f"city_name, zone_code, {_HOUR}", "2024-01-01")})
    USING (city_name, zone_code, hour_of_day)
LEFT JOIN ({_july_windows_sql(_WEEKDAY_FEATURES, f"zone_code, {_HOUR}, week_of_day", "2024-01-01")})
    USING (zone_code, hour_of_day, week_of_day)
"""


def _key_audit_sql(name: str, table: str, keys: str) -> str:
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys.split(", "))
    return f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
        count(*) FILTER (WHERE {has_null_key}) AS n_null_key_rows,
        count(DISTINCT ({keys})) FILTER (WHERE NOT ({has_null_key})) AS n_distinct_keys,
        n_rows = n_distinct_keys AS is_unique
    FROM ({table})
    """


FEATURE_KEY_AUDIT_SQL = " UNION ALL ".join(
    [
        _key_audit_sql(
            "features_zone_training",
            FEATURES_ZONE_TRAINING_SQL,
            "zone_code, order_month",
        ),
        _key_audit_sql(
            "features_hour_training",
            FEATURES_HOUR_TRAINING_SQL,
            "zone_code, order_month, delivered_hour_of_day",
        ),
        _key_audit_sql(
            "features_weekday_training",
            FEATURES_WEEKDAY_TRAINING_SQL,
            "zone_code, order_month, delivered_hour_of_day, week_of_day",
        ),
        _key_audit_sql(
            "feature_set_training",
            FEATURE_SET_TRAINING_SQL,
            "zone_code, order_month, hour_of_day, week_of_day",
        ),
        _key_audit_sql(
            "utilisation_history",
            UTILISATION_HISTORY_SQL,
            "cluster_assigned, dt, shift_name",
        ),
    ]
)

FEATURE_COVERAGE_SQL = f"""
WITH training AS MATERIALIZED ({FEATURE_SET_TRAINING_SQL}),
    oot AS MATERIALIZED ({FEATURE_SET_OOT_SQL}),
    prediction AS MATERIALIZED ({FEATURE_SET_PREDICTION_SQL})
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature_set}' AS feature_set, '{name}' AS feature_name, count(*) AS n_rows,
        count(*) FILTER (WHERE {name} IS NULL) AS n_null,
        100 * n_null / nullif(n_rows, 0) AS null_pct,
        avg({name}) AS mean_value, min({name}) AS min_value, max({name}) AS max_value
    FROM {feature_set}
    """
    for feature_set in ("training", "oot", "prediction")
    for name in FEATURE_COLUMNS.split(", ")
)

FEATURE_LATE_ORDERS_MERGE_SQL = f"""
WITH early AS ({DELIVERED_ORDERS_SQL} AND loaded_at < TIMESTAMP '2024-05-01 12:00:00'),
    late AS ({DELIVERED_ORDERS_SQL} AND loaded_at >= TIMESTAMP '2024-05-01 12:00:00')
SELECT f.*,
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM early e
            WHERE e.city_name IS NOT DISTINCT FROM f.city_name
                AND e.zone_code IS NOT DISTINCT FROM f.zone_code AND e.order_month = f.order_month
        ) THEN 'inserted'
        WHEN EXISTS (
            SELECT 1 FROM late l
            WHERE l.city_name = f.city_name AND l.zone_code = f.zone_code
                AND f.order_month - l.order_dt BETWEEN 1 AND 90
        ) THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM ({FEATURES_ZONE_TRAINING_SQL}) f
"""
