"""The throughput target queries in DuckDB SQL."""

from zoneplan.queries.features_sql import OPEN_SLOTS_SQL
from zoneplan.queries.models_sql import RET_SCORES_SQL
from zoneplan.queries.utilisation_sql import UTILISATION_EQUATIONS_SQL

_KEYS = "zone_id, zone_code, country_name, city_name, weekday_no, hour_of_day"

_SHIFT = """
    CASE WHEN hour_of_day IN (12, 13) AND week_of_day NOT IN ('Sat', 'Sun') THEN 'Peak Lunch'
         WHEN hour_of_day NOT IN (19, 20) THEN 'Other'
         WHEN week_of_day IN ('Fri', 'Sat', 'Sun') THEN 'Super Peak Dinner'
         ELSE 'Peak Dinner' END
"""

_FROM_SUNDAY = "dayofweek(start_of_period_local) + 1"
_AS_THE_CITY_COUNTS = f"""
    if(city_name IN (SELECT city_name FROM city_settings WHERE sunday_first),
       {_FROM_SUNDAY}, isodow(start_of_period_local))
"""


def _open_hours_sql(first: str, last: str, weekday_no: str = _FROM_SUNDAY) -> str:
    return f"""
    SELECT *, hour(start_of_period_local)::INT AS hour_of_day,
        strftime(start_of_period_local, '%a') AS week_of_day, ({weekday_no})::INT AS weekday_no
    FROM zone_hourly
    WHERE is_within_zone_hours
        AND start_of_period_local::DATE BETWEEN DATE '{first}' AND DATE '{last}'
    """


def _planned_hours_sql(first: str, last: str, weekday_no: str = _FROM_SUNDAY) -> str:
    country_filter = "country_name IN ('Ulmareth', 'Karvessa', 'Quorland')"
    return f"{_open_hours_sql(first, last, weekday_no)} AND {country_filter}"


def _current_targets_sql(hours: str) -> str:
    return f"""
    SELECT {_KEYS},
        round(sum(v_hat_raw_0day) / nullif(sum(r_star_raw_0day), 0), 2) AS current_target
    FROM ({hours}) GROUP BY ALL
    """


def _zone_equations_sql(equation_sheet: str) -> str:
    def trim_sql(expr: str) -> str:
        whitespace_pattern = r"[\s\v\x{85}\p{Z}]+"
        return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"

    number_pattern = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]-?[0-9]+)?"
    return f"""
    WITH lines AS (
        SELECT *, list_min(list_intersect(
            string_split(cluster_assigned, ', '),
            (SELECT list(DISTINCT cluster_assigned) FROM zone_clusters)
        )) AS named
        FROM ({equation_sheet}) WHERE cluster_assigned <> ''
    ),
    winners AS (
        SELECT coalesce(c.zone_code, l.cluster_assigned) AS match_key, max(line_no) AS line_no
        FROM lines l LEFT JOIN zone_clusters c ON c.cluster_assigned = l.named
        GROUP BY ALL
    ),
    pieces AS (
        SELECT *, string_split(equation, '=') AS sides, string_split(sides[2], '+') AS terms,
            string_split(terms[2], '*') AS factors,
            {trim_sql("terms[1]")} AS a, {trim_sql("factors[1]")} AS b,
            len(sides) = 2 AND len(terms) = 2 AND len(factors) = 2
                AND regexp_full_match(a, '{number_pattern}') AND regexp_full_match(b, '{number_pattern}') AS ok
        FROM winners JOIN lines USING (line_no)
    )
    SELECT match_key, line_no,
        if(ok, {trim_sql("sides[1]")}, NULL) AS lhs,
        if(ok, a, NULL)::DOUBLE AS constant,
        if(ok, b, NULL)::DOUBLE AS coefficient,
        if(ok, {trim_sql("factors[2]")}, NULL) AS variable_name
    FROM pieces
    """


ZONE_SHIFT_AOD_SQL = f"""
WITH hours AS (
    SELECT city_name, zone_code, {_SHIFT} AS shift_name, aod_mins_sum, aod_mins_cnt,
        coalesce(c.cluster_assigned, city_name) AS cluster_assigned, lower(city_name) AS city
    FROM ({_open_hours_sql("2024-06-01", "2024-06-30")}) LEFT JOIN zone_clusters c USING (zone_code)
),
pools AS (
    SELECT city, cluster_assigned, shift_name,
        round(coalesce(sum(aod_mins_sum), 0) / nullif(sum(aod_mins_cnt), 0), 2) AS aod_avg
    FROM hours GROUP BY ALL
)
SELECT DISTINCT city_name, zone_code, shift_name, cluster_assigned, aod_avg
FROM hours JOIN pools USING (city, cluster_assigned, shift_name)
"""


def _proposed_targets_sql(zone_equations: str) -> str:
    return f"""
    WITH slots AS (
        SELECT r.*, {_SHIFT} AS shift_name,
            if(equations_by_zone, zone_code, city_name) AS match_key,
            list_position(
                if(sunday_first, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'],
                   ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']),
                week_of_day)::INT AS weekday_no
        FROM ({RET_SCORES_SQL}) r LEFT JOIN city_settings USING (city_name)
    ),
    matched AS MATERIALIZED (
        SELECT *, constant + coefficient * aod_avg AS own
        FROM slots JOIN ({zone_equations}) USING (match_key)
        LEFT JOIN ({ZONE_SHIFT_AOD_SQL}) USING (city_name, zone_code, shift_name)
    )
    SELECT zone_code, city_name, weekday_no, hour_of_day, week_of_day, shift_name, ret_pred,
        aod_avg, coalesce(own, usual) AS ur, ur * 60 / ret_pred AS throughput_target
    FROM matched
    JOIN (SELECT city_name, shift_name, avg(own) AS usual FROM matched GROUP BY ALL)
        USING (city_name, shift_name)
    """


def _filled_targets_sql(current: str, proposed: str) -> str:
    return f"""
    WITH attached AS MATERIALIZED (
        SELECT c.*, p.shift_name, p.throughput_target AS own
        FROM ({current}) c
        LEFT JOIN ({proposed}) p USING (city_name, zone_code, weekday_no, hour_of_day)
        WHERE city_name NOT IN (SELECT city_name FROM city_settings WHERE no_targets)
    ),
    shifts AS (
        SELECT DISTINCT city_name, weekday_no, hour_of_day, shift_name
        FROM attached WHERE shift_name IS NOT NULL
    ),
    means AS (
        SELECT city_name, weekday_no, shift_name, avg(own) AS usual FROM attached GROUP BY ALL
    )
    SELECT {_KEYS}, shift_name, current_target,
        round_even(coalesce(own, usual), 2) AS throughput_target,
        CASE WHEN own IS NOT NULL THEN 'model'
             WHEN usual IS NOT NULL THEN 'filled'
             ELSE 'missing' END AS target_source
    FROM (SELECT * EXCLUDE (shift_name) FROM attached)
    LEFT JOIN shifts USING (city_name, weekday_no, hour_of_day)
    LEFT JOIN means USING (city_name, weekday_no, shift_name)
    """


def _overridden_targets_sql(filled: str) -> str:
    lunch_ban_condition = """shift_name = 'Peak Lunch'
        AND city_name IN (SELECT city_name FROM city_settings WHERE lunch_ban)"""
    return f"""
    WITH filled AS MATERIALIZED ({filled}),
    dinners AS (
        SELECT city_name, zone_code, weekday_no, count(*) AS n, avg(throughput_target) AS lent
        FROM filled WHERE shift_name = 'Peak Dinner' GROUP BY ALL
    ),
    after_first AS MATERIALIZED (
        SELECT {_KEYS}, shift_name, current_target,
            if({lunch_ban_condition} AND n > 0, lent, throughput_target) AS target
        FROM filled LEFT JOIN dinners USING (city_name, zone_code, weekday_no)
    ),
    lunches AS (
        SELECT city_name, zone_code, hour_of_day, count(*) AS n, avg(target) AS lent
        FROM after_first WHERE shift_name = 'Peak Lunch' AND weekday_no = 5 GROUP BY ALL
    )
    SELECT {_KEYS}, shift_name, current_target,
        if({lunch_ban_condition} AND weekday_no = 6 AND n > 0, lent, target) AS throughput_target
    FROM after_first LEFT JOIN lunches USING (city_name, zone_code, hour_of_day)
    """


ZONE_EQUATIONS_SQL = _zone_equations_sql("SELECT * FROM equations")

ZONES_WITHOUT_EQUATION_SQL = f"""
SELECT city_name, zone_code, match_key,
    if(line_no IS NULL, 'no_equation', 'invalid_equation') AS problem, count(*) AS open_slots
FROM (
    SELECT *, if(equations_by_zone, zone_code, city_name) AS match_key
    FROM ({OPEN_SLOTS_SQL}) LEFT JOIN city_settings USING (city_name)
)
LEFT JOIN ({ZONE_EQUATIONS_SQL}) USING (match_key)
WHERE constant IS NULL
GROUP BY ALL
"""

_JULY_HOURS = _planned_hours_sql("2024-06-23", "2024-07-23")

THROUGHPUT_CURRENT_SQL = _current_targets_sql(_JULY_HOURS)
THROUGHPUT_PROPOSED_SQL = _proposed_targets_sql(ZONE_EQUATIONS_SQL)
THROUGHPUT_FILLED_SQL = _filled_targets_sql(
    THROUGHPUT_CURRENT_SQL, THROUGHPUT_PROPOSED_SQL
)
THROUGHPUT_TARGETS_SQL = _overridden_targets_sql(THROUGHPUT_FILLED_SQL)

_ALIGNED_CURRENT = _current_targets_sql(
    _planned_hours_sql("2024-06-23", "2024-07-23", _AS_THE_CITY_COUNTS)
)
THROUGHPUT_TARGETS_ALIGNED_SQL = _overridden_targets_sql(
    _filled_targets_sql(_ALIGNED_CURRENT, THROUGHPUT_PROPOSED_SQL)
)

_FRESH_SHEET = f"""
SELECT row_number() OVER (ORDER BY cluster_assigned) AS line_no, cluster_assigned, equation
FROM ({UTILISATION_EQUATIONS_SQL})
"""
MONTHLY_TARGET_REFRESH_SQL = _overridden_targets_sql(
    _filled_targets_sql(
        THROUGHPUT_CURRENT_SQL, _proposed_targets_sql(_zone_equations_sql(_FRESH_SHEET))
    )
)

THROUGHPUT_MISSING_SQL = f"""
SELECT 'proposed' AS stage, city_name, zone_code, weekday_no, hour_of_day, shift_name
FROM ({THROUGHPUT_PROPOSED_SQL}) WHERE throughput_target IS NULL
UNION
SELECT 'final', city_name, zone_code, weekday_no, hour_of_day, shift_name
FROM ({THROUGHPUT_TARGETS_SQL}) WHERE throughput_target IS NULL
"""

THROUGHPUT_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows,
        count(*) FILTER (WHERE {column} IS NULL) AS n_missing,
        coalesce(sum({column}), 0) AS target_sum
    FROM ({query})
    """
    for stage, column, query in [
        ("current", "current_target", THROUGHPUT_CURRENT_SQL),
        ("proposed", "throughput_target", THROUGHPUT_PROPOSED_SQL),
        ("final_old", "current_target", THROUGHPUT_TARGETS_SQL),
        ("final_new", "throughput_target", THROUGHPUT_TARGETS_SQL),
    ]
)


def _weighted_averages_sql(
    keys: str, keep: str, targets: str = THROUGHPUT_TARGETS_SQL
) -> str:
    return f"""
    SELECT {keys}, sum(weight) AS orders_delivered,
        sum(coalesce(current_target, 0) * weight) / nullif(sum(weight), 0) AS weighted_avg_old,
        sum(coalesce(throughput_target, 0) * weight) / nullif(sum(weight), 0) AS weighted_avg_new
    FROM ({targets})
    JOIN (SELECT *, coalesce(orders_delivered, 0) AS weight FROM ({_JULY_HOURS})) USING ({_KEYS})
    WHERE {keep}
    GROUP BY ALL
    """


THROUGHPUT_WEIGHTED_BY_CITY_SQL = _weighted_averages_sql("city_name", "true")
_BY_CLUSTER = (
    "city_name, shift_name, cluster_name",
    "shift_name || cluster_name IS NOT NULL",
)
THROUGHPUT_QC_REPORT_SQL = _weighted_averages_sql(*_BY_CLUSTER)


def _target_changes_sql(keys: str, targets: str = THROUGHPUT_TARGETS_SQL) -> str:
    return f"""
    SELECT *, count(*) FILTER (WHERE flagged) OVER () AS n_flagged
    FROM (
        SELECT {keys}, avg(current_target) AS avg_old, avg(throughput_target) AS avg_new,
            (avg_new - avg_old) / nullif(avg_old, 0) * 100 AS perc_diff,
            coalesce(abs(perc_diff) - 15 > 1e-9, false) AS flagged
        FROM ({targets}) WHERE shift_name IS NOT NULL
        GROUP BY {keys}
    )
    """


THROUGHPUT_CHANGE_BY_SHIFT_SQL = _target_changes_sql("city_name, shift_name")
THROUGHPUT_CHANGE_BY_WEEKDAY_SQL = _target_changes_sql(
    "city_name, shift_name, weekday_no"
)

MONTHLY_TARGET_REVIEW_SQL = f"""
WITH fresh AS MATERIALIZED ({MONTHLY_TARGET_REFRESH_SQL})
SELECT review, city_name, shift_name, cluster_name, weekday_no, orders_delivered,
    coalesce(weighted_avg_old, avg_old) AS avg_old, coalesce(weighted_avg_new, avg_new) AS avg_new,
    perc_diff, flagged, n_flagged
FROM (
    SELECT 'city' AS review, * FROM ({_weighted_averages_sql("city_name", "true", "FROM fresh")})
    UNION ALL BY NAME
    SELECT 'cluster' AS review, * FROM ({_weighted_averages_sql(*_BY_CLUSTER, "FROM fresh")})
    UNION ALL BY NAME
    SELECT 'shift' AS review, * FROM ({_target_changes_sql("city_name, shift_name", "FROM fresh")})
    UNION ALL BY NAME
    SELECT 'weekday' AS review, *
    FROM ({_target_changes_sql("city_name, shift_name, weekday_no", "FROM fresh")})
)
"""

THROUGHPUT_BACKTEST_SQL = f"""
SELECT city_name, shift_name, count(*) AS n_slots, avg(achieved) AS avg_achieved,
    avg(abs(achieved - current_target)) AS mae_old,
    avg(abs(achieved - throughput_target)) AS mae_new
FROM ({THROUGHPUT_TARGETS_SQL})
JOIN (
    SELECT zone_id, weekday_no, hour_of_day,
        coalesce(sum(total_order_time_physical_zone_hours), 0)
            / nullif(sum(total_time_physical_zone_hours), 0) * 60
            / nullif(sum(ret_mins_sum) / nullif(sum(ret_mins_cnt), 0), 0) AS achieved
    FROM ({_open_hours_sql("2024-08-01", "2024-08-31")}) WHERE cnt_erat > 0
    GROUP BY ALL
) USING (zone_id, weekday_no, hour_of_day)
WHERE achieved + current_target + throughput_target IS NOT NULL AND shift_name IS NOT NULL
GROUP BY ALL
"""

TARGET_TABLE_UPSERT_SQL = f"""
SELECT {_KEYS}, max(old) AS previous_target, coalesce(max(new), max(old)) AS live_target,
    CASE WHEN count(*) = 2 THEN 'updated'
         WHEN count(new) = 1 THEN 'inserted'
         ELSE 'kept' END AS merge_action
FROM (
    SELECT {_KEYS}, current_target AS old, NULL::DOUBLE AS new
    FROM ({_current_targets_sql(_planned_hours_sql("2024-05-24", "2024-06-23"))})
    UNION ALL
    SELECT {_KEYS}, NULL, throughput_target
    FROM ({THROUGHPUT_TARGETS_SQL}) WHERE throughput_target IS NOT NULL
)
GROUP BY ALL
"""
