"""Model scoring in DuckDB SQL, traversing the saved decision trees with a recursive CTE."""

from zoneplan.queries.features_sql import (
    FEATURE_COLUMNS,
    FEATURE_SET_OOT_SQL,
    FEATURE_SET_PREDICTION_SQL,
    FEATURE_SET_TRAINING_SQL,
)

_SLOT = "zone_code, city_name, hour_of_day, week_of_day"


def _scores_sql(feature_set: str, keys: str = _SLOT) -> str:
    return f"""
    WITH RECURSIVE slots AS MATERIALIZED ({feature_set}),
    readings AS MATERIALIZED (
        SELECT {keys}, feature, reading
        FROM slots UNPIVOT INCLUDE NULLS (reading FOR feature IN ({FEATURE_COLUMNS}))
    ),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS node,
            unnest(nodes, recursive := true)
        FROM ret_model
    ),
    walk AS (
        SELECT {keys}, unnest((SELECT list(tree_id) FROM ret_model)) AS tree_id, 0 AS node
        FROM slots
        UNION ALL
        SELECT {keys}, tree_id,
            CASE WHEN reading IS NULL THEN missing_node
                 WHEN reading < threshold THEN yes_node
                 ELSE no_node END
        FROM walk JOIN tree_nodes USING (tree_id, node) JOIN readings USING ({keys}, feature)
    )
    SELECT * FROM slots JOIN (
        SELECT {keys}, sum(leaf_value) AS ret_raw
        FROM walk JOIN tree_nodes USING (tree_id, node)
        GROUP BY ALL
    ) USING ({keys})
    """


RET_SCORES_SQL = f"""
SELECT *, greatest(least(ret_raw, ret_cap), 5) AS ret_pred
FROM (
    SELECT {_SLOT}, ret_raw, quantile_cont(ret_raw, 0.999) OVER (PARTITION BY city_name) AS ret_cap
    FROM ({_scores_sql(FEATURE_SET_PREDICTION_SQL)})
)
"""

SAVED_MODEL_VALIDATION_SQL = f"""
SELECT city_name, count(*) AS n_rows,
    avg(abs(err)) AS mae, avg(abs(err) / ret_avg) AS mape, sqrt(avg(err * err)) AS rmse,
    if(count(DISTINCT ret_avg) > 1, 1 - sum(err * err) / (count(*) * var_pop(ret_avg)), NULL) AS r2,
    100 * avg((err >= 0)::INT) AS overprediction_pct
FROM (SELECT *, ret_raw - ret_avg AS err FROM ({_scores_sql(FEATURE_SET_OOT_SQL)}) WHERE ret_avg > 0)
GROUP BY city_name
"""

_ALL_MONTHS = f"""
SELECT * FROM ({FEATURE_SET_TRAINING_SQL})
UNION ALL BY NAME SELECT *, DATE '2024-06-01' AS order_month FROM ({FEATURE_SET_OOT_SQL})
UNION ALL BY NAME SELECT *, DATE '2024-07-01' AS order_month FROM ({FEATURE_SET_PREDICTION_SQL})
"""

MONTHLY_SCORES_SQL = f"""
SELECT zone_code, city_name, order_month, hour_of_day, week_of_day, ret_avg, ret_raw,
    quantile_cont(ret_raw, 0.999) OVER (PARTITION BY city_name, order_month) AS ret_cap,
    greatest(least(ret_raw, ret_cap), 5) AS ret_pred
FROM ({_scores_sql(_ALL_MONTHS, f"{_SLOT}, order_month")})
"""

# The part of the imputation evaluation that does not depend on a trained model.
FILL_VALUES_SQL = f"""
WITH labelled AS MATERIALIZED (
    SELECT * FROM ({_ALL_MONTHS}) WHERE ret_avg IS NOT NULL
),
training AS (SELECT * FROM labelled WHERE order_month < DATE '2024-06-01'),
held_out AS (SELECT * FROM labelled WHERE order_month = DATE '2024-06-01')
SELECT feature_name, coalesce(median(reading) FILTER (WHERE trains), 0) AS fill_value,
    count(*) FILTER (WHERE trains AND reading IS NULL) AS n_filled_training,
    count(*) FILTER (WHERE NOT trains AND reading IS NULL) AS n_filled_oot,
    (SELECT sqrt(avg((ret_avg - (SELECT avg(ret_avg) FROM training)) ** 2)) FROM held_out)
        AS baseline_rmse
FROM (SELECT *, true AS trains FROM training UNION ALL SELECT *, false FROM held_out)
UNPIVOT INCLUDE NULLS (reading FOR feature_name IN ({FEATURE_COLUMNS}))
GROUP BY feature_name
"""

_FEATURES_IN_OUTAGE = ", ".join(
    f"""CASE WHEN feature_name <> '{name}' OR way = 'whole' THEN {name}
        WHEN way = 'filled' THEN fill_value END AS {name}"""
    for name in FEATURE_COLUMNS.split(", ")
)

_OUTAGES = f"""
SELECT {_SLOT}, ret_avg, feature_name, fill_value, n_filled_oot, way, {_FEATURES_IN_OUTAGE}
FROM ({FEATURE_SET_OOT_SQL}),
    (SELECT *, unnest(['whole', 'missing', 'filled']) AS way FROM ({FILL_VALUES_SQL}))
WHERE ret_avg IS NOT NULL
"""

FEATURE_OUTAGE_IMPACT_SQL = f"""
SELECT feature_name, fill_value, count(*) AS n_rows, count(*) - n_filled_oot AS n_present,
    sqrt(avg((whole - ret_avg) ** 2)) AS rmse,
    sqrt(avg((missing - ret_avg) ** 2)) AS rmse_missing,
    sqrt(avg((filled - ret_avg) ** 2)) AS rmse_filled,
    avg(abs(missing - whole)) AS shift_missing, avg(abs(filled - whole)) AS shift_filled
FROM (
    SELECT {_SLOT}, ret_avg, feature_name, fill_value, n_filled_oot,
        max(ret_raw) FILTER (WHERE way = 'whole') AS whole,
        max(ret_raw) FILTER (WHERE way = 'missing') AS missing,
        max(ret_raw) FILTER (WHERE way = 'filled') AS filled
    FROM ({_scores_sql(_OUTAGES, f"{_SLOT}, feature_name, way")})
    GROUP BY ALL
)
GROUP BY feature_name, fill_value, n_filled_oot
"""
