"""Check every deterministic query against an independent DuckDB SQL reference implementation."""

import pytest

from tests.compare import assert_matches_sql, run_duckdb_query
from zoneplan.queries import (
    allocation,
    allocation_sql,
    demand,
    demand_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    streams,
    streams_sql,
    targets,
    targets_sql,
    utilisation,
    utilisation_sql,
)

_QUERY_TO_SQL_MODULE = {
    loading: loading_sql,
    features: features_sql,
    utilisation: utilisation_sql,
    models: models_sql,
    targets: targets_sql,
    demand: demand_sql,
    allocation: allocation_sql,
}
SQL_BY_QUERY = {
    query: getattr(sql_module, f"{name.upper()}_SQL")
    for query_module, sql_module in _QUERY_TO_SQL_MODULE.items()
    for name, query in vars(query_module).items()
    if hasattr(sql_module, f"{name.upper()}_SQL")
    and query.__module__ == query_module.__name__
} | {
    streams.stream_warehouse_load: loading_sql.WAREHOUSE_LOAD_SQL,
    streams.stream_orders_upsert: streams_sql.LATEST_ORDER_LOADS_SQL,
    streams.stream_order_volume: demand_sql.HOURLY_ORDERS_SQL,
    streams.stream_lateness_window: streams_sql.DAILY_LATENESS_SQL,
    streams.stream_rider_attendance: demand_sql.HOURLY_ATTENDANCE_SQL,
    streams.stream_utilisation_history: utilisation_sql.WHOLE_UTILISATION_HISTORY_SQL,
    streams.stream_target_monitor: streams_sql.MISSED_TARGET_ALERTS_SQL,
}

END_TO_END_QUERIES = (
    features.feature_set_training,
    utilisation.utilisation_equations,
    targets.throughput_targets,
    targets.monthly_target_refresh,
    demand.riders_needed,
    demand.zone_hour_workload,
    demand.closed_zone_bookings,
    allocation.rider_allocation,
    allocation.roster_sheet_records,
)

# Queries that return rows even on empty input, or that maintain a partitioned table.
EMPTY_INPUT_QUERIES = (
    loading.warehouse_load,
    loading.warehouse_target_refresh,
    features.feature_tables_publish,
    features.feature_key_audit,
    features.feature_coverage,
    features.feature_late_orders_merge,
    utilisation.utilisation_null_profile,
    models.feature_outage_impact,
    targets.throughput_totals,
    targets.target_table_upsert,
    streams.stream_warehouse_load,
    streams.stream_orders_upsert,
    streams.stream_lateness_window,
    streams.stream_utilisation_history,
    streams.stream_target_monitor,
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_query_matches_sql(query, warehouse):
    assert_matches_sql(
        query(warehouse.spark, warehouse.root), warehouse.root, SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize(
    ("query", "column", "outcomes"),
    [
        (features.feature_late_orders_merge, "merge_action", 3),
        (utilisation.utilisation_equations, "segment", 2),
        (targets.zones_without_equation, "problem", 2),
        (targets.throughput_filled, "target_source", 3),
        (targets.throughput_change_by_weekday, "flagged", 2),
        (targets.target_table_upsert, "merge_action", 3),
        (allocation.roster_sheet_import, "verdict", 4),
        (allocation.zone_region_sheet_audit, "problem", 3),
        (allocation.allocation_with_leftovers, "placed_by", 3),
        (allocation.rider_allocation, "repaired", 2),
    ],
)
def test_messy_tables_cover_all_outcomes(query, column, outcomes, messy):
    _, rows = run_duckdb_query(
        messy.root, f"SELECT DISTINCT {column} FROM ({SQL_BY_QUERY[query]})"
    )
    assert len(rows) == outcomes


@parametrize_queries(list(SQL_BY_QUERY))
def test_query_matches_sql_on_messy_tables(query, messy):
    assert_query_matches_sql(query, messy)


@parametrize_queries(END_TO_END_QUERIES)
def test_query_matches_sql_on_sample_tables(query, sample):
    assert_query_matches_sql(query, sample)


@parametrize_queries(END_TO_END_QUERIES + EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_tables(query, empty):
    assert_query_matches_sql(query, empty)
