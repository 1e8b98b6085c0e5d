"""Build point-in-time feature tables for each zone as of the start of each month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date

from zoneplan.operators.feature_catalog import (
    WEEKDAY_GRAIN,
    ZONE_GRAIN,
    HOUR_COLUMN,
    WEEKDAY_COLUMN,
    Grain,
    Statistic,
)
from zoneplan.operators.orders import (
    ORDER_DATE_COLUMNS,
    is_in_date_range,
    get_delivered_orders,
)
from zoneplan.operators.windows import (
    compute_skewed_cell_features,
    compute_small_cell_features,
    filter_to_lookback,
)
from zoneplan.periods import DateRange
from zoneplan.sources.scratch import materialize

# Skew threshold: the maximum number of orders in a cell that a single task may rank.
MAX_CELL_ORDERS = 200_000


def stage_orders(
    order_facts: DataFrame, dates: DateRange, grains: Sequence[Grain]
) -> DataFrame:
    """Scan the facts once and materialize delivered orders with only the columns ``grains`` need.

    Both date columns used by ``is_in_date_range`` are kept, so the result can be reused for any
    subrange of ``dates``.
    """
    features = [feature for grain in grains for feature in grain.features]
    measures = sorted({feature.measure for feature in features})
    id_columns = (
        ["id"]
        if any(feature.statistic is Statistic.RATE for feature in features)
        else []
    )
    orders = get_delivered_orders(
        order_facts, dates, [to_date(c).alias(c) for c in ORDER_DATE_COLUMNS]
    )
    columns = [
        *WEEKDAY_GRAIN.keys,
        "order_dt",
        *ORDER_DATE_COLUMNS,
        *id_columns,
        *measures,
    ]
    return materialize(orders.select(columns), "orders")


def compute_order_counts(
    staged_orders: DataFrame, date_ranges: Sequence[DateRange]
) -> list[DataFrame]:
    """Count staged orders at the weekday grain for each of ``date_ranges`` in a single pass."""
    count_exprs = [
        count_if(is_in_date_range(dates)).alias(f"in_{n}")
        for n, dates in enumerate(date_ranges)
    ]
    order_counts = materialize(
        staged_orders.groupBy(WEEKDAY_GRAIN.keys).agg(*count_exprs), "order-census"
    )
    return [
        order_counts.selectExpr(*WEEKDAY_GRAIN.keys, f"in_{n} AS count").filter(
            "count > 0"
        )
        for n in range(len(date_ranges))
    ]


class OrderHistory:
    """Builds feature tables at any grain from the delivered orders of one period.

    ``census`` holds order counts per zone, month, hour and weekday, and is computed if omitted.
    It provides the table spines and the cell sizes used to detect skew. Cells with up to
    ``max_cell_orders`` orders are ranked in one task, while larger cells are distributed across
    tasks. Percentiles are exact in both cases.
    """

    def __init__(
        self,
        orders: DataFrame,
        census: DataFrame | None = None,
        max_cell_orders: int = MAX_CELL_ORDERS,
    ) -> None:
        self._orders = orders
        self._max_cell_orders = max_cell_orders
        if census is None:
            census = materialize(
                orders.groupBy(WEEKDAY_GRAIN.keys).count(), "order-census"
            )
        self._census = census
        agg_exprs = F.sum("count").alias("orders"), F.max("order_month").alias(
            "last_month"
        )
        self._hours_of_week = (
            self._census.groupBy(HOUR_COLUMN, WEEKDAY_COLUMN).agg(*agg_exprs).collect()
        )

    def feature_table(
        self, grain: Grain, months: DateRange, rank_error: float | None = None
    ) -> DataFrame:
        """Compute the features of ``grain`` for every row of its ``spine``."""
        df = self.with_features(self.spine(grain, months), grain, months, rank_error)
        return df.selectExpr(*grain.keys, *grain.feature_names)

    def spine(self, grain: Grain, months: DateRange) -> DataFrame:
        """Return every zone-month with orders, crossed with all slots observed in the history."""
        order_counts = self._census.filter(months.covers("order_month"))
        if not (grain.slots and self._hours_of_week):
            return order_counts.select(grain.keys).distinct()
        slot_structs = {
            "struct({})".format(
                ", ".join(f"{row[name]!r} AS {name}" for name in grain.slots)
            )
            for row in self._hours_of_week
        }
        zone_months = order_counts.select(ZONE_GRAIN.keys).distinct()
        return zone_months.selectExpr(
            "*", f"inline(array({', '.join(sorted(slot_structs))}))"
        )

    def with_features(
        self,
        df: DataFrame,
        grain: Grain,
        months: DateRange,
        rank_error: float | None = None,
    ) -> DataFrame:
        """Join the features of ``grain`` to ``df``, keyed by cell and a month in ``months``.

        An open-ended ``months`` range ends at the last month with orders. Features with no input
        values are null. ``rank_error`` is the allowed percentile rank error, as a fraction of the
        values in a window.
        """
        if months.first and not months.last:
            last_months = (row.last_month for row in self._hours_of_week)
            months = DateRange(months.first, max([months.first, *last_months]))
        return df.join(
            self._features(grain, months, rank_error), grain.window_keys, "left"
        )

    def _features(
        self, grain: Grain, months: DateRange, rank_error: float | None
    ) -> DataFrame:
        cell_keys = list(grain.cell)
        orders = self._orders.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in cell_keys)
        )
        skewed_cells = self._crowded_cells(cell_keys)
        if skewed_cells is None:
            return compute_small_cell_features(orders, grain, months, rank_error)
        if not grain.slots:
            # If one zone is skewed, the others are large enough to benefit from histograms too.
            return compute_skewed_cell_features(orders, grain, months, rank_error)
        small_cell_orders, skewed_orders = (
            orders.join(skewed_cells, cell_keys, how)
            for how in ("left_anti", "left_semi")
        )
        # Materialize so that the repeated histogram passes only scan orders in skewed cells.
        skewed_orders = materialize(
            filter_to_lookback(skewed_orders, grain.features, months), "crowded-orders"
        )
        small_cell_features = compute_small_cell_features(
            small_cell_orders, grain, months, rank_error
        )
        return small_cell_features.unionByName(
            compute_skewed_cell_features(skewed_orders, grain, months, rank_error)
        )

    def _crowded_cells(self, cell_keys: list[str]) -> DataFrame | None:
        if sum(row.orders for row in self._hours_of_week) <= self._max_cell_orders:
            return None
        cell_sizes = self._census.groupBy(cell_keys).agg(F.sum("count").alias("orders"))
        skewed_cells = materialize(
            cell_sizes.filter(col("orders") > self._max_cell_orders), "crowded-cells"
        )
        return None if skewed_cells.isEmpty() else skewed_cells
