"""Find the rows of a zone feature table that are affected by late-arriving orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, explode, lit

from zoneplan.operators.feature_catalog import ZONE_GRAIN
from zoneplan.operators.features import OrderHistory
from zoneplan.operators.windows import explode_to_feature_months, max_lookback_months
from zoneplan.periods import DateRange
from zoneplan.sources.scratch import materialize
from zoneplan.sources.tables import anti_join


def find_affected_rows(
    stored_features: DataFrame, late_orders: DataFrame, months: DateRange
) -> DataFrame:
    """Return the keys to upsert for late-arriving delivered orders, with their ``merge_action``.

    A zone-month missing from the table is marked 'inserted'. An existing one with a late-arriving
    order in any of its lookback windows is marked 'updated'.
    """
    keys = ZONE_GRAIN.keys
    insert_candidates = (
        late_orders.filter(months.covers("order_month")).select(keys).distinct()
    )
    update_candidates = (
        explode_to_feature_months(late_orders, ZONE_GRAIN.features, months)
        .select(keys)
        .distinct()
    )
    inserts = anti_join(insert_candidates, stored_features, keys).withColumn(
        "merge_action", lit("inserted")
    )
    updates = update_candidates.join(stored_features, keys, "left_semi").withColumn(
        "merge_action", lit("updated")
    )
    return inserts.unionByName(updates)


def compute_feature_changes(
    stored_features: DataFrame,
    late_orders: DataFrame,
    orders: DataFrame,
    months: DateRange,
) -> DataFrame:
    """Recompute features for the affected rows. ``orders`` must include ``late_orders``.

    Only orders in the affected zones and their lookback months are aggregated.
    """
    affected_keys = materialize(
        find_affected_rows(stored_features, late_orders, months), "affected-features"
    )
    month_offsets = range(max_lookback_months(ZONE_GRAIN.features) + 1)
    lookback_months = [add_months("order_month", -n) for n in month_offsets]
    lookback_keys = affected_keys.withColumn(
        "order_month", explode(array(*lookback_months))
    )
    lookback_orders = materialize(
        orders.join(lookback_keys, ZONE_GRAIN.keys, "left_semi"), "orders"
    )
    return OrderHistory(lookback_orders).with_features(
        affected_keys, ZONE_GRAIN, months
    )
