"""Build three feature tables in the catalog, join them and publish the result as the live set."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from zoneplan.operators.feature_catalog import GRAINS, Grain
from zoneplan.operators.feature_sets import FeatureSetSpec, join_feature_tables
from zoneplan.operators.release_review import ReleaseLimits, compare_feature_sets
from zoneplan.plans.features import build_order_histories
from zoneplan.session import run_concurrently, with_settings
from zoneplan.sources.catalog import BucketSpec, NamedTable
from zoneplan.sources.warehouse import Warehouse

# A zone has at most 168 rows per city and month regardless of order volume, so buckets are not
# skewed. By default Spark would still shuffle, as the join keys are a superset of the bucket key.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class ReleaseRejectedError(ValueError):
    """Raised when a new feature set differs too much from the live set to replace it."""


@dataclass(frozen=True)
class FeaturePublication:
    """A job that publishes a prediction, validation or training set as ``live_name``.

    Creates the three feature tables, each with ``zone_buckets`` buckets, and joins them. The tables
    and the joined set are named from ``prefix`` and their dates. Existing tables are complete and
    never overwritten, so rerunning resumes an interrupted job, and corrected source data needs a
    new prefix. Publication is atomic: wherever the job stops, readers of the live table see either
    the entire old set or the entire new one.

    If ``limits`` is set, the new set is compared with the live set and rejected on any violation.
    """

    warehouse: Warehouse
    spec: FeatureSetSpec
    prefix: str
    live_name: str
    zone_buckets: int = 8
    limits: ReleaseLimits | None = None

    @property
    def live(self) -> NamedTable:
        """The live table, whose name is stable across releases."""
        return NamedTable(self.warehouse.spark, self.live_name)

    @property
    def feature_set(self) -> NamedTable:
        """This run's joined feature set, retained under its own name to allow rollback."""
        first_date = self.spec.slot_dates.first
        last_date = self.spec.slot_dates.last
        if self.spec.labelled:
            return self._table(
                "labelled", self.spec.period.start, first_date, last_date
            )
        return self._table("set", last_date)

    @property
    def review_table(self) -> NamedTable:
        """The table holding the latest comparison of this run's feature set with the live set."""
        return NamedTable(self.warehouse.spark, f"{self.feature_set.name}_review")

    def feature_table(self, grain: Grain) -> NamedTable:
        """Return the table for ``grain``, shared by a month's prediction and validation sets."""
        period = self.spec.period
        return self._table(grain.name, period.start, period.first_month, period.end)

    def run(self) -> DataFrame:
        """Prepare and publish the feature set, and return the live table.

        Each set is published only once, so rerunning an old job does not replace a newer set.
        """
        self.prepare()
        if (
            self.limits
            and self.live.exists()
            and not self.live.has_stood_for(self.feature_set)
        ):
            self._require_clean_review()
        self.live.release(self.feature_set)
        return self.live.read(self.spec.schema)

    def prepare(self) -> None:
        """Create this run's missing tables without modifying the live table."""
        if self.feature_set.exists():
            return
        spark, spec = self.warehouse.spark, self.spec
        orders_df, zone_hourly_df = map(
            self.warehouse.table, ("orders_fact", "zone_hourly")
        )
        if missing_grains := [
            grain for grain in GRAINS if not self.feature_table(grain).exists()
        ]:
            (histories,) = build_order_histories(
                orders_df, [spec.period], missing_grains
            )

            def create_feature_table(grain: Grain) -> None:
                features_df = histories[grain].feature_table(grain, spec.period.months)
                self.feature_table(grain).create(features_df, self._buckets)

            run_concurrently(
                spark,
                (partial(create_feature_table, grain) for grain in missing_grains),
            )
        with with_settings(spark, BUCKETED_JOIN_CONF):
            self.feature_set.create(self.collated(spec.slots(zone_hourly_df)))

    def review(self) -> DataFrame:
        """Compare the prepared set with the live set, feature by feature, and save the result."""
        live_df, new_df = (
            table.read(self.spec.schema) for table in (self.live, self.feature_set)
        )
        limits = self.limits or ReleaseLimits()
        self.review_table.replace(
            compare_feature_sets(live_df, new_df, self.spec.keys, limits)
        )
        return self.review_table.read()

    def collated(self, slots_df: DataFrame) -> DataFrame:
        """Join monthly features to slots. With ``BUCKETED_JOIN_CONF``, only slots are shuffled."""
        tables = {g: self.feature_table(g).read(g.schema).hint("merge") for g in GRAINS}
        return join_feature_tables(self._buckets.arrange(slots_df), tables)

    def _require_clean_review(self) -> None:
        violations = self.review().select("feature_name", "problem").dropna().collect()
        if violations:
            details = "; ".join(sorted(map(": ".join, violations)))
            raise ReleaseRejectedError(
                f"{self.live_name} stays, see {self.review_table.name}: {details}"
            )

    @property
    def _buckets(self) -> BucketSpec:
        return BucketSpec("zone_code", self.zone_buckets)

    def _table(self, kind: str, *dates: date | None) -> NamedTable:
        name_parts = self.prefix, kind, *(f"{day:%Y%m%d}" for day in dates if day)
        return NamedTable(self.warehouse.spark, "_".join(name_parts))
