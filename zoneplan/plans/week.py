"""Restartable end-to-end weekly job: fleet sizes, demand, allocation, checks, repair and export."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from zoneplan.operators.allocation import ZONE_KEYS
from zoneplan.operators.demand import fleet_sizes
from zoneplan.operators.roster import RIDER_KEYS
from zoneplan.periods import DateRange
from zoneplan.plans import allocation
from zoneplan.plans.allocation import AllocationRules, AllocationSheets
from zoneplan.plans.demand import DemandRules, export_riders_needed
from zoneplan.plans.stages import StageRunner
from zoneplan.sources import files
from zoneplan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WeeklyPlan:
    """A weekly run that reads the fact tables and the planners' three CSV sheets, given as paths.

    Each market's fleet size is its rider count over ``fleet_dates``, and demand is estimated from
    ``demand_dates``. The repaired allocation is exported to ``output_dir``, retaining earlier
    exports. Rerunning resumes an interrupted job; if the arguments or a sheet's modification time
    have changed, a new run starts in a separate folder.
    """

    warehouse: Warehouse
    roster: str
    zone_regions: str
    shift_history: str
    fleet_dates: DateRange
    demand_dates: DateRange
    rules: AllocationRules
    output_dir: str

    @property
    def folder(self) -> str:
        """The output folder for this run's stages and reports."""
        return self._stages.folder

    def run(self) -> DataFrame:
        """Run the pending stages and return each rider's zone assignment."""
        warehouse = self.warehouse
        stages = self._stages
        agencies = self.rules.agencies
        stages.start()
        contracts_df = warehouse.table("rider_contracts")
        fleets_df = stages.table(
            "fleets", partial(fleet_sizes, contracts_df, agencies, self.fleet_dates)
        )
        demand_rules = DemandRules(self.demand_dates, agencies, fleets_df)
        demand_path = stages.stage(
            "riders_needed", partial(export_riders_needed, warehouse, demand_rules)
        )

        sheets = AllocationSheets(*self._sheets, demand_path).open(warehouse.spark)
        stages.stage("bad_cells", partial(allocation.report_bad_cells, sheets))
        inputs = *(sheet.rows for sheet in sheets.values()), warehouse.table(
            "market_zones"
        )
        plan = allocation.Allocation(*inputs, self.rules, stages.table)
        stages.stage("checks", partial(allocation.save_and_check, plan))
        repaired_df = stages.table("repaired", lambda: plan.final)
        assignments_df = plan.before_repair.drop("zone_code").join(
            repaired_df, RIDER_KEYS
        )
        allocation.export_repaired_allocation(
            assignments_df, self.output_dir, self.rules.seed
        )
        return (
            assignments_df.join(fleets_df, "market", "left")
            .join(plan.demand, ZONE_KEYS, "left")
            .selectExpr(
                *RIDER_KEYS,
                "coalesce(fleet_size, 0) AS fleet_size",
                "placed_by",
                "zone_before",
                "zone_code",
                "repaired",
                "expected_rider_count",
            )
        )

    @property
    def _sheets(self) -> tuple[str, str, str]:
        return self.roster, self.zone_regions, self.shift_history

    @cached_property
    def _stages(self) -> StageRunner:
        spark = self.warehouse.spark
        sheet_versions = [
            (path, files.get_modification_time(spark, path)) for path in self._sheets
        ]
        date_ranges = self.fleet_dates, self.demand_dates
        parameters = (*self.warehouse.origin, *sheet_versions, *date_ranges, self.rules)
        return StageRunner(
            spark, f"{self.output_dir}/{self.demand_dates.last}", parameters
        )
