"""Weekly allocation job: build, validate and repair an allocation from the planners' sheets."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zoneplan.operators import allocation, roster
from zoneplan.operators.demand import zone_demand
from zoneplan.operators.lottery import DRAW_NO_COLUMN, with_draw
from zoneplan.operators.profiling import require_unique, union_with_label
from zoneplan.operators.quotas import compute_hour_targets
from zoneplan.operators.roster import RIDER_KEYS
from zoneplan.session import run_concurrently
from zoneplan.sources import schemas
from zoneplan.sources.scratch import materialize
from zoneplan.sources.sheets import (
    Sheet,
    inspect_sheet,
    open_sheet,
    report,
    supersede_sheet,
    write_sheet,
)
from zoneplan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AllocationRules:
    """Allocation settings: the agencies to include and the weekly hours per rider.

    If ``use_preferences`` is false, zones select riders based only on last week's shifts. Ties are
    broken by a random draw using ``seed``, which should change every week. Without a seed, the
    lower rider id takes priority.
    """

    agencies: tuple[str, ...]
    hours_per_rider: float
    use_preferences: bool = True
    seed: int | None = None

    def __post_init__(self) -> None:
        if self.hours_per_rider <= 0:
            raise ValueError("hours_per_rider must be above 0")

    @property
    def exact_hours(self) -> Fraction:
        """Hours per rider as an exact fraction, e.g. 47.04 rather than its nearest double."""
        return Fraction(self.hours_per_rider).limit_denominator(1_000_000)


@dataclass(frozen=True)
class AllocationSheets:
    """Paths of the four CSV sheets that the weekly job reads."""

    roster: str
    zone_regions: str
    shift_history: str
    riders_needed: str

    def open(self, spark: SparkSession) -> dict[str, Sheet]:
        """Open the sheets and return them keyed by name, in ``Allocation`` argument order.

        Planners edit all of them by hand, so an unclosed quote must not drop subsequent rows.
        """
        paths = asdict(self)
        sheet_schemas = schemas.TABLE_SCHEMAS | {"riders_needed": schemas.RIDERS_NEEDED}
        open_splittable = partial(open_sheet, spark, split_files=True)
        tasks = (
            partial(open_splittable, path, sheet_schemas[name])
            for name, path in paths.items()
        )
        return dict(zip(paths, run_concurrently(spark, tasks)))


def open_shift_export(spark: SparkSession, path: str) -> Sheet:
    """Open last week's shift export, splitting files across tasks as it grows with fleet size."""
    return open_sheet(spark, path, schemas.SHIFT_HISTORY, split_files=True)


def import_shift_export(spark: SparkSession, path: str, report_path: str) -> DataFrame:
    """Report the shift export's unparseable cells and return all rows annotated with them."""
    sheet = open_shift_export(spark, path)
    sheet.report_bad_cells(report_path)
    return sheet.rows_with_bad_cells()


def report_bad_cells(sheets: Mapping[str, Sheet], folder: str) -> None:
    """Report unparseable numbers and times in ``folder``, under each affected sheet's name."""
    report_tasks = [
        partial(sheet.report_bad_cells, f"{folder}/{name}")
        for name, sheet in sheets.items()
        if sheet.schema != sheet.cells.schema
    ]
    run_concurrently(sheets["roster"].cells.sparkSession, report_tasks)


def check_sheets(
    spark: SparkSession, paths: Mapping[str, str], report_path: str
) -> int:
    """Validate the sheets, report the invalid rows and return their count.

    ``paths`` is keyed by table name. The report includes each row's file and line number so that
    planners can fix it before the weekly run.
    """

    def find_invalid_rows(name: str) -> DataFrame:
        inspected = inspect_sheet(spark, paths[name], schemas.TABLE_SCHEMAS[name])
        return inspected.dropna(subset="fault").select(
            "file", "line_no", "fault", "bad_cells"
        )

    invalid_dfs = run_concurrently(
        spark, (partial(find_invalid_rows, name) for name in paths)
    )
    return report(
        union_with_label("sheet", dict(zip(paths, invalid_dfs))),
        report_path,
        "rows need mending",
    )


def _materialize_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return materialize(build(), name)


class Allocation:
    """The stages of one allocation run. Stages with multiple consumers are computed only once.

    ``save`` persists a stage by name; a restartable job passes one that skips completed stages.
    """

    def __init__(
        self,
        roster_lines: DataFrame,
        zone_regions: DataFrame,
        shifts: DataFrame,
        riders_needed: DataFrame,
        market_zones: DataFrame,
        rules: AllocationRules,
        save: Callable[[str, Callable[[], DataFrame]], DataFrame] = _materialize_stage,
    ) -> None:
        preferences = roster.build_rider_preferences(
            roster_lines, zone_regions, rules.agencies
        )
        self.riders, self.demand = run_concurrently(
            riders_needed.sparkSession,
            [
                partial(
                    save, "riders", partial(roster.with_last_week, preferences, shifts)
                ),
                partial(save, "zone_demand", partial(zone_demand, riders_needed)),
            ],
        )
        self.seed = rules.seed
        if self.seed is not None:
            self.riders = save(
                "drawn_riders", partial(with_draw, self.riders, self.seed)
            )
        self.preferences = self.riders.select(preferences.columns)
        active_lines = roster.filter_active_lines(roster_lines, rules.agencies)
        self.targets = compute_hour_targets(
            market_zones, self.demand, active_lines, rules.exact_hours
        )
        self._zone_regions = zone_regions
        self._rules = rules
        self._save = save

    @cached_property
    def greedy(self) -> DataFrame:
        """Riders assigned by the greedy pass, in which zones select riders in turn."""
        inputs = self.riders, self.targets, self._rules.use_preferences
        tie_break = "rider_id" if self.seed is None else DRAW_NO_COLUMN
        return self._save(
            "greedy",
            partial(allocation.greedy_allocation, *inputs, tie_break=tie_break),
        )

    @cached_property
    def before_repair(self) -> DataFrame:
        """The full allocation, with unassigned riders placed where they are most needed."""
        inputs = self.riders, self.greedy, self.demand
        return self._save("before_repair", partial(allocation.place_leftovers, *inputs))

    @cached_property
    def gaps(self) -> DataFrame:
        """The shortage per zone before repair."""
        return self._save(
            "gaps", partial(allocation.zone_gaps, self.demand, self.before_repair)
        )

    @cached_property
    def flags(self) -> DataFrame:
        """The allocation before repair, with riders outside both preferred regions flagged."""
        inputs = self.before_repair, self.riders, self._zone_regions
        return self._save("flags", partial(allocation.flag_mismatches, *inputs))

    @cached_property
    def final(self) -> DataFrame:
        """Every rider's zone before and after repair."""
        return allocation.reassign_flagged_riders(self.flags, self.riders, self.gaps)


def allocation_path(folder: str) -> str:
    """Where the allocation is saved in ``folder``."""
    return f"{folder}/allocation"


def save_and_check(stages: Allocation, folder: str) -> DataFrame:
    """Save the allocation before repair with its reports, and return the saved sheet.

    The reports are the riders' preference lists, the zone gaps, the flagged riders and any draw. A
    rider who appears twice in a market is an error.
    """
    unrepaired = stages.before_repair

    def report_flagged_riders() -> None:
        flagged = stages.flags.filter("flagged")
        report(flagged, f"{folder}/flagged_riders", "riders are outside their regions")

    tasks = [
        partial(
            supersede_sheet,
            _with_seed(unrepaired, stages.seed),
            allocation_path(folder),
        ),
        partial(require_unique, unrepaired, RIDER_KEYS, "the allocation"),
        partial(
            write_sheet,
            roster.format_preference_sheet(stages.preferences),
            f"{folder}/preferences",
        ),
        lambda: write_sheet(stages.gaps, f"{folder}/zone_gaps"),
        report_flagged_riders,
    ]
    if stages.seed is not None:
        draw = _with_seed(
            stages.riders.select(*RIDER_KEYS, "ticket", DRAW_NO_COLUMN), stages.seed
        )
        tasks.append(partial(write_sheet, draw, f"{folder}/draw"))
    return run_concurrently(unrepaired.sparkSession, tasks)[0]


def export_repaired_allocation(
    repaired: DataFrame, folder: str, seed: int | None = None
) -> None:
    """Replace the saved allocation with the repaired one, retaining the previous version."""
    placed_by = "IF(repaired, 'repair', placed_by) AS placed_by"
    export_df = _with_seed(
        repaired.selectExpr(*RIDER_KEYS, "zone_code", placed_by), seed
    )
    supersede_sheet(export_df, allocation_path(folder))


def run_weekly_allocation(
    warehouse: Warehouse, sheets: AllocationSheets, rules: AllocationRules, folder: str
) -> DataFrame:
    """Allocate, save, validate and repair; return every rider's zone before and after repair.

    If ``rules`` has a seed, the result also includes ``draw_no`` and ``placed_by``.
    """
    input_sheets = sheets.open(warehouse.spark)
    input_dfs = [sheet.rows for sheet in input_sheets.values()]
    setup_tasks = [
        partial(Allocation, *input_dfs, warehouse.table("market_zones"), rules),
        partial(report_bad_cells, input_sheets, f"{folder}/bad_cells"),
    ]
    stages, _ = run_concurrently(warehouse.spark, setup_tasks)
    saved = save_and_check(stages, folder)
    # Materialize so that the result does not depend on the sheet it is about to replace.
    merged = materialize(
        saved.drop("zone_code").join(stages.final, RIDER_KEYS), "repaired"
    )
    export_repaired_allocation(merged, folder, rules.seed)
    if rules.seed is None:
        return merged.select(stages.final.columns)
    result = merged.select(
        *RIDER_KEYS, "placed_by", *stages.final.drop(*RIDER_KEYS).columns
    )
    return stages.riders.select(*RIDER_KEYS, DRAW_NO_COLUMN).join(result, RIDER_KEYS)


def _with_seed(df: DataFrame, seed: int | None) -> DataFrame:
    """Add the seed, if set, as a column so that every copy of the sheet records it."""
    return df if seed is None else df.withColumn("seed", lit(str(seed)))
