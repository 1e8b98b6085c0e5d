"""Monthly target job: derive targets from a scored feature set, then export, review and publish."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zoneplan.operators import target_review, throughput
from zoneplan.operators.equation_sheet import (
    find_unparsable_lines,
    parse_zone_equations,
)
from zoneplan.operators.feature_sets import PREDICTION_SET_SCHEMA
from zoneplan.operators.scoring import clip_scores
from zoneplan.plans.models import score_with_saved_model
from zoneplan.session import run_concurrently
from zoneplan.sources.schemas import EQUATIONS, LIVE_TARGETS
from zoneplan.sources.scratch import materialize
from zoneplan.sources.sheets import (
    read_edited_sheet,
    report,
    supersede_sheet,
    write_sheets,
)
from zoneplan.sources.tables import KeyedTable, Table, read_table, replace_table
from zoneplan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TargetRules:
    """The as-of date and the countries to set targets for.

    Current targets number weekdays from Sunday in every city, while proposals follow each city's
    convention, and the two are joined on weekday number. ``align_weekdays`` applies the city's
    numbering to both.
    """

    as_of: date
    countries: tuple[str, ...]
    align_weekdays: bool = False


@dataclass(frozen=True)
class TargetInputs:
    """The prediction feature set (path or catalog table), model path and equation sheet path."""

    feature_set: Table
    model: str
    equation_sheet: str


def load_planned_hours(warehouse: Warehouse, rules: TargetRules) -> DataFrame:
    """Load the hourly metrics used to derive the current targets."""
    hours_df = throughput.get_planned_hours(
        warehouse.table("zone_hourly"), rules.as_of, rules.countries
    )
    if rules.align_weekdays:
        return throughput.number_weekdays_by_city(
            hours_df, warehouse.table("city_settings")
        )
    return hours_df


def planned_totals(warehouse: Warehouse, rules: TargetRules) -> DataFrame:
    """Aggregate the output of ``load_planned_hours`` and materialize it for reuse."""
    return materialize(
        throughput.aggregate_planned_hours(load_planned_hours(warehouse, rules)),
        "planned",
    )


def current_targets(warehouse: Warehouse, rules: TargetRules) -> DataFrame:
    """Return the targets currently in effect."""
    return throughput.compute_current_targets(load_planned_hours(warehouse, rules))


def compute_proposed_targets(
    warehouse: Warehouse, rules: TargetRules, scored_df: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Compute proposed targets from a scored prediction set and an equation sheet."""
    clusters_df = warehouse.table("zone_clusters")
    return throughput.propose_targets(
        clip_scores(scored_df),
        parse_zone_equations(sheet, clusters_df),
        throughput.compute_zone_shift_aod(
            warehouse.table("zone_hourly"), clusters_df, rules.as_of
        ),
        warehouse.table("city_settings"),
    )


def compute_filled_targets(
    warehouse: Warehouse, rules: TargetRules, proposed: DataFrame
) -> DataFrame:
    """Join the proposed targets to the current targets and fill missing values."""
    current_df = current_targets(warehouse, rules)
    return throughput.fill_targets(
        current_df, proposed, warehouse.table("city_settings")
    )


def compute_final_targets(
    warehouse: Warehouse, rules: TargetRules, proposed: DataFrame
) -> DataFrame:
    """Fill missing targets and apply the lunch ban overrides."""
    filled_df = compute_filled_targets(warehouse, rules, proposed)
    return throughput.apply_lunch_ban(filled_df, warehouse.table("city_settings"))


def targets_path(folder: str) -> str:
    """Return the path of the monthly targets table in ``folder``."""
    return f"{folder}/targets"


def export_path(folder: str, as_of: date) -> str:
    """Return the path of the scheduling system export, named after the month."""
    return f"{folder}/throughput_targets_{as_of:%B}"


def run_monthly_targets(
    warehouse: Warehouse, rules: TargetRules, inputs: TargetInputs, folder: str
) -> DataFrame:
    """Compute, save, export and return the month's targets.

    Malformed equations and slots without a target do not fail the job: both are reported as CSV in
    ``folder``. Existing targets and exports stay readable until their replacements are fully
    written, and are retained afterwards.
    """
    spark = warehouse.spark
    feature_set = read_table(spark, inputs.feature_set, PREDICTION_SET_SCHEMA)
    sheet = read_edited_sheet(spark, inputs.equation_sheet, EQUATIONS)
    scored_df = score_with_saved_model(feature_set, inputs.model)
    proposed_df = compute_proposed_targets(warehouse, rules, scored_df, sheet)
    targets_df = replace_table(
        compute_final_targets(warehouse, rules, proposed_df), targets_path(folder)
    )

    missing_df = targets_df.filter("throughput_target IS NULL")
    export_df = throughput.format_for_export(targets_df)
    tasks = [
        partial(supersede_sheet, export_df, export_path(folder, rules.as_of)),
        partial(report_unparsable, sheet, folder),
        partial(
            report,
            missing_df,
            f"{folder}/missing_targets",
            "slots are left without a target",
        ),
    ]
    run_concurrently(spark, tasks)
    return targets_df


def report_unparsable(sheet: DataFrame, folder: str) -> int:
    """Report the unparsable lines of an equation sheet and return their count."""
    path = f"{folder}/unparsable_equations"
    return report(find_unparsable_lines(sheet), path, "equations cannot be parsed")


def reviews_path(folder: str) -> str:
    """Return the path of the combined review table written by ``write_all_reviews``."""
    return f"{folder}/reviews"


def write_all_reviews(
    warehouse: Warehouse, rules: TargetRules, targets: DataFrame, folder: str
) -> None:
    """Write the four comparisons of saved and previous targets to CSV and log flagged counts."""
    totals_df = planned_totals(warehouse, rules)
    city_shift_keys = ["city_name", "shift_name"]
    sheets = {
        "weighted_by_city": target_review.weighted_by_city(targets, totals_df),
        "weighted_by_cluster": target_review.compare_targets_by_cluster(
            targets, totals_df
        ),
        "change_by_shift": target_review.compute_mean_changes(targets, city_shift_keys),
        "change_by_weekday": target_review.compute_mean_changes(
            targets, [*city_shift_keys, "weekday_no"]
        ),
    }
    reviews_by_name = dict(
        zip(("city", "cluster", "shift", "weekday"), write_sheets(sheets, folder))
    )
    reviews_df = replace_table(
        target_review.union_reviews(reviews_by_name), reviews_path(folder)
    )
    flagged_counts = dict(
        reviews_df.filter("flagged").groupBy("review").count().collect()
    )
    for review in ("shift", "weekday"):
        count = flagged_counts.get(review, 0)
        path = f"{folder}/change_by_{review}"
        level = logging.WARNING if count else logging.INFO
        log.log(
            level,
            "%d changes by %s are flagged as too large, see %s",
            count,
            review,
            path,
        )


def has_live_targets(spark: SparkSession, path: str) -> bool:
    """Return whether ``init_live_targets`` has completed at ``path``."""
    return _live_table(spark, path).exists()


def init_live_targets(current: DataFrame, path: str) -> None:
    """Create the live target table from the current targets."""
    _live_table(current.sparkSession, path).create(
        throughput.initialise_live_table(current)
    )


def publish_targets(targets: DataFrame, as_of: date, path: str) -> DataFrame:
    """Upsert the targets set on ``as_of`` into the live table and return the updated table.

    Publishing is idempotent and never deletes rows.
    """
    table = _live_table(targets.sparkSession, path)
    if not table.exists():
        raise FileNotFoundError(f"there is no live target table at {path}")
    table.recover()
    table.upsert(throughput.compute_live_changes(table.read(), targets, as_of))
    return throughput.with_publication_status(table.read(), as_of)


def _live_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = StructType.fromDDL(LIVE_TARGETS)
    return KeyedTable(
        spark, path, schema, throughput.TARGET_KEYS, partition_by="country_name"
    )
