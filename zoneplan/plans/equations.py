"""Regression job: fit utilisation equations on hourly zone metrics and publish them as a sheet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zoneplan.operators import regression
from zoneplan.operators.equation_sheet import format_equation_sheet
from zoneplan.operators.utilisation import HISTORY_SCHEMA, Holiday, utilisation_history
from zoneplan.periods import DateRange
from zoneplan.sources.scratch import materialize
from zoneplan.sources.sheets import supersede_sheet, write_sheets
from zoneplan.sources.tables import Table, create_table, read_table, replace_table
from zoneplan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class HistoryPeriod:
    """The date range of a utilisation history and the holidays to exclude."""

    dates: DateRange
    holidays: tuple[Holiday, ...] = ()


def build_history(warehouse: Warehouse, period: HistoryPeriod) -> DataFrame:
    """Build a utilisation history from the fact tables without saving it."""
    zone_hourly = warehouse.table("zone_hourly")
    zone_clusters = warehouse.table("zone_clusters")
    return utilisation_history(
        zone_hourly, zone_clusters, period.dates, period.holidays
    )


def save_history(
    warehouse: Warehouse, period: HistoryPeriod, table: Table, replace: bool = False
) -> DataFrame:
    """Save a history to a path or named table; fail if it exists unless ``replace`` is set."""
    save = replace_table if replace else create_table
    return save(build_history(warehouse, period), table)


def build_winsorised_rows(
    warehouse: Warehouse, long: DataFrame, recent: DataFrame
) -> DataFrame:
    """Select each cluster's regression rows from the two histories and clip outliers."""
    df = regression.select_regression_rows(
        long, recent, warehouse.table("city_settings")
    )
    return regression.winsorise(df)


def equation_sheet_path(folder: str) -> str:
    """Return the path of the sheet that ``publish_equations`` writes and the target job reads."""
    return f"{folder}/equation_sheet"


def publish_equations(
    warehouse: Warehouse, long: Table, recent: Table, folder: str
) -> DataFrame:
    """Fit each cluster's regression on the two saved histories and return the fits.

    Writes three CSV sheets to ``folder``: small-city fits, all fits and the equation sheet.
    The equation sheet is written last, so it only exists if the others do. Its previous version
    is retained because planners may have edited it.
    """
    histories = (
        read_table(warehouse.spark, table, HISTORY_SCHEMA) for table in (long, recent)
    )
    winsorised = build_winsorised_rows(warehouse, *histories)
    fits = materialize(
        regression.build_equations(regression.fit_linear_regressions(winsorised)),
        "fits",
    )
    small_city_fits = fits.filter(fits.segment == regression.SMALL)
    write_sheets({"fits_small": small_city_fits, "fits_all": fits}, folder)
    supersede_sheet(format_equation_sheet(fits), equation_sheet_path(folder))
    return fits
