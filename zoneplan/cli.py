"""Run the forecasting and planning jobs from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from zoneplan.operators import regression
from zoneplan.operators.feature_catalog import GRAINS
from zoneplan.operators.feature_sets import FeatureSetSpec
from zoneplan.operators.release_review import ReleaseLimits
from zoneplan.operators.training import (
    CANDIDATE_SETTINGS,
    DEFAULT_SETTINGS,
    BoostingSettings,
)
from zoneplan.operators.utilisation import Holiday
from zoneplan.periods import DateRange, month_start
from zoneplan.plans import (
    allocation,
    demand,
    equations,
    features,
    models,
    promotion,
    targets,
)
from zoneplan.plans.imputation import evaluate_imputation, simulate_feature_outages
from zoneplan.plans.load import ingest_batches
from zoneplan.plans.publication import FeaturePublication
from zoneplan.plans.refresh import MonthlyRefresh
from zoneplan.plans.week import WeeklyPlan
from zoneplan.session import build_session
from zoneplan.sources.catalog import NamedTable
from zoneplan.sources.facts import FACT_COLUMNS, Delivery, FactTable
from zoneplan.sources.schemas import EQUATIONS
from zoneplan.sources.scratch import temporary_scratch
from zoneplan.sources.sheets import read_edited_sheet, write_sheet, write_sheets
from zoneplan.sources.tables import Table, create_table, read_table
from zoneplan.sources.warehouse import Warehouse
from zoneplan.streaming import orders, riders, zone_metrics
from zoneplan.streaming.job import JobDefinition, read_fact_stream
from zoneplan.streaming.loads import continuous_load

log = logging.getLogger(__name__)


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest each batch into its catalog fact table exactly once."""
    spark = warehouse.spark
    batches = [
        Delivery(*batch_key, spark.read.parquet(path))
        for *batch_key, path in args.delivery
    ]
    table_names = {batch.source: f"{args.into}.{batch.source}" for batch in batches}
    report_df = ingest_batches(
        spark, batches, table_names, DateRange(*args.account_dates)
    )
    write_sheet(report_df, f"{args.out}/account")


def publish_features(warehouse: Warehouse, args: Namespace) -> None:
    """Build catalog feature tables and publish the prediction, validation or training set."""
    if args.training:
        spec = _build_training_spec(args.training)
    elif args.month:
        spec = FeatureSetSpec.for_validation(args.month)
    else:
        spec = FeatureSetSpec.for_prediction(args.as_of)
    limits = ReleaseLimits() if args.review else None
    FeaturePublication(
        warehouse, spec, args.prefix, args.feature_table, args.buckets, limits
    ).run()


def switch_table(warehouse: Warehouse, args: Namespace) -> None:
    """Point a live table name at another completed table, such as an earlier feature set."""
    NamedTable(warehouse.spark, args.live).switch_to(
        NamedTable(warehouse.spark, args.to)
    )


def prediction_set(warehouse: Warehouse, args: Namespace) -> None:
    """Save the feature tables and the prediction set for the planning month."""
    _save_feature_set(warehouse, FeatureSetSpec.for_prediction(args.as_of), args)


def validation_set(warehouse: Warehouse, args: Namespace) -> None:
    """Save the feature tables and the labelled dataset for a held-out month."""
    _save_feature_set(warehouse, FeatureSetSpec.for_validation(args.month), args)


def training_set(warehouse: Warehouse, args: Namespace) -> None:
    """Save the feature tables and the labelled dataset for the training months."""
    spec = FeatureSetSpec.for_training(args.orders_from, DateRange(*args.dates))
    _save_feature_set(warehouse, spec, args)


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a feature table month by month, skipping months that already exist."""
    grain = next(grain for grain in GRAINS if grain.name == args.grain)
    features.backfill_features(warehouse, grain, args.months, args.out)


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a model to predict minutes per order from a saved training set."""
    models.train_and_save(
        _feature_set(warehouse, args), f"{args.out}/model", args.settings
    )


def import_model(warehouse: Warehouse, args: Namespace) -> None:
    """Import an externally trained model so that any job can use it for scoring."""
    spark = warehouse.spark
    training_df = read_table(spark, args.fill_from) if args.fill_from else None
    models.import_model(
        spark, args.model_file, args.inputs, f"{args.out}/model", training_df
    )


def score_months(warehouse: Warehouse, args: Namespace) -> None:
    """Score the training months, the last full month and the planning month."""
    specs = (
        FeatureSetSpec.for_training(args.orders_from, DateRange(*args.dates)),
        FeatureSetSpec.for_validation(month_start(args.as_of, -1)),
        FeatureSetSpec.for_prediction(args.as_of),
    )
    create_table(
        models.score_months(warehouse, specs, args.model), f"{args.out}/scores"
    )


def try_filling(warehouse: Warehouse, args: Namespace) -> None:
    """Evaluate imputing nulls with training medians on a saved validation set."""
    validation_df = read_table(
        warehouse.spark, _table(warehouse, args.held_out, args.held_out_table)
    )
    evaluate_imputation(
        _feature_set(warehouse, args), validation_df, args.out, args.settings
    )


def try_outages(warehouse: Warehouse, args: Namespace) -> None:
    """Measure how an outage of each feature affects a saved model on a saved validation set."""
    validation_df = read_table(
        warehouse.spark, _table(warehouse, args.held_out, args.held_out_table)
    )
    simulate_feature_outages(
        _feature_set(warehouse, args), validation_df, args.model, f"{args.out}/outages"
    )


def tune(warehouse: Warehouse, args: Namespace) -> None:
    """Evaluate candidate hyperparameters on months of a saved training set and print the best."""
    training_df = _feature_set(warehouse, args)
    print(
        promotion.tune_hyperparameters(
            training_df, args.months, args.candidates, f"{args.out}/tuning"
        )
    )


def renew_model(warehouse: Warehouse, args: Namespace) -> None:
    """Tune and retrain a model, and promote it if it beats the current one on the last month."""
    training_spec = FeatureSetSpec.for_training(
        args.orders_from, DateRange(*args.dates)
    )
    promotion.retrain_and_promote(
        warehouse, args.as_of, training_spec, args.model, args.out, args.candidates
    )


def validate_model(warehouse: Warehouse, args: Namespace) -> None:
    """Measure a saved model's errors per city on a saved validation set."""
    models.write_validation_report(
        _feature_set(warehouse, args), args.model, f"{args.out}/validation"
    )


def fit_equations(warehouse: Warehouse, args: Namespace) -> None:
    """Save both utilisation histories, fit every cluster and publish the equation sheet."""
    database = args.tables_in
    tables = [
        (
            NamedTable(warehouse.spark, f"{database}.{name}")
            if database
            else f"{args.out}/{name}"
        )
        for name in ("history_long", "history_recent")
    ]
    for period, table in zip(_build_history_periods(args), tables):
        equations.save_history(warehouse, period, table, args.replace)
    equations.publish_equations(warehouse, *tables, args.out)


def what_if(warehouse: Warehouse, args: Namespace) -> None:
    """Predict utilisation for each equation in a sheet at the given order durations."""
    equations_df = read_edited_sheet(warehouse.spark, args.equation_sheet, EQUATIONS)
    write_sheet(
        regression.predict_utilisation_scenarios(equations_df, args.durations),
        f"{args.out}/what_if",
    )


def set_targets(warehouse: Warehouse, args: Namespace) -> None:
    """Compute and export the month's throughput targets."""
    feature_set = _table(warehouse, args.feature_set, args.feature_table)
    inputs = targets.TargetInputs(feature_set, args.model, args.equation_sheet)
    targets.run_monthly_targets(warehouse, _build_target_rules(args), inputs, args.out)


def review_targets(warehouse: Warehouse, args: Namespace) -> None:
    """Compare saved targets with the current targets and flag changes of more than 15 percent."""
    targets_df = read_table(warehouse.spark, args.targets)
    targets.write_all_reviews(
        warehouse, _build_target_rules(args), targets_df, args.out
    )


def publish_targets(warehouse: Warehouse, args: Namespace) -> None:
    """Merge saved targets into the live table, initialising it from current targets if needed."""
    if not targets.has_live_targets(warehouse.spark, args.out):
        current_targets_df = targets.current_targets(
            warehouse, _build_target_rules(args)
        )
        targets.init_live_targets(current_targets_df, args.out)
    targets.publish_targets(
        read_table(warehouse.spark, args.targets), args.as_of, args.out
    )


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild features, equations, targets and reviews in one job; rerun to resume."""
    model = _build_training_spec(args.retrain) if args.retrain else args.model
    rules_and_periods = _build_target_rules(args), *_build_history_periods(args)
    MonthlyRefresh(
        warehouse, *rules_and_periods, model, args.out, args.settings, args.tables_in
    ).run()


def rider_demand(warehouse: Warehouse, args: Namespace) -> None:
    """Export the number of riders needed per zone, weekday and operating hour."""
    fleet = args.fleet_size
    if args.fleet:
        fleet_sizes = {market.strip().upper(): int(size) for market, size in args.fleet}
        fleet = warehouse.spark.createDataFrame(
            fleet_sizes.items(), "market STRING, fleet_size BIGINT"
        )
    rules = demand.DemandRules(DateRange(*args.dates), tuple(args.agencies), fleet)
    demand.export_riders_needed(warehouse, rules, f"{args.out}/riders_needed")


def workload(warehouse: Warehouse, args: Namespace) -> None:
    """Export bookings versus trips per zone and hour, and bookings in closed zones."""
    period = DateRange(*args.period)
    sheets = {
        "hourly_workload": demand.hourly_workload(warehouse, period),
        "closed_zone_bookings": demand.build_bookings_while_closed(warehouse, period),
    }
    write_sheets(sheets, args.out)


def check_sheets(warehouse: Warehouse, args: Namespace) -> None:
    """Validate the planners' sheets and report invalid rows by file and line."""
    paths = {
        "roster": args.roster,
        "zone_regions": args.zones,
        "shift_history": args.shifts,
    }
    allocation.check_sheets(warehouse.spark, paths, f"{args.out}/faulty_rows")


def allocate(warehouse: Warehouse, args: Namespace) -> None:
    """Allocate agency riders to zones, validate the result and repair mismatches."""
    sheets = allocation.AllocationSheets(
        args.roster, args.zones, args.shifts, args.riders_needed
    )
    allocation.run_weekly_allocation(
        warehouse, sheets, _build_allocation_rules(args), args.out
    )


def plan_week(warehouse: Warehouse, args: Namespace) -> None:
    """Compute fleet sizes, demand and rider allocations in one job; rerun to resume."""
    sheet_paths = args.roster, args.zones, args.shifts
    date_ranges = DateRange(*args.fleet_dates), DateRange(*args.dates)
    WeeklyPlan(
        warehouse, *sheet_paths, *date_ranges, _build_allocation_rules(args), args.out
    ).run()


def stream_load(warehouse: Warehouse, args: Namespace) -> None:
    """Stream a feed into a catalog fact table, ingesting each file exactly once."""
    fact_table = FactTable(
        args.facts, NamedTable(warehouse.spark, f"{args.into}.{args.facts}")
    )
    _run_streaming_job(
        warehouse,
        args.facts,
        partial(continuous_load, facts=fact_table, sender=args.sender),
        args,
    )


def stream_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain the latest records, hourly volume or lateness rates from the order stream."""
    _run_streaming_job(warehouse, "orders_fact", _ORDER_STREAMS[args.keep], args)


def stream_attendance(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain hourly attendance from the rider contract stream."""
    _run_streaming_job(
        warehouse,
        "rider_contracts",
        partial(riders.attendance, agencies=args.agencies),
        args,
    )


def stream_utilisation(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain the utilisation history from the hourly zone metrics stream."""
    clusters_df = warehouse.table("zone_clusters")
    define_job = partial(
        zone_metrics.running_history,
        zone_clusters=clusters_df,
        holidays=_parse_holidays(args),
    )
    _run_streaming_job(warehouse, "zone_hourly", define_job, args)


def stream_alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Append an alert for each incoming zone-hour record that missed its throughput target."""
    _run_streaming_job(warehouse, "zone_hourly", zone_metrics.target_alerts, args)


_ORDER_STREAMS = {
    "latest": orders.current_orders,
    "volume": orders.order_volume,
    "lateness": orders.lateness_rates,
}

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATE_RANGE_ARG = {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")}
_TRAINING_DATES_ARG = {
    **_DATE_RANGE_ARG,
    "nargs": 3,
    "metavar": ("ORDERS_FROM", "FIRST", "LAST"),
}
_BOOSTING_SETTINGS_ARG = {
    "type": BoostingSettings.parse,
    "metavar": "NAME=VALUE,...",
    "required": False,
}
_FLAG_ARG = {"action": "store_true", "required": False}

_OPTIONS = {
    "data": {
        "required": False,
        "help": "folder with the input tables, each named <table>.parquet",
    },
    "database": {
        "required": False,
        "help": "read the input tables that it has by name",
    },
    "into": {"help": "the database of the fact tables"},
    "delivery": {
        "nargs": 3,
        "action": "append",
        "metavar": ("TABLE", "LABEL", "PATH"),
        "help": "Parquet data for a fact table; may be repeated, and a label is stored once",
    },
    "account-dates": {
        **_DATE_RANGE_ARG,
        "required": False,
        "default": (),
        "help": "by default all dates",
    },
    "prefix": {
        "help": "how the names of the month's tables begin, such as planning.features"
    },
    "feature-table": {"help": "the name of the live feature set"},
    "held-out-table": {"help": "the name of the live validation set"},
    "tables-in": {
        "required": False,
        "help": "a database to keep the job's tables in, by name",
    },
    "live": {"help": "the name that readers use"},
    "to": {"help": "the name of a finished table with the same columns"},
    "training": {
        **_TRAINING_DATES_ARG,
        "help": "the first orders to use, and the days to label",
    },
    "buckets": {
        "type": int,
        "required": False,
        "default": FeaturePublication.zone_buckets,
        "help": "files of each feature table, by zone; one per 5,000 zones is plenty",
    },
    "review": {
        **_FLAG_ARG,
        "help": "refuse a set that differs too much from the live one",
    },
    "out": {"help": "folder for the results"},
    "replace": {**_FLAG_ARG, "help": "replace existing tables instead of failing"},
    "as-of": {**_DATE_ARG, "help": "the day on which the month is planned"},
    "month": {**_DATE_ARG, "help": "a day of the month"},
    "months": {**_DATE_ARG, "nargs": "+", "help": "a day of each month"},
    "dates": {**_DATE_RANGE_ARG, "help": "the days to learn from"},
    "orders-from": {
        **_DATE_ARG,
        "help": "the first day whose orders feed the features",
    },
    "grain": {
        "choices": [grain.name for grain in GRAINS],
        "help": "which feature table",
    },
    "feature-set": {"help": "a saved feature set"},
    "held-out": {"help": "a saved validation set"},
    "model": {
        "help": "a table of trees, or what 'train', 'import-model' or 'renew-model' saved"
    },
    "model-file": {
        "help": "an .onnx file, or a trusted pickle of an object that can predict"
    },
    "inputs": {"nargs": "+", "help": "the features that the model takes, in its order"},
    "fill-from": {
        "required": False,
        "help": "a saved training set whose medians replace nulls",
    },
    "retrain": {
        **_TRAINING_DATES_ARG,
        "help": "train a new model on the days FIRST to LAST, with orders from ORDERS_FROM on",
    },
    "settings": {
        **_BOOSTING_SETTINGS_ARG,
        "default": DEFAULT_SETTINGS,
        "help": f"default: {DEFAULT_SETTINGS}",
    },
    "candidates": {
        **_BOOSTING_SETTINGS_ARG,
        "nargs": "+",
        "default": CANDIDATE_SETTINGS,
        "help": "settings to try",
    },
    "durations": {
        "type": float,
        "nargs": "+",
        "help": "assumed order durations in minutes",
    },
    "long-history": {
        **_DATE_RANGE_ARG,
        "help": "the days that large cities are fitted on",
    },
    "recent-history": {
        **_DATE_RANGE_ARG,
        "help": "the days that small cities are fitted on",
    },
    "holiday": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "required": False,
        "metavar": ("COUNTRY", "FIRST", "LAST"),
        "help": "days to leave out of the utilisation history; may be repeated",
    },
    "equation-sheet": {"help": "CSV sheet of utilisation equations"},
    "countries": {"nargs": "+", "help": "the countries that get targets"},
    "align-weekdays": {
        **_FLAG_ARG,
        "help": "number old and new weekdays alike in every city",
    },
    "targets": {"help": "the saved targets of a month"},
    "agencies": {"nargs": "+", "help": "the rider agencies to plan for"},
    "fleet-size": {"type": int, "help": "the riders of every market"},
    "fleet": {
        "nargs": 2,
        "action": "append",
        "metavar": ("MARKET", "RIDERS"),
        "help": "the riders of one market; may be repeated, and other markets have none",
    },
    "period": {**_DATE_RANGE_ARG, "help": "the days to report on"},
    "seed": {
        "type": int,
        "required": False,
        "help": "settle ties between riders by this draw",
    },
    "fleet-dates": {
        **_DATE_RANGE_ARG,
        "help": "the days whose riders are counted as a market's fleet",
    },
    "no-preferences": {
        **_FLAG_ARG,
        "help": "let zones pick riders by last week's shifts alone",
    },
    "hours-per-rider": {"type": float, "help": "hours that a rider works in a week"},
    "roster": {"help": "CSV sheet of riders and their preferences"},
    "zones": {"help": "CSV sheet of zones and their regions"},
    "shifts": {"help": "CSV export of last week's shifts"},
    "riders-needed": {"help": "the sheet written by 'rider-demand'"},
    "keep": {"choices": list(_ORDER_STREAMS), "help": "which table to maintain"},
    "facts": {
        "choices": list(FACT_COLUMNS),
        "help": "which fact table the feed belongs to",
    },
    "sender": {
        "required": False,
        "default": "feed",
        "help": "tells the feeds of one table apart",
    },
    "landing": {"help": "folder in which the feed's Parquet files arrive"},
    "every": {
        "required": False,
        "metavar": "INTERVAL",
        "help": "keep running with a batch every '10 minutes', say; by default catch up and stop",
    },
}

# CLI options per job. Options separated by "|" form a required, mutually exclusive group.
_JOBS = {
    load: "into delivery account-dates",
    publish_features: "data as-of|month|training prefix feature-table buckets review",
    switch_table: "live to",
    prediction_set: "data as-of replace",
    validation_set: "data month replace",
    training_set: "data orders-from dates replace",
    backfill: "data grain months",
    train: "feature-set|feature-table settings",
    import_model: "model-file inputs fill-from",
    score_months: "data as-of orders-from dates model",
    try_filling: "feature-set|feature-table held-out|held-out-table settings",
    try_outages: "feature-set|feature-table held-out|held-out-table model",
    tune: "feature-set|feature-table months candidates",
    renew_model: "data as-of orders-from dates model candidates",
    validate_model: "feature-set|feature-table model",
    fit_equations: "data long-history recent-history holiday replace tables-in",
    what_if: "equation-sheet durations",
    set_targets: """
        data as-of countries align-weekdays feature-set|feature-table model equation-sheet
    """,
    review_targets: "data as-of countries align-weekdays targets",
    publish_targets: "data as-of countries align-weekdays targets",
    refresh: """
        data as-of countries align-weekdays model|retrain settings
        long-history recent-history holiday tables-in
    """,
    rider_demand: "data dates agencies fleet-size|fleet",
    workload: "data period",
    check_sheets: "roster zones shifts",
    allocate: "data roster zones shifts riders-needed agencies hours-per-rider no-preferences seed",
    plan_week: """
        data roster zones shifts fleet-dates dates agencies hours-per-rider no-preferences seed
    """,
    stream_load: "into facts sender landing every",
    stream_orders: "keep landing every",
    stream_attendance: "agencies landing every",
    stream_utilisation: "data holiday landing every",
    stream_alerts: "landing every",
}

# These jobs only modify the catalog. All other jobs also require an output directory.
_CATALOG_JOBS = (publish_features, switch_table)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="zoneplan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        options = options.replace("data", "data database").split()
        subparser.set_defaults(
            job=job, data=None, database=None, reads_tables="data" in options
        )
        for option in options if job in _CATALOG_JOBS else [*options, "out"]:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for choice in option.split("|"):
                    exclusive_group.add_argument(f"--{choice}", **_OPTIONS[choice])
            else:
                subparser.add_argument(
                    f"--{option}", **{"required": True, **_OPTIONS[option]}
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and clean up its scratch data."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.reads_tables and not (args.data or args.database):
        parser.error("this job needs --data, --database or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zoneplan").setLevel(logging.INFO)
    spark = build_session()
    writes_to_catalog = args.job in (load, stream_load, *_CATALOG_JOBS) or vars(
        args
    ).get("tables_in")
    if (
        writes_to_catalog
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        log.warning("this session has no metastore, so its table names end with it")
    warehouse = Warehouse(spark, args.data)
    with temporary_scratch(spark):
        args.job(
            warehouse.with_database(args.database) if args.database else warehouse, args
        )


def _table(warehouse: Warehouse, path: str | None, name: str | None) -> Table:
    return path or NamedTable(warehouse.spark, name)


def _feature_set(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_table(
        warehouse.spark, _table(warehouse, args.feature_set, args.feature_table)
    )


def _build_training_spec(dates: Sequence[date]) -> FeatureSetSpec:
    orders_from, *label_dates = dates
    return FeatureSetSpec.for_training(orders_from, DateRange(*label_dates))


def _save_feature_set(
    warehouse: Warehouse, spec: FeatureSetSpec, args: Namespace
) -> None:
    features.save_feature_tables(warehouse, spec.period, args.out, replace=args.replace)
    features.save_feature_set(warehouse, spec, args.out, replace=args.replace)


def _parse_holidays(args: Namespace) -> tuple[Holiday, ...]:
    return tuple(
        Holiday(country, DateRange(*map(date.fromisoformat, dates)))
        for country, *dates in args.holiday
    )


def _build_history_periods(args: Namespace) -> list[equations.HistoryPeriod]:
    date_ranges = (args.long_history, args.recent_history)
    return [
        equations.HistoryPeriod(DateRange(*dates), _parse_holidays(args))
        for dates in date_ranges
    ]


def _build_target_rules(args: Namespace) -> targets.TargetRules:
    return targets.TargetRules(args.as_of, tuple(args.countries), args.align_weekdays)


def _build_allocation_rules(args: Namespace) -> allocation.AllocationRules:
    agencies = tuple(args.agencies)
    use_preferences = not args.no_preferences
    return allocation.AllocationRules(
        agencies, args.hours_per_rider, use_preferences, args.seed
    )


def _run_streaming_job(
    warehouse: Warehouse, table: str, define_job: JobDefinition, args: Namespace
) -> None:
    job = define_job(read_fact_stream(warehouse.spark, table, args.landing), args.out)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
