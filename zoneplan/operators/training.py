"""Train, tune and inspect a gradient-boosted tree model of minutes per order with Spark ML."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from math import ceil
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, inline, sqrt, var_pop, when

from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.feature_sets import LABEL
from zoneplan.operators.imputation import compute_median_fill_values
from zoneplan.operators.scoring import SCORE_COLUMN
from zoneplan.session import run_concurrently

# Sentinel for a null feature. It is below every real value, so a split can isolate it.
MISSING_SENTINEL = -1e12

# Imputation strategies for null features: fill with the sentinel or with the training median.
APART, MEDIAN = "apart", "median"

# Every level of every tree is a Spark job, so smaller tasks are not worth the scheduling overhead.
ROWS_PER_TASK = 20_000

_VECTOR_COLUMN = "feature_vector"


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters and the imputation strategy for nulls."""

    trees: int = 20
    depth: int = 3
    step_size: float = 0.1
    min_leaf_rows: int = 20
    missing: str = APART

    def __post_init__(self) -> None:
        if self.missing not in (APART, MEDIAN):
            raise ValueError(
                f"missing must be {APART!r} or {MEDIAN!r}, not {self.missing!r}"
            )

    @classmethod
    def parse(cls, text: str) -> "BoostingSettings":
        """Parse the ``str()`` format, such as 'trees=30, depth=4'. Omitted fields use defaults."""
        pairs = (part.split("=") for part in text.replace(",", " ").split())
        return cls(**{name: type(vars(cls).get(name))(value) for name, value in pairs})

    def __str__(self) -> str:
        return ", ".join(
            f"{name}={value}" for name, value in vars(self).items() if value != APART
        )


DEFAULT_SETTINGS = BoostingSettings()
CANDIDATE_SETTINGS = tuple(
    BoostingSettings(trees, depth) for depth in (2, 3) for trees in (20, 30)
)


class _Trial(NamedTuple):
    candidate_no: int
    test_month: date
    settings: str
    n_train: int
    n_test: int
    baseline_rmse: float
    rmse: float


_TUNING_SCHEMA = """
    candidate_no INT, test_month DATE, settings STRING, n_train BIGINT, n_test BIGINT,
    baseline_rmse DOUBLE, rmse DOUBLE, chosen BOOLEAN
"""


def compute_fill_values(
    feature_set: DataFrame, settings: BoostingSettings
) -> dict[str, float]:
    """Return each feature's fill value: its median over the labelled rows, or the sentinel."""
    if settings.missing == MEDIAN:
        return compute_median_fill_values(_filter_labelled(feature_set))
    return dict.fromkeys(FEATURE_NAMES, MISSING_SENTINEL)


def train(
    feature_set: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    fill_values: Mapping[str, float] | None = None,
) -> PipelineModel:
    """Fit a pipeline of imputation, feature assembly and regression on all labelled rows.

    Nulls are replaced with ``fill_values``, which defaults to ``compute_fill_values`` on those rows.

    Spark ML's split candidates depend on partitioning and row order, so the rows are first
    repartitioned and sorted to make training deterministic.
    """
    labelled = _filter_labelled(feature_set)
    row_count = labelled.count()
    if not row_count:
        raise ValueError("the training set has no labelled row")
    non_feature_columns = [
        column for column in labelled.columns if column not in FEATURE_NAMES
    ]
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    repartitioned = labelled.repartition(
        num_partitions, *non_feature_columns
    ).sortWithinPartitions(non_feature_columns)
    regressor = GBTRegressor(
        featuresCol=_VECTOR_COLUMN,
        labelCol=LABEL,
        predictionCol=SCORE_COLUMN,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=0,
    )
    vectoriser = _build_vectoriser(
        fill_values or compute_fill_values(labelled, settings)
    )
    return PipelineModel(
        [*vectoriser.stages, regressor.fit(vectoriser.transform(repartitioned))]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's prediction as ``ret_raw``."""
    return model.transform(df).select(*df.columns, SCORE_COLUMN)


def compute_feature_importance(
    model: PipelineModel, feature_set: DataFrame
) -> DataFrame:
    """Return each feature's importance, rank and non-null count in the labelled rows."""
    importances = dict(
        zip(FEATURE_NAMES, model.stages[-1].featureImportances.toArray().tolist())
    )
    ranked_features = sorted(FEATURE_NAMES, key=lambda name: (-importances[name], name))
    feature_structs = ", ".join(
        f"""struct('{name}' AS feature_name, count({name}) AS n_present,
            {importances[name]!r}D AS importance, {rank} AS importance_rank)"""
        for rank, name in enumerate(ranked_features, start=1)
    )
    return (
        _filter_labelled(feature_set)
        .agg(expr(f"array({feature_structs}) AS ranked"))
        .select(inline("ranked"))
    )


def tune(
    feature_set: DataFrame,
    test_months: Sequence[date],
    candidates: Sequence[BoostingSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Run expanding-window validation by month and mark the candidate with the lowest mean RMSE.

    Months with no training rows or no test rows are skipped.
    """
    spark = feature_set.sparkSession
    labelled = _filter_labelled(feature_set)
    # Candidates that differ only in tree count share one fit: each is a prefix of the largest.
    families = defaultdict(dict)
    for candidate_no, settings in enumerate(candidates, start=1):
        families[replace(settings, trees=0)][candidate_no] = settings
    fit_tasks = [
        partial(_run_trials, labelled, month, family)
        for month in test_months
        for family in families.values()
    ]
    trials = sorted(
        trial for results in run_concurrently(spark, fit_tasks) for trial in results
    )

    def mean_rmse(candidate_no: int) -> float:
        return fmean(
            trial.rmse for trial in trials if trial.candidate_no == candidate_no
        )

    best_candidate_no = min(
        (trial.candidate_no for trial in trials), key=mean_rmse, default=None
    )
    return spark.createDataFrame(
        [(*t, t.candidate_no == best_candidate_no) for t in trials], _TUNING_SCHEMA
    )


def _run_trials(
    labelled: DataFrame, month: date, family: dict[int, BoostingSettings]
) -> list[_Trial]:
    is_train = col("order_month") < month
    is_test = col("order_month") == month
    train_label = when(is_train, col(LABEL))
    test_label = when(is_test, col(LABEL))
    n_train, n_test, baseline_rmse = labelled.agg(
        count(train_label),
        count(test_label),
        sqrt(var_pop(test_label) + (avg(test_label) - avg(train_label)) ** 2),
    ).first()
    if not (n_train and n_test):
        return []
    model = train(
        labelled.filter(is_train), max(family.values(), key=lambda s: s.trees)
    )
    test_vectors = PipelineModel(model.stages[:-1]).transform(labelled.filter(is_test))
    mse_by_iteration = model.stages[-1].evaluateEachIteration(test_vectors, "squared")
    return [
        _Trial(
            candidate_no,
            month,
            str(s),
            n_train,
            n_test,
            baseline_rmse,
            mse_by_iteration[s.trees - 1] ** 0.5,
        )
        for candidate_no, s in family.items()
    ]


def _filter_labelled(feature_set: DataFrame) -> DataFrame:
    return feature_set.filter(col(LABEL).isNotNull())


def _build_vectoriser(fill_values: Mapping[str, float]) -> PipelineModel:
    impute_sql = ", ".join(
        f"coalesce({n}, {fill_values[n]!r}D) AS filled_{n}" for n in FEATURE_NAMES
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"filled_{n}" for n in FEATURE_NAMES],
                outputCol=_VECTOR_COLUMN,
            ),
        ]
    )
