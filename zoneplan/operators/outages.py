"""Measure the impact of single-feature outages on model error.

The model is treated as a black box, so models from other tools are evaluated the same way.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from zoneplan.operators.feature_sets import LABEL
from zoneplan.operators.scoring import SCORE_COLUMN
from zoneplan.sources.scratch import materialize

_OUTAGE_SCENARIOS = ("missing", "filled")


def measure_outage_impact(
    holdout_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    fill_values: Mapping[str, float],
) -> DataFrame:
    """Return error metrics per feature in ``fill_values`` when it alone is missing from all rows.

    rmse is the baseline error on the labelled rows of ``holdout_df``, and n_present counts those
    where the feature is non-null. rmse_missing is the error with the feature set to null, and
    rmse_filled with it set to its fill_value. shift_missing and shift_filled are the mean absolute
    change in predictions, in minutes, and are zero for a feature the model ignores. The result is
    empty if there are no labelled rows.

    ``score_fn`` must add ret_raw. All scenarios run in one pass: each row is exploded per scenario,
    scored and partially aggregated in its task. The exploded rows are never stored or shuffled.
    """
    scored_df = score_fn(holdout_df.dropna(subset=LABEL)).withColumnRenamed(
        SCORE_COLUMN, "ret_whole"
    )
    # Each row is expensive to process, so distribute even a small dataset across all cores.
    parallelism = holdout_df.sparkSession.sparkContext.defaultParallelism
    baseline_df = materialize(scored_df, "whole-scores")
    if len(baseline_df.inputFiles()) < parallelism:
        baseline_df = baseline_df.repartition(parallelism)

    def compute_mean(values: Column, scenario: str = _OUTAGE_SCENARIOS[0]) -> Column:
        return avg(when(col("way") == scenario, values))

    def compute_rmse(
        prediction_column: str, scenario: str = _OUTAGE_SCENARIOS[0]
    ) -> Column:
        return sqrt(compute_mean((col(prediction_column) - col(LABEL)) ** 2, scenario))

    is_first_scenario = col("way") == _OUTAGE_SCENARIOS[0]
    abs_shift = F.abs(col(SCORE_COLUMN) - col("ret_whole"))
    return (
        score_fn(_explode_outage_scenarios(baseline_df, fill_values))
        .groupBy("feature_name", "fill_value")
        .agg(
            count_if(is_first_scenario).alias("n_rows"),
            count_if(is_first_scenario & col("was_present")).alias("n_present"),
            compute_rmse("ret_whole").alias("rmse"),
            *(
                compute_rmse(SCORE_COLUMN, scenario).alias(f"rmse_{scenario}")
                for scenario in _OUTAGE_SCENARIOS
            ),
            *(
                compute_mean(abs_shift, scenario).alias(f"shift_{scenario}")
                for scenario in _OUTAGE_SCENARIOS
            ),
        )
    )


def _explode_outage_scenarios(
    df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Explode each row into two per feature: one with the feature null and one with it imputed."""
    feature_structs = (
        struct(
            lit(name).alias("feature_name"),
            lit(float(fill_value)).alias("fill_value"),
            col(name).isNotNull().alias("was_present"),
        )
        for name, fill_value in fill_values.items()
    )
    exploded_df = df.select("*", inline(array(*feature_structs)))
    exploded_df = exploded_df.withColumn("way", explode(lit(list(_OUTAGE_SCENARIOS))))
    outage_feature = col("feature_name")
    replacement = when(col("way") == "filled", col("fill_value"))
    return exploded_df.withColumns(
        {
            c: when(outage_feature == c, replacement).otherwise(col(c))
            for c in fill_values
        }
    )
