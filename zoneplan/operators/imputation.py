"""Compute fill values for imputing missing features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.percentiles import compute_binned_percentiles
from zoneplan.operators.profiling import profile_columns

# Typical range of rates, temperatures and minutes. Values outside it only cost an extra pass.
_DEFAULT_HISTOGRAM_RANGE = (0.0, 64.0)


def compute_median_fill_values(
    training_df: DataFrame, features: Sequence[str] = FEATURE_NAMES
) -> dict[str, float]:
    """Return the exact median of each feature's non-null values, or 0 if there are none.

    Spark ML's imputer only approximates the median and fails on all-null features. Here all
    features share a few histogram passes, and no single task holds all of a feature's values.
    """
    percentile_specs = {name: (col(name), 0.5) for name in features}
    medians = compute_binned_percentiles(
        training_df, [], percentile_specs, _DEFAULT_HISTOGRAM_RANGE
    )
    return medians.fillna(0.0).first().asDict()


def count_imputed_rows(
    fill_values: Mapping[str, float], training_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Return each feature's fill value and imputed row counts in the training and holdout sets."""

    def count_nulls(df: DataFrame, output_column: str) -> DataFrame:
        profile = profile_columns(df, list(fill_values))
        return profile.selectExpr(
            "column_name AS feature_name", f"n_null AS {output_column}"
        )

    fill_map = create_map(*(lit(item) for pair in fill_values.items() for item in pair))
    count_columns = "n_filled_training", "n_filled_oot"
    training_nulls, holdout_nulls = map(
        count_nulls, (training_df, holdout_df), count_columns
    )
    fill_value = fill_map[col("feature_name")].alias("fill_value")
    return training_nulls.join(holdout_nulls, "feature_name").select(
        "feature_name", fill_value, *count_columns
    )
