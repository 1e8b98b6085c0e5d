"""Error metrics for comparing predictions with observed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit


def compute_error_metrics(
    df: DataFrame,
    keys: Sequence[str],
    error: Column,
    actual: str,
    smallest_divisor: float = 0.0,
) -> DataFrame:
    """Compute unweighted error metrics per group, where ``error`` is predicted minus ``actual``.

    ``mape`` is a fraction whose denominator is at least ``smallest_divisor``. ``r2`` is null when
    the actual values are constant. An error of 0 counts as an overprediction.
    """
    errors = df.withColumns(
        {
            "error": error,
            "actual": col(actual),
            "divisor": greatest(F.abs(actual), lit(smallest_divisor)),
        }
    )
    metrics = [
        "count(*) AS n_rows",
        "avg(error) AS bias",
        "avg(abs(error)) AS mae",
        "avg(try_divide(abs(error), divisor)) AS mape",
        "sqrt(avg(error * error)) AS rmse",
        """IF(min(actual) < max(actual),
              1 - try_divide(avg(error * error), var_pop(actual)), NULL) AS r2""",
        "100 * count_if(error >= 0) / count(*) AS overprediction_pct",
        "100 * count_if(error < 0) / count(*) AS underprediction_pct",
    ]
    return errors.groupBy(*keys).agg(*map(expr, metrics))
