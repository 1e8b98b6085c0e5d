from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import assert_same_rows
from zoneplan.operators import percentiles
from zoneplan.operators.percentiles import compute_binned_percentiles
from zoneplan.sources.scratch import materialize

FRACTIONS = (0.0, 0.1, 0.5, 0.9999, 1.0)


def assert_percentiles_match(spark, groups, **options):
    percentile_specs = {
        f"p{n}": (col("x"), fraction) for n, fraction in enumerate(FRACTIONS)
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    actual_df = compute_binned_percentiles(
        create_df(spark, "g STRING, x DOUBLE", rows), ["g"], percentile_specs, **options
    )
    expected = [
        (g, *np.quantile(xs, FRACTIONS).tolist()) for g, xs in groups.items() if xs
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("bins", [16, 4096])
def test_binned_percentiles_match_exact_percentiles(spark, bins):
    rng = Random(0)
    groups = {
        "continuous": [rng.gauss(30, 10) for _ in range(3000)],
        "out of range": [rng.uniform(-1e6, 1e9) for _ in range(500)],
        "in one bin": [7 + rng.random() * 1e-4 for _ in range(500)],
        "mostly equal": [3.0] * 900 + [3.00001, 2.99999, 50.0],
        "extreme": [-1e300, 0.0, 1.0, 1e300, 2e300],
        "one": [4.0],
        "two": [4.0, 4.001],
        "none": [],
    }
    assert_percentiles_match(spark, groups, usual_range=(0, 64), bins=bins)


def test_values_rounded_to_one_decimal_need_single_pass(spark, monkeypatch):
    materialized_labels = []

    def spy_materialize(df, label):
        materialized_labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(percentiles, "materialize", spy_materialize)
    rng = Random(1)
    minutes = [round(rng.uniform(-5, 200), 1) for _ in range(20_000)]
    assert_percentiles_match(spark, {"busy": minutes}, usual_range=(-32, 224))
    assert len(materialized_labels) == 1
