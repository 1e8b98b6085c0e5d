import pickle
from math import isnan
from random import Random
from struct import pack

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.cli import main
from zoneplan.operators.external_scoring import ExternalModel, score_with_external_model
from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.training import BoostingSettings
from zoneplan.plans.imputation import simulate_feature_outages
from zoneplan.plans.models import (
    import_model,
    activate_model,
    score_with_saved_model,
    train_and_save,
)
from zoneplan.queries import models, models_sql

ROWS = [(1.0, "x", 20), (None, "y", 30), (4.0, None, None)]


class StubLinearModel:
    """Linear model stub with a scikit-learn-style ``predict`` that imputes missing inputs as -1."""

    def __init__(self, *weights):
        self.weights = weights

    def predict(self, matrix):
        matrix[np.isnan(matrix)] = -1
        return matrix @ np.array(self.weights)[:, None]


@pytest.fixture
def rows(spark):
    return create_df(spark, "a DOUBLE, note STRING, b INT", ROWS).coalesce(1)


def build_linear_onnx_model(weights):
    """Return a protobuf-encoded ONNX model that multiplies its input by a float column vector."""

    def encode_field(field_number, *parts):
        if isinstance(parts[0], int):
            return bytes([field_number << 3, parts[0]])
        return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    def encode_float_value_info(name):
        return encode_field(1, name), encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = (
        encode_field(1, b"x"),
        encode_field(1, b"w"),
        encode_field(2, b"y"),
        encode_field(4, b"MatMul"),
    )
    weight_tensor = (
        encode_field(1, len(weights)),
        encode_field(1, 1),
        encode_field(2, 1),
        encode_field(8, b"w"),
    )
    weight_tensor += (encode_field(9, pack(f"<{len(weights)}f", *weights)),)
    graph = (
        encode_field(1, *node),
        encode_field(5, *weight_tensor),
        encode_field(11, *encode_float_value_info(b"x")),
        encode_field(12, *encode_float_value_info(b"y")),
    )
    return (
        encode_field(1, 8)
        + encode_field(7, *graph)
        + encode_field(8, encode_field(2, 13))
    )


def test_callable_tree_model_matches_saved_model_scores_for_all_months(
    spark, messy, tmp_path
):
    feature_order = Random(0).sample(FEATURE_NAMES, len(FEATURE_NAMES))
    trees = messy.table("ret_model").toArrow()["nodes"].to_pylist()

    def predict_tree(values, nodes):
        node = nodes[0]
        while node["feature"]:
            value = values[feature_order.index(node["feature"])]
            branch = (
                "missing"
                if isnan(value)
                else "yes" if value < node["threshold"] else "no"
            )
            node = nodes[node[f"{branch}_node"]]
        return node["leaf_value"]

    def predict(matrix):
        return [
            sum(predict_tree(values, nodes) for nodes in trees) for values in matrix
        ]

    import_model(spark, predict, feature_order, f"{tmp_path}/model")
    main(
        f"""score-months --data {messy.root} --model {tmp_path}/model --out {tmp_path}
        --as-of 2024-07-23 --orders-from 2023-08-01 --dates 2023-12-01 2024-05-30""".split()
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_matches_sql(scores_df, messy.root, models_sql.MONTHLY_SCORES_SQL)
    july_scores_df = scores_df.filter("order_month = '2024-07-01'").drop(
        "order_month", "ret_avg"
    )
    assert_same_rows(july_scores_df, models.ret_scores(spark, messy.root))


@pytest.mark.parametrize(
    "limit", [10**6, 10], ids=["broadcast", "fetched by executors"]
)
def test_scoring_uses_model_input_order_with_one_udf_and_no_shuffle(
    rows, tmp_path, plan, limit
):
    (model_path := tmp_path / f"linear {limit}.pickle").write_bytes(
        pickle.dumps(StubLinearModel(1, 1000))
    )
    scored_df = score_with_external_model(
        rows, ExternalModel(str(model_path), ("b", "a")), limit
    )
    assert_same_rows(
        scored_df, [(*row, score) for row, score in zip(ROWS, (1020.0, -970.0, 3999.0))]
    )
    physical_plan = plan(scored_df.filter(col("ret_raw") > 0))
    assert (
        physical_plan.count("ArrowEvalPython") == 1 and "Exchange" not in physical_plan
    )


def test_onnx_model_can_be_imported_and_activated(spark, rows, tmp_path):
    (tmp_path / "theirs.onnx").write_bytes(build_linear_onnx_model([0.5, 2.0]))
    command = f"import-model --model-file {tmp_path}/theirs.onnx --inputs b a --out {tmp_path}"
    main(command.split())
    activate_model(spark, f"{tmp_path}/model", f"{tmp_path}/live")
    assert (
        score_with_saved_model(rows.dropna(), f"{tmp_path}/live").first().ret_raw
        == 12.0
    )
    with pytest.raises(FileExistsError):
        main(command.split())


@pytest.mark.parametrize(
    ("predict", "inputs", "complaint"),
    [
        (lambda matrix: matrix[:, 0], ["a", "c", "note"], r"columns \['c', 'note'\]"),
        (lambda matrix: matrix[:, 0], ["a", "a"], "distinct inputs"),
        (lambda matrix: np.ones(len(matrix) - 1), ["a"], r"shape \(2,\) for 3 rows"),
        (lambda matrix: np.ones(matrix.shape), ["a", "b"], r"shape \(3, 2\)"),
        (lambda matrix: matrix[:, 0], ["a"], "other than finite numbers"),
        (lambda matrix: ["1"] * len(matrix), ["a"], "other than finite numbers"),
    ],
)
def test_invalid_inputs_and_predictions_raise(
    spark, rows, tmp_path, predict, inputs, complaint
):
    with pytest.raises(Exception, match=complaint):
        import_model(spark, predict, inputs, str(tmp_path))
        score_with_saved_model(rows, str(tmp_path)).collect()


def test_imported_model_imputes_missing_inputs_with_training_medians(
    spark, rows, tmp_path
):
    labelled_rows = [
        (1.0, 2, 9.0),
        (2.0, None, 9.0),
        (None, 8, 9.0),
        (1000.0, 1000, None),
    ]
    create_df(spark, "a DOUBLE, b INT, ret_avg DOUBLE", labelled_rows).write.parquet(
        f"{tmp_path}/training"
    )
    (tmp_path / "theirs.onnx").write_bytes(build_linear_onnx_model([0.5, 2.0]))
    main(
        f"""import-model --model-file {tmp_path}/theirs.onnx --inputs b a --out {tmp_path}
        --fill-from {tmp_path}/training""".split()
    )
    scored_df = score_with_saved_model(rows, f"{tmp_path}/model")
    assert_same_rows(
        scored_df, [(*row, score) for row, score in zip(ROWS, (12.0, 18.0, 10.5))]
    )
    with pytest.raises(ValueError, match="not inputs"):
        ExternalModel("theirs.onnx", ("a",), {"b": 1.0})


def create_two_feature_df(spark, rows):
    """Create a labelled DataFrame in which only the first two features are populated."""
    schema = ", ".join(f"{name} DOUBLE" for name in ["ret_avg", *FEATURE_NAMES])
    return create_df(
        spark, schema, [(*row, *[None] * (len(FEATURE_NAMES) - 2)) for row in rows]
    )


def test_external_model_outage_metrics_match_hand_computed_values(spark, tmp_path):
    first_feature, second_feature, unused_feature = FEATURE_NAMES[:3]
    datasets = {
        "training": [(1.0, 2.0, 5.0), (1.0, 4.0, None), (None, 90.0, 90.0)],
        "held_out": [(12.0, 1.0, 2.0), (49.0, 5.0, None), (None, 7.0, 7.0)],
    }
    for name, labelled_rows in datasets.items():
        create_two_feature_df(spark, labelled_rows).write.parquet(f"{tmp_path}/{name}")
    import_model(
        spark,
        StubLinearModel(10, 1),
        [first_feature, second_feature],
        f"{tmp_path}/model",
    )
    main(
        f"""try-outages --feature-set {tmp_path}/training --held-out {tmp_path}/held_out
        --model {tmp_path}/model --out {tmp_path}""".split()
    )
    report_rows = spark.read.csv(
        f"{tmp_path}/outages", header=True, inferSchema=True
    ).collect()
    metrics_by_feature = {row.feature_name: row[1:] for row in report_rows}
    assert metrics_by_feature.keys() == set(FEATURE_NAMES)
    assert metrics_by_feature[first_feature] == pytest.approx(
        (3, 2, 2, 0, 2000**0.5, 20, 40, 20)
    )
    assert metrics_by_feature[second_feature] == pytest.approx(
        (5, 2, 1, 0, 4.5**0.5, 22.5**0.5, 1.5, 4.5)
    )
    assert metrics_by_feature[unused_feature] == (0, 2, 0, 0, 0, 0, 0, 0)


def test_outage_shifts_trained_model_predictions_only_for_used_features(
    spark, tmp_path
):
    labelled_df = create_two_feature_df(
        spark, [(10.0 + n, float(n), 1.0) for n in range(200)]
    ).coalesce(1)
    train_and_save(labelled_df, f"{tmp_path}/model", BoostingSettings.parse("trees=2"))
    report_df = simulate_feature_outages(
        labelled_df, labelled_df, f"{tmp_path}/model", f"{tmp_path}/outages"
    )
    shifted_df = report_df.filter("shift_missing > 0 OR shift_filled > 0")
    assert_same_rows(
        shifted_df.selectExpr("feature_name", "rmse < rmse_filled"),
        [(FEATURE_NAMES[0], True)],
    )
