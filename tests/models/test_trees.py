import math
import random

import pytest

from scoreloom.errors import MissingModelError
from scoreloom.models import explain
from scoreloom.models.examples import SparseExamples
from scoreloom.models.inputs import FeatureList, ModelInputs
from scoreloom.models.trees import TreeModel
from scoreloom.operators.flags import learn_flags, one_hot
from tests.support.compare import assert_same_rows
from tests.support.plain_trees import build_model, expected_value

ONE_TREE = (0, 13.5, (-1.0, 50, -1.0), (1, 0.5, (0.5, 30, 0.2), (2.0, 20, 1.5)))


@pytest.fixture(scope="module")
def model():
    return build_model([ONE_TREE], ["x", "seg=A", "unused"], intercept=-0.5)


def test_input_vectors_handle_mismatched_schema(table):
    inputs = build_model(
        [(0.0, 1, 0.0)],
        ["typed", "flag", "amount", "absent", "code=7", "seg=-1", "gone=-1"],
    ).inputs
    df = table(
        "no int, seg string, code int, amount double, flag boolean, typed string",
        [
            (1, "", 7, float("nan"), True, " 2e1 "),
            (2, "new", None, 0.0, None, "1,200"),
            (3, None, 70, -3.0, False, None),
        ],
    )
    assert [row.inputs for row in inputs.vectors(df, ["no"]).collect()] == [
        [20, 1, -1, -1, 1, 1, 1],
        [-1, -1, 0, -1, 0, 0, 1],
        [-1, 0, -3, -1, 0, 1, 1],
    ]
    assert [
        row.inputs[0] for row in inputs.vectors(df, ["no"], unparseable=0.0).collect()
    ] == [20, 0, -1]


def test_one_hot_categories_are_learned_in_code_point_order(table):
    df = table(
        "no int, seg string", enumerate(["mid", "Mid", None, "", "🧾", "ｚ", "unseen"])
    )
    inputs = ModelInputs.learn(df.where("no < 6"), FeatureList([], ["seg"]))
    assert [feature.category_value for feature in inputs.inputs] == [
        "-1",
        "Mid",
        "mid",
        "ｚ",
        "🧾",
    ]
    flags_df = learn_flags(df.where("no < 6"), ["seg"])
    assert [row.flag_name for row in sorted(flags_df.collect())] == [
        feature.feature_name for feature in inputs.inputs
    ]
    encoded_df = one_hot(df.where("no IN (0, 3, 6)"), flags_df, ["seg"], ["no"]).select(
        "no", "flags", "active"
    )
    assert_same_rows(
        encoded_df,
        [
            (0, [0, 0, 1, 0, 0], ["seg_mid"]),
            (3, [1, 0, 0, 0, 0], ["seg_-1"]),
            (6, [0] * 5, []),
        ],
    )


def test_encodes_high_cardinality_category(spark):
    df = spark.range(25_000).selectExpr("id AS no", "format_string('%05d', id) AS seg")
    encoded = one_hot(
        df.where("no = 24999"), learn_flags(df, ["seg"]), ["seg"], ["no"]
    ).first()
    assert (encoded.flags, encoded.active) == ([0] * 24_999 + [1], ["seg_24999"])
    examples = SparseExamples.of(
        df, ModelInputs.learn(df, FeatureList([], ["seg"])), ["no"]
    )
    correctly_encoded_df = examples.rows.where(
        "places = array(int(no)) AND values = array(1D)"
    )
    assert len(examples.inputs) == correctly_encoded_df.count() == 25_000


def test_sql_and_sparse_traversal_match_for_any_threshold_and_duplicate_flags(table):
    stumps = [
        (feature_idx, threshold, (0.0, 1, 0.0), (0.0, 1, 0.0))
        for feature_idx in (0, 2)
        for threshold in (-0.5, 0.0, 0.5, 1.0)
    ]
    model = build_model(stumps, ["seg=A", "x", "seg=A"])
    df = table("no int, seg string", [(0, "B"), (1, "A")])
    expected = [(0, [1, 2, 4, 6, 9, 10, 12, 14]), (1, [1, 3, 5, 6, 9, 11, 13, 14])]
    assert_same_rows(model.reach(df, ["no"]), expected)
    assert_same_rows(model.reach_sparse(df, ["no"]).rows, expected)
    assert_same_rows(
        model.inputs.vectors(df, ["no"]), [(0, [0.0, -1.0, 0.0]), (1, [1.0, -1.0, 1.0])]
    )


def test_explanations_match_hand_computed_values(model, table):
    df = table("x double, seg string", [(20.0, "A"), (13.5, "B")])
    assert explain.base_value(model) == pytest.approx(0.05)
    assert_same_rows(
        explain.explain_scores(model, df, ["x"]),
        [
            (
                20.0,
                1 / (1 + math.exp(-1)),
                "x(+1.275); seg_A(+0.675); unused(+0.000)",
                "x > 13.5000; seg == 'A'",
            ),
            (
                13.5,
                1 / (1 + math.exp(1.5)),
                "x(-0.900); seg_A(-0.150); unused(+0.000)",
                "x <= 13.5000",
            ),
        ],
    )


def test_leaf_rules(spark, model):
    assert_same_rows(
        explain.leaf_rules(spark, model),
        [
            (0, 0, 1, "x", "x <= 13.5000"),
            (0, 1, 1, "x", "x > 13.5000"),
            (0, 1, 2, "seg_A", "seg != 'A'"),
            (0, 2, 1, "x", "x > 13.5000"),
            (0, 2, 2, "seg_A", "seg == 'A'"),
        ],
    )


def test_explains_single_leaf_model(table):
    leaf_model = build_model([(0.3, 5, 0.0)], ["x"])
    df = table("x double, label int", [(1.0, 1)])
    assert_same_rows(
        explain.explain_scores(leaf_model, df, []), [(0.5, "x(+0.000)", "")]
    )
    assert (
        explain.top_rules(leaf_model, df, []).count()
        == explain.feature_linked_rules(leaf_model, df, []).count()
        == 0
    )
    assert_same_rows(
        explain.feature_importance(leaf_model, df),
        [("x", 0.0, 0, 1, 0.0, "Negative", None)],
    )


def test_saving_and_loading(spark, model, folder):
    with pytest.raises(MissingModelError, match="No model is saved"):
        TreeModel.load(spark, folder)
    model.save(spark, folder)
    loaded = TreeModel.load(spark, folder)
    assert (loaded.nodes, loaded.inputs) == (model.nodes, model.inputs)
    with pytest.raises(MissingModelError, match="not saved"):
        TreeModel(model.nodes[1:], model.inputs)
