"""Tests for scoring with hand-built trees, feature CSV layouts, and SHAP against brute force."""

import math
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cardsift.jobs import score
from cardsift.operators import explanation
from cardsift.operators.ensemble import Tree, TreeEnsemble
from cardsift.operators.feature_set import FeatureSet
from cardsift.operators.scoring import FraudModel
from cardsift.queries import scoring
from cardsift.sources.folders import get_latest_run
from tests.frames import make_df, physical_plan
from tests.test_jobs import write_files


def split(
    feature: str, threshold: float, left: int, right: int, cover: float = 1
) -> dict:
    children = {"left_pos": left, "right_pos": right}
    return {
        "feature": feature,
        "cut": threshold,
        **children,
        "leaf": None,
        "cover": cover,
    }


def leaf(value: float, cover: float = 1) -> dict:
    return {"feature": None, "cut": None, "leaf": value, "cover": cover}


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


# The model's log-odds are 3 if v14 < -2, else -1 if amount < 100, else 0.
FIRST_TREE_NODES = [
    split("v14", -2, 1, 2),
    leaf(4),
    split("amount", 100, 3, 4),
    leaf(0),
    leaf(1),
]
SECOND_TREE_NODES = [split("retired", 0.5, 1, 2), leaf(0.5), leaf(9)]
MODEL = FraudModel(
    FeatureSet([], ["v14", "amount", "unused"]),
    TreeEnsemble(
        [Tree(1, FIRST_TREE_NODES), Tree(2, SECOND_TREE_NODES)], base_margin=-1.5
    ),
)


def write_and_score_files(spark, tmp_path, **files: list[str]) -> pd.DataFrame:
    folder = write_files(tmp_path / "in", **files)
    scored = score.score_feature_csv(spark, folder, MODEL, tmp_path / "out").toPandas()
    return scored.sort_values(["file_path", "line_no"])


def test_value_at_split_goes_right_and_score_at_threshold_is_flagged(spark):
    df = make_df(spark, v14=[-2.5, -2.0, -2.0], amount=[100.0, 99.9, 100.0])
    scored = MODEL.score_features(df).collect()
    assert [row.probability for row in scored] == pytest.approx(
        [*map(sigmoid, (3, -1, 0))]
    )
    assert [row.prediction for row in scored] == [1, 0, 1]


def test_header_matching_is_per_file_and_case_sensitive(spark, tmp_path):
    scored = write_and_score_files(
        spark,
        tmp_path,
        a=["txn_id,v14,amount", "1,-3,5", "2,0,5"],
        b=["amount,txn_id,v14", "5,3,-3", "5,4,0"],
        c=["V14,txn_id,v14,amount", "9,5,-3,5", "-9,6,0,5"],
        d=["txn_id,v14,Amount,amount", "7,-3,500,5", "8,0,500,5"],
        e=["txn_id,V14,retired", "9,-3,1"],
    )
    assert scored.txn_id.tolist() == list(range(1, 10)) and set(scored.status) == {
        "scored"
    }
    assert scored.probability.tolist() == pytest.approx(
        [*map(sigmoid, [3, -1] * 4 + [7.5])]
    )


def test_missing_value_prevents_scoring_only_on_decision_path(spark, tmp_path):
    null_tokens = ("", "NA", "NaN", "null")
    lines = [f"{n},{token},5,0" for n, token in enumerate(null_tokens)]
    lines += [f"{n},-3,{token},{token}" for n, token in enumerate(null_tokens, start=4)]
    scored = write_and_score_files(
        spark, tmp_path, a=["txn_id,v14,amount,unused", *lines]
    )
    assert scored.status.tolist() == ["undecided"] * 4 + ["scored"] * 4
    assert (
        scored.missing_features.map(list).tolist()
        == [["v14"]] * 4 + [["amount", "unused"]] * 4
    )
    np.testing.assert_allclose(scored.probability, [np.nan] * 4 + [sigmoid(3)] * 4)


def test_unscored_rows_are_quarantined_with_reasons(spark, tmp_path):
    # These lines are corrupted on purpose.
    lines = ["1,-3,5", "2,NA,5", "3,junk,1e999", "4,0", '5,"0,5', "six,0,5"]
    write_and_score_files(
        spark, tmp_path, a=["txn_id,v14,amount", *lines], b=["v14", "0"]
    )
    run = get_latest_run(spark, tmp_path / "out")
    quarantine = pd.read_parquet(f"{run.path}/quarantine.parquet")
    assert dict(zip(quarantine.line_text, quarantine.reasons.map(list))) == {
        "2,NA,5": ["v14:missing"],
        "3,junk,1e999": ["v14:unreadable", "amount:unreadable"],
        "4,0": ["field_count"],
        '5,"0,5': ["bad_quoting"],
        "six,0,5": ["txn_id:unreadable"],
        "0": ["txn_id:unreadable"],
    }
    predictions = pd.concat(
        map(pd.read_csv, Path(run.path).glob("predictions.csv/part-*"))
    )
    assert predictions.to_dict("records") == [
        {"txn_id": 1, "probability": pytest.approx(sigmoid(3)), "prediction": 1}
    ]
    summary = run.read_document("summary.json")
    assert (summary["total"], summary["fraud_count"], summary["set_aside"]) == (1, 1, 6)


def make_random_tree(rng: np.random.Generator, depth: int) -> Tree:
    """Build a full binary tree with repeated split features and some zero-cover nodes."""
    n_splits = 2**depth - 1
    covers = rng.integers(0, 9, 2 ** (depth + 1)).tolist()
    splits = [
        split(rng.choice([*"abcde"]), rng.normal(), 2 * i + 1, 2 * i + 2, covers.pop())
        for i in range(n_splits)
    ]
    return Tree(
        1, splits + [leaf(rng.normal(), covers.pop()) for _ in range(n_splits + 1)]
    )


def conditional_expectation(
    tree: Tree, observed: dict[str, float], position: int = 0
) -> float:
    node = tree.nodes[position]
    if node["feature"] is None:
        return node["leaf"]
    children = [node["left_pos"], node["right_pos"]]
    if node["feature"] in observed:
        return conditional_expectation(
            tree, observed, children[int(observed[node["feature"]] >= node["cut"])]
        )
    covers = [tree.nodes[child]["cover"] for child in children]
    child_expectations = [
        conditional_expectation(tree, observed, child) for child in children
    ]
    return np.average(child_expectations, weights=covers if all(covers) else None)


@pytest.mark.parametrize("depth", [0, 1, 4, 5])
def test_contributions_match_brute_force_shapley_values(depth):
    rng = np.random.default_rng(depth)
    names = [*"abcdef"]
    tree = make_random_tree(rng, depth)
    values = rng.normal(size=(3, 6))
    actual = explanation.contributions([tree], dict(zip(names, range(6))), values)
    for row, contributions in zip(values, actual):
        for name, value, contribution in zip(names, row, contributions):
            others = [pair for pair in zip(names, row) if pair[0] != name]
            coalitions = [
                dict(subset)
                for size in range(6)
                for subset in combinations(others, size)
            ]
            expected = sum(
                (
                    conditional_expectation(tree, coalition | {name: value})
                    - conditional_expectation(tree, coalition)
                )
                / (6 * math.comb(5, len(coalition)))
                for coalition in coalitions
            )
            assert contribution == pytest.approx(expected, abs=1e-12)
    assert explanation.expected_leaf(tree) == pytest.approx(
        conditional_expectation(tree, {})
    )


def test_explain_uses_one_arrow_udf_and_no_shuffle(spark, capsys):
    df = make_df(spark, v14=[0.0], amount=[1.0])
    model = FraudModel(
        MODEL.features, MODEL.trees, trained_on=["v14", "amount", "retired"]
    )
    plan = physical_plan(explanation.explain(df, model, ["txn_id"]), capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_explanations_add_up_to_the_scores(spark, small_dir, tmp_path):
    explanations = scoring.explain_predictions(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    scores = scoring.score_transactions(spark, small_dir).toPandas().query("valid")
    by_txn = explanations.groupby("txn_id")
    scores = scores.set_index("txn_id").sort_index()
    first = by_txn.first()
    np.testing.assert_allclose(
        first.base_value + by_txn.contribution.sum(), first.margin, 0, 1e-10
    )
    np.testing.assert_allclose(first.margin.map(sigmoid), scores.probability, atol=1e-6)
    assert first.prediction.equals(scores.prediction.astype("int32"))
    assert set(by_txn.size()) == {explanations.feature.nunique()}
    saved_row = get_latest_run(spark, tmp_path).read_table("explanations").first()
    assert saved_row.model_version == scores.model_version.iloc[0]
