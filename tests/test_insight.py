"""Test tree rules, feature importances and odds ratios against the training data."""

import numpy as np
import pandas as pd
import pytest

from auscult.clinical import FEATURE_COLUMNS, NUMERIC_COLUMNS
from auscult.models.logistic import fit_per_group, fit_unpenalised
from auscult.plans import features, insight
from auscult.runtime import MAX_ROWS_PER_TASK_SETTING
from tests.brute_force import fit_logistic, log_loss, standardise
from tests.helpers import load_complete_exams, settings


def impurity(class_counts) -> float:
    return sum(class_counts) - sum(count**2 for count in class_counts) / sum(
        class_counts
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_tree_rules_reproduce_node_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = {row.node: row for row in insight.tree_rules(spark, data_dir).collect()}
    exams_by_node = {1: load_complete_exams(data_dir)}
    for node_id, node in sorted(nodes.items()):
        exams = exams_by_node.pop(node_id)
        assert node.class_counts == list(
            np.bincount(exams.target.astype(int), minlength=5)
        )
        assert node.n == len(exams) > 0 and node.prediction == np.argmax(
            node.class_counts
        )
        if node.column_name:
            assert (
                (node.code is None)
                == (node.threshold is not None)
                == (node.column_name in NUMERIC_COLUMNS)
            )
            values = exams[node.column_name]
            left_mask = (
                values <= node.threshold if node.code is None else values == node.code
            )
            exams_by_node[2 * node_id], exams_by_node[2 * node_id + 1] = (
                exams[left_mask],
                exams[~left_mask],
            )
            child_counts = (
                nodes[2 * node_id].class_counts,
                nodes[2 * node_id + 1].class_counts,
            )
            assert sum(map(impurity, child_counts)) < impurity(node.class_counts)
    assert not exams_by_node and max(nodes) < 2**7
    assert any(node.code is not None for node in nodes.values())


def test_slot_importances_are_named_and_sum_to_one(spark, training_dir):
    slots = (
        insight.forest_slot_importances(spark, training_dir)
        .toPandas()
        .sort_values("importance", ascending=False)
    )
    assert slots.importance.sum() == pytest.approx(1) and slots.importance.min() > 0
    assert set(slots.column_name[:2]) == {"oldpeak", "thalach"}
    assert list(slots.category.isna()) == list(slots.column_name.isin(NUMERIC_COLUMNS))
    first_slot = features.feature_slots(spark, training_dir).where("slot = 0").first()
    assert slots.set_index("slot").category[0] == first_slot.category


def test_top_ten_columns(spark, training_dir):
    top = (
        insight.top_ten_column_importances(spark, training_dir)
        .orderBy("place")
        .toPandas()
    )
    assert list(top.place) == list(range(1, 11)) and top.column_name.is_unique
    assert (
        top.importance.is_monotonic_decreasing and 10 / 13 <= top.importance.sum() <= 1
    )
    assert set(top.column_name[:2]) == {"oldpeak", "thalach"} and "fbs" not in set(
        top.column_name[:8]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_odds_ratios_match_exact_fit(spark, request, tables):
    exams = load_complete_exams(data_dir := request.getfixturevalue(tables))
    terms = standardise(exams, exams).assign(intercept=1.0)
    for contrast in ("cp_1", "cp_2", "cp_3", "thal_6", "thal_7", "slope_2", "slope_3"):
        name, code = contrast.split("_")
        terms[contrast] = (exams[name] == int(code)).astype(float)
    exact = np.exp(
        fit_logistic(terms.to_numpy(), (exams.target > 0).to_numpy(int), 2, penalty=0)[
            :, 1
        ]
    )

    result = insight.presence_odds_ratios(spark, data_dir).collect()
    assert {row.term: row.odds_ratio for row in result} == pytest.approx(
        dict(zip(terms, exact)), rel=1e-9
    )
    assert {row.n for row in result} == {len(exams)}


def test_site_models_match_exact_fits(spark, awkward_dir):
    exams = load_complete_exams(awkward_dir)
    result = (
        insight.site_presence_models(spark, awkward_dir)
        .fillna({"site_id": -1})
        .collect()
    )
    expected = {}
    for site_id, site_exams in exams.groupby("site_id"):
        terms = standardise(site_exams, exams).assign(intercept=1.0)
        weights = fit_logistic(
            terms.to_numpy(), (site_exams.target > 0).to_numpy(int), 2, penalty=1
        )[:, 1]
        expected |= {
            (site_id, term, len(site_exams)): np.exp(weight)
            for term, weight in zip(terms, weights)
        }
    assert {row[:3]: row.odds_ratio for row in result} == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("rows_per_task", [100, 2])
def test_groups_exceeding_task_row_limit_get_same_coefficients(spark, rows_per_task):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"id": range(1500), "x": rng.standard_cauchy(1500), "y": rng.normal(size=1500)}
    )
    pdf["group"] = rng.choice(["hot", "hot", "separable", "one class", None], 1500)
    pdf.loc[:1, "group"] = "tiny"
    pdf["label"] = np.select(
        [pdf.group == "separable", pdf.group == "one class"],
        [pdf.x > 0, True],
        rng.logistic(pdf.y) > 0,
    ).astype(float)
    df = spark.createDataFrame(pdf)

    def fit(max_rows: int) -> dict:
        with settings(spark, {MAX_ROWS_PER_TASK_SETTING: str(max_rows)}):
            models = fit_per_group(df, "group", ["x", "y"], ["id"]).collect()
        return {
            (row.group, row.n, i): value
            for row in models
            for i, value in enumerate(row.coefficients)
        }

    assert fit(rows_per_task) == pytest.approx(fit(len(pdf)), abs=1e-9)


def test_warns_when_fit_does_not_converge(spark, caplog):
    df = spark.range(40, numPartitions=1).selectExpr(
        "double(id) AS x", "double(id > 20 OR id = 3) AS label"
    )
    fit_unpenalised(df, ["x"])
    assert "has not converged" not in caplog.text
    fit_unpenalised(df, ["x"], max_steps=1)
    assert "has not converged" in caplog.text


def test_adjusted_tests_match_exact_full_and_reduced_fits(spark, training_dir):
    exams = load_complete_exams(training_dir)
    labels = (exams.target > 0).to_numpy(int)
    terms = {
        name: [exams[name] == code for code in insight.CONTRASTS.get(name, ())]
        for name in FEATURE_COLUMNS
    }
    terms = {name: indicators or [exams[name]] for name, indicators in terms.items()}

    def compute_deviance(excluded: str | None) -> float:
        inputs = np.column_stack(
            [
                np.ones(len(exams)),
                *(t for name in terms if name != excluded for t in terms[name]),
            ]
        )
        return 2 * log_loss(inputs @ fit_logistic(inputs, labels, 2), labels)

    result = insight.adjusted_column_tests(spark, training_dir).collect()
    assert {row.column_name for row in result} == set(FEATURE_COLUMNS)
    assert result[0].full_deviance == pytest.approx(compute_deviance(None), rel=1e-9)
    for row in result:
        assert (row.n, row.dof) == (len(exams), len(terms[row.column_name]))
        assert row.reduced_deviance == pytest.approx(
            compute_deviance(row.column_name), rel=1e-9
        )
        if row.dof == 2:
            expected_p_value = np.exp((row.full_deviance - row.reduced_deviance) / 2)
            assert row.p_value == pytest.approx(expected_p_value, abs=1e-300, rel=1e-9)


def test_adjusted_tests_handle_constant_and_empty_input(spark, constant_dir, empty_dir):
    assert insight.adjusted_column_tests(spark, constant_dir).count() == 13
    assert insight.adjusted_column_tests(spark, empty_dir).isEmpty()
