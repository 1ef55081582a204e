"""Test that approximate results match brute-force results within their documented error bounds."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from auscult.clinical import CLINICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.functions.tails import integrate_range_tail
from auscult.operators.boxplot import QUARTILES, approx_quartiles
from auscult.operators.density import compute_binned_kde
from auscult.operators.roc import compute_approx_auc
from auscult.plans import evaluation, evaluation_sql, profile, quality, relations
from tests.helpers import load_complete_exams, to_sorted_rows, run_sql

DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "constant_dir", "empty_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quartiles_within_rank_error(row, values: np.ndarray) -> None:
    n = len(values)
    assert (row.n, row.min_value, row.max_value) == (n, values.min(), values.max())
    assert row.min_value <= row.q1 <= row["median"] <= row.q3 <= row.max_value
    for name, level in QUARTILES.items():
        assert (values < row[name]).sum() <= (level + 0.001) * n + 1
        assert (values > row[name]).sum() <= (1 - level + 0.001) * n + 1


def test_site_quantiles(spark, data_dir):
    groups = dict(list(load_complete_exams(data_dir).groupby(["site_id", "target"])))
    result = (
        profile.approx_site_quantiles(spark, data_dir).fillna({"site_id": -1}).collect()
    )
    assert len(result) == len(groups) * len(NUMERIC_COLUMNS)
    for row in result:
        assert_quartiles_within_rank_error(
            row, groups[row.site_id, row.target][row.column_name].to_numpy()
        )


def test_quartiles_for_group_much_larger_than_sketch(spark):
    df = spark.range(0, 400_000, numPartitions=16).selectExpr("pow(id, 3) AS x")
    assert_quartiles_within_rank_error(
        approx_quartiles(df, ["x"], []).first(), df.toArrow()["x"].to_numpy()
    )


@pytest.mark.parametrize("data_dir", [*DATA_DIR_FIXTURES, "medium_dir"], indirect=True)
def test_distinct_counts(spark, data_dir):
    exams = run_sql("FROM exams", data_dir).to_pandas()[list(CLINICAL_COLUMNS)] + 0.0
    expected = {name: (exams[name].count(), exams[name].nunique()) for name in exams}
    expected["record"] = (len(exams), len(exams.drop_duplicates()))
    result = quality.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(expected)
    for name, n, n_distinct in result:
        assert (n, n_distinct) == (
            expected[name][0],
            pytest.approx(expected[name][1], rel=0.03),
        )


def assert_close_to_exact_density(
    curve: pd.DataFrame, values: np.ndarray, lo: float, hi: float
) -> None:
    curve = curve.sort_values("point")
    grid = lo + np.arange(200) * (hi - lo) / 199
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    assert curve.value.to_numpy() == pytest.approx(grid)
    assert curve.density.min() >= 0
    assert np.abs(curve.density - exact).max() <= 0.003 * exact.max()


def test_class_densities(spark, data_dir):
    exams = load_complete_exams(data_dir)
    curves = dict(
        list(
            profile.approx_class_densities(spark, data_dir)
            .toPandas()
            .groupby(["column_name", "target"])
        )
    )
    classes = dict(list(exams.groupby("target")))
    assert set(curves) == {
        (name, k)
        for name in NUMERIC_COLUMNS
        for k, group in classes.items()
        if group[name].nunique() > 1
    }
    for (name, k), curve in curves.items():
        assert_close_to_exact_density(
            curve, classes[k][name].to_numpy(), exams[name].min(), exams[name].max()
        )


def test_density_of_narrow_class_between_grid_points(spark):
    narrow_values = np.random.default_rng(0).normal(100.4, 0.05, 5000)
    pdf = pd.DataFrame(
        {"class": [0] * 5000 + [1, 1], "x": [*narrow_values, 0.0, 199.0]}
    )
    curves = compute_binned_kde(spark.createDataFrame(pdf), ["x"], ["class"]).toPandas()
    assert_close_to_exact_density(curves[curves["class"] == 0], narrow_values, 0, 199)


def brute_force_auc(positives: np.ndarray, negatives: np.ndarray) -> float:
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_monthly_presence_auc(spark, data_dir):
    sql = f"WITH {evaluation_sql.CASES_CTE} SELECT model_name, month, label, -probability[1] AS score FROM rated"
    groups = dict(
        list(run_sql(sql, data_dir).to_pandas().groupby(["model_name", "month"]))
    )
    result = evaluation.approx_presence_auc(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        cases = groups[row.model_name, row.month]
        diseased = cases.score[cases.label > 0]
        healthy = cases.score[cases.label == 0]
        assert (row.n_diseased, row.n_healthy) == (len(diseased), len(healthy))
        has_both_classes = len(diseased) and len(healthy)
        assert row.auc == (
            pytest.approx(brute_force_auc(diseased, healthy), abs=0.0015)
            if has_both_classes
            else None
        )


def test_approx_auc_with_tightly_clustered_scores(spark):
    cases = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id % 3 = 0 AS positive",
        "0.5 + 1e-9 * IF(id % 4 = 0, 0, pmod(hash(id), 1000) + IF(id % 3 = 0, 300, 0)) AS score",
    )
    pdf = cases.toArrow().to_pandas()
    exact = brute_force_auc(pdf.score[pdf.positive], pdf.score[~pdf.positive])
    assert compute_approx_auc(cases, []).first().auc == pytest.approx(exact, abs=0.0015)


def test_confidence_intervals_match_brute_force_bootstrap(spark, data_dir):
    cases = run_sql(
        f"WITH {evaluation_sql.CASES_CTE} FROM predicted", data_dir
    ).to_pandas()
    exact = {
        row[0]: row[1:4]
        for row in to_sorted_rows(run_sql(evaluation_sql.MODEL_LEADERBOARD, data_dir))
    }
    result = evaluation.metric_confidence_intervals(spark, data_dir)
    assert to_sorted_rows(result) == to_sorted_rows(
        evaluation.metric_confidence_intervals(spark, data_dir)
    )
    assert result.count() == len(exact)

    for row in result.collect():
        assert (row.n, row.accuracy, row.f1) == pytest.approx(exact[row.model_name])
        model_cases = cases[cases.model_name == row.model_name]
        indices = np.random.default_rng(0).integers(row.n, size=(3000, row.n))
        labels = model_cases.label.to_numpy()[indices]
        predictions = model_cases.prediction.to_numpy()[indices]
        f1 = 0
        for k in range(5):
            actual, predicted = labels == k, predictions == k
            f1 += (
                actual.mean(1)
                * 2
                * (actual & predicted).sum(1)
                / np.maximum(actual.sum(1) + predicted.sum(1), 1)
            )
        expected = [
            *np.quantile((labels == predictions).mean(1), [0.025, 0.975]),
            *np.quantile(f1, [0.025, 0.975]),
        ]
        bounds = [row.accuracy_low, row.accuracy_high, row.f1_low, row.f1_high]
        assert bounds == pytest.approx(
            expected, abs=1 / row.n + 0.15 / math.sqrt(row.n)
        )


def test_tukey_pairs(spark, data_dir):
    exams = load_complete_exams(data_dir)
    classes = dict(list(exams.groupby("target")))
    result = {
        row[:3]: row[3:]
        for row in relations.tukey_class_pairs(spark, data_dir).collect()
    }
    assert len(result) == len(NUMERIC_COLUMNS) * math.comb(len(classes), 2)
    for name, (a, b) in itertools.product(
        NUMERIC_COLUMNS, itertools.combinations(classes, 2)
    ):
        dof = len(exams) - len(classes)
        pooled_variance = (
            sum(
                ((group[name] - group[name].mean()) ** 2).sum()
                for group in classes.values()
            )
            / dof
        )
        n_a = len(classes[a])
        n_b = len(classes[b])
        difference = classes[b][name].mean() - classes[a][name].mean()
        q = abs(difference) / math.sqrt(pooled_variance / 2 * (1 / n_a + 1 / n_b))
        expected = (n_a, n_b, difference, q, integrate_range_tail(q, len(classes), dof))
        assert result[name, a, b] == pytest.approx(expected, abs=1e-9)
