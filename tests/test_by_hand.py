"""Test reports on small tables against hand-calculated expected values."""

import math
from datetime import date

import pytest

from auscult.clinical import CATEGORICAL_COLUMNS
from auscult.plans import (
    evaluation,
    monitoring,
    profile,
    quality,
    relations,
    scoring,
    sheets,
)
from auscult.sources.stored import read_published
from tests import samples
from tests.helpers import to_sorted_rows
from tests.samples import NAN, exam


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, samples.write_tables(tmp_path, **tables))


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-4) for row in rows]


def make_score_log_rows(model_name, labels, predictions, probabilities=None):
    cases = enumerate(
        zip(labels, predictions, probabilities or [None] * len(labels), strict=True)
    )
    fields = ("label", "prediction", "probability")
    common_values = {"model_name": model_name, "scored_at": samples.START}
    return [
        {"case_id": case_id, **common_values, **dict(zip(fields, case))}
        for case_id, case in cases
    ]


def make_age_model(model_id, weight):
    """Build a model whose class 2 logit is 1 + weight * (age - 50) / 10, plus 3 if `cp` is unseen. Others are 0."""
    weights = [[0.0] * 16 for _ in range(5)]
    weights[2][3], weights[2][11] = 3.0, weight
    intercepts = [0.0, 0.0, 1.0, 0.0, 0.0]
    scaler_stats = {"means": [50.0] * 5, "stddevs": [10.0] * 5}
    return samples.make_released_model_row(
        model_id, intercepts=intercepts, weights=weights, **scaler_stats
    )


def test_intake_drift(run):
    # Reference vs. intake: code proportions are 1/2, 1/2, 0 vs. 3/4, 0, 1/4; age bins are 0, 19 vs. 0, 0, 10.
    intake = [
        exam(i, cp=cp, age=age)
        for i, (cp, age) in enumerate([(1, 30.0), (1, 40.5), (1, 50.0), (9, NAN)])
    ]
    exams = [exam(1, cp=1, age=40.0), exam(2, cp=2, age=60.0)]
    drift = run(monitoring.intake_drift, exams=exams, intake_exams=intake * 2)
    january = date(2024, 1, 1)
    expected = [
        (january, "age", 3, 0.5),
        (january, "chol", 4, 0),
        (january, "cp", 4, 0.5),
    ]
    assert to_sorted_rows(
        drift.filter("column_name IN ('age', 'chol', 'cp')")
    ) == approx_rows(*expected)


def test_kruskal_by_class(run):
    # Ranks 1, 2.5 vs. 2.5, 4 give H = 1.35, which is divided by the tie correction 1 - 6 / 60.
    exams = [
        exam(i, age=age, target=i // 2)
        for i, age in enumerate([10.0, 20.0, 20.0, 99.0])
    ]
    result = run(relations.kruskal_by_class, exams=exams).filter("column_name = 'age'")
    assert to_sorted_rows(result) == approx_rows(("age", 4, 1, 1.5, 0.2207))


def test_severity_errors(run):
    # Errors 0, 1, -2, 0 give an MSE of 1.25. The MSE expected by chance is 2.75 + 2.6875 + 0.0625.
    errors = run(
        evaluation.severity_errors,
        score_log=make_score_log_rows("m", [0, 0, 2, 4], [0, 1, 0, 4]),
    )
    assert to_sorted_rows(errors) == approx_rows(
        ("m", 4, 1, 1, 1, 1, -0.25, 0.75, 1 - 1.25 / 5.5)
    )


def test_presence_thresholds(run):
    # By descending risk, the "early" labels are +, +, -, +, -, -, -. The top four give sensitivity 1, specificity 3/4.
    probs = [
        [p_healthy, 1 - p_healthy, 0, 0, 0]
        for p_healthy in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)
    ]
    score_log = make_score_log_rows("early", [1, 2, 0, 3, 0, 0, 0], [0] * 7, probs)
    score_log += make_score_log_rows("late", [1, 2, 0, 0, 0, 3, 0], [0] * 7, probs)
    thresholds = run(evaluation.presence_thresholds, score_log=score_log)
    thresholds = thresholds.select(
        "model_name", "rule", "threshold", "sensitivity", "specificity", "precision"
    )
    assert to_sorted_rows(thresholds) == approx_rows(
        ("early", "balanced", 0.4, 1, 3 / 4, 3 / 4),
        ("early", "screening", 0.4, 1, 3 / 4, 3 / 4),
        ("late", "balanced", 0.2, 2 / 3, 1, 1),
        ("late", "screening", 0.6, 1, 1 / 4, 1 / 2),
    )


def test_disease_rates_by_age(run):
    # The expected bounds are the tabulated Wilson intervals for 1/4 and 1/1.
    exams = [
        exam(i, age=age, target=3 * (i > 2))
        for i, age in enumerate([50.0, 55.0, 59.0, 59.9, 60.0])
    ]
    expected = [(50, 1, 4, 1, 0.25, 0.0456, 0.6994), (60, 1, 1, 1, 1, 0.2065, 1)]
    assert to_sorted_rows(
        run(profile.disease_rates_by_age, exams=exams)
    ) == approx_rows(*expected)


def test_paired_model_test(run):
    # Discordant pairs favour a over b by 3 to 1, so McNemar's statistic is 2^2 / 4. The last case is unpaired.
    score_log = make_score_log_rows(
        "a", [1] * 7, [1, 1, 1, 1, 0, 0, 1]
    ) + make_score_log_rows("b", [1] * 6, [1, 0, 0, 2, 1, 2])
    assert to_sorted_rows(
        run(evaluation.paired_model_test, score_log=score_log * 2)
    ) == approx_rows(("a", "b", 6, 1, 3, 1, 1, 1, 0.3173))


def test_confidence_calibration(run):
    probs = [[0, 1, 0, 0, 0], [0.1, 0.9, 0, 0, 0], [0.65, 0.35, 0, 0, 0], [0.5, 0.5]]
    bins = run(
        evaluation.confidence_calibration,
        score_log=make_score_log_rows("m", [1, 0, 1, 1], [1] * 4, probs),
    )
    assert to_sorted_rows(bins) == approx_rows(
        ("m", 3, 1, 0.35, 1), ("m", 9, 2, 0.95, 0.5)
    )


def test_category_fallback(run):
    aliases = [("thal", "?", 3), ("cp", "typical", 1), ("cp", "4", 2), ("slope", "", 1)]
    raw_rows = [(" Typical\t", "?", ""), ("4.0", "006", "?"), ("5", None, "+3")]
    resolved = run(
        sheets.category_fallback,
        exams=[exam(1)],
        code_aliases=[
            dict(zip(("column_name", "spelling", "code"), alias)) for alias in aliases
        ],
        sheet_rows=[
            samples.make_sheet_row(i, i, **dict(zip(CATEGORICAL_COLUMNS, row)))
            for i, row in enumerate(raw_rows)
        ],
    )
    assert to_sorted_rows(resolved) == [
        (0, "1", "3", "unknown", 2, 1),
        (1, "4", "6", "unknown", 0, 1),
        (2, "unknown", "unknown", "3", 0, 2),
    ]


def test_dropped_rows_bias(run):
    # Retained and dropped rows have mean ages 50 and 65, with variances 100 and 50.
    ages = [40.0, 50.0, 60.0, 60.0, 70.0, NAN]
    exams = [exam(i, age=age, ca=0.0 if i < 3 else None) for i, age in enumerate(ages)]
    bias = run(quality.dropped_rows_bias, exams=exams).filter("column_name = 'age'")
    assert to_sorted_rows(bias) == approx_rows(
        ("age", 3, 2, 50, 65, 15 / math.sqrt(75))
    )


def test_released_model_backtest(run):
    # Model 1 predicts 0, 2, 2, 2 (per-class F1: 2/3 and 4/5). Model 2 always predicts 2 (per-class F1: 0 and 2/3).
    backtest = run(
        scoring.released_model_backtest,
        intake_exams=[
            exam(i, age=age) for i, age in enumerate([30.0, 45.0, 55.0, 70.0, None])
        ],
        outcomes=[
            samples.make_outcome_row(i, i, target)
            for i, target in enumerate([0, 0, 2, 2, 2])
        ],
        released_models=[make_age_model(1, 1.0), make_age_model(2, 0.0)],
    )
    assert to_sorted_rows(backtest) == approx_rows(
        (1, 4, 0.75, 11 / 15), (2, 4, 0.5, 1 / 3)
    )


def test_explain_released_scores(run):
    intake = [exam(1, age=70.0, cp=None), exam(2, age=20.0), exam(3, chol=NAN)]
    explanations = run(
        scoring.explain_released_scores,
        intake_exams=intake,
        released_models=[make_age_model(1, 2.0)],
    )
    assert to_sorted_rows(
        explanations.select(
            "exam_id", "disease_class", "log_odds", "baseline", "cp", "age", "chol"
        )
    ) == [
        (1, 2, 8, 1, 3, 4, 0),
        (2, 1, 0, 0, 0, 0, 0),
        (3, *[None] * 6),
    ]


def test_impute_exam_table(spark, tmp_path):
    values = [
        (40.0, 2, 0),
        (41.0, 2, 1),
        (50.0, 1, 0),
        (90.0, 1, 0),
        (NAN, None, 4),
        (0.0, 2, None),
    ]
    exams = [
        exam(i, age=age, cp=cp, target=target, ca=None)
        for i, (age, cp, target) in enumerate(values)
    ]
    imputed = quality.impute_exam_table(
        spark, samples.write_tables(tmp_path, exams=exams), str(tmp_path)
    )
    assert to_sorted_rows(
        imputed.filter("exam_id > 2").select("exam_id", "age", "cp", "ca", "n_filled")
    ) == [
        (3, 90, 1, None, 0),
        (4, 45.5, 1, None, 2),
    ]
    assert to_sorted_rows(read_published(spark, str(tmp_path), "label_counts")) == [
        (5, 1)
    ]
