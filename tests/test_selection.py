"""Tests for model selection and hyperparameter tuning."""

import numpy as np
import pytest

from auscult.models.classifiers import Model, decision_tree, fit_model
from auscult.plans import holdout, insight, scoring, selection, training
from auscult.sources.stored import read_published
from tests.brute_force import pairwise_auc
from tests.helpers import (
    assert_beats_majority_baseline,
    assert_proportion_close,
    to_pandas_by_exam_id,
    load_complete_exams,
)

parametrize_small_tables = pytest.mark.parametrize(
    "training_dir", ["small_dir", "learnable_dir"], indirect=True
)


def test_classifier_comparison_matches_confusion_matrices(
    spark, training_dir, tmp_path
):
    ranking = (
        selection.compare_classifiers(spark, training_dir, str(tmp_path))
        .orderBy("place")
        .collect()
    )
    assert {row.model_name for row in ranking} == set(selection.PREDICTION_COLUMNS)
    assert ranking == sorted(ranking, key=lambda row: (-row.accuracy, row.model_name))
    label_totals = np.reshape(ranking[0].confusion, (5, 5)).sum(axis=1)
    for row in ranking:
        matrix = np.reshape(row.confusion, (5, 5))
        assert row.n_exams == len(load_complete_exams(training_dir))
        assert_proportion_close(row.n_test, row.n_exams)
        assert (
            list(matrix.sum(axis=1)) == list(label_totals)
            and matrix.sum() == row.n_test
        )
        assert (
            row.accuracy
            == row.weighted_recall
            == pytest.approx(matrix.trace() / row.n_test)
        )
        assert row.accuracy > label_totals.max() / row.n_test + 0.15

    assert read_published(spark, str(tmp_path), "confusion_matrices").count() == 15
    assert read_published(
        spark, str(tmp_path), "forest_importances"
    ).toPandas().importance.sum() == pytest.approx(1)
    assert (
        sum(read_published(spark, str(tmp_path), "split_counts").first())
        == ranking[0].n_exams
    )


@parametrize_small_tables
def test_saves_most_accurate_model(spark, training_dir, tmp_path):
    scored = to_pandas_by_exam_id(
        selection.promote_best_model(spark, training_dir, str(tmp_path))
    )
    accuracy = {
        name: (scored[column] == scored.label).mean()
        for name, column in selection.PREDICTION_COLUMNS.items()
    }
    best = max(sorted(accuracy), key=accuracy.get)
    assert set(scored.chosen_model) == {best}
    assert list(scored.prediction) == list(scored[selection.PREDICTION_COLUMNS[best]])
    rescored = to_pandas_by_exam_id(
        Model.load(spark, f"{tmp_path}/model").score(
            holdout.read_labelled_exams(spark, training_dir)
        )
    )
    assert list(rescored.prediction[scored.index]) == list(scored.prediction)


@parametrize_small_tables
def test_cross_validation_predicts_every_exam_out_of_fold(
    spark, training_dir, tmp_path
):
    scored = to_pandas_by_exam_id(
        selection.cross_validate_classifiers(spark, training_dir, str(tmp_path))
    )
    assert scored.label.to_dict() == load_complete_exams(training_dir).target.to_dict()
    fold_metrics = (
        read_published(spark, str(tmp_path), "fold_metrics")
        .toPandas()
        .set_index(["model_name", "fold"])
    )
    for name, column in selection.PREDICTION_COLUMNS.items():
        assert_beats_majority_baseline(scored.label, scored[column])
        for fold in range(selection.FOLDS):
            fold_rows = scored[scored.fold == fold]
            assert_proportion_close(len(fold_rows), len(scored))
            assert fold_metrics.accuracy[name, fold] == pytest.approx(
                (fold_rows[column] == fold_rows.label).mean()
            )

    exams = holdout.read_labelled_exams(spark, training_dir)
    test_fold = scored[scored.fold == 3]
    in_fold = exams.exam_id.isin(test_fold.index.tolist())
    fold_model = fit_model(exams.where(~in_fold), decision_tree(), holdout.EXAM_KEY)
    assert list(
        to_pandas_by_exam_id(fold_model.score(exams.where(in_fold))).prediction
    ) == list(test_fold.tree_prediction)


@parametrize_small_tables
def test_single_tree_depth_search_matches_separately_fitted_trees(spark, training_dir):
    results = (
        selection.tree_depth_search(spark, training_dir).orderBy("max_depth").collect()
    )
    assert [row.max_depth for row in results] == list(range(1, 11))
    assert [row for row in results if row.is_best] == [
        max(results, key=lambda row: row.test_accuracy)
    ]

    train, test = holdout.split(holdout.read_labelled_exams(spark, training_dir))
    for row in results[::3]:
        model = fit_model(train, decision_tree(row.max_depth), holdout.EXAM_KEY)
        scored_train = to_pandas_by_exam_id(model.score(train))
        scored_test = to_pandas_by_exam_id(model.score(test))
        assert (row.n_exams, row.n_test) == (
            len(scored_train) + len(scored_test),
            len(scored_test),
        )
        assert row.n_leaves == (model.classifier.numNodes + 1) // 2
        assert row.train_accuracy == pytest.approx(
            (scored_train.label == scored_train.prediction).mean()
        )
        assert row.test_accuracy == pytest.approx(
            (scored_test.label == scored_test.prediction).mean()
        )


@pytest.mark.parametrize(
    "job",
    [
        *training.JOBS,
        *selection.JOBS,
        *insight.JOBS,
        scoring.score_new_exams,
        scoring.release_logistic_model,
    ],
)
def test_jobs_handle_constant_and_empty_training_data(
    spark, constant_dir, empty_dir, job
):
    constant_result = job(spark, constant_dir)
    empty_result = job(spark, empty_dir)
    assert empty_result.dtypes == constant_result.dtypes
    assert empty_result.count() == {
        training.csv_to_model_metrics: 1,
        insight.presence_odds_ratios: 13,
    }.get(job, 0)
    for row in constant_result.collect():
        assert all(
            row[name] == 0
            for name in constant_result.columns
            if name.endswith("prediction")
        )


def test_reports_exact_holdout_auc_per_model(spark, learnable_dir, tmp_path):
    config = holdout.Tuning(n_trees=10)
    scores = selection.trained_models_roc_auc(
        spark, learnable_dir, str(tmp_path), config
    ).toPandas()
    auc_by_model = dict(read_published(spark, str(tmp_path), "roc_auc").collect())
    assert set(auc_by_model) == set(selection.PREDICTION_COLUMNS) and set(
        scores.exam_id.value_counts()
    ) == {3}
    for name, group in scores.groupby("model_name"):
        assert set(group.roc_auc) == {auc_by_model[name]}
        assert (
            0.8
            < auc_by_model[name]
            == pytest.approx(pairwise_auc(group.disease_probability, group.label > 0))
        )


def test_saves_and_evaluates_forest_with_best_validation_accuracy(
    spark, learnable_dir, tmp_path
):
    results = selection.tune_and_save_forest(
        spark, learnable_dir, str(tmp_path), tree_counts=[5, 2], depths=[1, 4]
    )
    results = results.orderBy(
        -results.validation_accuracy, "n_trees", "max_depth"
    ).toPandas()
    best = results.iloc[0]
    exams = load_complete_exams(learnable_dir)
    assert (
        list(results.is_best)
        == list(results.test_accuracy.notna())
        == [True, False, False, False]
    )
    assert (
        results.n_leaves <= results.n_trees * 2**results.max_depth
    ).all() and best.n_exams == len(exams)
    assert_proportion_close(best.n_validation, len(exams))

    saved_model = Model.load(spark, f"{tmp_path}/model")
    scored = saved_model.score(
        holdout.split(holdout.read_labelled_exams(spark, learnable_dir))[1]
    ).toPandas()
    assert (
        saved_model.classifier.getNumTrees,
        saved_model.classifier.getMaxDepth(),
    ) == (best.n_trees, best.max_depth)
    assert best.n_leaves == saved_model.classifier.toDebugString.count("Predict:")
    assert (best.n_test, best.test_accuracy) == pytest.approx(
        (len(scored), (scored.label == scored.prediction).mean())
    )
    assert saved_model.encoding.n_rows == len(exams) - best.n_validation - best.n_test


@pytest.mark.parametrize(
    "settings",
    [
        {"depths": []},
        {"depths": [31]},
        {"tree_counts": [0]},
        {"test_share": 0.0},
        {"validation_share": 0.8},
    ],
)
def test_rejects_invalid_forest_settings_before_reading_tables(spark, settings):
    with pytest.raises(ValueError):
        selection.tune_and_save_forest(spark, "no such folder", **settings)
