"""Tests for training jobs: train/test split, holdout accuracy, agreement with reference fits, and model persistence."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from auscult.clinical import CATEGORICAL_COLUMNS, CLINICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.models import released
from auscult.models.classifiers import (
    Model,
    decision_tree,
    fit_model,
    logistic_regression,
)
from auscult.models.encoding import DEFAULT_FEATURE_SPEC
from auscult.operators.schema import SchemaError
from auscult.plans import holdout, ingest_sql, scoring, sheets_sql, training, upkeep_sql
from auscult.sources.stored import read_published
from auscult.sources.tables import read_released_models, read_table
from tests import samples
from tests.brute_force import (
    design_matrix,
    fit_logistic,
    log_loss,
    pairwise_auc,
    softmax,
    standardise,
)
from tests.helpers import (
    assert_beats_majority_baseline,
    assert_same_rows,
    assert_proportion_close,
    to_pandas_by_exam_id,
    load_complete_exams,
    to_sorted_rows,
    run_sql,
)


def assert_valid_probabilities(scored: pd.DataFrame) -> np.ndarray:
    probabilities = np.stack(scored.probability)
    assert probabilities.shape[1] == 5 and probabilities.min() >= 0
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(probabilities.argmax(axis=1)) == list(scored.prediction)
    return probabilities


def has_known_categories(exams: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    return np.all(
        [exams[name].isin(train[name]) for name in CATEGORICAL_COLUMNS], axis=0
    )


def test_split_is_proportional_per_class_and_depends_on_seed(
    spark, training_dir, tmp_path
):
    splits = to_pandas_by_exam_id(
        holdout.train_test_split(spark, training_dir, str(tmp_path))
    )
    assert splits.label.to_dict() == load_complete_exams(training_dir).target.to_dict()
    for group in [splits, *(class_rows for _, class_rows in splits.groupby("label"))]:
        assert_proportion_close((group.split == "test").sum(), len(group))
    assert to_sorted_rows(read_published(spark, str(tmp_path), "split_counts")) == [
        tuple(splits.split.value_counts())
    ]

    reseeded = to_pandas_by_exam_id(
        holdout.train_test_split(spark, training_dir, seed=43)
    )
    assert_proportion_close(
        ((splits.split == "test") & (reseeded.split == "test")).sum(),
        len(splits),
        0.2 * 0.2,
    )


@pytest.mark.parametrize("job", [holdout.train_test_split, training.forest_predictions])
def test_result_is_independent_of_file_layout_and_row_order(spark, tmp_path, job):
    exams = samples.generate_random_exams(300)
    single_file_dir = samples.write_tables(tmp_path / "one", exams=exams)
    for file_index in range(4):
        multi_file_dir = samples.append_table_file(
            tmp_path / "many", "exams", exams[::-1][file_index::4]
        )
    assert_same_rows(job(spark, single_file_dir), job(spark, multi_file_dir))


@pytest.mark.parametrize(
    ("job", "most_outcomes"),
    [(training.tree_predictions, 64), (training.forest_predictions, math.inf)],
)
def test_tree_models_beat_majority_baseline_on_holdout(
    spark, training_dir, job, most_outcomes
):
    scored = to_pandas_by_exam_id(job(spark, training_dir))
    exams = load_complete_exams(training_dir)
    assert_proportion_close(len(scored), len(exams))
    assert list(scored.label) == list(exams.target[scored.index])
    assert len(np.unique(assert_valid_probabilities(scored), axis=0)) <= most_outcomes
    assert_beats_majority_baseline(scored.label, scored.prediction)


def test_scores_holdout_exams_with_unseen_categories(spark, learnable_dir):
    scored = to_pandas_by_exam_id(training.tree_predictions(spark, learnable_dir))
    exams = load_complete_exams(learnable_dir)
    splits = to_pandas_by_exam_id(holdout.train_test_split(spark, learnable_dir))
    assert list(scored.index) == list(splits.index[splits.split == "test"])
    assert not has_known_categories(
        exams.loc[scored.index], exams.drop(scored.index)
    ).all()


def test_reloaded_logistic_model_matches_maximum_likelihood_fit(
    spark, training_dir, tmp_path
):
    scored = to_pandas_by_exam_id(
        training.train_save_reload_score(spark, training_dir, str(tmp_path))
    )
    exams = load_complete_exams(training_dir)
    train = exams.drop(scored.index)
    test = exams.loc[scored.index]
    weights = fit_logistic(design_matrix(train, train), train.target.to_numpy(int), 5)
    errors = assert_valid_probabilities(scored) - softmax(
        design_matrix(test, train) @ weights
    )
    assert np.abs(errors[has_known_categories(test, train)]).mean() < 0.001
    assert_beats_majority_baseline(scored.label, scored.prediction)

    metrics = read_published(spark, str(tmp_path), "metrics").first()
    assert (metrics.n_train, metrics.n_test) == (len(train), len(test))
    assert metrics.accuracy == pytest.approx((scored.label == scored.prediction).mean())
    saved_model = Model.load(spark, f"{tmp_path}/model")
    assert saved_model.encoding.means == pytest.approx(
        train[list(NUMERIC_COLUMNS)].mean().to_dict()
    )


def test_presence_model_matches_maximum_likelihood_fit(spark, training_dir):
    scored = to_pandas_by_exam_id(training.presence_predictions(spark, training_dir))
    exams = load_complete_exams(training_dir)
    train = exams.drop(scored.index)
    test = exams.loc[scored.index]
    weights = fit_logistic(
        design_matrix(train, train), (train.target > 0).to_numpy(int), 2
    )
    errors = scored.probability - softmax(design_matrix(test, train) @ weights)[:, 1]
    assert np.abs(errors[has_known_categories(test, train)]).mean() < 0.001
    assert list(scored.label) == list(test.target > 0)
    assert list(scored.prediction) == list(scored.probability > 0.5)


def test_score_new_exams_handles_unseen_categories_and_missing_values(
    spark, awkward_dir
):
    scored = to_pandas_by_exam_id(scoring.score_new_exams(spark, awkward_dir))
    train = load_complete_exams(awkward_dir)
    intake = run_sql(
        "SELECT DISTINCT ON (exam_id) * FROM intake_exams ORDER BY exam_id", awkward_dir
    ).to_pandas()
    intake = intake.set_index("exam_id")
    missing_numeric = intake[list(NUMERIC_COLUMNS)].isna().any(axis=1)
    categories_known = has_known_categories(intake, train)
    assert list(scored.status) == list(
        np.select(
            [missing_numeric, categories_known],
            ["missing_measure", "ok"],
            "unknown_code",
        )
    )
    assert scored[missing_numeric][["prediction", "probability"]].isna().all(axis=None)
    assert_valid_probabilities(scored[~missing_numeric])

    is_ok = scored.status == "ok"
    weights = fit_logistic(design_matrix(train, train), train.target.to_numpy(int), 5)
    assert (
        np.abs(
            np.stack(scored.probability[is_ok])
            - softmax(design_matrix(intake[is_ok], train) @ weights)
        ).mean()
        < 0.001
    )


def test_released_model_scores_match_fitted_model(spark, awkward_dir, tmp_path):
    data_dir = samples.write_tables(tmp_path, **samples.make_edge_case_tables())
    assert (
        scoring.release_logistic_model(spark, data_dir, out_dir=data_dir)
        .first()
        .model_id
        == 8
    )
    model_registry = read_released_models(spark, data_dir)
    assert_same_rows(
        model_registry.where("model_id < 8"),
        read_table(spark, awkward_dir, "released_models"),
    )

    exams = holdout.read_labelled_exams(spark, awkward_dir)
    fitted_model = fit_model(exams, logistic_regression(), holdout.EXAM_KEY)
    released_scores = to_pandas_by_exam_id(
        released.score(released.with_latest_model(exams, model_registry))
    )
    fitted_scores = to_pandas_by_exam_id(fitted_model.score(exams))
    assert np.stack(released_scores.probability) == pytest.approx(
        np.stack(fitted_scores.probability), abs=1e-9
    )


def test_release_starts_at_id_one_is_idempotent_and_detects_id_collisions(
    spark, tmp_path
):
    data_dir = samples.append_table_file(
        tmp_path, "exams", samples.generate_random_exams(60)
    )
    assert [
        scoring.release_logistic_model(spark, data_dir, data_dir).first().model_id
        for _ in range(2)
    ] == [1, 1]
    samples.append_table_file(
        tmp_path, "released_models", [samples.make_released_model_row(9999)]
    )
    assert to_sorted_rows(read_released_models(spark, data_dir).select("model_id")) == [
        (1,),
        (9999,),
    ]
    samples.append_table_file(
        tmp_path, "exams", samples.generate_random_exams(5, first_id=60)
    )
    assert (
        scoring.release_logistic_model(spark, data_dir, data_dir).first().model_id
        == 10_000
    )

    samples.append_table_file(
        tmp_path, "released_models", [samples.make_released_model_row(1)]
    )
    with pytest.raises(ValueError, match="model 1 was released here"):
        read_released_models(spark, data_dir)


def test_evaluates_saved_model_without_modifying_it(
    spark, awkward_dir, learnable_dir, tmp_path
):
    intake_metrics = scoring.evaluate_saved_model(
        spark, awkward_dir, str(tmp_path)
    ).first()
    confirmed = (
        run_sql(upkeep_sql.APPEND_CONFIRMED_EXAMS, awkward_dir)
        .to_pandas()
        .query("source == 'intake'")
    )
    assert (
        intake_metrics.n
        == sum(intake_metrics.confusion)
        == len(confirmed.dropna(subset=list(NUMERIC_COLUMNS)))
    )

    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "model").rglob("*")
    }
    metrics = scoring.evaluate_model(
        spark, learnable_dir, f"{tmp_path}/model", f"{tmp_path}/other"
    ).first()
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "model").rglob("*")
    } == original_mtimes

    scored = read_published(spark, f"{tmp_path}/other", "predictions").toPandas()
    confusion = np.histogram2d(scored.label, scored.prediction, bins=range(6))[0]
    n_correct = confusion.diagonal()
    support = confusion.sum(axis=1)
    n_predicted = confusion.sum(axis=0)
    class_metrics = [
        2 * n_correct / (support + n_predicted),
        n_correct / np.maximum(n_predicted, 1),
        n_correct / support,
    ]
    auc = pairwise_auc(
        np.stack(scored.probability)[:, 1:].sum(axis=1), scored.label > 0
    )
    assert metrics[:2] == (len(scored), confusion.ravel().tolist())
    assert metrics[2:] == pytest.approx(
        (
            n_correct.sum() / len(scored),
            *np.average(class_metrics, axis=1, weights=support),
            auc,
        )
    )

    read_table(spark, awkward_dir, "exams").drop("target").write.parquet(
        f"{tmp_path}/exams.parquet"
    )
    with pytest.raises(SchemaError, match="target should be a number but is absent"):
        scoring.evaluate_model(spark, str(tmp_path), f"{tmp_path}/model")


def test_evaluation_on_empty_input_returns_null_metrics(spark, empty_dir):
    assert scoring.evaluate_saved_model(spark, empty_dir).collect() == [
        (0, [0] * 25, None, None, None, None, None)
    ]


def test_training_config_sets_test_share_and_tree_depth(spark, learnable_dir):
    scored = to_pandas_by_exam_id(
        training.tree_predictions(
            spark, learnable_dir, holdout.Tuning(test_share=0.5, tree_depth=1)
        )
    )
    assert_proportion_close(len(scored), len(load_complete_exams(learnable_dir)), 0.5)
    assert len(np.unique(np.stack(scored.probability), axis=0)) == 2


def test_retraining_encodes_categories_consistently_across_sources(spark, awkward_dir):
    columns = ", ".join(("exam_id", *CLINICAL_COLUMNS))
    sql = f"""WITH {sheets_sql.SHEET_EXAMS_CTE} SELECT {columns} FROM exams
              UNION ALL SELECT {columns} FROM sheet_exams ANTI JOIN exams USING (exam_id)"""
    exams = (
        run_sql(sql, awkward_dir)
        .to_pandas()
        .dropna()
        .query("target in [0, 1, 2, 3, 4]")
    )
    slots = (
        training.retrain_on_all_sources(spark, awkward_dir).orderBy("slot").toPandas()
    )
    assert list(slots.slot) == list(range(len(slots)))
    assert list(slots.column_name.unique()) == [
        *DEFAULT_FEATURE_SPEC.inputs,
        "intercept",
    ]

    features = []
    scaled = standardise(exams, exams).assign(intercept=1.0)
    for slot in slots.itertuples():
        is_categorical = slot.column_name in CATEGORICAL_COLUMNS
        features.append(
            exams[slot.column_name] == slot.code
            if is_categorical
            else scaled[slot.column_name]
        )
        assert slot.n_rows == (features[-1].sum() if is_categorical else len(exams))
    for name in CATEGORICAL_COLUMNS:
        assert list(slots.n_rows[slots.column_name == name]) == [
            *exams[name].value_counts(),
            0,
        ]
    features = np.column_stack(features)
    labels = exams.target.to_numpy(int)
    min_loss = log_loss(features @ fit_logistic(features, labels, 5), labels)
    assert log_loss(features @ np.stack(slots.weights), labels) < 1.005 * min_loss


def test_csv_to_model_metrics_runs_end_to_end_and_is_idempotent(
    spark, training_dir, tmp_path
):
    metrics = training.csv_to_model_metrics(spark, training_dir, str(tmp_path))
    loaded = run_sql(ingest_sql.LOAD_CSV_FILES, training_dir).to_pandas()
    valid = loaded.dropna().query("target in [0, 1, 2, 3, 4]")
    scored = read_published(spark, str(tmp_path), "test_predictions").toPandas()
    auc = pairwise_auc(
        np.stack(scored.probability)[:, 1:].sum(axis=1), scored.label > 0
    )

    n_lines = run_sql("FROM csv_lines", training_dir).num_rows
    accuracy = (scored.label == scored.prediction).mean()
    assert tuple(metrics.first()) == pytest.approx(
        (n_lines, len(loaded), len(valid), len(scored), accuracy, auc)
    )
    assert auc > 0.9
    assert_proportion_close(len(scored), len(valid))
    assert_beats_majority_baseline(scored.label, scored.prediction)
    assert read_published(spark, str(tmp_path), "confusion_matrix").count() == 5
    assert_same_rows(
        training.csv_to_model_metrics(spark, training_dir, str(tmp_path)), metrics
    )


class TestSavedModels:
    @pytest.fixture
    def exams(self, spark, awkward_dir):
        return holdout.read_labelled_exams(spark, awkward_dir)

    @pytest.fixture
    def tree(self, spark, exams, tmp_path):
        model = fit_model(exams, decision_tree(), holdout.EXAM_KEY)
        model.save(spark, str(tmp_path))
        return model

    def test_save_overwrites_previous_model_and_preserves_scores(
        self, spark, exams, tree, tmp_path
    ):
        assert_same_rows(
            Model.load(spark, str(tmp_path)).score(exams), tree.score(exams)
        )
        new_model = fit_model(exams, logistic_regression(), holdout.EXAM_KEY)
        new_model.save(spark, str(tmp_path))
        assert_same_rows(
            Model.load(spark, str(tmp_path)).score(exams), new_model.score(exams)
        )

    def test_pipeline_uses_only_builtin_mllib_stages(self, exams, tree, tmp_path):
        pipeline = PipelineModel.load(str(next(tmp_path.glob("*/pipeline"))))
        assert all(
            type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
        )
        columns = ["exam_id", "prediction"]
        assert_same_rows(
            pipeline.transform(exams).select(columns), tree.score(exams).select(columns)
        )

    def test_load_rejects_mismatched_category_encoding(self, spark, tree, tmp_path):
        encoding_path: Path = next(tmp_path.glob("*/encoding.json"))
        encoding = json.loads(encoding_path.read_text())
        encoding["codes"]["cp"].reverse()
        encoding_path.write_text(json.dumps(encoding))
        encoding_path.with_name(f".{encoding_path.name}.crc").write_bytes(b"")
        with pytest.raises(ValueError, match="don't line up"):
            Model.load(spark, str(tmp_path))

    def test_score_raises_on_missing_input_column(self, spark, tree, awkward_dir):
        with pytest.raises(SchemaError, match="chol should be a number but is absent"):
            tree.score(read_table(spark, awkward_dir, "intake_exams").drop("chol"))

    def test_load_raises_on_missing_path(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="no model"):
            Model.load(spark, str(tmp_path / "nowhere"))
