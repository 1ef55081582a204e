"""Test the histogram-based tree and forest training used for large tables."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from auscult.models import counted_trees
from auscult.models.classifiers import (
    CACHED_TREE_ROWS_SETTING,
    Model,
    decision_tree,
    fit_model,
    random_forest,
)
from auscult.plans import holdout, selection
from auscult.sources.tables import read_intake_exams
from tests.helpers import assert_same_rows, to_pandas_by_exam_id, settings


@pytest.fixture
def as_if_large(spark):
    """Treat every table as large, and fail if a job falls back to MLlib tree training, which caches the rows."""
    patch_kwargs = {"side_effect": AssertionError("the rows were cached for MLlib")}
    with (
        settings(spark, {CACHED_TREE_ROWS_SETTING: "0"}),
        patch.object(RandomForestClassifier, "fit", **patch_kwargs),
        patch.object(DecisionTreeClassifier, "fit", **patch_kwargs),
    ):
        yield


def test_histogram_tree_matches_mllib(spark, learnable_dir):
    exams = holdout.read_labelled_exams(spark, learnable_dir)
    mllib_model = fit_model(exams, decision_tree(4), holdout.EXAM_KEY)
    with settings(spark, {CACHED_TREE_ROWS_SETTING: "0"}):
        histogram_model = fit_model(exams, decision_tree(4), holdout.EXAM_KEY)
    assert histogram_model.classifier.numNodes == mllib_model.classifier.numNodes
    for get_values in (
        lambda model: np.stack(to_pandas_by_exam_id(model.score(exams)).probability),
        lambda model: model.classifier.featureImportances.toArray(),
    ):
        assert get_values(histogram_model) == pytest.approx(
            get_values(mllib_model), abs=1e-12
        )


def test_histogram_fit_supports_defaults_but_not_entropy(spark):
    assert counted_trees.supports_histogram_fit(
        random_forest()
    ) and counted_trees.supports_histogram_fit(decision_tree())
    assert not counted_trees.supports_histogram_fit(
        random_forest().setImpurity("entropy")
    )


def test_grid_search_trains_only_largest_forest(
    spark, learnable_dir, tmp_path, as_if_large
):
    with patch.object(
        counted_trees, "_best_splits", wraps=counted_trees._best_splits
    ) as best_splits_spy:
        results = selection.tune_and_save_forest(
            spark, learnable_dir, str(tmp_path), tree_counts=[5, 2], depths=[1, 3]
        )
    assert best_splits_spy.call_count == 3
    results = results.toPandas()
    assert (
        results.n_leaves <= results.n_trees * 2**results.max_depth
    ).all() and results.n_leaves.is_unique

    best = results[results.is_best].iloc[0]
    saved = Model.load(spark, f"{tmp_path}/model").classifier
    assert (saved.getNumTrees, saved.getMaxDepth()) == (best.n_trees, best.max_depth)
    assert best.n_leaves == saved.toDebugString.count("Predict:")


def test_tree_and_forest_share_binned_rows(spark, learnable_dir, as_if_large):
    exams = holdout.read_labelled_exams(spark, learnable_dir)
    with patch.object(
        counted_trees, "_binned", wraps=counted_trees._binned
    ) as binned_spy:
        models, _ = holdout.fit_with_holdout(
            exams, {"tree": decision_tree(2), "forest": random_forest(3, 2)}
        )
    assert binned_spy.call_count == 1
    standalone_forest = fit_model(
        holdout.split(exams)[0], random_forest(3, 2), holdout.EXAM_KEY
    )
    assert (
        models["forest"].classifier.featureImportances
        == standalone_forest.classifier.featureImportances
    )


def test_forest_batch_scoring_matches_mllib(spark, learnable_dir, awkward_dir):
    model = fit_model(
        holdout.read_labelled_exams(spark, learnable_dir),
        random_forest(7, 5),
        holdout.EXAM_KEY,
    )
    intake = read_intake_exams(spark, awkward_dir)
    mllib_scores = model.score(intake, with_status=True).toArrow()
    assert set(mllib_scores["status"].to_pylist()) == {
        "ok",
        "unknown_code",
        "missing_measure",
    }
    with settings(spark, {CACHED_TREE_ROWS_SETTING: "0"}):
        assert_same_rows(model.score(intake, with_status=True), mllib_scores)
