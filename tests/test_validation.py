"""Tests for cross-validation on tables above the cached tree training row threshold."""

from unittest.mock import patch

from pyspark.ml.classification import RandomForestClassifier

from auscult.models.classifiers import (
    CACHED_TREE_ROWS_SETTING,
    fit_model,
    random_forest,
)
from auscult.models.validation import out_of_fold_predictions
from auscult.plans.holdout import EXAM_KEY, read_labelled_exams
from tests.helpers import to_pandas_by_exam_id, load_complete_exams, settings


def test_large_table_out_of_fold_predictions_match_forest_trained_on_other_folds(
    spark, learnable_dir
):
    exams = read_labelled_exams(spark, learnable_dir)
    forest = random_forest(5, 3)
    with (
        settings(spark, {CACHED_TREE_ROWS_SETTING: "0"}),
        patch.object(RandomForestClassifier, "fit", side_effect=AssertionError),
    ):
        scored = to_pandas_by_exam_id(
            out_of_fold_predictions(exams, {"forest": forest}, EXAM_KEY, folds=2)
        )
        in_fold = exams.exam_id.isin(scored.index[scored.fold == 1].tolist())
        holdout_scores = to_pandas_by_exam_id(
            fit_model(exams.where(~in_fold), forest, EXAM_KEY).score(
                exams.where(in_fold)
            )
        )
    assert scored.label.to_dict() == load_complete_exams(learnable_dir).target.to_dict()
    assert list(holdout_scores.prediction) == list(scored.forest[scored.fold == 1])
