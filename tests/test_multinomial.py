"""Tests for the Newton solver used to fit logistic regressions on large tables."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from auscult.models import multinomial
from auscult.models.classifiers import (
    CACHED_TREE_ROWS_SETTING,
    Model,
    feature_stages,
    fit_model,
    logistic_regression,
)
from auscult.models.encoding import Encoding, FeatureSpec
from auscult.plans import holdout
from auscult.sources.tables import read_intake_exams
from tests.helpers import to_pandas_by_exam_id, settings


def fit_without_caching(exams):
    with (
        settings(exams.sparkSession, {CACHED_TREE_ROWS_SETTING: "0"}),
        patch.object(
            LogisticRegression,
            "fit",
            side_effect=AssertionError("the rows were cached for MLlib"),
        ),
    ):
        return fit_model(exams, logistic_regression().setMaxIter(12), holdout.EXAM_KEY)


def predict_probabilities(model, exams):
    return np.stack(to_pandas_by_exam_id(model.score(exams)).probability.dropna())


def test_converges_to_mllib_solution_within_twelve_iterations(
    spark, medium_dir, tmp_path
):
    # Use some synthetic labels: the likelihood has a maximum only if every class occurs with every category value.
    label = F.expr("IF(pmod(xxhash64(exam_id), 3) = 0, pmod(hash(exam_id), 5), label)")
    exams = holdout.read_labelled_exams(spark, medium_dir).withColumn("label", label)
    for name in ("cp", "thal", "slope"):
        frequent_values = [
            row[name]
            for row in exams.groupBy(name).count().where("count > 200").collect()
        ]
        exams = exams.where(F.col(name).isin(frequent_values))
    mllib_model = fit_model(
        exams, logistic_regression().setTol(1e-12), holdout.EXAM_KEY
    )
    fit_without_caching(exams).save(spark, str(tmp_path))
    newton_model = Model.load(spark, str(tmp_path))
    intake = read_intake_exams(spark, medium_dir)
    for df in (intake, intake.withColumn("thal", F.lit(99))):
        assert (
            np.abs(
                predict_probabilities(newton_model, df)
                - predict_probabilities(mllib_model, df)
            ).max()
            < 1e-3
        )


def test_weights_are_finite_with_constant_features_missing_classes_and_separable_labels(
    spark, learnable_dir
):
    exams = holdout.read_labelled_exams(spark, learnable_dir)
    exams = exams.withColumns(
        {
            "chol": F.lit(200.0),
            "slope": F.lit(1),
            "label": (F.col("cp") == 2).cast("double"),
        }
    )
    model = fit_without_caching(exams)
    assert np.isfinite(model.classifier.coefficientMatrix.toArray()).all()
    assert (
        model.score(exams)
        .where("size(probability) = 5 AND probability[int(label)] > 0.99")
        .count()
        == exams.count()
    )


def test_regularised_regression_falls_back_to_mllib(spark, learnable_dir):
    estimator = logistic_regression().setRegParam(0.1).setMaxIter(2)
    with settings(spark, {CACHED_TREE_ROWS_SETTING: "0"}):
        model = fit_model(
            holdout.read_labelled_exams(spark, learnable_dir),
            estimator,
            holdout.EXAM_KEY,
        )
    assert model.classifier.hasSummary


@pytest.fixture
def mixed_codes(spark):
    """Return 5,000 rows in three classes, cycling through six combinations of category values."""
    columns = (
        "id % 2 AS a",
        "id % 3 AS b",
        "sin(id) AS x",
        "sqrt(id) AS y",
        "double(pmod(hash(id), 3)) AS label",
    )
    return spark.range(5_000, numPartitions=1).selectExpr(*columns)


def test_one_hot_encodes_per_category_combination_not_per_row(mixed_codes):
    encoding = Encoding.learn(mixed_codes, FeatureSpec(("a", "b"), ("x", "y")))
    blocks = multinomial._pack_blocks(mixed_codes, encoding, 3).toArrow().to_batches()
    chunks = list(multinomial._unpack_blocks(blocks, encoding))
    assert sum(len(chunk.labels) for chunk in chunks) == 5_000
    assert sum(chunk.shared.shape[1] for chunk in chunks) < 6 + len(chunks)


@pytest.mark.parametrize(
    "categories, measures",
    [(("a", "b"), ("x", "y")), ((), ("x", "y")), (("a", "b"), ())],
)
def test_block_loss_stats_match_dense_computation(
    spark, mixed_codes, categories, measures
):
    encoding = Encoding.learn(mixed_codes, FeatureSpec(categories, measures))
    rows = (
        PipelineModel(feature_stages(spark, encoding))
        .transform(mixed_codes)
        .select("label", "features")
        .collect()
    )
    features = np.array([[*row.features.toArray(), 1] for row in rows])
    one_hot_labels = np.eye(3)[[int(row.label) for row in rows]]
    weights = np.random.default_rng(0).normal(size=(3, features.shape[1]))
    exp_logits = np.exp(features @ weights.T)
    probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    covariances = probabilities[:, :, None] * (np.eye(3) - probabilities[:, None, :])

    stats = multinomial._aggregate_loss_stats(
        multinomial._pack_blocks(mixed_codes, encoding, 3), encoding, weights
    )
    assert stats.loss == pytest.approx(
        -(one_hot_labels * np.log(probabilities)).sum() / len(rows), abs=1e-12
    )
    assert stats.gradient == pytest.approx(
        (probabilities - one_hot_labels).T @ features / len(rows), abs=1e-12
    )
    hessian = np.einsum("nkl,ni,nj->kilj", covariances, features, features) / len(rows)
    assert stats.curvature == pytest.approx(hessian, abs=1e-12)
