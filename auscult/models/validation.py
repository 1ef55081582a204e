"""Cross-validation that returns per-row predictions, unlike MLlib's ``CrossValidator``, which only reports a metric."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.sampling import SEED, fold_number
from auscult.models.classifiers import (
    Model,
    fit_encoded,
    fit_models,
    is_large_training_set,
    score_models,
    fit_training_encoding,
)
from auscult.models.encoding import DEFAULT_FEATURE_SPEC, Encoding
from auscult.models.layout import laid_out, spread
from auscult.runtime import checkpoint, map_concurrently

# Two random forests saturate the cores, and each holds a bootstrap sample of all rows. Lighter classifiers are mostly
# idle between iterations, so they need no limit.
_MAX_CONCURRENT_FORESTS = 2


def out_of_fold_predictions(
    df: DataFrame,
    classifiers: Mapping[str, Estimator],
    key: Sequence[str],
    folds: int,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``fold`` and ``label``, plus an out-of-fold prediction column named after each classifier.

    The feature encoding is fitted per fold to prevent data leakage. A small dataset is partitioned and cached once and
    shared by concurrent fits. On a large dataset a single fit saturates the cores, so folds run sequentially and only
    one copy of the training data is in memory at a time.
    """
    spark, n_rows = df.sparkSession, df.count()
    with_folds = df.withColumn("fold", fold_number(key, folds, seed))
    columns = ["label", *DEFAULT_FEATURE_SPEC.inputs, "fold", *key]

    def fit_and_score_fold(fold: int) -> DataFrame:
        fold_models = fit_models(
            with_folds.filter(F.col("fold") != fold), classifiers, key
        )
        return _materialise_fold_scores(
            spread(
                with_folds.filter(F.col("fold") == fold), n_rows // folds, key, columns
            ),
            fold_models,
            key,
        )

    if is_large_training_set(spark, n_rows - n_rows // folds):
        return reduce(DataFrame.unionByName, map(fit_and_score_fold, range(folds)))

    with laid_out(with_folds, n_rows, key, columns) as cached:

        def fit_fold_encoding(fold: int) -> Encoding:
            return fit_training_encoding(cached.filter(F.col("fold") != fold))

        encodings = map_concurrently(
            spark, fit_fold_encoding, range(folds), at_once=folds
        )

        def fit_fold_model(classifier: Estimator, fold: int) -> Model:
            return fit_encoded(
                cached.filter(F.col("fold") != fold), encodings[fold], classifier.copy()
            )

        models = {}
        for name, classifier in classifiers.items():
            parallelism = (
                _MAX_CONCURRENT_FORESTS
                if isinstance(classifier, RandomForestClassifier)
                else folds
            )
            models[name] = map_concurrently(
                spark, partial(fit_fold_model, classifier), range(folds), parallelism
            )

        def score_fold(fold: int) -> DataFrame:
            fold_models = {name: by_fold[fold] for name, by_fold in models.items()}
            return _materialise_fold_scores(
                cached.filter(F.col("fold") == fold), fold_models, key
            )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(spark, score_fold, range(folds), at_once=folds).values(),
        )


def _materialise_fold_scores(
    fold_df: DataFrame, models: Mapping[str, Model], key: Sequence[str]
) -> DataFrame:
    """Score a fold and checkpoint the result, so its models are not serialised with every downstream task."""
    return checkpoint(
        score_models(fold_df, models).select(*key, "fold", "label", *models)
    )
