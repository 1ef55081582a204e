"""What all training jobs share: the labelled exams, their split, the tuning, and how predictions are judged."""

import functools
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import N_CLASSES, TARGET
from auscult.functions.sampling import SEED, TEST_FRACTION, is_held_out
from auscult.models import classifiers
from auscult.models.classifiers import Model, NoTrainingRows
from auscult.models.encoding import DEFAULT_FEATURE_SPEC
from auscult.models.layout import spread
from auscult.operators.metrics import (
    compute_confusion_counts,
    explode_confusion_matrix,
    compute_overall_metrics,
)
from auscult.operators.roc import compute_exact_auc
from auscult.runtime import checkpoint, create_local_dataframe, resolve_output_folder
from auscult.sources.stored import publish_table, publish_report
from auscult.sources.tables import read_complete_exams

EXAM_KEY = ("exam_id",)
PREDICTIONS_SCHEMA = (
    "exam_id bigint, label double, prediction double, probability array<double>"
)

Job = Callable[..., DataFrame]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tuning:
    """What a training job may be told. On the command line each field is an option, such as ``--test-share``."""

    test_share: float = TEST_FRACTION
    seed: int = SEED
    tree_depth: int = classifiers.TREE_DEPTH
    forest_depth: int = classifiers.FOREST_DEPTH
    n_trees: int = classifiers.FOREST_TREES

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, not at {self.test_share}"
            )

    def tree(self) -> Estimator:
        return classifiers.decision_tree(self.tree_depth, self.seed)

    def forest(self) -> Estimator:
        return classifiers.random_forest(self.n_trees, self.forest_depth, self.seed)

    def all_classifiers(self) -> dict[str, Estimator]:
        """The candidates that are compared with each other, by name."""
        logistic = classifiers.logistic_regression()
        return {
            "logistic_regression": logistic,
            "decision_tree": self.tree(),
            "random_forest": self.forest(),
        }


DEFAULT_TRAINING_CONFIG = Tuning()


def has_valid_target() -> Column:
    """True where the target is one of the classes, which that of a typed-in or delivered row need not be."""
    return F.col(TARGET).isin(*range(N_CLASSES))


def with_severity_label(exams: DataFrame) -> DataFrame:
    """Add ``label``: the severity class."""
    return exams.withColumn("label", F.col(TARGET).cast("double"))


def with_presence_label(exams: DataFrame) -> DataFrame:
    """Add ``label``: 1 for disease of any severity, 0 for none."""
    return exams.withColumn("label", (F.col(TARGET) > 0).cast("double"))


def read_labelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete exams, labelled with their severity."""
    return with_severity_label(
        read_complete_exams(spark, data_dir).filter(has_valid_target())
    )


def split(
    rows: DataFrame,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
    key: Sequence[str] = EXAM_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Training rows and held-out rows. A row stays on its side however the table grows or is stored."""
    held_out = is_held_out(key, tuning.test_share, tuning.seed)
    return rows.filter(~held_out), rows.filter(held_out)


def fit_with_holdout(
    exams: DataFrame,
    candidates: Mapping[str, Estimator],
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
    n_classes: int = N_CLASSES,
) -> tuple[dict[str, Model], DataFrame]:
    """The candidates fitted to the training side of labelled exams, and the held-out side, ready to be scored."""
    train, test = split(exams, tuning)
    models = classifiers.fit_models(train, candidates, EXAM_KEY, n_classes=n_classes)
    has_forest = any(
        isinstance(candidate, RandomForestClassifier)
        for candidate in candidates.values()
    )
    return models, repartition_for_forests(test, models) if has_forest else test


def repartition_for_forests(exams: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Walking a forest costs far more than shuffling a row, so the exams that one scores are first spread evenly."""
    n_rows = classifiers.shared_encoding(models).n_rows
    return spread(
        exams, n_rows, EXAM_KEY, ["label", *DEFAULT_FEATURE_SPEC.inputs, *EXAM_KEY]
    )


def disease_probability() -> Column:
    """The summed ``probability`` of all classes but 0."""
    return sum(F.col("probability")[k] for k in range(1, N_CLASSES)).alias(
        "disease_probability"
    )


def evaluate_predictions(predictions: DataFrame, folder: str) -> DataFrame:
    """Report the confusion matrix of stored predictions. Returns it in one row with its metrics and the ROC-AUC."""
    confusion = checkpoint(compute_confusion_counts(predictions, [], N_CLASSES))
    publish_report(
        explode_confusion_matrix(confusion, N_CLASSES), folder, "confusion_matrix"
    )
    cases = predictions.select(
        (F.col("label") > 0).alias("positive"), disease_probability().alias("score")
    )
    roc_auc = (
        F.lit(compute_exact_auc(cases, []).first().auc).cast("double").alias("roc_auc")
    )
    figures = ["accuracy", "f1", "weighted_precision", "weighted_recall"]
    return compute_overall_metrics(confusion).select(
        "n", "confusion", *figures, roc_auc
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Store which complete exams are for training (80%) and which are held out, and report how many that makes."""
    folder = resolve_output_folder(spark, out_dir)
    tuning = Tuning(test_share, seed)
    side = F.when(
        is_held_out(EXAM_KEY, tuning.test_share, tuning.seed), "test"
    ).otherwise("train")
    sides = publish_table(
        read_labelled_exams(spark, data_dir).select(
            "exam_id", "label", side.alias("split")
        ),
        folder,
        "split",
    )
    sizes = (
        F.count_if(F.col("split") == name).alias(f"n_{name}")
        for name in ("train", "test")
    )
    publish_report(sides.agg(*sizes), folder, "split_counts")
    return sides


def empty_if_untrainable(schema: str) -> Callable[[Job], Job]:
    """Let a job that finds no training rows warn and return no rows of ``schema``. An older saved model stays."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NoTrainingRows as reason:
                log.warning("%s fitted no model: %s", job.__name__, reason)
                return create_local_dataframe(spark, [], schema)

        return run

    return decorate


JOBS = (train_test_split,)
