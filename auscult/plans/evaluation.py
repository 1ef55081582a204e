"""Evaluate classifiers from their logged predictions. Duplicate log rows count once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.clinical import N_CLASSES
from auscult.functions.dates import utc_month
from auscult.operators import metrics, roc
from auscult.operators.rivalry import get_best_model_per_group, mcnemar
from auscult.sources.tables import read_table

SCREENING_SENSITIVITY = 0.95

_HAS_LABEL_AND_PREDICTION = "label IS NOT NULL AND prediction IS NOT NULL"

# A null or NaN among the probabilities makes their sum fail the comparison.
_PROBABILITY_SUM = " + ".join(f"get(probability, {k})" for k in range(N_CLASSES))
_HAS_LABEL_AND_PROBABILITIES = f"label IS NOT NULL AND size(probability) = {N_CLASSES} AND {_PROBABILITY_SUM} < double('inf')"


def _read_deduplicated_cases(
    spark: SparkSession, data_dir: str, usable: str, *columns: Column | str
) -> DataFrame:
    """Read and deduplicate score log rows matching ``usable``, shuffling only the case, model and ``columns``."""
    return (
        read_table(spark, data_dir, "score_log")
        .filter(usable)
        .select("case_id", "model_name", *columns)
        .distinct()
    )


def _compute_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    cases_df = _read_deduplicated_cases(
        spark, data_dir, _HAS_LABEL_AND_PREDICTION, "label", "prediction"
    )
    return metrics.compute_confusion_counts(cases_df, ["model_name"], N_CLASSES)


def _read_presence_cases(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    """Read cases with a binary label for disease presence.

    The score is ``-P(class 0)``, because ``1 - P(class 0)`` would round close probabilities to the same value.
    """
    positive = F.expr("label > 0 AS positive")
    score = F.expr("-probability[0] AS score")
    return _read_deduplicated_cases(
        spark, data_dir, _HAS_LABEL_AND_PROBABILITIES, positive, score, *columns
    )


def _with_threshold(points_df: DataFrame) -> DataFrame:
    """Convert the ``_read_presence_cases`` score back to the class 0 probability at or below which a case is flagged."""
    return points_df.withColumn("score", 0.0 - F.col("score")).withColumnRenamed(
        "score", "threshold"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifiers by accuracy and report their weighted F1, precision and recall."""
    return metrics.rank_models(_compute_model_confusion(spark, data_dir)).drop(
        "confusion"
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix, with true classes as rows and predicted classes as columns."""
    return metrics.explode_confusion_matrix(
        _compute_model_confusion(spark, data_dir), N_CLASSES
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per classifier and severity class."""
    return metrics.compute_class_metrics(_compute_model_confusion(spark, data_dir))


def severity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each classifier's ordinal errors by magnitude (in severity classes) and direction."""
    return metrics.compute_ordinal_errors(
        _read_deduplicated_cases(
            spark, data_dir, _HAS_LABEL_AND_PREDICTION, "label", "prediction"
        ),
        ["model_name"],
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each classifier's accuracy and weighted F1."""
    intervals_df = metrics.compute_bootstrap_intervals(
        metrics.compute_overall_metrics(_compute_model_confusion(spark, data_dir))
    )
    return intervals_df.select(
        "model_name",
        "n",
        "accuracy",
        "accuracy_low",
        "accuracy_high",
        "f1",
        "f1_low",
        "f1_high",
    )


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's monthly metrics, along with its accuracy in the previous calendar month."""
    cases_df = _read_deduplicated_cases(
        spark,
        data_dir,
        _HAS_LABEL_AND_PREDICTION,
        "label",
        "prediction",
        utc_month("scored_at").alias("month"),
    )
    monthly_df = metrics.compute_overall_metrics(
        metrics.compute_confusion_counts(cases_df, ["model_name", "month"], N_CLASSES)
    )
    window = Window.partitionBy("model_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    previous_accuracy = F.when(is_consecutive_month, F.lag("accuracy").over(window))
    return monthly_df.drop("confusion").withColumn(
        "previous_accuracy", previous_accuracy
    )


def site_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate classifier for each site, along with the runner-up's accuracy."""
    best_df = get_best_model_per_group(
        _read_deduplicated_cases(
            spark, data_dir, _HAS_LABEL_AND_PREDICTION, "label", "prediction", "site_id"
        ),
        ["site_id"],
    )
    return (
        read_table(spark, data_dir, "sites")
        .select("site_id", "site_name")
        .join(best_df, "site_id", "right")
    )


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of classifiers on the cases that both scored."""
    return mcnemar(
        read_table(spark, data_dir, "score_log").filter(_HAS_LABEL_AND_PREDICTION),
        "case_id",
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted-class probability with its observed accuracy in ten bins."""
    confidence = F.expr("probability[prediction] AS confidence")
    cases_df = _read_deduplicated_cases(
        spark,
        data_dir,
        f"{_HAS_LABEL_AND_PREDICTION} AND {_HAS_LABEL_AND_PROBABILITIES}",
        "label",
        "prediction",
        confidence,
    )
    return metrics.compute_calibration(cases_df, ["model_name"], F.col("confidence"))


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per classifier and class."""
    cases_df = _read_deduplicated_cases(
        spark,
        data_dir,
        _HAS_LABEL_AND_PROBABILITIES,
        F.col("label").alias("truth"),
        "probability",
    )
    per_class_df = cases_df.select(
        "model_name", "truth", F.posexplode("probability").alias("label", "score")
    )
    return roc.compute_exact_auc(
        per_class_df.withColumn("positive", F.expr("truth = label")),
        ["model_name", "label"],
    )


def presence_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full ROC curve for disease presence, flagging cases with P(class 0) <= threshold."""
    return _with_threshold(
        roc.compute_roc_curve(_read_presence_cases(spark, data_dir), ["model_name"])
    )


def presence_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two thresholds per ROC curve: balanced (maximum Youden's index) and screening (95% sensitivity)."""
    cases_df = _read_presence_cases(spark, data_dir)
    return _with_threshold(
        roc.find_operating_points(cases_df, ["model_name"], SCREENING_SENSITIVITY)
    )


def approx_presence_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's monthly ROC AUC for disease presence to within 0.002."""
    cases_df = _read_presence_cases(
        spark, data_dir, utc_month("scored_at").alias("month")
    )
    auc_df = roc.compute_approx_auc(cases_df, ["model_name", "month"])
    return auc_df.withColumnsRenamed(
        {"n_positive": "n_diseased", "n_negative": "n_healthy"}
    )


JOBS = (
    model_leaderboard,
    confusion_matrices,
    per_class_metrics,
    severity_errors,
    metric_confidence_intervals,
    monthly_model_metrics,
    site_best_model,
    paired_model_test,
    confidence_calibration,
    auc_one_vs_rest,
    presence_roc_curve,
    presence_thresholds,
    approx_presence_auc,
)
