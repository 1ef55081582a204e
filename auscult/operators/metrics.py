"""Classification metrics computed from ``label`` and ``prediction`` columns.

A single scan aggregates the predictions into a ``confusion`` array per group: the confusion matrix flattened by label
and then by prediction. Accuracy, precision, recall, F1 and their confidence intervals are derived from that array.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.arrays import array_sum
from auscult.functions.sampling import SEED


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[Column | str], n_classes: int
) -> DataFrame:
    """Compute each group's confusion matrix as a flat ``confusion`` array of ``n_classes ** 2`` counts."""
    cell_counts = ", ".join(f"count_if(_cell = {cell})" for cell in range(n_classes**2))
    indexed = predictions.withColumn(
        "_cell", F.expr(f"int(label * {n_classes} + prediction)")
    )
    return indexed.groupBy(*by).agg(F.expr(f"array({cell_counts}) AS confusion"))


def _confusion_matrix_expr() -> Column:
    """Reshape the flat ``confusion`` array into one array per true class."""
    n_classes = F.sqrt(F.size("confusion")).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n_classes - 1),
        lambda label: F.slice("confusion", label * n_classes + 1, n_classes),
    )


def explode_confusion_matrix(confusion: DataFrame, n_classes: int) -> DataFrame:
    """Explode each confusion array into one row per true ``label`` and one column per predicted class."""
    exploded = confusion.select(
        "*", F.posexplode(_confusion_matrix_expr()).alias("label", "_row")
    )
    return exploded.withColumns(
        {f"predicted_{k}": F.col("_row")[k] for k in range(n_classes)}
    ).drop("confusion", "_row")


def _with_class_metrics(confusion: DataFrame) -> DataFrame:
    """Add a ``_classes`` array of per-class counts and metrics. Undefined metrics default to 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    def build_class_metrics(class_row: Column, label: Column) -> Column:
        n_true = array_sum(class_row)
        n_correct = class_row[label]
        n_predicted = array_sum(F.transform("_matrix", lambda row: row[label]))
        return F.struct(
            label.alias("label"),
            n_true.alias("n_true"),
            n_predicted.alias("n_predicted"),
            n_correct.alias("n_correct"),
            safe_divide(n_correct, n_predicted).alias("precision"),
            safe_divide(n_correct, n_true).alias("recall"),
            safe_divide(2 * n_correct, n_true + n_predicted).alias("f1"),
        )

    matrices = confusion.withColumn("_matrix", _confusion_matrix_expr())
    return matrices.withColumn(
        "_classes", F.transform("_matrix", build_class_metrics)
    ).drop("_matrix")


def compute_class_metrics(confusion: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every class present in a group's labels or predictions."""
    class_metrics = (
        _with_class_metrics(confusion)
        .select("*", F.inline("_classes"))
        .drop("confusion", "_classes")
    )
    return class_metrics.where("n_true + n_predicted > 0")


def compute_overall_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy`` and support-weighted F1, precision and recall. The metrics are null for empty groups."""

    def weighted_average(metric: str) -> Column:
        return F.try_divide(
            array_sum(
                F.transform("_classes", lambda stats: stats["n_true"] * stats[metric]),
                "double",
            ),
            "n",
        )

    # Support-weighted recall is equal to accuracy.
    accuracy = F.try_divide(array_sum("_classes.n_correct"), "n")
    metrics = {
        "accuracy": accuracy,
        "f1": weighted_average("f1"),
        "weighted_precision": weighted_average("precision"),
        "weighted_recall": accuracy,
    }
    return (
        _with_class_metrics(confusion)
        .withColumn("n", array_sum("_classes.n_true"))
        .withColumns(metrics)
        .drop("_classes")
    )


def rank_models(confusion: DataFrame) -> DataFrame:
    """Compute overall metrics and each model's rank, ``place``, by descending accuracy, breaking ties by name.

    Expects one row per ``model_name``.
    """
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), "model_name"))
    return compute_overall_metrics(confusion).withColumn("place", rank)


def compute_bootstrap_intervals(
    confusion: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 4_000,
    seed: int = SEED,
) -> DataFrame:
    """Add percentile bootstrap confidence intervals for accuracy and weighted F1.

    Resampling ``n`` rows with replacement gives multinomially distributed confusion counts, so the counts are sampled
    directly and the cost is independent of ``n``.
    """
    bound_columns = ["accuracy_low", "accuracy_high", "f1_low", "f1_high"]

    def bootstrap_bounds(counts: np.ndarray) -> np.ndarray:
        n = counts.sum()
        n_classes = int(np.sqrt(len(counts)))
        samples = (
            np.random.default_rng(seed)
            .multinomial(n, counts / n, n_resamples)
            .reshape(-1, n_classes, n_classes)
        )
        n_correct = samples.diagonal(axis1=1, axis2=2)
        n_true = samples.sum(axis=2)
        n_predicted = samples.sum(axis=1)
        accuracy = n_correct.sum(axis=1) / n
        f1 = (2 * n_correct / np.maximum(n_true + n_predicted, 1) * n_true).sum(
            axis=1
        ) / n
        return np.quantile(
            [accuracy, f1],
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            axis=1,
        ).T.ravel()

    @F.pandas_udf(", ".join(f"{name} double" for name in bound_columns))
    def bootstrap_udf(matrices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(bootstrap_bounds, matrices), columns=bound_columns)

    return confusion.withColumn("_bounds", bootstrap_udf("confusion")).select(
        *confusion.columns, "_bounds.*"
    )


def compute_calibration(
    predictions: DataFrame, by: Sequence[str], confidence: Column, n_bins: int = 10
) -> DataFrame:
    """Compute the calibration curve: mean confidence and observed accuracy per group and confidence bin."""
    bin_index = F.least(F.floor(n_bins * confidence), F.lit(n_bins - 1)).cast("int")
    return predictions.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg(confidence).alias("mean_confidence"),
        F.expr("count_if(prediction = label) / count(*) AS accuracy"),
    )


def compute_ordinal_errors(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise the magnitude and direction of prediction errors for ordinal classes, where 0 is the negative class.

    ``kappa`` is quadratic weighted Cohen's kappa: 1 for perfect agreement, 0 for chance agreement, and null if all
    labels and predictions have the same value.
    """
    expected_disagreement = "var_pop(label) + var_pop(prediction) + pow(avg(error), 2)"
    grouped = predictions.withColumn(
        "error", F.col("prediction") - F.col("label")
    ).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n"),
        F.expr("count_if(abs(error) = 1) AS n_one_off"),
        F.expr("count_if(abs(error) > 1) AS n_further_off"),
        F.expr("count_if(label > 0 AND prediction = 0) AS n_missed"),
        F.expr("count_if(label = 0 AND prediction > 0) AS n_false_alarms"),
        F.expr("avg(error) AS mean_error"),
        F.expr("avg(abs(error)) AS mean_absolute_error"),
        F.expr(f"1 - try_divide(avg(error * error), {expected_disagreement}) AS kappa"),
    )
