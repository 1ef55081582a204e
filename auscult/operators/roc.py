"""ROC curves and AUC from rows with a boolean ``positive`` and a ``score`` (higher means more likely positive)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.arrays import array_sum
from auscult.operators.running import with_running_totals


def compute_roc_counts(cases_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group: at each distinct score, at or above it (``_so_far``) and in total."""
    counts_df = cases_df.groupBy(*by, "score").agg(
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
    )
    return with_running_totals(
        counts_df, by, [-F.col("score")], ["positives", "negatives"]
    )


def compute_roc_curve(cases_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve, using each distinct score as the inclusive threshold for a positive prediction."""
    return compute_roc_counts(cases_df, by).select(
        *by,
        "score",
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        F.try_divide("positives_so_far", "positives_total").alias("true_positive_rate"),
        F.try_divide("negatives_so_far", "negatives_total").alias(
            "false_positive_rate"
        ),
    )


def compute_exact_auc(cases_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the probability that a positive outscores a negative. Ties count half; null if either class is absent."""
    u_statistic = "sum(negatives * (positives_so_far - positives / 2))"
    grouped_counts = compute_roc_counts(cases_df, by).groupBy(*by)
    return grouped_counts.agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def compute_approx_auc(
    cases_df: DataFrame, by: Sequence[str], n_quantiles: int = 1_000
) -> DataFrame:
    """Approximate ``compute_exact_auc`` to within ``1.5 / n_quantiles`` in one aggregation, without sorting the scores.

    Positives and negatives are each summarised by ``n_quantiles`` evenly spaced quantiles, which are then compared.
    Unlike with fixed score bins, the error bound holds even when the scores are tightly clustered.
    """

    def approx_quantiles(condition: str) -> Column:
        midpoints = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
        return F.expr(
            f"percentile_approx(IF({condition}, score, NULL), array({midpoints}), {5 * n_quantiles})"
        )

    sketches_df = cases_df.groupBy(*by).agg(
        F.count_if("positive").alias("n_positive"),
        F.count_if(~F.col("positive")).alias("n_negative"),
        approx_quantiles("positive").alias("positives"),
        approx_quantiles("NOT positive").alias("negatives"),
    )
    concordant_or_tied = _ordered_pair_fraction("negatives", "positives", n_quantiles)
    concordant = 1 - _ordered_pair_fraction("positives", "negatives", n_quantiles)
    return sketches_df.select(
        *by,
        "n_positive",
        "n_negative",
        ((concordant + concordant_or_tied) / 2).alias("auc"),
    )


def _ordered_pair_fraction(left_col: str, right_col: str, size: int) -> Column:
    """Return the fraction of pairs, one value from each array, in which the left value is at most the right value.

    In the merged, sorted array, the position of a right value equals the number of left values less than or equal to
    it, plus the number of right values that precede it.
    """

    def tag_scores(scores_col: str, side: int) -> Column:
        return F.transform(
            scores_col,
            lambda score: F.struct(score.alias("score"), F.lit(side).alias("side")),
        )

    merged = F.sort_array(F.concat(tag_scores(left_col, 0), tag_scores(right_col, 1)))
    rank_sum = array_sum(
        F.transform(merged, lambda value, position: value["side"] * position)
    )
    return (rank_sum - size * (size - 1) // 2) / size**2


def find_operating_points(
    cases_df: DataFrame, by: Sequence[str], min_sensitivity: float
) -> DataFrame:
    """Select two score thresholds per group, identified by ``rule``. Groups missing either class are omitted.

    'balanced' maximises the sum of sensitivity and specificity (Youden's index), and 'screening' flags the fewest
    cases while still reaching ``min_sensitivity``. Ties go to the higher score.
    """
    counts_df = compute_roc_counts(cases_df, by).filter(
        "positives_total > 0 AND negatives_total > 0"
    )
    metrics_df = counts_df.selectExpr(
        *by,
        "score",
        "positives_so_far / positives_total AS sensitivity",
        "1 - negatives_so_far / negatives_total AS specificity",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision",
        # Scaling Youden's index by both totals makes it an integer, so equally good points tie exactly.
        "double(positives_so_far) * negatives_total - double(negatives_so_far) * positives_total AS merit",
    )
    point = F.struct("score", "sensitivity", "specificity", "precision")
    best_points_df = metrics_df.groupBy(*by).agg(
        F.max_by(point, F.struct("merit", "score")).alias("balanced"),
        F.max(F.when(F.col("sensitivity") >= min_sensitivity, point)).alias(
            "screening"
        ),
    )
    rules_df = best_points_df.unpivot(
        list(by), ["balanced", "screening"], "rule", "point"
    )
    return rules_df.filter("point IS NOT NULL").select(*by, "rule", "point.*")
