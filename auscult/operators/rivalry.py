"""Compare classifiers using rows with ``model_name``, ``label`` and ``prediction``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.tails import chi_square_tail


def get_best_model_per_group(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's most accurate model and the runner-up's accuracy. Break ties by most rows, then by name."""
    accuracy_df = predictions_df.groupBy(*by, "model_name").agg(
        F.count("*").alias("n"),
        F.expr("count_if(prediction = label) / count(*) AS accuracy"),
    )
    ranking_struct = (
        "struct(-accuracy AS first_by, -n AS then_by, model_name, n, accuracy)"
    )
    ranked_df = accuracy_df.groupBy(*by).agg(
        F.expr(f"array_sort(collect_list({ranking_struct})) AS ranking")
    )
    return ranked_df.select(
        *by,
        F.size("ranking").alias("n_models"),
        *(
            F.col("ranking")[0][name].alias(name)
            for name in ("model_name", "n", "accuracy")
        ),
        F.get("ranking", 1)["accuracy"].alias("runner_up_accuracy"),
    )


def mcnemar(predictions_df: DataFrame, case_col: str) -> DataFrame:
    """Run McNemar's test for each pair of models on the cases that both scored. Duplicate rows count once.

    Each case is reduced to an outcome pattern: which models scored it and which were correct. Cases are counted by
    pattern before models are paired, so pairing processes a few hundred patterns instead of every case.
    """
    outcome_struct = "struct(model_name, prediction = label AS is_right)"
    cases_df = predictions_df.groupBy(case_col).agg(
        F.expr(f"sort_array(collect_set({outcome_struct})) AS verdicts")
    )
    patterns_df = cases_df.groupBy("verdicts").agg(F.count("*").alias("cases"))
    pairs_df = patterns_df.withColumn("a", F.explode("verdicts")).withColumn(
        "b", F.explode("verdicts")
    )
    contingency_df = (
        pairs_df.filter("a.model_name < b.model_name")
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum("cases").alias("n"),
            F.expr("sum(IF(a.is_right AND b.is_right, cases, 0)) AS both_right"),
            F.expr("sum(IF(a.is_right AND NOT b.is_right, cases, 0)) AS only_a_right"),
            F.expr("sum(IF(NOT a.is_right AND b.is_right, cases, 0)) AS only_b_right"),
            F.expr(
                "sum(IF(NOT a.is_right AND NOT b.is_right, cases, 0)) AS both_wrong"
            ),
        )
    )
    statistic = F.expr(
        "pow(only_a_right - only_b_right, 2) / greatest(only_a_right + only_b_right, 1)"
    )
    return contingency_df.withColumns(
        {"statistic": statistic, "p_value": chi_square_tail(statistic, F.lit(1))}
    )
