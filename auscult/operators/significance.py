"""Tests of association between a column and the class label, computed from moments or counts, never from raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.tails import chi_square_tail, f_tail, studentised_range_tail
from auscult.functions.weighted import weighted_comoment
from auscult.operators.frequencies import crosstab
from auscult.operators.keyed import with_group_aggregates
from auscult.operators.running import with_running_totals


def anova(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a one-way ANOVA per column and group, from moments with one row per class.

    ``f_stat`` and ``p_value`` are null if there is a single class or no within-class variance.
    """
    sums_df = moments_df.groupBy(*by, "column_name").agg(
        F.expr("count(*) - 1 AS df_between"),
        F.expr("sum(n) - count(*) AS df_within"),
        F.abs(weighted_comoment("mean", "mean", "n")).alias("ss_between"),
        F.sum("m2").alias("ss_within"),
    )
    f_stat = F.expr(
        "IF(df_between > 0 AND ss_within > 0, (ss_between / df_between) / (ss_within / df_within), NULL)"
    )
    p_value = f_tail(F.col("f_stat"), F.col("df_between"), F.col("df_within"))
    return sums_df.withColumn("f_stat", f_stat).withColumn("p_value", p_value)


def tukey_kramer(moments_df: DataFrame, label_col: str) -> DataFrame:
    """Run the Tukey-Kramer test on each pair of class means per column, adjusting for multiple comparisons."""
    class_stats = F.struct(F.col(label_col).alias("label"), "n", "mean")
    column_stats_df = moments_df.groupBy("column_name").agg(
        F.collect_list(class_stats).alias("classes"),
        F.expr("sum(n) - count(*) AS dof"),
        F.expr(
            "IF(sum(m2) > 0, sum(m2) / (sum(n) - count(*)), NULL) AS pooled_variance"
        ),
    )
    pairs_df = column_stats_df.withColumn("a", F.explode("classes")).withColumn(
        "b", F.explode("classes")
    )
    q_stat = F.expr(
        "abs(b.mean - a.mean) / sqrt(pooled_variance / 2 * (1 / a.n + 1 / b.n))"
    )
    return pairs_df.filter("a.label < b.label").select(
        "column_name",
        F.col("a.label").alias(f"{label_col}_a"),
        F.col("b.label").alias(f"{label_col}_b"),
        F.col("a.n").alias("n_a"),
        F.col("b.n").alias("n_b"),
        F.expr("b.mean - a.mean AS mean_diff"),
        q_stat.alias("q_stat"),
        studentised_range_tail(q_stat, F.size("classes"), F.col("dof")).alias(
            "p_value"
        ),
    )


def kruskal_wallis(counts_df: DataFrame, label_col: str, n_classes: int) -> DataFrame:
    """Run the Kruskal-Wallis test (ANOVA on ranks, robust to outliers) per column, from value counts by class.

    Tied values get their average rank. ``statistic`` and ``p_value`` are null for one class or a constant column.
    """
    crosstab_df = crosstab(
        counts_df, ["column_name", "value"], label_col, n_classes, weight=F.col("n")
    )
    ranked_df = with_running_totals(
        crosstab_df.withColumnRenamed("n_total", "ties"),
        ["column_name"],
        ["value"],
        ["ties"],
    )
    cells_df = ranked_df.select(
        "column_name",
        F.expr("ties_so_far - (ties + ties_total) / 2 AS above_middle"),
        F.posexplode(F.array(*(f"n_{k}" for k in range(n_classes)))).alias(
            label_col, "n"
        ),
    )
    class_sums_df = (
        cells_df.filter("n > 0")
        .groupBy("column_name", label_col)
        .agg(
            F.sum("n").alias("n"),
            F.expr("pow(sum(n * above_middle), 2) / sum(n) AS ss_between"),
            F.expr("sum(n * above_middle * above_middle) AS ss_total"),
        )
    )
    results_df = class_sums_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.expr("int(count(*) - 1) AS dof"),
        F.expr(
            "IF(count(*) > 1, (sum(n) - 1) * try_divide(sum(ss_between), sum(ss_total)), NULL) AS statistic"
        ),
    )
    return results_df.withColumn(
        "p_value", chi_square_tail(F.col("statistic"), F.col("dof"))
    )


def compute_contingency_cells(
    counts_df: DataFrame, by: Sequence[str], label_col: str, n_classes: int
) -> DataFrame:
    """Compute ``observed``, ``expected`` and the Pearson ``residual`` for each value and class present in a group.

    Combinations of value and class with an observed count of zero are included.
    """
    crosstab_df = crosstab(
        counts_df, [*by, "value"], label_col, n_classes, weight=F.col("n")
    )
    classes = range(n_classes)
    crosstab_df = with_group_aggregates(
        crosstab_df,
        by,
        n=F.sum("n_total"),
        class_sizes=F.array(*(F.sum(f"n_{k}") for k in classes)),
    )
    cells_df = crosstab_df.select(
        "*", F.posexplode("class_sizes").alias(label_col, "class_size")
    ).filter("class_size > 0")
    cells_df = cells_df.select(
        *by,
        "value",
        label_col,
        F.array(*(f"n_{k}" for k in classes))[F.col(label_col)].alias("observed"),
        F.expr("double(n_total) * class_size / n AS expected"),
    )
    return cells_df.withColumn(
        "residual", F.expr("(observed - expected) / sqrt(expected)")
    )


def chi_square(cells_df: DataFrame, by: Sequence[str], label_col: str) -> DataFrame:
    """Run Pearson's chi-square test of independence per group on the output of ``compute_contingency_cells``.

    Yates' correction is applied to 2 x 2 tables.
    """
    sums_df = cells_df.groupBy(*by).agg(
        F.sum("observed").alias("n"),
        F.count("*").alias("n_cells"),
        F.size(F.collect_set(label_col)).alias("n_classes"),
        F.expr("sum(pow(observed - expected, 2) / expected) AS plain"),
        F.expr(
            "sum(pow(greatest(0D, abs(observed - expected) - 0.5D), 2) / expected) AS corrected"
        ),
    )
    results_df = sums_df.withColumn(
        "dof", F.expr("int((n_cells DIV n_classes - 1) * (n_classes - 1))")
    ).select(
        *by,
        "n",
        "dof",
        F.expr(
            "CASE dof WHEN 0 THEN 0D WHEN 1 THEN corrected ELSE plain END AS statistic"
        ),
    )
    return results_df.withColumn(
        "p_value", chi_square_tail(F.col("statistic"), F.col("dof"))
    )
