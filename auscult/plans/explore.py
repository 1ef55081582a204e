"""Run the full exploratory data analysis as a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_COLUMNS, N_CLASSES, TARGET
from auscult.functions.missing import is_complete
from auscult.operators.boxplot import boxplot_stats
from auscult.operators.correlation import compute_correlations, to_symmetric_matrix
from auscult.operators.frequencies import compute_histogram, value_counts
from auscult.operators.gaps import count_missing_values
from auscult.operators.moments import (
    compute_column_moments,
    summarise_moments,
    merge_moments,
)
from auscult.operators.schema import validate_numeric_columns
from auscult.operators.significance import anova, chi_square, compute_contingency_cells
from auscult.plans.insight import top_ten_column_importances
from auscult.plans.profile import BOX_COLUMNS, compute_age_density
from auscult.runtime import checkpoint, resolve_output_folder, map_concurrently
from auscult.sources.stored import publish_table
from auscult.sources.tables import read_table


def _filter_summary(summary_df: DataFrame, *columns: str) -> DataFrame:
    return summary_df.filter(F.col("column_name").isin(*columns))


def explore_exams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ten tables of exam profiles, plot data, significance tests and importances, and return an overview.

    Seven of the tables derive from just two summaries of the exams: moments and value counts per class.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    exams_df = validate_numeric_columns(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    )
    complete_df = exams_df.filter(is_complete(CLINICAL_COLUMNS))
    moments_df = checkpoint(
        compute_column_moments(complete_df, CLINICAL_COLUMNS, [TARGET])
    )
    counts_df = checkpoint(
        value_counts(complete_df, ["age", "sex", *BOX_COLUMNS], [TARGET])
    )
    sex_cells_df = compute_contingency_cells(
        _filter_summary(counts_df, "sex"), ["column_name"], TARGET, N_CLASSES
    )

    analyses = {
        "column_importances": lambda: top_ten_column_importances(spark, data_dir),
        "missing_counts": lambda: count_missing_values(exams_df, CLINICAL_COLUMNS),
        "summary_stats": lambda: summarise_moments(merge_moments(moments_df)),
        "class_means": lambda: moments_df.select(TARGET, "column_name", "n", "mean"),
        "age_histogram": lambda: compute_histogram(
            _filter_summary(counts_df, "age")
        ).drop("column_name"),
        "age_density": lambda: compute_age_density(_filter_summary(counts_df, "age")),
        "box_stats": lambda: boxplot_stats(
            _filter_summary(counts_df, *BOX_COLUMNS), [TARGET]
        ),
        "correlation_matrix": lambda: to_symmetric_matrix(
            compute_correlations(complete_df, CLINICAL_COLUMNS)
        ),
        "age_anova": lambda: anova(_filter_summary(moments_df, "age")),
        "sex_chi_square": lambda: chi_square(sex_cells_df, ["column_name"], TARGET),
    }
    tables = map_concurrently(
        spark, lambda name: publish_table(analyses[name](), output_dir, name), analyses
    )
    return _build_overview(tables)


def _build_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Build one row per clinical column from the published tables, so the overview is always consistent with them."""
    missing_df = _filter_summary(tables["missing_counts"], *CLINICAL_COLUMNS).select(
        "column_name", "n_missing"
    )
    target_corr_df = tables["correlation_matrix"].filter(F.col("column_b") == TARGET)
    class_means = (
        F.max(F.when(F.col(TARGET) == k, F.col("mean"))).alias(f"mean_{k}")
        for k in range(N_CLASSES)
    )
    return (
        missing_df.join(tables["summary_stats"], "column_name", "left")
        .join(
            target_corr_df.selectExpr("column_a AS column_name", "r AS r_target"),
            "column_name",
            "left",
        )
        .join(
            tables["class_means"].groupBy("column_name").agg(*class_means),
            "column_name",
            "left",
        )
        .fillna({"n": 0})
    )


JOBS = (explore_exams,)
