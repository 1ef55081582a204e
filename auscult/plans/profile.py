"""Data profiling jobs for the complete exams: summary statistics, histograms, density curves and box plots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_COLUMNS, FEATURE_COLUMNS, NUMERIC_COLUMNS, TARGET
from auscult.operators import boxplot
from auscult.operators.density import compute_binned_kde, compute_kde
from auscult.operators.frequencies import (
    DEFAULT_BINS,
    compute_histogram,
    compute_rates,
    compute_proportions,
    value_counts,
)
from auscult.operators.moments import (
    compute_column_moments,
    summarise_moments,
    compute_group_means,
)
from auscult.runtime import checkpoint
from auscult.sources.tables import read_complete_exams, read_table

BOX_COLUMNS = ("trestbps", "chol", "thalach")
AGE_BAND_YEARS = 10


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of every clinical column, to two decimals."""
    summary = summarise_moments(
        compute_column_moments(read_complete_exams(spark, data_dir), CLINICAL_COLUMNS)
    )
    return summary.withColumns(
        {
            name: F.round(name, 2)
            for name in ("mean", "stddev", "min_value", "max_value")
        }
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each observed severity class."""
    return compute_proportions(read_complete_exams(spark, data_dir), [TARGET])


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every feature column in each severity class."""
    return compute_group_means(
        read_complete_exams(spark, data_dir), FEATURE_COLUMNS, [TARGET]
    )


def disease_rates_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by ten-year age band and sex, with a 95% confidence interval.

    This complements the age histogram, which counts exams regardless of diagnosis.
    """
    age_band = (F.col("age") - F.pmod("age", F.lit(AGE_BAND_YEARS))).alias("age_from")
    rates = compute_rates(
        read_complete_exams(spark, data_dir), [age_band, "sex"], F.col(TARGET) > 0
    )
    return rates.withColumnRenamed("n_hits", "n_diseased")


def area_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up class counts and numeric column means by site, by area and overall.

    Exams are pre-aggregated per site, so only the aggregates are joined to the sites table and rolled up.
    """
    site_totals = (
        read_complete_exams(spark, data_dir)
        .groupBy("site_id", TARGET)
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in NUMERIC_COLUMNS),
        )
        .join(
            read_table(spark, data_dir, "sites").select("site_id", "area"),
            "site_id",
            "left",
        )
    )
    location_columns = ["area", "site_id"]
    level = (
        F.when(F.grouping("area") == 1, "all")
        .when(F.grouping("site_id") == 1, "area")
        .otherwise("site")
    )
    rollup = site_totals.groupingSets(
        [[*location_columns, TARGET], ["area", TARGET], [TARGET]],
        *location_columns,
        TARGET,
    ).agg(
        level.alias("level"),
        F.sum("n").alias("n"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in NUMERIC_COLUMNS),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("level", *location_columns))
    return rollup.select(
        "level", *location_columns, TARGET, "n", share.alias("share"), *NUMERIC_COLUMNS
    )


def _compute_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(value_counts(read_complete_exams(spark, data_dir), ["age"]))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams in 20 equal-width age bins."""
    return compute_histogram(_compute_age_counts(spark, data_dir)).drop("column_name")


def compute_age_density(age_counts: DataFrame) -> DataFrame:
    """Compute the kernel density estimate of age, with ``scaled_count`` for overlaying it on the histogram."""
    curve = compute_kde(age_counts)
    return curve.selectExpr(
        "point",
        "value AS age",
        "density",
        f"density * n * (hi - lo) / {DEFAULT_BINS} AS scaled_count",
    )


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate of age at 200 grid points."""
    return compute_age_density(_compute_age_counts(spark, data_dir))


def approx_class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curve of every numeric column within each severity class."""
    curves = compute_binned_kde(
        read_complete_exams(spark, data_dir), NUMERIC_COLUMNS, [TARGET]
    )
    return curves.select("column_name", TARGET, "point", "value", "density")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for blood pressure, cholesterol and maximum heart rate per severity class."""
    return boxplot.boxplot_stats(
        value_counts(read_complete_exams(spark, data_dir), BOX_COLUMNS, [TARGET]),
        [TARGET],
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exams whose blood pressure, cholesterol or maximum heart rate is an outlier within their severity class."""
    return boxplot.find_outliers(
        read_complete_exams(spark, data_dir), BOX_COLUMNS, [TARGET], keep=["exam_id"]
    )


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of every numeric column per site and class, within a relative rank error of 0.001."""
    return boxplot.approx_quartiles(
        read_complete_exams(spark, data_dir), NUMERIC_COLUMNS, ["site_id", TARGET]
    )


JOBS = (
    summary_stats,
    class_distribution,
    class_means,
    disease_rates_by_age,
    area_class_rollup,
    age_histogram,
    age_density,
    approx_class_densities,
    box_stats,
    box_outliers,
    approx_site_quantiles,
)
