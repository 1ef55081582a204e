"""Correlations between clinical columns and tests of their association with the severity class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import (
    CLINICAL_COLUMNS,
    CODED_COLUMNS,
    NUMERIC_COLUMNS,
    N_CLASSES,
    TARGET,
)
from auscult.operators.correlation import compute_correlations, to_symmetric_matrix
from auscult.operators.frequencies import crosstab, value_counts
from auscult.operators.keyed import null_safe_join
from auscult.operators.moments import compute_column_moments, merge_moments
from auscult.operators.significance import (
    anova,
    chi_square,
    compute_contingency_cells,
    kruskal_wallis,
    tukey_kramer,
)
from auscult.runtime import checkpoint
from auscult.sources.tables import read_complete_exams, read_table


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of clinical columns over the complete exams."""
    return to_symmetric_matrix(
        compute_correlations(read_complete_exams(spark, data_dir), CLINICAL_COLUMNS)
    )


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations over pairwise-complete observations, so that incomplete exams still contribute."""
    return compute_correlations(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    ).filter("column_a != column_b")


def sex_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sex against severity class."""
    return crosstab(read_complete_exams(spark, data_dir), ["sex"], TARGET, N_CLASSES)


def anova_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA per numeric column to test whether its mean differs between severity classes."""
    return anova(
        compute_column_moments(
            read_complete_exams(spark, data_dir), NUMERIC_COLUMNS, [TARGET]
        )
    )


def tukey_class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Tukey-Kramer post hoc test to find which pairs of classes differ in each numeric column."""
    return tukey_kramer(
        compute_column_moments(
            read_complete_exams(spark, data_dir), NUMERIC_COLUMNS, [TARGET]
        ),
        TARGET,
    )


def kruskal_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column across classes with the Kruskal-Wallis test, which is robust to skew and outliers."""
    return kruskal_wallis(
        value_counts(read_complete_exams(spark, data_dir), NUMERIC_COLUMNS, [TARGET]),
        TARGET,
        N_CLASSES,
    )


def _compute_categorical_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = value_counts(read_complete_exams(spark, data_dir), CODED_COLUMNS, [TARGET])
    return compute_contingency_cells(counts, ["column_name"], TARGET, N_CLASSES)


def chi_square_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each coded column and the severity class."""
    return chi_square(
        _compute_categorical_contingency(spark, data_dir), ["column_name"], TARGET
    )


def chi_square_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected counts per code and class, to show which cells drive an association."""
    return _compute_categorical_contingency(spark, data_dir).withColumnRenamed(
        "value", "code"
    )


def site_association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test age (ANOVA) and sex (chi-square) against the class within each site, in a single scan of the exams."""
    site_key = ["site_id"]
    age_moments = checkpoint(
        compute_column_moments(
            read_complete_exams(spark, data_dir), ["age"], [*site_key, TARGET, "sex"]
        )
    )
    age_tests = anova(merge_moments(age_moments, [*site_key, TARGET]), site_key).select(
        *site_key,
        F.expr("int(df_between + 1) AS n_classes"),
        "f_stat",
        F.col("p_value").alias("f_p_value")
    )
    contingency_cells = compute_contingency_cells(
        age_moments.withColumnRenamed("sex", "value"), site_key, TARGET, N_CLASSES
    )
    sex_tests = chi_square(contingency_cells, site_key, TARGET).withColumnsRenamed(
        {"dof": "chi_dof", "statistic": "chi_stat", "p_value": "chi_p_value"}
    )
    return null_safe_join(age_tests, sex_tests, site_key).select(
        *site_key,
        "n",
        "n_classes",
        "f_stat",
        "f_p_value",
        "chi_dof",
        "chi_stat",
        "chi_p_value"
    )


JOBS = (
    correlation_matrix,
    pairwise_correlation,
    sex_class_crosstab,
    anova_by_class,
    tukey_class_pairs,
    kruskal_by_class,
    chi_square_by_class,
    chi_square_cells,
    site_association_tests,
)
