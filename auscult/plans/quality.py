"""Data quality jobs for exams: schema checks, missing value analysis, cleaning and imputation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import (
    CLINICAL_COLUMNS,
    CLINICAL_TYPES,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    PLAUSIBLE_RANGES,
    TARGET,
    VALID_CODES,
)
from auscult.functions.missing import as_number, is_complete
from auscult.operators import gaps
from auscult.operators.distinct import estimate_distinct
from auscult.operators.imputation import impute_missing_values, compute_fill_values
from auscult.operators.plausibility import find_implausible_values
from auscult.operators.schema import validate_numeric_columns, build_schema_report
from auscult.runtime import resolve_output_folder
from auscult.sources.stored import StoredTable, publish_table, publish_report
from auscult.sources.tables import read_table

EXAM_SOURCES = ("exams", "intake_exams", "sheet_rows")
PREVIEW_ROWS = 5


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exam source's schema with the expected clinical schema. Mismatches are reported, not raised."""
    reports = (
        build_schema_report(read_table(spark, data_dir, name), CLINICAL_TYPES).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in EXAM_SOURCES
    )
    return reduce(DataFrame.unionByName, reports)


def preview_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clinical values of the five exams with the lowest ids."""
    exams = read_table(spark, data_dir, "exams").select("exam_id", *CLINICAL_COLUMNS)
    return exams.orderBy("exam_id").limit(PREVIEW_ROWS)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing clinical values in each exam."""
    return gaps.flag_missing_values(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS, keep=["exam_id"]
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and in total, before and after dropping incomplete exams."""
    return gaps.count_missing_values(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams for each combination of missing clinical values."""
    return gaps.count_missing_patterns(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    ).withColumnRenamed("n", "n_exams")


def dropped_rows_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incomplete and complete exams per column to detect bias in complete-case analysis."""
    return gaps.compute_complete_case_bias(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    )


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exam completeness and the most frequently missing column per site, including sites not in ``sites``."""
    completeness = gaps.compute_completeness(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS, ["site_id"]
    )
    return completeness.join(
        read_table(spark, data_dir, "sites"), "site_id", "full"
    ).select(
        "site_id",
        "site_name",
        F.zeroifnull("n").alias("n_exams"),
        F.zeroifnull("n_complete").alias("n_complete"),
        F.zeroifnull("n_missing_cells").alias("n_missing_cells"),
        F.expr("n_complete / n AS complete_share"),
        "worst_column",
    )


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values and invalid codes per column, along with the number of affected sites."""
    violations = find_implausible_values(
        read_table(spark, data_dir, "exams"),
        PLAUSIBLE_RANGES,
        VALID_CODES,
        keep=["site_id"],
    )
    return violations.groupBy("column_name", "problem").agg(
        F.count("*").alias("n_exams"),
        F.count_distinct("site_id").alias("n_sites"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column and for whole records, to detect categorical columns and duplicates."""
    return estimate_distinct(read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS)


def clean_exam_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the complete exams as doubles with a ``label`` column, along with a missing value report.

    The written rows are read back and validated before they replace the previous table.
    """
    folder = resolve_output_folder(spark, out_dir)
    exams = validate_numeric_columns(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    )
    missing_report = publish_report(
        gaps.count_missing_values(exams, CLINICAL_COLUMNS), folder, "missing_counts"
    )
    n_expected = (
        missing_report.filter(F.col("column_name") == TARGET).first().n_cells_after
    )

    def validate_output(written_df: DataFrame) -> None:
        n_rows, n_complete = written_df.agg(
            F.count("*"), F.count_if(is_complete([*FEATURE_COLUMNS, "label"]))
        ).first()
        if not n_rows == n_complete == n_expected:
            raise ValueError(
                f"expected {n_expected} complete exams, but wrote {n_rows} of which {n_complete} are complete"
            )

    clean_exams = exams.filter(is_complete(CLINICAL_COLUMNS)).select(
        "exam_id", "site_id", *map(as_number, CLINICAL_COLUMNS)
    )
    return StoredTable(spark, f"{folder}/clean_exams", check=validate_output).replace(
        clean_exams.withColumnRenamed(TARGET, "label")
    )


def impute_exam_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled exams with missing values imputed, so sites that never record a column are retained.

    Numeric columns use the median and other columns the mode. Pass the stored ``fill_values`` report to
    ``impute_missing_values`` to impute new exams the same way. Unlabelled exams are dropped and counted, never imputed.
    """
    folder = resolve_output_folder(spark, out_dir)
    exams = validate_numeric_columns(
        read_table(spark, data_dir, "exams"), CLINICAL_COLUMNS
    )
    exams = exams.withColumn("label", as_number(TARGET))
    label_counts = exams.selectExpr(
        "count(label) AS n_labelled", "count_if(label IS NULL) AS n_dropped"
    )
    publish_report(label_counts, folder, "label_counts")
    labelled_exams = exams.filter("label IS NOT NULL")
    categorical_features = [
        name for name in FEATURE_COLUMNS if name not in NUMERIC_COLUMNS
    ]
    imputed_exams = impute_missing_values(
        labelled_exams,
        publish_report(
            compute_fill_values(labelled_exams, NUMERIC_COLUMNS, categorical_features),
            folder,
            "fill_values",
        ),
    )
    return publish_table(
        imputed_exams.select(
            "exam_id", "site_id", *FEATURE_COLUMNS, "label", "n_filled"
        ),
        folder,
        "imputed_exams",
    )


JOBS = (
    schema_check,
    preview_exams,
    missing_flags,
    missing_counts,
    missing_patterns,
    dropped_rows_bias,
    site_completeness,
    implausible_values,
    approx_distinct_counts,
    clean_exam_table,
    impute_exam_table,
)
