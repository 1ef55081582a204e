"""Model monitoring jobs: data drift, unseen categories and stale category mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.functions.dates import utc_month
from auscult.operators.categories import (
    compare_category_mappings,
    distinct_codes,
    rank_category_codes,
    find_unseen_codes,
)
from auscult.operators.frequencies import compute_drift
from auscult.sources.tables import (
    read_complete_exams,
    read_intake_exams,
    read_released_models,
    read_table,
)


def intake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of each model input in the intake exams relative to the training exams."""
    intake = read_intake_exams(spark, data_dir).withColumn(
        "month", utc_month("sent_at")
    )
    return compute_drift(
        read_complete_exams(spark, data_dir),
        intake,
        ["month"],
        coded=CATEGORICAL_COLUMNS,
        binned=NUMERIC_COLUMNS,
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List intake category codes not seen in training, with their exam count, site count and first occurrence.

    Known codes are filtered out before deduplication, so only the few unseen values are shuffled.
    """
    known_codes = distinct_codes(
        read_complete_exams(spark, data_dir), CATEGORICAL_COLUMNS
    )
    intake = read_table(spark, data_dir, "intake_exams")
    unseen_codes = find_unseen_codes(
        intake, CATEGORICAL_COLUMNS, known_codes, keep=["exam_id", "site_id", "sent_at"]
    ).distinct()
    return unseen_codes.groupBy("column_name", F.col("value").alias("code")).agg(
        F.count("*").alias("n_exams"),
        F.count_distinct("site_id").alias("n_sites"),
        F.min("sent_at").alias("first_sent_at"),
    )


def category_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each released model's category indices with those computed from the current exams."""
    ranking = rank_category_codes(
        read_complete_exams(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return compare_category_mappings(
        ranking, read_released_models(spark, data_dir), CATEGORICAL_COLUMNS
    )


JOBS = (intake_drift, unseen_category_report, category_mapping_check)
