"""Parsing and normalisation of exams entered manually in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CATEGORICAL_COLUMNS, CLINICAL_COLUMNS
from auscult.functions.text import normalise_cell
from auscult.operators.categories import apply_category_fallback, distinct_codes
from auscult.operators.cells import (
    audit_numeric_casts,
    canonicalize_categories,
    cast_to_numeric,
)
from auscult.operators.keyed import get_latest_per_key
from auscult.sources.tables import read_complete_exams, read_table


def cast_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every clinical cell to a number; unparseable values become null and are counted as failures."""
    return cast_to_numeric(
        read_table(spark, data_dir, "sheet_rows"), CLINICAL_COLUMNS, keep=["row_id"]
    )


def sheet_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count of successful numeric casts and the most frequent unparseable value for each column."""
    return audit_numeric_casts(
        read_table(spark, data_dir, "sheet_rows"), CLINICAL_COLUMNS
    )


def canonical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert categorical values to canonical form, so that 1, '1.0' and '001' map to the same category."""
    return canonicalize_categories(
        read_table(spark, data_dir, "sheet_rows"),
        ["sex", *CATEGORICAL_COLUMNS],
        keep=["row_id"],
    )


def category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categorical values to training codes, directly or through the alias rules, falling back to 'unknown'."""
    normalised_columns = (
        F.nullif(normalise_cell(name), F.lit("")).alias(name)
        for name in CATEGORICAL_COLUMNS
    )
    normalised_rows = read_table(spark, data_dir, "sheet_rows").select(
        "row_id", *normalised_columns
    )
    known_codes = distinct_codes(
        read_complete_exams(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return apply_category_fallback(
        normalised_rows,
        CATEGORICAL_COLUMNS,
        known_codes,
        read_table(spark, data_dir, "code_aliases"),
    )


def get_latest_sheet_exams(sheet_rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest saved row per exam id, then cast only those rows' clinical cells to numbers."""
    rows = sheet_rows.filter("exam_id IS NOT NULL").select(
        "exam_id", "site_id", "saved_at", "row_id", *CLINICAL_COLUMNS
    )
    latest = get_latest_per_key(rows, ["exam_id"], ["saved_at", "row_id"])
    return cast_to_numeric(latest, CLINICAL_COLUMNS, keep=["exam_id", "site_id"]).drop(
        "n_failed"
    )


JOBS = (cast_sheet_cells, sheet_cast_audit, canonical_categories, category_fallback)
