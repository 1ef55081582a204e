"""Parse raw spreadsheet cells into numbers and categories without raising on malformed input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.names import quoted
from auscult.functions.text import (
    normalise_category,
    is_missing_text,
    parse_number,
    trim_cell,
)
from auscult.operators.frequencies import value_counts
from auscult.operators.reshape import add_missing_column_rows


def cast_to_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Cast string columns to double, with null for non-numeric values.

    ``n_failed`` counts the parse failures in each row, excluding values that were already missing.
    """
    raw_names = {name: f"_text_{name}" for name in columns}
    raw_df = df.select(*keep, *columns).withColumnsRenamed(raw_names)
    parsed = raw_df.withColumns(
        {name: parse_number(raw_name) for name, raw_name in raw_names.items()}
    )
    n_failed = sum(
        (F.isnull(quoted(name)) & ~is_missing_text(raw_name)).cast("int")
        for name, raw_name in raw_names.items()
    )
    return parsed.select(*keep, *columns, n_failed.alias("n_failed"))


def canonicalize_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Convert string columns to their canonical form with ``normalise_category``."""
    return df.select(*keep, *(normalise_category(name).alias(name) for name in columns))


def audit_numeric_casts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the blank, numeric and unparseable values per column, and report the most frequent unparseable value.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    counts = value_counts(
        df.select(*(trim_cell(name).alias(name) for name in columns)), columns
    )
    parsed = counts.withColumns(
        {"blank": is_missing_text("value"), "number": parse_number("value")}
    )
    flagged = parsed.withColumn("failed", F.expr("number IS NULL AND NOT blank"))
    summary = flagged.groupBy("column_name").agg(
        F.expr("sum(n) FILTER (WHERE blank) AS n_blank"),
        F.expr("sum(n) FILTER (WHERE number IS NOT NULL) AS n_number"),
        F.expr("sum(n) FILTER (WHERE failed) AS n_failed"),
        F.expr("sum(n) FILTER (WHERE number = rint(number)) AS n_whole"),
        F.expr("min_by(value, struct(-n, value)) FILTER (WHERE failed) AS top_failed"),
        F.expr("max(n) FILTER (WHERE failed) AS n_top_failed"),
    )
    return add_missing_column_rows(summary, columns).fillna(0)
