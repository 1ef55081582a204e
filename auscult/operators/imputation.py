"""Median and mode imputation, as an alternative to dropping incomplete rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import as_number
from auscult.operators.boxplot import medians
from auscult.operators.frequencies import value_counts
from auscult.operators.reshape import add_missing_column_rows
from auscult.runtime import checkpoint


def compute_fill_values(
    df: DataFrame, continuous_columns: Sequence[str], categorical_columns: Sequence[str]
) -> DataFrame:
    """Compute each column's ``fill_value`` and the number of missing values it would fill, in a single scan.

    Uses the exact median for continuous columns and the mode for categorical ones, taking the lowest value on ties.
    The fill value is null for a column with no observed values.
    """
    columns = [*continuous_columns, *categorical_columns]
    counts = checkpoint(value_counts(df.select(*map(as_number, columns)), columns))
    is_continuous = F.col("column_name").isin(*continuous_columns)
    stats = counts.groupBy("column_name").agg(
        F.expr(
            "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS commonest"
        ),
        F.expr("sum(n) FILTER (WHERE value IS NULL) AS n_gaps"),
    )
    stats = stats.join(
        medians(counts.filter(is_continuous & F.isnotnull("value"))),
        "column_name",
        "left",
    )
    stats = stats.withColumn(
        "fill_value",
        F.when(is_continuous, F.col("median")).otherwise(F.col("commonest")),
    )
    n_filled = "IF(fill_value IS NULL, 0, zeroifnull(n_gaps)) AS n_filled"
    return add_missing_column_rows(stats, columns).selectExpr(
        "column_name", "fill_value", n_filled
    )


def impute_missing_values(df: DataFrame, fill_values_df: DataFrame) -> DataFrame:
    """Impute missing values using the output of ``compute_fill_values``.

    Casts the listed columns to double and adds ``n_filled``, the number of values imputed in each row.
    """
    fill_values = dict(fill_values_df.select("column_name", "fill_value").collect())
    non_null_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    numeric_df = df.withColumns({name: as_number(name) for name in fill_values})
    with_fill_count = numeric_df.withColumn(
        "n_filled",
        sum((F.isnull(name).cast("int") for name in non_null_fills), F.lit(0)),
    )
    return with_fill_count.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in non_null_fills.items()}
    )
