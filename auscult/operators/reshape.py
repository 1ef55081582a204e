"""Reshape data from wide format to the long format that most reports use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.names import quoted, text_literal
from auscult.runtime import create_local_dataframe


def to_long(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining the ``keep`` columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Apply the same aggregates to many columns in one pass, returning one row per group and ``column_name``.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder. Only the aggregated results are exploded,
    so the input rows are not multiplied. Without ``by``, every column gets a row even if the input is empty.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{template.format(quoted(column))} AS {quoted(name)}"
            for name, template in aggregates.items()
        )
        return f"struct({text_literal(column)} AS column_name, {', '.join(fields)})"

    wide_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(map(build_struct_sql, columns))})").alias("_figures")
    )
    return wide_df.select(*by, F.inline("_figures"))


def add_missing_column_rows(report_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from a report keyed by ``column_name``, e.g. for empty input."""
    names_df = create_local_dataframe(
        report_df.sparkSession, ([name] for name in columns), "column_name string"
    )
    return names_df.join(report_df, "column_name", "left")
