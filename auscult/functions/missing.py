"""Missing-value handling for numeric columns. Only null and NaN count as missing, not sentinels such as 0 or -9."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.names import quoted


def _is_missing_sql(name: str) -> str:
    return f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"


def is_missing(name: str) -> Column:
    """Return true where the column is null or NaN."""
    return F.expr(_is_missing_sql(name))


def count_missing(columns: Sequence[str]) -> Column:
    """Count the missing values in ``columns`` for each row."""
    return F.expr(" + ".join(f"int({_is_missing_sql(name)})" for name in columns))


def is_complete(columns: Sequence[str]) -> Column:
    """Return true where none of ``columns`` is missing.

    Unlike ``dropna``, the null checks are pushed down to Parquet and JDBC scans.
    """
    return F.expr(" AND ".join(f"NOT {_is_missing_sql(name)}" for name in columns))


def as_number(name: str) -> Column:
    """Cast the column to double and replace NaN with null, keeping its name."""
    return F.expr(f"nanvl(double({quoted(name)}), NULL) AS {quoted(name)}")
