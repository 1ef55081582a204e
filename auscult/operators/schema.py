"""Validate a table's schema against the columns and types that a job expects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from auscult.functions.missing import is_missing
from auscult.functions.names import quoted
from auscult.runtime import create_local_dataframe


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def validate_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df``, raising ``SchemaError`` unless all ``columns`` exist and are numeric."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    _raise_on_schema_mismatch(
        df, {name: "a number" for name in columns if name not in numeric_cols}
    )
    return df


def validate_column_types(
    df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Select the expected columns, raising ``SchemaError`` unless all exist with exactly the expected types."""
    dtypes = dict(df.dtypes)
    _raise_on_schema_mismatch(
        df,
        {
            name: expected
            for name, expected in expected_types.items()
            if dtypes.get(name) != expected
        },
    )
    return df.select(*expected_types)


def _raise_on_schema_mismatch(df: DataFrame, mismatches: Mapping[str, str]) -> None:
    if mismatches:
        dtypes = dict(df.dtypes)
        errors = (
            f"{name} should be {expected} but is {dtypes.get(name, 'absent')}"
            for name, expected in mismatches.items()
        )
        raise SchemaError("; ".join(errors))


def _status(expected: str | None, actual: str | None) -> str:
    if actual is None:
        return "absent"
    if expected is None:
        return "extra"
    return "ok" if actual == expected else "other_type"


def build_schema_report(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Report the expected type, actual type, ``status`` and missing-value count of each column in either schema."""
    dtypes = dict(df.dtypes)

    def is_null_or_nan(name: str) -> Column:
        return (
            is_missing(name)
            if dtypes[name] in ("float", "double")
            else F.isnull(quoted(name))
        )

    comparison = [
        (
            position,
            name,
            expected_types.get(name),
            dtypes.get(name),
            _status(expected_types.get(name), dtypes.get(name)),
        )
        for position, name in enumerate({**dtypes, **expected_types})
    ]
    schema = "position int, column_name string, expected_type string, actual_type string, status string"
    missing_df = df.agg(
        F.array(*(F.count_if(is_null_or_nan(name)) for name in dtypes)).alias("gaps")
    )
    missing_df = missing_df.select(F.posexplode("gaps").alias("position", "n_missing"))
    return (
        create_local_dataframe(df.sparkSession, comparison, schema)
        .join(missing_df, "position", "left")
        .drop("position")
    )
