"""Detect implausible values, such as an age of 0 or the code -9. Most are sentinels for missing data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import as_number
from auscult.operators.reshape import to_long


def find_implausible_values(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    codes: Mapping[str, Sequence[float]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per out-of-range value or invalid code, with the reason in ``problem``."""
    checks = {
        name: F.when(~F.col(name).isin(*valid_codes), "invalid_code")
        for name, valid_codes in codes.items()
    }
    for name, (low, high) in ranges.items():
        checks[name] = F.when(F.col(name) < low, "too_low").when(
            F.col(name) > high, "too_high"
        )

    # Nearly all rows are valid, so filter them out before the unpivot multiplies the row count.
    invalid_df = df.select(*keep, *map(as_number, checks)).filter(
        F.coalesce(*checks.values()).isNotNull()
    )
    flagged_df = invalid_df.withColumns(
        {
            name: F.struct(F.col(name).alias("value"), check.alias("problem"))
            for name, check in checks.items()
        }
    )
    return (
        to_long(flagged_df, list(checks), keep)
        .select(*keep, "column_name", "value.*")
        .filter("problem IS NOT NULL")
    )
