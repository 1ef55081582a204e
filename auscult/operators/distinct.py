"""Approximate distinct counts, using a single scan and a few kilobytes of shuffle per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from auscult.functions.missing import as_number
from auscult.functions.names import quoted
from auscult.operators.reshape import aggregate_columns

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%, and exact counts at low cardinality.
_HLL_PRECISION = 15


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-missing count ``n`` and approximate distinct count per column, and for whole rows as 'record'."""
    # Adding zero normalises -0.0 to 0.0. xxhash64 skips nulls, so the row hash uses NaN as a null placeholder.
    quoted_names = list(map(quoted, columns))
    column_hashes = (
        f"IF({name} IS NULL, NULL, xxhash64({name} + 0D)) AS {name}"
        for name in quoted_names
    )
    row_hash_args = ", ".join(
        f"coalesce({name} + 0D, double('NaN'))" for name in quoted_names
    )
    hashes = df.select(*map(as_number, columns)).selectExpr(
        *column_hashes, f"xxhash64({row_hash_args}) AS record"
    )
    estimate = f"least(count({{0}}), hll_sketch_estimate(hll_sketch_agg({{0}}, {_HLL_PRECISION})))"
    return aggregate_columns(
        hashes, [*columns, "record"], n="count({0})", n_distinct=estimate
    )
