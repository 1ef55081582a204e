"""Column expressions for short arrays, such as per-class scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.names import quoted


def argmax_class(scores_col: str) -> Column:
    """Return the index of the highest score as a double, the prediction type. Ties resolve to the lowest index."""
    return F.expr(
        f"double(array_position({quoted(scores_col)}, array_max({quoted(scores_col)})) - 1)"
    )


def array_sum(values: Column | str, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
