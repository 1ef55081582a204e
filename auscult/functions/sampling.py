"""Deterministic sampling based only on a row's key and a seed.

``rand`` and ``randomSplit`` depend on partitioning: a different file size, or a task retry after executor loss, can
move rows between the training and test sets. Hashing the key keeps the assignment stable.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2

_MANTISSA_BITS = 53


def uniform_draw(key_columns: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def is_held_out(
    key_columns: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return true for rows in the holdout set."""
    return uniform_draw(key_columns, seed) < fraction


def fold_number(key_columns: Sequence[str], n_folds: int, seed: int = SEED) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return F.floor(uniform_draw(key_columns, seed) * n_folds).cast("int")
