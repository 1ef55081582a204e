"""Pearson correlation of every pair of columns, using pairwise-complete observations.

A query with a hundred ``corr`` aggregates is too wide for code generation and runs several times slower. Instead, each
Arrow batch is reduced to one row of centred sums per pair, and Spark merges these partial aggregates.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import as_number
from auscult.functions.weighted import weighted_comoment
from auscult.runtime import create_local_dataframe

_PAIR_STATS_COLUMNS = (
    "pair",
    "n",
    "cross",
    "mean_a",
    "m2_a",
    "min_a",
    "max_a",
    "mean_b",
    "m2_b",
    "min_b",
    "max_b",
)


def _centre_and_summarise(values: np.ndarray) -> tuple[np.ndarray, tuple[float, ...]]:
    mean = values.mean()
    centred = values - mean
    return centred, (mean, centred @ centred, values.min(), values.max())


def _compute_pair_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [~np.isnan(column) for column in columns]
        complete_columns = {
            i: _centre_and_summarise(column)
            for i, column in enumerate(columns)
            if len(column) and valid_masks[i].all()
        }
        pair_stats = []
        for pair_id, (a, b) in enumerate(
            combinations_with_replacement(range(len(columns)), 2)
        ):
            if a in complete_columns and b in complete_columns:
                (x, x_stats), (y, y_stats) = complete_columns[a], complete_columns[b]
            elif (both_valid := valid_masks[a] & valid_masks[b]).any():
                (x, x_stats), (y, y_stats) = _centre_and_summarise(
                    columns[a][both_valid]
                ), _centre_and_summarise(columns[b][both_valid])
            else:
                continue
            pair_stats.append((pair_id, len(x), x @ y, *x_stats, *y_stats))
        if pair_stats:
            yield pa.record_batch(
                list(np.array(pair_stats).T), names=_PAIR_STATS_COLUMNS
            )


def _merged(batch_comoment: str, mean_x: str, mean_y: str) -> Column:
    return F.sum(batch_comoment) + weighted_comoment(mean_x, mean_y, "n")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for each (``column_a``, ``column_b``) pair in the upper triangle, including the diagonal.

    ``r`` is null if the pair has fewer than two complete rows or either column is constant over those rows.
    """
    partial_stats = df.select(*map(as_number, columns)).mapInArrow(
        _compute_pair_stats,
        ", ".join(f"`{name}` double" for name in _PAIR_STATS_COLUMNS),
    )
    denominator = F.sqrt(_merged("m2_a", "mean_a", "mean_a")) * F.sqrt(
        _merged("m2_b", "mean_b", "mean_b")
    )
    both_vary = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    correlations = partial_stats.groupBy("pair").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.when(
            both_vary, F.try_divide(_merged("cross", "mean_a", "mean_b"), denominator)
        ).alias("r"),
    )
    indexed_pairs = (
        (pair_id, *names)
        for pair_id, names in enumerate(combinations_with_replacement(columns, 2))
    )
    pairs = create_local_dataframe(
        df.sparkSession, indexed_pairs, "pair double, column_a string, column_b string"
    )
    return pairs.join(correlations, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "IF(abs(r) > 1 OR column_a = column_b, sign(r), r) AS r",
    )


def to_symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """Expand the upper triangle returned by ``compute_correlations`` into the full symmetric matrix."""
    mirrored_pairs = "array_distinct(array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b)))"
    return pairs.select(F.inline(F.expr(mirrored_pairs)), "r")
