"""Robust per-cohort centre and covariance estimation using the minimum covariance determinant (MCD).

The MCD estimate is the mean and covariance of the fixed-size subset with the smallest covariance determinant. It is
computed with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the points closest to the
current estimate and refit. Each step is one aggregation over all rows that sums their moments by shell (a narrow
distance bucket). A task then accumulates a cohort's shells in distance order, so it holds only a few hundred rows
regardless of cohort size.

The identity matrix is added to every covariance, as in the regularised MCD (Boudt et al., 2020). Scale each coordinate
so that a difference of 1 is insignificant; constant coordinates and heavily duplicated cohorts are then handled safely.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.documents import collect_ordered
from auscult.llm.scratch import Scratch
from auscult.llm.tasks import Rows, map_rows
from auscult.runtime import broadcast_if_small

SUPPORT_FRACTION = 0.75

_INITIAL_FRACTIONS = (0.25, 1.0)
_SHELLS_PER_DOUBLING = 16
_MAX_STEPS = 50
# An estimate has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 1e-3

log = logging.getLogger(__name__)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the recurrence over degrees of freedom."""
    half = value / 2
    base_cdf = math.erf(math.sqrt(half)) if dof % 2 else -math.expm1(-half)
    lower_dofs = range(2 - dof % 2, dof, 2)
    return base_cdf - sum(
        half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1) for k in lower_dofs
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-10:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre``.

    The ``precision`` column holds the flattened inverse covariance matrix.
    """
    deviations = [f"(vector[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in zip(*np.triu_indices(dimensions))
    )
    return F.expr(f"greatest(0D, {' + '.join(terms)})")


def robust_estimates(
    points: DataFrame,
    dimensions: int,
    scratch: Scratch,
    support: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Estimate each ``cohort``'s ``centre`` and ``precision`` from its most concentrated ``support`` fraction of vectors.

    Runs C-steps from two initialisations in parallel and keeps the result with the smaller determinant. One uses the
    25% of points closest to the medians, which is robust to a tight cluster of outliers; the other uses the classical
    estimate over all points. No random sampling is involved.
    """

    def run_c_step(rows: Rows) -> Iterator[tuple]:
        consistency_factors = {
            fraction: _consistency_factor(fraction, dimensions)
            for fraction in (support, *_INITIAL_FRACTIONS)
        }
        for cohort, init_index, prev_log_det, shells in rows:
            fraction = (
                _INITIAL_FRACTIONS[init_index] if prev_log_det is None else support
            )
            centre, covariance = _support_mean_covariance(
                np.stack(shells), dimensions, fraction
            )
            covariance = covariance / consistency_factors[fraction] + np.eye(dimensions)
            log_det = (
                math.inf
                if prev_log_det is None
                else float(np.linalg.slogdet(covariance).logabsdet)
            )
            converged = prev_log_det is not None and prev_log_det - log_det < _TOLERANCE
            yield cohort, init_index, centre, np.linalg.inv(
                covariance
            ).ravel(), log_det, converged

    schema = "cohort string, start int, centre array<double>, precision array<double>, size double, converged boolean"
    unconverged = scratch.store(_initial_estimates(points, dimensions))
    finished = None
    for _ in range(_MAX_STEPS):
        estimates = scratch.store(
            map_rows(
                _aggregate_shell_moments(points, unconverged, dimensions),
                run_c_step,
                schema,
            )
        )
        converged, unconverged = estimates.filter("converged"), estimates.filter(
            "NOT converged"
        )
        finished = converged if finished is None else finished.unionByName(converged)
        if unconverged.isEmpty():
            break
    else:
        log.warning(
            "some covariance estimates were still shrinking after %d steps", _MAX_STEPS
        )
        finished = finished.unionByName(unconverged)
    best_estimate = F.min_by(F.struct("centre", "precision"), F.struct("size", "start"))
    return (
        finished.groupBy("cohort")
        .agg(best_estimate.alias("best"))
        .select("cohort", "best.*")
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance of the central ``fraction`` of a normal distribution relative to its full covariance."""
    return (
        chi_square_cdf(chi_square_quantile(fraction, dimensions), dimensions + 2)
        / fraction
    )


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    coordinates = [F.col("vector")[i] for i in range(dimensions)]
    # Rounding bounds the number of distinct values that an exact percentile keeps in memory.
    quartiles = [
        F.percentile(F.rint(value * 10) / 10, [0.25, 0.5, 0.75])
        for value in coordinates
    ]
    quartile_estimates = [(q[1], ((q[2] - q[0]) / 1.349) ** 2) for q in quartiles]
    moment_estimates = [(F.avg(value), F.var_pop(value)) for value in coordinates]

    def to_struct(estimates: list[tuple[Column, Column]]) -> Column:
        centres, variances = zip(*estimates)
        return F.struct(
            F.array(*centres).alias("centre"), F.array(*variances).alias("variances")
        )

    initial = points.groupBy("cohort").agg(
        F.array(to_struct(quartile_estimates), to_struct(moment_estimates)).alias(
            "starts"
        )
    )
    initial = initial.select("cohort", F.posexplode("starts").alias("start", "s"))
    entries = (
        f"1 / (1 + s.variances[{i}])" if i == j else "0D"
        for i in range(dimensions)
        for j in range(dimensions)
    )
    precision = f"array({', '.join(entries)}) AS precision"
    return initial.selectExpr(
        "cohort", "start", "s.centre", precision, "double(NULL) AS size"
    )


def _aggregate_shell_moments(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Sum the pairwise products of ``[1, *vector]`` per estimate and shell, ordering shells by increasing distance."""
    factors = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    sums = ", ".join(
        f"sum({factors[i]} * {factors[j]})"
        for i, j in zip(*np.triu_indices(dimensions + 1))
    )
    shell = F.floor(
        _SHELLS_PER_DOUBLING
        * F.log2(F.greatest(squared_distance(dimensions), F.lit(1e-3)))
    )
    bucketed = points.join(broadcast_if_small(estimates), "cohort").withColumn(
        "shell", shell
    )
    shells = bucketed.groupBy("cohort", "start", "size", "shell").agg(
        F.expr(f"array({sums}) AS sums")
    )
    return shells.groupBy("cohort", "start", "size").agg(
        collect_ordered("shell", "sums").alias("shells")
    )


def _support_mean_covariance(
    shells: np.ndarray, dimensions: int, support: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the closest ``support`` fraction, weighting the boundary shell proportionally."""
    counts = shells[:, 0]
    remaining_support = support * counts.sum() - (np.cumsum(counts) - counts)
    products = np.zeros((dimensions + 1, dimensions + 1))
    products[np.triu_indices(dimensions + 1)] = (
        np.clip(remaining_support / counts, 0, 1) @ shells
    )
    moments = (products + np.triu(products, 1).T) / products[0, 0]
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
