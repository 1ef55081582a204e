"""Compute the deviances of nested logistic regression models, sharing each pass over the data."""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_STEPS = 60
# A fit has converged once the expected improvement from a Newton step is below this fraction of the deviance.
_TOLERANCE = 1e-13

log = logging.getLogger(__name__)


def nested_deviances(
    df: DataFrame, terms: Sequence[str], omitted_terms: Sequence[Sequence[str]]
) -> list[float]:
    """Return the deviance (-2 * maximum log likelihood) of one logistic model per entry in ``omitted_terms``.

    Each model regresses ``label`` on an intercept and ``terms``, excluding those in its entry. All models take their
    Newton steps together, so the data is scanned about eight times in total rather than per model. Constant or
    collinear terms are handled safely.
    """
    df = df.select(*(F.col(name).cast("double") for name in ("label", *terms)))
    is_free = np.array(
        [[True, *(term not in omitted for term in terms)] for omitted in omitted_terms]
    )
    coefs = np.zeros(is_free.shape)
    step = np.zeros(is_free.shape)
    best_loss = np.full(len(omitted_terms), np.inf)
    expected_gain = best_loss.copy()
    for _ in range(_MAX_STEPS):
        for model, (loss, gradient, hessian) in enumerate(
            _derivatives(df, coefs + step)
        ):
            if loss > best_loss[model] * (1 + 1e-10):
                step[model] /= 2
                continue
            mask = is_free[model]
            coefs[model], best_loss[model] = coefs[model] + step[model], loss
            step[model, mask] = -np.linalg.lstsq(
                hessian[np.ix_(mask, mask)], gradient[mask], rcond=1e-14
            )[0]
            expected_gain[model] = -gradient @ step[model] / 2
        if np.all(expected_gain <= _TOLERANCE * np.maximum(best_loss, 1)):
            break
    else:
        log.warning(
            "some logistic fits have not converged after %d steps; a term may separate the classes",
            _MAX_STEPS,
        )
    return (2 * best_loss).tolist()


def _derivatives(
    df: DataFrame, coefs: np.ndarray
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Yield the total log loss, its gradient and its Hessian for each row of ``coefs``."""
    n_models, n_coefs = coefs.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_models, 1 + n_coefs + n_coefs**2))
        for batch in batches:
            labels = batch[0].to_numpy()
            inputs = np.column_stack([np.ones(len(batch)), *batch.columns[1:]])
            for model_sums, margin in zip(sums, coefs @ inputs.T):
                softplus = np.logaddexp(0, margin)
                probs = np.exp(margin - softplus)
                hessian = inputs.T * (probs * (1 - probs)) @ inputs
                model_sums += np.r_[
                    (softplus - labels * margin).sum(),
                    inputs.T @ (probs - labels),
                    hessian.ravel(),
                ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    totals = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")
    )
    for sums in totals[1].to_numpy().reshape(n_models, -1):
        yield sums[0], sums[1 : n_coefs + 1], sums[n_coefs + 1 :].reshape(
            n_coefs, n_coefs
        )
