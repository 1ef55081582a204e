"""Unpenalised multinomial logistic regression for tables of any size, using Newton's method on Spark aggregates.

MLlib's L-BFGS takes up to a hundred passes over cached feature vectors. With few slots, one pass can aggregate the
Hessian as well as the gradient, and about ten passes reach the same maximum likelihood. Each row is stored as one byte
per categorical column plus its numeric features. For collinear slots the weights match MLlib's: the minimum-norm
solution in standardised units.
"""

import json
import time
import uuid
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auscult.functions.missing import as_number
from auscult.models.encoding import Encoding
from auscult.models.layout import task_count
from auscult.runtime import cached, create_local_dataframe, get_shared_folder
from auscult.sources.files import Folder

# The Hessian grows quadratically with the slot count. Above this limit, L-BFGS is cheaper.
_MAX_SLOTS = 48

# Stop when the next step is expected to reduce the mean loss by less than this.
_TOLERANCE = 1e-10

# A variance or relative curvature below this is rounding error.
_FLATNESS_TOLERANCE = 1e-12

# Small enough for a batch's features to fit in the CPU cache.
_ROWS_PER_BATCH = 2_000


class _LossStats(NamedTuple):
    """The mean loss at given weights, with its gradient (class, slot) and Hessian (class, slot, class, slot)."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class _RowRuns(NamedTuple):
    """A batch of rows, run-length encoded by categorical codes. ``starts`` holds the offset of each run.

    ``shared`` has shape (slot, run), with zeros in the numeric slots. ``measures`` has shape (numeric feature, row).
    """

    labels: np.ndarray
    starts: np.ndarray
    shared: np.ndarray
    measures: np.ndarray

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` within each run along the last (row) axis."""
        return np.add.reduceat(values, self.starts, axis=-1)


def supports_newton_fit(classifier: Estimator, encoding: Encoding) -> bool:
    """Return whether this is a plain multinomial regression with few slots and standardised numeric features."""
    if (
        not isinstance(classifier, LogisticRegression)
        or classifier.getFamily() != "multinomial"
    ):
        return False
    params_supported = {
        param.name for param in classifier.params if classifier.isSet(param)
    } <= {"family", "maxIter"}
    return (
        params_supported
        and encoding.spec.centre
        and encoding.spec.scale
        and len(encoding.slots) <= _MAX_SLOTS
    )


def fit_multinomial(
    train_df: DataFrame,
    encoding: Encoding,
    classifier: LogisticRegression,
    n_classes: int,
) -> LogisticRegressionModel:
    """Fit ``label`` on all rows and return a standard MLlib model over the encoding's feature vector.

    The intercept is handled as a final slot that is always 1. A step that increases the loss is halved.
    """
    weights = np.zeros((n_classes, len(encoding.slots) + 1))
    with cached(_pack_blocks(train_df, encoding, n_classes)) as blocks_df:
        best_stats = _aggregate_loss_stats(blocks_df, encoding, weights)
        # At zero weights all rows contribute equally, so the initial Hessian gives the feature moments.
        scaling_matrix = np.kron(
            np.eye(n_classes), _standardisation_matrix(best_stats.curvature[0, :, 0, :])
        )
        step = _newton_step(best_stats, scaling_matrix)
        for _ in range(classifier.getMaxIter()):
            if np.vdot(best_stats.gradient, step) / 2 < _TOLERANCE:
                break
            trial_stats = _aggregate_loss_stats(blocks_df, encoding, weights - step)
            if trial_stats.loss <= best_stats.loss:
                weights, best_stats, step = (
                    weights - step,
                    trial_stats,
                    _newton_step(trial_stats, scaling_matrix),
                )
            else:
                step = step / 2
    return _build_mllib_model(train_df.sparkSession, classifier, weights)


def _pack_blocks(train_df: DataFrame, encoding: Encoding, n_classes: int) -> DataFrame:
    """Pack labels, code indices and scaled numeric features into evenly partitioned binary blocks.

    Within a block, rows with the same codes are contiguous.
    """
    spec = encoding.spec
    scaled_cols = (
        F.expr(encoding.measure_sql(name)).alias(name) for name in spec.measures
    )
    features_df = train_df.select(
        F.col("label").cast("double"), *map(as_number, spec.categories), *scaled_cols
    )
    code_lookups = {
        name: pd.Index(codes, float) for name, codes in encoding.codes.items()
    }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            if not np.isin(values["label"], range(n_classes)).all():
                raise ValueError(
                    f"every label must be a whole number from 0 to {n_classes - 1}"
                )
            labels = values["label"].astype(np.int16)
            code_indices = [
                code_lookups[name].get_indexer(values[name]).astype(np.int8)
                for name in spec.categories
            ]
            order = np.lexsort([labels, *code_indices])
            scaled = np.array([values[name][order] for name in spec.measures], float)
            if not np.isfinite(scaled).all():
                raise ValueError(
                    "every measure of a training row must be a finite number"
                )
            block = {
                "labels": labels[order],
                "ranks": np.array([indices[order] for indices in code_indices]),
                "measures": scaled,
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in block.items()}
            )

    blocks_df = features_df.mapInArrow(
        pack_partition, "labels binary, ranks binary, measures binary"
    )
    return blocks_df.repartition(task_count(train_df.sparkSession, encoding.n_rows))


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], encoding: Encoding
) -> Iterator[_RowRuns]:
    """Unpack binary blocks into batches of at most ``_ROWS_PER_BATCH`` rows."""
    spec = encoding.spec
    indicators = [slot for slot in encoding.slots if slot.kind != "measure"]
    columns = np.array(
        [spec.categories.index(slot.column_name) for slot in indicators], int
    )
    slot_code_indices = [
        encoding.codes[slot.column_name].index(slot.code) if slot.kind == "code" else -1
        for slot in indicators
    ]
    for block in (block for batch in batches for block in batch.to_pylist()):
        labels = np.frombuffer(block["labels"], np.int16)
        code_indices = np.frombuffer(block["ranks"], np.int8).reshape(
            len(spec.categories), len(labels)
        )
        measures = np.frombuffer(block["measures"]).reshape(
            len(spec.measures), len(labels)
        )
        run_boundaries = (np.diff(code_indices) != 0).any(axis=0)
        for start in range(0, len(labels), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            run_starts = np.append(
                0, np.flatnonzero(run_boundaries[start : row_slice.stop - 1]) + 1
            )
            one_hot = (
                code_indices[:, start + run_starts][columns]
                == np.array(slot_code_indices, np.int8)[:, None]
            )
            run_features = np.concatenate(
                [
                    one_hot,
                    np.zeros((len(measures), len(run_starts))),
                    np.ones((1, len(run_starts))),
                ]
            )
            yield _RowRuns(
                labels[row_slice], run_starts, run_features, measures[:, row_slice]
            )


def _aggregate_loss_stats(
    blocks_df: DataFrame, encoding: Encoding, weights: np.ndarray
) -> _LossStats:
    """Compute the mean loss, gradient and Hessian in one pass by aggregating per-partition sums.

    Only numeric features are multiplied per row. Indicators, which are most of the slots, are multiplied once per run.
    """
    n_classes, n_slots = weights.shape
    class_pairs = list(combinations(range(n_classes), 2))
    numeric_slots = slice(n_slots - 1 - len(encoding.spec.measures), n_slots - 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros_like(weights)
        gram_matrices = np.zeros((len(class_pairs), n_slots, n_slots))
        first_classes, second_classes = np.transpose(class_pairs)
        for runs in _unpack_blocks(batches, encoding):
            labels, run_starts, run_features, measures = runs
            margins = weights[:, numeric_slots] @ measures
            label_index = (labels, np.arange(len(labels)))
            margins += np.repeat(
                weights @ run_features, np.diff(run_starts, append=len(labels)), axis=1
            )
            margins -= margins.max(axis=0)
            exp_margins = np.exp(margins)
            totals = exp_margins.sum(axis=0)
            loss += (np.log(totals) - margins[label_index]).sum()
            probs = exp_margins / totals
            gram_matrices += _weighted_gram_matrices(
                runs, probs[first_classes] * probs[second_classes], numeric_slots
            )
            probs[label_index] -= 1
            gradient += runs.summed(probs) @ run_features.T
            gradient[:, numeric_slots] += probs @ measures.T
        sums = np.concatenate([[loss], gradient.ravel(), gram_matrices.ravel()])
        yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    partial_sums = blocks_df.mapInArrow(
        aggregate_partition, "position long, value double"
    ).groupBy("position")
    means = (
        partial_sums.agg(F.sum("value").alias("sum"))
        .toArrow()
        .sort_by("position")["sum"]
        .to_numpy()
        / encoding.n_rows
    )
    (loss,), gradient, gram_matrices = np.split(means, [1, 1 + weights.size])
    contrasts = np.array(
        [np.eye(n_classes)[i] - np.eye(n_classes)[j] for i, j in class_pairs]
    )
    hessian = np.einsum(
        "pk,pl,pij->kilj",
        contrasts,
        contrasts,
        gram_matrices.reshape(-1, n_slots, n_slots),
    )
    return _LossStats(loss, gradient.reshape(weights.shape), hessian)


def _weighted_gram_matrices(
    runs: _RowRuns, row_weights: np.ndarray, numeric_slots: slice
) -> np.ndarray:
    """Compute a weighted Gram matrix of the features for each weight vector in ``row_weights``."""
    weighted = row_weights[:, None] * runs.measures
    cross_terms = runs.summed(weighted) @ runs.shared.T
    gram_matrices = (runs.summed(row_weights)[:, None] * runs.shared) @ runs.shared.T
    gram_matrices[:, numeric_slots] += cross_terms
    gram_matrices[:, :, numeric_slots] += cross_terms.mT
    gram_matrices[:, numeric_slots, numeric_slots] += weighted @ runs.measures.T
    return gram_matrices


def _standardisation_matrix(gram_matrix: np.ndarray) -> np.ndarray:
    """Build the matrix that centres and scales the features from their Gram matrix. Constant features are zeroed."""
    moments = gram_matrix / gram_matrix[-1, -1]
    means = moments[-1, :-1]
    variances = moments.diagonal()[:-1] - means**2
    scale_factors = (variances > _FLATNESS_TOLERANCE) / np.sqrt(
        np.maximum(variances, _FLATNESS_TOLERANCE)
    )
    matrix = np.diag(np.append(scale_factors, 1))
    matrix[:-1, -1] = -means * scale_factors
    return matrix


def _newton_step(stats: _LossStats, scaling_matrix: np.ndarray) -> np.ndarray:
    hessian = (
        scaling_matrix
        @ stats.curvature.reshape(scaling_matrix.shape)
        @ scaling_matrix.T
    )
    step = (
        np.linalg.pinv(hessian, _FLATNESS_TOLERANCE, hermitian=True)
        @ scaling_matrix
        @ stats.gradient.ravel()
    )
    return (step @ scaling_matrix).reshape(stats.gradient.shape)


def _build_mllib_model(
    spark: SparkSession, classifier: LogisticRegression, weights: np.ndarray
) -> LogisticRegressionModel:
    """Write the weights in MLlib's saved model format and load the model, since PySpark cannot set them directly."""
    coefficients = weights[:, :-1]
    intercepts = weights[:, -1].copy()
    metadata = {
        "class": "org.apache.spark.ml.classification.LogisticRegressionModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": classifier.uid,
        "paramMap": {"family": "multinomial", "maxIter": classifier.getMaxIter()},
        "defaultParamMap": {},
    }
    schema = StructType.fromDDL(
        "numClasses int, numFeatures int, isMultinomial boolean"
    )
    schema = schema.add("interceptVector", VectorUDT()).add(
        "coefficientMatrix", MatrixUDT()
    )
    matrix = DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True)
    model_df = spark.createDataFrame(
        [(*coefficients.shape, True, DenseVector(intercepts), matrix)], schema
    )
    temp_dir = Folder(spark, f"{get_shared_folder(spark)}/weights-{uuid.uuid4().hex}")
    try:
        create_local_dataframe(
            spark, [[json.dumps(metadata)]], "text string"
        ).write.text(f"{temp_dir.path}/metadata")
        model_df.write.parquet(f"{temp_dir.path}/data")
        return LogisticRegressionModel.load(temp_dir.path)
    finally:
        temp_dir.file_system.delete(temp_dir.child(""), True)
