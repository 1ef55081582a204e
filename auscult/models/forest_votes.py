"""Vectorised batch scoring for a fitted random forest. The class probabilities match MLlib's."""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from auscult.functions.names import quoted
from auscult.models.encoding import Encoding, index_column
from auscult.runtime import get_shared_folder
from auscult.sources.files import Folder


def forest_probability(
    spark: SparkSession, forest: RandomForestClassificationModel, encoding: Encoding
) -> Column:
    """Return the leaf class probabilities averaged over all trees. The encoding's stages must be applied first."""
    spec = encoding.spec
    nodes = _read_saved_nodes(spark, forest)
    max_depth = forest.getMaxDepth()
    node_indices = np.arange(len(nodes["id"]))
    slot = nodes["slot"]
    threshold = nodes["threshold"]
    roots = node_indices[nodes["id"] == 0]

    # A row matches a split if its input is in [``low``, ``high``]. A categorical input is the index of its code.
    slot_columns = np.array(
        [spec.inputs.index(feature.column_name) for feature in encoding.slots]
    )
    column = slot_columns[slot]
    code_index = slot - np.searchsorted(slot_columns, column)
    is_indicator = column < len(spec.categories)
    low = np.where(is_indicator, code_index, -np.inf)
    high = np.where(is_indicator, code_index, threshold)

    # Each node's children, ordered as (no match, match). A leaf points to itself.
    children = (
        np.column_stack([nodes["rightChild"], nodes["leftChild"]])
        + (node_indices - nodes["id"])[:, None]
    )
    children = np.where(
        (is_indicator & (threshold < 1))[:, None], children[:, ::-1], children
    )
    children = np.where(
        (nodes["leftChild"] < 0)[:, None], node_indices[:, None], children
    ).ravel()
    class_probs = _normalise_counts(np.stack(nodes["impurityStats"]))

    @F.arrow_udf("array<double>")
    def probability(inputs: pa.Array) -> pa.Array:
        values = inputs.flatten().to_numpy(zero_copy_only=False)
        row_starts = np.arange(len(inputs)) * len(spec.inputs)
        votes = np.zeros((len(inputs), class_probs.shape[1]))
        for root in roots:
            current = np.full(len(inputs), root)
            for _ in range(max_depth):
                value = values.take(row_starts + column.take(current))
                current = children.take(
                    2 * current
                    + ((value >= low.take(current)) & (value <= high.take(current)))
                )
            votes += class_probs.take(current, axis=0)
        offsets = np.arange(len(votes) + 1, dtype=np.int32) * votes.shape[1]
        return pa.ListArray.from_arrays(offsets, _normalise_counts(votes).ravel())

    input_cols = [
        *map(index_column, spec.categories),
        *(f"{name}_scaled" for name in spec.measures),
    ]
    return probability(F.array(*map(quoted, input_cols)))


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _read_saved_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> dict[str, np.ndarray]:
    """Return all nodes as arrays ordered by tree and node ID. PySpark exposes them only in the saved model data."""
    temp_dir = Folder(spark, f"{get_shared_folder(spark)}/trees-{uuid.uuid4().hex}")
    try:
        forest.save(temp_dir.path)
        nodes_df = spark.read.parquet(f"{temp_dir.path}/data").select(
            "treeID", "nodeData.*"
        )
        split_exprs = (
            "split.featureIndex AS slot",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        nodes = nodes_df.selectExpr(
            "treeID", "id", "leftChild", "rightChild", "impurityStats", *split_exprs
        ).toArrow()
    finally:
        temp_dir.file_system.delete(temp_dir.child(""), True)
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return {name: nodes[name].to_numpy() for name in nodes.column_names}
