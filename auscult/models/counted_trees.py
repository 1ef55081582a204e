"""Histogram-based Gini trees and forests for tables of any size, trained on class counts aggregated level by level.

MLlib caches each row's bootstrap weight and node ID for every tree, about 1 kB per row for 100 trees, and slows down
sharply once that exceeds executor memory. This module stores only a hash and one bin per input for each row, and
recomputes the weights and nodes on each pass. The algorithm is the same: equal-frequency bins, a Poisson bootstrap of
all rows, a random subset of sqrt(n) feature slots per node, and merging of sibling leaves with the same prediction.
Only the random number generation differs from MLlib.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import as_number
from auscult.models.encoding import Encoding
from auscult.models.layout import MAX_ROWS_PER_PARTITION, task_count
from auscult.models.stock_trees import Branch, Rule, gini, build_mllib_model
from auscult.runtime import cached, map_concurrently

# Both values match MLlib, which also computes bin edges from a sample of this size and then bins all rows.
_BINS, _ROWS_FOR_EDGES = 32, 10_000

_SUPPORTED_PARAMS = {
    "maxDepth",
    "numTrees",
    "seed",
    "minInfoGain",
    "cacheNodeIds",
    "maxMemoryInMB",
}

# Lookup table from a 16-bit hash to a row's bootstrap weight, using the inverse CDF of Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_WEIGHT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class _TreeConfig(NamedTuple):
    """Training hyperparameters, excluding the number of trees and their depth."""

    seed: int
    bootstrap: bool
    slots_per_node: int
    min_gain: float


class _Bins(NamedTuple):
    """A feature slot's bin range within one input column. Measures have bin ``edges``; indicators use a single bin."""

    column: int
    start: int
    stop: int
    edges: np.ndarray | None


@dataclass
class _Tree:
    """A tree in training. Node ``i`` routes rows matching its rule left to ``2i`` and the rest right to ``2i + 1``.

    ``splits`` maps a node to its split slot and last matching bin. ``drawn`` maps an open node to its candidate slots.
    """

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    drawn: dict[int, list[int]] = field(default_factory=dict)


def supports_histogram_fit(classifier: Estimator) -> bool:
    """Return whether the classifier is a tree or forest that sets only parameters supported by histogram training."""
    is_tree = isinstance(classifier, DecisionTreeClassifier | RandomForestClassifier)
    return (
        is_tree
        and {param.name for param in classifier.params if classifier.isSet(param)}
        <= _SUPPORTED_PARAMS
    )


def fit_histogram_trees(
    train: DataFrame,
    encoding: Encoding,
    classifiers: Mapping[str, Estimator],
    key: Sequence[str],
    n_classes: int,
) -> dict[str, Transformer]:
    """Fit trees and forests to ``label`` on all rows, returning standard MLlib models over the encoded feature vector.

    Sampling depends only on the seed and row values, not on partitioning or forest size, so forests that differ only
    in size are all truncated from the largest one. Fits with the same seed share one cached copy of the binned rows
    and run concurrently.
    """
    n_slots = len(encoding.slots)
    sizes_by_recipe = defaultdict(dict)
    fitted = {}
    for name, classifier in classifiers.items():
        is_forest = isinstance(classifier, RandomForestClassifier)
        n_trees = classifier.getNumTrees() if is_forest else 1
        slots_per_node = math.ceil(math.sqrt(n_slots)) if n_trees > 1 else n_slots
        recipe = _TreeConfig(
            classifier.getSeed(), is_forest, slots_per_node, classifier.getMinInfoGain()
        )
        sizes_by_recipe[recipe][name] = n_trees, classifier.getMaxDepth()

    def grow_largest_forest(
        blocks: DataFrame, slots: Sequence[_Bins], recipe: _TreeConfig
    ) -> list[Branch]:
        return _grow_trees(
            blocks,
            slots,
            recipe,
            *map(max, zip(*sizes_by_recipe[recipe].values())),
            n_classes,
        )

    roots = {}
    for seed in {recipe.seed for recipe in sizes_by_recipe}:
        blocks, slots = _binned(train, encoding, key, seed, n_classes)
        with cached(blocks):
            recipes = [recipe for recipe in sizes_by_recipe if recipe.seed == seed]
            roots |= map_concurrently(
                train.sparkSession, partial(grow_largest_forest, blocks, slots), recipes
            )
    for recipe, sizes in sizes_by_recipe.items():
        for name, (n_trees, depth) in sizes.items():
            trees = [root.cut_at(depth) for root in roots[recipe][:n_trees]]
            fitted[name] = build_mllib_model(
                train.sparkSession, classifiers[name], trees, n_slots
            )
    return fitted


def _binned(
    train: DataFrame, encoding: Encoding, key: Sequence[str], seed: int, n_classes: int
) -> tuple[DataFrame, list[_Bins]]:
    """Return the binned rows packed into evenly partitioned blocks, and the bin range of each slot.

    A block holds one hash per row and one cell per input and row, encoded as ``bin * n_classes + label``.
    """
    spec = encoding.spec
    df = train.select(
        F.xxhash64(F.lit(seed), *key, "label", *map(as_number, spec.inputs)).alias(
            "_hash"
        ),
        F.col("label").cast("double"),
        *map(as_number, spec.categories),
        *(F.expr(encoding.measure_sql(name)).alias(name) for name in spec.measures),
    )
    sample = df.orderBy("_hash").limit(_ROWS_FOR_EDGES).toArrow()
    edges = {name: _bin_edges(sample[name].to_numpy()) for name in spec.measures}
    codes = {
        name: pd.Index(category_codes, float)
        for name, category_codes in encoding.codes.items()
    }

    slots = []
    for slot in encoding.slots:
        name, column = slot.column_name, spec.inputs.index(slot.column_name)
        if slot.kind == "measure":
            slots.append(_Bins(column, 0, len(edges[name]) + 1, edges[name]))
        else:
            bin_index = (
                codes[name].get_loc(slot.code)
                if slot.kind == "code"
                else len(codes[name])
            )
            slots.append(_Bins(column, bin_index, bin_index + 1, None))
    cell_dtype = np.min_scalar_type(
        max([_BINS, *(len(index) + 1 for index in codes.values())]) * n_classes
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            if not np.isin(values["label"], range(n_classes)).all():
                raise ValueError(
                    f"every label must be a whole number from 0 to {n_classes - 1}"
                )
            if not all(np.isfinite(values[name]).all() for name in spec.measures):
                raise ValueError(
                    "every measure of a training row must be a finite number"
                )
            bins = [
                codes[name].get_indexer(values[name]) % (len(codes[name]) + 1)
                for name in spec.categories
            ]
            bins += [
                np.searchsorted(edges[name], values[name]) for name in spec.measures
            ]
            cells = (np.stack(bins) * n_classes + values["label"].astype(int)).astype(
                cell_dtype
            )
            yield pa.record_batch(
                {
                    "hashes": [values["_hash"].tobytes()],
                    "cells": [[col.tobytes() for col in cells]],
                }
            )

    blocks = df.mapInArrow(pack_blocks, "hashes binary, cells array<binary>")
    return blocks.repartition(task_count(train.sparkSession, encoding.n_rows)), slots


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if there are few, else those nearest the bin quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    edges, cumulative_counts = [], np.cumsum(counts)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target = (len(edges) + 1) * len(values) / _BINS
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
    return np.array(edges)


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the row hashes and each input's cells, concatenating blocks into chunks sized for one task."""

    def concat_blocks(blocks: list[dict]) -> tuple[np.ndarray, list[np.ndarray]]:
        hashes = np.frombuffer(b"".join(block["hashes"] for block in blocks), np.uint64)
        columns = map(b"".join, zip(*(block["cells"] for block in blocks)))
        return hashes, [
            np.frombuffer(cells, f"u{len(cells) // len(hashes)}") for cells in columns
        ]

    buffer, n_rows = [], 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        buffer.append(block)
        n_rows += len(block["hashes"]) // 8
        if n_rows >= 2 * MAX_ROWS_PER_PARTITION:
            yield concat_blocks(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield concat_blocks(buffer)


def _grow_trees(
    blocks: DataFrame,
    slots: Sequence[_Bins],
    recipe: _TreeConfig,
    n_trees: int,
    depth: int,
    n_classes: int,
) -> list[Branch]:
    """Grow all trees by one level per pass over the data and return their root nodes."""
    trees = [_Tree() for _ in range(n_trees)]
    rngs = [
        np.random.default_rng([recipe.seed % 2**64, tree_id])
        for tree_id in range(n_trees)
    ]
    # Each tree rehashes the row hashes with its own odd multiplier.
    factors = [rng.integers(2**64, dtype=np.uint64) | np.uint64(1) for rng in rngs]
    class_counts = {}
    open_nodes = [(tree_id, 1) for tree_id in range(n_trees)]

    for _ in range(max(depth, 1)):
        for tree_id, node in open_nodes:
            candidate_slots = rngs[tree_id].choice(
                len(slots), recipe.slots_per_node, replace=False
            )
            trees[tree_id].drawn[node] = sorted(candidate_slots.tolist())
        splits = _best_splits(blocks, trees, factors, slots, recipe, n_classes)
        open_nodes = []
        for tree_id, node, slot, last_bin, total, left_counts in splits:
            del trees[tree_id].drawn[node]
            class_counts[tree_id, node] = total
            if slot is not None:
                trees[tree_id].splits[node] = slot, last_bin
                for child, counts in enumerate(
                    [left_counts, [n - left for n, left in zip(total, left_counts)]],
                    2 * node,
                ):
                    class_counts[tree_id, child] = counts
                    if max(counts) < sum(counts):
                        open_nodes.append((tree_id, child))
        if not open_nodes:
            break

    def to_branch(tree_id: int, node: int) -> Branch:
        if node not in trees[tree_id].splits:
            return Branch(class_counts[tree_id, node])
        slot, last_bin = trees[tree_id].splits[node]
        rule = Rule(
            slot,
            None if slots[slot].edges is None else float(slots[slot].edges[last_bin]),
        )
        return Branch(
            class_counts[tree_id, node],
            rule,
            (to_branch(tree_id, 2 * node), to_branch(tree_id, 2 * node + 1)),
        )

    return [to_branch(tree_id, 1) for tree_id in range(n_trees)]


def _best_splits(
    blocks: DataFrame,
    trees: Sequence[_Tree],
    factors: Sequence[np.uint64],
    slots: Sequence[_Bins],
    recipe: _TreeConfig,
    n_classes: int,
) -> list[tuple]:
    """Find the best splits in one pass by building partial histograms per partition and merging them by tree."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, columns in _unpack_blocks(batches):
            for tree_id, tree in enumerate(trees):
                if tree.drawn:
                    weights = (
                        _bootstrap_weights(hashes, factors[tree_id])
                        if recipe.bootstrap
                        else np.ones(len(hashes), "u1")
                    )
                    counts = _build_node_histograms(
                        tree, columns, weights, slots, n_classes
                    )
                    yield pa.record_batch(
                        {
                            "tree": [tree_id],
                            "counts": [counts.astype(np.uint32).tobytes()],
                        }
                    )

    def select_splits(histograms: pd.DataFrame) -> pd.DataFrame:
        tree_id = histograms["tree"].iloc[0]
        counts = sum(
            np.frombuffer(histogram, np.uint32).astype(np.int64)
            for histogram in histograms["counts"]
        )
        tree_splits = _find_best_splits(
            trees[tree_id], counts.reshape(-1, n_classes), slots, recipe.min_gain
        )
        return pd.DataFrame([(tree_id, *split) for split in tree_splits], dtype=object)

    schema = "tree long, node long, slot long, last_bin long, total array<long>, meeting array<long>"
    # Set the partition count explicitly, because a small shuffle can still contain many nodes to evaluate.
    n_partitions = min(len(trees), blocks.rdd.getNumPartitions())
    histograms = blocks.mapInArrow(
        build_histograms, "tree long, counts binary"
    ).repartition(n_partitions, "tree")
    splits = histograms.groupBy("tree").applyInPandas(select_splits, schema).toArrow()
    return sorted(zip(*splits.to_pydict().values()))


def _bootstrap_weights(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    tree_hashes = hashes * factor
    tree_hashes >>= 48
    return _BOOTSTRAP_WEIGHT_TABLE.take(tree_hashes.view(np.int64))


def _build_node_histograms(
    tree: _Tree,
    columns: Sequence[np.ndarray],
    weights: np.ndarray,
    slots: Sequence[_Bins],
    n_classes: int,
) -> np.ndarray:
    """Return a flat array of each open node's class totals followed by per-bin class counts for its candidate slots."""
    rows_by_node = {1: np.flatnonzero(weights > 0)}
    for node, (slot, last_bin) in tree.splits.items():
        rows, (column, start, *_) = rows_by_node.pop(node), slots[slot]
        cells = columns[column].take(rows)
        left_mask = (cells >= start * n_classes) & (cells < (last_bin + 1) * n_classes)
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows.compress(
            left_mask
        ), rows.compress(~left_mask)

    counts = []
    for node, candidate_slots in tree.drawn.items():
        rows = rows_by_node[node]
        counts_by_column = {}
        slot_counts = []
        node_weights = weights.take(rows).astype(float)
        # Slots are ordered by bin, so a column's last slot determines the minimum length of its histogram.
        for column, start, stop, _ in (
            slots[slot] for slot in reversed(candidate_slots)
        ):
            if column not in counts_by_column:
                counts_by_column[column] = np.bincount(
                    columns[column].take(rows), node_weights, stop * n_classes
                )
            slot_counts.append(
                counts_by_column[column][start * n_classes : stop * n_classes]
            )
        column_counts = counts_by_column[column]
        counts += [
            np.bincount(np.arange(len(column_counts)) % n_classes, column_counts),
            *reversed(slot_counts),
        ]
    return np.concatenate(counts)


def _find_best_splits(
    tree: _Tree, counts: np.ndarray, slots: Sequence[_Bins], min_gain: float
) -> Iterator[tuple]:
    """Yield each open node with its best split's slot and last bin, its class totals and its left child's class counts.

    The slot, last bin and left counts are ``None`` if the node has no valid split.
    """
    offset = 0
    for node, candidate_slots in tree.drawn.items():
        total, rules, left_counts = counts[offset], [], []
        offset += 1
        for slot in candidate_slots:
            bins = range(slots[slot].start, slots[slot].stop)
            rules += [(slot, last_bin) for last_bin in bins]
            left_counts.append(counts[offset : offset + len(bins)].cumsum(axis=0))
            offset += len(bins)
        left_counts = np.concatenate(left_counts)
        left_fraction = left_counts.sum(axis=1) / max(total.sum(), 1)
        gains = (
            gini(total)
            - left_fraction * gini(left_counts)
            - (1 - left_fraction) * gini(total - left_counts)
        )
        best = np.where((left_fraction > 0) & (left_fraction < 1), gains, -1).argmax()
        if 0 < left_fraction[best] < 1 and gains[best] > 0 and gains[best] >= min_gain:
            yield node, *rules[best], total.tolist(), left_counts[best].tolist()
        else:
            yield node, None, None, total.tolist(), None
