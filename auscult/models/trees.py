"""Inspect fitted decision trees and random forests."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.models.classifiers import Model
from auscult.models.encoding import FeatureSlot
from auscult.runtime import create_local_dataframe, resolve_output_folder


@dataclass(frozen=True)
class Node:
    """A tree node with its training class counts.

    Rows go to the first child if their numeric feature is at most the threshold, or their indicator is equal to it.
    """

    class_counts: list[int]
    slot: FeatureSlot | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()

    @property
    def prediction(self) -> int:
        return self.class_counts.index(max(self.class_counts))

    def leaves(self) -> list["Node"]:
        """Return the leaves from left to right, matching MLlib's leaf indices."""
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def ends_at(self, depth: int) -> list["Node"]:
        """Return the leaves after pruning to ``depth``. As in training, siblings with equal predictions are merged."""
        pruned_leaves = (
            [leaf for child in self.children for leaf in child.ends_at(depth - 1)]
            if depth
            else []
        )
        return (
            pruned_leaves
            if len({leaf.prediction for leaf in pruned_leaves}) > 1
            else [self]
        )


def read_tree(spark: SparkSession, model: Model) -> Node:
    """Return the root of a model's decision tree. PySpark exposes the nodes only in the saved model data."""
    folder = resolve_output_folder(spark, None)
    model.classifier.save(folder)
    rows_by_id = {
        row.id: row
        for row in spark.read.parquet(f"{folder}/data").take(model.classifier.numNodes)
    }
    slots = model.encoding.slots

    def build_node(node_id: int) -> Node:
        row = rows_by_id[node_id]
        class_counts = [int(count) for count in row.impurityStats]
        if row.leftChild < 0:
            return Node(class_counts)
        children = (build_node(row.leftChild), build_node(row.rightChild))
        return Node(
            class_counts,
            slots[row.split.featureIndex],
            row.split.leftCategoriesOrThreshold[0],
            children,
        )

    return build_node(0)


def rule_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per node of a tree fitted on unscaled features. Rows matching node ``i``'s rule go to ``2i``."""

    def iter_rules(node: Node, node_id: int) -> Iterator[tuple]:
        rule, children = (None, None, None), node.children
        if node.slot and node.slot.kind == "measure":
            rule = (node.slot.column_name, None, node.threshold)
        elif node.slot:
            rule = (node.slot.column_name, node.slot.code, None)
            children = children if node.threshold else children[::-1]
        yield node_id, *rule, sum(node.class_counts), node.class_counts, node.prediction
        for child_index, child in enumerate(children):
            yield from iter_rules(child, 2 * node_id + child_index)

    schema = "node int, column_name string, code double, threshold double, n bigint, class_counts array<bigint>"
    return create_local_dataframe(
        spark, iter_rules(read_tree(spark, model), 1), f"{schema}, prediction int"
    )


def accuracy_by_depth(model: Model, test_df: DataFrame) -> DataFrame:
    """Return the leaf count, training accuracy and test accuracy for each depth limit up to the tree's maximum.

    Trees are grown greedily, so a shallower tree is a pruned version of the deepest one. A single fit and a single
    pass over ``test_df``, counting labels per leaf, therefore replace a fit and a pass per depth.
    """
    spark = test_df.sparkSession
    root = read_tree(spark, model)
    train_metrics, leaf_predictions = [], []
    for depth in range(1, model.classifier.getMaxDepth() + 1):
        pruned_leaves = root.ends_at(depth)
        train_metrics.append(
            (
                depth,
                len(pruned_leaves),
                sum(max(node.class_counts) for node in pruned_leaves)
                / sum(root.class_counts),
            )
        )
        predictions = (node.prediction for node in pruned_leaves for _ in node.leaves())
        leaf_predictions.extend(
            (depth, leaf_id, prediction)
            for leaf_id, prediction in enumerate(predictions)
        )

    leaf_counts_df = (
        model.pipeline.transform(test_df, {model.classifier.leafCol: "leaf"})
        .groupBy("leaf", "label")
        .count()
    )
    predictions_df = leaf_counts_df.join(
        create_local_dataframe(
            spark, leaf_predictions, "max_depth int, leaf double, prediction double"
        ),
        "leaf",
    )
    test_metrics_df = predictions_df.groupBy("max_depth").agg(
        F.sum("count").alias("n_test"),
        F.expr("sum(IF(prediction = label, count, 0)) / sum(count) AS test_accuracy"),
    )
    train_metrics_df = create_local_dataframe(
        spark, train_metrics, "max_depth int, n_leaves int, train_accuracy double"
    )
    return train_metrics_df.join(test_metrics_df, "max_depth", "left").fillna(
        {"n_test": 0}
    )


def slot_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return each slot's Gini importance in a tree or forest, with its source column and category."""
    importances = model.classifier.featureImportances.toArray().tolist()
    slots = enumerate(zip(model.encoding.slots, importances, strict=True))
    rows = (
        (position, slot.column_name, slot.category, importance)
        for position, (slot, importance) in slots
    )
    return create_local_dataframe(
        spark, rows, "slot int, column_name string, category string, importance double"
    )


def column_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Sum slot importances per input column. ``place`` is the rank by descending importance, ties broken by name."""
    totals = dict.fromkeys(model.encoding.spec.inputs, 0.0)
    for slot, importance in zip(
        model.encoding.slots, model.classifier.featureImportances.toArray(), strict=True
    ):
        totals[slot.column_name] += float(importance)
    ranked = sorted(totals.items(), key=lambda item: (-item[1], item[0]))
    rows = ((rank, *item) for rank, item in enumerate(ranked, start=1))
    return create_local_dataframe(
        spark, rows, "place int, column_name string, importance double"
    )
