"""Turning trees into stock MLlib models, which then score, save and report importances like any other."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from auscult.runtime import create_local_dataframe, get_shared_folder
from auscult.sources.files import Folder

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int"
)
_SPLIT_FIELDS = ("featureIndex", "leftCategoriesOrThreshold", "numCategories")


class Rule(NamedTuple):
    """A slot's measure is at most ``threshold`` or, without one, its indicator is set."""

    slot: int
    threshold: float | None


class Branch(NamedTuple):
    """A node with the training rows that reach it. The first child takes those that meet the rule."""

    class_counts: list[int]
    rule: Rule | None = None
    children: tuple["Branch", ...] = ()

    @property
    def prediction(self) -> int:
        return self.class_counts.index(max(self.class_counts))

    def cut_at(self, depth: int) -> "Branch":
        """The top ``depth`` levels of rules, with one leaf in place of two that agree."""
        children = (
            tuple(child.cut_at(depth - 1) for child in self.children) if depth else ()
        )
        if (
            any(child.children for child in children)
            or len({child.prediction for child in children}) > 1
        ):
            return self._replace(children=children)
        return Branch(self.class_counts)


def gini(class_counts: np.ndarray) -> np.ndarray:
    """The impurity of the counts along the last axis, which is 0 where there are none."""
    shares = class_counts / np.maximum(class_counts.sum(axis=-1, keepdims=True), 1)
    return (shares * (1 - shares)).sum(axis=-1)


def build_mllib_model(
    spark: SparkSession, classifier: Estimator, trees: Sequence[Branch], n_slots: int
) -> Transformer:
    """The classifier's kind of model with these trees. PySpark takes nodes only in the tables it saves them as."""
    is_forest = isinstance(classifier, RandomForestClassifier)
    kind = (
        RandomForestClassificationModel
        if is_forest
        else DecisionTreeClassificationModel
    )
    settings = {
        param.name: classifier.getOrDefault(param)
        for param in classifier.params
        if classifier.isSet(param)
    }
    sizes = {
        "numFeatures": n_slots,
        "numClasses": len(trees[0].class_counts),
        "numTrees": len(trees),
    }

    def metadata(model: type, params: dict) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": classifier.uid,
        }
        name = f"org.apache.spark.ml.classification.{model.__name__}"
        params = {"paramMap": params, "defaultParamMap": {"impurity": "gini"}}
        return json.dumps({"class": name, **origin, **params, **sizes})

    nodes = create_local_dataframe(
        spark,
        (
            (number, *row)
            for number, root in enumerate(trees)
            for row in _iter_node_rows(root)
        ),
        _NODE_SCHEMA,
    )
    nodes = nodes.withColumn("split", F.struct(*_SPLIT_FIELDS)).drop(*_SPLIT_FIELDS)
    scratch = Folder(spark, f"{get_shared_folder(spark)}/trees-{uuid.uuid4().hex}")
    try:
        create_local_dataframe(
            spark, [[metadata(kind, settings)]], "text string"
        ).write.text(f"{scratch.path}/metadata")
        if is_forest:
            own = {
                name: value for name, value in settings.items() if name != "numTrees"
            }
            members = (
                (number, metadata(DecisionTreeClassificationModel, own), 1.0)
                for number in range(len(trees))
            )
            members = create_local_dataframe(
                spark, members, "treeID int, metadata string, weights double"
            )
            members.write.parquet(f"{scratch.path}/treesMetadata")
            nodes = nodes.select(
                "treeID", F.struct(*nodes.columns[1:]).alias("nodeData")
            )
        nodes.write.parquet(f"{scratch.path}/data")
        return kind.load(scratch.path)
    finally:
        scratch.file_system.delete(scratch.child(""), True)


def _iter_node_rows(root: Branch) -> Iterator[tuple]:
    """A tree's nodes level by level, so that each child has a higher number than its parent."""
    nodes, first_children = [root], []
    for node in nodes:
        first_children.append(len(nodes))
        nodes.extend(node.children)
    counts = np.array([node.class_counts for node in nodes], float)
    sizes = counts.sum(axis=1).tolist()
    impurities = gini(counts).tolist()

    for number, (node, first) in enumerate(zip(nodes, first_children)):
        figures = (
            number,
            float(node.prediction),
            impurities[number],
            counts[number].tolist(),
            int(sizes[number]),
        )
        if not node.children:
            yield *figures, -1.0, -1, -1, -1, [], -1
            continue
        remaining = (
            sum(sizes[child] * impurities[child] for child in (first, first + 1))
            / sizes[number]
        )
        test = (
            ([1.0], 2) if node.rule.threshold is None else ([node.rule.threshold], -1)
        )
        yield *figures, max(
            impurities[number] - remaining, 0.0
        ), first, first + 1, node.rule.slot, *test
