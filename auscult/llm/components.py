"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.llm.scratch import Scratch
from auscult.llm.tasks import Rows, map_rows
from auscult.runtime import rows_per_task

EDGE_SCHEMA = "node long, root long"


def local_components(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Run union-find in memory and return one edge from each non-root node to its component's minimum node."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for src, dst in edges:
        src, dst = find_root(src), find_root(dst)
        if src != dst:
            parents[max(src, dst)] = min(src, dst)
    return ((node, find_root(node)) for node in parents)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edges`` to ``root``, the minimum node of its component.

    Adjacency lists are never collected, since both steps only need the minimum neighbour. Each iteration also runs
    union-find on bounded batches of edges within tasks, which resolves most components early. No component has to fit
    in a single task.
    """
    batch_size = rows_per_task(edges.sparkSession)

    def reduce_batches(rows: Rows) -> Iterator[tuple]:
        for batch in batched(rows, batch_size):
            yield from local_components(batch)

    edges = edges.toDF("node", "root")
    while True:
        edges = scratch.store(
            map_rows(
                edges.hint("rebalance", "root"), reduce_batches, EDGE_SCHEMA
            ).distinct()
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(scratch.store(_large_star(edges, scratch)), scratch)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, root AS other), struct(root AS node, node AS other)))"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("n"), F.min("other").alias("least"))
    )
    return node_stats.filter("least < node AND n > 1").count() == 0


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = scratch.store(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = scratch.store(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    return edges.join(min_neighbours, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
