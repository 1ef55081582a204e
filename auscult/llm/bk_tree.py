"""Find all 64-bit fingerprints within a Hamming radius of each other, using sharded BK-trees.

In a BK-tree (Burkhard and Keller, 1973) each child is keyed by its distance to its parent. By the triangle inequality,
a search only needs to follow edges whose key is within the radius of the probe's distance to the node.

If the bits are partitioned into ``radius + 1`` bands, two fingerprints within the radius match on at least one band.
A shard holds the fingerprints that match on one band, so each lookup searches a few small trees instead of all trees.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.components import EDGE_SCHEMA, local_components
from auscult.llm.scratch import Scratch
from auscult.llm.tasks import Rows, map_rows
from auscult.runtime import broadcast_if_small

MAX_TREE_SIZE = 1024

_MAX_BROADCAST_NODES = 250_000
_ALL_BITS = 2**64 - 1
_SHARD_KEY = ["mask", "masked"]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & _ALL_BITS).bit_count()


class BKTree:
    """A BK-tree of distinct fingerprints. ``values`` and ``parents`` are enough to rebuild it in another task."""

    def __init__(self, values: Sequence[int], parents: Sequence[int]):
        self.values = [values[0]]
        self.parents = [-1]
        self._children = [{}]
        for value, parent in zip(values[1:], parents[1:]):
            self._attach(value, parent)

    @classmethod
    def grow(cls, values: Iterable[int]) -> "BKTree":
        root, *remaining = values
        tree = cls([root], [-1])
        for value in remaining:
            node = 0
            while child := tree._children[node].get(
                hamming_distance(value, tree.values[node])
            ):
                node = child
            tree._attach(value, node)
        return tree

    def _attach(self, value: int, parent: int) -> None:
        self._children[parent][hamming_distance(value, self.values[parent])] = len(
            self.values
        )
        self.values.append(value)
        self.parents.append(parent)
        self._children.append({})

    def within(self, probe: int, radius: int) -> Iterator[int]:
        stack = [0]
        while stack:
            node = stack.pop()
            distance = hamming_distance(probe, self.values[node])
            if distance <= radius:
                yield self.values[node]
            stack += [
                child
                for edge, child in self._children[node].items()
                if abs(edge - distance) <= radius
            ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    scratch: Scratch,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Return edges that connect, directly or transitively, all distinct ``fingerprint`` pairs within ``radius`` bits.

    Trees are built on the executors and joined to the probes with a broadcast join if their measured size allows, or a
    shuffle join otherwise. Each search emits at most one edge per fingerprint, regardless of its neighbour count.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")

    def build_trees(shards: Rows) -> Iterator[tuple]:
        for mask, masked, members in shards:
            tree = BKTree.grow(members.tolist())
            yield mask, masked, tree.values, tree.parents

    def search_trees(shards: Rows) -> Iterator[tuple]:
        for probes, values, parents in shards:
            tree = BKTree(values.tolist(), parents.tolist())
            yield from local_components(
                (probe, match)
                for probe in probes.tolist()
                for match in tree.within(probe, radius)
            )

    # More than 2^radius distinct fingerprints must vary in more than radius bits, so such a shard can always be split.
    members = _assign_shards(
        fingerprints, radius, max(max_tree_size, 2**radius), scratch
    )
    probes = members.groupBy(*_SHARD_KEY).agg(
        F.sort_array(F.collect_set("fingerprint")).alias("probes")
    )
    probes = scratch.store(probes.filter(F.size("probes") > 1))
    trees = scratch.store(
        map_rows(
            probes,
            build_trees,
            "mask long, masked long, values array<long>, parents array<int>",
        )
    )
    # Trees vary in size, so check the total node count before fetching any to measure the broadcast size.
    if (trees.agg(F.sum(F.size("parents"))).first()[0] or 0) <= _MAX_BROADCAST_NODES:
        trees = broadcast_if_small(trees)
    return map_rows(
        probes.join(trees, _SHARD_KEY).select("probes", "values", "parents"),
        search_trees,
        EDGE_SCHEMA,
    )


def _assign_shards(
    fingerprints: DataFrame, radius: int, max_size: int, scratch: Scratch
) -> DataFrame:
    """Assign each fingerprint to its shards, splitting oversized shards on the bits that vary among their members."""
    pending_members = fingerprints.select(
        "fingerprint", _split_masks(F.expr("0L"), F.expr("-1L"), radius)
    )
    assigned = []
    while True:
        members = pending_members.select(
            "fingerprint", F.explode("masks").alias("mask")
        )
        members = members.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        shard_stats = members.groupBy(*_SHARD_KEY).agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized = shard_stats.filter(
            (F.col("n") > max_size) & (F.bit_count("varying") > radius)
        )
        oversized = scratch.store(
            oversized.select(
                *_SHARD_KEY, _split_masks(F.col("mask"), F.col("varying"), radius)
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, members)
        oversized = broadcast_if_small(oversized)
        assigned.append(members.join(oversized, _SHARD_KEY, "left_anti"))
        pending_members = scratch.store(
            members.join(oversized, _SHARD_KEY)
            .select("fingerprint", "masks")
            .distinct()
        )


def _split_masks(mask: Column, varying_bits: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks that extend ``mask``, distributing ``varying_bits`` among them round-robin."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    bits = F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % (radius + 1) == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), build_band_mask).alias(
        "masks"
    )
