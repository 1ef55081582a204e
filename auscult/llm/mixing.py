"""Mix sources to target weights using block-level sampling.

Each source's documents are concatenated and split into blocks with a fixed word count. Each output shard allocates its
slots to sources with a multinomial draw. A source's draws are indexed across all shards, and a keyed permutation, which
differs per epoch, maps each draw index to a block index. Blocks are then joined on that index.

No step collects all of a source's documents or blocks in one place, and the source table also stays in Spark.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.sampling import SEED
from auscult.llm.documents import (
    bind_once,
    document_key,
    with_document_key,
    deduplicate_by_key,
    text_or_empty,
    replace_text,
)
from auscult.llm.ordering import with_row_number, with_prefix_sums
from auscult.llm.scratch import Scratch, checkpoint_result
from auscult.llm.tasks import Rows, map_rows
from auscult.operators.keyed import null_safe_join
from auscult.runtime import broadcast_if_small, create_local_dataframe

# Each sampling task handles at most this many shards and roughly this many sources.
_SHARDS_PER_BATCH = 64
_SOURCES_PER_BATCH = 4096
_FEISTEL_ROUNDS = 6

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame, Scratch], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame, _: Scratch) -> DataFrame:
        weight_lookup = create_local_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(
            sources, broadcast_if_small(weight_lookup), ["source"], "left"
        ).fillna(0.0, "weight")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame, scratch: Scratch) -> DataFrame:
        ordered = with_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            scratch,
        )
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (F.col("number") % len(weights)).cast("int"),
        )
        return ordered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed to the other sources by weight.
    """

    weights: Weights
    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = SEED


class MixPlan(NamedTuple):
    """An assignment of document segments to output slots.

    ``documents`` has one row per input row: its ``document`` key, ``source``, ``size`` in words and ``offset`` within
    the source, plus the ``source_size`` and the source's ``target``. ``pieces`` lists the segments in each ``shard``
    and ``slot``: ``length`` words from ``start`` in the document at ``offset`` in ``source``, for a given ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Assign document segments to output slots. The plan is deterministic for the same rows and config.

    Each source contributes its target rounded to a whole word, with its last draw truncated to fit. A source's trailing
    partial block comes last in each epoch. A null ``source`` is treated as a separate source. Texts without words are
    never sampled, and duplicate rows count as separate documents. Texts are read in full regardless of length, other
    columns are ignored, and empty input returns no rows.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            docs.select(
                document_key("source"),
                F.col("source").cast("string"),
                word_count.alias("size"),
            )
        )
        doc_offsets = with_prefix_sums(
            doc_sizes, ["source", "document"], ["size"], scratch, by="source"
        )
        doc_offsets = doc_offsets.withColumnRenamed("size_before", "offset")
        sources = scratch.store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = scratch.store(
            _allocate_source_targets(config.weights(sources, scratch), config, scratch)
        )
        documents = checkpoint_result(
            null_safe_join(doc_offsets, broadcast_if_small(targets), ["source"])
        )
        return MixPlan(
            documents,
            _map_slots_to_segments(
                documents,
                checkpoint_result(_assign_slots(targets, config)),
                config.block_words,
            ),
        )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return ``plan.documents`` with each document's sampled word count, including repeats, in ``taken``."""
    join_keys = ["document", "offset"]
    sampled_counts = plan.pieces.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
    return plan.documents.join(sampled_counts, join_keys, "left").fillna(0, "taken")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch. Partially sampled documents keep only the sampled text."""
    span = F.struct("start", "length")
    doc_epochs = plan_mix(docs, config).pieces.groupBy(
        "document", "offset", "size", "epoch"
    )
    doc_epochs = doc_epochs.agg(
        F.sort_array(F.collect_list(span)).alias("taken"),
        F.sum("length").alias("n_taken"),
    )
    excerpts = bind_once(
        F.regexp_extract_all("row.text", F.lit(r"\S+\s*"), 0),
        lambda words: F.transform(
            "taken",
            lambda segment: F.slice(words, segment["start"] + 1, segment["length"]),
        ),
    )
    text = F.when(F.col("n_taken") == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.flatten(excerpts), "")
    )
    return replace_text(
        deduplicate_by_key(with_document_key(docs, "source")).join(
            doc_epochs, "document"
        ),
        text,
    )


def mix_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as training blocks: one row per ``shard`` and ``slot`` with its ``source`` and ``words``."""
    segment = F.struct("shard", "slot", "source", "offset", "start", "length")
    doc_segments = (
        plan_mix(docs, config)
        .pieces.groupBy("document", "offset")
        .agg(F.collect_list(segment).alias("parts"))
    )
    texts = deduplicate_by_key(docs.select(document_key("source"), "text")).join(
        doc_segments.drop("offset"), "document"
    )
    segments = texts.select(
        F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"), "parts"
    )
    segments = segments.select("words", F.inline("parts")).withColumn(
        "words", F.expr("slice(words, start + 1, length)")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("offset", "words")))["words"]
    return segments.groupBy("shard", "slot", "source").agg(
        F.flatten(ordered_words).alias("words")
    )


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the pseudorandom permutation of ``range(size)`` selected by ``key``.

    Uses a Feistel network over the next power of four, cycle-walking until the value is back in range (Black and
    Rogaway, 2002). No lookup table is built, so any task can map any index regardless of source size.
    """
    value, size, key = (
        np.asarray(array).astype(np.uint64) for array in (index, size, key)
    )
    half_bits = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    pending = np.ones(len(value), bool)
    while pending.any():
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = value[pending] >> bits
        right = value[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64_finalise(
                    _splitmix64_finalise(key[pending] + round_index) ^ right
                )
                & mask
            )
        value[pending] = left << bits | right
        pending = value >= size
    return value.astype(np.int64)


def draw_counts(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted by and capped at each source's ``remaining`` draws, resampling any excess."""
    counts = np.zeros_like(remaining)
    while n_unfilled := n_slots - counts.sum():
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, available / available.sum()), available
        )
    return counts


def _splitmix64_finalise(value: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9
    value = (value ^ value >> 27) * 0x94D049BB133111EB
    return value ^ value >> 31


def _allocate_source_targets(
    sources: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Allocate the budget by water-filling: each target is ``min(limit, scale * weight)`` for a common scale.

    Sources saturate in order of ``limit / weight``. Assuming that the first k are saturated underestimates the scale
    unless k is correct, so the true scale is the maximum over all k.
    """
    sources = sources.withColumn(
        "limit", F.col("source_size") * float(config.max_epochs)
    )
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter("weight > 0").selectExpr(
        "source", "weight", "limit", "limit / weight AS full_at"
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    active_sources = with_prefix_sums(
        active_sources, ["full_at", "source"], ["weight", "limit"], scratch
    )
    remaining_weight = F.greatest(
        total_weight - F.col("weight_before"), F.col("weight")
    )
    scale = (
        active_sources.agg(
            F.max((budget - F.col("limit_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        F.least("limit", scale * F.col("weight")).alias("target"),
    )


def _assign_slots(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per ``shard`` and ``slot`` with its assigned ``source``, ``block``, ``epoch`` and ``n_words``."""
    block_words = config.block_words
    seed = config.seed
    quotas = targets.withColumn("wanted", F.rint("target").cast("long")).filter(
        "wanted > 0"
    )
    quotas = quotas.selectExpr(
        "source",
        "source_size",
        "wanted",
        f"xxhash64({seed}, source) AS key",
        f"wanted div source_size * ceil(source_size / {block_words}) + ceil(wanted % source_size / {block_words}) AS draws",
    )
    n_sources, n_draws = quotas.agg(
        F.count("*"), F.coalesce(F.sum("draws"), F.lit(0))
    ).first()
    n_shards = max(1, math.ceil(n_draws / config.shard_blocks))

    def sample_batches(batches: Rows) -> Iterator[tuple]:
        for (
            first_shard,
            source_bucket,
            names,
            sizes,
            target_words,
            keys,
            next_draw,
            end_draw,
        ) in batches:
            rng = np.random.default_rng([seed, first_shard, source_bucket])
            shards = range(first_shard, min(first_shard + _SHARDS_PER_BATCH, n_shards))
            for shard in shards:
                remaining = end_draw - next_draw
                counts = draw_counts(
                    rng, remaining.sum() // (shards.stop - shard), remaining
                )
                source_index = np.repeat(np.arange(len(counts)), counts)
                draw_index = (
                    np.arange(len(source_index))
                    + (next_draw - np.cumsum(counts) + counts)[source_index]
                )
                blocks = _sample_blocks(
                    draw_index,
                    sizes[source_index],
                    target_words[source_index],
                    keys[source_index],
                    block_words,
                )
                yield from (
                    (shard, *slot)
                    for slot in zip(
                        names[source_index], *(column.tolist() for column in blocks)
                    )
                )
                next_draw = next_draw + counts

    # Each batch of shards gets a proportional share of every source's draws, so batches can be sampled in parallel.
    first_shard = F.explode(
        F.sequence(F.lit(0), F.lit(n_shards - 1), F.lit(_SHARDS_PER_BATCH))
    )
    batch_quotas = quotas.withColumn("first_shard", first_shard).selectExpr(
        "first_shard",
        f"pmod(key, {max(1, math.ceil(n_sources / _SOURCES_PER_BATCH))}) AS family",
        f"""struct(source, source_size, wanted, key, draws * first_shard div {n_shards} AS first_draw,
            draws * least(first_shard + {_SHARDS_PER_BATCH}, {n_shards}) div {n_shards} AS last_draw) AS share""",
    )
    batches = batch_quotas.groupBy("first_shard", "family").agg(
        F.sort_array(F.collect_list("share")).alias("shares")
    )
    fields = (f"shares.{name}" for name in batch_quotas.schema["share"].dataType.names)
    schema = "shard long, source string, epoch long, block long, n_words long"
    slots = map_rows(
        batches.select("first_shard", "family", *fields), sample_batches, schema
    )
    block_keys = ["source", "epoch", "block"]
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), *block_keys), *block_keys
    )
    return slots.withColumn("slot", F.row_number().over(slot_window) - 1)


def _sample_blocks(
    draw_index: np.ndarray,
    source_size: np.ndarray,
    target_words: np.ndarray,
    key: np.ndarray,
    block_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the epoch, block index and sampled word count for each draw from a source."""
    epoch, index = np.divmod(draw_index, -(-source_size // block_words))
    n_full = source_size // block_words
    is_full = index < n_full
    block = index.copy()
    block[is_full] = permute(
        index[is_full], n_full[is_full], (key + _FEISTEL_ROUNDS * epoch)[is_full]
    )
    remaining_words = (
        np.minimum(source_size, target_words - epoch * source_size)
        - index * block_words
    )
    return epoch, block, np.minimum(remaining_words, block_words)


def _map_slots_to_segments(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    block_index = F.expr(
        f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
    )
    blocks = documents.filter("size > 0").select(
        "document", "source", "offset", "size", block_index.alias("block")
    )
    block_start = F.col("block") * block_words - F.col("offset")
    start = F.greatest(block_start, F.lit(0))
    stop = F.least(block_start + F.col("n_words"), F.col("size"))
    span_cols = {"start": start.cast("int"), "length": (stop - start).cast("int")}
    # Force a sort-merge join: slots derive from the small source table, so Spark would underestimate their size
    # and broadcast them.
    joined = null_safe_join(blocks, slots.hint("merge"), ["source", "block"])
    return joined.withColumns(span_cols).filter("length > 0").drop("n_words")
