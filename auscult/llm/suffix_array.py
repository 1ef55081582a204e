"""Build a generalized suffix array with the DC3 difference-cover algorithm (Kärkkäinen and Sanders, 2003).

Each input string is a row with a unique, non-negative ``string`` id and a ``symbols`` array of longs. Suffixes never
cross string boundaries, and equal suffixes are ordered by string id. Sort keys are therefore unique, so sorts stay
balanced across tasks no matter how many strings are identical.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.llm.documents import collect_ordered
from auscult.llm.ordering import with_row_number, with_prefix_sums
from auscult.llm.scratch import Scratch

_RANKS_PER_BLOCK = 512


def suffix_ranks(strings: DataFrame, max_length: int, scratch: Scratch) -> DataFrame:
    """Return the zero-based ``rank`` of every suffix, keyed by ``string`` id and start position ``at``.

    Input strings must have at most ``max_length`` symbols.
    """
    triple = F.struct(
        *(_symbol_at(offset).alias(f"symbol_{offset}") for offset in range(3))
    )
    triples = _explode_positions(strings).select("string", "at", triple.alias("triple"))
    if max_length <= 3:
        return with_row_number(triples, ["triple", "string"], scratch).select(
            "string", "at", F.col("number").alias("rank")
        )

    reduced_strings = _build_reduced_strings(triples.filter("at % 3 != 0"), scratch)
    sampled = suffix_ranks(reduced_strings, math.ceil((max_length - 1) / 3), scratch)
    sampled = sampled.selectExpr(
        "string div 2 AS string", "3 * at + 1 + string % 2 AS at", "rank"
    )
    sample_ranks = sampled.groupBy("string").agg(
        collect_ordered("at", "rank").alias("sample_ranks")
    )
    return _merge_suffix_ranks(
        scratch.store(
            strings.select("string", "symbols").join(sample_ranks, "string", "left")
        ),
        scratch,
    )


def longest_matches(
    strings: DataFrame, max_length: int, max_depth: int, scratch: Scratch
) -> DataFrame:
    """Return the match length (``matched``), capped at ``max_depth``, for each position (``place``) in each ``text_no``.

    Each string is a slice of a text starting at ``offset``, and a position may fall in two overlapping slices. The
    longest match at a position is the maximum over its rows. Positions without a match are omitted.
    """
    prefixes = suffix_ranks(strings, max_length, scratch).join(strings, "string")
    prefixes = prefixes.selectExpr(
        "rank",
        "struct(text_no, offset + at AS place) AS origin",
        f"slice(symbols, at + 1, {max_depth}) AS prefix",
    )
    # Copy the last two suffixes of each block into the next, so that neighbours are compared across block boundaries.
    blocks = F.array_distinct(
        F.array(*(F.expr(f"(rank + {step}) div {_RANKS_PER_BLOCK}") for step in (0, 2)))
    )
    block_window = Window.partitionBy("block").orderBy("rank")
    with_previous = prefixes.withColumn("block", F.explode(blocks)).withColumns(
        {
            "previous": F.lag("prefix").over(block_window),
            "is_twin": F.lag("origin").over(block_window) == F.col("origin"),
        }
    )
    with_common_prefix = with_previous.withColumn(
        "common", _common_prefix_length(F.col("prefix"), F.col("previous"), max_depth)
    )

    def get_match_length(near_offset: int, far_offset: int) -> Column:
        """Return the match length in one direction, skipping a self-match from an overlapping slice."""
        near_length, far_length = (
            F.lead("common", step, 0).over(block_window)
            for step in (near_offset, far_offset)
        )
        return F.when(
            F.lead("is_twin", near_offset).over(block_window),
            F.least(near_length, far_length),
        ).otherwise(near_length)

    match_length = F.greatest(get_match_length(0, -1), get_match_length(1, 2))
    return with_common_prefix.select("origin.*", match_length.alias("matched")).filter(
        "matched > 0"
    )


def _explode_positions(strings: DataFrame) -> DataFrame:
    return strings.select("*", F.posexplode("symbols").alias("at", "symbol"))


def _symbol_at(offset: int) -> Column:
    """Return the symbol at position ``at + offset``, or null (which sorts first) past the end of the string."""
    return F.get("symbols", F.col("at") + offset)


def _sample_rank(offset: int) -> Column:
    """Look up a sampled suffix's rank. Positions 1, 2, 4, 5, ... map to ``sample_ranks`` indices 0, 1, 2, 3, ..."""
    return F.get(
        "sample_ranks", F.expr(f"int(at + {offset} - (at + {offset}) div 3 - 1)")
    )


def _build_reduced_strings(sampled: DataFrame, scratch: Scratch) -> DataFrame:
    """Encode the sampled triples as order-preserving ids to build the input for the recursive step.

    Each string produces two reduced strings: the ids at positions 1, 4, 7, ... and those at 2, 5, 8, ...
    """
    sorted_triples = (
        sampled.select("triple").distinct().orderBy("triple.symbol_0", "triple")
    )
    triple_ids = scratch.store(
        sorted_triples.withColumn("name", F.monotonically_increasing_id())
    )
    reduced_string_id = F.expr("2 * string + at % 3 - 1").alias("string")
    return scratch.store(
        sampled.join(triple_ids, "triple")
        .groupBy(reduced_string_id)
        .agg(collect_ordered("at", "name").alias("symbols"))
    )


def _merge_suffix_ranks(strings: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank all suffixes, given the ranks of the sampled ones.

    No single sort key orders all three residue classes (position mod 3), but each pair of classes has one: a few
    symbols, then the suffix rank at an offset sampled for both. Pairing ``k`` sorts its primary class ``k`` (flagged in
    ``leaders``) together with class ``k + 1``. A suffix's rank is the number of suffixes before it in the pairing where
    it is primary, plus the number of primary suffixes before it in its other pairing.
    """
    null_key = F.lit(None).cast("long")
    keys_by_pairing = [
        (_symbol_at(0), _sample_rank(1), null_key),
        (_sample_rank(0), null_key, null_key),
        (_symbol_at(0), _symbol_at(1), _sample_rank(2)),
    ]
    residue = F.col("at") % 3
    pairing = F.col("pairing")
    sort_keys = {
        f"key_{i}": F.when(pairing == 0, first)
        .when(pairing == 1, second)
        .otherwise(third)
        for i, (first, second, third) in enumerate(zip(*keys_by_pairing))
    }
    # Spark sorts faster when the first key resolves comparisons, so pack the pairing and key_0's high bits into it.
    sort_keys = {
        "lead": F.shiftleft(pairing.cast("long"), 61)
        + F.shiftright(sort_keys["key_0"], 3),
        **sort_keys,
    }
    counts = {
        "suffixes": F.lit(1).cast("long"),
        "leaders": (pairing == residue).cast("long"),
    }
    paired = _explode_positions(strings).withColumn(
        "pairing", F.explode(F.array(residue, (residue + 2) % 3))
    )
    paired = paired.withColumns(sort_keys | counts).select(
        "string", "at", "pairing", *sort_keys, *counts
    )
    prefix_counts = with_prefix_sums(
        paired,
        [*sort_keys, "string"],
        list(counts),
        scratch,
        by="pairing",
        drop=list(sort_keys),
    )
    n_preceding = F.when(F.col("leaders") == 1, F.col("suffixes_before")).otherwise(
        F.col("leaders_before")
    )
    return (
        prefix_counts.repartition("string")
        .groupBy("string", "at")
        .agg(F.sum(n_preceding).alias("rank"))
    )


def _common_prefix_length(left: Column, right: Column, max_depth: int) -> Column:
    mismatch_positions = (
        F.when(F.get(left, i) == F.get(right, i), None).otherwise(i)
        for i in range(max_depth)
    )
    return F.coalesce(*mismatch_positions, F.lit(max_depth))
