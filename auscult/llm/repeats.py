"""Exact substring deduplication: remove byte-identical repeated passages using a distributed suffix array.

A *window* is ``min_bytes`` consecutive bytes of one text. A byte is removed if any window covering it also occurs
elsewhere. A byte-level suffix array would shuffle hundreds of times the corpus size, so phrases are used as symbols:

1. Split texts into phrases at *anchors*, which depend only on nearby bytes (content-defined chunking). Identical
   windows then contain the same sequence of complete phrases, called their *core*.
2. Filter out phrases that occur only once, since they can't be part of a repeat. Deduplicate the runs of remaining
   phrases, build their suffix array, and compare adjacent suffixes to get the match length at each phrase.
3. A window contained in a match is a duplicate, and a window with a unique core is unique. The remaining windows
   extend past a match boundary and are compared with all windows that share their core.

Phrases and boundary windows are compared by 64-bit hash. Windows only need comparing within the same core.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from auscult.llm.documents import (
    KEY_TYPE,
    bind_once,
    document_key,
    with_document_key,
    deduplicate_by_key,
    text_bytes,
    replace_text,
)
from auscult.llm.scratch import Scratch, checkpoint_result
from auscult.llm.suffix_array import longest_matches
from auscult.llm.tasks import Rows, iter_chunks, map_rows
from auscult.runtime import broadcast_if_small

MIN_BYTES = 400

# Maximum phrases compared per suffix. A typical window spans seven; windows over the limit are resolved in step 3.
_MATCH_DEPTH = 12
# Runs are split into overlapping strings of this many phrases to keep recursion depth independent of text length.
_STRING_PHRASES = 31
# A core that occurs more often than this is a hot key. Its windows are partitioned individually to avoid skew.
_MAX_OCCURRENCES = 256
_MAX_CACHED_WINDOWS = 200_000
_SEGMENTS_PER_BATCH = 10_000
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_BASE_AND_INVERSE = np.array(
    [[_GOLDEN_RATIO_64], [pow(int(_GOLDEN_RATIO_64), -1, 2**64)]], np.uint64
).view(np.int64)
_POSITION_BITS = np.uint64(2**32 - 1)


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return the maximal repeated ``spans`` for each ``document`` key that has any.

    Spans are zero-based UTF-8 byte ranges, with ``start`` inclusive and ``stop`` exclusive. Every occurrence is
    reported, including the first and any that overlap within a text. Matches never cross document boundaries. A
    duplicate row counts as another occurrence of its text. Null, empty and short texts contain no windows.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must be at least two bytes long")
    parser = _PhraseParser(min_bytes)
    texts = docs.select(document_key(), text_bytes()).filter(
        F.length("bytes") >= min_bytes
    )
    with Scratch(docs.sparkSession) as scratch:
        schema = f"document {KEY_TYPE}, phrases array<long>, cuts array<int>, reigns array<int>"
        parsed = map_rows(texts, parser.parse, schema).withColumn(
            "text_no", F.monotonically_increasing_id()
        )
        parsed = scratch.store(parsed)
        with Scratch(docs.sparkSession) as sort_scratch:
            matches = _find_matches(
                sort_scratch.store(_find_shared_runs(parsed, parser, sort_scratch)),
                sort_scratch,
            )
            candidates = scratch.store(_candidate_windows(parsed, matches, parser))
        unique_windows = scratch.store(
            _unique_windows(
                scratch.store(_select_segments_to_compare(candidates, scratch)),
                texts,
                parser,
            )
        )

        resolved = candidates.join(unique_windows, "text_no", "left").select(
            "document", "ranges", "unique"
        )
        spans = map_rows(
            resolved,
            parser.cover,
            f"document {KEY_TYPE}, spans array<struct<start: int, stop: int>>",
        )
        return checkpoint_result(spans.dropDuplicates(["document"]))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and the bytes ``kept`` after removing them."""
    texts = docs.select(document_key(), text_bytes())
    annotated = _with_spans(texts, find_repeated_spans(docs, min_bytes))
    kept_bytes = bind_once(
        F.col("bytes"), lambda data: _text_outside_spans(data, F.col("spans"))
    ).cast("binary")
    n_bytes = F.length("bytes").cast("long")
    return annotated.select(
        "document.doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept")
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated spans from each text in ``docs``, including any character that a span partially covers.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged, even if empty.
    """
    annotated = _with_spans(
        with_document_key(docs), find_repeated_spans(docs, min_bytes)
    )
    has_no_repeats = F.size("spans") == 0
    remaining_text = bind_once(
        F.col("row.text").cast("binary"),
        lambda data: _text_outside_spans(data, _align_spans_to_utf8(data)),
    )
    annotated = annotated.withColumn(
        "rest", F.when(has_no_repeats, F.col("row.text")).otherwise(remaining_text)
    )
    return replace_text(
        annotated.filter(has_no_repeats | F.col("rest").rlike(r"\S")), F.col("rest")
    )


@dataclass(frozen=True)
class _PhraseParser:
    """Per-text processing steps for substring deduplication.

    Anchors are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003). A position's anchor is the offset of the
    minimum ``gram``-byte hash among the next ``horizon`` positions, taking the leftmost on ties. A window's core runs
    from the anchor of its first position to the anchor of the last position whose horizon fits inside the window.
    """

    min_bytes: int

    @property
    def gram(self) -> int:
        return min(8, max(1, self.min_bytes // 4))

    @property
    def horizon(self) -> int:
        return max(1, (self.min_bytes - self.gram) // 3)

    @property
    def last_horizon(self) -> int:
        return self.min_bytes - self.gram - self.horizon + 1

    def _anchors(self, data: bytes) -> np.ndarray:
        n_grams = len(data) - self.gram + 1
        grams = np.ndarray(n_grams, "<u8", data + bytes(8), strides=1) << np.uint64(
            64 - 8 * self.gram
        )
        minimizers = (grams * _GOLDEN_RATIO_64 & ~_POSITION_BITS) | np.arange(
            n_grams, dtype=np.uint64
        )
        width = 1
        while width < self.horizon:
            step = min(width, self.horizon - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return minimizers.astype(np.int32)

    def parse(self, texts: Rows) -> Iterator[tuple]:
        """Yield each text's key, phrase hashes, phrase boundaries (``cuts``) and anchor run starts (``reigns``).

        An anchor run is a range of consecutive positions that share the same anchor.
        """
        for document, data in texts:
            anchors = self._anchors(data)
            anchor_run_starts = np.flatnonzero(
                np.append(True, anchors[1:] != anchors[:-1])
            ).astype(np.int32)
            phrase_bounds = np.concatenate(
                [[0], anchors[anchor_run_starts], [len(data)]], dtype=np.int32
            )
            phrases = [
                xxh3_64_intdigest(data[start:stop])
                for start, stop in pairwise(phrase_bounds.tolist())
            ]
            yield document, np.array(phrases, np.uint64).view(
                np.int64
            ), phrase_bounds, anchor_run_starts

    def strings(self, shared_phrases: Rows) -> Iterator[tuple]:
        """Split runs of shared phrases into overlapping strings, skipping runs too short to contain a core.

        The overlap ensures that any ``_MATCH_DEPTH`` consecutive phrases appear together in one string.
        """
        for text_no, positions, phrases, sizes in shared_phrases:
            run_breaks = np.flatnonzero(positions[1:] != positions[:-1] + 1) + 1
            byte_offsets = [0, *np.cumsum(sizes).tolist()]
            for start, stop in pairwise([0, *run_breaks.tolist(), len(positions)]):
                if (
                    byte_offsets[stop] - byte_offsets[start]
                    > self.last_horizon - self.horizon
                ):
                    for i in range(
                        start,
                        max(start, stop - _MATCH_DEPTH) + 1,
                        _STRING_PHRASES - _MATCH_DEPTH + 1,
                    ):
                        yield text_no, positions[i], phrases[
                            i : min(i + _STRING_PHRASES, stop)
                        ]

    def candidates(self, texts: Rows) -> Iterator[tuple]:
        """Find the ranges of window starts with a repeated core, and split them into segments that share one core.

        A segment is flagged ``inside`` if a single repeat contains all its windows. Segments that duplicate an earlier
        occurrence are omitted. Segments with the same ``content`` hash cover identical bytes.
        """
        for (
            text_no,
            document,
            phrases,
            phrase_bounds,
            anchor_run_starts,
            *matches,
        ) in texts:
            repeat_end, copy_end, max_end = _repeat_bounds(len(phrases), *matches)
            boundaries = np.concatenate(
                [
                    anchor_run_starts,
                    anchor_run_starts - self.last_horizon,
                    phrase_bounds[-1:],
                ]
            )
            boundaries = np.sort(boundaries).clip(
                0, phrase_bounds[-1] - self.min_bytes + 1
            )
            boundaries = boundaries[np.append(True, boundaries[1:] > boundaries[:-1])]
            core_start, core_stop = (
                anchor_run_starts.searchsorted(boundaries[:-1] + offset, "right")
                for offset in (0, self.last_horizon)
            )
            is_candidate = max_end[core_start] >= core_stop
            if not is_candidate.any():
                continue
            ranges = boundaries[np.diff(is_candidate, prepend=False, append=False)]

            starts = boundaries[:-1]
            ends = boundaries[1:] - 1 + self.min_bytes
            phrase_start = phrase_bounds.searchsorted(starts, "right") - 1
            phrase_stop = phrase_bounds.searchsorted(ends)
            hash_range = _make_range_hasher(phrases)
            content_hashes = hash_range(phrase_start, phrase_stop) + (
                starts - phrase_bounds[phrase_start]
            )
            segments = (
                starts,
                np.diff(boundaries),
                hash_range(core_start, core_stop),
                content_hashes,
                phrase_bounds[repeat_end[phrase_start]] >= ends,
            )
            should_emit = is_candidate & (phrase_bounds[copy_end[phrase_start]] < ends)
            yield text_no, document, ranges, *(
                values[should_emit] for values in segments
            )

    def hash_windows(self, texts: Rows) -> Iterator[tuple]:
        """Yield each segment's window hashes with a partition key: the core, or a per-window key for hot cores.

        A task only needs to emit each window of a hot core twice, since that is enough to identify a duplicate.
        """
        key_counts = Counter()
        for text_no, data, *segments in texts:
            hash_range = _make_range_hasher(np.frombuffer(data, np.uint8))
            window_hashes = hash_range(
                np.s_[: len(data) - self.min_bytes + 1], np.s_[self.min_bytes :]
            )
            for start, n_windows, core, inside_repeat, is_hot_key in zip(
                *(values.tolist() for values in segments)
            ):
                segment_hashes = window_hashes[start : start + n_windows]
                if not is_hot_key:
                    yield core, text_no, start, inside_repeat, segment_hashes.tobytes()
                    continue
                for offset, window_hash in enumerate(segment_hashes.tolist()):
                    key_counts[partition_key := window_hash ^ core] += 1
                    if key_counts[partition_key] <= 2:
                        yield partition_key, text_no, start + offset, inside_repeat, segment_hashes[
                            offset
                        ].tobytes()
            if len(key_counts) > _MAX_CACHED_WINDOWS:
                key_counts.clear()

    def cover(self, texts: Rows) -> Iterator[tuple]:
        """Merge the non-unique candidate windows into maximal spans."""
        for document, ranges, unique_starts in texts:
            # A unique window splits a range of start offsets in two, and either part may be empty.
            boundaries = (
                ranges
                if unique_starts is None
                else np.sort(np.concatenate([ranges, unique_starts, unique_starts + 1]))
            )
            starts, stops = boundaries.reshape(-1, 2)[
                boundaries[::2] < boundaries[1::2]
            ].T
            if len(starts):
                ends = stops - 1 + self.min_bytes
                is_gap = starts[1:] > ends[:-1]
                yield document, list(
                    zip(starts[np.append(True, is_gap)], ends[np.append(is_gap, True)])
                )


def _repeat_bounds(
    n_phrases: int, positions: np.ndarray, lengths: np.ndarray, is_copy: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return, for each phrase, the known end of its repeat, the end of the copied part, and the maximum possible end."""
    ends = np.zeros((2, n_phrases), np.int32)
    np.maximum.at(ends[0], positions, positions + lengths)
    np.maximum.at(ends[1], positions, (positions + lengths) * is_copy)
    repeat_end, copy_end = np.maximum.accumulate(ends, axis=1)
    # A match that reaches the depth limit may extend further, but not past the end of a later, shorter match.
    phrase_index = np.arange(n_phrases)
    max_end = np.where(
        repeat_end < phrase_index + _MATCH_DEPTH,
        np.maximum(repeat_end, phrase_index),
        n_phrases,
    )
    return repeat_end, copy_end, np.minimum.accumulate(max_end[::-1])[::-1]


def _make_range_hasher(values: np.ndarray) -> Callable[..., np.ndarray]:
    """Return a function that computes polynomial hashes of ``[start, stop)`` ranges of ``values`` from prefix sums."""
    powers, inverses = np.cumprod(
        np.repeat(_BASE_AND_INVERSE, len(values), axis=1), axis=1
    )
    prefix_sums = np.append(0, np.cumsum(values * powers))
    return (
        lambda start, stop: (prefix_sums[stop] - prefix_sums[start]) * inverses[start]
    )


def _find_shared_runs(
    parsed: DataFrame, parser: _PhraseParser, scratch: Scratch
) -> DataFrame:
    """Return runs of shared phrases as suffix array input strings, each with its ``text_no`` and phrase ``offset``."""
    phrases = parsed.select(
        "text_no", "cuts", F.posexplode("phrases").alias("place", "phrase")
    )
    phrases = phrases.selectExpr(
        "text_no", "place", "phrase", "cuts[place + 1] - cuts[place] AS size"
    )
    duplicate_hashes = scratch.store(
        phrases.groupBy("phrase").count().filter("count > 1").select("phrase")
    )
    shared = (
        phrases.join(duplicate_hashes, "phrase", "left_semi")
        .repartition("text_no")
        .groupBy("text_no")
    )
    shared = shared.agg(
        F.sort_array(F.collect_list(F.struct("place", "phrase", "size"))).alias(
            "shared"
        )
    )
    shared = shared.select("text_no", "shared.place", "shared.phrase", "shared.size")
    return map_rows(
        shared, parser.strings, "text_no long, offset int, symbols array<long>"
    )


def _find_matches(strings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``longest_matches`` over the distinct strings, plus a full-length match for each duplicated string."""
    strings = strings.withColumns(
        {"content": F.xxhash64("symbols"), "origin": F.struct("text_no", "offset")}
    )
    first_occurrences = strings.groupBy("content").agg(
        F.min("origin").alias("first"), F.count("*").alias("n")
    )
    strings = strings.join(scratch.store(first_occurrences), "content")
    strings = strings.withColumn("is_copy", F.col("origin") != F.col("first"))
    distinct_strings = strings.filter("NOT is_copy").select(
        "text_no", "offset", "symbols"
    )
    distinct_strings = scratch.store(
        distinct_strings.withColumn("string", F.monotonically_increasing_id())
    )
    full_matches = strings.filter("n > 1").selectExpr(
        "text_no", "offset AS place", "size(symbols) AS matched", "is_copy"
    )
    return (
        longest_matches(distinct_strings, _STRING_PHRASES, _MATCH_DEPTH, scratch)
        .withColumn("is_copy", F.lit(False))
        .union(full_matches)
    )


def _candidate_windows(
    parsed: DataFrame, matches: DataFrame, parser: _PhraseParser
) -> DataFrame:
    matches = matches.groupBy("text_no").agg(
        F.collect_list(F.struct("place", "matched", "is_copy")).alias("found")
    )
    texts = parsed.join(matches, "text_no").select(
        "text_no",
        "document",
        "phrases",
        "cuts",
        "reigns",
        "found.place",
        "found.matched",
        "found.is_copy",
    )
    segment_schema = "start array<int>, n_windows array<int>, core array<long>, content array<long>, inside array<boolean>"
    return map_rows(
        texts,
        parser.candidates,
        f"text_no long, document {KEY_TYPE}, ranges array<int>, {segment_schema}",
    )


def _select_segments_to_compare(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Collect each text's segments that need window-level comparison into the ``stretches`` column.

    A segment qualifies if any window with the same core, in any text, extends past its repeat. Segments with the same
    content are duplicates, so only one representative is kept.
    """
    segments = candidates.select(
        "text_no",
        F.inline(F.arrays_zip("start", "n_windows", "core", "content", "inside")),
    )
    distinct_segments = segments.groupBy("core", "content", "n_windows").agg(
        *(F.first(name).alias(name) for name in ("text_no", "start")),
        F.expr("count(*) > 1 OR some(inside) AS inside"),
    )
    segments = scratch.store(distinct_segments.drop("content"))
    core_stats = segments.groupBy("core").agg(
        F.count("*").alias("n"), F.every("inside").alias("settled")
    )
    unresolved_cores = scratch.store(
        core_stats.filter("NOT settled").selectExpr(
            "core", f"n > {_MAX_OCCURRENCES} AS crowded"
        )
    )
    segments_by_text = (
        segments.join(unresolved_cores, "core")
        .repartition("text_no")
        .groupBy("text_no")
    )
    segments_by_text = segments_by_text.agg(
        F.collect_list(
            F.struct("start", "n_windows", "core", "inside", "crowded")
        ).alias("stretches")
    )
    return candidates.select("text_no", "document").join(segments_by_text, "text_no")


def _unique_windows(
    segments: DataFrame, texts: DataFrame, parser: _PhraseParser
) -> DataFrame:
    """Return, for each text, the start offsets of the candidate windows that occur only once, as ``unique``."""
    fields = (
        f"stretches.{name}"
        for name in segments.schema["stretches"].dataType.elementType.names
    )
    texts_to_hash = (
        deduplicate_by_key(texts)
        .join(segments, "document")
        .select("text_no", "bytes", *fields)
    )
    schema = "address long, text_no long, start int, inside boolean, hashes binary"
    hashed = (
        map_rows(texts_to_hash, parser.hash_windows, schema)
        .repartition("address")
        .sortWithinPartitions("address")
    )
    unique_starts = map_rows(
        hashed, _unique_window_starts, "text_no long, at array<int>"
    )
    return unique_starts.groupBy("text_no").agg(
        F.flatten(F.collect_list("at")).alias("unique")
    )


def _unique_window_starts(addressed: Rows) -> Iterator[tuple]:
    """Yield the start offsets of boundary windows with a unique hash. Input segments must be sorted by ``address``."""
    groups = (list(group) for _, group in groupby(addressed, itemgetter(0)))
    for chunk in iter_chunks(groups, _SEGMENTS_PER_BATCH):
        _, text_nos, starts, inside_repeat, hashes = zip(*chain.from_iterable(chunk))
        sizes = np.array([len(packed) // 8 for packed in hashes])
        _, first_indices, counts = np.unique(
            np.frombuffer(b"".join(hashes), np.uint64), True, return_counts=True
        )
        unique_indices = np.sort(first_indices[counts == 1])
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)[unique_indices]
        positions = (
            unique_indices + (starts - np.cumsum(sizes) + sizes)[segment_ids]
        ).astype(np.int32)
        for segment_id, (start, stop) in enumerate(
            pairwise(segment_ids.searchsorted(range(len(sizes) + 1)).tolist())
        ):
            if start < stop and not inside_repeat[segment_id]:
                yield text_nos[segment_id], positions[start:stop]


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(spans), "document", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _text_outside_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    pieces = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.array_join(pieces, "")


def _align_spans_to_utf8(data: Column) -> Column:
    """Expand ``spans`` to UTF-8 character boundaries, so that neither end falls on a continuation byte."""

    def align_boundary(boundary: Column, direction: int) -> Column:
        positions = [boundary + direction * step for step in range(4)]
        continuation_flags = [
            F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for pos in positions
        ]
        return F.coalesce(
            *(
                F.when(~is_continuation, pos)
                for is_continuation, pos in zip(continuation_flags, positions)
            ),
            boundary,
        )

    def expand_span(span: Column) -> Column:
        return F.struct(
            align_boundary(span["start"], -1).alias("start"),
            align_boundary(span["stop"], 1).alias("stop"),
        )

    return F.transform("spans", expand_span)
