"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention restricted to each segment, a sequence's cost is linear in its token count plus quadratic in each
segment's length. Segments are assigned longest first to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.llm.documents import doc_id, text_or_empty
from auscult.llm.tasks import Rows, map_rows
from auscult.llm.tokens import ID_TYPE, Vocabulary

SEQUENCE_TOKENS = 1024
MODEL_WIDTH = 1024
POOL_SEGMENTS = 8192

# Gaps smaller than this are padded. Filling them would split documents into fragments too short to provide context.
_MIN_SPLIT_TOKENS = 8
_SEGMENT_TYPE = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class PackedSequence:
    room: int
    cost: float = 0.0
    pieces: list[Piece] = field(default_factory=list)


def attention_cost(length: int, model_width: int = MODEL_WIDTH) -> float:
    """Estimate a segment's per-layer compute cost in token equivalents.

    Based on ``24 * length * width**2`` FLOPs for the linear layers plus ``4 * length**2 * width`` for attention.
    """
    return length + length**2 / (6 * model_width)


def pack_segments(
    segments: Sequence[Piece], capacity: int, model_width: int = MODEL_WIDTH
) -> list[PackedSequence]:
    """Pack segments, longest first, into as many sequences as needed. Ties go to the earlier segment or sequence.

    A segment that fits in no sequence is split to fill the largest gap, and its remainder is requeued. If every gap is
    smaller than ``_MIN_SPLIT_TOKENS``, a new sequence is created instead.
    """
    sequences = [
        PackedSequence(capacity)
        for _ in range(
            math.ceil(sum(segment.length for segment in segments) / capacity)
        )
    ]
    tiebreaker = count()
    queue = sorted((-segment.length, next(tiebreaker), segment) for segment in segments)
    # Lengths are non-increasing, so a sequence that fits one segment also fits the next. Once it moves from the
    # capacity heap to the cost heap, it can stay there until selected.
    capacity_heap = [(-capacity, index) for index in range(len(sequences))]
    cost_heap = []
    while queue:
        *_, segment = heapq.heappop(queue)
        while capacity_heap and -capacity_heap[0][0] >= segment.length:
            _, index = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (sequences[index].cost, index))
        if cost_heap:
            _, index = heapq.heappop(cost_heap)
        elif (gap := -capacity_heap[0][0]) >= _MIN_SPLIT_TOKENS:
            _, index = heapq.heappop(capacity_heap)
            segment, remainder = segment.part(0, gap), segment.part(gap, segment.length)
            heapq.heappush(queue, (-remainder.length, next(tiebreaker), remainder))
        else:
            index = len(sequences)
            sequences.append(PackedSequence(capacity))
        sequence = sequences[index]
        sequence.pieces.append(segment)
        sequence.room -= segment.length
        sequence.cost += attention_cost(segment.length, model_width)
        heapq.heappush(capacity_heap, (-sequence.room, index))
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    model_width: int = MODEL_WIDTH,
    pool_pieces: int = POOL_SEGMENTS,
) -> DataFrame:
    """Return one row per packed sequence with ``sequence_id``, ``cost``, ``n_tokens``, ``pieces`` and ``ids``.

    ``ids`` holds ``capacity`` little-endian 32-bit token IDs, padded with ``eos_id``. Every row of ``docs``, including
    duplicates, is tokenised and terminated with ``eos_id``, so null or empty text produces only that token. Long
    documents fill whole sequences first, and their remainders are packed with the other remainders. Other columns are
    ignored, and empty input returns no rows.

    No shuffle is needed: each task packs its own documents, ``pool_pieces`` remainders at a time. The result therefore
    depends on input partitioning and order, and is stable across task retries if the input is a stored table.
    """
    vocabulary = Vocabulary.load(tokenizer)
    eos_bytes = eos_id.to_bytes(ID_TYPE.itemsize, "little")

    def pack_partition(rows: Rows) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        tokenised = ((key, encode(text)) for key, text in rows)
        documents = (
            Piece(key, 0, len(ids) + 1, ids.tobytes() + eos_bytes)
            for key, ids in tokenised
        )
        for pool in _iter_segment_pools(documents, capacity, pool_pieces):
            for sequence in pack_segments(pool, capacity, model_width):
                segment_metadata, offset = [], 0
                for segment in sequence.pieces:
                    segment_metadata.append(
                        (
                            segment.doc_id,
                            segment.start,
                            segment.length,
                            segment.doc_tokens,
                            offset,
                        )
                    )
                    offset += segment.length
                ids = (
                    b"".join(segment.ids for segment in sequence.pieces)
                    + eos_bytes * sequence.room
                )
                yield sequence.cost, offset, segment_metadata, ids

    schema = f"cost double, n_tokens long, pieces array<{_SEGMENT_TYPE}>, ids binary"
    sequences = map_rows(
        docs.select(doc_id(), text_or_empty().alias("text")), pack_partition, schema
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its slice of ``ids`` and that slice's CRC-32."""
    bytes_per_id = ID_TYPE.itemsize
    segments = sequences.select(
        "sequence_id", F.col("cost").alias("sequence_cost"), "ids", F.inline("pieces")
    )
    segments = segments.withColumn(
        "ids",
        F.expr(
            f"substring(ids, int(offset * {bytes_per_id} + 1), int(length * {bytes_per_id}))"
        ),
    )
    metadata_cols = ["doc_tokens", "sequence_id", "offset", "sequence_cost"]
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *metadata_cols,
        "ids",
    )


def _iter_segment_pools(
    documents: Iterable[Piece], capacity: int, pool_pieces: int
) -> Iterator[list[Piece]]:
    """Yield each full-length segment as its own pool, and the remainders in pools of up to ``pool_pieces``."""
    pool = []
    for document in documents:
        for start in range(0, document.length, capacity):
            segment = document.part(start, start + capacity)
            if segment.length == capacity:
                yield [segment]
            else:
                pool.append(segment)
        if len(pool) >= pool_pieces:
            yield pool
            pool = []
    yield pool
