"""Score texts with a probabilistic suffix tree (Ron, Singer and Tishby, 1996), a variable-order Markov model.

Tokens are lower-cased words, plus one end token per text. The root of the tree is the add-one smoothed unigram
distribution of the training tokens. A longer context becomes a state only if its next-token distribution diverges
significantly from that of its suffix. Each token is predicted by the longest state that is a suffix of its history.

The alphabet consists of the tokens that occur at least ``min_count`` times, plus one symbol for all rare words. A state
stores the continuations that meet the same threshold and backs off to its suffix for the rest. The vocabulary and the
tree grow with the corpus, so both are DataFrames keyed by 64-bit hashes of words and n-grams. Tasks cache the most
frequent rows and look up the rest with a join. Words and n-grams are shuffled as one array per hash bucket rather than
as individual rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from auscult.llm.documents import doc_id, text_bytes
from auscult.llm.scratch import Scratch, checkpoint_result
from auscult.llm.tasks import Rows, count_keys, iter_chunks, map_rows
from auscult.runtime import (
    BROADCAST_ROWS_SETTING,
    DEFAULT_BROADCAST_ROWS,
    broadcast_if_small,
    create_local_dataframe,
)

MAX_DEPTH = 3
MIN_COUNT = 5
PRIOR_WEIGHT = 20.0

_END, _RARE = 0, 1
_BYTES_PER_BATCH = 500_000
_TOKENS_PER_BATCH = 250_000
_TOKENS_PER_COUNT_BATCH = 750_000
_TOKENS_PER_BUCKET = 1_000_000
_TOKENS_PER_SLICE, _MAX_SLICES = 50_000_000, 8
_FILTER_BITS_PER_KEY, _MAX_FILTER_BITS = 32, 2**27

# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD = 64
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_LOOKUP_REQUEST_SCHEMA = (
    "bucket long, chunk long, texts binary, owners binary, keys binary, values binary"
)


@dataclass(frozen=True, eq=False)
class EncodedCorpus:
    """Texts encoded against a ``vocabulary``. See ``_spell`` for the format of ``words`` and ``spelled``."""

    vocabulary: DataFrame
    min_count: int
    words: np.ndarray
    spelled: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. ``vocabulary`` has all training token counts; ``gains`` has a row per state and continuation.

    A state scales its suffix's prediction by a backoff factor, and each stored continuation by an additional factor.
    An n-gram's ``gain`` is the sum of its log10 factors as a state and as a continuation, so a text's score is its
    unigram score plus the gains of all its n-grams of up to ``depth + 1`` symbols.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    min_count: int
    depth: int
    gains: DataFrame
    fitted_to: EncodedCorpus


class _BloomFilter(NamedTuple):
    """A Bloom filter that avoids shuffling keys absent from a table. False positives affect speed, never results."""

    bits: np.ndarray

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        return (self.bits[keys >> 6 & len(self.bits) - 1] >> (keys & 63) & 1).astype(
            bool
        )


class _HotKeyCache(NamedTuple):
    """A task-local cache of a table's most frequent rows. ``values`` has a trailing zero, returned on a cache miss."""

    keys: pd.Index
    values: np.ndarray


@contextmanager
def read_corpus(
    docs: DataFrame, trains: Column, min_count: int = MIN_COUNT
) -> Iterator[EncodedCorpus]:
    """Build a vocabulary from the rows where ``trains`` is true, and encode all of ``docs`` with it once.

    Within the ``with`` block, the corpus can replace the training rows when fitting a tree, and all rows when scoring.
    """
    texts = docs.select(doc_id(), text_bytes(), trains.alias("trains"))

    def tokenize(rows: Rows) -> Iterator[np.ndarray]:
        return (
            _token_keys(chunk)[0]
            for chunk in iter_chunks((data for (data,) in rows), _BYTES_PER_BATCH)
        )

    with Scratch(docs.sparkSession) as scratch:
        vocabulary = scratch.store(
            count_keys(texts.where("trains").select("bytes"), tokenize)
        )
        yield _spell(texts, vocabulary, min_count, scratch)


def fit_suffix_tree(
    docs: DataFrame | EncodedCorpus,
    max_depth: int = MAX_DEPTH,
    min_count: int = MIN_COUNT,
    prior_weight: float = PRIOR_WEIGHT,
) -> SuffixTree:
    """Fit a tree on all tokens of ``docs``, with contexts of up to ``max_depth`` tokens that never cross documents.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. Each depth counts only
    the n-grams whose context and suffix may both be frequent. A state's counts are smoothed with ``prior_weight``
    pseudo-counts from its suffix's distribution. Duplicate rows are counted each time.
    """
    if not isinstance(docs, EncodedCorpus):
        with read_corpus(
            docs.withColumn("doc_id", F.lit(None)), F.lit(True), min_count
        ) as corpus:
            return fit_suffix_tree(corpus, max_depth, min_count, prior_weight)
    if docs.min_count != min_count:
        raise ValueError(
            f"the corpus was read with a min_count of {docs.min_count}, not {min_count}"
        )

    spark = docs.spelled.sparkSession
    vocabulary = docs.vocabulary
    encoded = docs.spelled.where("trains").select("places", "others")
    is_symbol = (F.col("n") >= min_count) | (F.col("key") == _END)
    stats = vocabulary.agg(
        F.count("*"),
        F.sum("n"),
        F.count_if(~is_symbol),
        F.sum(F.when(~is_symbol, F.col("n"))),
    )
    n_distinct, n_tokens, n_rare_words, n_rare_tokens = (
        stat or 0 for stat in stats.first()
    )

    # The rare-word symbol gets the add-one probability mass of all rare words plus the out-of-vocabulary token.
    total = n_tokens + n_distinct + 1
    alphabet = vocabulary.where(is_symbol)
    rare_rows = [(_RARE, n_rare_tokens, (n_rare_tokens + n_rare_words + 1) / total)]
    level = alphabet.withColumn("probability", (F.col("n") + 1) / total)
    level = level.unionByName(
        create_local_dataframe(spark, rare_rows, "key long, n long, probability double")
    )
    gains = create_local_dataframe(spark, [], "key long, n long, gain double")
    depth = 0

    with Scratch(spark) as scratch:
        while depth < max_depth:
            parent_filter = _build_bloom_filter(level) if depth else None
            counts = scratch.store(
                _count_sequences(
                    encoded, docs.words, depth + 1, parent_filter, min_count, n_tokens
                )
            )
            if counts.isEmpty():
                break
            level, new_gains = _grow_level(
                level, counts, n_tokens, prior_weight, scratch
            )
            gains, depth = gains.unionByName(new_gains), depth + 1
        gains = checkpoint_result(
            scratch.store(
                gains.groupBy("key").agg(
                    F.max("n").alias("n"), F.sum("gain").alias("gain")
                )
            )
        )
    return SuffixTree(
        checkpoint_result(vocabulary),
        n_tokens,
        n_distinct,
        min_count,
        depth,
        gains,
        docs,
    )


def score_documents(docs: DataFrame | EncodedCorpus, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    The scores are log10 probabilities under the unigram root and the full tree, respectively. A null or empty text
    contains only the end token. A tree fitted on no documents has an empty vocabulary and scores every text 0. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if isinstance(docs, EncodedCorpus) and docs is not tree.fitted_to:
        raise ValueError(
            "the tree was fitted to another corpus; pass the documents themselves"
        )
    log_total = math.log10(tree.n_tokens + tree.n_distinct + 1)
    with Scratch(tree.gains.sparkSession) as scratch:
        if not isinstance(docs, EncodedCorpus):
            texts = docs.select(doc_id(), text_bytes(), F.lit(False).alias("trains"))
            docs = _spell(texts, tree.vocabulary, tree.min_count, scratch)
        with_gains = docs.spelled.join(
            _gain_per_text(docs.spelled, docs.words, tree, scratch), "text_no"
        )
        base_score = F.col("log_counts") - F.col("n_tokens") * log_total
        scores = {"base_score": base_score, "score": base_score + F.col("gain")}
        return checkpoint_result(
            with_gains.withColumns(scores).select(
                "doc_id", "n_tokens", "n_known", *scores
            )
        )


def _gain_per_text(
    encoded: DataFrame, cached_words: np.ndarray, tree: SuffixTree, scratch: Scratch
) -> DataFrame:
    """Sum the ``gain`` of all n-grams for each ``text_no``.

    Tasks resolve cached n-grams locally and shuffle cache misses to their buckets. Each bucket returns at most one gain
    per n-gram to the requesting chunk of texts, where the gains are summed. A large corpus is processed in slices, so
    only one slice's shuffle files are on disk at a time.
    """
    cache, uncached_gains = _split_hot_keys(tree.gains, "gain", tree.min_count)
    depth = tree.depth
    uncached_filter = _build_bloom_filter(uncached_gains)
    total_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    n_buckets = _bucket_count(max(total_tokens, tree.n_tokens) // 2)
    n_slices = min(total_tokens // _TOKENS_PER_SLICE + 1, _MAX_SLICES)

    def build_requests(rows: Rows) -> Iterator[tuple]:
        for chunk, symbols in _iter_symbol_chunks(
            rows, cached_words, _TOKENS_PER_BATCH
        ):
            keys, is_valid = (
                np.column_stack(arrays).ravel()
                for arrays in zip(*_iter_sequence_keys(symbols, depth))
            )
            indices = cache.keys.get_indexer(keys)
            text_ids, n_tokens = (np.array(column) for column in list(zip(*chunk))[-2:])
            cached_gains = np.add.reduceat(
                cache.values[indices] * is_valid,
                (np.cumsum(n_tokens) - n_tokens) * (depth + 1),
            )
            yield -1 - text_ids[0], text_ids[
                0
            ], text_ids.tobytes(), None, None, cached_gains.tobytes()

            misses = np.flatnonzero(is_valid & (indices < 0))
            misses = misses[uncached_filter.may_have(keys[misses])]
            text_indices = np.repeat(
                np.arange(len(text_ids), dtype=np.int32), n_tokens
            )[misses // (depth + 1)]
            keys = keys[misses]
            for bucket, positions in _group_by_bucket(keys, n_buckets):
                yield bucket, text_ids[0], None, text_indices[
                    positions
                ].tobytes(), keys[positions].tobytes(), None

    def build_response(
        text_indices: np.ndarray, _keys: np.ndarray, gains: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sums = np.bincount(text_indices, gains)
        nonzero_indices = np.flatnonzero(sums).astype(np.int32)
        return nonzero_indices, sums[nonzero_indices]

    def sum_gains(chunk: pa.Table) -> pa.Table:
        text_ids, cached_gains, text_indices, gains = _unpack_responses(
            chunk, np.float64
        )
        return pa.table(
            {
                "text_no": text_ids,
                "gain": cached_gains + np.bincount(text_indices, gains, len(text_ids)),
            }
        )

    shards = scratch.store(_pack_buckets(uncached_gains, "gain", n_buckets))

    def score_slice(index: int) -> DataFrame:
        slice_df = encoded.where(F.col("text_no") % n_slices == index).select(
            "places", "others", "text_no", "n_tokens"
        )
        responses = _lookup_keys(
            map_rows(slice_df, build_requests, _LOOKUP_REQUEST_SCHEMA),
            shards,
            n_buckets,
            build_response,
        )
        return scratch.store(
            responses.groupBy("chunk").applyInArrow(
                sum_gains, "text_no long, gain double"
            )
        )

    return reduce(DataFrame.union, map(score_slice, range(n_slices)))


def _pack_buckets(table: DataFrame, value: str, n_buckets: int) -> DataFrame:
    """Pack a table's keys and values into one row per bucket."""

    def pack(shard: pa.Table) -> pa.Table:
        keys, values = ([shard[name].to_numpy().tobytes()] for name in ("key", value))
        return pa.table({"bucket": shard["bucket"][:1], "keys": keys, "values": values})

    bucketed = table.select(
        F.pmod("key", F.lit(n_buckets)).alias("bucket"),
        "key",
        F.col(value).cast("double"),
    )
    return bucketed.groupBy("bucket").applyInArrow(
        pack, "bucket long, keys binary, values binary"
    )


def _lookup_keys(
    requests: DataFrame,
    shards: DataFrame,
    n_buckets: int,
    build_response: Callable[..., tuple],
) -> DataFrame:
    """Look up each chunk's keys. ``build_response(owners, keys, values)`` returns the owners and values to send back.

    Each bucket's task loads its shard of the table first, then streams through the requests. Missing keys default to 0.
    Each chunk has one header row, with its text ids and no keys, which is passed through unchanged.
    """

    def process_requests(rows: Rows) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            shard = None
            for _, chunk_id, text_ids, owners, keys, values in bucket_rows:
                if chunk_id is None:
                    shard = _HotKeyCache(
                        pd.Index(np.frombuffer(keys, np.int64)),
                        np.append(np.frombuffer(values), 0),
                    )
                elif keys is None:
                    yield chunk_id, text_ids, None, values
                elif shard:
                    owners = np.frombuffer(owners, np.int32)
                    keys = np.frombuffer(keys, np.int64)
                    owners, values = build_response(
                        owners, keys, shard.values[shard.keys.get_indexer(keys)]
                    )
                    yield chunk_id, None, owners.tobytes(), values.tobytes()

    combined = requests.unionByName(shards, allowMissingColumns=True)
    sorted_df = combined.repartition(n_buckets, "bucket").sortWithinPartitions(
        "bucket", F.isnotnull("chunk")
    )
    return map_rows(
        sorted_df,
        process_requests,
        "chunk long, texts binary, owners binary, values binary",
    )


def _unpack_responses(chunk: pa.Table, value_type: type) -> Iterator[np.ndarray]:
    """Unpack a chunk's ``_lookup_keys`` output: header text ids and values, then response owners and values."""
    header = chunk.filter(chunk["texts"].is_valid())
    responses = chunk.filter(chunk["texts"].is_null())
    columns = (
        header["texts"],
        header["values"],
        responses["owners"],
        responses["values"],
    )
    for column, data_type in zip(columns, (np.int64, value_type, np.int32, value_type)):
        yield np.frombuffer(b"".join(column.to_pylist()), data_type)


def _bucket_count(n_tokens: int) -> int:
    return n_tokens // _TOKENS_PER_BUCKET + 1


def _group_by_bucket(
    keys: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty bucket with the positions of its keys in ascending order."""
    # NumPy divides by a constant several times faster than it takes the remainder.
    buckets = (keys - keys // n_buckets * n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    positions_by_bucket = np.split(
        np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets))
    )
    return (
        (bucket, positions)
        for bucket, positions in enumerate(positions_by_bucket)
        if len(positions)
    )


def _token_keys(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts, and the token count of each text."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    chars = np.frombuffer(data, np.uint8)
    in_word = (chars != 32) & ((chars < 9) | (chars > 13))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    keys = _key(lengths, blocks[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < _SHORT_WORD:
        remaining = lengths[pending] - offset
        keys[pending] = _key(
            keys[pending],
            blocks[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS.take(remaining, mode="clip"),
        )
        pending, offset = pending[remaining > 8], offset + 8
    long_words = (
        data[start : start + length]
        for start, length in zip(starts[pending], lengths[pending])
    )
    keys[pending] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64).view(
        np.int64
    )

    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return np.insert(keys, ends, _END), np.diff(ends, prepend=0) + 1


def _build_bloom_filter(table: DataFrame) -> _BloomFilter:
    n_bits = min(
        2 ** (_FILTER_BITS_PER_KEY * max(table.count(), 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    bits = np.zeros(n_bits // 64, np.int64)
    slots = table.groupBy(
        F.shiftright("key", 6).bitwiseAND(len(bits) - 1).alias("slot")
    )
    slot_masks = slots.agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    ).toArrow()
    bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return _BloomFilter(bits)


def _split_hot_keys(
    table: DataFrame, value: str, min_count: int
) -> tuple[_HotKeyCache, DataFrame]:
    """Return a cache of the most frequent rows with ``n >= min_count``, up to the broadcast limit, and the rest."""
    max_rows = int(
        table.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    histogram = table.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_rows
    ]
    is_hot = (F.col("n") > int(excluded_counts.max(initial=min_count - 1))) | (
        F.col("key") == _END
    )
    rows = table.where(is_hot).toArrow().sort_by([("n", "descending")])
    return _HotKeyCache(
        pd.Index(rows["key"].to_numpy()), np.append(rows[value].to_numpy(), 0)
    ), table.where(~is_hot)


def _spell(
    texts: DataFrame, vocabulary: DataFrame, min_count: int, scratch: Scratch
) -> EncodedCorpus:
    """Dictionary-encode ``texts`` into the cached ``words`` and ``spelled``, one row per text with its unigram totals.

    ``places`` holds each token's 1-based index into ``words``, or 0 to take the next symbol from ``others``.
    Frequent words have low indices, so the indices are split into byte planes (all first bytes, then all second bytes,
    and so on), which compresses far better.
    """
    cache, uncached_words = _split_hot_keys(vocabulary, "n", min_count)
    log_counts = np.log10(cache.values + 1)

    def encode_partition(rows: Rows) -> Iterator[tuple]:
        for chunk in iter_chunks(rows, _BYTES_PER_BATCH, size=lambda row: len(row[1])):
            doc_ids, data, is_training = zip(*chunk)
            tokens, sizes = _token_keys(data)
            indices, starts = cache.keys.get_indexer(tokens), np.cumsum(sizes) - sizes
            n_hits, log_sums = (
                np.add.reduceat(values, starts)
                for values in (indices >= 0, log_counts[indices])
            )
            byte_planes = _split_by_text(
                (indices + 1).astype(np.int32).view(np.uint8).reshape(-1, 4).T.copy(),
                sizes,
            )
            misses = _split_by_text(tokens.compress(indices < 0), sizes - n_hits)
            yield from zip(
                byte_planes,
                misses,
                doc_ids,
                is_training,
                sizes.tolist(),
                n_hits.tolist(),
                log_sums.tolist(),
            )

    schema = "places binary, others binary, doc_id long, trains boolean, n_tokens long, known long, log_counts double"
    with Scratch(texts.sparkSession) as staging:
        indexed = staging.store(
            map_rows(texts, encode_partition, schema).withColumn(
                "text_no", F.monotonically_increasing_id()
            )
        )
        joined = staging.store(_join_uncached_words(indexed, uncached_words, min_count))
        encoded = indexed.drop("others").join(joined, "text_no")
        totals = (
            "known + joined_known AS n_known",
            "log_counts + joined_log_counts AS log_counts",
        )
        encoded = encoded.selectExpr(
            "places", "others", "text_no", "doc_id", "trains", "n_tokens", *totals
        )
        return EncodedCorpus(
            vocabulary, min_count, cache.keys.to_numpy(), scratch.store(encoded)
        )


def _split_by_text(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Split an array along its last axis into segments of the given sizes, serialized as bytes."""
    stops = np.cumsum(sizes).tolist()
    return [
        values[..., start:stop].tobytes() for start, stop in zip([0, *stops], stops)
    ]


def _join_uncached_words(
    indexed: DataFrame, uncached_words: DataFrame, min_count: int
) -> DataFrame:
    """Return the unigram totals and symbols (word hash or ``_RARE``) of the uncached words in each ``text_no``."""
    n_misses = indexed.agg(F.sum(F.col("n_tokens") - F.col("known"))).first()[0] or 0
    n_buckets = _bucket_count(max(n_misses, uncached_words.count()))

    def build_requests(rows: Rows) -> Iterator[tuple]:
        for chunk in iter_chunks(
            rows, _TOKENS_PER_BATCH, size=lambda row: len(row[1]) // 8
        ):
            text_ids, misses = zip(*chunk)
            keys = np.frombuffer(b"".join(misses), np.int64)
            sizes = np.array([len(packed) // 8 for packed in misses])
            yield -1 - text_ids[0], text_ids[0], np.array(
                text_ids
            ).tobytes(), None, None, sizes.tobytes()
            for bucket, positions in _group_by_bucket(keys, n_buckets):
                yield bucket, text_ids[0], None, positions.astype(
                    np.int32
                ).tobytes(), keys[positions].tobytes(), None

    def build_response(
        positions: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return positions, np.column_stack(
            [np.where(counts >= min_count, keys, _RARE), counts.astype(np.int64)]
        )

    def merge_responses(chunk: pa.Table) -> pa.Table:
        text_ids, sizes, positions, results = _unpack_responses(chunk, np.int64)
        symbols = np.full(sizes.sum(), _RARE)
        counts = results[1::2]
        symbols[positions] = results[::2]
        text_indices = np.repeat(np.arange(len(text_ids)), sizes)[positions]
        n_known = np.bincount(text_indices[counts > 0], minlength=len(text_ids))
        log_sums = np.bincount(
            text_indices, np.log10(counts + 1), len(text_ids)
        ).astype(float)
        packed = _split_by_text(symbols, sizes)
        return pa.table(
            {
                "text_no": text_ids,
                "others": packed,
                "joined_known": n_known,
                "joined_log_counts": log_sums,
            }
        )

    requests = map_rows(
        indexed.select("text_no", "others"), build_requests, _LOOKUP_REQUEST_SCHEMA
    )
    chunks = _lookup_keys(
        requests,
        _pack_buckets(uncached_words, "n", n_buckets),
        n_buckets,
        build_response,
    ).groupBy("chunk")
    return chunks.applyInArrow(
        merge_responses,
        "text_no long, others binary, joined_known long, joined_log_counts double",
    )


def _iter_symbol_chunks(
    rows: Rows, cached_words: np.ndarray, at_once: int
) -> Iterator[tuple[Sequence[tuple], np.ndarray]]:
    """Yield chunks of ``_spell`` rows with their concatenated symbols. Words outside the alphabet are ``_RARE``."""
    cached_words = np.append(_RARE, cached_words)
    for chunk in iter_chunks(rows, at_once, size=lambda row: len(row[0]) // 4):
        indices, uncached_symbols, *_ = zip(*chunk)
        byte_planes = np.concatenate(
            [np.frombuffer(packed, np.uint8).reshape(4, -1) for packed in indices],
            axis=1,
        )
        indices = np.column_stack(byte_planes).view(np.int32).ravel()
        symbols = cached_words.take(indices)
        symbols[np.flatnonzero(indices == 0)] = np.frombuffer(
            b"".join(uncached_symbols), np.int64
        )
        yield chunk, symbols


def _key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash an n-gram by mixing the hashes of its first and last n - 1 symbols, as in SplitMix64."""
    mixed = (context.view(np.uint64) + 1) * 0x9E3779B97F4A7C15 + suffix.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return (mixed ^ mixed >> 31).view(np.int64)


def _iter_sequence_keys(
    symbols: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the key of the n-gram ending at each position and a mask of those with enough history.

    Each text's history starts with a single end token.
    """
    keys = symbols
    is_valid = np.ones(len(symbols), bool)
    yield keys, is_valid
    for depth in range(1, max_depth + 1):
        keys = _key(np.roll(keys, 1), keys)
        is_valid = is_valid if depth == 1 else np.roll(is_valid & (symbols != _END), 1)
        yield keys, is_valid


def _count_sequences(
    encoded: DataFrame,
    cached_words: np.ndarray,
    depth: int,
    parent_filter: _BloomFilter | None,
    min_count: int,
    n_tokens: int,
) -> DataFrame:
    """Count frequent n-grams of ``depth + 1`` symbols, with their context and suffix keys. Pre-aggregates map-side."""
    n_buckets = _bucket_count(n_tokens)

    def count_partition(rows: Rows) -> Iterator[tuple]:
        for _, symbols in _iter_symbol_chunks(
            rows, cached_words, _TOKENS_PER_COUNT_BATCH
        ):
            (parent_keys, _), (keys, is_candidate) = list(
                _iter_sequence_keys(symbols, depth)
            )[-2:]
            if parent_filter is not None:
                maybe_frequent = parent_filter.may_have(parent_keys)
                is_candidate = (
                    is_candidate & maybe_frequent & np.roll(maybe_frequent, 1)
                )
            positions = np.flatnonzero(is_candidate)
            codes, distinct_keys = pd.factorize(keys[positions])
            ends = np.empty(len(distinct_keys), int)
            ends[codes] = positions
            columns = (
                parent_keys[ends - 1],
                parent_keys[ends],
                np.bincount(codes).astype(np.uint32),
            )
            for bucket, indices in _group_by_bucket(distinct_keys, n_buckets):
                yield bucket, *(column[indices].tobytes() for column in columns)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        dtypes = {"context": np.int64, "suffix": np.int64, "n": np.uint32}
        context, suffix, counts = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), dtypes[name])
            for name in dtypes
        )
        codes, keys = pd.factorize(_key(context, suffix))
        n = np.bincount(codes, counts).astype(np.int64)
        indices = np.empty(len(keys), int)
        indices[codes] = np.arange(len(codes))
        frequent = n >= min_count
        indices = indices[frequent]
        return pa.table(
            {
                "context": context[indices],
                "suffix": suffix[indices],
                "n": n[frequent],
                "key": keys[frequent],
            }
        )

    partial_counts = map_rows(
        encoded, count_partition, "bucket long, context binary, suffix binary, n binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "context long, suffix long, n long, key long"
    )


def _grow_level(
    parents: DataFrame,
    counts: DataFrame,
    n_tokens: int,
    prior_weight: float,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Test each context at the next depth against its suffix, and smooth those that pass.

    The test is the Bayesian information criterion (Csiszár and Talata, 2006): the context's count times its
    Kullback-Leibler divergence must exceed half the logarithm of the corpus size per stored continuation.
    Returns the n-grams with the ``probability`` of their last symbol, and the gains added by the new states.
    """
    n, expected, context_count, escape = map(F.col, ("n", "expected", "seen", "escape"))
    parents = broadcast_if_small(parents)
    continuations = scratch.store(
        counts.join(
            parents.selectExpr("key AS suffix", "probability AS expected"), "suffix"
        )
    )
    contexts = continuations.groupBy("context").agg(
        F.count("*").alias("n_continuations"),
        F.sum(n).alias("n"),
        F.sum(expected).alias("expected"),
        F.sum(n * F.log(n / expected)).alias("surprise"),
    )
    contexts = contexts.join(
        parents.selectExpr("key AS context", "n AS seen"), "context"
    )

    backoff_count = context_count - n
    backoff_mass = F.greatest(1 - expected, F.lit(1e-15))
    divergence = F.col("surprise") - n * F.log(context_count)
    divergence += backoff_count * F.log(
        F.greatest(backoff_count, F.lit(1)) / (context_count * backoff_mass)
    )
    states = contexts.where(
        divergence > F.col("n_continuations") * math.log(n_tokens) / 2
    )
    states = states.withColumn(
        "escape",
        (backoff_count / backoff_mass + prior_weight) / (context_count + prior_weight),
    )
    states = scratch.store(states.select("context", "seen", "escape"))

    smoothed = (n + prior_weight * expected) / (context_count + prior_weight)
    estimates = {
        "probability": F.coalesce(smoothed, expected),
        "gain": F.log10(smoothed / expected / escape),
    }
    level = continuations.join(
        broadcast_if_small(states), "context", "left"
    ).withColumns(estimates)
    level = scratch.store(level.select("key", "n", *estimates))
    escape_gains = states.selectExpr(
        "context AS key", "seen AS n", "log10(escape) AS gain"
    )
    return level.drop("gain"), level.drop("probability").where(
        "gain IS NOT NULL"
    ).unionByName(escape_gains)
