"""Fingerprints that keep every shingle hash below a fixed fraction of the hash range (FracMinHash; Irber et al., 2022).

Unlike fixed-size sketches, these grow with the text. The same shingles are sampled from every text, which supports
containment queries for a short text in a long one, and lets sketches be merged by union. Implemented in pure Spark SQL.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.names import quoted
from auscult.llm.documents import bind_once, doc_id, document_key, text_or_empty, words
from auscult.llm.scratch import checkpoint_result
from auscult.runtime import broadcast_if_small

SKETCH_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def sketch(
    text: Column, fraction: float = SKETCH_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct 63-bit hashes of lowercased word shingles in the lowest ``fraction`` of the range.

    Text shorter than ``shingle_words`` forms a single shingle. Null text and text with no words have an empty sketch.
    Short text may too, since about one hash is kept per ``1 / fraction`` words.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    max_hash = int(fraction * 2**63) - 1

    def sample_hashes(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(tokens, start, shingle_words)), 1
            ),
        )
        return F.when(
            F.size(tokens) > 0, F.filter(hashes, lambda value: value <= max_hash)
        )

    word_hashes = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    return F.coalesce(
        F.sort_array(F.array_distinct(bind_once(word_hashes, sample_hashes))), F.array()
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles present in ``reference``.

    An empty sketch is contained only in another empty sketch.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Returns 1 if both are empty."""
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def serialise_sketch(hashes: Column) -> Column:
    """Serialise a sketch as ``<count>:<hashes>``, with 16 hexadecimal digits per hash."""
    hex_digits = F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.concat_ws(":", F.size(hashes), hex_digits)


def sketch_documents(
    docs: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row."""
    return docs.select(
        doc_id(), sketch(text_or_empty(), fraction, shingle_words).alias("sketch")
    )


def compare_texts(
    df: DataFrame,
    other_columns: Mapping[str, str],
    passthrough_columns: Sequence[str] = ("doc_id",),
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compare each row's ``text`` with other text columns in the same row, such as later versions.

    ``other_columns`` maps short names to column names. Returns ``passthrough_columns``, ``fingerprint``, and for each
    name ``<name>_fingerprint`` and ``near_<name>``, the ``containment`` of ``text`` in that column. Null text is
    treated as empty and duplicate rows are each compared. Text is never truncated, extra columns are ignored, and empty
    input returns no rows.
    """
    sketches = df.select(
        F.struct(*map(quoted, passthrough_columns)).alias("carried"),
        sketch(text_or_empty(), fraction, shingle_words).alias("own"),
        *(
            sketch(text_or_empty(column), fraction, shingle_words).alias(f"of_{name}")
            for name, column in other_columns.items()
        ),
    )
    return sketches.select(
        "carried.*",
        serialise_sketch(F.col("own")).alias("fingerprint"),
        *(
            serialise_sketch(F.col(f"of_{name}")).alias(f"{name}_fingerprint")
            for name in other_columns
        ),
        *(
            containment(F.col("own"), F.col(f"of_{name}")).alias(f"near_{name}")
            for name in other_columns
        ),
    )


def estimate_containment(
    docs: DataFrame,
    corpus: DataFrame,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Estimate each document's containment in the whole ``corpus``, returning ``doc_id``, ``n_hashes``, ``containment``.

    A document with an empty sketch falls back to all its shingles, so its containment is exact. Containment is null
    only for documents with no words. Both sides are exploded to one row per hash, so either can be of any size.
    Duplicate rows produce one result.
    """
    sampled_hashes, all_hashes = (
        sketch(text_or_empty(), rate, shingle_words) for rate in (fraction, 1)
    )
    hashes = bind_once(
        sampled_hashes,
        lambda sample: F.when(F.size(sample) > 0, sample).otherwise(all_hashes),
    )
    query_hashes = checkpoint_result(
        docs.select(document_key(), F.explode_outer(hashes).alias("hash"))
    )
    corpus_hashes = corpus.select(
        F.explode_outer(all_hashes).alias("hash"), F.lit(True).alias("found")
    )
    corpus_hashes = corpus_hashes.join(
        broadcast_if_small(query_hashes.select("hash")), "hash", "left_semi"
    ).distinct()
    joined = query_hashes.join(corpus_hashes, "hash", "left")
    match_rate = F.try_divide(F.count("found"), F.count("hash"))
    scores = joined.groupBy("document").agg(
        F.count("hash").alias("n_hashes"), match_rate.alias("containment")
    )
    return scores.select("document.doc_id", "n_hashes", "containment")
