"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import batched, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from auscult.functions.sampling import SEED
from auscult.llm.bk_tree import MAX_TREE_SIZE, find_near_duplicate_edges
from auscult.llm.components import connected_components
from auscult.llm.documents import (
    KEY_TYPE,
    document_key,
    with_document_key,
    deduplicate_by_key,
    text_bytes,
)
from auscult.llm.scratch import Scratch, checkpoint_result
from auscult.llm.tasks import Rows, map_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint in which each bit is set if more than half of the shingle hashes set it.

    Shingles are lowercased words joined by spaces. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts = np.zeros(64, np.int64)
    for batch in batched(shingles, _SHINGLES_PER_BATCH):
        hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in batch], "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    majority_bits = 2 * bit_counts > len(words) - shingle_size + 1
    return int(np.packbits(majority_bits, bitorder="little").view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and the key of its group's ``representative``.

    Groups are the connected components of the graph that links fingerprints within Hamming distance ``max_distance``.
    The representative is the document with the smallest id, with nulls last and ties broken by text hash. Texts without
    words have fingerprint 0 and are matched like any other. Fingerprints are deduplicated before the search.

    ``max_tree_size`` bounds the memory and runtime of each search and doesn't affect the result. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: Rows) -> Iterator[tuple]:
        return ((document, simhash(data, shingle_words)) for document, data in texts)

    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(document_key(), text_bytes())
        fingerprints = scratch.store(
            map_rows(
                texts, compute_fingerprints, f"document {KEY_TYPE}, fingerprint long"
            )
        )
        sort_key = F.struct(
            F.col("document.doc_id").isNull().alias("has_no_id"), "document"
        )
        distinct_fingerprints = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )

        components = connected_components(
            find_near_duplicate_edges(
                distinct_fingerprints, max_distance, scratch, max_tree_size
            ),
            scratch,
        )
        membership = distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        membership = scratch.store(
            membership.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = membership.groupBy("root").agg(
            F.min("first")["document"].alias("representative")
        )
        # Materialize the aggregate so that Spark's skew join optimization can split large groups.
        groups = membership.join(scratch.store(representatives), "root").select(
            "fingerprint", "representative"
        )
        return checkpoint_result(
            fingerprints.join(groups, "fingerprint").select(
                "document", "fingerprint", "representative"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one representative row per group from ``near_duplicate_groups``, even if that row is duplicated."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representative_keys = (
        groups.filter("document = representative").select("document").distinct()
    )
    return (
        deduplicate_by_key(with_document_key(docs))
        .join(representative_keys, "document", "left_semi")
        .select("row.*")
    )
