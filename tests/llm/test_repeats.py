import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from auscult.llm import jobs
from auscult.llm.repeats import remove_repeated_spans, drop_repeated_passages
from auscult.llm.scratch import Scratch
from auscult.llm.suffix_array import longest_matches, suffix_ranks
from auscult.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def brute_force_dedup(texts, min_bytes):
    """Yield the duplicate spans and retained bytes of each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + min_bytes]) for i in range(len(data) - min_bytes + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes):
        duplicate_mask = bytearray(len(data))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_dedup_matches_brute_force(docs, min_bytes):
    ids, texts = zip(*docs.select("doc_id", "text").collect())
    rows = remove_repeated_spans(docs, min_bytes).collect()
    actual = Counter(
        (row.doc_id, (tuple(map(tuple, row.spans)), bytes(row.kept))) for row in rows
    )
    assert actual == Counter(zip(ids, brute_force_dedup(texts, min_bytes)))


def random_strings(max_length):
    rng = random.Random(max_length)
    strings = [rng.choices([-5, 0, 7], k=rng.randint(0, max_length)) for _ in range(60)]
    return [*strings, *strings[:5], [0] * max_length, [0] * (max_length - 1), [7], []]


@pytest.mark.parametrize("longest", [3, 32])
def test_suffix_ranks_match_sorted_order(spark, as_if_huge, longest):
    strings = random_strings(longest)
    suffixes = sorted(
        (symbols[offset:], string_id, offset)
        for string_id, symbols in enumerate(strings)
        for offset in range(len(symbols))
    )
    with Scratch(spark) as scratch:
        df = create_local_dataframe(
            spark, enumerate(strings), "string long, symbols array<long>"
        )
        ranks = suffix_ranks(df, longest, scratch).collect()
    assert sorted(map(tuple, ranks)) == sorted(
        (string_id, offset, rank)
        for rank, (_, string_id, offset) in enumerate(suffixes)
    )


def test_finds_longest_matches_across_block_boundaries(spark):
    strings = [random.Random(seed).choices(range(6), k=10) for seed in range(130)]
    prefixes = {
        (string_id, offset): symbols[offset : offset + 5]
        for string_id, symbols in enumerate(strings)
        for offset in range(10)
    }
    expected = {
        position: max(
            len(os.path.commonprefix([prefix, other_prefix]))
            for other_position, other_prefix in prefixes.items()
            if other_position != position
        )
        for position, prefix in prefixes.items()
    }
    with Scratch(spark) as scratch:
        df = create_local_dataframe(
            spark, enumerate(strings), "string long, symbols array<long>"
        )
        df = df.selectExpr("*", "string AS text_no", "0 AS offset")
        rows = (
            longest_matches(df, 10, 5, scratch)
            .groupBy("text_no", "place")
            .agg(F.max("matched"))
            .collect()
        )
    assert {
        (string_id, offset): match_length for string_id, offset, match_length in rows
    } == expected


def test_dedup_handles_min_length_boundary_overlaps_and_edge_cases(spark, as_if_huge):
    texts = list(EDGE_CASE_TEXTS)
    for length in range(396, 406):
        passage = generate_text(length, 200).encode("ascii", "ignore").decode()[:length]
        texts += [
            f"{generate_text(1000 + length, 90)}<{passage}>{generate_text(2000 + length, 70)}",
            f"{passage}]",
            f"[{passage}",
        ]
    halves = generate_text(1, 50), generate_text(2, 50)
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 700,
        halves[0][:250],
        halves[1][:250],
        halves[0][:250] + halves[1][:250],
    ]
    long_text = generate_text(3, 40_000)
    texts += [
        long_text + long_text[5000:9000],
        long_text[100_000:100_450],
        *[generate_text(4, 100)] * 2,
        generate_text(5, 100),
    ]
    # The last three rows share an ID: two exact duplicates and a different text. The preceding row has a null ID.
    ids = [*range(len(texts) - 4), None, -1, -1, -1]
    assert_dedup_matches_brute_force(
        with_clashing_columns(documents(spark, texts, doc_id=ids)), 400
    )


@pytest.mark.parametrize(
    ("min_bytes", "alphabet"),
    [(2, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP"), (15, "ab")],
)
def test_dedup_handles_frequent_random_repeats(spark, min_bytes, alphabet):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 150))) for _ in range(25)]
    assert_dedup_matches_brute_force(documents(spark, texts), min_bytes)


def test_dedup_handles_near_duplicates_with_interleaved_edits(spark):
    rng = random.Random(0)
    original = generate_text(0, 60)
    edited = [
        "".join(rng.choice("xy") if rng.random() < 0.04 else char for char in original)
        for _ in range(80)
    ]
    assert_dedup_matches_brute_force(documents(spark, [*edited, *edited[:3]]), 60)


def test_filter_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = generate_text(1, 120)
    # The multibyte characters around the passage differ by only one byte, so the duplicate span ends mid-character.
    texts = [
        f"first ©{shared}é end",
        f"second é{shared}è fin",
        f" {shared}\n",
        generate_text(2, 120),
        None,
        "",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = drop_repeated_passages(docs)
    rows = index_by_id(result)
    assert result.dtypes == docs.dtypes
    expected = {0: "first  end", 1: "second  fin", 3: texts[3], 4: None, 5: ""}
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected
    assert (rows[0].n_chars, rows[0].spans, rows[0]["a.b"]) == (
        10,
        "own spans",
        "own a.b",
    )


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = read_rows(small_dir)
    expected = {}
    for doc, (spans, retained_bytes) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 400)
    ):
        size = len(doc["text"].encode())
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    assert index_by_id(jobs.repeated_passages(spark, small_dir)) == expected
