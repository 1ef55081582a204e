import random
from collections import Counter

import pytest
import xxhash

from auscult.llm import jobs
from auscult.llm.bk_tree import BKTree, hamming_distance, find_near_duplicate_edges
from auscult.llm.components import connected_components
from auscult.llm.scratch import Scratch
from auscult.llm.simhash import drop_near_duplicates, simhash
from auscult.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    index_by_id,
    documents,
    lower_ascii,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def brute_force_simhash(text):
    words = WORD.findall(lower_ascii(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: dict) -> dict:
    """Map each key to the minimum key in its connected component, linking fingerprints within Hamming distance 3."""
    roots = {}
    for start in sorted(fingerprints):
        stack = [start]
        while stack:
            if (key := stack.pop()) not in roots:
                roots[key] = start
                stack += [
                    other_key
                    for other_key, value in fingerprints.items()
                    if hamming_distance(value, fingerprints[key]) <= 3
                ]
    return roots


def make_fingerprint_cluster(rng, size, bit_positions, max_flips):
    centre = rng.getrandbits(64)
    return {
        (
            centre
            ^ sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips))
            )
        )
        - 2**63
        for _ in range(size)
    }


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", generate_text(0, 70_000)],
    ids=range(len(EDGE_CASE_TEXTS) + 2),
)
def test_simhash_matches_brute_force(text):
    assert simhash((text or "").encode()) % 2**64 == brute_force_simhash(text)


def test_bk_tree_rebuilt_from_arrays_matches_brute_force_search():
    values = sorted(make_fingerprint_cluster(random.Random(0), 300, range(64), 5))
    original_tree = BKTree.grow(values)
    rebuilt_tree = BKTree(original_tree.values, original_tree.parents)
    for query in values:
        assert sorted(rebuilt_tree.within(query, 3)) == [
            value for value in values if hamming_distance(value, query) <= 3
        ]


def test_splitting_oversized_shards_preserves_connectivity(spark):
    rng = random.Random(1)
    values = (
        make_fingerprint_cluster(rng, 400, range(64), 7)
        | make_fingerprint_cluster(rng, 100, range(55, 64), 6)
        | make_fingerprint_cluster(rng, 50, range(64), 40)
    )
    with Scratch(spark) as scratch:
        df = scratch.store(
            create_local_dataframe(spark, zip(values), "fingerprint long")
        )
        roots = dict(
            connected_components(
                find_near_duplicate_edges(df, 3, scratch, max_tree_size=40), scratch
            ).collect()
        )
    assert {
        value: roots.get(value, value) for value in values
    } == brute_force_components({value: value for value in values})


def test_connected_components_handles_chain_and_star_graphs_across_partitions(
    spark, as_if_huge
):
    chain = random.Random(2).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (900, 900),
    ]
    with Scratch(spark) as scratch:
        roots = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), scratch
        ).collect()
    assert sorted(roots) == [(node, -40) for node in range(-39, 40)] + [
        (node, 100) for node in [*range(101, 160), 500]
    ]


def test_keeps_one_row_per_near_duplicate_cluster(spark, as_if_huge):
    long_text = generate_text(0, 3000)
    rows = [
        (5, long_text),
        (3, long_text.replace("an", "AN") + " more"),
        (None, long_text),
        *[(7, generate_text(1, 50))] * 3,
        (7, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (9, None),
        (8, " "),
        *((doc_id, generate_text(4, 50)) for doc_id in range(100, 160)),
    ]
    ids, texts = zip(*rows)
    docs = with_clashing_columns(documents(spark, texts, doc_id=ids))
    input_rows = docs.collect()
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        input_rows[i] for i in (1, 3, 6, 7, 9, 10)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: brute_force_simhash(doc["text"]) for doc in read_rows(medium_dir)
    }
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    }
    assert index_by_id(jobs.near_duplicates(spark, medium_dir)) == expected
