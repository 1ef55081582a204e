from collections import Counter

import numpy as np
import pytest

from auscult.llm import jobs
from auscult.llm.mixing import (
    MixConfig,
    draw_counts,
    mix_blocks,
    mix_documents,
    named_weights,
    permute,
    plan_mix,
    cyclic_weights,
)
from tests.helpers import LARGE_DATA_CONF, settings
from tests.llm.corpus import WORD, documents, read_rows, with_clashing_columns


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in allocations if allocations[name] > 2 * sizes[name]
            ]
        ):
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def make_traceable_documents(spark):
    """Return skewed documents with edge cases, and per-source targets. Each word encodes its source and document."""
    sizes = {
        "a": [3, 50],
        "B": [40] * 30 + [2500],
        "c": [90, 7, 300],
        "é": [333, 400],
        "empty": [0],
        None: [200, 11],
    }
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    texts = [
        " ".join(f"{source}/{doc_index}/{i}" for i in range(size))
        for doc_index, (source, size) in enumerate(rows)
    ]
    sources = [source for source, _ in rows]
    ids = [None, *range(1, len(rows))]
    docs = documents(
        spark,
        [*texts, None, texts[-1]],
        source=[*sources, "a", None],
        doc_id=[*ids, -1, ids[-1]],
    )
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()} | {
        None: 222
    }
    return with_clashing_columns(docs), {
        str(name): round(n) for name, n in brute_force_targets(totals).items() if n
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_valid_permutation(size):
    shuffled = permute(np.arange(size), np.full(size, size), np.full(size, -7))
    assert sorted(shuffled) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    first, second = (
        permute(np.arange(5000), np.full(5000, 5000), np.full(5000, key))
        for key in (0, 6)
    )
    assert abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.06


def test_draw_counts_matches_multinomial_moments_and_respects_remaining_counts():
    rng = np.random.default_rng(0)
    counts = np.array(
        [draw_counts(rng, 100, np.array([10**6, 3 * 10**6])) for _ in range(3000)]
    )
    assert (counts[:, 0].mean(), counts[:, 0].var()) == pytest.approx(
        (25, 18.75), rel=0.1
    )
    assert draw_counts(rng, 11, np.array([1, 0, 10])).tolist() == [1, 0, 10]


def test_mix_blocks_balances_shards_and_meets_targets_regardless_of_partitioning(spark):
    docs, targets = make_traceable_documents(spark)
    config = MixConfig(cyclic_weights([3, 1, 2]), block_words=8, shard_blocks=10)
    blocks = sorted(mix_blocks(docs, config).collect())
    assert (
        Counter(word.split("/")[0] for block in blocks for word in block.words)
        == targets
    )
    assert all(
        word.startswith(f"{block.source}/") for block in blocks for word in block.words
    )
    assert sum(len(block.words) != 8 for block in blocks) <= 2 * len(targets)

    shard_sizes = Counter(block.shard for block in blocks)
    assert len(shard_sizes) > 64 and set(shard_sizes.values()) <= {9, 10, 11}
    assert [block[:2] for block in blocks] == [
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert sorted(mix_blocks(docs.repartition(5), config).collect()) == blocks


def test_mix_documents_meets_targets_using_each_word_at_most_twice(spark):
    docs, targets = make_traceable_documents(spark)
    mixed_df = mix_documents(docs, MixConfig(cyclic_weights([3, 1, 2]), block_words=16))
    rows = mixed_df.collect()
    output_counts = Counter(word for row in rows for word in row.text.split())
    input_counts = Counter(
        word for row in docs.collect() for word in (row.text or "").split()
    )
    assert mixed_df.dtypes == docs.dtypes and all(
        row.n_chars == len(row.text) and row.size == "own size" for row in rows
    )
    assert Counter(word.split("/")[0] for word in output_counts.elements()) == targets
    assert all(n <= 2 * input_counts[word] for word, n in output_counts.items())


def test_excludes_unweighted_sources_and_caps_budget_at_max_epochs(spark):
    docs, _ = make_traceable_documents(spark)
    rows = mix_documents(
        docs, MixConfig(named_weights({"a": 1.0, None: 5.0}), max_epochs=3)
    ).collect()
    assert Counter(row.source for row in rows for _ in row.text.split()) == {
        "a": 3 * 53,
        None: 3 * 222,
    }


def test_slots_are_not_broadcast_despite_small_source_count(spark, capsys):
    plan_mix(make_traceable_documents(spark)[0], jobs.MIX_RECIPE).pieces.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_empty_table(spark):
    assert mix_documents(documents(spark, []), jobs.MIX_RECIPE).collect() == []


def test_job_meets_per_source_targets(spark, medium_dir):
    docs, sizes = read_rows(medium_dir), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(WORD.findall(doc["text"]))
    targets = brute_force_targets(sizes)
    result = jobs.source_mix(spark, medium_dir).toPandas()
    assert dict(zip(result.doc_id, result["size"])) == {
        doc["doc_id"]: len(WORD.findall(doc["text"])) for doc in docs
    }
    assert (result.source_size == result.source.map(sizes)).all() and (
        result.taken <= 2 * result["size"]
    ).all()
    assert result.target.tolist() == pytest.approx(
        result.source.map(targets).tolist(), rel=1e-12
    )
    assert result.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
