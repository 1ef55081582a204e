import math
import random
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import patch

import pandas as pd
import pytest

from auscult.llm import jobs, suffix_tree
from auscult.llm.suffix_tree import PRIOR_WEIGHT, fit_suffix_tree, score_documents
from auscult.runtime import BROADCAST_ROWS_SETTING
from tests.helpers import settings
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

END, RARE = "<end of text>", "<rare word>"


def tokenize_text(text):
    return [*WORD.findall(lower_ascii(text)), END]


class BruteForceTree:
    """Reference implementation of the suffix tree language model using dictionaries and recursion."""

    def __init__(self, texts, depth=3, min_count=5):
        self.depth, self.min_count = depth, min_count
        self.counts = Counter(token for text in texts for token in tokenize_text(text))
        self.total = self.counts.total() + len(self.counts) + 1
        self.root = {
            token: (n + 1) / self.total
            for token, n in self.counts.items()
            if n >= min_count or token == END
        }
        self.root[RARE] = 1 - sum(self.root.values())
        self.followers = defaultdict(Counter)
        for history, symbol, _ in (step for text in texts for step in self.steps(text)):
            for start in range(len(history)):
                self.followers[history[start:]][symbol] += 1
        self.state = cache(self.state)

    def steps(self, text):
        symbols = [
            END,
            *(token if token in self.root else RARE for token in tokenize_text(text)),
        ]
        for i, token in enumerate(tokenize_text(text), 1):
            yield tuple(symbols[max(0, i - self.depth) : i]), symbols[i], token

    def state(self, context):
        """Return (count, backoff probability) for each frequent symbol, with all others pooled under the key None.

        Return None if the context does not diverge enough from its backoff distribution.
        """
        next_counts = self.followers[context]
        symbol_stats = {
            symbol: (n, self.predict(context[1:], symbol))
            for symbol, n in next_counts.items()
            if n >= self.min_count
        }
        threshold = max(len(symbol_stats), 1) * math.log(self.counts.total()) / 2
        symbol_stats[None] = next_counts.total() - sum(
            n for n, _ in symbol_stats.values()
        ), 1 - sum(p for _, p in symbol_stats.values())
        return (
            symbol_stats
            if sum(
                n * math.log(n / next_counts.total() / p)
                for n, p in symbol_stats.values()
                if n
            )
            > threshold
            else None
        )

    def predict(self, context, symbol):
        if not context:
            return self.root[symbol]
        backoff_prob = self.predict(context[1:], symbol)
        if not (symbol_stats := self.state(context)):
            return backoff_prob
        n, prior_prob = symbol_stats.get(symbol, symbol_stats[None])
        return (
            (n + PRIOR_WEIGHT * prior_prob)
            / (self.followers[context].total() + PRIOR_WEIGHT)
            * backoff_prob
            / prior_prob
        )

    def scores(self, text):
        tokens = tokenize_text(text)
        base_score = sum(
            math.log10((self.counts[token] + 1) / self.total) for token in tokens
        )
        ratios = (
            self.predict(history, symbol) / self.root[symbol]
            for history, symbol, _ in self.steps(text)
        )
        gain = sum(map(math.log10, ratios))
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            base_score,
            base_score + gain,
        )


def patterned(seed):
    """Generate text from independent random phrases, where the word before 'x' determines the word after it."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["a x b", "c X d", "e", "f", f"rare{rng.randrange(400)}"])
        for _ in range(40)
    )


def test_scores_match_brute_force_on_edge_cases(spark, as_if_huge):
    train_texts = [*map(patterned, range(60)), *EDGE_CASE_TEXTS, patterned(0)]
    tree = fit_suffix_tree(
        with_clashing_columns(documents(spark, train_texts)).repartition(3)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        patterned(99),
        patterned(99),
        generate_text(0, 30_000),
        "a x b",
        "a x d",
    ]
    ids = [*range(len(texts) - 1), None]
    scores = index_by_id(
        score_documents(
            with_clashing_columns(documents(spark, texts, doc_id=ids)), tree
        )
    )
    reference = BruteForceTree(train_texts)
    for doc_id, text in zip(ids, texts):
        assert scores[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-9)
    assert scores[ids[-2]].score > scores[None].score + 1
    for context in [("a", "x"), ("e",), (END,), ("b", "c", "x")]:
        assert sum(
            reference.predict(context, symbol) for symbol in reference.root
        ) == pytest.approx(1)


def test_learns_phrase_seen_five_times_in_millions_of_tokens(spark):
    tree = fit_suffix_tree(
        documents(spark, ["a b " * 30_000] * 100 + ["kalu mone praqui"] * 5)
    )
    scores = index_by_id(
        score_documents(
            documents(spark, ["kalu mone praqui", "praqui mone kalu"]), tree
        )
    )
    assert tree.n_tokens > 6_000_000
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[1].score + 10


def test_scores_are_exact_with_low_broadcast_limit_and_saturated_filters(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_MAX_FILTER_BITS", 64)
    texts = [*map(patterned, range(60)), *[generate_text(1, 50), ""] * 6]
    with settings(spark, {BROADCAST_ROWS_SETTING: "12"}):
        scores = index_by_id(
            score_documents(
                documents(spark, texts), fit_suffix_tree(documents(spark, texts[5:]))
            )
        )
    reference = BruteForceTree(texts[5:])
    for doc_id, text in enumerate(texts):
        assert scores[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-9)


def test_scores_are_exact_when_sequences_are_partitioned_into_many_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", 15)
    texts = [*map(patterned, range(60)), *[generate_text(1, 50), ""] * 6]
    with settings(spark, {BROADCAST_ROWS_SETTING: "3"}):
        scores = index_by_id(
            score_documents(
                documents(spark, texts), fit_suffix_tree(documents(spark, texts[5:]))
            )
        )
    reference = BruteForceTree(texts[5:])
    for doc_id, text in enumerate(texts):
        assert scores[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-9)


@pytest.mark.parametrize("tokens_per_slice", [2_000, 1_000_000])
def test_gains_have_one_row_per_text_regardless_of_bucket_count(
    spark, monkeypatch, tokens_per_slice
):
    texts = [*map(patterned, range(60)), *[generate_text(1, 400), ""] * 6]
    docs, row_counts = documents(spark, texts), []
    tree = fit_suffix_tree(docs)

    def track_row_counts(method):
        def wrapper(*args):
            result = method(*args)
            if result.columns == ["text_no", "gain"]:
                row_counts.append(result.count())
            return result

        return wrapper

    for cls, method_name in (
        (type(docs), "mapInArrow"),
        (type(docs.groupBy()), "applyInArrow"),
    ):
        monkeypatch.setattr(
            cls, method_name, track_row_counts(getattr(cls, method_name))
        )
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", 400)
    monkeypatch.setattr(
        suffix_tree, "_TOKENS_PER_SLICE", tokens_per_slice, raising=False
    )
    with settings(spark, {BROADCAST_ROWS_SETTING: "3"}):
        scores = index_by_id(score_documents(docs, tree))
    assert sum(row_counts) == len(texts)
    assert (len(row_counts) > 1) == (tree.n_tokens > tokens_per_slice)
    reference = BruteForceTree(texts)
    for doc_id, text in enumerate(texts):
        assert scores[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-9)


def test_token_keys_match_only_for_equal_tokens():
    similar_words = [
        f"{'x' * length}{suffix}"
        for length in range(80)
        for suffix in ("", "a", "A", "b", "\0", "é", "É")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        " ".join(similar_words),
        "\x0b".join(reversed(similar_words)),
        "a\x08b\x0ec\x1fd\r",
    ]
    keys, token_counts = suffix_tree._token_keys(
        [(text or "").encode() for text in texts]
    )
    token_ids = {}
    expected = [
        token_ids.setdefault(token, len(token_ids))
        for text in texts
        for token in tokenize_text(text)
    ]
    assert pd.factorize(keys)[0].tolist() == expected
    assert token_counts.tolist() == [len(tokenize_text(text)) for text in texts]


def test_job_reuses_vocabulary_lookup_for_fitting_and_scoring(spark, tmp_path):
    documents(spark, ["one text", "another text", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with patch.object(suffix_tree, "_spell", wraps=suffix_tree._spell) as lookup_spy:
        assert jobs.language_scores(spark, str(tmp_path)).count() == 3
    assert lookup_spy.call_count == 1


def test_empty_tables(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert score_documents(documents(spark, []), tree).collect() == []
    assert (
        score_documents(
            documents(spark, ["two words"] * 2, doc_id=[1, 1]), tree
        ).collect()
        == [(1, 3, 0, 0, 0)] * 2
    )


def test_job_matches_brute_force_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    scores = index_by_id(jobs.language_scores(spark, small_dir))
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(small_dir)}
    reference = BruteForceTree(
        [text for doc_id, text in texts.items() if not scores[doc_id].held_out]
    )
    for doc_id, row in scores.items():
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(texts[doc_id])
        )
        assert row.train_tokens == reference.counts.total()
    assert (
        sum(row.score - row.base_score for row in scores.values() if row.held_out) > 0
    )
