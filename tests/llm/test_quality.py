import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from auscult.llm import jobs
from auscult.llm.mcd import chi_square_quantile, robust_estimates
from auscult.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from auscult.llm.scratch import Scratch
from auscult.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def brute_force_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        len(repeated_positions),
    )


FRAGMENTS = ["a", "a ", "é ", "🙂", "#|", "\n", "\r", "\x0b", "\xa0", "\x1f"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_text_statistics_match_brute_force(text):
    assert text_statistics(text.encode()) == brute_force_statistics(text)


@pytest.mark.parametrize(
    ("chance", "dof", "tabulated"),
    [(0.95, 1, 3.841), (0.975, 2, 7.378), (0.999, 5, 20.515)],
)
def test_chi_square_quantiles(chance, dof, tabulated):
    assert chi_square_quantile(chance, dof) == pytest.approx(tabulated, abs=1e-3)


def test_robust_estimates_tolerate_20_percent_correlation_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 810.0], [810.0, 900.0]])
    clean = rng.multivariate_normal([5, -5], covariance, 2000)
    contaminated = np.vstack([clean, rng.normal([45, -45], 3, (500, 2))])
    cohorts = {"clean": clean, "tainted": contaminated, "copies": np.ones((30, 2))}
    rows = [
        (name, vector)
        for name, vectors in cohorts.items()
        for vector in vectors.tolist()
    ]
    with Scratch(spark) as scratch:
        points = scratch.store(
            create_local_dataframe(spark, rows, "cohort string, vector array<double>")
        )
        estimates = index_by_id(robust_estimates(points, 2, scratch), "cohort")

    assert np.linalg.inv(
        np.reshape(estimates["clean"].precision, (2, 2))
    ) == pytest.approx(covariance, rel=0.12)
    assert estimates["copies"].centre + estimates["copies"].precision == pytest.approx(
        [1, 1, 1, 0, 0, 1]
    )
    deviations = contaminated - estimates["tainted"].centre
    distances = np.einsum(
        "ni,ij,nj->n",
        deviations,
        np.reshape(estimates["tainted"].precision, (2, 2)),
        deviations,
    )
    assert (
        distances[2000:].min()
        > chi_square_quantile(0.999, 2)
        > np.quantile(distances[:2000], 0.99)
    )
    # MCD fixed-point property: the location estimate is the mean of its nearest points by Mahalanobis distance.
    assert contaminated[np.argsort(distances)[:1875]].mean(0) == pytest.approx(
        estimates["tainted"].centre, abs=0.3
    )


def test_quality_is_evaluated_per_cohort(spark, as_if_huge):
    def make_table_text(seed):
        return generate_text(seed, 120).replace(" ", " | ")

    valid_rows = [(generate_text(seed, 60 + 7 * seed), "web") for seed in range(60)] + [
        (make_table_text(seed), None) for seed in range(60)
    ]
    valid_rows += [
        (generate_text(100, 6000), "web"),
        (generate_text(101, 90), "tiny"),
        *[(generate_text(102, 90), "web")] * 2,
    ]
    low_quality_rows = [
        (make_table_text(200), "web"),
        ("buy now " * 50, "web"),
        ("x" * 300 + " y" * 4 + " a b c d e f", "web"),
    ]
    texts, sources = zip(
        *valid_rows, *low_quality_rows, *((text, "web") for text in EDGE_CASE_TEXTS)
    )
    ids = [
        None,
        *range(1, len(valid_rows) - 2),
        -1,
        -1,
        *range(1000, 1000 + len(texts) - len(valid_rows)),
    ]
    docs = with_clashing_columns(documents(spark, texts, source=sources, doc_id=ids))
    assert Counter(drop_low_quality(docs).collect()) == Counter(
        docs.collect()[: len(valid_rows)]
    )


def test_small_corpus_applies_only_base_rules_at_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    word_lists = [
        distinct_words[:9],
        distinct_words[:10],
        distinct_words[:45] + distinct_words[:5],
        distinct_words[:44] + distinct_words[:5],
    ]
    results = (
        evaluate_quality(documents(spark, map(" ".join, word_lists)))
        .orderBy("document")
        .collect()
    )
    assert [(row.kept, row.distance) for row in results] == [
        (False, None),
        (True, None),
        (True, None),
        (False, None),
    ]


def test_empty_table(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_job_matches_brute_force_statistics_and_quality_labels(spark, medium_dir):
    results = index_by_id(jobs.quality_verdicts(spark, medium_dir))
    for doc in read_rows(medium_dir):
        assert results[doc["doc_id"]][1:6] == brute_force_statistics(doc["text"])
    labelled = [
        (label["quality"], results[label["doc_id"]])
        for label in read_rows(medium_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled
                if not is_high_quality and not row.base_failed
            ]
        )
        < 0.1
    )
