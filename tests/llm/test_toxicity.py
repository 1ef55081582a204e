"""Tests for the toxicity classifier. All 'insults' and 'groups' are made-up nonsense words."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from auscult.llm import jobs
from auscult.llm.toxicity import fit_toxicity, score_toxicity
from auscult.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_learns_word_pairs_that_are_not_linearly_separable(spark):
    # Each insult is toxic with one group and harmless with the other, so no single word predicts the label.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{('blarg', 'snorf')[i]}, {generate_text(doc_id, 15)} {('Gribs', 'Wumps')[j]}!"
        for doc_id, (i, j) in enumerate(pairs)
    ]
    labels = [int(i == j) for i, j in pairs]
    docs = documents(spark, texts)
    scores = index_by_id(
        score_toxicity(
            docs,
            fit_toxicity(
                docs,
                create_local_dataframe(spark, enumerate(labels[:700]), LABELS_SCHEMA),
            ),
        )
    )
    assert (
        np.mean(
            [
                (scores[doc_id].score >= 0.5) == labels[doc_id]
                for doc_id in range(700, 900)
            ]
        )
        > 0.97
    )


def test_learns_rare_word_pairs_among_frequent_words(spark):
    # Each word of a pair appears in 10% of the texts, and the toxic rate is 50% with or without it.
    rng = random.Random(0)
    texts, labels = [], []
    for doc_id in range(5000):
        i, j = rng.randrange(2), rng.randrange(2)
        pair = [("blarg", "snorf")[i], ("Gribs", "Wumps")[j]] if doc_id % 5 == 0 else []
        texts.append(
            " ".join(
                [
                    *pair,
                    generate_text(doc_id, 15),
                    *(f"w{word_id}" for word_id in rng.sample(range(50), 40)),
                ]
            )
        )
        labels.append(int(i == j))
    docs = documents(spark, texts)
    scores = index_by_id(
        score_toxicity(
            docs,
            fit_toxicity(
                docs,
                create_local_dataframe(spark, enumerate(labels[:4000]), LABELS_SCHEMA),
            ),
        )
    )
    assert (
        np.mean(
            [
                (scores[doc_id].score >= 0.5) == labels[doc_id]
                for doc_id in range(4000, 5000, 5)
            ]
        )
        > 0.97
    )


def test_handles_edge_cases_sample_limit_and_insult_at_end_of_long_text(
    spark, as_if_huge
):
    texts = [
        generate_text(doc_id, 30 * (1 + doc_id % 9)) + " blarg" * (doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        generate_text(500, 30_000),
        generate_text(500, 30_000) + " BLARG.",
    ]
    ids = [*range(len(texts) - 3), 0, -1, None]
    docs = with_clashing_columns(documents(spark, texts, doc_id=ids)).withColumn(
        "toxic", F.lit("own")
    )
    model = fit_toxicity(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA), max_examples=300
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score >= 0.7} == {*range(0, 400, 4), None}


def test_scores_default_to_one_half_without_training_examples(spark):
    model = fit_toxicity(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(documents(spark, ["anything"]), model).collect() == [(0, 0.5)]


def test_fits_single_class_examples_without_shared_terms(spark):
    docs = documents(spark, ["one", None])
    model = fit_toxicity(
        docs, create_local_dataframe(spark, [(0, 0), (1, 0)], LABELS_SCHEMA)
    )
    assert all(row.score < 0.5 for row in score_toxicity(docs, model).collect())


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    scores = index_by_id(jobs.toxicity_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labelled = [
        (label["toxic"], scores[label["doc_id"]])
        for label in read_rows(medium_dir, "labels")
    ]
    assert (
        np.mean(
            [row.predicted for is_toxic, row in labelled if row.held_out and is_toxic]
        )
        > 0.6
    )
    assert (
        np.mean(
            [
                row.predicted
                for is_toxic, row in labelled
                if row.held_out and not is_toxic
            ]
        )
        < 0.02
    )
