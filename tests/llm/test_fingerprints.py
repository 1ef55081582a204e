import pytest
from pyspark.sql import functions as F

from auscult.llm import jobs
from auscult.llm.fingerprints import (
    compare_texts,
    estimate_containment,
    containment,
    merge_sketches,
    estimate_jaccard,
    sketch,
    sketch_documents,
)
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


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e " * 9, generate_text(0, 50_000)]
    docs = with_clashing_columns(documents(spark, texts))
    full, sampled = (
        index_by_id(sketch_documents(docs, fraction)) for fraction in (1, 1 / 8)
    )
    for doc_id, text in enumerate(texts):
        assert len(full[doc_id].sketch) == len(shingles(text))
        assert sampled[doc_id].sketch == sorted(
            value for value in full[doc_id].sketch if value < 2**60
        )
    assert len(sampled[len(texts) - 1].sketch) == pytest.approx(50_000 / 8, rel=0.05)


def test_sketches_support_containment_jaccard_and_merging(spark):
    shared_text = generate_text(1, 900)
    unique_text = generate_text(2, 300)
    long_text = generate_text(3, 60_000)
    row = (f"{shared_text} {unique_text}", f"{long_text} {shared_text}", unique_text)
    texts_df = create_local_dataframe(
        spark, [row], "short string, long string, own string"
    )
    short_col, long_col, unique_col = (F.col(name) for name in texts_df.columns)
    estimates = texts_df.select(
        *(sketch(F.col(name)).alias(name) for name in texts_df.columns)
    ).select(
        containment(short_col, long_col),
        estimate_jaccard(short_col, long_col),
        containment(short_col, merge_sketches(long_col, unique_col)),
    )
    assert tuple(estimates.first()) == pytest.approx((0.75, 0.015, 1), abs=0.08)


def test_compare_texts_handles_equal_different_and_null_texts_without_python_udfs(
    spark,
):
    text = generate_text(0, 400)
    pairs = [
        (1, text, text.upper()),
        (2, text, generate_text(1, 400)),
        (3, None, ""),
        (4, None, text),
        (None, text, None),
    ]
    pairs_df = with_clashing_columns(
        create_local_dataframe(spark, pairs * 2, "doc_id long, text string, own string")
    ).repartition(2)
    compared_df = compare_texts(pairs_df, {"later": "own"})
    actual = [
        (row.doc_id, row.near_later, row.fingerprint == row.later_fingerprint)
        for row in compared_df.collect()
    ]
    assert len(actual) == 10
    assert set(actual) == {
        (1, 1.0, True),
        (2, 0.0, False),
        (3, 1.0, True),
        (4, 0.0, False),
        (None, 0.0, False),
    }
    plan = compared_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("regexp_extract_all") == 2
    )


def test_corpus_containment_is_exact_without_sampling(spark):
    halves = generate_text(1, 100), generate_text(2, 100)
    corpus = [f"{generate_text(3, 500)} {halves[0]}", halves[1], halves[1], None]
    texts = [" ".join(halves), generate_text(4, 100), None]
    estimates = index_by_id(
        estimate_containment(
            documents(spark, texts), documents(spark, corpus), fraction=1
        )
    )
    assert [estimates[doc_id][1:] for doc_id in range(3)] == [
        (196, 192 / 196),
        (96, 0.0),
        (0, None),
    ]


def test_empty_sketch_falls_back_to_exact_containment(spark, as_if_huge):
    texts = [generate_text(doc_id, 8) for doc_id in range(30)]
    corpus = [f"{generate_text(99, 40)} {text}" for text in texts[:10]] + [
        text.rsplit(None, 2)[0] for text in texts[10:20]
    ]
    docs = documents(spark, texts)
    empty_sketch_ids = [
        doc_id
        for doc_id, row in index_by_id(sketch_documents(docs)).items()
        if not row.sketch
    ]
    estimates = index_by_id(estimate_containment(docs, documents(spark, corpus)))
    assert {(doc_id // 10, *estimates[doc_id][1:]) for doc_id in empty_sketch_ids} == {
        (0, 4, 1.0),
        (1, 4, 0.5),
        (2, 4, 0.0),
    }


def test_empty_table(spark):
    assert compare_texts(documents(spark, []), {"same": "text"}).collect() == []


def test_job_detects_benchmark_contamination(spark, small_dir):
    corpus_shingles = set().union(
        *(shingles(doc["text"]) for doc in read_rows(small_dir))
    )
    estimates = index_by_id(jobs.benchmark_containment(spark, small_dir), "item_id")
    item_shingles = {
        item["item_id"]: shingles(item["text"])
        for item in read_rows(small_dir, "benchmark")
    }
    containment_by_id = {
        item_id: row.containment for item_id, row in estimates.items() if row.n_hashes
    }
    errors = [
        abs(
            estimate
            - len(item_shingles[item_id] & corpus_shingles)
            / len(item_shingles[item_id])
        )
        for item_id, estimate in containment_by_id.items()
    ]
    assert (
        estimates.keys() == item_shingles.keys()
        and max(containment_by_id.values()) == 1
    )
    assert sum(errors) / len(errors) < 0.02
