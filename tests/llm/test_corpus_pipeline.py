from unittest.mock import patch

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from auscult.llm.scratch import Scratch
from auscult.llm.tokens import Vocabulary
from auscult.sources.stored import read_published
from tests.helpers import stop_before_commit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.test_resilience import simulate_executor_loss


def test_stage_outputs_are_correct_after_restart_and_executor_loss(spark, tmp_path):
    clean = [generate_text(seed, 80 + 5 * seed) for seed in range(60)] + [
        generate_text(60, 5000)
    ]
    passage = generate_text(100, 51)
    overlapping = [
        f"{generate_text(101, 90)} A {passage} B",
        f"{generate_text(102, 90)} C {passage} D",
    ]
    to_drop = [
        generate_text(103, 200).replace(" ", " ### "),
        clean[0],
        clean[60] + " more",
        *EDGE_CASE_TEXTS,
    ]
    texts = [*clean, *overlapping, *to_drop]
    ids = [*range(59), None, *range(60, len(texts))]
    docs = documents(
        spark,
        texts,
        doc_id=ids,
        source=[("a", "b", None)[i % 3] for i in range(len(texts))],
    )
    docs = with_clashing_columns(docs.union(docs.filter("doc_id = 1")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    original_store = Scratch.store

    def store_with_executor_loss(scratch, df):
        stored_df = original_store(scratch, df)
        simulate_executor_loss(spark)
        return stored_df

    with patch.object(Scratch, "store", store_with_executor_loss):
        with stop_before_commit("packing"):
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        segments = corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()

    stage_outputs = [
        read_published(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    filtered, doc_deduped, passage_deduped, mixed = (
        sorted(row.text for row in df.collect()) for df in stage_outputs
    )
    assert filtered == sorted([*clean, clean[1], *overlapping, *to_drop[1:3]])
    assert doc_deduped == sorted([*clean, *overlapping])
    assert passage_deduped == sorted(
        [*clean, *(text.replace(f" {passage} ", "") for text in overlapping)]
    )
    assert (
        abs(len(" ".join(mixed).split()) - 1.5 * len(" ".join(passage_deduped).split()))
        <= 1.5
    )

    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    packed_ids = np.frombuffer(b"".join(segment.ids for segment in segments), "<u4")
    assert sorted(packed_ids) == sorted(
        token for text in mixed for token in [*tokenizer.encode(text).ids, 0]
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
