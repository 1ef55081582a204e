import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auscult.llm import jobs
from auscult.llm.packing import Piece, attention_cost, pack_segments, pack_documents
from auscult.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return Vocabulary.load().encoder()


def get_balanced_lengths(lengths, capacity):
    sequences = pack_segments(
        [
            Piece(doc_id, 0, length, bytes(4 * length))
            for doc_id, length in enumerate(lengths)
        ],
        capacity,
        1,
    )
    return [[segment.length for segment in sequence.pieces] for sequence in sequences]


@settings(deadline=None)
@given(
    st.lists(
        st.characters(codec="utf-8")
        | st.sampled_from([" ", "  ", "\n", "'s", "the", "<|endoftext|>"])
    )
)
def test_token_ids_match_tokenizers_library(encode, library_ids, parts):
    assert encode("".join(parts)).tolist() == library_ids("".join(parts))


@pytest.mark.parametrize(
    "text", [" " * 300_000 + "x", "ab" * 50_000], ids=["gap", "word"]
)
def test_encodes_very_long_words_and_whitespace_runs(encode, library_ids, text):
    assert encode(text).tolist() == library_ids(text)


def test_supports_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert Vocabulary.load(path).encoder()("Some  Words").tolist() == expected


def test_assigns_segment_to_sequence_with_lowest_attention_cost():
    # The second sequence has more tokens (36 + 34) than the first (60), but a lower attention cost.
    assert get_balanced_lengths([20, 34, 60, 36], 100) == [[60], [36, 34, 20]]


def test_splits_overflowing_segment_unless_remaining_capacity_is_too_small():
    assert get_balanced_lengths([70, 70, 50], 100) == [[70, 30], [70, 20]]
    assert get_balanced_lengths([96, 96, 96, 10], 100) == [[96], [96], [96], [10]]


def test_packed_sequences_preserve_all_input_tokens(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(1, 60)),
        *[generate_text(60, 9)] * 2,
    ]
    ids = [None, *range(1, len(texts) - 2), -1, -1]
    docs = with_clashing_columns(documents(spark, texts, doc_id=ids)).repartition(3)
    sequences = pack_documents(docs, capacity=64, pool_pieces=10).collect()

    actual = Counter()
    for sequence in sequences:
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(tokens) == 64 and not any(tokens[sequence.n_tokens :])
        assert sequence.cost == pytest.approx(
            sum(attention_cost(segment.length) for segment in sequence.pieces)
        )
        for segment in sequence.pieces:
            actual.update(
                (segment.doc_id, segment.start + i, tokens[segment.offset + i])
                for i in range(segment.length)
            )
    expected = (
        (doc_id, *token)
        for doc_id, text in zip(ids, texts)
        for token in enumerate([*library_ids(text), 0])
    )
    assert actual == Counter(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_job_packs_every_token_once_with_low_padding(spark, medium_dir, library_ids):
    tokens_by_doc = {
        doc["doc_id"]: np.array([*library_ids(doc["text"]), 0], "<u4")
        for doc in read_rows(medium_dir)
    }
    segments = jobs.packed_pieces(spark, medium_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        doc_tokens = tokens_by_doc[segment.doc_id]
        checksum = zlib.crc32(
            doc_tokens[segment.start : segment.start + segment.length].tobytes()
        )
        assert (segment.start, segment.doc_tokens, segment.ids_crc32) == (
            doc_lengths[segment.doc_id],
            len(doc_tokens),
            checksum,
        )
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_lengths == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
