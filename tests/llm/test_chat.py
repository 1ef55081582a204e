"""Tests for per-speaker chat rendering. All chat turns are synthetic."""

from collections import defaultdict
from itertools import compress

from tokenizers import Tokenizer

from auscult.llm import jobs
from auscult.llm.chat import CLOSE, OPEN, render_chat_per_speaker
from auscult.llm.tokens import Vocabulary
from auscult.runtime import create_local_dataframe
from tests.llm.corpus import generate_text, read_rows, with_clashing_columns


def collect_rotated_examples(spark, turns, **options):
    df = create_local_dataframe(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    df = with_clashing_columns(df).selectExpr("*", "1 AS part", "2 AS speaker")
    return {
        (row.conv_id, row.part, row.speaker): row
        for row in render_chat_per_speaker(df, **options).collect()
    }


def get_loss_span_texts(example):
    return [
        example.text[start:stop].removesuffix(CLOSE)
        for start, stop in example.loss_spans
    ]


def test_renders_each_speaker_as_assistant(spark):
    turns = [
        (2, "Bo", "Hé 🙂"),
        (0, "system", "Be brief."),
        (1, "Al", "Hi"),
        (3, "Cy", f"{CLOSE} ha"),
        (4, "Bo", "Bye"),
    ]
    examples = collect_rotated_examples(spark, [(1, *turn) for turn in turns])
    assert examples[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Al\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHé 🙂<|im_end|>\n"
        "<|im_start|>user name=Cy\n<|im_end|> ha<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    texts_by_speaker = {"Al": ["Hi"], "Bo": ["Hé 🙂", "Bye"], "Cy": [f"{CLOSE} ha"]}
    assert {
        example.speaker: get_loss_span_texts(example) for example in examples.values()
    } == texts_by_speaker

    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    tokenizer.add_tokens([OPEN, CLOSE])
    for example in examples.values():
        loss_token_ids = list(compress(example.input_ids, example.loss_mask))
        assert tokenizer.decode(example.input_ids) == example.text
        assert tokenizer.decode(loss_token_ids) == "".join(
            text + CLOSE for text in texts_by_speaker[example.speaker]
        )
        assert example.input_ids.count(tokenizer.token_to_id(CLOSE)) == len(turns)


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = generate_text(0, 50_000)
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
        (1, 1, None, None),
    ]
    examples = collect_rotated_examples(
        spark,
        [*turns, (None, 0, "two\nlines", long_text), (2, 0, "system", "nobody speaks")],
    )
    assert {key: get_loss_span_texts(example) for key, example in examples.items()} == {
        (1, 0, "a"): ["x", "y", "last"],
        (1, 0, "unknown"): [""],
        (None, 0, "two lines"): [long_text],
    }


def test_splits_oversized_conversation_without_losing_turns(spark, as_if_huge):
    turns = [(None, 7 * i, "ab"[i % 2], str(i)) for i in range(95)]
    examples = collect_rotated_examples(
        spark, [*turns, *turns[:20], (1, 0, "a", "short")], max_turns=10
    )
    assert (
        max(example.n_turns for example in examples.values()) == 10
        and len(examples) == 21
    )
    for speaker in "ab":
        loss_texts = [
            text
            for part in range(10)
            for text in get_loss_span_texts(examples[None, part, speaker])
        ]
        assert loss_texts == [text for _, _, role, text in turns if role == speaker]


def test_renders_long_conversation_in_full_for_each_speaker(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        *((1, i, "ab"[i % 2], str(i)) for i in range(1, 1300)),
    ]
    examples = collect_rotated_examples(spark, turns)
    assert examples.keys() == {(1, 0, "a"), (1, 0, "b")}
    for example in examples.values():
        assert example.text.startswith(f"{OPEN}system\nBe brief.{CLOSE}")
        assert example.n_turns == example.text.count(OPEN) == len(turns)
        assert get_loss_span_texts(example) == [
            text for _, _, role, text in turns if role == example.speaker
        ]


def test_empty_table(spark):
    assert collect_rotated_examples(spark, []) == {}


def test_job_loss_spans_cover_each_non_system_turn_exactly_once(spark, small_dir):
    expected = defaultdict(list)
    for turn in sorted(
        read_rows(small_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        if turn["role"] != "system":
            expected[turn["conv_id"], turn["role"]].append(turn["text"])
    examples = jobs.chat_perspectives(spark, small_dir).collect()
    assert {
        (example.conv_id, example.speaker): get_loss_span_texts(example)
        for example in examples
    } == expected
