"""Convert each conversation into one training example per participant, with that participant as the assistant."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.llm.documents import text_or_empty
from auscult.llm.ordering import with_row_number
from auscult.llm.scratch import Scratch, checkpoint_result
from auscult.llm.tasks import Rows, map_rows
from auscult.llm.tokens import Vocabulary
from auscult.operators.keyed import null_safe_join
from auscult.runtime import broadcast_if_small

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_ORDER = ["unnumbered", "turn", "speaker", "text"]
_SCHEMA = """conv_id long, part long, speaker string, n_turns int, text string,
    loss_spans array<struct<start: int, stop: int>>, input_ids array<int>, loss_mask array<boolean>"""


def render_chat_per_speaker(
    turns: DataFrame, tokenizer: str | None = None, max_turns: int | None = None
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as ChatML, once per ``speaker`` in each conversation.

    The speaker's turns get the header ``assistant`` and other participants' turns get ``user name=<role>``. System
    turns keep their role and produce no example of their own. The training target is the speaker's text plus its end
    token: ``loss_spans`` holds its code point offsets in ``text``, and ``loss_mask`` marks it in ``input_ids``. The two
    special tokens use the two ids after the tokenizer's vocabulary, so input text can never encode to them.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows are dropped, null text is
    treated as empty, a null or blank role becomes the speaker ``unknown``, and turns with a null ``conv_id`` form one
    conversation. Text is never truncated, extra columns are ignored, and empty input returns no rows.

    By default each conversation is rendered in full as ``part`` 0, so it must fit in one task. If ``max_turns`` is set,
    longer conversations are split into consecutive parts of that size, each rendered separately for its own speakers.
    """
    vocabulary = Vocabulary.load(tokenizer)
    open_id = vocabulary.size

    def render_parts(parts: Rows) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        for conv_id, part, speakers, texts in parts:
            cached_encode = cache(encode)
            for speaker in sorted(set(speakers) - {SYSTEM}):
                example = _render_example(
                    speaker, list(zip(speakers, texts)), cached_encode, open_id
                )
                yield conv_id, part, speaker, len(texts), *example

    speaker = F.nullif(
        F.trim(F.regexp_replace(F.col("role").cast("string"), r"\s+", " ")), F.lit("")
    )
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER)))
    parts = (
        _split_long_conversations(turns, max_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    return map_rows(
        parts.select("conv_id", "part", "turns.speaker", "turns.text"),
        render_parts,
        _SCHEMA,
    )


def _split_long_conversations(turns: DataFrame, max_turns: int | None) -> DataFrame:
    """Add a ``part`` column. Only turns in long conversations are numbered, using a distributed sort."""
    unsplit_turns = turns.withColumn("part", F.lit(0).cast("long"))
    if max_turns is None:
        return unsplit_turns
    long_conv_ids = checkpoint_result(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return unsplit_turns
    long_conv_ids = broadcast_if_small(long_conv_ids)
    with Scratch(turns.sparkSession) as scratch:
        long_conv_turns = null_safe_join(
            turns, long_conv_ids, ["conv_id"], "left_semi"
        ).distinct()
        split_turns = with_row_number(
            long_conv_turns, ["conv_id", *_TURN_ORDER], scratch, by="conv_id"
        )
        split_turns = checkpoint_result(
            split_turns.selectExpr(*turns.columns, f"number div {max_turns} AS part")
        )
    return null_safe_join(
        unsplit_turns, long_conv_ids, ["conv_id"], "left_anti"
    ).unionByName(split_turns)


def _render_example(
    assistant: str,
    turns: Sequence[tuple[str, str]],
    encode: Callable[[str], np.ndarray],
    open_id: int,
) -> tuple[str, list[tuple[int, int]], np.ndarray, np.ndarray]:
    rendered = []
    loss_spans = []
    ids = []
    loss_flags = []
    length = 0
    for speaker, text in turns:
        is_assistant = speaker == assistant
        header = (
            "assistant"
            if is_assistant
            else SYSTEM if speaker == SYSTEM else f"user name={speaker}"
        ) + "\n"
        rendered.append(f"{OPEN}{header}{text}{CLOSE}\n")
        length += len(rendered[-1])
        if is_assistant:
            loss_spans.append((length - len(f"{text}{CLOSE}\n"), length - 1))
        ids += [[open_id], encode(header), encode(text), [open_id + 1], encode("\n")]
        loss_flags += [False, False, is_assistant, is_assistant, False]
    return (
        "".join(rendered),
        loss_spans,
        np.concatenate(ids).astype(np.int32),
        np.repeat(loss_flags, list(map(len, ids))),
    )
