"""Encode text as token ids using a ``tokenizers`` JSON file, which is read on the driver and shipped to the tasks."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's split pattern, and the bytes it maps to their own code points.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN = 1000


@dataclass(frozen=True)
class Vocabulary:
    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file. Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text(encoding="utf-8")
        )

    @property
    def size(self) -> int:
        return Tokenizer.from_str(self.definition).get_vocab_size()

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Build a text-to-ids encoder; create one per task. Special tokens in the input are treated as ordinary text.

        Plain byte-level BPE uses ``tiktoken``, which produces the same ids six times as fast. Other tokenizers fall
        back to ``tokenizers``, as do texts with a very long word or whitespace run, where ``tiktoken`` is slow or fails.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tiktoken_encoding = _to_tiktoken_encoding(json.loads(self.definition))

        def encode(text: str) -> np.ndarray:
            if tiktoken_encoding is None or _has_long_run(text):
                return np.array(
                    tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
                )
            return np.array(tiktoken_encoding.encode_ordinary(text), ID_TYPE)

        return encode


def _has_long_run(text: str) -> bool:
    windows = (
        text[start : start + _LONG_RUN]
        for start in range(0, len(text) - _LONG_RUN + 1, _LONG_RUN)
    )
    return any(" " not in window or window.isspace() for window in windows)


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to ``tiktoken``, or return None unless it is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged)
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
