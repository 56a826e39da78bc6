"""Byte-level BPE tokenizers loaded from the ``tokenizers`` library's JSON format.

Encoding uses ``tiktoken``, which produces the same token IDs several times faster. Other tokenizer
types are rejected because their IDs would not match.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# ByteLevel pre-tokenizer pattern: contractions, words, numbers, punctuation and whitespace.
PRE_TOKEN_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-token boundaries that depend only on the adjacent characters, so each side can be encoded
# independently: before whitespace, and before punctuation that follows an ASCII alphanumeric, kana
# or Han character. (The ranges are explicit as regex engines disagree on newer Unicode letters.)
_SAFE_BOUNDARY_RE = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=\p{P})"
)


@dataclass(frozen=True, eq=False)
class ByteBpe:
    """Byte-level BPE tokenizer. Its vocabulary is a few megabytes and is broadcast to tasks."""

    definition: bytes
    ranks: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a tokenizer from ``path`` (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``)."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = Path(path).read_bytes()
        spec = json.loads(definition)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        char_to_byte = _byte_alphabet()
        ranks = {
            bytes(char_to_byte[char] for char in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_ids
        }
        return cls(definition, ranks, special_ids)

    def encode(self, text: str) -> np.ndarray:
        """Return token IDs. Special tokens in ``text`` are recognized, but none are added."""
        return self._encode(text, with_special=True)

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, treating special tokens as plain text."""
        return len(self._encode(text, with_special=False))

    def _encode(self, text: str, with_special: bool) -> np.ndarray:
        allowed_special = "all" if with_special else set()
        try:
            return self._engine.encode_to_numpy(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        except ValueError:
            # A run of around a million whitespace characters overflows tiktoken's regex stack.
            hf_tokenizer = Tokenizer.from_buffer(self.definition)
            hf_tokenizer.encode_special_tokens = not with_special
            return np.array(
                hf_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special_ids,
        )


def is_safe_boundary(text: str, offset: int) -> bool:
    """Return whether splitting ``text`` at ``offset`` is guaranteed to preserve its tokens."""
    return offset in (0, len(text)) or _SAFE_BOUNDARY_RE.match(text, offset) is not None


def split_into_segments(text: str, min_chars: int) -> list[str]:
    """Split ``text`` into segments, each ending at the first safe boundary after ``min_chars``."""
    boundaries = [0]
    while match := _SAFE_BOUNDARY_RE.search(text, boundaries[-1] + min_chars):
        boundaries.append(match.start())
    return [text[start:end] for start, end in pairwise([*boundaries, len(text)])]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or any(model.get(option) for option in unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _byte_alphabet() -> dict[str, int]:
    """Return the mapping from vocabulary characters to bytes.

    Printable bytes map to themselves; the rest are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
