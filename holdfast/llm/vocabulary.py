"""A pretrained byte-level BPE vocabulary, loaded from a ranks file."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from holdfast.llm.arrays import binary_array, flatten_binary_array, list_array

# Pre-tokenization regex that GPT-2-style byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
_LONG_RUN_LENGTH = 20_000
# Matches a long whitespace piece from `_PRETOKENIZE_PATTERN`. Excludes U+001C to U+001F, which
# only Python treats as whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_RUN_LENGTH},}})(?![\S\x1c-\x1f])"
)
# No word contains a printable character before a space, so none can collide with these sentinels.
_WORD_END, _BLANK = "| |", "! !"


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ids. The id after the highest rank is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"Name a ranks file, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_VOCAB_FILE}"
            )
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCAB_FILE)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_text(self) -> int:
        """The token id that terminates every text and pads the last sequence."""
        return max(self.ranks.values()) + 1

    @property
    def token_type(self) -> str:
        """The narrowest little-endian NumPy dtype that fits every token id."""
        return "<u2" if self.end_of_text < 2**16 else "<u4"

    def encoding(self, *special_tokens: str) -> tiktoken.Encoding:
        """Build a tiktoken encoding, assigning `special_tokens` the ids after `end_of_text`."""
        special_ids = {
            token: self.end_of_text + i for i, token in enumerate(special_tokens, 1)
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_ids,
        )


class BatchEncoder:
    """Produces the same tokens as per-text encoding, running BPE once per distinct word in a batch."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._end = vocabulary.end_of_text
        self._type = vocabulary.token_type
        self._ranks = vocabulary.ranks
        self._encoding = vocabulary.encoding(_WORD_END, _BLANK)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with end-of-text after each text."""
        text_offsets, data = flatten_binary_array(
            texts.cast(pa.binary()).fill_null(b"")
        )
        raw = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        # No token spans a printable ASCII character and the space that follows it.
        is_boundary[1:-1] = (
            (raw[1:] == ord(" ")) & (raw[:-1] > ord(" ")) & (raw[:-1] <= ord("~"))
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(boundaries, data).dictionary_encode()
        word_tokens = self._spell(words.dictionary).take(words.indices)
        offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        tokens = np.insert(word_tokens.values.to_numpy(), offsets[1:], self._end)
        return tokens, offsets + np.arange(len(offsets))

    def _spell(self, words: pa.BinaryArray) -> pa.ListArray:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        # Very long whitespace runs overflow tiktoken's regex stack, so replace each with a sentinel.
        whitespace_runs: list[str] = []
        for index in np.flatnonzero(
            pc.binary_length(words).to_numpy() >= _LONG_RUN_LENGTH
        ):
            pieces = _LONG_WHITESPACE_PATTERN.split(decoded[index])
            decoded[index] = _BLANK.join(pieces[::2])
            whitespace_runs += pieces[1::2]
        ids = self._encoding.encode_to_numpy(
            _WORD_END.join([*decoded, ""]), allowed_special="all"
        )
        if whitespace_runs:
            run_tokens = [self._unsplit.encode_to_numpy(run) for run in whitespace_runs]
            positions = np.repeat(
                np.flatnonzero(ids == self._end + 2), list(map(len, run_tokens))
            )
            ids = np.insert(ids, positions, np.concatenate(run_tokens))
        is_token = ids < self._end
        ends = np.cumsum(is_token)[ids == self._end + 1]
        return list_array(np.append(0, ends), ids[is_token].astype(self._type))

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """An encoder that applies BPE to its whole input without pre-tokenization."""
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )
