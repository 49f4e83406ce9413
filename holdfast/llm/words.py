"""Vectorised word splitting and fingerprinting for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.arrays import (
    binary_array,
    flatten_binary_array,
    mix,
    counts_to_offsets,
    counts_to_segment_ids,
    spread,
)

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NOT_ALPHANUMERIC = bytes(range(33)) + string.punctuation.encode() + b"\x7f"

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text `t` contains words `offsets[t]:offsets[t + 1]`."""

    data: bytes
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each `length`-word n-gram within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return spread(self.offsets[:-1], counts), counts_to_segment_ids(counts)

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        return binary_array(counts_to_offsets(self.ends - self.starts), word_bytes)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids, comparable only within this batch."""
        return self.spellings().dictionary_encode().indices.to_numpy()

    def passage(self, start: int, end: int) -> bytes:
        """Return the text from word `start` to word `end` (exclusive), with inner separators."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def initials(self, n_bytes: int) -> np.ndarray:
        """Pack the first `n_bytes` bytes of each word (at most eight) into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.ends - self.starts
        seeds = lengths.view(np.uint64) * 0xD6E8FEB86659FD93
        hashes = mix(seeds + self._read(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix(
                hashes[pending] + self._read(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(self.passage(index, index + 1))
        return hashes


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on runs of separator bytes. Nulls yield no words; `lower` affects A-Z only."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    # A space before each text and eight at the end keep words and 8-byte reads within bounds.
    text_offsets, data = flatten_binary_array(
        pc.binary_join_element_wise(b"", raw, b" ")
    )
    data = (data.lower() if lower else data) + b" " * 8
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))


def phrase_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a 64-bit hash of the `length`-word n-gram at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix(hashes + word_hashes[offset:][starts])
    return hashes
