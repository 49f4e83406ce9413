"""A table-driven finite-state transducer that computes text statistics in one pass over UTF-8.

The state is between words, in a word, or in a character with one to three bytes remaining. For
each state and byte class, a transition table gives the next state and an output table the flags
to emit. Word spans go into a hash table that compares bytes to resolve hash collisions.
"""

import itertools
import string
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    binary_array,
    flatten_binary_array,
    counts_to_offsets,
    counts_to_segment_ids,
    segment_sums,
)
from holdfast.llm.batches import Columns
from holdfast.llm.words import WHITE_SPACE, Words

TEXT_STATS_SCHEMA = (
    "n_words long, n_distinct long, n_code_points long, n_capitals long, n_symbols long"
)

# State `_IN_WORD + n` expects n more continuation bytes.
_BETWEEN, _IN_WORD, _STATES = 0, 1, 5
# Bit flags emitted by a transition.
_WORD_BORDER = 1
_CODE_POINT = 2
_CAPITAL = 4
_SYMBOL = 8


class _ByteClass(IntEnum):
    """Input byte classes. A leading byte's class equals its number of continuation bytes."""

    PLAIN = 0
    LEADS_ONE = 1
    LEADS_TWO = 2
    LEADS_THREE = 3
    CONTINUATION = 4
    BLANK = 5
    CAPITAL = 6
    SYMBOL = 7


def _step(state: int, byte: _ByteClass) -> tuple[int, int]:
    """Return the next state and output flags. A stray or truncated sequence is one code point."""
    if byte == _ByteClass.CONTINUATION and state > _IN_WORD:
        return state - 1, 0
    remaining_bytes = byte if byte <= _ByteClass.LEADS_THREE else 0
    next_state = _BETWEEN if byte == _ByteClass.BLANK else _IN_WORD + remaining_bytes
    flags = _CODE_POINT | {
        _ByteClass.CAPITAL: _CAPITAL,
        _ByteClass.SYMBOL: _SYMBOL,
    }.get(byte, 0)
    is_boundary = (state == _BETWEEN) != (next_state == _BETWEEN)
    return next_state, flags | _WORD_BORDER * is_boundary


def _lookup_bytes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return `table[keys]` for uint8 keys without upcasting them to 64-bit indices."""
    return np.frombuffer(
        bytearray(keys).translate(table.tobytes().ljust(256)), np.uint8
    )


class ByteTransducer:
    """Counts words, distinct words, code points, uppercase A-Z and the given symbols."""

    def __init__(self, symbols: str) -> None:
        if not set(symbols) <= set(string.punctuation + string.digits):
            raise ValueError("Symbols must be ASCII punctuation or digits")
        self._classes = np.zeros(256, np.uint8)
        for byte_class, byte_values in {
            _ByteClass.CONTINUATION: range(0x80, 0xC0),
            _ByteClass.LEADS_ONE: range(0xC2, 0xE0),
            _ByteClass.LEADS_TWO: range(0xE0, 0xF0),
            _ByteClass.LEADS_THREE: range(0xF0, 0xF5),
            _ByteClass.BLANK: WHITE_SPACE,
            _ByteClass.CAPITAL: string.ascii_uppercase.encode(),
            _ByteClass.SYMBOL: symbols.encode(),
        }.items():
            self._classes[list(byte_values)] = byte_class
        transitions = itertools.starmap(
            _step, itertools.product(range(_STATES), _ByteClass)
        )
        self._next_state, self._emitted = np.array(list(transitions), np.uint8).T

    def _run(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and flags after each byte. `data` must start and end with whitespace.

        UTF-8 is self-synchronising: a state depends on at most the last four bytes. All transitions
        are therefore vectorised, and those inside a character are repeated until states converge.
        """
        classes = _lookup_bytes(self._classes, np.frombuffer(data, np.uint8))
        states = _lookup_bytes(self._next_state, classes)
        stale = np.flatnonzero(states > _IN_WORD) + 1
        while len(stale):
            corrected = self._next_state[
                states[stale - 1] * len(_ByteClass) + classes[stale]
            ]
            changed = corrected != states[stale]
            states[stale] = corrected
            stale = stale[changed] + 1
        return states, _lookup_bytes(
            self._emitted, np.roll(states, 1) * len(_ByteClass) + classes
        )

    def measure(self, texts: pa.Array) -> Columns:
        """Compute the `TEXT_STATS_SCHEMA` columns for each full text, treating null as empty."""
        raw = texts.cast(pa.binary()).fill_null(b"")
        # A space before each text resets the state; its code point is subtracted below.
        text_offsets, data = flatten_binary_array(
            pc.binary_join_element_wise(b"", raw, b" ")
        )
        data += b" " * 8
        states, flags = self._run(data)
        boundaries = np.flatnonzero((flags & _WORD_BORDER).view(bool))
        starts, ends = boundaries[::2], boundaries[1::2]
        words = Words(
            data,
            states != _BETWEEN,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

        def count_flag(flag: int) -> np.ndarray:
            return segment_sums(flags[:-8] & flag > 0, text_offsets)

        return {
            "n_words": words.counts,
            "n_distinct": count_distinct(words, words.fingerprints()),
            "n_code_points": count_flag(_CODE_POINT) - 1,
            "n_capitals": count_flag(_CAPITAL),
            "n_symbols": count_flag(_SYMBOL),
        }


def count_distinct(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the exact number of distinct words in each text, even if `hashes` collide.

    Each text has its own segment of an open-addressing table. Linear probing is vectorised: one
    word fills each free slot, words with the same bytes are duplicates, and the rest probe again.
    """
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    spans = binary_array(boundaries, words.data)
    offsets = counts_to_offsets(3 * words.counts)
    text_ids = counts_to_segment_ids(words.counts)
    table = np.full(offsets[-1], -1, np.int32)
    sizes = np.diff(offsets).view(np.uint64)
    slots = offsets[text_ids] + ((hashes >> 32) * sizes[text_ids] >> 32).view(np.int64)
    pending = np.arange(len(words))
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        occupants = table[slots]
        collisions = np.flatnonzero(occupants != pending)
        pending, slots, occupants = (
            pending[collisions],
            slots[collisions],
            occupants[collisions],
        )
        is_duplicate = hashes[occupants] == hashes[pending]
        span_pairs = (
            spans.take(2 * indices[is_duplicate]) for indices in (occupants, pending)
        )
        is_duplicate[is_duplicate] = pc.equal(*span_pairs).to_numpy(
            zero_copy_only=False
        )
        pending, slots = pending[~is_duplicate], slots[~is_duplicate] + 1
        slots = np.where(
            slots < offsets[text_ids[pending] + 1], slots, offsets[text_ids[pending]]
        )
    return segment_sums(table >= 0, offsets)
