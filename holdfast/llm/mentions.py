"""Build a skip-chain CRF graph over the candidate PII tokens in a batch of texts.

Tokens are runs of letters and digits. A token is a mention if it starts with an uppercase letter,
starts or ends with a digit, or is part of an email candidate. Other tokens are never labelled as
PII, but provide context features for nearby mentions. A mention inside a pattern match takes the
label of that match.

Similar mentions in a text are linked by skip edges and share their potentials: local features are
averaged, and each distinct cue (preceding word) counts once per group. Repeated mentions without
an informative cue therefore neither outweigh an informative one nor accumulate evidence.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from enum import IntEnum

import numpy as np
import pandas as pd

from holdfast.llm.arrays import (
    mix,
    counts_to_offsets,
    counts_to_segment_ids,
    find_runs,
    spread,
    stable_argsort,
)
from holdfast.llm.identifiers import KINDS, Span, is_card_number, is_octet
from holdfast.llm.skip_chain import Edges, Graph
from holdfast.llm.words import NOT_ALPHANUMERIC, Words

LABELS = ("none", *KINDS, "name")
_EMAIL = LABELS.index("email")
_PHONE = LABELS.index("phone")
_EMAIL_CANDIDATE = re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++")

# Lookup tables for code points of up to two UTF-8 bytes: a letter flag and the lowercase form.
# Code points whose lowercase form is not two bytes long map to themselves.
_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x800)])
_LOWER = np.array([ord(chr(code).lower()[0]) for code in range(0x800)])
_LOWER = np.where((_LOWER >= 0x80) & (_LOWER < 0x800), _LOWER, np.arange(0x800))
# 0xFF never occurs in valid UTF-8, so it can safely delimit texts.
_TEXT_SEPARATOR = b"\xff"
_IN_TOKEN = bytes(byte not in NOT_ALPHANUMERIC + _TEXT_SEPARATOR for byte in range(256))


def _encode_gaps(*gaps: str) -> list[int]:
    return [int.from_bytes(gap.encode(), "little") for gap in gaps]


# Separators allowed between two tokens of the same name, address or number.
_SPACE, _AFTER_INITIAL = _encode_gaps(" ", ". ")
_JOINING_GAPS = _encode_gaps(".", "-", "_", "@", "/", "'", "’", " (", ")", ") ")


class _Shape(IntEnum):
    """Token shape. A number with n digits has shape `MIXED + n`, with n capped at 20."""

    LOWER_CASE = 1
    CAPITALISED = 2
    ALL_CAPITALS = 3
    INITIAL = 4
    MIXED = 5


class _Tokens:
    """Per-token arrays: `text` index, `shape` and case-folded `word` hash (the shape for numbers).

    `likeness` is a similarity key, shared by words that differ only in case or trailing digits and
    by numbers with the same last four digits. `plausible` flags possible octets and card numbers.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        data = bytearray(
            _TEXT_SEPARATOR
            + _TEXT_SEPARATOR.join(text.encode() for text in texts)
            + _TEXT_SEPARATOR * 8
        )
        raw = np.frombuffer(data, np.uint8)
        folded = np.frombuffer(data.lower(), np.uint8)
        in_token = np.frombuffer(data.translate(_IN_TOKEN), bool)
        is_upper = raw != folded
        non_ascii = np.flatnonzero(raw > 0x7F)
        two_byte_starts = non_ascii[(raw[non_ascii] >= 0xC0) & (raw[non_ascii] < 0xE0)]
        codes = (raw[two_byte_starts] & 0x1F).astype(np.int64) << 6 | raw[
            two_byte_starts + 1
        ] & 0x3F
        in_token[two_byte_starts] = in_token[two_byte_starts + 1] = _IS_LETTER[codes]
        is_upper[two_byte_starts] = is_upper[two_byte_starts + 1] = (
            _LOWER[codes] != codes
        )
        folded[two_byte_starts], folded[two_byte_starts + 1] = (
            0xC0 | _LOWER[codes] >> 6,
            0x80 | _LOWER[codes] & 0x3F,
        )
        # U+2000 to U+2FFF are punctuation and symbols.
        in_token[non_ascii[raw[non_ascii] == 0xE2, None] + np.arange(3)] = False

        self.raw = raw
        self._continuations = non_ascii[raw[non_ascii] < 0xC0]
        self._origins = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        self.starts, self.ends = starts, ends = (
            boundaries[::2] + 1,
            boundaries[1::2] + 1,
        )
        offsets = np.searchsorted(starts, self._to_bytes(np.arange(len(texts) + 1), 0))
        words = Words(folded.tobytes(), in_token, starts, ends, offsets)
        self.text = counts_to_segment_ids(words.counts)
        self.word = words.fingerprints()
        self.likeness = self.word.copy()
        self.plausible = np.zeros(len(words), bool)
        self.shape = np.select(
            [
                ~is_upper[starts],
                ends - starts == 1 + (raw[starts] > 0x7F),
                is_upper[ends - 1],
            ],
            [_Shape.LOWER_CASE, _Shape.INITIAL, _Shape.ALL_CAPITALS],
            _Shape.CAPITALISED,
        )
        has_boundary_digit = (raw[starts] - ord("0") < 10) | (
            raw[ends - 1] - ord("0") < 10
        )
        self._describe_digits(words, np.flatnonzero(has_boundary_digit))

    def _describe_digits(self, words: Words, indices: np.ndarray) -> None:
        starts = self.starts[indices]
        ends = self.ends[indices]
        for i, token_idx in enumerate(indices):
            token = words.passage(token_idx, token_idx + 1)
            if token.isdigit():
                self.word[token_idx] = self.shape[token_idx] = _Shape.MIXED + min(
                    len(token), 20
                )
                self.plausible[token_idx] = is_octet(token.decode()) or is_card_number(
                    token.decode()
                )
                starts[i] = ends[i] - len(token[-4:])
            else:
                self.shape[token_idx] = _Shape.MIXED
                ends[i] = starts[i] + len(token.rstrip(b"0123456789"))
        self.likeness[indices] = replace(words, starts=starts, ends=ends).fingerprints()

    def _to_bytes(
        self, text_ids: np.ndarray, char_offsets: np.ndarray | int
    ) -> np.ndarray:
        batch_offsets = self._origins[text_ids] + char_offsets
        continuation_offsets = self._continuations - np.arange(len(self._continuations))
        return batch_offsets + np.searchsorted(
            continuation_offsets, batch_offsets, "right"
        )

    def to_code_points(
        self, text_ids: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets in the given texts."""
        return (
            byte_offsets
            - np.searchsorted(self._continuations, byte_offsets)
            - self._origins[text_ids]
        )

    def cover(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return the label of a span containing each token, or 0 if there is none."""
        rows = [
            (i, LABELS.index(kind), a, b)
            for i, text_spans in enumerate(spans)
            for kind, a, b in text_spans
        ]
        text, label, start, end = np.array(rows, np.int64).reshape(-1, 4).T
        first = self.starts.searchsorted(self._to_bytes(text, start))
        counts = np.maximum(
            self.ends.searchsorted(self._to_bytes(text, end), "right") - first, 0
        )
        labels = np.zeros(len(self.text), np.int8)
        labels[spread(first, counts)] = np.repeat(label, counts)
        return labels

    def beside(
        self, values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the values `offset` tokens away from `indices`, or 0 across a text boundary."""
        shifted = np.clip(indices + offset, 0, len(values) - 1)
        return values[shifted] * (
            (shifted == indices + offset) & (self.text[shifted] == self.text[indices])
        )

    def gap_after(self, indices: np.ndarray) -> np.ndarray:
        """Pack up to three separator bytes after each token into an int; 0 at text boundaries."""
        ends = self.ends[indices]
        lengths = np.where(indices < 0, 0, self.beside(self.starts, indices, 1) - ends)
        return sum(
            (self.raw[ends + n] * (n < lengths)).astype(np.int64) << 8 * n
            for n in range(3)
        )


class Mentions:
    """Candidate PII mentions and their `graph`, built from texts and their pattern `matches`."""

    def __init__(self, texts: Sequence[str], matches: Sequence[Sequence[Span]]) -> None:
        self._tokens = tokens = _Tokens(texts)
        is_email_like = tokens.cover(list(map(_find_email_candidates, texts))) > 0
        match_labels = tokens.cover(matches)
        is_mention = (
            (tokens.shape != _Shape.LOWER_CASE) | is_email_like | (match_labels > 0)
        )
        self._at = indices = np.flatnonzero(is_mention)
        self._shape = tokens.shape[indices]
        self._gap = tokens.gap_after(indices)
        self._matched, self._is_number = (
            match_labels[indices],
            self._shape > _Shape.MIXED,
        )
        is_dotted_initial = (self._shape == _Shape.INITIAL) & (
            self._gap == _AFTER_INITIAL
        )
        next_is_mention = tokens.beside(is_mention, indices, 1)
        self._tight = next_is_mention & np.isin(self._gap, _JOINING_GAPS)
        self._loose = next_is_mention & ((self._gap == _SPACE) | is_dotted_initial)

        similarity_keys = tokens.likeness + mix(np.arange(len(texts)))[tokens.text]
        key_ids, unique_keys = pd.factorize(similarity_keys[indices])
        has_lowercase_variant = np.zeros(len(unique_keys) + 1, bool)
        has_lowercase_variant[
            pd.Index(unique_keys).get_indexer(similarity_keys[~is_mention])
        ] = True
        singleton_ids = len(unique_keys) + np.arange(len(indices))
        group_ids = np.where(
            self._distinctive(is_email_like[indices]), key_ids, singleton_ids
        )
        local_features, cue_features = self._features(has_lowercase_variant[key_ids])
        uniform_weights = np.tile(
            1 / np.bincount(group_ids)[group_ids], (len(local_features), 1)
        )
        self.graph = Graph(
            text=tokens.text[indices],
            allowed=self._allowed(is_email_like[indices]),
            features=np.vstack([local_features, cue_features]),
            shares=np.vstack(
                [uniform_weights, _normalize_features_by_group(cue_features, group_ids)]
            ),
            edges=[*self._chain_edges(group_ids), *self._skip_edges(group_ids)],
        )

    def _allowed(self, is_email_like: np.ndarray) -> np.ndarray:
        is_number = self._is_number & ~is_email_like
        is_word = ~self._is_number & ~is_email_like
        label_masks = {
            "none": True,
            "email": is_email_like,
            "card": is_number,
            "phone": is_number,
            "name": is_word,
        }
        return np.array(
            [
                np.where(
                    self._matched,
                    self._matched == label_id,
                    label_masks.get(label, False),
                )
                for label_id, label in enumerate(LABELS)
            ]
        )

    def _distinctive(self, is_email_like: np.ndarray) -> np.ndarray:
        """Flag mentions to group by similarity, excluding short tokens and email domains."""
        last_at_sign, last_break = (
            np.maximum.accumulate(np.arange(len(self._at)) * np.roll(mask, 1))
            for mask in (self._gap == ord("@"), ~self._tight)
        )
        in_domain = is_email_like & (last_at_sign > last_break)
        lengths = self._tokens.ends[self._at] - self._tokens.starts[self._at]
        return ~in_domain & (lengths >= np.where(self._is_number, 4, 3))

    def _features(
        self, has_lowercase_variant: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each mention's hashed local features and cue features (the preceding words)."""
        tokens = self._tokens
        indices = self._at
        shape = self._shape
        is_number = self._is_number
        gap_before = tokens.gap_after(indices - 1)
        next_word, prev_word, prev2_word = (
            tokens.beside(tokens.word, indices, offset) for offset in (1, -1, -2)
        )
        templates = [
            (is_number,),
            (
                is_number,
                (prev_word == tokens.word[indices])
                | (next_word == tokens.word[indices]),
            ),
            (tokens.word[indices],),
            (shape, tokens.plausible[indices]),
            (shape, has_lowercase_variant),
            (shape, gap_before, tokens.beside(tokens.shape, indices, -1)),
            (shape, self._gap, tokens.beside(tokens.shape, indices, 1)),
            *((is_number, word) for word in (next_word, prev_word, prev2_word)),
        ]
        features = np.empty((len(templates), len(indices)), np.uint64)
        for template_id, parts in enumerate(templates):
            features[template_id] = template_id
            for part in parts:
                features[template_id] = mix(features[template_id]) + part.astype(
                    np.uint64
                )
        return features[:-2], features[-2:]

    def _chain_edges(self, group_ids: np.ndarray) -> Iterator[Edges]:
        """Link adjacent mentions, deduplicated by group pair; skip edges connect the repeats."""
        for left in map(np.flatnonzero, (self._tight, self._loose)):
            left = left[
                np.unique(
                    group_ids[left] << 32 | group_ids[left + 1], return_index=True
                )[1]
            ]
            left = left[group_ids[left] != group_ids[left + 1]]
            yield Edges(left, left + 1)

    def _skip_edges(self, group_ids: np.ndarray) -> Iterator[Edges]:
        """Link similar mentions to the first unmatched one, so n mentions need only n - 1 edges."""
        for members in map(np.flatnonzero, (~self._is_number, self._is_number)):
            members = members[
                stable_argsort(2 * group_ids[members] + (self._matched[members] > 0))
            ]
            run_starts, counts = find_runs(group_ids[members])
            yield Edges(
                np.repeat(members[run_starts], counts - 1),
                np.delete(members, run_starts),
                skip=True,
            )

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Label mentions from the ground-truth PII spans, falling back to the first allowed label."""
        labels = self._tokens.cover(spans)[self._at]
        allowed = self.graph.allowed
        return np.where(
            allowed[labels, np.arange(len(labels))], labels, allowed.argmax(axis=0)
        )

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each same-label run not fully covered by pattern matches."""
        tokens = self._tokens
        joins_next = self._tight | self._loose & (labels != _EMAIL)
        run_starts, counts = find_runs(labels, np.cumsum(~np.roll(joins_next, 1)))
        is_new = (
            np.bincount(counts_to_segment_ids(counts), self._matched == 0) > 0
        ) & (labels[run_starts] > 0)
        first = self._at[run_starts[is_new]]
        last = self._at[(run_starts + counts - 1)[is_new]]
        text_ids = tokens.text[first]
        starts = tokens.starts[first]
        starts -= (labels[run_starts[is_new]] == _PHONE) & np.isin(
            tokens.raw[starts - 1], list(b"+(")
        )
        char_offsets = tokens.to_code_points(
            text_ids, np.array([starts, tokens.ends[last]])
        )
        for text, label, start, end in np.vstack(
            [text_ids, labels[run_starts[is_new]], char_offsets]
        ).T.tolist():
            yield text, Span(LABELS[label], start, end)


def _find_email_candidates(text: str) -> list[Span]:
    matches = _EMAIL_CANDIDATE.finditer(text) if "@" in text else ()
    return [Span("email", *match.span()) for match in matches]


def _normalize_features_by_group(
    features: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return a weight of 1 / n for each feature shared by n mentions in the same group."""
    weights = np.ones(features.shape)
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    for keys, row_weights in zip(
        features[:, is_repeated] + mix(group_ids[is_repeated]), weights
    ):
        key_ids = pd.factorize(keys)[0]
        row_weights[is_repeated] = 1 / np.bincount(key_ids)[key_ids]
    return weights
