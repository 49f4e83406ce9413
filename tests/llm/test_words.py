"""Tests for batch-level primitives against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import batches
from holdfast.llm.components import union_pairs
from holdfast.llm.suffix_array import SEPARATOR, SuffixArray
from holdfast.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_split_words

quick_settings = settings(max_examples=150, deadline=None, database=None)
texts = st.lists(st.none() | st.text("aB1 \n\t.é\x00\x1c ", max_size=70), max_size=6)
streams = st.lists(st.integers(SEPARATOR, 2), max_size=40).map(
    lambda symbols: [*symbols, SEPARATOR]
)


@quick_settings
@given(texts)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    for words, expected in [
        (split_words(sliced), [reference_split_words(text) for text in texts]),
        (
            split_words(sliced, NOT_ALPHANUMERIC, lower=True),
            [
                reference_split_words(text, True, r"[a-z0-9\x80-\U0010ffff]+")
                for text in texts
            ],
        ),
    ]:
        assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
        assert words.spellings().to_pylist() == [
            w.encode() for doc_words in expected for w in doc_words
        ]


def test_fingerprints_are_distinct_per_word_and_stable_across_batches():
    words = [
        "a" * length + suffix for length in range(70) for suffix in ("a", "b", "\x00")
    ]
    single_word_fingerprints = split_words(pa.array(words)).fingerprints()
    joined_text_fingerprints = split_words(
        pa.array([" ".join(words), *EDGE_CASE_TEXTS])
    ).fingerprints()
    assert len(set(single_word_fingerprints)) == len(words)
    assert (
        joined_text_fingerprints[: len(single_word_fingerprints)].tolist()
        == single_word_fingerprints.tolist()
    )


@quick_settings
@given(streams, streams)
def test_binary_search_finds_every_occurrence_of_every_prefix(text, patterns):
    suffix_array = SuffixArray(np.array(text))
    matches = {
        (start, length, position)
        for limits in (
            np.full(len(patterns), limit) for limit in range(1, len(patterns))
        )
        for start, length, low, high in zip(
            *suffix_array.longest_matches(np.array(patterns), limits)
        )
        for position in suffix_array.order[low:high]
    }
    assert matches == {
        (start, length, position)
        for start in range(len(patterns))
        for length in range(1, patterns.index(SEPARATOR, start) - start + 1)
        for position in range(len(text))
        if text[position : position + length] == patterns[start : start + length]
    }


@quick_settings
@given(streams, st.integers(1, 7))
def test_ranks_are_equal_iff_windows_match(text, depth):
    rank = SuffixArray(np.array(text), depth).rank
    for left in range(len(text)):
        window = text[left : left + depth]
        for right in range(left):
            windows_match = (
                SEPARATOR not in window and window == text[right : right + depth]
            )
            assert (rank[left] == rank[right]) == windows_match


def test_rebatch_splits_by_byte_size_at_group_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 10)
    input_batch = pa.record_batch(
        {"key": [1, 1, 1, 2, 3, 3, 4], "text": ["abcdef"] * 6 + [None]}
    )
    output_batches = batches.rebatch_by_group(
        [input_batch[:2], input_batch[2:5], input_batch[5:]], ["key"], "text"
    )
    assert [batch["key"].to_pylist() for batch in output_batches] == [
        [1, 1, 1],
        [2],
        [3, 3],
        [4],
    ]


def test_union_pairs_merges_shuffled_chain_into_one_component():
    chain = np.random.default_rng(1).permutation(500)
    roots = np.arange(501)
    union_pairs(roots, chain[:-1], chain[1:])
    assert roots.tolist() == [0] * 500 + [500]
