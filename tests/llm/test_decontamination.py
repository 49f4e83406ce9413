"""Test suffix array matching of benchmark passages against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.decontamination import Decontaminator
from holdfast.llm.suffix_array import SEPARATOR, SuffixArray
from holdfast.operators.frames import create_small_table
from holdfast.scratch import recorded_spools
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    random_words,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_rows_equal, get_physical_plan

BENCHMARK_WORDS = random_words(1, 40)
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[20:] + random_words(2, 9))),
    (3, "Short, ITEM!"),
    (3, "é à"),
    (4, "la " * 30),
    (5, None),
    (6, "?!"),
    (None, " ".join(random_words(3, 12))),
    (7, " ".join(random_words(4, 60, vocabulary=2))),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_words(5, 50) + BENCHMARK_WORDS + random_words(6, 50) + BENCHMARK_WORDS[5:17],
    ", ".join(BENCHMARK_WORDS[3:13]).upper(),
    BENCHMARK_WORDS[:9],
    BENCHMARK_WORDS[9:18],
    "a short item, a short-item",
    random_words(3, 12),
    random_words(7, 200_000) + BENCHMARK_WORDS[-10:],
    *(random_words(seed, 40, vocabulary=2) for seed in range(10, 30)),
]
ROWS = [
    *assign_doc_ids(TEXTS).items(),
    (None, "short item"),
    (1, "clean"),
    (1, "clean"),
]
MULTI_PASS_OPTIONS = {"block_bytes": 150, "blocks_per_pass": 2}
STREAMS = st.lists(st.sampled_from([0, 0, 0, 1, 1, 3, SEPARATOR])).map(
    lambda s: [*s, SEPARATOR]
)


def split(text):
    return reference_split_words(
        text, lower=True, word=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    )


def get_ngrams(words, length):
    return [tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)]


def reference_contamination(doc_id, text):
    words = split(text)
    hit_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, split(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if split(item_text)
    ):
        length = min(len(item_words), 10)
        item_ngrams = set(get_ngrams(item_words, length))
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(words, length))
            if ngram in item_ngrams
        ]
        hit_positions |= {pos + offset for pos in starts for offset in range(length)}
        item_ids |= {str(item_id)} if starts and item_id is not None else set()
        while {tuple(words[pos : pos + length]) for pos in starts} & set(
            get_ngrams(item_words, length)
        ):
            longest_match, length = max(longest_match, length), length + 1
    return doc_id, len(words), sorted(hit_positions), sorted(item_ids), longest_match


@pytest.fixture(scope="module")
def expected():
    return [reference_contamination(*row) for row in ROWS]


def items(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_table(spark, rows, "item_id long, text string"), "doc_id"
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "block_bytes": 300}, MULTI_PASS_OPTIONS]
)
def test_report_matches_reference_for_any_shard_and_block_size(spark, expected, sizes):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "found", "n_words"
    )
    assert_rows_equal(Decontaminator(**sizes).report(docs_df, items(spark)), expected)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 300}, MULTI_PASS_OPTIONS])
def test_removes_only_contaminated_documents(spark, expected, sizes):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "longest_match", "digest"
    )
    clean_df = Decontaminator(**sizes).remove(docs_df, items(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df["doc_id", "text"],
        [row for row, report_row in zip(ROWS, expected) if not report_row[2]],
    )


def test_returns_longest_match_and_first_location_per_item_suffix(spark):
    docs_df = make_documents_df(
        spark, [(9, "a b x b c d"), (4, "x c d a b"), (5, None)], partitions=2
    )
    matches_df = Decontaminator().longest_matches(
        docs_df, items(spark, [(1, "a b c d e")])
    )
    assert_rows_equal(
        matches_df,
        [("1", 0, 2, 4, 3), ("1", 1, 3, 9, 3), ("1", 2, 2, 4, 1), ("1", 3, 1, 4, 2)],
    )


def test_blocks_share_one_pass_and_intermediate_writes_exclude_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    plan = get_physical_plan(
        Decontaminator(block_bytes=300).report(docs_df, items(spark))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
    with recorded_spools() as written_dfs:
        Decontaminator(**MULTI_PASS_OPTIONS).remove(docs_df, items(spark))
    assert written_dfs and all(
        df.columns == ["digest", "finding"] for df in written_dfs
    )


@given(STREAMS, STREAMS, st.integers(1, 20))
def test_suffix_array_finds_all_occurrences_of_each_longest_match(
    text, patterns, limit
):
    def get_match_length(start, text_pos):
        pairs = enumerate(zip(patterns[start:], text[text_pos:]))
        return next(n for n, (a, b) in pairs if a != b or a == SEPARATOR or n == limit)

    expected = []
    suffix_array = SuffixArray(np.array(text))
    for start in range(len(patterns)):
        lengths = np.array(
            [get_match_length(start, text_pos) for text_pos in range(len(text))]
        )
        if longest_match := lengths.max():
            expected.append(
                (start, longest_match, set(np.flatnonzero(lengths == longest_match)))
            )
    matches = suffix_array.longest_matches(
        np.array(patterns), np.full(len(patterns), limit)
    )
    assert [
        (pos, n, set(suffix_array.order[low:high]))
        for pos, n, low, high in zip(*matches)
    ] == expected


def test_long_item_needs_logarithmic_searches_per_word(spark, monkeypatch):
    item_words = random_words(1, 20_000)
    docs_df = make_documents_df(
        spark, [(1, " ".join(["x", *item_words, "y"])), (2, "la " * 30_000)]
    )
    report_df = Decontaminator().report(
        docs_df, items(spark, [(7, " ".join(item_words)), (8, "la " * 20_000)])
    )
    summary_df = report_df.selectExpr(
        "doc_id", "size(hit_words)", "item_ids", "longest_match"
    )
    assert_rows_equal(
        summary_df, [(1, 20_000, ["7"], 20_000), (2, 30_000, ["8"], 20_000)]
    )

    search_counts = []
    original_search = SuffixArray._first_at_least

    def search_spy(self, ranks, *ranges):
        search_counts.append(len(ranks))
        return original_search(self, ranks, *ranges)

    monkeypatch.setattr(SuffixArray, "_first_at_least", search_spy)
    symbols = np.array([*(int(word[1:]) for word in item_words), SEPARATOR])
    lengths = SuffixArray(symbols).longest_matches(symbols).lengths
    assert lengths.tolist() == list(range(20_000, 0, -1))
    assert sum(search_counts) < 4 * 20_000 * np.log2(20_000)


def test_empty_tables_match_nothing(spark):
    decontaminator = Decontaminator()
    docs_df = make_documents_df(spark, [(1, "a b")])
    empty_items_df = items(spark, [])
    assert_rows_equal(
        decontaminator.report(docs_df, empty_items_df), [(1, 2, [], [], 0)]
    )
    assert decontaminator.longest_matches(docs_df, empty_items_df).collect() == []
    assert (
        decontaminator.report(make_documents_df(spark, []), items(spark)).collect()
        == []
    )
