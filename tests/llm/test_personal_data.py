"""Tests for PII pattern matching, skip-chain CRF marginals and label consistency across mentions.

All names, addresses and numbers here are fictitious.
"""

import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.identifiers import find_identifiers
from holdfast.llm.lessons import generate_training_example
from holdfast.llm.personal_data import PersonalDataFinder
from holdfast.llm.skip_chain import Edges, Graph, SkipChain
from holdfast.operators.frames import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FILLER = " ".join(random_words(1, 2_000)).translate(
    str.maketrans("0123456789", "aeioubcdfg")
)
TEXT_FRAGMENTS = [
    *"0129 .-+()@a_é",
    "255",
    "256",
    "1.2",
    "a.b",
    "4111111111111111",
    "+44 20 7946",
]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def reference_matches(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 12 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def finder(spark, sample_dir):
    return PersonalDataFinder.fit(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def get_non_pattern_spans(finder, text):
    return [
        (kind, text[start:end])
        for kind, start, end, by_pattern in finder.spans_in([text])[0]
        if not by_pattern
    ]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert sorted(find_identifiers(text)) == sorted(reference_matches(text))


@pytest.mark.parametrize(
    ("skips", "error"), [([(0, 4)], 1e-3), ([(0, 4), (2, 5)], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph(skips, error):
    rng = np.random.default_rng(0)
    chain = [(0, 1), (1, 2), (3, 4), (4, 5)]
    scores = rng.normal(size=(7, 3))
    potentials = rng.normal(size=(2, 3, 3))
    allowed_labels = np.arange(18).reshape(3, 6) != 7
    edges = [Edges(*np.transpose(pairs)) for pairs in (chain, skips)]
    graph = Graph(
        np.zeros(6), allowed_labels, np.arange(6)[None], np.ones((1, 6)), edges
    )
    exact = np.zeros((6, 3))
    for labels in itertools.product(*map(np.flatnonzero, allowed_labels.T)):
        edge_groups = zip(potentials, (chain, skips))
        pairwise_score = sum(
            table[labels[a], labels[b]]
            for table, pairs in edge_groups
            for a, b in pairs
        )
        exact[range(6), labels] += np.exp(
            scores[range(1, 7), labels].sum() + pairwise_score
        )
    marginals = SkipChain(np.arange(6), scores, potentials).marginals(graph)
    assert marginals == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=error
    )


@pytest.mark.parametrize(
    ("telling", "kind", "bare"),
    [
        ("We asked Dr. Kowalski.", "name", "Kowalski"),
        ("“Dear Élodie Marchand, hello.”", "name", "Élodie Marchand"),
        ("Write to ann.okafor7@mail.example.", "name", "Okafor"),
        ("It is +1 (415) 555-0142.", "phone", "555-0142"),
        ("Paid by 4111 1111 1111 1111.", "card", "1111"),
    ],
)
def test_skip_edge_propagates_label_to_distant_mention_without_cue(
    finder, telling, kind, bare
):
    uncued_text = f" {FILLER} so {bare} again, near Lagos in 2024"
    assert get_non_pattern_spans(finder, telling + uncued_text)[-1] == (kind, bare)
    assert get_non_pattern_spans(finder, uncued_text + " " + telling)[0] == (kind, bare)
    assert finder.spans_in([telling, uncued_text])[1] == []
    chain_potentials = finder.field.potentials * np.array([1, 1, 0, 0])[:, None, None]
    chain_only_finder = PersonalDataFinder(
        replace(finder.field, potentials=chain_potentials)
    )
    assert all(
        span[1] < len(telling)
        for span in chain_only_finder.spans_in([telling + uncued_text])[0]
    )


def test_repeated_mentions_are_labelled_only_when_one_has_cue(finder):
    uncued_text = "Then Kowalski left for New York in 2024. " * 1_000
    assert get_non_pattern_spans(finder, uncued_text) == []
    assert (
        get_non_pattern_spans(finder, f"{uncued_text} Ask Dr. Kowalski.")
        == [("name", "Kowalski")] * 1_001
    )


def test_held_out_examples_have_high_precision_and_recall(finder):
    texts, spans = zip(
        *(
            generate_training_example(FILLER[n : n + 400], n)
            for n in range(5_000, 5_200)
        )
    )
    expected = {(n, *span) for n, doc_spans in enumerate(spans) for span in doc_spans}
    predicted = [
        (n, *span)
        for n, doc_spans in enumerate(finder.spans_in(list(texts)))
        for span in doc_spans
    ]
    expected -= {span[:4] for span in predicted if span[4]}
    crf_spans = {span[:4] for span in predicted if not span[4]}
    assert len(expected & crf_spans) > 0.95 * max(len(expected), len(crf_spans))


def test_edge_case_rows_are_labelled_fully_and_independently(spark, finder):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é a@b.example 10.0.0.1",
        "x" * 3_000_000 + " 0" * 9 + " +49 30 1234567",
    ]
    texts += ["0" * 9_000 + ".1.1.1 " + "1" * 50_000, "+123456789015@b.example"]
    rows = [*enumerate(texts), (None, "a@b.example"), (8, texts[8])]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "spans", "kind")
    results = finder.find(docs).collect()
    pattern_matches = [
        (row[0], [span[:3] for span in row.spans if span.by_pattern]) for row in results
    ]
    assert_rows_equal(
        pattern_matches,
        [
            *((n, []) for n in range(8)),
            *[(8, [("email", 3, 14), ("ip", 15, 23)])] * 2,
            (9, [("phone", 3_000_019, 3_000_033)]),
            (10, [("ip", 0, 9_006)]),
            (11, [("email", 0, 23), ("phone", 0, 13), ("card", 1, 13)]),
            (None, [("email", 0, 11)]),
        ],
    )


def test_mask_replaces_overlapping_spans_once_and_preserves_columns(spark, finder):
    texts = [
        None,
        "",
        "Dear Ann Lee, tell jürgen.weiß1@b.example that Lee is near Lagos.",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)), "spans")
    masked = finder.mask(docs)
    assert masked.columns == docs.columns
    expected = [None, "", "Dear [NAME], tell [EMAIL] that [NAME] is near Lagos."]
    assert_rows_equal(masked["doc_id", "text"], enumerate(expected))


def test_fit_learns_new_cues_from_annotations_with_empty_corpus(spark, finder):
    names = [word.title() for word in FILLER.split()[:100]]
    rows = [
        (f"the witness {name} spoke", [("name", 12, 12 + len(name))]) for name in names
    ]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    empty_docs = make_documents_df(spark, [])
    custom_finder = PersonalDataFinder.fit(
        empty_docs, create_small_table(spark, [*rows, (None, None)], schema)
    )
    assert get_non_pattern_spans(finder, "a witness Okafor said") == []
    assert get_non_pattern_spans(custom_finder, "a witness Okafor said") == [
        ("name", "Okafor")
    ]
    assert custom_finder.find(empty_docs).collect() == []
