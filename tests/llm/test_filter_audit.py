"""Test transducer counts against pure Python, and the audit against running every filter order."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.filter_audit import QualityFilters, audit_orders
from holdfast.llm.transducer import ByteTransducer, count_distinct
from holdfast.llm.words import split_words
from holdfast.operators.frames import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_rows_equal


def measures(text):
    words, text = reference_split_words(text), text or ""
    char_counts = (len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]"))
    return len(words), len(set(words)), len(text), *char_counts


def get_failed_filters(doc_id, text, rows):
    num_words, num_distinct, num_code_points, num_uppercase, num_symbols = measures(
        text
    )
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == (text or "") and other_id is not None
    ]
    is_duplicate = doc_id is not None and doc_id > min(same_text_ids)
    failure_flags = (
        num_words < 100,
        100 * num_distinct < 80 * num_words,
        100 * num_uppercase > 10 * num_code_points,
        num_symbols,
        is_duplicate,
    )
    return set(itertools.compress("ABCDE", failure_flags))


def reference_filter_audit(rows, good_ids, toxic_ids):
    for group_lang in {lang or "" for *_, lang in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text, rows))
            for doc_id, text, lang in rows
            if (lang or "") == group_lang
        ]
        steps, shapley = [], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                failure_sets = [failed for _, failed in docs if filter_id in failed]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_id}),
                )
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (filter_id, (group_lang, order, step, *counts, *removed_per_label))
                )
                shapley[filter_id] += len(removed_ids)
        yield from ((*row, shapley[filter_id]) for filter_id, row in steps)


def audit(spark, rows, labels):
    docs_df = create_small_table(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(3)
    labels = create_small_table(spark, labels, "doc_id long, quality int, toxic int")
    conflicting_df = with_conflicting_columns(
        docs_df, "part", "failed", "toxic", "digest", "step"
    )
    return QualityFilters().audit(
        conflicting_df, with_conflicting_columns(labels, "text", "good")
    )


@given(st.lists(st.none() | st.text() | st.text("aAé😀中# \n\x0b\x1c\xa0\x00")))
def test_transducer_counts_match_python_reference(texts):
    metrics = ByteTransducer("#$%&*|").measure(
        pa.array([*texts, *EDGE_CASE_TEXTS[:6]], pa.string())
    )
    assert list(zip(*metrics.values())) == list(
        map(measures, [*texts, *EDGE_CASE_TEXTS[:6]])
    )


def test_invalid_or_truncated_utf8_sequence_counts_as_one_code_point():
    # These byte strings are deliberately invalid UTF-8.
    texts = [b"a\x80\x80b", b"\xe4\xb8 \xf0\x9f\x98", b"\xad", b"\xc3\xc3\xa9\xa9"]
    code_point_counts = ByteTransducer("").measure(pa.array(texts))["n_code_points"]
    assert code_point_counts.tolist() == [
        len(text.decode(errors="replace")) for text in texts
    ]


@pytest.mark.parametrize("kept_bits", [0, 2**64 - 2**62])
def test_colliding_hashes_do_not_merge_words(kept_bits):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, 9 * n, vocabulary=40)) for n in range(20)),
    ]
    words = split_words(pa.array(texts))
    hashes = ~(words.fingerprints() & np.uint64(kept_bits))
    assert count_distinct(words, hashes).tolist() == [
        measures(text)[1] for text in texts
    ]


def test_audit_matches_reference_for_every_filter_order(spark, like_a_cluster):
    unique_words = [f"w{n:03d}" for n in range(100)]
    half_uppercase_words = [*map(str.upper, unique_words[:50]), *unique_words[50:]]
    at_threshold = [
        unique_words,
        unique_words[:80] + unique_words[:20],
        [*half_uppercase_words, ""],
    ]
    past_threshold = [
        unique_words[1:],
        unique_words[:79] + unique_words[:21],
        half_uppercase_words,
        [*unique_words, "|"],
    ]
    texts = [
        *map(" ".join, at_threshold + past_threshold),
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 400_000)),
        "A A #",
    ]
    rows = [
        (50 - n, text, ["en", "", None, "é"][n % 4]) for n, text in enumerate(texts * 2)
    ]
    rows += [
        rows[-1],
        (None, texts[0], "en"),
        (None, "alone", "de"),
        (None, "alone", "de"),
    ]
    labels = [(n, n % 2, n % 3) for n in range(45)] + [
        (20, 1, None),
        (None, 1, 1),
        (21, 1, 0),
    ]
    good_ids = {20, *range(1, 45, 2)}
    toxic_ids = set(range(1, 45, 3))
    assert ["".join(get_failed_filters(None, text, rows)) for text in texts[:7]] == [
        "",
        "",
        "",
        *"ABCD",
    ]
    assert_rows_equal(
        audit(spark, rows, labels), reference_filter_audit(rows, good_ids, toxic_ids)
    )


def test_empty_tables(spark):
    assert audit(spark, [], [(1, 1, 1)]).collect() == []
    assert_rows_equal(
        audit(spark, [(1, None, None)], []),
        reference_filter_audit([(1, None, None)], (), ()),
    )


def test_audits_custom_filters_and_rejects_duplicate_filter_ids(spark):
    filter_results_df = create_small_table(
        spark, [("", ["x", "y"]), ("", [])], "part string, failed array<string>"
    )
    audit_df = audit_orders(filter_results_df, "xy", {})[
        "filter_order", "step", "removed", "redundant"
    ]
    assert_rows_equal(
        audit_df, [("xy", 1, 1, 0), ("xy", 2, 0, 1), ("yx", 1, 1, 0), ("yx", 2, 0, 1)]
    )
    with pytest.raises(ValueError, match="different letters"):
        audit_orders(filter_results_df, "xx", {})
