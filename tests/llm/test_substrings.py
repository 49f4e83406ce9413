"""The partitioned suffix tree removes the same substrings as a brute-force n-gram lookup."""

import pytest

from holdfast.llm import parcels
from holdfast.llm.substrings import RepeatRemover
from holdfast.operators.frames import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    assign_doc_ids,
    random_words,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_rows_equal


def reference_substring_rows(texts, length=13):
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = reference_split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(length)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), deduplicated_text))
        seen.update(ngrams)
    return rows


@pytest.fixture(scope="module")
def texts():
    base = random_words(1, 120)
    passage = random_words(2, 60)
    long_doc = random_words(3, 40_000)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *[base] * 3,
            "\n\t".join(base),
            " ".join(base).upper(),
            *(replace_random_words(base, seed, seed) for seed in range(12)),
            *(
                random_words(100 + seed, seed % 20)
                + passage
                + random_words(900 + seed, 9)
                for seed in range(150)
            ),
            # A 12-word overlap is below the minimum length, and repeats within a document are ignored.
            *(
                random_words(4, 12) + ["a"],
                random_words(4, 12) + ["b"],
                random_words(5, 13),
                random_words(5, 13),
            ),
            random_words(6, 30) * 3,
            *(long_doc, random_words(7, 50) + long_doc[-20:]),
        ]
    )


def test_removes_only_repeated_ngrams(spark, texts):
    docs = with_conflicting_columns(
        make_documents_df(spark, texts.items()), "repeats", "start", "n_words"
    )
    assert_rows_equal(RepeatRemover().remove(docs), reference_substring_rows(texts))


def test_matches_reference_with_long_prefixes_and_hot_ngrams(
    spark, like_a_cluster, texts
):
    remover = RepeatRemover(group_size=300)
    assert_rows_equal(
        remover.remove(make_documents_df(spark, texts.items())),
        reference_substring_rows(texts),
    )


def test_matches_reference_with_two_stage_shuffle(spark, monkeypatch, texts):
    monkeypatch.setattr(parcels, "MAX_DIRECT_GROUPS", 0)
    remover = RepeatRemover(group_size=1_000)
    assert_rows_equal(
        remover.remove(make_documents_df(spark, texts.items())),
        reference_substring_rows(texts),
    )


@pytest.mark.parametrize("length", [1, 8])
def test_matches_reference_with_small_vocabulary(spark, length):
    texts = assign_doc_ids(random_words(seed, seed, vocabulary=3) for seed in range(70))
    remover = RepeatRemover(length, group_size=200)
    assert_rows_equal(
        remover.remove(make_documents_df(spark, texts.items())),
        reference_substring_rows(texts, length),
    )


def test_prefixes_are_extended_only_while_too_frequent(spark):
    rows = [(n, 0, f"the same {n} {n} {n}".encode()) for n in range(50)]
    passages = create_small_table(spark, rows, "doc_id long, start int, text binary")
    levels = RepeatRemover(5, group_size=40)._frequent_prefixes(passages, 50).value
    assert [(level.length, len(level.prefix)) for level in levels] == [
        (1, 1),
        (2, 1),
        (4, 0),
    ]


def test_repeats_are_maximal_and_point_to_their_first_occurrence(spark):
    first_doc = random_words(1, 100)
    second_doc = random_words(2, 30)
    overlapping_text = " ".join(["intro", *first_doc[40:90], "and", *second_doc[:13]])
    rows = [
        (1, " ".join(first_doc)),
        (2, " ".join(second_doc)),
        (3, overlapping_text),
        (4, " ".join(first_doc)),
    ]
    bad_id_rows = [
        (None, overlapping_text),
        (3, overlapping_text),
        (3, "a lesser text"),
    ]
    repeats = RepeatRemover().repeats(make_documents_df(spark, rows + bad_id_rows))
    assert_rows_equal(
        repeats, [(3, 1, 50, 1, 40), (3, 52, 13, 2, 0), (4, 0, 100, 1, 0)]
    )


def test_empty_table_has_no_repeats(spark):
    assert RepeatRemover().remove(make_documents_df(spark, [])).collect() == []
