"""The signature-tree join finds the same similar pairs as a brute-force comparison."""

import itertools
import random

import numpy as np
import pytest

from holdfast.llm import jaccard_join, queries
from holdfast.llm.components import connected_components, spanning_forest
from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.signature_tree import SIGNATURE_WORDS, SignatureTree
from holdfast.operators.frames import create_small_table
from holdfast.scratch import recorded_spools
from holdfast.sources.files import Location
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


def build_shingle_sets(texts, length=5):
    words_by_doc = {
        doc_id: reference_split_words(text, lower=True)
        for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
        }
        - {()}
        for doc_id, words in words_by_doc.items()
    }


def reference_similar_pairs(shingles, percent=80):
    return {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in itertools.combinations(sorted(shingles), 2)
        if not shingles[a].isdisjoint(shingles[b])
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    }


def reference_jaccard_groups(texts, length=5, percent=80):
    shingles = build_shingle_sets(texts, length)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in reference_similar_pairs(shingles, percent):
        degrees[a] += 1
        degrees[b] += 1
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def texts():
    base = random_words(1, 150)
    passage = random_words(2, 80)
    sliding_source = random_words(3, 400)
    long_doc = random_words(4, 30_000)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *[base] * 30,
            " ".join(base).upper(),
            *(replace_random_words(base, seed, seed % 5) for seed in range(60)),
            *(passage + random_words(100 + seed, seed) for seed in range(40)),
            *(sliding_source[start : start + 100] for start in range(0, 300, 8)),
            # Sharing 4 of 5 shingles meets the threshold exactly; 79 of 99 falls just below it.
            *(
                random_words(5, 9),
                random_words(5, 8),
                random_words(6, 103),
                random_words(6, 83),
            ),
            *(
                long_doc,
                replace_random_words(long_doc, 1, 500),
                replace_random_words(long_doc, 2, 900),
            ),
        ]
    )


def test_components_and_degrees_match_reference(spark, texts):
    docs = with_conflicting_columns(
        make_documents_df(spark, texts.items()), "home", "n_shingles", "copies"
    )
    assert_rows_equal(JaccardJoin().components(docs), reference_jaccard_groups(texts))


def test_components_match_reference_with_tiling_and_hot_shingles(
    spark, like_a_cluster, texts
):
    small_tile_join = JaccardJoin(tile_bytes=20_000, group_size=400)
    assert_rows_equal(
        small_tile_join.components(make_documents_df(spark, texts.items())),
        reference_jaccard_groups(texts),
    )


def test_groups_match_components_when_adjacent_tiles_miss_edges(spark, texts):
    sparse_corpus = assign_doc_ids(
        random_words(seed, 6 + seed % 4, vocabulary=16) for seed in range(300)
    )
    for corpus, length, percent in ((texts, 5, 80), (sparse_corpus, 1, 75)):
        groups = JaccardJoin(length, percent, 8_000).groups(
            make_documents_df(spark, corpus.items())
        )
        assert_rows_equal(
            groups,
            [row[::2] for row in reference_jaccard_groups(corpus, length, percent)],
        )


def test_large_near_duplicate_cluster_has_bounded_replication(spark, monkeypatch):
    max_replications = []
    original_cells = jaccard_join._cells

    def spy_cells(docs, assignments):
        cells = original_cells(docs, assignments)
        max_replications.append(
            cells.groupBy("home", "doc_id").count().agg({"count": "max"}).first()[0]
        )
        return cells

    monkeypatch.setattr(jaccard_join, "_cells", spy_cells)
    near_duplicates = [
        (n, " ".join(replace_random_words(random_words(1, 150), n, 1)))
        for n in range(1_000)
    ]
    groups = JaccardJoin(tile_bytes=20_000).groups(
        make_documents_df(spark, near_duplicates)
    )
    assert_rows_equal(groups, [(n, 0) for n in range(1_000)])
    assert max_replications == [3]

    monkeypatch.setattr(
        queries, "read", lambda *_: make_documents_df(spark, near_duplicates)
    )
    monkeypatch.setattr(queries, "JaccardJoin", lambda: JaccardJoin(tile_bytes=20_000))
    components = queries.near_duplicate_components(spark, "")
    assert_rows_equal(
        components["doc_id", "component_id"], [(n, 0) for n in range(1_000)]
    )
    assert max_replications == [3, 3]


def test_cluster_just_below_threshold_avoids_pairwise_comparison(spark, monkeypatch):
    shuffled_counts = []
    original_cells = jaccard_join._cells

    def spy_cells(docs, assignments):
        shuffled_counts.append(original_cells(docs, assignments).count())
        return original_cells(docs, assignments)

    # Half of the documents match document 0. Otherwise, each can only match its own near-duplicate.
    template = random_words(0, 104)
    rows = [
        (n, " ".join(template + random_words(n, 25 if n % 2 else 20)))
        for n in range(1, 1_000)
    ]
    rows.append((0, " ".join(template + random_words(1_000, 3))))
    near_duplicates = [(1_000 + n, text + "x") for n, text in rows[:40:2]]
    monkeypatch.setattr(jaccard_join, "_cells", spy_cells)
    groups = JaccardJoin(tile_bytes=20_000).groups(
        make_documents_df(spark, rows + near_duplicates)
    )
    assert_rows_equal(
        groups, [(n, n % 1_000 if n % 2 else 0) for n, _ in rows + near_duplicates]
    )
    assert sum(shuffled_counts) < 5 * len(rows)


def assert_forest(edges, components):
    """Assert that the edges are acyclic and span exactly the given components."""
    groups = {node: {node} for node in components}
    for a, b in edges:
        assert b not in groups[a]
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    assert {node: min(group) for node, group in groups.items()} == components


def test_memberships_reference_valid_edges_and_forest_spans_components(spark, texts):
    join = JaccardJoin(tile_bytes=8_000)
    docs = make_documents_df(spark, texts.items())
    expected = reference_jaccard_groups(texts)
    similar_pairs = reference_similar_pairs(build_shingle_sets(texts))
    members = join.memberships(docs).collect()
    assert_rows_equal(
        [(*row[:3], row.linked_id is not None) for row in members],
        [(*row[:3], row[3] > 0) for row in expected],
    )
    assert {
        tuple(sorted(row[::3])) for row in members if row.linked_id
    } <= similar_pairs.keys()
    forest = join.forest(docs).collect()
    assert all(row.similarity == similar_pairs[row[:2]] for row in forest)
    assert_forest([row[:2] for row in forest], dict(row[::2] for row in expected))


def test_spanning_forest_drops_only_cycle_closing_edges(spark):
    cycle = random.Random(2).sample(range(12), 12)
    edges = [*itertools.pairwise(cycle * 2), (3, 3), *((n, 30) for n in range(20, 25))]
    forest = spanning_forest(
        create_small_table(spark, edges, "left_id long, right_id long")
    ).collect()
    assert_forest(
        forest, dict.fromkeys(cycle, 0) | dict.fromkeys([*range(20, 25), 30], 20)
    )


@pytest.mark.parametrize(("length", "percent"), [(1, 60), (2, 35), (3, 100)])
def test_every_pair_is_listed_once_when_all_words_are_common(spark, length, percent):
    texts = assign_doc_ids(
        random_words(seed, 1 + seed % 12, vocabulary=9) for seed in range(200)
    )
    join = JaccardJoin(length, percent, tile_bytes=30_000)
    pairs, members = join.pairs(make_documents_df(spark, texts.items()))
    shingles = build_shingle_sets(texts, length)
    canonical_ids = {
        a: min(b for b in shingles if shingles[b] == shingles[a]) for a in shingles
    }
    assert_rows_equal(members, canonical_ids.items())
    expected_pairs = reference_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, percent
    )
    assert_rows_equal(
        pairs, [(*pair, similarity) for pair, similarity in expected_pairs.items()]
    )


def test_signature_tree_prunes_by_bitmap_and_size():
    signatures = np.zeros((32, SIGNATURE_WORDS), np.uint64)
    signatures[np.arange(32), np.arange(32) // 2] = 2**40 - 1
    sizes = np.array([40] * 31 + [60])
    tree = SignatureTree(signatures, sizes, np.arange(32) + 1, np.full(32, 32))
    candidates = [
        pair for left, right in tree.candidates(80) for pair in zip(left, right)
    ]
    assert sorted(candidates) == [(row, row + 1) for row in range(0, 30, 2)]


def test_connected_components_merges_long_chain_and_deletes_intermediates(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = create_small_table(
        spark, itertools.pairwise(nodes), "node long, parent long"
    )
    with recorded_spools() as checkpoints:
        roots = connected_components(edges)
    assert_rows_equal(roots, [(node, 0) for node in range(1, 300)])
    assert [
        df for df in checkpoints if Location(spark, df.inputFiles()[0]).exists()
    ] == [roots]


def test_deduplicate_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = " ".join(random_words(1, 50))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, "a"),
        (3, "b"),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "count", "component_id"
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated["doc_id", "text"],
        [(1, text), (3, "b"), (None, text), (4, None), (5, None)],
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []
