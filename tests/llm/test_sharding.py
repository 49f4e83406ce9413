"""Jump consistent hashing matches the published algorithm and minimises resharding movement."""

import itertools
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.arrays import mix
from holdfast.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shuffle_into_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_shard_for_key(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 100_000])
def test_vectorised_jump_hash_matches_reference(shards):
    keys = mix(np.arange(2_000))
    assert jump_hash(keys, shards).tolist() == [
        reference_shard_for_key(int(k), shards) for k in keys
    ]


def test_jump_hash_distributes_keys_evenly():
    assert np.bincount(jump_hash(mix(np.arange(160_000)), 16)) == pytest.approx(
        10_000, rel=0.04
    )


def test_adding_shards_moves_minimal_rows_only_to_new_shards(spark):
    moved_rows = find_moved_rows(spark.range(20_000), 16, 20, key="id").collect()
    assert {row.new_shard for row in moved_rows} == {16, 17, 18, 19}
    assert len(moved_rows) == pytest.approx(4_000, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, like_a_cluster):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *((7, str(n % 90)) for n in range(100)),
        (None, "a"),
    ]
    rows += [(n, "text") for n in range(200)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "slot", "row", "slice", "key"
    )
    assignments = assign_shards(docs, 4).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert {(row["row"], row["slice"], row["a.b c"]) for row in assignments} == {
        ("mine",) * 3
    }
    assert len({(row.doc_id, row.shard) for row in assignments}) == 201
    for shard in range(4):
        slots = sorted(
            (row.slot, row.doc_id) for row in assignments if row.shard == shard
        )
        ids = [doc_id for _, doc_id in slots if doc_id is not None]
        assert [slot for slot, _ in slots] == list(range(len(slots))) and ids == sorted(
            ids
        )
    assert_rows_equal(assign_shards(docs.repartition(7), 4), assignments)


def test_duplicates_get_distinct_epochs_and_are_shuffled_independently(
    spark, monkeypatch
):
    monkeypatch.setattr("holdfast.llm.sharding._REPEATS_PER_TASK", 4)
    copy_counts = Counter(
        {(n, f"text {n}"): 3 for n in range(1_000)} | {(None, None): 9, (1, "b"): 1}
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, copy_counts.elements()),
        "epoch",
        "count",
        "first",
        "row",
    )
    assignments = shuffle_into_shards(docs, 16).orderBy("shard", "slot").collect()
    expected = [
        (*row, epoch, "mine")
        for row, count in copy_counts.items()
        for epoch in range(count)
    ]
    assert_rows_equal(
        [(*row[:2], row.epoch, row["first"]) for row in assignments], expected
    )
    # In a random shuffle, about 2 of the 3,000 duplicate pairs are adjacent and 1/16 share a shard.
    assert sum(a.doc_id == b.doc_id for a, b in itertools.pairwise(assignments)) < 9
    colocated_counts = Counter((row.doc_id, row.shard) for row in assignments).values()
    assert sum(n * (n - 1) / 2 for n in colocated_counts) == pytest.approx(
        3_000 / 16, rel=0.25
    )
    assert_rows_equal(shuffle_into_shards(docs.repartition(7), 16), assignments)


def test_empty_table_has_empty_shards(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 16).collect() == []
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []
