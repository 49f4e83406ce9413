"""Tests that shards store each token once, in permuted order, and can be read from any slot."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdfast import Store
from holdfast.llm.feistel import FeistelPermutation
from holdfast.llm.sharding import shuffle_into_shards
from holdfast.llm.training_order import (
    read_training_order,
    shard_name,
    write_training_order,
)
from holdfast.llm.vocabulary import BatchEncoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    *(" ".join(random_words(seed, seed * 9)) for seed in range(30)),
]
ROWS = [(None, "no id"), *enumerate(TEXTS), (99, "twice"), (99, "twice")]
LAYOUT_OPTIONS = {"sequence_length": 100, "sequences_per_shard": 64, "key": 7}


@pytest.fixture(scope="module")
def vocabulary():
    """Return a synthetic vocabulary with all single-byte tokens and one BPE merge."""
    return Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"la": 256})


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training order")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "tokens", "slot", "part"
    )
    index_df = write_training_order(
        docs_df, Store(spark, str(output_dir)), vocabulary, **LAYOUT_OPTIONS
    )
    return output_dir, sorted(index_df.collect())


def shard_bytes(directory):
    return {file.name: file.read_bytes() for file in directory.glob("shard-*")}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_feistel_permutation_is_invertible_for_any_size(size):
    permutation = FeistelPermutation(size, key=-5)
    values = np.arange(size)
    slots = permutation.forward(values)
    assert (np.sort(slots) == values).all() and (
        permutation.backward(slots) == values
    ).all()


def test_permutation_is_uncorrelated_across_keys_and_with_input_order():
    values = np.arange(20_000)
    first, second = (FeistelPermutation(10**13, key).forward(values) for key in (1, 2))
    assert np.abs(np.corrcoef([values, first, second]) - np.eye(3)).max() < 0.03


def test_inverting_permutation_recovers_all_texts(spark, vocabulary, written):
    output_dir, index_rows = written
    sequences = sorted(read_training_order(Store(spark, str(output_dir))).collect())
    assert (
        [row.slot for row in sequences]
        == [row.slot for row in index_rows]
        == list(range(len(index_rows)))
    )
    slots = FeistelPermutation(len(index_rows), LAYOUT_OPTIONS["key"]).forward(
        np.arange(len(index_rows))
    )
    token_stream = np.concatenate([sequences[slot].tokens for slot in slots])
    token_stream, padding = np.split(
        token_stream, [sum(row.n_tokens for row in index_rows)]
    )
    encoded_docs = np.split(
        token_stream, np.flatnonzero(token_stream == vocabulary.end_of_text) + 1
    )[:-1]
    decoded = vocabulary.encoding().decode_batch(
        [token_ids[:-1].tolist() for token_ids in encoded_docs]
    )
    assert decoded == [text or "" for _, text in ROWS]
    assert len(padding) < 100 and (padding == vocabulary.end_of_text).all()


def test_index_records_shard_and_offset_of_each_sequence(written):
    output_dir, index_rows = written
    shards = shard_bytes(output_dir)
    assert sum(map(len, shards.values())) == 200 * len(index_rows)
    for row in index_rows:
        assert (row.shard, row.byte_offset) == (row.slot // 64, row.slot % 64 * 200)
        assert (
            zlib.crc32(shards[shard_name(row.shard)][row.byte_offset :][:200])
            == row.crc32
        )
    assert {doc_id for row in index_rows for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_reading_resumes_at_any_slot(spark, written):
    store = Store(spark, str(written[0]))
    all_sequences = sorted(read_training_order(store).collect())
    for slot in (64, 130, len(all_sequences) + 1):
        assert (
            sorted(read_training_order(store, slot).collect()) == all_sequences[slot:]
        )


def test_interrupted_write_resumes_with_identical_output(
    spark, like_a_cluster, vocabulary, written, tmp_path
):
    class FailAfterFirstBatchStore(Store):
        def table(self, name, content):
            if self.has("index-000000"):
                raise InterruptedError
            return super().table(name, content)

    docs_df = make_documents_df(spark, ROWS[::-1], partitions=5)
    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        write_training_order(
            docs_df,
            FailAfterFirstBatchStore(spark, str(tmp_path)),
            vocabulary,
            **LAYOUT_OPTIONS,
        )
    first_shard_mtime = (tmp_path / shard_name(0)).stat().st_mtime_ns
    assert_rows_equal(
        write_training_order(docs_df, store, vocabulary, **LAYOUT_OPTIONS), written[1]
    )
    assert (tmp_path / shard_name(0)).stat().st_mtime_ns == first_shard_mtime
    assert shard_bytes(tmp_path) == shard_bytes(written[0])
    with pytest.raises(ValueError, match="other documents"):
        write_training_order(
            docs_df.replace("twice", "other"), store, vocabulary, **LAYOUT_OPTIONS
        )


def test_batch_encoding_matches_per_text_encoding():
    real_vocabulary = Vocabulary.load()
    rng = random.Random(0)
    texts = ["".join(rng.choices("as'1|!é文   \n\xa0", k=n % 30)) for n in range(5_000)]
    texts += [
        None,
        "It's  a\n\n très   long 文章, 42 times. " * 3_000,
        "очень  длинный " * 3_000,
    ]
    tokens, offsets = BatchEncoder(real_vocabulary).encode(pa.array(texts))
    reference_encoding = real_vocabulary.encoding()
    end_of_text = real_vocabulary.end_of_text
    expected = [
        [*reference_encoding.encode_ordinary(text or ""), end_of_text] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(tokens, offsets[1:-1])
    ] == expected
    assert BatchEncoder(real_vocabulary).encode(pa.array([""]))[0].tolist() == [
        end_of_text
    ]


def test_long_unbroken_runs_match_reference_encoding():
    real_vocabulary = Vocabulary.load()
    # Synthetic minified JSON, text without spaces, one very long word, and long whitespace runs.
    texts = [
        '{"information":12345},' * 3_000,
        "日本語の文章。\n" * 9_000,
        "the" * 30_000,
    ]
    affixes = ["", "a", "!", "|", "'s", "\x1c", "文"]
    texts += [
        (a + whitespace * 20_001 + b) * 2
        for a in affixes
        for b in affixes
        for whitespace in (" ", "\n\xa0")
    ]
    tokens, offsets = BatchEncoder(real_vocabulary).encode(pa.array(texts))
    reference_encoding = real_vocabulary.encoding()
    for text, token_ids in zip(texts, np.split(tokens, offsets[1:-1]), strict=True):
        assert np.array_equal(token_ids[:-1], reference_encoding.encode_ordinary(text))


def test_whitespace_run_exceeding_pretokenizer_limit_is_merged_as_one_piece():
    newline_vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"\n\n": 256}
    )
    tokens, _ = BatchEncoder(newline_vocabulary).encode(
        pa.array(["a" + "\n" * 1_500_001 + "b"])
    )
    assert np.array_equal(
        tokens, [*b"a", *[256] * 750_000, *b"\nb", newline_vocabulary.end_of_text]
    )


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    store = Store(spark, str(tmp_path))
    assert (
        write_training_order(make_documents_df(spark, []), store, vocabulary).collect()
        == []
    )
    assert read_training_order(store).collect() == [] and not shard_bytes(tmp_path)


def test_order_by_preserves_shuffle_and_separates_repeated_documents(spark, vocabulary):
    shuffled_df = shuffle_into_shards(
        make_documents_df(spark, [(n, f"{n:09d}") for n in range(500)] * 3), 4
    )
    store = Store(spark)
    sort_columns = ["shard", "slot"]
    index_df = write_training_order(
        shuffled_df, store, vocabulary, order_by=sort_columns, **LAYOUT_OPTIONS
    )
    doc_ids = [
        doc_id
        for row in index_df.orderBy("sequence").collect()
        for doc_id in row.doc_ids
    ]
    assert doc_ids == [
        row.doc_id for row in shuffled_df.orderBy(sort_columns).collect()
    ]
    assert np.count_nonzero(np.diff(doc_ids) == 0) < 9
    with pytest.raises(ValueError, match="other documents or settings"):
        write_training_order(shuffled_df, store, vocabulary, **LAYOUT_OPTIONS)


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        Vocabulary.load()
