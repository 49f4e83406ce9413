"""Counts are exact, probabilities sum to one, and context improves held-out scores."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.language_model import ROOT, fit_language_model, tokenize_texts
from holdfast.llm.maxent import WIDTH, ClassTree, MaxEnt, hash_contexts, gradient_step
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_rows_equal

NUM_OUTPUTS = 256


def tokens(text):
    return [*reference_split_words(text, lower=True), None]


def make_outputs_and_contexts(texts):
    """Return the flattened outputs and context hashes for a matrix with one text per row."""
    return texts.ravel(), hash_contexts(
        texts.ravel(), np.arange(len(texts) + 1) * texts.shape[1]
    )


def learn(model, texts, tokens_per_step=2_048):
    for batch in np.array_split(texts, math.ceil(texts.size / tokens_per_step)):
        counts = model.no_counts()
        model.tally(*make_outputs_and_contexts(batch), counts)
        model.weights += gradient_step(counts)


def make_sequential_text(seed):
    """Generate numbered words in which word n is usually followed by word n + 1 (mod 40)."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(200):
        step = 1 if rng.random() < 0.9 else rng.randrange(40)
        word_ids.append((word_ids[-1] + step) % 40)
    return [f"n{word_id}" for word_id in word_ids]


@pytest.mark.parametrize("classes", [1, 16, 256])
def test_counts_and_base_scores_are_exact_for_any_class_count(
    spark, like_a_cluster, classes
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, 80, vocabulary=n * 9)) for n in range(1, 40)),
    ]
    texts = [*train_texts, "unseen W1 ONE unseen"]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    bad_id_rows = [(None, "ignored"), (3, "One"), (3, "A lesser text")]

    model = fit_language_model(
        make_documents_df(spark, [*enumerate(train_texts), *bad_id_rows]),
        classes=classes,
    )
    scored = model.score(
        with_conflicting_columns(
            make_documents_df(spark, [*enumerate(texts), *bad_id_rows]), "n", "rest"
        )
    )
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokens(text)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    rows = scored.collect()
    assert model.n_tokens == counts.total()
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    model = fit_language_model(
        make_documents_df(
            spark, ((n, " ".join(make_sequential_text(n))) for n in range(300))
        )
    )
    words = make_sequential_text(1_000)
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original, shuffled = sorted(
        model.score(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score / 3
        and shuffled.score < shuffled.base_score
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_model_learns_context_dependency_and_stays_normalised(distance):
    patterns = np.random.default_rng(0).integers(NUM_OUTPUTS, size=(4_000, distance))
    model = MaxEnt(ClassTree.of(np.ones(NUM_OUTPUTS)), 1 << 15)
    learn(model, np.tile(patterns, 12))
    history = [5, 60, 200]
    continuations = np.array([[*history, output] for output in range(NUM_OUTPUTS)])
    probs = np.exp(
        model.log_probabilities(*make_outputs_and_contexts(continuations))[3::4]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs.argmax() == history[-distance]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_model_learns_dependency_distance_in_three_large_batches(distance):
    rng = np.random.default_rng(0)
    texts = rng.integers(NUM_OUTPUTS, size=(4_000, 30))
    for position in range(distance, 30):
        repeat_mask = rng.random(len(texts)) < 0.4
        texts[repeat_mask, position] = texts[repeat_mask, position - distance]
    model = MaxEnt(ClassTree.of(np.ones(NUM_OUTPUTS)), 1 << 15)
    learn(model, texts, tokens_per_step=40_000)
    histories = rng.integers(NUM_OUTPUTS, size=(100, 3))
    continuations = np.array(
        [[*history, output] for history in histories for output in range(NUM_OUTPUTS)]
    )
    log_probs = model.log_probabilities(*make_outputs_and_contexts(continuations))[
        3::4
    ].reshape(100, NUM_OUTPUTS)
    assert np.mean(log_probs.argmax(axis=1) == histories[:, -distance]) > 0.95


@pytest.mark.parametrize("classes", [4, 256])
def test_rare_words_with_shared_prefix_predict_correct_next_word(spark, classes):
    # Synthetic bigrams of equally rare words, all with the same prefixes.
    pairs = [f"stock{n} market{n}" for n in range(500)]
    mismatched_pairs = [f"stock{n} market{(n + 1) % 500}" for n in range(500)]
    model = fit_language_model(
        make_documents_df(spark, enumerate(pairs * 30)), classes=classes
    )
    rows = sorted(
        model.score(
            make_documents_df(spark, enumerate(pairs + mismatched_pairs))
        ).collect()
    )
    for matched, mismatched in zip(rows[:500], rows[500:]):
        assert (
            matched.base_score == pytest.approx(mismatched.base_score)
            and matched.score > mismatched.score
        )


@pytest.mark.parametrize("size", [1, 2, 16, 17, 5_000])
def test_model_starts_as_unigram_and_stays_normalised_for_any_output_size(size):
    frequencies = 1 / np.arange(1, size + 1)
    model = MaxEnt(ClassTree.of(frequencies), 1 << 10)
    examples = make_outputs_and_contexts(np.arange(size)[:, None])
    assert np.exp(model.log_probabilities(*examples)) == pytest.approx(
        frequencies / frequencies.sum(), 1e-4
    )
    learn(model, np.random.default_rng(0).integers(size, size=(500, 4)))
    assert np.exp(model.log_probabilities(*examples)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_held_out_gain_is_independent_of_partitioning_and_batching(spark, monkeypatch):
    rows = [
        (n, " ".join(make_sequential_text(n) + random_words(n % 9, 100)))
        for n in range(200)
    ]

    def compute_gains(num_partitions, waves):
        model = fit_language_model(
            make_documents_df(spark, rows[20:], num_partitions), classes=4
        )
        scored = model.score(make_documents_df(spark, rows[:20]), waves).collect()
        return [row.score - row.base_score for row in sorted(scored)]

    single_task_gains = compute_gains(1, waves=1)
    monkeypatch.setattr("holdfast.llm.language_model._TOKENS_PER_TALLY", 1)
    monkeypatch.setattr("holdfast.llm.weight_table.LANE_RECORDS", 200)
    assert min(single_task_gains) > 0 and compute_gains(48, waves=2) == pytest.approx(
        single_task_gains, rel=1e-3
    )


def test_scores_match_reference_computed_from_stored_weights(spark):
    train_rows = (
        (n, " ".join(make_sequential_text(n)[:30] + random_words(n % 7, 90)))
        for n in range(60)
    )
    model = fit_language_model(make_documents_df(spark, train_rows), classes=4)
    lexicons = {row.shard: pickle.loads(row.data) for row in model.lexicons.collect()}
    lexicons[ROOT], weight_chunks = model.root.lexicon, sorted(model.weights.collect())
    weights_by_shard = {
        n: b"".join(row.data for row in weight_chunks if row.shard == n)
        for n in lexicons
    }

    def log10_probability(shard, token, contexts):
        tree = lexicons[shard].tree
        vocabulary = lexicons[shard].tokens.tolist()
        weights = np.frombuffer(weights_by_shard[shard], np.float16).reshape(-1, WIDTH)
        num_buckets = (len(weights) - len(tree.bias)) // len(contexts)
        output = vocabulary.index(token) if token in vocabulary else len(vocabulary)
        log_prob = 0.0
        if shard == ROOT and token not in vocabulary:
            output = output + token % 4
            log_prob = log10_probability(token % 4, token, contexts)
        node = len(tree.bias) + output
        while node:
            node, branch = divmod(tree.seats[node].item(), WIDTH)
            active_weights = [
                weights[n * num_buckets + context % num_buckets + node]
                for n, context in enumerate(contexts)
            ]
            exp_logits = [
                math.exp(math.fsum(terms))
                for terms in zip(tree.bias[node], *active_weights)
            ]
            log_prob += math.log10(exp_logits[branch] / sum(exp_logits))
        return log_prob

    def reference_score(text):
        keys, offsets = tokenize_texts(pa.array([text], pa.string()))
        token_contexts = zip(keys.tolist(), hash_contexts(keys, offsets).T.tolist())
        return sum(log10_probability(ROOT, *pair) for pair in token_contexts)

    texts = [
        None,
        "unseen n1 n2",
        " ".join(make_sequential_text(99)),
        " ".join(random_words(1, 50) + random_words(99, 50)),
    ]
    scored = sorted(model.score(make_documents_df(spark, enumerate(texts))).collect())
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


def test_shard_size_scales_with_corpus_and_root_size_is_constant(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.language_model._TOKENS_PER_ROW", 1)
    corpora = (
        [(n, " ".join(random_words(n, 5_000))) for n in range(size)]
        for size in (14, 56)
    )
    small_model, large_model = (
        fit_language_model(make_documents_df(spark, c), steps=1, classes=8)
        for c in corpora
    )
    assert large_model.root.class_rows == 4 * small_model.root.class_rows
    assert (
        large_model.root.maxent.weights.shape == small_model.root.maxent.weights.shape
    )


def test_fit_and_score_handle_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, []))
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert model.score(make_documents_df(spark, [])).collect() == []
