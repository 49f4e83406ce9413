"""Toxicity scoring with cumulative-link ordinal regression on sparse word features.

P(grade <= k) = sigmoid(threshold[k] - weights . words): all thresholds share one weight vector,
so the grades stay ordered. Two grades are enough, and the model uses as many as the labels have.
Features are binary word-presence indicators, so an insult is not diluted in a long document.
Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

Rows are scored independently, so null and duplicate ids are preserved. A null or blank text scores
the same as a text with no feature words. Labels with a null id or grade are ignored, and a document
with several labels takes the highest. With fewer than two grades the model is constant: every text
gets the only grade, or 0 if there is none, and no text is toxic. Other columns are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    find,
    list_array,
    counts_to_offsets,
    counts_to_segment_ids,
)
from holdfast.llm.batches import Columns, map_batches, make_text_udf
from holdfast.llm.tables import select_id_and_text, deduplicate_by_id, checkpoint_table
from holdfast.llm.words import NOT_ALPHANUMERIC, phrase_fingerprints, split_words

_SCORES_SCHEMA = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean"
)
_BAG_OF_WORDS_SCHEMA = "doc_id long, grade int, signature long, words array<long>"
_SIGNATURE_WORDS = 5
_MAX_STEPS = 1000


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    return words.fingerprints().view(np.int64), words.offsets


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word fingerprints with their weights, and the thresholds between adjacent grades."""

    words: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `expected_severity`, median `grade` and toxicity prediction.

        `toxic_probability` is the probability of any grade above the lowest, and `toxic` is true
        when it exceeds 0.5. At exactly 0.5 a text is not toxic and gets the lower median grade.
        """
        return docs.select("doc_id", self._scores().alias("scores")).select(
            "doc_id", "scores.*"
        )

    def remove_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out toxic rows, preserving all columns."""
        return docs.filter(~self._scores()["toxic"])

    def _scores(self) -> Column:
        return make_text_udf(self._predict, _SCORES_SCHEMA)(
            F.col("text").cast("string")
        )

    def _predict(self, texts: pa.Array) -> Columns:
        keys, offsets = _word_keys(texts)
        features = find(self.words, keys)
        in_vocabulary = features >= 0
        doc_features = np.unique(
            counts_to_segment_ids(np.diff(offsets))[in_vocabulary] << 32
            | features[in_vocabulary]
        )
        margin = np.bincount(
            doc_features >> 32, self.weights[doc_features & 0xFFFFFFFF], len(texts)
        )
        prob_above = _sigmoid(margin[:, None] - self.thresholds)
        toxic_probability = prob_above.max(axis=1, initial=0)
        return {
            "expected_severity": self.grades[0] + prob_above @ np.diff(self.grades),
            "grade": self.grades[(prob_above > 0.5).sum(axis=1)],
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > 0.5,
        }


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    *,
    max_examples: int = 20_000,
    penalty: float = 0.02,
) -> SeverityModel:
    """Fit a model on the documents with an integer grade in `labels`, where higher is more severe.

    At most `max_examples` labelled documents are sampled by a hash of their ids. Duplicates and
    near-duplicates with the same grade count once, as they are not independent evidence. Spark then
    selects the words significantly associated with the grade. Both steps keep label noise from
    giving weight to harmless words. Only the examples' selected words are collected to the driver.
    `penalty` is the L2 regularisation strength, applied to half the sum of squared weights.
    """
    docs = select_id_and_text(docs)
    sampled_labels = checkpoint_table(
        labels.select(
            F.col("doc_id").cast("long"), F.col(grade_col).cast("int").alias("grade")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = deduplicate_by_id(docs.join(F.broadcast(sampled_labels), "doc_id"))
    bags = checkpoint_table(
        map_batches(labelled, _to_bags_of_words, _BAG_OF_WORDS_SCHEMA)
    )
    deduplicated = bags.groupBy("signature", "grade").agg(
        F.min("doc_id").alias("doc_id")
    )
    examples = deduplicated.toArrow().sort_by("doc_id")
    grades, levels, grade_counts = np.unique(
        examples["grade"], return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return SeverityModel(
            np.zeros(0, np.int64), np.zeros(0), constant_grade, np.zeros(0)
        )

    bags = bags.join(F.broadcast(deduplicated), "doc_id", "left_semi")
    doc_words = bags.select("doc_id", "grade", F.explode("words").alias("word"))
    significant_words = _select_significant_words(
        doc_words, dict(zip(grades.tolist(), grade_counts.tolist()))
    )
    design_matrix = (
        doc_words.join(F.broadcast(significant_words), "word")
        .select("doc_id", "word")
        .toArrow()
    )
    design_matrix = design_matrix.sort_by(
        [("word", "ascending"), ("doc_id", "ascending")]
    )
    encoded = pc.dictionary_encode(design_matrix["word"].combine_chunks())
    rows = find(examples["doc_id"].to_numpy(), design_matrix["doc_id"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        rows, encoded.indices.to_numpy(), levels, penalty
    )
    return SeverityModel(encoded.dictionary.to_numpy(), weights, grades, thresholds)


def _minhash_signature(words: np.ndarray) -> int:
    """Return the minimum hash of a text's n-grams, which near-duplicates usually share."""
    padded = np.pad(words, (0, _SIGNATURE_WORDS)).view(np.uint64)
    starts = np.arange(max(len(words) - _SIGNATURE_WORDS + 1, 1))
    return phrase_fingerprints(padded, starts, _SIGNATURE_WORDS).view(np.int64).min()


def _to_bags_of_words(batch: pa.RecordBatch) -> Columns:
    keys, offsets = _word_keys(batch["text"])
    keys_by_doc = np.split(keys, offsets[1:-1])
    bags = [np.unique(doc_keys) for doc_keys in keys_by_doc]
    return {
        "doc_id": batch["doc_id"],
        "grade": batch["grade"],
        "signature": [_minhash_signature(doc_keys) for doc_keys in keys_by_doc],
        "words": list_array(
            counts_to_offsets([len(bag) for bag in bags]), np.concatenate(bags)
        ),
    }


def _select_significant_words(
    doc_words: DataFrame, grade_counts: dict[int, int]
) -> DataFrame:
    """Select words associated with the grade by a G-test, corrected for multiple comparisons."""
    n_examples = sum(grade_counts.values())
    counts_by_grade = F.array(
        *(F.count_if(F.col("grade") == grade) for grade in grade_counts)
    )
    word_counts = checkpoint_table(
        doc_words.groupBy("word").agg(
            counts_by_grade.alias("seen"), F.count("*").alias("all")
        )
    )

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    doc_fraction = F.col("all") / n_examples
    g_statistic = sum(
        g_term(F.col("seen")[level], doc_fraction * n_docs)
        + g_term(n_docs - F.col("seen")[level], (1 - doc_fraction) * n_docs)
        for level, n_docs in enumerate(grade_counts.values())
    )
    # Roughly the largest statistic expected by chance among this many words unrelated to the grade.
    critical_value = 2 * math.log(word_counts.count() + 1) + 3 * (len(grade_counts) - 1)
    return word_counts.filter(g_statistic > critical_value).select("word")


def fit_cumulative_link(
    rows: np.ndarray, features: np.ndarray, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood, using Rprop.

    Example `rows[i]` has feature `features[i]`, and `levels` holds each example's zero-based grade
    index. Thresholds are parameterised as the first one and the log gaps, which keeps them ordered.
    """
    n_features = features.max(initial=-1) + 1
    n_levels = levels.max() + 1

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [n_features, n_features + 1]
        )
        return weights, np.cumsum([*first_threshold, *np.exp(log_gaps)])

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack(parameters)
        margin = np.bincount(rows, weights[features], len(levels))
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        lower_cdf = _sigmoid(cutpoints[levels] - margin)
        upper_cdf = _sigmoid(cutpoints[levels + 1] - margin)
        weight_grad = np.bincount(
            features, (lower_cdf + upper_cdf - 1)[rows], n_features
        )
        gap_term = 1 / np.expm1(np.diff(cutpoints))[levels]
        threshold_grad = np.bincount(levels, 1 - upper_cdf + gap_term, n_levels)[:-1]
        threshold_grad -= np.bincount(levels, lower_cdf + gap_term, n_levels)[1:]
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        return np.concatenate([weight_grad - penalty * weights, gap_grad])

    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    log_odds = np.log(empirical_cdf / (1 - empirical_cdf))
    parameters = np.concatenate(
        [np.zeros(n_features), log_odds[:1], np.log(np.diff(log_odds))]
    )
    step_sizes = np.full(len(parameters), 0.1)
    prev_sign = np.zeros(len(parameters))
    for _ in range(_MAX_STEPS):
        grad = compute_gradient(parameters)
        if np.abs(grad).max() < 1e-5:
            break
        sign_product = np.sign(grad) * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, np.sign(grad))
        parameters += prev_sign * step_sizes
    return unpack(parameters)
