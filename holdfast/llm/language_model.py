"""Text scoring with a hashed maximum-entropy language model (based on Mikolov et al., 2011).

Features are hashed from whole tokens, and each distinct training token has its own output. Tokens
are hash-partitioned into classes by fingerprint; very frequent tokens get singleton classes. The
root model predicts the class. It has a fixed size and is broadcast. Each within-class model is one
shard of a weight table, which grows with the corpus and stays in shared storage.

Training makes a single pass over the documents, in steps of increasing batch size. In each step,
tasks accumulate the root gradient map-side and shuffle each token, with its context, to its shard,
which accumulates its own gradient. Spark sums the partial counts and applies the same update rule
to all weights, so the model is independent of how the documents are partitioned, up to rounding.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. A null text
yields only the end token, and long texts are not truncated. Tokens are identified by a 64-bit
fingerprint, which also breaks ties between equal counts. Rows with a null `doc_id` are dropped, and
rows that share a `doc_id` are deduplicated by keeping the maximum text. Other columns are ignored.
Empty tables are supported: a model trained on no texts has an empty vocabulary.
"""

import functools
import itertools
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import weight_table
from holdfast.llm.arrays import mix, counts_to_offsets, find_runs, segment_sums
from holdfast.llm.batches import Columns, rebatch_by_size, map_groups, map_stream
from holdfast.llm.maxent import FEATURE_LAGS, ClassTree, MaxEnt, hash_contexts
from holdfast.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records
from holdfast.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_table,
    estimate_num_tasks,
    total,
)
from holdfast.llm.weight_table import BLOCK_SCHEMA, DESCRIPTION, WORK
from holdfast.llm.words import split_words
from holdfast.scratch import release

SMOOTHING = 0.5
ROOT = -1
# Rows per feature. The root's weights take 8 MB, and a shard's weights at most 64 MB.
_ROOT_ROWS = 1 << 16
_LEAST_ROWS = 1 << 9
_MOST_ROWS = 1 << 19
_TOKENS_PER_ROW = 96
_MAX_CLASS_MEMBERS = 1 << 18

_END_TOKEN = 0
_COUNT_BATCH_SIZE = 1 << 22
_RECORDS_PER_BATCH = 1 << 18
# A task must process this many tokens to justify the cost of shuffling its root gradient counts.
_TOKENS_PER_TALLY = 3_000_000
_SCORE_SUM_DTYPE = np.dtype(
    [("doc_id", "i8"), ("tokens", "u4"), ("known", "u4"), ("base", "f8"), ("log", "f8")]
)


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token fingerprints and each text's offset into them."""
    words = split_words(texts, lower=True)
    fingerprints = words.fingerprints().view(np.int64)
    return np.insert(fingerprints, words.offsets[1:], _END_TOKEN), counts_to_offsets(
        words.counts + 1
    )


@dataclass(frozen=True)
class Lexicon:
    """The output vocabulary of the root or a class: `tokens`, followed by `others` hash buckets.

    The root has one bucket per class. A class has a single bucket for out-of-vocabulary tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    others: int
    tree: ClassTree

    @classmethod
    def of(cls, token_counts: pa.Table, bucket_masses: np.ndarray) -> "Lexicon":
        """Build a lexicon from a table of each `token` and its count `n`."""
        tokens, counts = (
            token_counts.sort_by("token")[name].to_numpy() for name in ("token", "n")
        )
        tree = ClassTree.of(np.append(counts + SMOOTHING, bucket_masses))
        return cls(tokens, counts, len(bucket_masses), tree)

    @functools.cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @functools.cached_property
    def log_counts(self) -> np.ndarray:
        """The log10 of each token's smoothed count, followed by 0 for each hash bucket."""
        return np.pad(np.log10(self.counts + SMOOTHING), (0, self.others))

    def outputs(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its output index."""
        indices = self._index.get_indexer(tokens)
        return np.where(indices < 0, len(self.tokens) + tokens % self.others, indices)


@dataclass(frozen=True)
class RootModel:
    """The state broadcast to tasks: the root model and the rows per feature in a class shard."""

    lexicon: Lexicon
    maxent: MaxEnt
    class_rows: int

    def occurrence(self, scored: bool) -> np.dtype:
        """Return the dtype of the token occurrence records that are shuffled to shards."""
        contexts_field = (
            "contexts",
            np.min_scalar_type(self.class_rows - 1),
            len(FEATURE_LAGS),
        )
        return np.dtype([("token", "i8"), contexts_field, *[("doc_id", "i8")] * scored])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `lexicons` and `weights` are tables with one shard per class."""

    n_tokens: int
    n_distinct: int
    root: RootModel
    lexicons: DataFrame
    weights: DataFrame

    def score(self, docs: DataFrame, n_rounds: int = 3) -> DataFrame:
        """Return `n_tokens`, `n_known` and two whole-text log10 probabilities for each document.

        `score` uses the full model and `base_score` only the smoothed unigram counts. Documents
        are processed in `n_rounds` rounds, so only a fraction of the tokens is on disk at a time.
        """
        spark, docs = docs.sparkSession, deduplicate_by_id(select_id_and_text(docs))
        root_bc = spark.sparkContext.broadcast(self.root)
        # Prose has about one non-root token per eight bytes. The estimate only affects task sizing.
        n_records = total(docs, F.octet_length("text")) // 8 // n_rounds
        by_document = RecordShuffle(spark, _SCORE_SUM_DTYPE, n_records)

        def score_round(round_index: int) -> DataFrame:
            round_docs = docs.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(n_rounds)) == round_index
            )
            routed_df = map_stream(
                round_docs, functools.partial(_score_root, root_bc), BLOCK_SCHEMA
            )
            score_classes = functools.partial(_score_classes, root_bc, by_document)
            partial_sums_df = map_stream(
                self._meet(routed_df, n_records), score_classes, PACKED_RECORDS_SCHEMA
            )
            schema = "doc_id long, tokens long, known long, base double, log double"
            return checkpoint_table(
                by_document.reduce(partial_sums_df, _sum_by_document, schema)
            )

        sums_df = functools.reduce(DataFrame.union, map(score_round, range(n_rounds)))
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        oov_log_counts = (F.col("tokens") - F.col("known")) * math.log10(SMOOTHING)
        return sums_df.select(
            "doc_id",
            F.col("tokens").alias("n_tokens"),
            F.col("known").alias("n_known"),
            (F.col("base") + oov_log_counts - F.col("tokens") * log_total).alias(
                "base_score"
            ),
            (F.col("log") / math.log(10)).alias("score"),
        )

    def stepped(self, docs: DataFrame, n_tokens: int) -> "LanguageModel":
        """Return the model after one step on the summed gradient of `docs` (about `n_tokens`)."""
        root_bc = docs.sparkSession.sparkContext.broadcast(self.root)
        docs = docs.coalesce(estimate_num_tasks(docs, n_tokens, _TOKENS_PER_TALLY))
        colocated_df = self._meet(
            map_stream(docs, functools.partial(_tally_root, root_bc), BLOCK_SCHEMA),
            n_tokens,
        )
        counts_df = map_stream(
            colocated_df, functools.partial(_tally_classes, root_bc), BLOCK_SCHEMA
        )
        weights_df = checkpoint_table(weight_table.stepped(self.weights, counts_df))
        root_bc.unpersist()
        maxent = MaxEnt(self.root.lexicon.tree, _ROOT_ROWS)
        for _, block, data in weights_df.where(F.col("shard") == ROOT).collect():
            weight_table.load_block(maxent.weights, block, data)
        return replace(self, root=replace(self.root, maxent=maxent), weights=weights_df)

    def _meet(self, routed_df: DataFrame, n_records: int) -> DataFrame:
        shards_df = self.lexicons.union(self.weights.where(F.col("shard") != ROOT))
        return weight_table.colocate_with_shards(
            shards_df, routed_df, self.root.lexicon.others, n_records
        )


def fit_language_model(
    docs: DataFrame, *, steps: int = 3, classes: int = 256
) -> LanguageModel:
    """Train on every token in `docs` using `steps` gradient steps, doubling the batch each step.

    The number of `classes` is increased only if a class's vocabulary would not fit in one task.
    A token whose count is at least 1/16 of the average class total gets a singleton class.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    partial_counts_df = map_stream(docs, _count_tokens, "token long, n long")
    vocab_df = checkpoint_table(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    )
    n_distinct, n_tokens = vocab_df.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    classes = max(classes, n_distinct // _MAX_CLASS_MEMBERS)
    is_frequent = F.col("n") * 16 * classes >= n_tokens
    members_df = vocab_df.where(~is_frequent).withColumn(
        "shard", F.pmod("token", F.lit(classes))
    )
    lexicons_df = checkpoint_table(
        map_groups(members_df, ["shard"], _describe_class, BLOCK_SCHEMA)
    )
    class_masses = np.full(classes, SMOOTHING)
    for shard, mass in (
        members_df.groupBy("shard").agg(F.sum(F.col("n") + SMOOTHING)).collect()
    ):
        class_masses[shard] += mass
    lexicon = Lexicon.of(vocab_df.where(is_frequent).toArrow(), class_masses)
    release(vocab_df)

    class_rows = min(
        max(n_tokens // classes // _TOKENS_PER_ROW, _LEAST_ROWS), _MOST_ROWS
    )
    class_rows = max(class_rows, _ROOT_ROWS // classes)
    root = RootModel(
        lexicon, MaxEnt(lexicon.tree, _ROOT_ROWS), 1 << class_rows.bit_length() - 1
    )
    model = LanguageModel(n_tokens, n_distinct, root, lexicons_df, lexicons_df.limit(0))
    n_buckets = 2**steps - 1
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)) + 1
    for step in range(steps):
        step_docs = docs.where(F.shiftright(bucket, step) == 1)
        previous_model = model
        model = model.stepped(step_docs, (n_tokens << step) // n_buckets)
        release(previous_model.weights)
    return model


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    token_arrays = (
        tokenize_texts(batch["text"])[0] for batch in rebatch_by_size(batches, "text")
    )
    for tokens in _rebatch_arrays(token_arrays, _COUNT_BATCH_SIZE):
        codes, distinct_tokens = pd.factorize(tokens)
        yield {"token": distinct_tokens, "n": np.bincount(codes)}


def _rebatch_arrays(
    arrays: Iterator[np.ndarray], batch_size: int = _RECORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of about `batch_size` elements."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array.view(np.uint8))
        if (count := count + len(array)) >= batch_size:
            yield np.concatenate(buffer).view(array.dtype)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer).view(array.dtype)


def _class_lexicon(members: pa.Table) -> Lexicon:
    return Lexicon.of(members, np.array([SMOOTHING]))


def _describe_class(members: pa.Table) -> Columns:
    data = pickle.dumps(_class_lexicon(members))
    return {
        "shard": [members["shard"][0].as_py()],
        "block": [DESCRIPTION],
        "data": [data],
    }


def _load_shard(
    root: RootModel, blocks: Iterator[tuple[int, bytes]], scored: bool
) -> tuple[Lexicon, MaxEnt, Iterator[np.ndarray]]:
    """Load a class model from a lane's leading blocks and stream the occurrences that follow."""
    block, data = next(blocks)
    if block == DESCRIPTION:
        lexicon, (block, data) = pickle.loads(data), next(blocks, (WORK, b""))
    else:
        lexicon = _class_lexicon(
            pa.table(dict.fromkeys(("token", "n"), np.zeros(0, np.int64)))
        )
    maxent = MaxEnt(lexicon.tree, root.class_rows)
    dtype = root.occurrence(scored)
    while block != WORK:
        weight_table.load_block(maxent.weights, block, data)
        block, data = next(blocks, (WORK, b""))
    payloads = itertools.chain([data], map(itemgetter(1), blocks))
    return (
        lexicon,
        maxent,
        _rebatch_arrays(np.frombuffer(payload, dtype) for payload in payloads),
    )


def _route_to_classes(
    root: RootModel, outputs: np.ndarray, **fields: np.ndarray
) -> Columns:
    """Route tokens that are not in the root vocabulary to their class shards."""
    class_ids = outputs - len(root.lexicon.tokens)
    routed_indices = np.flatnonzero(class_ids >= 0)
    routed_fields = {
        name: values.take(routed_indices, axis=-1).T for name, values in fields.items()
    }
    records = make_records(root.occurrence("doc_id" in fields), **routed_fields)
    return weight_table.serialize_records(records, class_ids[routed_indices])


def _tally_root(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    root = shared.value
    counts = root.maxent.no_counts()
    for batch in rebatch_by_size(batches, "text"):
        tokens, offsets = tokenize_texts(batch["text"])
        outputs = root.lexicon.outputs(tokens)
        contexts = hash_contexts(tokens, offsets)
        root.maxent.tally(outputs, contexts, counts)
        yield _route_to_classes(root, outputs, token=tokens, contexts=contexts)
    if counts.any():
        yield weight_table.serialize_counts(counts, ROOT)


def _tally_classes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Accumulate gradient counts per class lane, and sum the root counts from the same shuffle."""
    for shard, blocks in weight_table.group_by_lane(batches):
        if shard == ROOT:
            for block, partial_counts in itertools.groupby(blocks, itemgetter(0)):
                counts = weight_table.sum_blocks(map(itemgetter(1), partial_counts))
                yield {"shard": [ROOT], "block": [block], "data": [counts.tobytes()]}
            continue
        lexicon, maxent, occurrences = _load_shard(shared.value, blocks, scored=False)
        counts = maxent.no_counts()
        for records in occurrences:
            maxent.tally(
                lexicon.outputs(records["token"].copy()),
                records["contexts"].T.copy(),
                counts,
            )
        if counts.any():
            yield weight_table.serialize_counts(counts, shard)


def _score_root(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    root = shared.value
    for batch in rebatch_by_size(batches, "text"):
        tokens, offsets = tokenize_texts(batch["text"])
        outputs = root.lexicon.outputs(tokens)
        contexts = hash_contexts(tokens, offsets)
        sums = make_records(
            _SCORE_SUM_DTYPE,
            doc_id=batch["doc_id"].to_numpy(),
            tokens=np.diff(offsets),
            known=segment_sums(outputs < len(root.lexicon.tokens), offsets),
            base=segment_sums(root.lexicon.log_counts[outputs], offsets),
            log=segment_sums(root.maxent.log_probabilities(outputs, contexts), offsets),
        )
        partition_id = TaskContext.get().partitionId()
        yield {"shard": [ROOT], "block": [partition_id], "data": [sums.tobytes()]}
        doc_ids = np.repeat(sums["doc_id"], sums["tokens"])
        yield _route_to_classes(
            root, outputs, token=tokens, contexts=contexts, doc_id=doc_ids
        )


def _score_classes(
    shared: Broadcast, by_document: RecordShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Score the tokens in each class lane and shuffle class and root partial sums by document."""

    def iter_partial_sums() -> Iterator[np.ndarray]:
        for shard, blocks in weight_table.group_by_lane(batches):
            if shard == ROOT:
                yield from (np.frombuffer(data, _SCORE_SUM_DTYPE) for _, data in blocks)
                continue
            lexicon, maxent, occurrences = _load_shard(
                shared.value, blocks, scored=True
            )
            for records in occurrences:
                outputs = lexicon.outputs(records["token"].copy())
                run_starts, run_lengths = find_runs(records["doc_id"])
                metrics = {
                    "known": outputs < len(lexicon.tokens),
                    "base": lexicon.log_counts[outputs],
                    "log": maxent.log_probabilities(
                        outputs, records["contexts"].T.copy()
                    ),
                }
                sums = {
                    name: segment_sums(values, counts_to_offsets(run_lengths))
                    for name, values in metrics.items()
                }
                yield make_records(
                    _SCORE_SUM_DTYPE, doc_id=records["doc_id"][run_starts], **sums
                )

    for sums in map(_sum_by_document, _rebatch_arrays(iter_partial_sums())):
        yield by_document.send(
            make_records(_SCORE_SUM_DTYPE, **sums), mix(sums["doc_id"])
        )


def _sum_by_document(sums: np.ndarray) -> Columns:
    codes, doc_ids = pd.factorize(sums["doc_id"].copy())
    totals = (
        np.bincount(codes, sums[name]).astype(_SCORE_SUM_DTYPE[name])
        for name in _SCORE_SUM_DTYPE.names[1:]
    )
    return dict(zip(_SCORE_SUM_DTYPE.names, [doc_ids, *totals]))
