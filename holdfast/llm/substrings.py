"""Remove repeated passages using a prefix-partitioned suffix tree (Mansour et al., 2011).

1. A prefilter drops text that cannot be repeated, keeping it out of the tree. Each sliding window
   of words has an anchor, its minimum-hash n-gram; if a window is repeated, so is its anchor.
2. Prefixes are counted, and those with too many suffixes are extended, until every prefix fits in
   a task. The suffixes are then shuffled by these variable-length prefixes.
3. Each task builds the subtree for its prefixes. An internal node at window depth is a repeat,
   and its leaves in later documents are duplicates of its earliest leaf.
4. Within each document, consecutive duplicate windows are merged into maximal repeats.

Words are split on ASCII whitespace and compared without normalisation. A null text has no words,
and long texts are not truncated. Repeats are detected on the original input, and only across
documents. Rows with a null `doc_id` are dropped, and duplicate ids are resolved by keeping the
greatest text. Other columns are ignored, and empty input produces an empty result.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    range_coverage_mask,
    find,
    list_array,
    mix,
    counts_to_offsets,
    find_runs,
    segment_sums,
)
from holdfast.llm.batches import Columns, map_batches
from holdfast.llm.parcels import (
    GROUP_SIZE,
    PACKED_RECORDS_SCHEMA,
    RecordShuffle,
    make_records,
)
from holdfast.llm.sharing import map_shared_keys
from holdfast.llm.suffix_tree import FrequentPrefixes, Subtree, Suffixes, leaf_dtype
from holdfast.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_table,
    total,
)
from holdfast.llm.words import phrase_fingerprints, split_words

# A frequent prefix must cover at least 1 in this many suffixes, which bounds the broadcast size.
MAX_FREQUENT_PREFIXES = 1 << 20

_ANCHOR_DTYPE = np.dtype(
    [("tag", "u4"), ("start", "i4"), ("windows", "i4"), ("doc_id", "i8")]
)
_COPY_DTYPE = np.dtype(
    [("start", "i4"), ("doc_id", "i8"), ("source_id", "i8"), ("shift", "i4")]
)
_PASSAGES_SCHEMA = "doc_id long, start int, windows int, text binary"
_REPEAT_TYPE = "struct<start int, length int, source_id long, source_start int>"


@dataclass(frozen=True)
class RepeatRemover:
    """Finds passages of at least `min_words` words that also occur in a document with a lower id.

    `group_size` is roughly how many suffixes a task holds at once; it does not affect the result.
    """

    min_words: int = 13
    group_size: int = GROUP_SIZE

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return one row per repeat: `doc_id`, `start`, `length`, `source_id` and `source_start`.

        Positions are zero-based word offsets. A repeat is a maximal run of windows that each have
        their first occurrence in the corpus at the corresponding position in the source document.
        """
        repeats_by_doc = self._repeats_by_document(
            deduplicate_by_id(select_id_and_text(docs))
        )
        return repeats_by_doc.select("doc_id", F.inline("repeats"))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_words`, `n_removed` and `text` (remaining words, space-joined)."""
        docs = deduplicate_by_id(select_id_and_text(docs))
        with_repeats = docs.join(self._repeats_by_document(docs), "doc_id", "left")
        return map_batches(
            with_repeats,
            _remove_repeated_words,
            "doc_id long, n_words long, n_removed long, text string",
        )

    def _repeats_by_document(self, docs: DataFrame) -> DataFrame:
        passages = checkpoint_table(self._sieve(docs))
        n_suffixes = total(passages, "windows")
        prefix_shuffle, doc_shuffle = (
            RecordShuffle(docs.sparkSession, dtype, n_suffixes, self.group_size)
            for dtype in (leaf_dtype(self.min_words), _COPY_DTYPE)
        )
        frequent = self._frequent_prefixes(passages, n_suffixes)

        def find_duplicates(leaves: np.ndarray) -> Columns:
            repeated, source_id, source_start = Subtree(leaves, self.min_words).repeats(
                self.min_words
            )
            location = {"doc_id": repeated["doc_id"], "start": repeated["start"]}
            source = {"source_id": source_id, "shift": source_start - repeated["start"]}
            return _send_to_documents(
                doc_shuffle, make_records(_COPY_DTYPE, **location, **source)
            )

        packed_leaves = map_batches(
            passages,
            functools.partial(self._deal, frequent, prefix_shuffle),
            PACKED_RECORDS_SCHEMA,
        )
        duplicates = prefix_shuffle.reduce(
            packed_leaves, find_duplicates, PACKED_RECORDS_SCHEMA
        )
        repeats_schema = f"doc_id long, repeats array<{_REPEAT_TYPE}>"
        return checkpoint_table(
            doc_shuffle.reduce(duplicates, self._chain, repeats_schema)
        )

    def _sieve(self, docs: DataFrame) -> DataFrame:
        """Return candidate passages: runs of windows whose anchors occur in another document."""
        # Anchors are about a quarter of a window apart, and words are rarely under four bytes.
        estimated_anchors = total(docs, F.octet_length("text")) // self.min_words
        shuffle = RecordShuffle(
            docs.sparkSession, _ANCHOR_DTYPE, estimated_anchors, self.group_size
        )
        shared_anchors = map_shared_keys(
            docs,
            self._anchors,
            shuffle,
            lambda matches: _send_to_documents(shuffle, matches.records),
            PACKED_RECORDS_SCHEMA,
        )
        spans_schema = "doc_id long, stretches array<struct<start int, windows int>>"
        candidates = docs.join(
            checkpoint_table(
                shuffle.reduce(shared_anchors, _merge_anchors, spans_schema)
            ),
            "doc_id",
        )
        return map_batches(candidates, self._excerpt, _PASSAGES_SCHEMA)

    def _anchors(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(batch["text"])
        ngram_size = (self.min_words + 1) // 2
        ngram_starts = np.arange(len(words) - ngram_size + 1)
        ngram_hashes = phrase_fingerprints(
            words.fingerprints(), ngram_starts, ngram_size
        )
        window_starts, doc_idx = words.windows(self.min_words)
        window_hashes = (
            ngram_hashes[offset:][window_starts]
            for offset in range(self.min_words - ngram_size + 1)
        )
        min_hashes = functools.reduce(np.minimum, window_hashes)
        run_starts, n_windows = find_runs(doc_idx, min_hashes)
        return mix(min_hashes[run_starts]), make_records(
            _ANCHOR_DTYPE,
            doc_id=batch["doc_id"].to_numpy()[doc_idx[run_starts]],
            start=window_starts[run_starts] - words.offsets[doc_idx[run_starts]],
            windows=n_windows,
        )

    def _excerpt(self, batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        doc_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
        start, n_windows = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        passage_starts = words.offsets[doc_idx] + start
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "windows": n_windows,
            "text": list(
                map(
                    words.passage,
                    passage_starts,
                    passage_starts + n_windows + self.min_words - 1,
                )
            ),
        }

    def _frequent_prefixes(self, passages: DataFrame, n_suffixes: int) -> Broadcast:
        """Count prefixes of 1, 2, 4, ... words, extending only those that are still too frequent."""
        sc = passages.sparkSession.sparkContext
        threshold = max(self.group_size // 4, n_suffixes // MAX_FREQUENT_PREFIXES)
        levels: list[FrequentPrefixes] = []
        while not levels or (
            len(levels[-1].prefix) and levels[-1].length < self.min_words
        ):
            length = min(2 ** len(levels), self.min_words)
            count_prefixes = functools.partial(
                self._count_prefixes, sc.broadcast(levels), length
            )
            frequent = (
                map_batches(
                    passages,
                    count_prefixes,
                    "prefix long, n long, doc_id long, start int",
                )
                .groupBy("prefix")
                .agg(
                    F.sum("n").alias("n"), F.min("doc_id"), F.min_by("start", "doc_id")
                )
                .filter(F.col("n") > threshold)
            )
            frequent = checkpoint_table(
                frequent.drop("n").toDF("prefix", "doc_id", "start")
            ).toArrow()
            columns = (
                column.to_numpy() for column in frequent.sort_by("prefix").columns
            )
            levels = [*levels, FrequentPrefixes(length, *columns)]
        return sc.broadcast(levels)

    def _count_prefixes(
        self, frequent: Broadcast, length: int, batch: pa.RecordBatch
    ) -> Columns:
        sorted_batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        suffixes = Suffixes(sorted_batch, self.min_words)
        _, skewed_idx = suffixes.partition(frequent.value)
        prefixes = suffixes.prefixes(skewed_idx, length)
        unique_prefixes, first_idx, counts = np.unique(
            prefixes, return_index=True, return_counts=True
        )
        first_idx = skewed_idx[first_idx]
        location = {
            "doc_id": suffixes.doc_id[first_idx],
            "start": suffixes.start[first_idx],
        }
        return {"prefix": unique_prefixes, "n": counts, **location}

    def _deal(
        self, frequent: Broadcast, shuffle: RecordShuffle, batch: pa.RecordBatch
    ) -> Columns:
        """Route each suffix to the shuffle group for its prefix.

        A window that is itself too frequent cannot be split by a longer prefix. Its key is salted
        with the document id instead, and its earliest leaf is replicated to each resulting group.
        """
        suffixes = Suffixes(batch, self.min_words)
        prefixes, skewed_idx = suffixes.partition(frequent.value)
        leaves = suffixes.leaves()
        group = prefixes % shuffle.groups
        group[skewed_idx] = (
            mix(prefixes[skewed_idx] ^ suffixes.doc_id[skewed_idx]) % shuffle.groups
        )
        replica_idx = skewed_idx[
            np.unique(prefixes[skewed_idx] + group[skewed_idx], return_index=True)[1]
        ]
        frequent_windows = frequent.value[-1]
        window_idx = find(frequent_windows.prefix, prefixes[replica_idx])
        replicas = leaves[replica_idx]
        replicas["doc_id"], replicas["start"] = (
            frequent_windows.doc_id[window_idx],
            frequent_windows.start[window_idx],
        )
        return shuffle.send(
            np.append(leaves, replicas), np.append(group, group[replica_idx])
        )

    def _chain(self, duplicates: np.ndarray) -> Columns:
        duplicates = _sort_by_document_position(duplicates)
        run_key = duplicates["start"] - np.arange(len(duplicates))
        run_starts, n_windows = find_runs(
            duplicates["doc_id"], run_key, duplicates["source_id"], duplicates["shift"]
        )
        first_windows = duplicates[run_starts]
        return _lists_by_document(
            first_windows["doc_id"],
            "repeats",
            start=first_windows["start"],
            length=n_windows + self.min_words - 1,
            source_id=first_windows["source_id"],
            source_start=first_windows["start"] + first_windows["shift"],
        )


def _send_to_documents(shuffle: RecordShuffle, records: np.ndarray) -> Columns:
    return shuffle.send(records, mix(records["doc_id"]))


def _sort_by_document_position(records: np.ndarray) -> np.ndarray:
    doc_codes = (
        pa.array(records["doc_id"].copy()).dictionary_encode().indices.to_numpy()
    )
    return records.take(np.argsort(doc_codes.astype(np.int64) << 32 | records["start"]))


def _lists_by_document(
    doc_ids: np.ndarray, column: str, **fields: np.ndarray
) -> Columns:
    run_starts, counts = find_runs(doc_ids)
    items = pa.StructArray.from_arrays(
        [values.copy() for values in fields.values()], list(fields)
    )
    return {
        "doc_id": doc_ids[run_starts],
        column: list_array(counts_to_offsets(counts), items),
    }


def _merge_anchors(anchors: np.ndarray) -> Columns:
    anchors = _sort_by_document_position(anchors)
    run_key = anchors["start"] - counts_to_offsets(anchors["windows"])[:-1]
    run_starts, _ = find_runs(anchors["doc_id"], run_key)
    n_windows = np.add.reduceat(anchors["windows"], run_starts)
    first_anchors = anchors[run_starts]
    return _lists_by_document(
        first_anchors["doc_id"],
        "stretches",
        start=first_anchors["start"],
        windows=n_windows,
    )


def _remove_repeated_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    repeats = batch["repeats"].flatten()
    doc_idx = pc.list_parent_indices(batch["repeats"]).to_numpy()
    starts = words.offsets[doc_idx] + repeats.field("start").to_numpy()
    keep_mask = ~range_coverage_mask(
        len(words), starts, starts + repeats.field("length").to_numpy()
    )
    n_kept = segment_sums(keep_mask, words.offsets)
    kept_words = list_array(
        counts_to_offsets(n_kept), words.spellings().filter(keep_mask)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - n_kept,
        "text": pc.binary_join(kept_words, b" ").view(pa.string()),
    }
