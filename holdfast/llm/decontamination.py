"""Benchmark decontamination with suffix arrays over the training corpus.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches
it for every suffix of every benchmark item. Words are compared as exact strings, not by hash.
The benchmark is broadcast in size-bounded blocks, which share one suffix array per shard. If there
are more blocks than an executor should hold, the rest are processed in additional corpus passes.
These passes checkpoint only their results, keyed by a text digest; the corpus is never rewritten.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A document or item
with null or blank text has no words and matches nothing. Very long texts are searched without
truncation, in time roughly proportional to the match length. Each document row is evaluated
independently, so null and duplicate IDs are preserved. Item rows that share an ID count as one
item; an item with a null ID flags matching words but is omitted from `item_ids`. Other columns are
ignored. An empty benchmark produces no matches, and an empty corpus produces an empty result.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    range_coverage_mask,
    list_array,
    counts_to_segment_ids,
    find_runs,
    spread,
    stable_argsort,
)
from holdfast.llm.batches import (
    BATCH_BYTES,
    Columns,
    rebatch_by_size,
    map_stream,
    make_text_udf,
)
from holdfast.llm.suffix_array import SEPARATOR, Matches, SuffixArray, append_separators
from holdfast.llm.tables import select_id_and_text, checkpoint_table, total
from holdfast.llm.words import NOT_ALPHANUMERIC, split_words
from holdfast.operators.frames import union_all
from holdfast.operators.joins import broadcast_if_small

_CONTAMINATION_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, longest_match long"
)
_MATCHES_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, doc_start long"
)


class _Texts:
    """Texts encoded as a single sequence of word IDs, with a separator after each text."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.lengths = words.counts
        self.symbols, self.offsets = append_separators(
            encoded.indices.to_numpy(), words.offsets
        )
        self.text_at = counts_to_segment_ids(words.counts + 1).astype(np.int32)

    def numbers_in(self, other: "_Texts") -> np.ndarray:
        """Map word IDs to those of `other`. Unknown words and the separator map to `SEPARATOR`."""
        word_id_map = pc.index_in(self.vocabulary, other.vocabulary).fill_null(
            SEPARATOR
        )
        return np.append(word_id_map, SEPARATOR)


class _BenchmarkBlock(_Texts):
    """A block of encoded benchmark items, with their IDs and suffix array."""

    def __init__(self, items: pa.Table) -> None:
        super().__init__(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.suffixes = SuffixArray(self.symbols)


class _Shard(_Texts):
    """A suffix array over a batch of documents. Words in no benchmark block become separators."""

    def __init__(self, texts: pa.Array, blocks: Sequence[Broadcast]) -> None:
        super().__init__(texts)
        self.blocks = [(block.value, block.value.numbers_in(self)) for block in blocks]
        masked_word_ids = np.full(len(self.vocabulary) + 1, SEPARATOR)
        for _, block_to_shard in self.blocks:
            masked_word_ids[block_to_shard] = block_to_shard
        self.suffixes = SuffixArray(masked_word_ids[self.symbols])

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the start positions of the suffixes in each suffix array range `[low, high)`."""
        return self.suffixes.order[spread(low, high - low)]


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents containing `window` consecutive words of an item, or all of a shorter item.

    `shard_bytes` sets the text size per suffix array, `block_bytes` the approximate size of each
    broadcast benchmark block, and `blocks_per_pass` the number of blocks per corpus pass. None of
    these three settings affects the result.
    """

    window: int = 10
    shard_bytes: int = BATCH_BYTES
    block_bytes: int = 4 << 20
    blocks_per_pass: int = 8

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Report each document's overlap with the benchmark (`item_id`, `text`).

        `hit_words` lists the zero-based positions of words inside a matching window, and `item_ids`
        lists the matched items, sorted as strings. `longest_match` is the word count of the longest
        exact match with an item, or 0 if no window matches. `n_words` is the total word count.
        """
        docs = select_id_and_text(docs)
        first_pass_col, extra_results_df = self._inspect(docs, benchmark)
        report_df = docs.select(
            "doc_id", _digest(), F.array(first_pass_col).alias("found")
        )
        if extra_results_df is not None:
            grouped_df = extra_results_df.groupBy("digest").agg(
                F.collect_list("finding").alias("more")
            )
            combined_col = F.concat("found", F.coalesce("more", F.array()))
            report_df = report_df.join(
                checkpoint_table(grouped_df), "digest", "left"
            ).withColumn("found", combined_col)
        return report_df.selectExpr(
            "doc_id",
            "found[0].n_words AS n_words",
            "sort_array(array_distinct(flatten(found.hit_words))) AS hit_words",
            "sort_array(array_distinct(array_compact(flatten(found.item_ids)))) AS item_ids",
            "array_max(found.longest_match) AS longest_match",
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that contain any benchmark window, preserving all columns."""
        first_pass_col, extra_results_df = self._inspect(docs, benchmark)
        if extra_results_df is not None:
            contaminated_df = broadcast_if_small(
                extra_results_df.select("digest"), extra_results_df.count()
            )
            docs = docs.join(
                contaminated_df, _digest() == contaminated_df["digest"], "left_anti"
            )
        return docs.filter(first_pass_col["longest_match"] == 0)

    def longest_matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Find the longest prefix of each item suffix in the corpus, regardless of `window`.

        Returns `item_id`, `item_start`, `length` and the first occurrence, ordered by `doc_id` and
        then `doc_start`. Suffixes whose first word is not in the corpus are omitted.
        """
        docs = select_id_and_text(docs)
        match_fns = (
            functools.partial(_match, blocks) for blocks in self._passes(benchmark)
        )
        return _select_longest_matches(
            union_all(
                checkpoint_table(
                    _select_longest_matches(map_stream(docs, fn, _MATCHES_SCHEMA))
                )
                for fn in match_fns
            )
        )

    def _passes(self, benchmark: DataFrame) -> Iterator[tuple[Broadcast, ...]]:
        items = benchmark.select(
            F.col("item_id").cast("string"), F.col("text").cast("string")
        )
        items = items.distinct()
        total_bytes = total(items, F.octet_length(F.concat_ws(" ", "item_id", "text")))
        num_blocks = max(math.ceil(total_bytes / self.block_bytes), 1)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        blocks = (
            _BenchmarkBlock(items.filter(block_id == i).toArrow())
            for i in range(num_blocks)
        )
        broadcasts = map(items.sparkSession.sparkContext.broadcast, blocks)
        return itertools.batched(broadcasts, self.blocks_per_pass)

    def _inspect(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[Column, DataFrame | None]:
        """Return the first pass as a column and any later passes as (`digest`, `finding`) rows."""

        def build_contamination_col(blocks: Sequence[Broadcast]) -> Column:
            inspect_fn = functools.partial(_inspect, blocks, self.window)
            return make_text_udf(inspect_fn, _CONTAMINATION_SCHEMA, self.shard_bytes)(
                F.col("text").cast("string")
            )

        def checkpoint_results(contamination_col: Column) -> DataFrame:
            matched_results = F.filter(
                F.array(contamination_col), lambda result: result["longest_match"] > 0
            )
            return checkpoint_table(
                docs.select(
                    _digest(), F.explode(matched_results).alias("finding")
                ).distinct()
            )

        first_pass_col, *extra_pass_cols = map(
            build_contamination_col, self._passes(benchmark)
        )
        return first_pass_col, (
            union_all(map(checkpoint_results, extra_pass_cols))
            if extra_pass_cols
            else None
        )


def _digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")


def _inspect(blocks: Sequence[Broadcast], window: int, texts: pa.Array) -> Columns:
    shard = _Shard(texts, blocks)
    is_hit = np.zeros(len(shard.symbols), bool)
    match_lengths = np.zeros(len(shard.symbols), np.int64)
    doc_idx_chunks, item_id_chunks = [], []
    for block, block_to_shard in shard.blocks:
        required_lengths = np.minimum(block.lengths, window)[block.text_at]
        matches = shard.suffixes.longest_matches(
            block_to_shard[block.symbols], required_lengths
        )
        matches = matches.take(matches.lengths == required_lengths[matches.starts])
        # Identical windows share a suffix array range, so deduplicate to process each range once.
        length, low, high = np.unique(matches[1:], axis=1)
        positions = shard.places(low, high)
        lengths = np.repeat(length, high - low)
        np.maximum.at(match_lengths, positions, lengths)
        hits = np.flatnonzero(
            range_coverage_mask(len(is_hit), positions, positions + lengths)
        )
        is_hit[hits] = True
        reverse_matches = _find_reverse_matches(shard, block, block_to_shard, hits)
        np.maximum.at(
            match_lengths,
            reverse_matches.starts,
            reverse_matches.lengths * (reverse_matches.lengths >= window),
        )

        item_idx, low, high = np.unique(
            [block.text_at[matches.starts], matches.low, matches.high], axis=1
        )
        packed_pairs = (
            np.repeat(item_idx, high - low) << 32
            | shard.text_at[shard.places(low, high)]
        )
        item_idx, doc_idx = np.divmod(np.unique(packed_pairs), 1 << 32)
        doc_idx_chunks.append(doc_idx)
        item_id_chunks.append(block.ids.take(item_idx))
    hits = np.flatnonzero(is_hit)
    doc_idx = np.concatenate(doc_idx_chunks)
    doc_order = stable_argsort(doc_idx)
    return {
        "n_words": shard.lengths,
        "hit_words": list_array(
            hits.searchsorted(shard.offsets), hits - shard.offsets[shard.text_at[hits]]
        ),
        "item_ids": list_array(
            doc_idx[doc_order].searchsorted(range(len(texts) + 1)),
            pa.concat_arrays(item_id_chunks).take(doc_order),
        ),
        "longest_match": np.maximum.reduceat(match_lengths, shard.offsets[:-1]),
    }


def _find_reverse_matches(
    shard: _Shard, block: _BenchmarkBlock, block_to_shard: np.ndarray, hits: np.ndarray
) -> Matches:
    """Search the block's suffix array for the longest match starting at each hit in the shard."""
    shard_to_block = np.full(len(shard.vocabulary) + 1, SEPARATOR)
    shard_to_block[block_to_shard] = np.arange(len(block_to_shard))
    run_ends = np.flatnonzero(np.diff(hits, append=-1) != 1) + 1
    patterns = np.insert(shard_to_block[shard.symbols[hits]], run_ends, SEPARATOR)
    matches = block.suffixes.longest_matches(patterns)
    return matches._replace(starts=np.insert(hits, run_ends, 0)[matches.starts])


def _match(
    blocks: Sequence[Broadcast], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "text"):
        batch = batch.sort_by("doc_id", null_placement="at_start")
        shard = _Shard(batch["text"], blocks)
        for block, block_to_shard in shard.blocks:
            matches = shard.suffixes.longest_matches(block_to_shard[block.symbols])
            starts, lengths, low, high = matches.take(
                np.lexsort((matches.high, matches.low))
            )
            run_starts, run_lengths = find_runs(low, high)
            range_bounds = np.column_stack([low, high])[run_starts].ravel()
            first_positions = np.minimum.reduceat(
                np.append(shard.suffixes.order, 0), range_bounds
            )[::2]
            positions = np.repeat(first_positions, run_lengths)
            item_idx = block.text_at[starts]
            doc_idx = shard.text_at[positions]
            yield {
                "item_id": block.ids.take(item_idx),
                "item_start": starts - block.offsets[item_idx],
                "length": lengths,
                "doc_id": batch["doc_id"].take(doc_idx),
                "doc_start": positions - shard.offsets[doc_idx],
            }


def _select_longest_matches(matches: DataFrame) -> DataFrame:
    best_match = F.min(
        F.struct((-F.col("length")).alias("shortness"), "doc_id", "doc_start")
    )
    return (
        matches.groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .selectExpr(
            "item_id",
            "item_start",
            "-best.shortness AS length",
            "best.doc_id",
            "best.doc_start",
        )
    )
