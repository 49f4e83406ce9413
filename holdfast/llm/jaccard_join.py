"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the corpus would prune nothing because its upper bitmaps would be saturated, so
Spark first groups the corpus into blocks such that every similar pair shares one:

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Prefix filtering orders shingles from rare to common. Similar documents share one of their
   rarest shingles, so each document is assigned to the blocks of those shingles. Shingles found in
   largely the same documents have the same blocking key (`home`).
3. A block too large for one task is split into tiles. Each tile pair is a unit of work, or *cell*.

Each task builds a tree over its cells, traverses it against itself, and verifies the candidate
pairs on the actual words. A pair is emitted only by the first block that contains both documents.

Counting or listing the links in a large near-duplicate cluster requires every pair of its tiles.
Grouping does not: adjacent tiles connect the cluster, and its members need no further comparison.

Words are delimited by ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts
as one shingle; a null or blank text has none and matches nothing. Very long texts are not
truncated, and the similarity threshold is inclusive. Rows with a null `doc_id` are excluded, and
rows that share an id are deduplicated by keeping the greatest text. Other columns are ignored, and
an empty table produces an empty result.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import array
from holdfast.llm.arrays import (
    factorize_rows,
    counts_to_offsets,
    counts_to_segment_ids,
    find_runs,
    spread,
)
from holdfast.llm.batches import Columns, map_batches, map_stream, rebatch_by_group
from holdfast.llm.components import connected_components, spanning_forest, union_pairs
from holdfast.llm.parcels import GROUP_SIZE, RecordShuffle, make_records
from holdfast.llm.sharing import SharedKeyOccurrences, map_shared_keys
from holdfast.llm.signature_tree import (
    SIGNATURE_WORDS,
    SignatureTree,
    count_common_bits,
)
from holdfast.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_table,
    total,
)
from holdfast.llm.words import Words, phrase_fingerprints, split_words
from holdfast.operators.joins import broadcast_if_small

_OCCURRENCE_DTYPE = np.dtype([("tag", "u4"), ("doc_id", "i8")])
_LINK_SCHEMA = "left_id long, right_id long, similarity double"
_CELL_KEYS = ("home", "low_tile", "high_tile")
# Per-document overhead added to the text size, to bound a tile's row count as well as its bytes.
_DOCUMENT_BYTES = 1000
# Inclusive range of categories that each category is compared with. In order, the categories are
# non-core and core members of a block's largest component, then core and non-core non-members.
_COMPARISON_ROUNDS = ((2, 2), (2, 3), (0, 3), (1, 2))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` %.

    Each shingle has `shingle_words` words. `tile_bytes` and `group_size` limit the text and
    shingles that a task holds in memory. They do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_bytes: int = 2 << 20
    group_size: int = GROUP_SIZE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `n_shingles`, `component_id` and `n_links` for each document.

        `component_id` is the smallest id in the connected component. Links, including those to
        duplicates, are counted but never listed: a cell emits one row per document, not per pair.
        """
        docs, representatives, assignments = self._plan(docs)
        forests = self._forest(docs, self._seats(assignments))
        roots = connected_components(forests).toDF("first_id", "root")
        degrees = forests.groupBy(F.col("node").alias("first_id")).agg(
            F.sum("links").alias("links")
        )
        linked = checkpoint_table(
            degrees.join(roots, "first_id", "left"), forests.count()
        )
        return representatives.join(linked, "first_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, first_id) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Like `components`, but return one link instead of a count, in work linear in cluster size.

        `linked_id` is a verified match for the document, or null if it has none.
        """
        representatives, forests, roots = self._connect(docs)
        neighbors = forests.groupBy(F.col("node").alias("first_id")).agg(
            F.min("partner").alias("met")
        )
        linked = neighbors.join(roots.toDF("first_id", "root"), "first_id", "left")
        return representatives.join(
            checkpoint_table(linked, forests.count()), "first_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, first_id) AS component_id",
            "coalesce(nullif(first_id, doc_id), met, nullif(last_id, doc_id)) AS linked_id",
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return only each document's `component_id`, in work linear in cluster size."""
        representatives, _, roots = self._connect(docs)
        return representatives.join(
            roots.toDF("first_id", "root"), "first_id", "left"
        ).selectExpr("doc_id", "coalesce(root, first_id) AS component_id")

    def forest(self, docs: DataFrame) -> DataFrame:
        """Return a spanning forest: n - 1 verified links for each component of n documents.

        The rows explain the grouping, and have `left_id` < `right_id` and their `similarity`.
        """
        representatives, forests, _ = self._connect(docs)
        links = spanning_forest(forests.filter("link.similarity > 0").select("link.*"))
        duplicate_links = representatives.filter("doc_id != first_id").selectExpr(
            "first_id", "doc_id", "1D"
        )
        return links.union(duplicate_links)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct shingle sets, and each document's representative.

        The first DataFrame has `left_id` < `right_id` and their `similarity`. The second maps each
        `doc_id` to the `first_id` with the same set, which represents it in the first DataFrame.
        """
        docs, representatives, assignments = self._plan(docs)
        cells = _cells(docs, self._seats(assignments))
        return map_stream(cells, self._pairs, _LINK_SCHEMA), representatives.select(
            "doc_id", "first_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, preserving all columns. Rows with a null id are all kept."""
        unique_docs = deduplicate_by_id(docs)
        duplicate_ids = (
            self.groups(unique_docs).filter("doc_id != component_id").select("doc_id")
        )
        deduplicated = unique_docs.join(
            checkpoint_table(duplicate_ids), "doc_id", "left_anti"
        )
        return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)

    def _connect(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's representative, the per-cell forests and the component roots.

        The first pass compares each tile only with itself and the next. If that skips pairs, a
        second pass compares all that could add a link. The cost for a large cluster is its size
        times (the number of tiles outside it + 1); without one, it is the cost of the core tiles.
        """
        docs, representatives, assignments = self._plan(docs)
        tile_assignments = self._seats(assignments)
        adjacent_tile_cols = {
            "first_other": F.expr("greatest(tile - 1, 0)"),
            "last_other": F.expr("least(tile + 1, last_other)"),
            "sociable": F.expr("core OR last_other <= 1"),
        }
        forests = self._forest(docs, tile_assignments.withColumns(adjacent_tile_cols))
        roots = connected_components(forests)
        large_blocks = checkpoint_table(
            tile_assignments.filter("last_other > 1").select(assignments.columns),
            assignments.count(),
        )
        if not large_blocks.isEmpty():
            remaining = self._seats_of_outsiders(large_blocks, roots)
            if not remaining.isEmpty():
                extra_forests = self._forest(docs, remaining)
                forests = forests.union(extra_forests)
                roots = connected_components(
                    extra_forests.select(roots.columns).union(roots)
                )
        return representatives, forests, roots

    def _plan(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the texts, each document's representative, and the representatives' blocks."""
        docs = deduplicate_by_id(select_id_and_text(docs))
        schema = "doc_id long, n_shingles long, n_bytes long, digest binary"
        doc_stats = checkpoint_table(map_batches(docs, self._describe, schema))
        by_set = doc_stats.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("copies"),
            F.min_by("n_bytes", "doc_id").alias("n_bytes"),
        )
        distinct_sets = checkpoint_table(by_set, doc_stats.count())
        assignments = checkpoint_table(
            self._visits(docs, distinct_sets, total(doc_stats, "n_shingles"))
        )
        return (
            docs,
            doc_stats.join(distinct_sets, ["digest", "n_shingles"]),
            assignments,
        )

    def _shingle_starts(
        self, words: Words, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return symbols with short texts zero-padded, shingle starts, and shingles per text."""
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        padded = np.insert(
            symbols, np.repeat(words.offsets[1:], lengths - words.counts), 0
        )
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        return padded, spread(counts_to_offsets(lengths)[:-1], counts), counts

    def _fingerprint_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, lower=True)
        symbols, starts, counts = self._shingle_starts(words, words.fingerprints())
        shingles = phrase_fingerprints(symbols, starts, self.shingle_words)
        return [
            _distinct(hashes)
            for hashes in np.split(shingles, counts_to_offsets(counts)[1:-1])
        ]

    def _describe(self, batch: pa.RecordBatch) -> Columns:
        sets = self._fingerprint_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "n_bytes": pc.binary_length(batch["text"]),
            # Use the document id as the digest of an empty set so it never counts as a duplicate.
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_id.tobytes()
                for doc_id, shingles in zip(batch["doc_id"].to_numpy(), sets)
            ],
        }

    def _occurrences(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = self._fingerprint_sets(batch["text"])
        ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
        )
        return np.concatenate(sets), make_records(_OCCURRENCE_DTYPE, doc_id=ids)

    def _visits(
        self, docs: DataFrame, distinct_sets: DataFrame, n_shingles: int
    ) -> DataFrame:
        """Assign each representative to its candidate blocks using prefix filtering.

        A similar pair shares at least `percent` % of either set, so at least that much of each set
        must remain at their first shared shingle. The shingles both sets skip before it reduce the
        similarity, so one set must still meet the threshold with its skipped shingles counted twice.
        Such an assignment is marked `core`, and two non-core documents never need comparing.
        """
        shared = map_shared_keys(
            docs,
            self._occurrences,
            RecordShuffle(
                docs.sparkSession, _OCCURRENCE_DTYPE, n_shingles, self.group_size
            ),
            _count_by_home,
            "doc_id long, commonness int, home long, shingles long",
        )
        suffix_window = Window.partitionBy("doc_id").orderBy(
            F.desc("commonness"), F.desc("home")
        )
        is_core = 100 * F.col("to_come") >= self.percent * F.expr(
            "2 * n_shingles - to_come"
        )
        return (
            shared.groupBy("doc_id", "commonness", "home")
            .agg(F.sum("shingles").alias("shingles"))
            .join(distinct_sets.withColumnRenamed("first_id", "doc_id"), "doc_id")
            .withColumn("to_come", F.sum("shingles").over(suffix_window))
            .filter(100 * F.col("to_come") >= self.percent * F.col("n_shingles"))
            .groupBy("doc_id", "home", "copies", "n_bytes")
            .agg(F.bool_or(is_core).alias("core"))
        )

    def _tiles(self, condition: Column) -> Column:
        """Build an aggregate for the number of tiles needed by the rows matching `condition`."""
        total_bytes = F.sum(
            F.when(condition, F.col("n_bytes") + _DOCUMENT_BYTES).otherwise(0)
        )
        return F.least(F.ceil(total_bytes / self.tile_bytes), F.count_if(condition))

    def _seats(self, assignments: DataFrame) -> DataFrame:
        """Assign each row a `tile` and a comparison range covering every tile in its block."""
        n_tiles = self._tiles(F.lit(True)).alias("tiles")
        blocks = assignments.groupBy("home").agg(
            F.expr("count(*) > 1 AND any(core) AS open"), n_tiles
        )
        blocks = checkpoint_table(
            blocks.filter("open").drop("open"), assignments.count()
        )
        return assignments.join(blocks, "home").selectExpr(
            *assignments.columns,
            "pmod(xxhash64(doc_id), tiles) AS tile",
            "0L AS first_other",
            "tiles - 1 AS last_other",
            "true AS sociable",
        )

    def _seats_of_outsiders(
        self, assignments: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Build tile assignments that cover all pairs in a block that could add a link.

        A pair is skipped if both are in the block's largest component or neither is core. Ordering
        tiles by the categories in `_COMPARISON_ROUNDS` makes each comparison range contiguous.
        """
        n_rows = assignments.count()
        with_roots = assignments.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        with_roots = checkpoint_table(
            with_roots.withColumn("root", F.coalesce("root", "doc_id")), n_rows
        )
        sizes = with_roots.groupBy("home", "root").count()
        largest = sizes.groupBy("home").agg(
            F.max(F.struct("count", "root"))["root"].alias("crowd")
        )
        category = F.expr("if(root = crowd, int(core), 3 - int(core))")
        categorized = with_roots.join(broadcast_if_small(largest), "home").withColumn(
            "circle", category
        )
        tile_counts = (
            self._tiles(F.col("circle") == i) for i in range(len(_COMPARISON_ROUNDS))
        )
        offsets = F.array(*itertools.accumulate(tile_counts, initial=F.lit(0))).alias(
            "borders"
        )
        first, last = (
            f"{array(bounds)}[circle]" for bounds in zip(*_COMPARISON_ROUNDS)
        )
        tile_assignments = categorized.join(
            broadcast_if_small(categorized.groupBy("home").agg(offsets)), "home"
        )
        tile_assignments = tile_assignments.selectExpr(
            *assignments.columns,
            "borders[circle]"
            " + pmod(xxhash64(doc_id), borders[circle + 1] - borders[circle]) AS tile",
            f"borders[{first}] AS first_other",
            f"borders[{last} + 1] - 1 AS last_other",
            "core AS sociable",
        ).filter("first_other <= last_other")
        return checkpoint_table(tile_assignments, n_rows)

    def _forest(self, docs: DataFrame, seats: DataFrame) -> DataFrame:
        """Return each linked document's link count, smallest neighbor and component root per cell.

        The rows also hold the cell's spanning forest, one `link` each. Unused links are zero-filled.
        """
        schema = f"node long, parent long, links long, partner long, link struct<{_LINK_SCHEMA}>"
        return checkpoint_table(
            map_stream(_cells(docs, seats), self._join_cells, schema)
        )

    def _links(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices and similarities for the matching pairs owned by the batch's cells."""
        cell_starts, cell_sizes = find_runs(
            *(batch[key].to_numpy() for key in _CELL_KEYS)
        )
        cells = counts_to_segment_ids(cell_sizes)
        words = split_words(batch["text"], lower=True)
        symbols, starts, counts = self._shingle_starts(words, words.numbers() + 1)
        shingles = [symbols[offset:][starts] for offset in range(self.shingle_words)]
        shingle_bitmaps, sizes = _build_membership_bitmaps(cells, counts, shingles)
        earlier_blocks = batch["earlier_homes"]
        block_bitmaps, _ = _build_membership_bitmaps(
            cells, earlier_blocks.value_lengths().to_numpy(), [earlier_blocks.flatten()]
        )

        # Within a tile, compare each row with later rows; across two, compare low tile with high.
        tile_starts, tile_sizes = find_runs(cells, batch["tile"].to_numpy())
        same_tile = batch["low_tile"].to_numpy() == batch["high_tile"].to_numpy()
        next_tile = np.repeat(tile_starts + tile_sizes, tile_sizes)
        first_candidate = np.where(same_tile, np.arange(len(batch)) + 1, next_tile)
        tree = SignatureTree(
            shingle_bitmaps, sizes, first_candidate, (cell_starts + cell_sizes)[cells]
        )

        for left, right in tree.candidates(self.percent):
            is_new_pair = count_common_bits(block_bitmaps, left, right) == 0
            left = left[is_new_pair]
            right = right[is_new_pair]
            overlap = count_common_bits(shingle_bitmaps, left, right)
            union = sizes[left] + sizes[right] - overlap
            is_match = 100 * overlap >= self.percent * union
            yield left[is_match], right[is_match], overlap[is_match] / union[is_match]

    def _join_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, _CELL_KEYS, "text"):
            ids = batch["doc_id"].to_numpy()
            copy_counts = batch["copies"].to_numpy()
            roots = np.arange(len(ids))
            degrees = np.zeros(len(ids), np.int64)
            min_neighbors = np.full(len(ids), ids.max())
            forest = []
            for left, right, similarity in self._links(batch):
                tree_edges = union_pairs(roots, left, right)
                endpoints = np.sort(
                    [ids[left[tree_edges]], ids[right[tree_edges]]], axis=0
                )
                forest += zip(*endpoints.tolist(), similarity[tree_edges].tolist())
                for src, dst in ((left, right), (right, left)):
                    np.add.at(degrees, src, copy_counts[dst])
                    np.minimum.at(min_neighbors, src, ids[dst])
            min_ids = ids.copy()
            np.minimum.at(min_ids, roots, ids)
            has_links = degrees > 0
            yield {
                "node": ids[has_links],
                "parent": min_ids[roots[has_links]],
                "links": degrees[has_links],
                "partner": min_neighbors[has_links],
                "link": forest + [(0, 0, 0.0)] * (has_links.sum() - len(forest)),
            }

    def _pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, _CELL_KEYS, "text"):
            ids = batch["doc_id"].to_numpy()
            for left, right, similarity in self._links(batch):
                left_ids, right_ids = np.sort([ids[left], ids[right]], axis=0)
                yield {
                    "left_id": left_ids,
                    "right_id": right_ids,
                    "similarity": similarity,
                }


def _cells(docs: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each text for every tile it is compared with, then partition and sort by cell.

    Two documents both flagged `sociable` in a block are not compared again in a later block.
    """
    assignment = F.struct("home", "tile", "first_other", "last_other", "sociable")
    by_doc = seats.groupBy("doc_id", "copies", "n_bytes").agg(
        F.collect_list(assignment).alias("route")
    )
    return (
        docs.join(by_doc, "doc_id")
        .selectExpr("*", "inline(route)")
        .selectExpr("*", "explode(sequence(first_other, last_other)) AS other_tile")
        .selectExpr(
            *("doc_id", "text", "copies", "n_bytes", "home", "tile"),
            "least(tile, other_tile) AS low_tile",
            "greatest(tile, other_tile) AS high_tile",
            "filter(route, other -> other.home < home AND other.sociable).home AS earlier_homes",
        )
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "tile", "n_bytes")
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _count_by_home(shared: SharedKeyOccurrences) -> Columns:
    keys = {
        "doc_id": shared.records["doc_id"].copy(),
        "commonness": np.frexp(shared.frequency)[1],
        "home": shared.leader,
    }
    counts = (
        pa.table(keys)
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return {name: counts[name] for name in keys} | {"shingles": counts["count_all"]}


def _build_membership_bitmaps(
    cells: np.ndarray, counts: np.ndarray, token_columns: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return an exact bitmap and size for each row's set of tokens, keyed by `token_columns`.

    Only tokens shared by at least two rows in a cell get a bit, and bits are reused across cells.
    """
    rows = counts_to_segment_ids(counts)
    tokens = factorize_rows(
        np.column_stack([cells[rows].astype(np.int32), *token_columns])
    )
    tokens, rows = np.divmod(
        _distinct(tokens * np.int64(len(cells)) + rows), len(cells)
    )
    sizes = np.bincount(rows, minlength=len(cells))
    _, doc_freq = find_runs(tokens)
    rows = rows[np.repeat(doc_freq > 1, doc_freq)]
    bits = counts_to_segment_ids(doc_freq[doc_freq > 1])
    cell_starts, cell_sizes = find_runs(cells[rows])
    bits -= np.repeat(bits[cell_starts], cell_sizes)
    width = SIGNATURE_WORDS * math.ceil(
        (bits.max(initial=0) + 1) / (64 * SIGNATURE_WORDS)
    )
    bitmaps = np.zeros(len(cells) * width, np.uint64)
    np.add.at(
        bitmaps,
        rows * width + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width), sizes
