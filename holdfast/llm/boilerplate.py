"""Main-text extraction with a suffix array over each host's pages.

Each host's pages are concatenated into a token stream of words and element markers. Equal
substrings are adjacent in the stream's suffix array, which gives the number of distinct pages
containing each one. Blocks covered by repeated substrings are boilerplate, and the unique runs are
the main text. Repetition alone would miss the footer of a single-page host and remove quotations
from articles, so `unique_runs` combines it with signals from the markup.

1. Parse each page once, compress it, and shuffle by host. Large hosts are salted across several
   buckets (`lanes`).
2. Split the stream into size-limited chunks (`part`) and checkpoint them with their suffix array
   counts.
3. Sum the counts across chunks, including single occurrences. This runs in several passes
   (`waves`), each covering the suffixes that start with a subset of the tokens, so only that
   subset is on disk at a time.
4. Update each chunk with the totals that differ from its local counts, then evaluate its pages.

Each input row produces one output row regardless of its id, and a very long page gets its own
chunk. Null HTML is treated as empty. Pages with identical text count as one page, so duplicates
keep their text. A page whose URL has no host is evaluated on its markup alone. A block exactly at
a threshold counts as repeated. Other columns are ignored, and empty input gives an empty result.
"""

import functools
import itertools
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    range_coverage_mask,
    list_array,
    mix,
    counts_to_offsets,
    counts_to_segment_ids,
    find_runs,
    segment_sums,
    spread,
)
from holdfast.llm.batches import Columns, rebatch_by_size, map_cogroups, map_stream
from holdfast.llm.markup import Block, Element, Page, parse_page
from holdfast.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records
from holdfast.llm.suffix_array import SuffixArray, to_dense_symbols, append_separators
from holdfast.llm.tables import sample_rows, checkpoint_table, estimate_num_tasks, total
from holdfast.llm.unique_runs import HostStats, extract_main_text
from holdfast.llm.words import phrase_fingerprints, split_words
from holdfast.operators.frames import union_all
from holdfast.operators.joins import broadcast_if_small

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_PARSED_SCHEMA = "page_id long, url string, markup long, host string, digest long, copy int, page binary"
_ROW_ORDER = ("page_id", "url", "markup")
_OCCURRENCE_DTYPE = np.dtype(
    [("substring", "u8"), ("place", "u4"), ("count", "u4"), ("part", "i8")]
)
_PARTS_SCHEMA = "stream binary, entries binary, sightings long"
_TOTALS_SCHEMA = "part long, places array<int>, counts array<long>"
# Added to each page's size, so that chunks are limited by page count as well as by bytes.
_PAGE_BYTES = 20_000
_PARTS_PER_TASK = 8
_PRIMER_PAGES, _PRIMER_BYTES = 100, 1 << 18


def _serialize(value: Any) -> bytes:
    return zstandard.compress(pickle.dumps(value), level=6)


def _deserialize(data: bytes) -> Any:
    return pickle.loads(zstandard.decompress(data))


def _build_zstd_dictionary(primer: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(
        primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )


class _PageMetadata(NamedTuple):
    """The identifiers and structure of a page in a chunk, excluding its block texts."""

    page_id: int | None
    url: str | None
    blocks: list[tuple]
    elements: list[tuple]


class _Blocks(NamedTuple):
    """A chunk's blocks, with two `marks` per block and each page's block offset and host hash."""

    texts: pa.Array
    marks: np.ndarray
    offsets: np.ndarray
    hosts: np.ndarray


class _TokenStream:
    """Pages as one token stream: words, markers around each block, a separator after each page.

    Short blocks are padded to the substring length with their closing marker. Tokens are salted
    with the host, so different hosts share no substrings. Count arrays have two extra slots per
    host after the token positions, holding its page count and word count.
    """

    def __init__(self, blocks: _Blocks, length: int) -> None:
        self._length = length
        self.block_offsets = blocks.offsets
        self.words = split_words(blocks.texts)
        sizes = self.words.counts
        end_marker_counts = np.maximum(length - 1 - sizes, 1)
        self._openings = counts_to_offsets(1 + sizes + end_marker_counts)
        self._words_at = spread(self._openings[:-1] + 1, sizes)
        tokens = np.repeat(
            blocks.marks, np.column_stack([1 + sizes, end_marker_counts]).ravel()
        )
        tokens[self._words_at] = self.words.fingerprints().view(np.int64)
        offsets = self._openings[self.block_offsets]
        self.host, self._salts = pd.factorize(blocks.hosts)
        tokens += np.repeat(blocks.hosts, np.diff(offsets))
        self.tokens, self._page_offsets = append_separators(tokens, offsets)

    def sightings(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages in `page_mask` that contain each substring, then append host totals.

        Each count is stored at one occurrence of its substring; other token positions hold -1.
        """
        page_idx = counts_to_segment_ids(np.diff(self._page_offsets))
        in_bounds = (
            np.arange(len(page_idx)) + self._length < self._page_offsets[1:][page_idx]
        )
        suffixes = SuffixArray(to_dense_symbols(self.tokens), self._length)
        keys = np.sort((suffixes.rank * len(page_mask) + page_idx)[in_bounds])
        ranks, page_idx = np.divmod(keys[find_runs(keys)[0]], len(page_mask))
        starts, sizes = find_runs(ranks)
        counts = np.full(len(self.tokens), -1, np.int32)
        counts[suffixes.order[ranks[starts]]] = segment_sums(
            page_mask[page_idx], counts_to_offsets(sizes)
        )
        word_counts = np.diff(self.words.offsets[self.block_offsets])
        host_totals = np.column_stack(
            [np.bincount(self.host, page_mask * n) for n in (1, word_counts)]
        )
        return np.append(counts, host_totals.astype(np.int32))

    def substrings(self, positions: np.ndarray) -> np.ndarray:
        """Return fingerprints, consistent across chunks, for `positions` in ascending order."""
        starts, host_slots = np.split(
            positions, [positions.searchsorted(len(self.tokens))]
        )
        host_hashes = mix((self._salts[:, None] ^ [0, 1]).ravel())[
            host_slots - len(self.tokens)
        ]
        phrase_hashes = phrase_fingerprints(
            self.tokens.view(np.uint64), starts, self._length
        )
        return np.append(phrase_hashes, host_hashes)

    def pages_with(self, counts: np.ndarray) -> np.ndarray:
        """Propagate page counts from `sightings` to every position; 1 may be reported as 0."""
        counts = counts[: len(self.tokens)].copy()
        repeated = np.flatnonzero(counts > 1)
        missing = np.flatnonzero(counts[: max(len(counts) - self._length, 0)] < 0)
        matches = pd.Index(self.substrings(repeated)).get_indexer(
            self.substrings(missing)
        )
        counts[missing] = np.append(counts[repeated], 0)[matches]
        return counts

    def cover(
        self, page_counts: np.ndarray, min_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each block's words covered by substrings that reach their page's `min_counts`.

        Also return whether other pages have those words in the same structural position, indicated
        by such a substring spanning one of the block's markers and the adjacent word.
        """
        starts = np.flatnonzero(
            page_counts >= np.repeat(min_counts, np.diff(self._page_offsets))
        )
        covered, spans_next = (
            np.delete(
                range_coverage_mask(len(self.tokens), starts, starts + n),
                self._page_offsets[1:] - 1,
            )
            for n in (self._length, self._length - 1)
        )
        block_starts = self._openings[:-1]
        same_position = (
            spans_next[block_starts] | spans_next[block_starts + self.words.counts]
        )
        return segment_sums(covered[self._words_at], self.words.offsets), same_position


# Maps a page, its host stats and per-block word counts (all, repeated, template) to a column value.
_PageEvaluator = Callable[[Page, HostStats, list[list[int]]], Any]


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text of pages (`page_id`, `url`, `html`).

    A block is repeated if at least `min_cover` of its words are covered by substrings of length
    `min_tokens` found on at least `min_pages` distinct pages of the host. It is part of the
    template if `template_share` of the host's pages have it in the same position, regardless of
    host size. `part_bytes` sets the approximate size of the pages in one suffix array, and `waves`
    sets the number of passes used to sum occurrences; neither affects the result.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    min_pages: int = 2
    template_share: float = 0.75
    part_bytes: int = 8 << 20
    waves: int = 5

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each page's `page_id`, `url`, and `text` (retained blocks joined by a space)."""

        def extract_text(
            page: Page, host_stats: HostStats, counts: list[list[int]]
        ) -> str:
            levels = [
                sum(n >= self.min_cover * size for n in covered)
                for size, *covered in counts
            ]
            return extract_main_text(
                page, [size for size, *_ in counts], levels, host_stats
            )

        return self._judge(pages, extract_text, "text", "string")

    def repetition(self, pages: DataFrame) -> DataFrame:
        """Return each page's `blocks` with their total, repeated and template word counts."""

        def get_block_stats(
            page: Page, _: HostStats, word_counts: list[list[int]]
        ) -> list[tuple]:
            return [
                (block.text, *counts) for block, counts in zip(page.blocks, word_counts)
            ]

        output_type = (
            "array<struct<text string, n_words long, n_repeated long, n_template long>>"
        )
        return self._judge(pages, get_block_stats, "blocks", output_type)

    def _judge(
        self,
        pages: DataFrame,
        evaluator: _PageEvaluator,
        output_col: str,
        output_type: str,
    ) -> DataFrame:
        primer = _build_dictionary_content(pages)
        build_chunks = functools.partial(self._parts, primer)
        chunks = map_stream(self._by_host(pages, primer), build_chunks, _PARTS_SCHEMA)
        chunks = checkpoint_table(
            chunks.withColumn("part", F.monotonically_increasing_id())
        )
        records_per_pass = total(chunks, "sightings") // self.waves
        shuffle = RecordShuffle(pages.sparkSession, _OCCURRENCE_DTYPE, records_per_pass)

        def aggregate_counts(pass_idx: int) -> DataFrame:
            emit_counts = functools.partial(self._send, shuffle, pass_idx)
            packed = map_stream(
                chunks.select("part", "stream"), emit_counts, PACKED_RECORDS_SCHEMA
            )
            return checkpoint_table(
                shuffle.reduce(packed, _sum_occurrences, _TOTALS_SCHEMA)
            )

        def evaluate_chunk(chunk: pa.Table, totals: pa.Table) -> Columns:
            (blocks, counts), entries = (
                _deserialize(chunk[col][0].as_py()) for col in ("stream", "entries")
            )
            counts = counts.astype(np.int64)
            counts[pc.list_flatten(totals["places"])] = pc.list_flatten(
                totals["counts"]
            )
            return {
                "page_id": [entry.page_id for entry in entries],
                "url": [entry.url for entry in entries],
                output_col: list(
                    itertools.starmap(
                        evaluator, self._evidence(entries, blocks, counts)
                    )
                ),
            }

        totals = union_all(map(aggregate_counts, range(self.waves)))
        num_tasks = estimate_num_tasks(chunks, chunks.count(), _PARTS_PER_TASK)
        copartitioned = (df.repartition(num_tasks, "part") for df in (chunks, totals))
        schema = f"page_id long, url string, {output_col} {output_type}"
        return map_cogroups(*copartitioned, ["part"], evaluate_chunk, schema)

    def _by_host(self, pages: DataFrame, primer: bytes) -> DataFrame:
        """Parse the pages, then partition and sort them by host and text digest.

        Only a task's first copy of a text goes to that text's bucket. Further duplicates are
        spread across buckets to avoid skew.
        """
        url = F.col("url").cast("string")
        pages = pages.select(
            F.col("page_id").cast("long"),
            url,
            F.xxhash64(_html()).alias("markup"),
            F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1)).alias(
                "host"
            ),
            _html().alias("html"),
        )
        estimated_chunks = F.sum(F.length("html") + _PAGE_BYTES) / self.part_bytes
        host_sizes = checkpoint_table(
            pages.groupBy("host").agg(estimated_chunks.alias("parts"))
        )
        large_hosts = host_sizes.where("parts > 1").selectExpr(
            "host", "ceil(parts) AS lanes"
        )
        num_tasks = estimate_num_tasks(
            pages, total(host_sizes, "parts"), _PARTS_PER_TASK
        )
        parse = functools.partial(_parse, primer)
        return (
            map_stream(pages.sortWithinPartitions(*_ROW_ORDER), parse, _PARSED_SCHEMA)
            .join(broadcast_if_small(large_hosts, large_hosts.count()), "host", "left")
            .repartition(
                num_tasks, "host", F.expr("pmod(xxhash64(digest, copy), lanes)")
            )
            .sortWithinPartitions("host", "digest", "copy", *_ROW_ORDER)
        )

    def _parts(
        self, primer: bytes, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        decompress = zstandard.ZstdDecompressor(
            _build_zstd_dictionary(primer)
        ).decompress
        rows, chunk_bytes, previous_key = [], 0, None
        for row in (
            row
            for batch in rebatch_by_size(batches, "page")
            for row in batch.to_pylist()
        ):
            row["page"], dedup_key = decompress(row["page"]), (
                row["host"],
                row["digest"],
            )
            row["counted"] = (
                bool(row["host"]) and not row["copy"] and dedup_key != previous_key
            )
            if rows and chunk_bytes + len(row["page"]) + _PAGE_BYTES > self.part_bytes:
                yield self._part(rows)
                rows, chunk_bytes = [], 0
            rows.append(row)
            chunk_bytes = chunk_bytes + len(row["page"]) + _PAGE_BYTES
            previous_key = dedup_key
        if rows:
            yield self._part(rows)

    def _part(self, rows: list[dict]) -> Columns:
        texts, markers, entries = [], [], []
        for row in rows:
            page_texts, blocks, elements = pickle.loads(row["page"])
            texts += page_texts
            entries.append(_PageMetadata(row["page_id"], row["url"], blocks, elements))
            kinds = [kind for _, _, kind, _, _ in elements]
            for element, _, before, after in blocks:
                markers += (
                    2 * (kinds[element] + before),
                    2 * (kinds[element] + after) + 1,
                )
        blocks = _Blocks(
            pa.array(texts, pa.string()),
            np.array(markers, np.int64),
            counts_to_offsets([len(entry.blocks) for entry in entries]),
            np.array([_digest(row["host"]) for row in rows]),
        )
        page_mask = np.array([row["counted"] for row in rows])
        counts = _TokenStream(blocks, self.min_tokens).sightings(page_mask)
        return {
            "stream": [_serialize((blocks, counts))],
            "entries": [_serialize(entries)],
            "sightings": [np.count_nonzero(counts >= 0)],
        }

    def _send(
        self, shuffle: RecordShuffle, pass_idx: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for row in (
            row
            for batch in rebatch_by_size(batches, "stream")
            for row in batch.to_pylist()
        ):
            blocks, counts = _deserialize(row["stream"])
            stream = _TokenStream(blocks, self.min_tokens)
            pass_indices = np.pad(
                stream.tokens % self.waves, (0, len(counts) - len(stream.tokens))
            )
            positions = np.flatnonzero((counts >= 0) & (pass_indices == pass_idx))
            fingerprints = stream.substrings(positions)
            fields = {
                "place": positions,
                "count": counts[positions],
                "part": row["part"],
            }
            yield shuffle.send(
                make_records(_OCCURRENCE_DTYPE, substring=fingerprints, **fields),
                fingerprints,
            )

    def _evidence(
        self, entries: list[_PageMetadata], blocks: _Blocks, counts: np.ndarray
    ) -> Iterator[tuple[Page, HostStats, list[list[int]]]]:
        stream = _TokenStream(blocks, self.min_tokens)
        texts = blocks.texts.to_pylist()
        host_pages, host_words = (
            counts[len(stream.tokens) :].reshape(-1, 2)[stream.host].T
        )
        page_counts = stream.pages_with(counts)
        (repeated, _), (frequent, same_position) = (
            stream.cover(page_counts, np.maximum(fraction * host_pages, self.min_pages))
            for fraction in (0, self.template_share)
        )
        word_counts = np.column_stack(
            [stream.words.counts, repeated, frequent * same_position]
        ).tolist()
        host_stats = map(
            HostStats,
            host_pages.tolist(),
            (host_words / np.maximum(host_pages, 1)).tolist(),
        )
        for entry, stats, start in zip(entries, host_stats, stream.block_offsets):
            page_blocks = [
                Block(texts[i], *fields) for i, fields in enumerate(entry.blocks, start)
            ]
            page = Page(page_blocks, list(map(Element._make, entry.elements)))
            yield page, stats, word_counts[start : start + len(page_blocks)]


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _html() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")


def _parse_to_tuples(html: bytes) -> tuple[list[str], list[tuple], list[tuple]]:
    """Parse HTML into block texts, the remaining block fields, and elements."""
    blocks, elements = parse_page(html.decode(errors="replace"))
    texts = [block.text for block in blocks]
    return texts, [block[1:] for block in blocks], list(map(tuple, elements))


def _build_dictionary_content(pages: DataFrame) -> bytes:
    """Build zstd dictionary content (`primer`) from the parsed prefixes of sampled pages.

    Individual pages compress much better with this dictionary.
    """
    prefixes = pages.select(
        "url", F.substring(_html(), 1, _PRIMER_BYTES // 4).alias("html")
    )
    sample = sample_rows(prefixes, _PRIMER_PAGES).collect()
    return b"".join(pickle.dumps(_parse_to_tuples(row.html)) for row in sample)[
        :_PRIMER_BYTES
    ]


def _parse(primer: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Parse and compress each page, adding its text digest and duplicate index in the partition."""
    compress = zstandard.ZstdCompressor(
        dict_data=_build_zstd_dictionary(primer)
    ).compress
    duplicate_counts: dict[int, int] = {}
    for batch in rebatch_by_size(batches, "html"):
        columns = {"digest": [], "copy": [], "page": []}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = _parse_to_tuples(html)
            digest = _digest("\n".join([host, *page[0]]))
            duplicate_counts[digest] = duplicate_counts.get(digest, -1) + 1
            columns["digest"].append(digest)
            columns["copy"].append(duplicate_counts[digest])
            columns["page"].append(compress(pickle.dumps(page)))
        yield columns | {name: batch[name] for name in (*_ROW_ORDER, "host")}


def _sum_occurrences(sightings: np.ndarray) -> Columns:
    """Sum counts by substring and return, per chunk, the totals that exceed its local counts."""
    substring_ids = pd.factorize(sightings["substring"].copy())[0]
    totals = np.bincount(substring_ids, sightings["count"]).astype(np.int64)[
        substring_ids
    ]
    changed = np.flatnonzero(totals > sightings["count"])
    changed = changed[
        np.lexsort((sightings["place"][changed], sightings["part"][changed]))
    ]
    starts, sizes = find_runs(sightings["part"][changed])
    return {
        "part": sightings["part"][changed[starts]],
        "places": list_array(
            counts_to_offsets(sizes), sightings["place"][changed].astype(np.int32)
        ),
        "counts": list_array(counts_to_offsets(sizes), totals[changed]),
    }
