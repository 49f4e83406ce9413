"""Approximate maximum inner product search (MIPS) using multi-index hashing.

Each vector is encoded as a learned binary code and split into substrings. Each substring has a hash
table, partitioned by value into cells. The search doubles the Hamming radius each round, routes
each query only to the cells with buckets it must probe, and reranks candidates on the original
float vectors. A query finishes once any vector that outscores its k-th result would have been
retrieved with high probability, so the more clustered the vectors, the less of the index is
scanned. Skewed cells are split, and at most k + 1 copies of a duplicate vector are searched.

Null vectors, zero vectors, vectors with null or non-finite components, and rows with a null
`vec_id` are dropped. Duplicate ids resolve to the greatest valid vector. Inner products require
equal dimensions, so each vector length is indexed separately. Ties are broken by the smaller id.
Other columns are ignored, and an empty index or query set produces an empty result.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array
from holdfast.llm.arrays import (
    binary_array,
    flatten_binary_array,
    list_array,
    counts_to_offsets,
    find_runs,
    spread,
)
from holdfast.llm.batches import Columns, map_cogroups, map_stream
from holdfast.llm.multi_index import CODE_BITS, Cell, Quantizer, Tables
from holdfast.llm.tables import sample_rows, checkpoint_table
from holdfast.operators.frames import union_all
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ranking import get_top_n_per_group
from holdfast.scratch import recorded_spools, release

MAX_LENGTHS = 32
_ENCODED_SCHEMA = "vec_id long, length int, code binary, cells array<long>, norm double, at_centre double"
_RESULTS_SCHEMA = (
    "vec_id long, n_cells long, n_codes long, ids array<long>, scores array<double>"
)
_VECTOR_DEDUP_KEYS = ["code", "xxhash64(embedding)"]
_CELL_KEYS = ["length", "cell"]
_PRODUCTS_PER_BATCH = 1 << 17


class _Space(NamedTuple):
    """The quantizer and hash table layout for vectors of one length."""

    quantizer: Quantizer
    tables: Tables


@dataclass(frozen=True)
class VectorIndex:
    """An index of encoded vectors (`entries`), cell sizes (`cells`) and per-length `spaces`."""

    entries: DataFrame
    cells: DataFrame
    spaces: dict[int, _Space]
    shard_bytes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_size: int = 5_000,
        shard_bytes: int = 4 << 20,
        seed: int = 42,
    ) -> "VectorIndex":
        """Index (`vec_id`, `embedding`) rows, fitting each rotation on `sample_size` of them.

        Each task holds about `shard_bytes` of a cell's vectors and the same amount of its queries.
        """
        valid_vectors = checkpoint_table(_filter_valid_vectors(vectors))
        spaces = {}
        length_counts = (
            valid_vectors.groupBy("length").count().limit(MAX_LENGTHS + 1).collect()
        )
        if len(length_counts) > MAX_LENGTHS:
            raise ValueError(
                f"The vectors have more than {MAX_LENGTHS} different lengths"
            )
        for length, count in length_counts:
            sample = sample_rows(
                valid_vectors.filter(F.col("length") == length),
                sample_size,
                seed,
                count,
            )
            quantizer = Quantizer.learn(_to_matrix(sample.toArrow()["embedding"]), seed)
            min_cells = math.ceil(count * _row_bytes(length) / shard_bytes)
            spaces[length] = _Space(quantizer, Tables.sized_for(count, min_cells))
        entries = checkpoint_table(_encode_vectors(valid_vectors, spaces, centred=True))
        release(valid_vectors)
        cell_sizes = (
            _explode_cells(entries).groupBy(_CELL_KEYS).agg(F.count("*").alias("size"))
        )
        return cls(entries, checkpoint_table(cell_sizes), spaces, shard_bytes)

    def search(self, queries: DataFrame, k: int, margin: float = 2.0) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and exact `score`.

        Queries use the same schema as indexed vectors and never match an entry with the same id.
        `margin` is in standard deviations of the Hamming distance; larger values improve recall
        but require more probes. An infinite margin reranks every vector.
        """
        results = self._finished(queries, k, margin).selectExpr(
            "*", "posexplode(ids) AS (place, id)"
        )
        return results.selectExpr(
            "vec_id AS query_id",
            "place + 1 AS rank",
            "id AS vec_id",
            "scores[place] AS score",
        )

    def effort(self, queries: DataFrame, k: int, margin: float = 2.0) -> DataFrame:
        """Return each query's final `radius` and its counts of cell probes and retrieved codes."""
        finished = self._finished(queries, k, margin)
        return finished.selectExpr("vec_id AS query_id", "radius", "n_cells", "n_codes")

    def recall(self, queries: DataFrame, k: int, margin: float = 2.0) -> float:
        """Return recall@k of `search` against brute force, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k, margin).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        exact = self.search(queries, k, math.inf)
        hits = exact.join(approximate, ["query_id", "vec_id"], "left").fillna(
            {"hit": 0}
        )
        return hits.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]

    def _finished(self, queries: DataFrame, k: int, margin: float) -> DataFrame:
        """Search each query out to its required radius. The output includes `_RESULTS_SCHEMA`."""
        entries = checkpoint_table(
            get_top_n_per_group(
                self.entries, _VECTOR_DEDUP_KEYS, ["vec_id"], k + 1, "copy"
            )
        )
        max_norms = entries.groupBy("length").agg(F.max("norm").alias("longest"))
        valid_queries = _filter_valid_vectors(queries).filter(
            F.col("length").isin(list(self.spaces))
        )
        queries = _encode_vectors(valid_queries, self.spaces, centred=False).join(
            F.broadcast(max_norms), "length"
        )
        queries = checkpoint_table(
            queries.withColumn("reach", F.expr("norm * longest")).drop("cells")
        )
        pending = queries.selectExpr(
            *("*", "0L AS n_cells", "0L AS n_codes", "array()::array<long> AS ids"),
            *("array()::array<double> AS scores", "-1 AS radius"),
            *(f"{CODE_BITS} AS needed", f"{CODE_BITS} AS within"),
        )
        finished = []
        max_radius = CODE_BITS if margin == math.inf else CODE_BITS // 8 - 1
        while not (finished and pending.isEmpty()):
            radius_updates = {
                "done": F.col("radius"),
                "radius": F.least("needed", F.lit(max_radius)),
            }
            pending = pending.withColumns(
                radius_updates | {"bar": F.get("scores", k - 1)}
            )
            with recorded_spools() as temp_tables:
                results = self._probe(entries, pending, k)
            state = pending.select(*queries.columns, "radius").join(results, "vec_id")
            state = checkpoint_table(state.withColumns(self._radii(k, margin)))
            release(*temp_tables)
            finished.append(state.filter("radius >= needed"))
            pending = state.filter("radius < needed")
            max_radius = 2 * max_radius + 1
        release(entries, queries)
        return union_all(finished)

    def _radii(self, k: int, margin: float) -> dict[str, Column]:
        """Return the required search radius (`needed`) and reranking distance limit (`within`).

        Both derive from the widest angle at which a vector could still outscore the k-th result.
        """
        cosine = F.try_divide(F.get("scores", k - 1) - F.col("at_centre"), "reach")
        bits = CODE_BITS * F.acos(F.least(cosine, F.lit(1.0))) / math.pi
        rerank_radius, required_radius = bits + margin * F.sqrt(
            bits * (1 - bits / CODE_BITS)
        ), F.lit(CODE_BITS)
        max_miss_prob = math.erfc(margin / math.sqrt(2)) / 2
        for length, (_, tables) in self.spaces.items():
            radii = [
                tables.radius_for(n / CODE_BITS, max_miss_prob)
                for n in range(CODE_BITS // 2 + 1)
            ]
            space_radius = F.get(F.expr(array(radii)), F.ceil(bits).cast("int"))
            required_radius = F.when(F.col("length") == length, space_radius).otherwise(
                required_radius
            )
        is_bounded = cosine.between(0, 2) & F.lit(margin < math.inf)
        return {
            name: F.least(F.when(is_bounded, F.ceil(radius)), F.lit(CODE_BITS)).cast(
                "int"
            )
            for name, radius in (("needed", required_radius), ("within", rerank_radius))
        }

    def _probe(self, entries: DataFrame, pending: DataFrame, k: int) -> DataFrame:
        """Probe steps in (`done`, `radius`] and return each query's updated `_RESULTS_SCHEMA` row."""
        requests = pending.select("vec_id", "length", "code", "done", "radius")
        probed_cells = (
            self._visits(requests)
            .groupBy(_CELL_KEYS)
            .count()
            .join(self.cells, _CELL_KEYS)
        )
        rows_per_shard = F.greatest(
            F.floor(self.shard_bytes / _row_bytes(F.col("length"))), F.lit(1)
        )
        splits = {
            "lanes": F.ceil(F.col("size") / rows_per_shard),
            "blocks": F.ceil(F.col("count") / rows_per_shard),
        }
        probed_cells = checkpoint_table(probed_cells.withColumns(splits))
        n_cells, n_tasks = probed_cells.selectExpr(
            "count(*)", "coalesce(sum(lanes * blocks), 1)"
        ).first()
        n_tasks = min(
            n_tasks, int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

        def salt_and_repartition(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = df.join(
                broadcast_if_small(probed_cells, n_cells), _CELL_KEYS
            ).selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
            )
            # Probing is compute-heavy for its data size, so Spark must not coalesce partitions.
            shard_key = F.xxhash64(*_CELL_KEYS, "lane", "block")
            return salted.withColumn("unit", shard_key).repartition(n_tasks, "unit")

        cell_queries = self._visits(
            pending.select(*requests.columns, "embedding", "within", "bar")
        )
        cell_entries = _explode_cells(entries).select(
            "vec_id", "embedding", "code", *_CELL_KEYS
        )
        sides = salt_and_repartition(
            cell_queries, "block", "lane"
        ), salt_and_repartition(cell_entries, "lane", "block")
        results = map_cogroups(
            *sides, ["unit"], functools.partial(_meet, self.spaces, k), _RESULTS_SCHEMA
        )
        by_query = results.union(pending.select(results.columns)).repartition("vec_id")
        merge = functools.partial(_merge_top_k, k)
        return map_stream(
            by_query.sortWithinPartitions("vec_id"), merge, _RESULTS_SCHEMA
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        schema = f"{queries.schema.toDDL()}, cell long"
        return map_stream(queries, functools.partial(_route, self.spaces), schema)


def _row_bytes(length: int | Column) -> int | Column:
    return 8 * length + 64


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    df = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return df.withColumn("length", F.size("embedding"))


def _explode_cells(entries: DataFrame) -> DataFrame:
    return entries.withColumn("cell", F.explode("cells"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def _codes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(
        flatten_binary_array(rows["code"].combine_chunks())[1], "<u8"
    ).reshape(len(rows), -1)


def _split_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for length in batch["length"].unique().to_pylist():
            yield length, pa.table(batch.filter(pc.equal(batch["length"], length)))


def _to_columns(rows: pa.Table) -> Columns:
    return {name: rows[name].combine_chunks() for name in rows.column_names}


def _encode_vectors(
    vectors: DataFrame, spaces: dict[int, _Space], centred: bool
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for length, rows in _split_by_length(batches):
            (quantizer, tables), embeddings = spaces[length], _to_matrix(
                rows["embedding"]
            )
            directions = embeddings - quantizer.centre * centred
            codes = quantizer.encode(directions)
            offsets = np.arange(len(rows) + 1)
            yield _to_columns(rows) | {
                "code": binary_array(offsets * codes[0].nbytes, codes.tobytes()),
                "cells": list_array(
                    offsets * tables.count, tables.cells_of(codes).ravel()
                ),
                "norm": np.linalg.norm(directions, axis=1),
                "at_centre": embeddings @ quantizer.centre,
            }

    return map_stream(
        vectors,
        encode,
        f"{_ENCODED_SCHEMA}, embedding {dict(vectors.dtypes)['embedding']}",
    )


def _route(
    spaces: dict[int, _Space], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for length, queries in _split_by_length(batches):
        radius_bounds = (queries[name].to_numpy() for name in ("done", "radius"))
        for rows, cells in spaces[length].tables.routes(
            _codes(queries), *radius_bounds
        ):
            yield _to_columns(queries.take(rows)) | {"cell": cells}


def _select_top_k(
    k: int, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -scores, query_idx))
    run_starts, sizes = find_runs(query_idx[order])
    top_k_idx = order[spread(run_starts, np.minimum(sizes, k))]
    return query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]


def _to_list_columns(
    n_queries: int, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> Columns:
    offsets = counts_to_offsets(np.bincount(query_idx, minlength=n_queries))
    return {"ids": list_array(offsets, ids), "scores": list_array(offsets, scores)}


def _meet(
    spaces: dict[int, _Space], k: int, visitors: pa.Table, hosts: pa.Table
) -> Columns:
    """Probe a cell shard (`hosts`) with a block of queries (`visitors`) and rerank the candidates."""
    query_ids, prev_radius, radius, rerank_radius = (
        visitors[name].to_numpy() for name in ("vec_id", "done", "radius", "within")
    )
    top_k = (query_ids[:0], query_ids[:0], np.zeros(0))
    n_codes = np.zeros(len(query_ids), np.int64)
    if len(hosts):
        length, cell_id = (hosts[name][0].as_py() for name in _CELL_KEYS)
        cell = Cell(spaces[length].tables, cell_id, _codes(hosts))
        ids = hosts["vec_id"].to_numpy()
        min_scores = visitors["bar"].fill_null(-math.inf).to_numpy()
        queries = _to_matrix(visitors["embedding"])
        vectors = _to_matrix(hosts["embedding"])
        for query_idx, row_idx in cell.probe(
            _codes(visitors), prev_radius, radius, rerank_radius, n_codes
        ):
            scores, chunk_size = np.empty(len(query_idx)), max(
                _PRODUCTS_PER_BATCH // length, 1
            )
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(query_idx), chunk_size)
            ):
                scores[chunk] = np.einsum(
                    "ij,ij->i", queries[query_idx[chunk]], vectors[row_idx[chunk]]
                )
            eligible = (scores >= min_scores[query_idx]) & (
                ids[row_idx] != query_ids[query_idx]
            )
            top_k = _select_top_k(
                k,
                *map(
                    np.append,
                    top_k,
                    (query_idx[eligible], ids[row_idx[eligible]], scores[eligible]),
                ),
            )
    stats = {
        "vec_id": query_ids,
        "n_cells": np.ones_like(query_ids),
        "n_codes": n_codes,
    }
    return stats | _to_list_columns(len(query_ids), *top_k)


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge sorted results into one row per query, carrying each batch's last query forward."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        run_starts, sizes = find_runs(batch["vec_id"].to_numpy())
        query_idx = np.repeat(np.arange(len(run_starts)), sizes)[
            batch["ids"].value_parent_indices()
        ]
        top_k = _select_top_k(
            k,
            query_idx,
            *(batch[name].flatten().to_numpy() for name in ("ids", "scores")),
        )
        stats = {
            name: np.add.reduceat(batch[name], run_starts)
            for name in ("n_cells", "n_codes")
        }
        merged = (
            {"vec_id": batch["vec_id"].take(run_starts)}
            | stats
            | _to_list_columns(len(run_starts), *top_k)
        )
        carryover = [pa.record_batch(merged, batch.schema)[-1:]]
        yield {name: values[:-1] for name, values in merged.items()}
    yield from map(_to_columns, map(pa.table, carryover))
