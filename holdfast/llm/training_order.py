"""Token shards that already lie in training order, for sequential and resumable reads.

The documents, in order and each followed by an end mark, form one stream of tokens, which is
cut into sequences of one length. A keyed Feistel permutation gives every sequence its global slot.
Each shard is a range of slots, so slot s lies at a known offset of a known file, and a trainer
resumes from nothing but the number of sequences that it has seen.

No token is dropped: the last sequence is padded with end marks. A null or empty text is just its
end mark. Every row is written, repeated ones too; null ids come first, and rows that share an id
are ordered by a hash of their text. Other columns are ignored. An empty table writes no shard.
The bytes do not depend on how the input is partitioned.
"""

import functools
import itertools
import math
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    binary_array,
    flatten_binary_array,
    list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    spread,
)
from holdfast.llm.batches import (
    BATCH_BYTES,
    Columns,
    rebatch_by_size,
    map_batches,
    map_stream,
)
from holdfast.llm.feistel import FeistelPermutation
from holdfast.llm.tables import select_id_and_text, releasing_shuffles, checkpoint_table
from holdfast.llm.vocabulary import BatchEncoder, Vocabulary
from holdfast.operators.frames import union_all
from holdfast.sources.store import Store

_ENCODED_SCHEMA = "part int, offset long, n_tokens long, crc32 long, place long, doc_id long, tokens binary"
_PIECES_SCHEMA = (
    "shard int, slot long, sequence long, at int, doc_id long, tokens binary"
)
_INDEX_SCHEMA = (
    "slot long, shard int, byte_offset long, sequence long, n_tokens int, crc32 long,"
    " doc_ids array<long>"
)


@dataclass(frozen=True)
class Layout:
    """The metadata needed to read the shards, stored in the output folder as `_layout.json`."""

    sequence_length: int
    sequences_per_shard: int
    key: int
    token_type: str
    end_of_text: int
    n_tokens: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        """The size of one token in bytes."""
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes


def shard_name(shard: int) -> str:
    """Return a shard's file name, relative to the output folder."""
    return f"shard-{shard:06d}.bin"


def write_training_order(
    docs: DataFrame,
    store: Store,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 42,
    waves: int = 4,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write the shards into the store's folder and return their index, one row per slot.

    The index has each slot's `shard` and `byte_offset`, its `sequence` number in the stream, its
    `n_tokens` before padding, the `crc32` of its bytes, and the `doc_ids` it contains.

    Documents are sorted by the `order_by` columns. For a data mix with repeated documents, use
    columns that spread them out, such as its `shard` and `slot`; sorting by id makes them adjacent.

    Shards are written in `waves` passes, so only a fraction of the tokens is shuffled at a time.
    An interrupted run resumes after its last completed wave; resuming with different input or
    settings raises `ValueError`. Tasks write the files directly, so the folder must be accessible
    through an Arrow filesystem.
    """
    tokenize = functools.partial(
        _tokenize_partition, docs.sparkSession.sparkContext.broadcast(vocabulary)
    )
    sort_keys = ("place", "doc_id", F.xxhash64("text"))
    keyed_docs = select_id_and_text(docs, F.struct(*order_by).alias("place"))
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encoded = checkpoint_table(
        map_stream(
            sorted_docs.withColumn("place", F.xxhash64("place")),
            tokenize,
            _ENCODED_SCHEMA,
        )
    )

    checksum = F.sum(F.xxhash64("place", "doc_id", "crc32").cast("decimal(38)"))
    partition_stats = sorted(
        encoded.groupBy("part").agg(F.sum("n_tokens"), checksum).collect()
    )
    *starts, n_tokens = counts_to_offsets(
        [size for _, size, _ in partition_stats]
    ).tolist()
    first_token = {
        partition_id: start
        for (partition_id, _, _), start in zip(partition_stats, starts)
    }
    token_format = vocabulary.token_type, vocabulary.end_of_text
    layout = Layout(sequence_length, sequences_per_shard, key, *token_format, n_tokens)
    run_metadata = {
        "checksum": sum(int(checksum) for _, _, checksum in partition_stats),
        "waves": waves,
    }
    for name, record in (("layout", asdict(layout)), ("run", run_metadata)):
        if store.remember(name, record) != record:
            raise ValueError(
                f"{store.folder} was started with other documents or settings"
            )

    def write_wave(shards: range) -> DataFrame:
        split_batch = functools.partial(
            _split_into_sequences, layout, first_token, shards
        )
        chunks = map_batches(encoded, split_batch, _PIECES_SCHEMA, "tokens")
        by_shard = chunks.repartitionById(max(len(shards), 1), "shard")
        sorted_chunks = by_shard.sortWithinPartitions("slot", "at")
        index = map_stream(
            sorted_chunks,
            functools.partial(_write_shards, layout, store.folder.uri()),
            _INDEX_SCHEMA,
        )
        with releasing_shuffles(docs.sparkSession):
            return store.table(f"index-{shards.start:06d}", index)

    wave_size = max(math.ceil(layout.n_shards / waves), 1)
    shards = range(layout.n_shards)
    wave_starts = range(0, max(layout.n_shards, 1), wave_size)
    return union_all(
        write_wave(shards[wave_start : wave_start + wave_size])
        for wave_start in wave_starts
    )


def read_training_order(store: Store, first_slot: int = 0) -> DataFrame:
    """Read each `slot` and its `tokens` from `first_slot` onwards, without reading earlier bytes."""
    layout = Layout(**(store.folder / "_layout.json").read_json())
    uri = store.folder.uri()
    slots_per_shard = layout.sequences_per_shard

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, folder = _resolve_filesystem(uri)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot = min(max(first_slot, shard * slots_per_shard), layout.n_sequences)
            with fs.open_input_file(f"{folder}/{shard_name(shard)}") as file:
                file.seek((slot - shard * slots_per_shard) * layout.stride)
                while data := file.read(
                    math.ceil(BATCH_BYTES / layout.stride) * layout.stride
                ):
                    slot_offsets = np.arange(len(data) // layout.stride + 1)
                    tokens = np.frombuffer(data, layout.token_type).astype(np.int32)
                    sequences = list_array(
                        slot_offsets * layout.sequence_length, tokens
                    )
                    yield {"slot": slot + slot_offsets[:-1], "tokens": sequences}
                    slot += len(sequences)

    shards = store.spark.range(first_slot // slots_per_shard, layout.n_shards)
    return map_stream(shards, read_shards, "slot long, tokens array<int>")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _tokenize_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's tokens and their offset from the start of the partition."""
    encoder = BatchEncoder(shared.value)
    batch_offset = 0
    # Larger batches have a higher proportion of duplicate words.
    for batch in rebatch_by_size(batches, "text", scale=6):
        tokens, offsets = encoder.encode(batch["text"])
        yield {
            "part": np.full(len(batch), TaskContext.get().partitionId()),
            "offset": batch_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(tokens, offsets[1:-1])
            ],
            "place": batch["place"],
            "doc_id": batch["doc_id"],
            "tokens": binary_array(offsets * tokens.itemsize, tokens),
        }
        batch_offset += len(tokens)


def _split_into_sequences(
    layout: Layout, first_token: dict[int, int], shards: range, batch: pa.RecordBatch
) -> Columns:
    """Split documents at sequence boundaries and keep the chunks that belong to `shards`."""
    length = layout.sequence_length
    doc_starts = batch["offset"].to_numpy() + [
        first_token[partition_id] for partition_id in batch["part"].to_pylist()
    ]
    n_chunks = (
        (doc_starts + batch["n_tokens"].to_numpy() - 1) // length
        - doc_starts // length
        + 1
    )
    doc_idx = counts_to_segment_ids(n_chunks)
    sequence = spread(doc_starts // length, n_chunks)
    chunk_starts = np.maximum(sequence * length, doc_starts[doc_idx])
    offsets, data = flatten_binary_array(batch["tokens"])
    chunk_offsets = np.append(
        offsets[doc_idx] + (chunk_starts - doc_starts[doc_idx]) * layout.token_bytes,
        len(data),
    )
    slot = FeistelPermutation(layout.n_sequences, layout.key).forward(sequence)
    shard = slot // layout.sequences_per_shard
    selected_idx = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
    return {
        "shard": shard[selected_idx],
        "slot": slot[selected_idx],
        "sequence": sequence[selected_idx],
        "at": chunk_starts[selected_idx] % length,
        "doc_id": batch["doc_id"].take(doc_idx[selected_idx]),
        "tokens": binary_array(chunk_offsets, data).take(selected_idx),
    }


def _write_shards(
    layout: Layout, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Stream sorted chunks into their shard files and yield each shard's index.

    Each shard is written to a temporary file and renamed once complete. Task retries are
    idempotent because they write the same bytes.
    """
    fs, folder = _resolve_filesystem(uri)
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.token_type
    ).tobytes()
    chunks = (
        chunk
        for batch in rebatch_by_size(batches, "tokens")
        for chunk in batch.to_pylist()
    )
    for shard, shard_group in itertools.groupby(chunks, itemgetter("shard")):
        index = []
        temp_path = f"{folder}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as file:
            for slot, slot_group in itertools.groupby(shard_group, itemgetter("slot")):
                slot_chunks = list(slot_group)
                data = b"".join(chunk["tokens"] for chunk in slot_chunks)
                padded = data + padding[len(data) :]
                file.write(padded)
                index.append(
                    {
                        "slot": slot,
                        "shard": shard,
                        "byte_offset": len(index) * len(padded),
                        "sequence": slot_chunks[0]["sequence"],
                        "n_tokens": len(data) // layout.token_bytes,
                        "crc32": zlib.crc32(padded),
                        "doc_ids": [chunk["doc_id"] for chunk in slot_chunks],
                    }
                )
        fs.move(temp_path, f"{folder}/{shard_name(shard)}")
        yield {name: [row[name] for row in index] for name in index[0]}
