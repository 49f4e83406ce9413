"""Find keys, such as shingles, that occur in more than one document.

Most of a corpus is unique, so this single-shuffle prefilter saves the exact operators most of
their work. It has a false positive rate of about 1 in 4,000 and no false negatives.

Hot keys that would skew a group are salted by document to spread them across all groups. They are
detected by sampling, as in Spark's range partitioner. Salting only balances the load: every
occurrence in every document is still reported.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import find, mix, find_runs, stable_argsort
from holdfast.llm.batches import Columns, map_batches
from holdfast.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle

# Each hot key takes 16 bytes, which caps the broadcast at 32 MB.
MAX_HOT_KEYS = 1 << 21
_HOT_KEY_SAMPLE_HITS = 16
_NON_HOT_KEY = 1 << 31

# Maps a batch of documents to 64-bit keys and one record per key, with `doc_id` and a reserved `tag`.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class SharedKeyOccurrences(NamedTuple):
    """Occurrences of shared keys. `frequency` and `leader` are constant for a given key.

    The leader is the minimum hash of the documents containing the key, so keys with similar
    document sets usually have the same leader.
    """

    records: np.ndarray
    frequency: np.ndarray
    leader: np.ndarray


def _find_hot_keys(
    docs: DataFrame, extract_keys: KeyExtractor, shuffle: RecordShuffle
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys that fill at least about 1/16 of a group, and their leaders.

    The threshold is raised for corpora large enough to exceed `MAX_HOT_KEYS`.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> Columns:
        keys, records = extract_keys(batch)
        return {
            "key": keys.view(np.int64),
            "leader": mix(records["doc_id"]).view(np.int64),
        }

    min_frequency = max(
        shuffle.group_size // 16, shuffle.groups * shuffle.group_size // MAX_HOT_KEYS
    )
    sample_modulus = max(min_frequency // _HOT_KEY_SAMPLE_HITS, 1)
    sample_df = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    hot_keys_df = (
        map_batches(sample_df, extract_occurrences, "key long, leader long")
        .groupBy("key")
        .agg(F.count("*").alias("seen"), F.min("leader").alias("leader"))
        .filter(F.col("seen") >= _HOT_KEY_SAMPLE_HITS)
    )
    hot_keys = (
        hot_keys_df.select("key", "leader").limit(MAX_HOT_KEYS).toArrow().sort_by("key")
    )
    return hot_keys["key"].to_numpy(), hot_keys["leader"].to_numpy()


def map_shared_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    shuffle: RecordShuffle,
    map_fn: Callable[[SharedKeyOccurrences], Columns],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each group's shared-key occurrences, producing rows of `schema`."""
    hot_keys = docs.sparkSession.sparkContext.broadcast(
        _find_hot_keys(docs, extract_keys, shuffle)
    )

    def partition_batch(batch: pa.RecordBatch) -> Columns:
        keys, records = extract_keys(batch)
        records["tag"] = keys >> 33 | _NON_HOT_KEY
        hot_indices = find(hot_keys.value[0], keys.view(np.int64))
        is_hot = hot_indices >= 0
        records["tag"][is_hot] = hot_indices[is_hot]
        keys[is_hot] = mix(keys[is_hot] + mix(records["doc_id"][is_hot]))
        return shuffle.send(records, keys)

    def reduce_group(records: np.ndarray) -> Columns:
        records = records.take(stable_argsort(records["tag"]))
        starts, counts = find_runs(records["tag"])
        tags = records["tag"][starts]
        doc_ids = records["doc_id"].copy()
        is_hot = tags < _NON_HOT_KEY
        is_shared = is_hot | (
            np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(doc_ids, starts)
        )
        leader = np.minimum.reduceat(mix(doc_ids).view(np.int64), starts)
        leader[is_hot] = hot_keys.value[1][tags[is_hot]]
        frequency = np.where(is_hot, shuffle.group_size, counts)
        key_indices = np.repeat(np.flatnonzero(is_shared), counts[is_shared])
        return map_fn(
            SharedKeyOccurrences(
                records[np.repeat(is_shared, counts)],
                frequency[key_indices],
                leader[key_indices],
            )
        )

    return shuffle.reduce(
        map_batches(docs, partition_batch, PACKED_RECORDS_SCHEMA), reduce_group, schema
    )
