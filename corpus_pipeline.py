"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output, and the input directory containing
the `documents`, `labels` and `benchmark` tables. Stages preserve all input columns, including
extra ones; the last stage adds `epoch`, `shard` and `slot`, overwriting them if they exist.

Null or empty text is never flagged as toxic, duplicate or contaminated. Long texts and benchmark
items are not truncated. Rows with a null `doc_id` are filtered on their text, but are not compared
with other rows. Deduplication keeps one row per id, and the smallest id in each duplicate group.
A null source is treated as a separate source. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import Decontaminator
from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.mixing import Mixer, cyclic_weights, measure_text
from holdfast.llm.queries import SHARDS, SOURCE_WEIGHTS, read
from holdfast.llm.sharding import shuffle_into_shards
from holdfast.llm.tables import checkpoint_table
from holdfast.llm.toxicity import fit_severity
from holdfast.scratch import recorded_spools, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a severity model trained on the labelled input data."""
    model = fit_severity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), "toxic"
    )
    return model.remove_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return JaccardJoin().deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return Decontaminator().remove(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    metrics = measure_text()
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return Mixer().mix(docs, weights, metrics["size"], metrics["quality"])


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within it, keeping repeats of a document apart."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to shared storage as Parquet.

    After each checkpoint, the previous one and the stage's temporary tables are deleted.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with recorded_spools() as temp_tables:
            result = stage(spark, docs, sf_dir)
        previous_docs = docs
        docs = checkpoint_table(result)
        release(previous_docs, *temp_tables)
    return docs
