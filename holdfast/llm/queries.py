"""Queries that run each corpus operator with production settings, given a session and input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.boilerplate import MainTextExtractor
from holdfast.llm.clustering import Clustering
from holdfast.llm.decontamination import Decontaminator
from holdfast.llm.filter_audit import QualityFilters
from holdfast.llm.identifiers import KINDS
from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.language_model import fit_language_model
from holdfast.llm.mixing import Mixer, cyclic_weights, measure_text
from holdfast.llm.neighbours import VectorIndex
from holdfast.llm.personal_data import PersonalDataFinder
from holdfast.llm.sharding import assign_shards, compute_shard
from holdfast.llm.substrings import RepeatRemover
from holdfast.llm.tables import checkpoint_table
from holdfast.llm.toxicity import fit_severity
from holdfast.llm.training_order import write_training_order
from holdfast.llm.vocabulary import Vocabulary
from holdfast.sources.store import Store

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated_df = RepeatRemover().remove(read(spark, folder, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def training_sequences(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    ranks_file: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order, and return the index of the slots."""
    docs = read(spark, folder, "documents")
    return write_training_order(
        docs, Store(spark, output_dir), Vocabulary.load(ranks_file)
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = MainTextExtractor().extract(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    docs = read(spark, folder, "documents")
    benchmark = read(spark, folder, "benchmark")
    report = Decontaminator().report(docs, benchmark)
    return report.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the `toxic` label grades."""
    docs = read(spark, folder, "documents")
    return fit_severity(docs, read(spark, folder, "labels"), "toxic").score(docs)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under a model trained with a 20% holdout."""
    docs = read(spark, folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 = 1 AS held_out")
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    docs = read(spark, folder, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    sharded_df = assign_shards(checkpoint_table(docs), SHARDS)
    return sharded_df.withColumn("grown_shard", compute_shard("doc_id", SHARDS + 1))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read(spark, folder, "documents")
    metrics_df = docs.select("doc_id", "source", measure_text().alias("measures"))
    metrics_df = checkpoint_table(metrics_df.select("doc_id", "source", "measures.*"))
    weights = cyclic_weights(metrics_df, SOURCE_WEIGHTS)
    plan = Mixer().plan(metrics_df, weights, F.col("size"), F.col("quality"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and one verified match within it."""
    return JaccardJoin().memberships(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report removals per language and step for all 120 orderings of the five quality filters."""
    return QualityFilters().audit(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    )


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster, distance and inertia after three exact k-means rounds (k=16)."""
    vectors = read(spark, folder, "embeddings")
    report = Clustering.fit(vectors).report(vectors)
    return report.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop(
        "centroid"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read(spark, folder, "documents")
    spans_df = PersonalDataFinder.fit(docs).find(docs)

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return spans_df.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_added",
    )
