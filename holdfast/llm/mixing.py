"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many complete epochs as fit. For the
remainder, documents are assigned exponential keys divided by their quality and selected in key
order until the running word count is closest to the budget. Documents are never truncated, so a
source deviates from its budget by at most half a document.

Running totals are range-partitioned, so no task holds an entire source. They produce one cutoff
key per source, which is joined back to the documents to avoid sorting the texts.

A null source is treated as a regular source. A null or negative size counts as 0. Documents with
null, NaN or non-positive quality are sampled last. Keys are hash-based, so sampling is
deterministic; rows with the same id (including null), size and quality are selected or dropped
together. Input columns are preserved unless an added column has the same name and replaces them.
Empty input produces empty output.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import segment_sums
from holdfast.llm.batches import Columns, make_text_udf
from holdfast.llm.tables import checkpoint_table, total
from holdfast.llm.words import split_words
from holdfast.operators.joins import broadcast_if_small, join_null_safe
from holdfast.operators.ranking import with_running_totals

_MIN_QUALITY = 1e-100
_NON_LETTER_BYTES = list((string.punctuation + string.digits).encode())


def measure_text(text_col: str = "text") -> Column:
    """Return a struct of word count (`size`) and heuristic `quality`, for unscored corpora.

    Quality is the fraction of words that start with a letter and differ from the previous word.
    It is low for tables of symbols or numbers and for text with consecutively repeated words.
    """

    def measure(texts: pa.Array) -> Columns:
        words = split_words(texts)
        hashes = words.fingerprints()
        differs_from_prev = hashes != np.roll(hashes, 1)
        differs_from_prev[words.offsets[:-1][words.counts > 0]] = True
        prose_counts = segment_sums(
            differs_from_prev & ~np.isin(words.initials(1), _NON_LETTER_BYTES),
            words.offsets,
        )
        return {
            "size": words.counts,
            "quality": prose_counts / np.maximum(words.counts, 1),
        }

    return make_text_udf(measure, "size long, quality double")(
        F.col(text_col).cast("string")
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = checkpoint_table(docs.select(F.col("source").cast("string")).distinct())
    unit_counts = sources.selectExpr("source", "source IS NULL AS unnamed", "1 AS n")
    numbered = with_running_totals(
        unit_counts, [], ["unnamed", "source"], ["n"], sources.count()
    )
    pattern_idx = ((F.col("n_so_far") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", F.lit([float(w) for w in pattern])[pattern_idx].alias("weight")
    )


@dataclass(frozen=True)
class Mixer:
    """Resamples a corpus to `budget_share` times its size, capping each source at `max_epochs`."""

    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def plan(
        self, docs: DataFrame, weights: DataFrame, size: Column, quality: Column
    ) -> DataFrame:
        """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

        `docs` requires `doc_id` and `source`; `weights` requires `source` and `weight`. Sources
        without a positive weight are excluded from the mix, and duplicates use the maximum weight.
        """
        planned = self._decide(docs, weights, size, quality)
        row = F.col("row")
        for name in ("source_size", "target", "copies"):
            row = row.withField(name, F.col(name))
        return planned.select(row.alias("row")).select("row.*")

    def mix(
        self, docs: DataFrame, weights: DataFrame, size: Column, quality: Column
    ) -> DataFrame:
        """Return each input row unchanged, repeated the number of times computed by `plan`."""
        planned = self._decide(docs, weights, size, quality)
        repeated = planned.select(
            "row", F.explode(F.array_repeat(F.lit(True), "copies"))
        )
        return repeated.select("row.*")

    def _decide(
        self, docs: DataFrame, weights: DataFrame, size: Column, quality: Column
    ) -> DataFrame:
        size = F.greatest(size.cast("long"), F.lit(0))
        quality = F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
        )
        doc_hash = F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("string"), size)
        uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2.0**52
        keyed = docs.select(
            F.struct("*").alias("row"),
            F.col("source").cast("string"),
            size.alias("size"),
            (-F.log(uniform) / quality).alias("key"),
        )
        sizes_by_key = checkpoint_table(
            keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        budgets = checkpoint_table(self._budgets(sizes_by_key, weights))
        n_sources = budgets.count()
        running_totals = with_running_totals(
            sizes_by_key, ["source"], ["key"], ["size"]
        )
        fits_budget = F.expr("size_so_far - size / 2 < target - epochs * source_size")
        cutoffs = checkpoint_table(
            join_null_safe(
                running_totals, broadcast_if_small(budgets, n_sources), ["source"]
            )
            .groupBy(budgets.columns)
            .agg(F.max(F.when(fits_budget, F.col("key"))).alias("cutoff"))
        )
        with_cutoffs = join_null_safe(
            keyed, broadcast_if_small(cutoffs, n_sources), ["source"]
        )
        return with_cutoffs.withColumn(
            "copies", F.expr("epochs + if(key <= cutoff, 1, 0)")
        )

    def _budgets(self, sizes_by_key: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target and complete epochs, redistributing any shortfall.

        Uses water-filling: sources saturate in order of capacity per unit weight. Assuming a
        prefix of them is saturated gives a rate of words per unit weight for the rest, and the
        true rate is the maximum over all prefixes.
        """
        source_sizes = sizes_by_key.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weights = (
            weights.select(
                F.col("source").cast("string"), F.col("weight").cast("double")
            )
            .filter("weight > 0 AND NOT isnan(weight)")
            .groupBy("source")
            .agg(F.max("weight").alias("weight"))
        )
        sources = join_null_safe(source_sizes, weights, ["source"], "left").fillna(
            {"weight": 0}
        )
        sources = checkpoint_table(
            sources.withColumn("capacity", F.col("source_size") * self.max_epochs)
        )
        budget = self.budget_share * total(sources, "source_size")
        active_sources = sources.filter("weight > 0").withColumn(
            "full_at", F.expr("capacity / weight")
        )
        running_totals = with_running_totals(
            active_sources,
            [],
            ["full_at", "source"],
            ["capacity", "weight"],
            sources.count(),
        )
        remaining_words = budget - F.expr("capacity_so_far - capacity")
        remaining_weight = F.expr("greatest(weight_total - weight_so_far, 0) + weight")
        rate = (
            running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0]
            or 0.0
        )
        target = F.least("capacity", F.col("weight") * rate)
        epochs = F.coalesce(
            F.floor(F.try_divide(target, "source_size")), F.lit(0)
        ).cast("int")
        return sources.select(
            "source", "source_size", target.alias("target"), epochs.alias("epochs")
        )
