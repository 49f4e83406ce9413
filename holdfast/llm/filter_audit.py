"""Audit how quality filters interact by counting what each removes in every possible order.

A single pass of a byte transducer computes all the metrics the filters need. Each document is then
reduced to the set of filters it fails, so the corpus aggregates to a few counts per group (`part`),
and every filter order is evaluated on those counts. No text is shuffled.

Words are case-sensitive and delimited by ASCII whitespace. Null text is treated as empty, so it is
too short and a duplicate of any earlier empty text. Very long texts are not truncated. A metric
exactly at its threshold passes. Every row is counted, including repeated rows. A row can only be a
duplicate of one with a smaller `doc_id`, so two rows are never duplicates if their ids are equal or
either id is null. Texts are compared by SHA-256 digest. Other columns are ignored, and an empty
table produces an empty result.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import make_text_udf
from holdfast.llm.tables import checkpoint_table
from holdfast.llm.transducer import TEXT_STATS_SCHEMA, ByteTransducer
from holdfast.operators.joins import broadcast_if_small

# The number of orders grows factorially: seven filters already have 5,040.
MAX_FILTERS = 7


@dataclass(frozen=True)
class QualityFilters:
    """Five text quality filters, each identified by a letter.

    A text fails A with fewer than `min_words` words, B with less than `min_distinct_percent`
    distinct words, C with more than `max_capital_percent` of its code points in A-Z, D if it
    contains any of the `symbols`, and E if a document with a smaller id has the same text.
    """

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10
    symbols: str = "#$%&*|"

    letters = "ABCDE"

    def verdicts(self, docs: DataFrame, group_col: str = "lang") -> DataFrame:
        """Return each row's `doc_id`, `part`, text metrics and `failed` filter letters.

        `part` is `group_col` cast to a string, with nulls replaced by the empty string.
        """
        text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
        metrics = docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            make_text_udf(ByteTransducer(self.symbols).measure, TEXT_STATS_SCHEMA)(
                text
            ).alias("measures"),
        )
        metrics = checkpoint_table(
            metrics.select("doc_id", "part", "digest", "measures.*")
        )
        by_digest = metrics.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*")
        )
        duplicates = checkpoint_table(
            by_digest.filter(by_digest[2] > 1).select("digest", "first_id"),
            metrics.count(),
        )
        fail_conditions = (
            F.col("n_words") < self.min_words,
            100 * F.col("n_distinct") < self.min_distinct_percent * F.col("n_words"),
            100 * F.col("n_capitals")
            > self.max_capital_percent * F.col("n_code_points"),
            F.col("n_symbols") > 0,
            F.col("doc_id") > F.col("first_id"),
        )
        failed_filters = F.array_compact(
            F.array(*map(F.when, fail_conditions, self.letters))
        )
        joined = metrics.join(
            broadcast_if_small(duplicates, duplicates.count()), "digest", "left"
        )
        return joined.withColumn("failed", failed_filters).drop("digest", "first_id")

    def audit(
        self, docs: DataFrame, labels: DataFrame, group_col: str = "lang"
    ) -> DataFrame:
        """Run `audit_orders` on these filters, adding `good_lost` and `toxic_lost` counts.

        A document is good if any of its `labels` has `quality` = 1, toxic if any has `toxic` = 1.
        """
        flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
            F.expr("bool_or(int(quality) = 1) AS good"),
            F.expr("bool_or(int(toxic) = 1) AS toxic"),
        )
        flags = checkpoint_table(flags.filter("good OR toxic"), labels.count())
        filter_results = self.verdicts(docs, group_col)
        labeled = filter_results.join(
            broadcast_if_small(flags, flags.count()), "doc_id", "left"
        )
        loss_conditions = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
        return audit_orders(labeled, self.letters, loss_conditions)


def audit_orders(
    filter_results: DataFrame, letters: str, loss_conditions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the rows' `failed` filters into counts per `part`, `filter_order` and `step`.

    `kept` counts the documents remaining after the step, and `removed` those it drops. Among
    documents that fail the step's filter, `redundant` counts those already removed and
    `unique_fails` those that fail no other filter. Each entry in `loss_conditions` adds a count of
    the removed documents that satisfy it. `shapley` sums the filter's `removed` over all orders;
    divide it by the number of orders to get the filter's Shapley value.
    """
    if (
        not 0 < len(set(letters)) == len(letters) <= MAX_FILTERS
        or not letters.isalnum()
    ):
        raise ValueError(f"Name 1 to {MAX_FILTERS} filters by different letters")
    failure_counts = filter_results.groupBy("part", "failed").agg(
        F.count("*").alias("n"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in loss_conditions.items()
        ),
    )
    orders = " ".join(map("".join, itertools.permutations(letters)))
    first_failure = F.expr(
        "array_min(transform(failed, letter -> instr(filter_order, letter)))"
    )
    steps = (
        failure_counts.withColumn(
            "filter_order", F.explode(F.split(F.lit(orders), " "))
        )
        .withColumn("removed_at", F.coalesce(first_failure, F.lit(len(letters) + 1)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
    )

    def sum_if(condition: str, name: str, count_col: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(count_col)).otherwise(0)).alias(
            name
        )

    step_counts = steps.groupBy("part", "filter_order", "step", "letter").agg(
        sum_if("removed_at > step", "kept"),
        sum_if("removed_at = step", "removed"),
        sum_if("removed_at < step AND array_contains(failed, letter)", "redundant"),
        sum_if("failed = array(letter)", "unique_fails"),
        *(
            sum_if("removed_at = step", name, count_col=name)
            for name in loss_conditions
        ),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return step_counts.withColumn("shapley", shapley).drop("letter")
