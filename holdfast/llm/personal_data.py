"""Detect and mask personal data (PII) with patterns and a skip-chain conditional random field (CRF).

Patterns match well-formed e-mail addresses, IP addresses, card numbers and phone numbers; these
matches are always reported. The CRF labels the other mentions, adding names and any numbers and
addresses that the patterns miss. Its skip edges link similar tokens at any distance in a document,
so a bare "Smith" is labelled consistently with "Dr. Smith" or "ann.smith@...", and "555-0142" with
the full number.

Each row is labelled independently and in full, regardless of length, with no shuffle. Null and
duplicate ids are therefore preserved. A null or empty text has no spans. A mention with a PII
probability of exactly 0.5 is not flagged. Invalid UTF-8 bytes are decoded as U+FFFD. Other columns
are ignored, or preserved when masking. An empty table produces an empty result and is also valid
input for fitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, make_text_udf
from holdfast.llm.identifiers import Span, find_identifiers
from holdfast.llm.lessons import generate_training_example
from holdfast.llm.mentions import LABELS, Mentions
from holdfast.llm.skip_chain import SkipChain
from holdfast.llm.tables import select_id_and_text, sample_rows

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
)
_PASSAGE_CHARS = 500


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


@dataclass(frozen=True)
class PersonalDataFinder:
    """PII detector backed by a fitted CRF. Model size is bounded by the training set size."""

    field: SkipChain

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        annotated: DataFrame | None = None,
        *,
        max_examples: int = 600,
        max_example_chars: int = 5_000,
    ) -> "PersonalDataFinder":
        """Train on `max_examples` corpus passages with synthetic mentions inserted.

        Up to `max_examples` rows of `annotated` are added. Each has `text` and lists all its PII
        as `spans` of `kind`, `start` and `end`. Both inputs are sampled by hash, and examples are
        truncated to `max_example_chars`. These limits apply only to training.
        """
        passages = select_id_and_text(docs).withColumn(
            "text", F.left("text", F.lit(_PASSAGE_CHARS))
        )
        base_texts = _decode_texts(
            sample_rows(passages, max_examples).toArrow()["text"]
        ) or [""]
        examples = [
            generate_training_example(base_texts[i % len(base_texts)], i)
            for i in range(max_examples)
        ]
        if annotated is not None:
            examples += _sample(annotated, max_examples, max_example_chars)
        texts, spans = zip(*examples)
        mentions = Mentions(texts, list(map(find_identifiers, texts)))
        return cls(
            SkipChain.fit(mentions.graph, mentions.labels_of(spans), len(LABELS))
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `spans` of `kind`, `start`, `end` and `by_pattern`.

        Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by kind
        in `LABELS` order, then by end. They may overlap.
        """
        detected = make_text_udf(self._spans, _SPANS_SCHEMA)(_text_bytes())
        return docs.select("doc_id", detected["spans"].alias("spans"))

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace PII in `text` with placeholders such as `[EMAIL]`, merging overlapping spans."""
        masked = make_text_udf(self._masked, "text string")(_text_bytes())
        return docs.withColumn(
            "text", F.when(F.col("text").isNotNull(), masked["text"])
        )

    def spans_in(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return the PII spans for each text in a batch."""
        matches = list(map(find_identifiers, texts))
        spans_by_text = [[(*span, True) for span in spans] for spans in matches]
        mentions = Mentions(texts, matches)
        probs = self.field.marginals(mentions.graph)
        labels = (1 + probs[:, 1:].argmax(axis=1)) * (probs[:, 0] < 0.5)
        for text_index, span in mentions.spans(labels):
            spans_by_text[text_index].append((*span, False))
        return [
            sorted(spans, key=lambda s: (s[1], LABELS.index(s[0]), s[2]))
            for spans in spans_by_text
        ]

    def _spans(self, texts: pa.Array) -> Columns:
        return {"spans": self.spans_in(_decode_texts(texts))}

    def _masked(self, batch: pa.Array) -> Columns:
        texts = _decode_texts(batch)
        return {
            "text": ["".join(_mask(*pair)) for pair in zip(texts, self.spans_in(texts))]
        }


def _text_bytes() -> Column:
    return F.col("text").cast("string").cast("binary")


def _sample(
    annotated: DataFrame, max_rows: int, max_chars: int
) -> Iterator[tuple[str, list[Span]]]:
    examples = annotated.dropna(subset=["text", "spans"]).select(
        F.left("text", F.lit(max_chars)).alias("text"),
        F.filter("spans", lambda span: span["start"] < max_chars).alias("spans"),
    )
    for text, spans in sample_rows(examples, max_rows).collect():
        yield text, [
            Span(span.kind, span.start, min(span.end, len(text))) for span in spans
        ]


def _mask(text: str, spans: list[tuple[str, int, int, bool]]) -> Iterator[str]:
    cursor = 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]
