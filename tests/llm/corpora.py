"""Small synthetic text corpora for the tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.frames import create_small_table

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, blank, very short, non-ASCII, control characters, a very long word, and a repeated word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "one",
    "É é à 中文 😀 a\x00b \x1f",
    "x" * 100_000,
    "la " * 5_000,
]


def random_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words. Different seeds share no phrases unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with randomly chosen words replaced by new ones."""
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**6)}"
    return edited_words


def reference_split_words(
    text: str | None, lower: bool = False, word: str = r"[^ \t-\r]+"
) -> list[str]:
    """Tokenize text with the `word` regex, as a pure-Python reference implementation."""
    return re.findall(
        word, (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or ""
    )


def assign_doc_ids(
    texts: Iterable[str | Sequence[str] | None],
) -> dict[int, str | None]:
    """Assign sparse, unordered, signed IDs to texts, joining any word lists into strings."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return dict(zip(random.Random(0).sample(range(-(2**61), 2**61), len(texts)), texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows."""
    return create_small_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b c")))
