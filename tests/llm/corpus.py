"""Small test corpora. All text, including any PII, is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstar.llm.jobs import TOKENIZER
from wardstar.llm.tokenization import get_tokenizer_path
from wardstar.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "nul\x00inside, no\xa0break and\x1fseparator\x85here",
    "ÉTÉ été ́mark 東京 \N{HOSPITAL} ΟΔΟΣ don't <|endoftext|> a<|startoftext|>b",
    "x" * 5_000,
]

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "document",
    "fingerprint",
    "component_id",
    "n_words",
    "start",
    "group",
    "toxic",
    "a.b",
)


def generate_text(rng: Random, n_words: int, vocabulary: int = 2_000) -> str:
    stems = ["w", "Word", "längereswort"]
    return " ".join(
        f"{rng.choice(stems)}{rng.randrange(vocabulary)}" for _ in range(n_words)
    )


def generate_mixed_rows(seed: int = 0, count: int = 60) -> list[tuple[int, str | None]]:
    """Generate rows with random IDs: `count` texts (a third identical), the edge cases and one very long text."""
    rng = Random(seed)
    duplicate_text = generate_text(rng, 30)
    texts = [
        duplicate_text if i % 3 == 0 else generate_text(rng, rng.randrange(1, 150))
        for i in range(count)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 30_000)]
    return list(
        zip(rng.sample([*range(-5, 200), *range(2**40, 2**40 + 50)], len(texts)), texts)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding `lang` and optionally `CONFLICTING_COLUMNS`."""
    docs = create_local_df(spark, list(rows), "doc_id long, text string").withColumn(
        "lang", F.lit("en")
    )
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if add_conflicting_columns}
    ).coalesce(3)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(text: str | None, end_id: int, name: str = TOKENIZER) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
