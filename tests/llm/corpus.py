"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "carried",
        "words",
        "lines",
        "site",
        "content",
        "boilerplate",
        "draw",
        "epochs",
        "weight",
        "size",
        "Kept",
    ),
    *(
        "copies",
        "count",
        "host",
        "rules",
        "seed",
        "root",
        "block",
        "shard",
        "row",
        "digest",
        "_once",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: object = 0) -> str:
    """Generate ten-word sentences of random words. Different seeds give effectively disjoint vocabularies."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if position % 10 == 9 else word
        for position, word in enumerate(words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at ``positions`` with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text(1, ("edit", seed, position))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_by_brute_force(
    rows: Sequence[tuple[int, str | None]], min_percent: int
) -> list[tuple]:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= min_percent * len(shingles[left] | shingles[right]):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
