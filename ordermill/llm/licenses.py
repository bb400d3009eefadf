"""Detect licenses by the digest of their canonical text.

Copies of a license differ in case, punctuation, line breaks, copyright lines and spelling. These are
normalized before hashing, as in the SPDX matching guidelines. Digests must match exactly: there is no
fuzzy matching, so a license with a modified clause is never mistaken for the original.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.functions.text import column_named
from ordermill.llm.columns import bind_once, null_to_empty
from ordermill.llm.known_licenses import (
    EQUIVALENT_SPELLINGS,
    FULL_TEXT_DIGESTS,
    generate_notices,
)
from ordermill.operators.joins import lookup_join
from ordermill.sources.tables import create_literal_table

_BLANKS = r"[^\p{L}\p{N}\n]*+"
# Matches a line such as "Copyright (c) 2001 Somebody" and an optional "All rights reserved" after it. Requires a year,
# placeholder or symbol after "copyright", because license body lines can start with "copyright notice, this list ...".
_COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n©(]*+(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\)[ \t]*+[0-9]{4}|©)[^\n]*+"
    rf"(?:\n{_BLANKS}all rights reserved{_BLANKS}(?=\n|\z))?"
)
# Matches list markers such as "1." and "(a)", which are treated as equivalent to bullets.
_LIST_MARKER = r"\n[^\p{L}\p{N}\n]*+(?:[0-9]{1,2}[.)]|[a-z]\))[ \t]"
# Matches runs of punctuation and whitespace within a line, except a single space, which needs no replacement.
_SEPARATOR = r"[^\p{L}\p{N}\n]{2,}+|[^\p{L}\p{N}\n ]"


def scan_licenses(
    documents: DataFrame,
    catalog: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the canonical text ``digest``, ``whole_license`` and ``licenses`` for each document.

    ``whole_license`` is set if the entire text matches a known license. ``licenses`` is a sorted array of all
    full-text, paragraph and line matches, which covers embedded notices. ``catalog`` has ``license`` and ``digest``
    columns and defaults to ``build_standard_catalog``. If licenses share a digest, the lowest ID is reported.

    Null and empty texts get the digest of the empty string and no license. Texts are never truncated. Rows
    are deduplicated by ID (including null) and canonical text. Empty input produces empty output.
    Other columns are ignored.
    """
    catalog = (
        build_standard_catalog(documents.sparkSession) if catalog is None else catalog
    )
    non_empty_catalog_df = catalog.filter(col("digest") != _digest(lit("")))
    license_lookup_df = non_empty_catalog_df.groupBy("digest").agg(
        F.min("license").alias("license")
    )
    canonical_df = documents.select(
        column_named(id_column).alias("doc_id"),
        _canonicalize_lines(column_named(text_column)).alias("lines"),
    )
    digests_df = canonical_df.select(
        "doc_id", _compute_part_digests(col("lines")).alias("digests")
    )
    exploded_df = digests_df.select(
        "doc_id", col("digests")[0].alias("whole"), "digests"
    ).select("doc_id", "whole", explode_outer("digests").alias("digest"))
    is_full_text = col("digest") == col("whole")
    matches_df = lookup_join(exploded_df, license_lookup_df, ["digest"], "left").filter(
        is_full_text | col("license").isNotNull()
    )
    doc_licenses_df = matches_df.groupBy("doc_id", "whole").agg(
        F.min(when(is_full_text, col("license"))).alias("whole_license"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    return doc_licenses_df.withColumnRenamed("whole", "digest")


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the canonical text, which is the same for all copies of a license."""
    return _digest(_join_lines(_canonicalize_lines(text)))


def build_standard_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of digests for common licenses and their one-line notices."""
    schema = StructType(
        [StructField(name, StringType()) for name in ("license", "digest")]
    )
    notices_df = create_literal_table(spark, generate_notices(), schema).toDF(
        "license", "text"
    )
    return create_literal_table(spark, FULL_TEXT_DIGESTS, schema).unionByName(
        build_catalog(notices_df)
    )


def build_catalog(licenses_df: DataFrame) -> DataFrame:
    """Build a catalog from a DataFrame with ``license`` and ``text`` columns."""
    return licenses_df.select("license", canonical_digest(col("text")).alias("digest"))


def read_catalog(spark: SparkSession, licenses_dir: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, named by license ID with an optional ``.txt``."""
    files_df = spark.read.text(licenses_dir, wholetext=True)
    license_id = regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return build_catalog(
        files_df.select(license_id.alias("license"), col("value").alias("text"))
    )


def _canonicalize_lines(text: Column) -> Column:
    """Split text into lines of lowercase, single-spaced words, normalizing spelling and removing copyright lines."""
    lowercased = concat(lit("\n"), lower(null_to_empty(text)))
    body = regexp_replace(lowercased, f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", "\n")
    words = regexp_replace(replace(body, lit(" & "), lit(" and ")), _SEPARATOR, " ")
    return transform(
        split(bind_once(words, _normalize_spelling), "\n"), lambda line: trim(line)
    )


def _normalize_spelling(words: Column) -> Column:
    """Normalize spelling variants. A single regex pre-check lets most texts skip the per-variant replacements."""

    def build_word_pattern(pattern: str) -> str:
        return rf"([ \n])(?:{pattern})(?![^ \n])"

    normalized = reduce(
        lambda text, pair: regexp_replace(
            text, build_word_pattern(pair[0]), f"$1{pair[1]}"
        ),
        EQUIVALENT_SPELLINGS.items(),
        words,
    )
    return when(
        words.rlike(build_word_pattern("|".join(EQUIVALENT_SPELLINGS))), normalized
    ).otherwise(words)


def _compute_part_digests(lines: Column) -> Column:
    """Return the full-text digest followed by the distinct paragraph and line digests."""
    blocks = split(array_join(lines, "\n"), "\n\n")
    paragraphs = transform(blocks, lambda block: _join_lines(split(block, "\n")))
    return transform(
        array_distinct(concat(array(_join_lines(lines)), paragraphs, lines)), _digest
    )


def _join_lines(lines: Column) -> Column:
    return array_join(array_remove(lines, ""), " ")


def _digest(canonical: Column) -> Column:
    return sha2(canonical, 256)
