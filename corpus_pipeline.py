"""Convert raw documents into packed training sequences in five stages.

Each stage takes a SparkSession, the previous stage's output and the tables directory. All but the last
return only ``DOCUMENT_COLUMNS``. Empty input produces empty output, texts are never truncated, and a null
``lang`` or ``n_chars`` does not affect processing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from ordermill.llm.columns import WORD_PATTERN, count_words
from ordermill.llm.line_dedup import drop_boilerplate_lines
from ordermill.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import apply_quality_rules
from ordermill.llm.queries import SOURCE_WEIGHTS
from ordermill.session import build_session
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.tables import read_table, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rules are evaluated per row."""
    return (
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents of a source (including null) and update ``n_chars``.

    Boilerplate-only documents are dropped. Null and empty texts are kept, and duplicate rows count separately.
    """
    cleaned_df = drop_boilerplate_lines(
        docs.select(*DOCUMENT_COLUMNS), site_column="source"
    )
    is_changed = col("n_dropped_lines") > 0
    updated_df = cleaned_df.withColumn(
        "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
    )
    return updated_df.filter(~is_changed | col("text").rlike(WORD_PATTERN)).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), min_percent=80, shingle_words=5
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so every source (including null) meets its target word share."""
    mixed_df = mix_sources(
        docs.select(*DOCUMENT_COLUMNS),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        count_words(col("text")),
    )
    return explode_copies(mixed_df.select(*DOCUMENT_COLUMNS, "copies")).select(
        *DOCUMENT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to sequences, placing duplicates in different ones. Rows with no words are left unassigned."""
    return pack_documents(docs, count_words(col("text")), xxhash64("text"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as ``NAME.parquet`` to ``output_dir`` (a scratch directory by default) and read
    back as the next stage's input. The run fails if an output table already exists.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(table_path(output_dir, name))
        docs = read_table(spark, output_dir, name, result_df.schema)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder that gets each stage's table")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.tables_dir, args.output_dir)


if __name__ == "__main__":
    main()
