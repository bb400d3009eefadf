"""Queries that run each corpus operator on a full table, with equivalent DuckDB SQL where SQL can express the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ordermill.llm import vector_search, warc
from ordermill.llm.columns import count_words
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.line_dedup import drop_boilerplate_lines
from ordermill.llm.mixing import assign_cyclic_weights, mix_sources
from ordermill.llm.near_duplicates import group_near_duplicates
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import RULES, apply_quality_rules
from ordermill.llm.sentence_spans import remove_repeated_spans
from ordermill.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from ordermill.llm.web import url_host, extract_visible_text
from ordermill.sources.scratch import materialize, create_scratch_folder
from ordermill.sources.tables import read_table

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
SOURCE_WEIGHTS = (5, 2, 1)
_QUALITY_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL by the longest match in ``URL_RULES``, falling back to its host's links."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by inner product, with values floored to units of 1/64."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize(col("embedding"), 64).alias("vector")
    )
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(col("vec_id") % 20 == 0),
        k=20,
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, with no duplicate texts within a sequence."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"),
        count_words(col("text")),
        xxhash64("text"),
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text and remove lines repeated across many pages of the same host."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate_lines(materialize(texts))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    files = warc.write_archives(
        read_table(spark, sf_dir, "pages"), create_scratch_folder(spark, "archives")
    )
    return warc.read_archives(files, with_payload=False).select(
        warc.parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id(col("refers_to")).alias("refers_to"),
        "problem",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           strlen(payload) >= 1000 AND page_id <> original AS revisits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to,
       NULL::VARCHAR AS problem
FROM payloads
"""


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sentence spans that already appear in an earlier document or earlier in the same document."""
    return remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"), min_percent=85)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
), shingles AS (
    SELECT DISTINCT doc_id, run FROM runs WHERE place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    documents = read_table(spark, sf_dir, "documents")
    word_counts = materialize(
        documents.select("doc_id", "source", count_words(col("text")).alias("words"))
    )
    mixed = mix_sources(
        word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS), col("words")
    )
    sampled_words = col("size") * col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails on length or repetition, and whether it passes all rules."""
    evaluated = apply_quality_rules(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        report=_QUALITY_COUNTS,
    )
    base_failed = RULES["too_short"](evaluated) | RULES["repeated_passages"](evaluated)
    return evaluated.select(
        "doc_id", *_QUALITY_COUNTS, base_failed.alias("base_failed"), "kept"
    )


QUALITY_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE place <= n - 7 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * n_dup_lines <= 40 * len(lines) AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 100 * n_symbols <= 10 * n_words AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 50 * word_chars
           AND 100 * len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) <= 30 * n_words AS kept
FROM parsed LEFT JOIN covered USING (doc_id)
"""


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
