"""Deduplicate passages by matching spans of consecutive sentences."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, when

from ordermill.functions.text import column_named
from ordermill.llm.tasks import map_partitions
from ordermill.operators.joins import Lookup
from ordermill.sources.scratch import materialize

# Matches a newline, a CJK terminator, or a terminator followed by optional closing quotes and whitespace.
# Trailing whitespace is included in the match.
_SENTENCE_END = re.compile(r"""[\n。！？.!?…](?:(?<=[\n。！？])|["'”’)\]]*\s)\s*""")
_SPACED_WORD = re.compile(r"\s*\S+\s*")
_RESULT_SCHEMA = "doc_id long, text string, n_repeated_sentences long, n_removed_sentences long, n_removed_chars long"


def remove_repeated_spans(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    span_sentences: int = 3,
    min_words: int = 20,
    enough_words: int = 30,
    passage_words: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, and counts of repeated and removed content.

    Each sentence starts one span and ends another. A span normally has ``span_sentences`` sentences. It is
    extended to at least ``min_words`` words, because short sentences repeat by chance, and ends early once it
    reaches ``enough_words``. Spans are compared by a 64-bit hash of their words. The first occurrence, ordered
    by id and then position, is kept, and all sentences in later occurrences are removed.
    ``n_repeated_sentences`` also counts the sentences in first occurrences.

    A passage that starts and ends inside long sentences, or has no sentence terminators, may contain no such span.
    Each window of ``passage_words`` words without one gets a fallback span, four fifths as long, at a
    content-defined offset. This guarantees that duplicates of that length are detected. A duplicate fallback span
    removes only its own words rather than whole sentences.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Long texts are not truncated.
    Rows with the same id tie for first occurrence, so they are not deduplicated against each other. Rows with a
    null id are excluded from matching and returned unchanged. Empty input returns no rows. Other columns are ignored.
    """
    if span_sentences < 1 or not 1 <= min_words <= enough_words <= passage_words:
        raise ValueError(
            "spans need a sentence, and 1 <= min_words <= enough_words <= passage_words"
        )
    deduplicator = _SpanDeduplicator(
        span_sentences, min_words, enough_words, passage_words
    )
    texts = documents.select(
        column_named(id_column).cast("long"), column_named(text_column)
    ).toDF("doc_id", "text")
    hashed = materialize(
        map_partitions(
            texts.dropna(), deduplicator.hash_rows, "doc_id long, spans array<long>"
        )
    )
    occurrences = hashed.select("doc_id", explode("spans").alias("span"))
    counts = occurrences.groupBy("span").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("occurrences")
    )
    # Duplicates grow linearly with the corpus, so never broadcast them or their per-document aggregates.
    duplicates = Lookup(
        counts.filter(col("occurrences") > 1), ["span"], "occurrences"
    ).shuffle_onto(occurrences)
    is_first = col("doc_id") == col("first_id")
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        collect_set(when(is_first, col("span"))).alias("first_here"),
        collect_set(when(~is_first, col("span"))).alias("seen_before"),
    )
    annotated = Lookup(duplicates_by_doc, ["doc_id"]).shuffle_onto(texts, "left")
    return map_partitions(annotated, deduplicator.rewrite_rows, _RESULT_SCHEMA)


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping whitespace so they concatenate to the input. Return [] for blank text."""
    if text.isspace():
        return []
    ends = [
        match.end()
        for match in _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
    ]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


class _TokenizedText:
    """Text split into sentences, with word hashes in ``words`` and sentence boundaries (word offsets) in ``edges``."""

    def __init__(self, text: str):
        self._sentences = split_sentences(text)
        sentence_words = [sentence.split() for sentence in self._sentences]
        self.edges = [0, *accumulate(map(len, sentence_words))]
        hashes = map(
            xxhash.xxh3_64_intdigest,
            map(str.encode, chain.from_iterable(sentence_words)),
        )
        self.words = np.fromiter(hashes, np.uint64, self.edges[-1])

    def sentences_with(self, word_mask: np.ndarray) -> int:
        """Count the sentences that contain at least one masked word."""
        return int(np.logical_or.reduceat(word_mask, self.edges[:-1]).sum())

    def without(self, word_mask: np.ndarray) -> str:
        """Return the text with masked words removed, preserving the line breaks of the remaining lines."""
        retained: list[str] = []
        for segment, is_masked in self._pieces(word_mask.tolist()):
            if not is_masked:
                retained.append(segment)
            elif retained and "\n" in segment and "\n" not in retained[-1].lstrip():
                retained[-1] = retained[-1].rstrip() + "\n"
        return "".join(retained)

    def _pieces(self, word_mask: list[bool]) -> Iterator[tuple[str, bool]]:
        """Yield ``(segment, is_masked)`` for each sentence, or for each word of a partially masked sentence."""
        for sentence, (start, end) in zip(self._sentences, pairwise(self.edges)):
            flags = word_mask[start:end]
            yield from zip(
                (
                    _SPACED_WORD.findall(sentence)
                    if any(flags) != all(flags)
                    else [sentence]
                ),
                flags,
            )


@dataclass(frozen=True)
class _SpanDeduplicator:
    """Span size settings and the executor-side functions that hash spans and remove duplicates."""

    sentences: int
    min_words: int
    enough_words: int
    passage_words: int

    def hash_rows(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, self._hashed(_TokenizedText(text))[1]

    def rewrite_rows(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, first_seen_spans, earlier_spans in rows:
            if not text or text.isspace() or first_seen_spans is None:
                yield doc_id, text, 0, 0, 0
                continue
            parsed = _TokenizedText(text)
            duplicate_hashes = {*first_seen_spans, *earlier_spans}
            seen = set(earlier_spans)
            repeated, removed = np.zeros((2, len(parsed.words)), bool)
            ranges, hashes = self._hashed(parsed)
            for (start, end), span_hash in zip(ranges, hashes.tolist()):
                if span_hash in seen:
                    removed[start:end] = True
                if span_hash in duplicate_hashes:
                    repeated[start:end] = True
                    seen.add(span_hash)
            deduped = parsed.without(removed) if removed.any() else text
            yield doc_id, deduped, parsed.sentences_with(
                repeated
            ), parsed.sentences_with(removed), len(text) - len(deduped)

    def _hashed(self, text: _TokenizedText) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return the sorted word ranges of all spans, along with their hashes."""
        sentence_spans = self._sentence_runs(text.edges)
        ranges = sorted(sentence_spans | self._stand_ins(text.words, sentence_spans))
        word_hashes = memoryview(text.words)
        span_hashes = (
            xxhash.xxh3_64_intdigest(word_hashes[start:end]) for start, end in ranges
        )
        return ranges, np.fromiter(span_hashes, np.uint64, len(ranges)).view(np.int64)

    def _sentence_runs(self, boundaries: list[int]) -> set[tuple[int, int]]:
        spans = set()
        for index, offset in enumerate(boundaries):
            end = max(
                index + self.sentences, bisect_left(boundaries, offset + self.min_words)
            )
            spans.add(
                (index, min(end, bisect_left(boundaries, offset + self.enough_words)))
            )
            start = min(
                index - self.sentences,
                bisect_right(boundaries, offset - self.min_words) - 1,
            )
            spans.add(
                (
                    max(
                        start, bisect_right(boundaries, offset - self.enough_words) - 1
                    ),
                    index,
                )
            )
        return {
            (boundaries[start], boundaries[end])
            for start, end in spans
            if start >= 0 and end < len(boundaries)
        }

    def _stand_ins(
        self, word_hashes: np.ndarray, sentence_spans: set[tuple[int, int]]
    ) -> set[tuple[int, int]]:
        """Return a fallback span for each window that does not strictly contain a sentence span.

        Only a strictly contained span is guaranteed to appear in every text that contains the window.
        The fallback starts at the minimum word hash among the offsets where it fits, as in winnowing
        (Schleimer, Wilkerson and Aiken, 2003).
        """
        needs_fallback = np.ones(
            max(len(word_hashes) - self.passage_words + 1, 0), bool
        )
        for start, end in sentence_spans:
            needs_fallback[max(end - self.passage_words + 1, 0) : start] = False
        window_starts = np.flatnonzero(needs_fallback)
        if not len(window_starts):
            return set()
        max_offset = self.passage_words // 5
        starts = window_starts + sliding_window_view(word_hashes, max_offset + 1)[
            window_starts
        ].argmin(axis=1)
        return {
            (start, start + self.passage_words - max_offset)
            for start in set(starts.tolist())
        }
