"""Tests for sentence span deduplication."""

from __future__ import annotations

import random

import pytest

from ordermill.llm.sentence_spans import remove_repeated_spans, split_sentences
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

PASSAGE = generate_text(60, "passage")


def generate_unpunctuated_words(num_words: int, seed: object) -> list[str]:
    return generate_text(num_words, seed).replace(".", "").split()


@pytest.mark.parametrize(
    "sentences",
    [
        [],
        ["\n One. ", "Two!\n\n", "v1.2 stays"],
        ['He said "go." ', "Did she?… ", "line\n", "end.\n"],
        ["好。", "是！"],
    ],
)
def test_split_sentences_is_lossless(sentences):
    assert split_sentences("".join(sentences)) == sentences


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    prefix = generate_text(10, 1)
    suffix = generate_text(10, 2)
    long_sentence = generate_text(40, 3).replace(".", "") + "."
    first_sentence = PASSAGE[: PASSAGE.index(".") + 1]
    expected = [
        (9, f"{prefix} {PASSAGE}\n{suffix}", f"{prefix}\n{suffix}", 6, 6),
        (2, f"{PASSAGE} Again. {PASSAGE}", f"{PASSAGE} Again. ", 12, 6),
        (
            5,
            f"It begins midway {PASSAGE.replace(' ', '  ')}",
            f"It begins midway {first_sentence.replace(' ', '  ')}  ",
            5,
            5,
        ),
        (6, f"Yes. No. Why. {generate_text(30, 6)} Hm. {long_sentence}", None, 1, 0),
        (
            7,
            f"Yes. No. Why. {generate_text(30, 7)} {long_sentence}",
            f"Yes. No. Why. {generate_text(30, 7)} ",
            1,
            1,
        ),
    ]
    cleaned_df = remove_repeated_spans(documents(spark, [row[:2] for row in expected]))
    assert_same_rows(
        cleaned_df,
        [
            (doc_id, remaining or text, *counts, len(text) - len(remaining or text))
            for doc_id, text, remaining, *counts in expected
        ],
    )


def test_high_frequency_passage_matches_brute_force(spark, as_if_large):
    rng = random.Random(6)
    sentence_pool = [generate_text(10, i) + " " for i in range(7)]
    texts = [
        rng.choices(sentence_pool, k=rng.randrange(9))
        + sentence_pool[:4] * (i % 3 == 0)
        for i in range(200)
    ]
    seen_spans, expected = set(), []
    for doc_id, sentences in enumerate(texts):
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices |= (
                set(range(start, start + 3)) if span in seen_spans else set()
            )
            seen_spans.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    sentence
                    for i, sentence in enumerate(sentences)
                    if i not in duplicate_indices
                ),
            )
        )
    cleaned_df = remove_repeated_spans(documents(spark, enumerate(map("".join, texts))))
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_detects_fifty_word_duplicates_regardless_of_sentence_boundaries(spark):
    rng = random.Random(50)
    original_docs = []
    duplicate_docs = []
    context_by_id = {}
    for i in range(300):
        period_probability = rng.choice([0, 0.02, 0.05, 0.1, 0.3])
        passage = " ".join(
            word + "." * (rng.random() < period_probability)
            for word in generate_unpunctuated_words(50, ("passage", i))
        )
        prefix, suffix, original_prefix, original_suffix = (
            " ".join(generate_unpunctuated_words(rng.randint(1, 60), (i, k)))
            for k in range(4)
        )
        original_docs.append((i, f"{original_prefix} {passage} {original_suffix}"))
        duplicate_docs.append((1000 + i, f"{prefix} {passage} {suffix}"))
        context_by_id[1000 + i] = prefix, suffix
    cleaned_by_id = dict(
        remove_repeated_spans(documents(spark, original_docs + duplicate_docs))
        .select("doc_id", "text")
        .collect()
    )
    assert [
        (doc_id, cleaned_by_id[doc_id]) for doc_id, _ in original_docs
    ] == original_docs
    for doc_id, text in duplicate_docs:
        prefix, suffix = context_by_id[doc_id]
        assert cleaned_by_id[doc_id].startswith(prefix) and cleaned_by_id[
            doc_id
        ].endswith(suffix)
        assert len(text.split()) - len(cleaned_by_id[doc_id].split()) >= 20


def test_removes_long_duplicate_passage_from_unpunctuated_text(spark):
    passage = generate_unpunctuated_words(2000, "passage")
    unique_words = generate_unpunctuated_words(200, "own")
    texts = [
        passage,
        unique_words[:100] + passage + unique_words[100:],
        generate_unpunctuated_words(50, 1)
        + passage[:39]
        + generate_unpunctuated_words(50, 2),
    ]
    cleaned_df = remove_repeated_spans(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    original, duplicate, short_overlap = cleaned_df.sort("doc_id").collect()
    assert (original.text.split(), short_overlap.text.split()) == (texts[0], texts[2])
    assert [
        word
        for word in duplicate.text.split()
        if word not in passage[:10] + passage[-10:]
    ] == unique_words
    assert (duplicate.n_repeated_sentences, duplicate.n_removed_sentences) == (1, 1)


def test_blank_text_sharing_id_with_duplicate_is_unchanged(spark):
    cleaned_df = remove_repeated_spans(
        documents(spark, [(1, PASSAGE), (2, PASSAGE), (2, " \n")])
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, PASSAGE), (2, ""), (2, " \n")]
    )


def test_handles_nulls_blanks_duplicate_ids_and_long_text(spark):
    long_text = generate_text(200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, PASSAGE),
        (4, PASSAGE),
        (4, PASSAGE),
        (5, PASSAGE),
    ]
    rows += [(6, f"{long_text} {PASSAGE}"), (7, long_text)]
    cleaned_df = remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [*rows[:6], (5, ""), (6, f"{long_text} "), (7, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_spans(documents(spark, []))) == []
