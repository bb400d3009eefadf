"""Tests for quality signals, quality rules and rule evaluation order."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit, raise_error, when

from ordermill.llm.quality import (
    RULES,
    estimate_rules,
    apply_quality_rules,
    run_cascade,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_repeated_words(text: str) -> int:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )


def test_signal_counts_match_hand_computed_values(spark, either_ansi_mode):
    expected = [
        (None, 0, 0, 0, 0, 0),
        (" \n \n\t", 0, 0, 0, 0, 0),
        ("a\u00a0b\x0bc\x0c😀 <#>", 4, 8, 3, 0, 0),
        ("x\nx\nx \n\n\nx\r\nx", 5, 5, 0, 2, 0),
        ("a a a a a a a a", 8, 8, 0, 0, 0),
        ("a a a a a a a a a", 9, 9, 0, 0, 9),
        ("1 2 3 4 5 6 7 8 gap 1 2 3 4\n5 6 7 8 end", 18, 22, 0, 0, 16),
    ]
    result_df = run_cascade(
        documents(spark, [(1, row[0]) for row in expected]), RULES, report=COUNT_COLUMNS
    )
    assert_same_rows(result_df.select("text", *COUNT_COLUMNS), expected)


def test_repeated_word_count_matches_brute_force_including_long_text(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(0, 90, 3)]
    texts.append(
        f"{generate_text(30, 'twice')} {generate_text(150_000)} {generate_text(30, 'twice')}"
    )
    result_df = run_cascade(
        documents(spark, enumerate(texts)), RULES, report=["n_repeat_words"]
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_repeat_words") == [
        (i, count_repeated_words(text)) for i, text in enumerate(texts)
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality texts are synthetic.
    expected = [
        (generate_text(20), None),
        (generate_text(20), None),
        (f"{generate_text(15, 1)} {generate_text(70)} {generate_text(15, 1)}", None),
        (
            f"{generate_text(15, 1)} {generate_text(69)} {generate_text(15, 1)}",
            "repeated_passages",
        ),
        (generate_text(19), "too_short"),
        ("", "too_short"),
        (None, "too_short"),
        (generate_text(40) + "\nmore" * 4, "repeated_lines"),
        (" ".join("abcdefghijklmnopqrstuvwxyz"), "odd_word_length"),
        (generate_text(30).replace(" ", "# "), "many_symbols"),
        (generate_text(30).upper(), "mostly_capitals"),
        (" ".join(map(str, range(1000, 1030))), "few_real_words"),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, [(None, text, None) for text, _ in expected])
        )
    )
    assert_same_rows(
        result_df.select("text", "rejected_by", "kept"),
        [(*row, row[1] is None) for row in expected],
    )
    assert collect_sorted_rows(result_df.select("words", "_once").distinct()) == [
        ("extra", "extra")
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    texts = [generate_text(3000 + i % 2, i) for i in range(60)]
    rules = {
        "dear_and_idle": lambda signals: signals["n_repeat_words"] > 0,
        "dear_and_strict": lambda signals: signals["n_repeat_words"]
        + signals["n_words"]
        > 3000,
        "cheap_and_strict": lambda signals: signals["n_words"] > 3000,
    }
    estimates = estimate_rules(documents(spark, enumerate(texts)).coalesce(1), rules)
    assert [
        (estimate.name, estimate.sampled, estimate.rejected) for estimate in estimates
    ] == [
        ("cheap_and_strict", 60, 30),
        ("dear_and_strict", 60, 30),
        ("dear_and_idle", 60, 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "undecided": lambda signals: lit(None).cast("boolean"),
        "too_short": RULES["too_short"],
        "trap": lambda signals: when(
            signals["n_words"] < 20, raise_error("asked after all")
        ).isNotNull(),
    }
    result_df = run_cascade(
        documents(spark, [(1, "short"), (2, generate_text(30))]), rules
    )
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by") == [
        (1, "too_short"),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
