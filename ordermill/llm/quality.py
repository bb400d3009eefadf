"""Flag low-quality documents with a cascade of rules that short-circuits on the first failure.

Each rule's cost and rejection rate are measured on a sample. Evaluating the rules in descending order of
rejections per unit cost then minimises the expected work per document. The order never changes which
documents are kept, only which rule is reported when several fail.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermill.functions.rows import explode_records, with_columns_once
from ordermill.functions.text import column_named
from ordermill.llm.columns import (
    WORD_PATTERN,
    columns_by_name,
    nest_columns,
    bind_once,
    null_to_empty,
    unnest_columns,
    split_words,
)

REPEAT_WINDOW = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"

# A rule maps the output of ``compute_text_signals`` to a predicate that is true if the document should be rejected.
Rule = Callable[[Mapping[str, Column]], Column]

RULES: Mapping[str, Rule] = {
    "too_short": lambda signals: signals["n_words"] < 20,
    "repeated_passages": lambda signals: 100 * signals["n_repeat_words"]
    > 30 * signals["n_words"],
    "repeated_lines": lambda signals: 100 * signals["n_dup_lines"]
    > 40 * signals["n_lines"],
    "odd_word_length": lambda signals: ~signals["word_chars"].between(
        3 * signals["n_words"], 12 * signals["n_words"]
    ),
    "many_symbols": lambda signals: 100 * signals["n_symbols"]
    > 10 * signals["n_words"],
    "mostly_capitals": lambda signals: 100 * signals["n_capitals"]
    > 50 * signals["word_chars"],
    "few_real_words": lambda signals: 100 * signals["n_letterless_words"]
    > 30 * signals["n_words"],
}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection count and evaluation time, measured on a sample."""

    name: str
    sampled: int = 0
    rejected: int = 0
    nanoseconds: int = 0

    @property
    def rejections_per_second(self) -> float:
        """Rejection throughput, smoothed by adding 0.5 so that rules with no rejections are still ranked by cost."""
        return 1e9 * (self.rejected + 0.5) / max(self.nanoseconds, 1)


def apply_quality_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    *,
    text_column: str = "text",
    report: Sequence[str] = (),
    sample_size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first failed rule, to each document.

    The rules are ordered using about ``sample_size`` documents, then applied to all documents. Signals listed in
    ``report`` are also added as columns. Other signals are computed only for documents that reach a rule using them.

    Null and empty texts have no words and are rejected as too short. Long texts are not truncated, and duplicate
    rows are evaluated independently. A rule that evaluates to null does not reject the row. Empty input returns no
    rows. Other columns are preserved, including nulls, unless an output column has the same name.
    """
    estimates = estimate_rules(
        documents, rules, text_column=text_column, sample_size=sample_size, seed=seed
    )
    ordered_rules = {estimate.name: rules[estimate.name] for estimate in estimates}
    return run_cascade(documents, ordered_rules, text_column=text_column, report=report)


def estimate_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    *,
    text_column: str = "text",
    sample_size: int = 2000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_size`` documents and rank the rules by rejections per second.

    Each evaluation is timed on the executor, so scheduling and scan time are excluded.
    """
    texts = documents.select(column_named(text_column))
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=seed)
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    signals = compute_text_signals(col("text"), col("words"))
    evaluations = _with_words(sample, text_column).select(
        explode_records(
            {
                "name": name,
                "began": nano_time,
                "broken": rule(signals),
                "ended": nano_time,
            }
            for name, rule in rules.items()
        )
    )
    totals = evaluations.groupBy("name").agg(
        F.count("*"), count_if("broken"), F.sum(col("ended") - col("began"))
    )
    estimates_by_name = {row.name: RuleEstimate(*row) for row in totals.collect()}
    estimates = [estimates_by_name.get(name, RuleEstimate(name)) for name in rules]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def run_cascade(
    documents: DataFrame,
    rules: Mapping[str, Rule],
    *,
    text_column: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Apply the rules in the given order, in one pass with no shuffle. See ``apply_quality_rules`` for the output."""
    signals = compute_text_signals(col("text"), col("words"))
    with_signals = _with_words(documents, text_column).withColumns(
        {name: signals[name] for name in report}
    )
    first_failure = lit(None).cast("string")
    for name, rule in reversed(list(rules.items())):
        first_failure = when(rule(signals | columns_by_name(*report)), name).otherwise(
            first_failure
        )
    evaluated = with_columns_once(with_signals, {"rejected_by": first_failure})
    return unnest_columns(
        evaluated,
        columns_by_name(*report, "rejected_by") | {"kept": col("rejected_by").isNull()},
    )


def compute_text_signals(text: Column, words: Column) -> dict[str, Column]:
    """Return the signals available to rules: ``text``, ``words`` and counts derived from them."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(_UPPERCASE_PATTERN)),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(_NON_ALPHA_WORD_PATTERN)
        ),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(lines, _count_duplicates),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return {"text": text, "words": words} | {
        name: count.cast("long") for name, count in counts.items()
    }


def _with_words(documents: DataFrame, text_column: str) -> DataFrame:
    text = column_named(text_column)
    return nest_columns(documents, text=null_to_empty(text), words=split_words(text))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows (word n-grams), including their first occurrences.

    A hash check rules out repeats in most texts. The actual windows are sorted and compared only for the rest.
    """

    def build_window(start: Column) -> Column:
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(bind_once(_hash_windows(words, REPEAT_WINDOW), _count_duplicates) == 0, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(windows), _find_repeat_starts),
                _count_covered_words,
            )
        )
    )


def _hash_windows(words: Column, width: int) -> Column:
    """Hash each window from the hashes of its halves, so each word is hashed once. ``width`` must be a power of two."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half = width // 2

    def combine_hashes(half_hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, size(half_hashes) - half)
            for start in (1, 1 + half)
        )
        return zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: left.bitwiseXOR(shiftleft(right, half)),
        )

    return bind_once(_hash_windows(words, half), combine_hashes)


def _find_repeat_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows, clipping each window at the start of the next."""
    gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
    return aggregate(
        gaps, lit(0), lambda total, gap: total + least(gap, lit(REPEAT_WINDOW))
    )
