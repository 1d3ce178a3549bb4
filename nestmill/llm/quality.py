"""Evaluate document quality from text statistics with two fixed rules and a learned decision list.

Words are split on ASCII whitespace. Statistics and rules are computed row by row, so evaluating a
corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from nestmill.columns import top_level_column, unique_column_name
from nestmill.llm.batches import (
    to_bytes_and_offsets,
    count_pairs,
    sizes_to_offsets,
    sum_by_row,
    make_text_udf,
    as_valid_utf8,
)
from nestmill.llm.decision_lists import Rule, first_match, learn_rules
from nestmill.llm.words import Words, split_words, factorize_tuples

SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Features used to learn rules. Ratios are comparable across short and long texts.
RATIO_COLUMNS = [
    "symbols_per_word",
    "mean_word_length",
    "capitals_word_share",
    "letterless_word_share",
    "short_word_share",
    "doubled_word_share",
    "repeat_word_share",
    "dup_line_share",
]

_STATISTICS_SCHEMA = ", ".join(
    [f"{n} bigint" for n in COUNT_COLUMNS] + [f"{n} double" for n in RATIO_COLUMNS]
)


@dataclass(frozen=True)
class BaseRules:
    """Fixed quality thresholds. Null and empty texts fail the minimum word count."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def reject(self, statistics: Column) -> Column:
        """Return whether a text is too short or has too many words in repeated trigrams."""
        n_words = statistics["n_words"]
        n_repeats = statistics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: BaseRules = BaseRules(),
    *,
    max_examples: int = 20_000,
) -> list[Rule]:
    """Learn rules to flag documents that pass the base rules but are labelled ``quality`` 0.

    Training uses at most ``max_examples`` labelled ids, sampled by hash, which limits the data
    broadcast and collected. Labels with a null id or quality are ignored, and an id with multiple
    labels uses the lowest. Returns an empty list unless both classes have examples.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "is_poor", text_statistics().alias("statistics"))
        .where(~base_rules.reject(col("statistics")))
        .groupBy("doc_id", "is_poor")
        .agg(F.max("statistics").alias("statistics"))
        .select("doc_id", "is_poor", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in RATIO_COLUMNS}
    return learn_rules(features, examples["is_poor"].to_numpy())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    A text is kept if it passes the base rules and matches no learned rule. Null and empty texts
    fail the base rules. Every row is evaluated independently, including duplicates.
    """
    stats_column = unique_column_name(docs, "statistics")
    counts = {name: top_level_column(stats_column)[name] for name in COUNT_COLUMNS}
    rule_results = _evaluate_rules(top_level_column(stats_column), rules, base_rules)
    return (
        docs.withColumn(stats_column, text_statistics())
        .withColumns(counts | rule_results)
        .drop(stats_column)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule], base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    stats_column = unique_column_name(docs, "statistics")
    passes_rules = _evaluate_rules(top_level_column(stats_column), rules, base_rules)[
        "kept"
    ]
    return (
        docs.withColumn(stats_column, text_statistics())
        .where(passes_rules)
        .drop(stats_column)
    )


def text_statistics(column: str = "text") -> Column:
    """Return a struct of ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` computed over the whole text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than
    once. All fields are 0 if the text has no words.
    """
    return make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)(as_valid_utf8(column))


def _evaluate_rules(
    statistics: Column, rules: Sequence[Rule], base_rules: BaseRules
) -> dict[str, Column]:
    base_failed = base_rules.reject(statistics)
    rule = first_match(rules, statistics)
    return {
        "base_failed": base_failed,
        "rule": rule,
        "kept": ~base_failed & rule.isNull(),
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = _non_blank_lines(texts)
    n_words = words.per_row()
    n_lines = lines.per_row()
    lengths = pc.utf8_length(words.distinct).to_numpy()
    data, offsets = to_bytes_and_offsets(words.distinct)
    symbol_counts = np.diff(sizes_to_offsets(np.isin(data, list(SYMBOLS)))[offsets])
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )

    def count_matching_words(mask: pa.Array) -> np.ndarray:
        return words.per_row(mask.to_numpy(zero_copy_only=False))

    counts = {
        "n_words": n_words,
        "word_chars": words.per_row(lengths),
        "n_symbols": words.per_row(symbol_counts),
        "n_dup_lines": n_lines - _count_distinct_per_row(lines),
        "n_repeat_words": _count_repeated_words(words),
    }
    n_words_with_letter = count_matching_words(
        pc.match_substring_regex(words.distinct, r"\pL")
    )
    numerators = {
        "symbols_per_word": counts["n_symbols"],
        "mean_word_length": counts["word_chars"],
        "capitals_word_share": count_matching_words(pc.utf8_is_upper(words.distinct)),
        "letterless_word_share": n_words - n_words_with_letter,
        "short_word_share": words.per_row(lengths <= 3),
        "doubled_word_share": sum_by_row(words.rows[1:], repeats_previous, len(texts)),
        "repeat_word_share": counts["n_repeat_words"],
    }
    statistics = counts | {
        name: total / np.maximum(n_words, 1) for name, total in numerators.items()
    }
    statistics["dup_line_share"] = counts["n_dup_lines"] / np.maximum(n_lines, 1)
    return pa.StructArray.from_arrays(
        [statistics[name] for name in COUNT_COLUMNS + RATIO_COLUMNS],
        COUNT_COLUMNS + RATIO_COLUMNS,
    )


def _non_blank_lines(texts: pa.Array) -> Words:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    rows = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    return Words.of(lines.filter(has_word), rows, len(texts))


def _count_distinct_per_row(words: Words) -> np.ndarray:
    return sum_by_row(count_pairs(words.rows, words.codes)[0], None, words.n_rows)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.rows[2:] == words.rows[:-2])
    trigrams = factorize_tuples(
        [words.rows[starts], *(words.codes[starts + step] for step in range(3))]
    )
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(words.rows), bool)
    for step in range(3):
        is_covered[starts + step] = True
    return sum_by_row(words.rows, is_covered, words.n_rows)
