"""Quality filtering with two fixed rules, followed by a decision list learned from labelled documents.

Statistics and rules are built-in Spark expressions evaluated per row, so filtering takes a single scan with no
shuffle. Null text is treated as empty: all its statistics are zero and it fails the fixed rules. Duplicate rows and
rows with a null id are evaluated like any other. The cost for a text of n words is O(n log n).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from panelmill.llm.columns import (
    expand_struct,
    let_bind,
    text_or_empty,
    map_word_ngrams,
)
from panelmill.llm.decision_list import Rule, first_matching_rule, learn_rules
from panelmill.llm.joins import sample_labelled_documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to learned rules, as (numerator, denominator) fields of `compute_text_counts`.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    `word_chars` counts the code points in words. Blank lines are ignored, and `n_dup_lines` counts lines that duplicate
    an earlier one. `n_repeat_words` counts words covered by a trigram that occurs more than once, and `n_stutters`
    counts words equal to the preceding word.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_punctuation": regexp_count(text, lit(r"\p{P}")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let_bind(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: let_bind(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def fit_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> list[Rule]:
    """Learn rules that reject low-quality documents among those that pass the fixed rules.

    Args:
        labels_df: `doc_id` and `label_col`, where 0 marks a bad document. Null labels are ignored, and a document
            with conflicting labels counts as good. No rules are learned unless both classes are present.
        max_labelled: Maximum number of training documents. Only their ratios are collected to the driver.
    """
    sample_df = _compute_quality_metrics(
        sample_labelled_documents(docs_df, labels_df, label_col, max_labelled),
        struct("doc_id", "label"),
    )
    examples_df = sample_df.where("NOT base_failed").select("row.*", *RATIOS).distinct()
    rows = (
        examples_df.orderBy(xxhash64("doc_id"), *RATIOS).limit(max_labelled).collect()
    )
    ratios = {name: np.array([row[name] for row in rows], float) for name in RATIOS}
    return learn_rules(ratios, np.array([row.label == 0 for row in rows], bool))


def evaluate_quality(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the counts and ratios, `base_failed`, `rejected_by` and `kept` for each input row.

    A text fails the fixed rules if it has fewer than 50 words or over half of its words are in repeated trigrams.
    `rejected_by` describes the first matching learned rule. A text is kept if it passes the fixed rules and matches no
    learned rule. Texts are never truncated, and empty input returns no rows.
    """
    return _apply_quality_rules(docs_df, col("doc_id"), rules).withColumnRenamed(
        "row", "doc_id"
    )


def filter_by_quality(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their original columns."""
    return (
        _apply_quality_rules(docs_df, struct("*"), rules).where("kept").select("row.*")
    )


def _apply_quality_rules(
    docs_df: DataFrame, passthrough_col: Column, rules: Sequence[Rule]
) -> DataFrame:
    evaluated_df = _compute_quality_metrics(docs_df, passthrough_col).withColumn(
        "rejected_by", first_matching_rule(rules)
    )
    return evaluated_df.withColumn(
        "kept", expr("NOT base_failed AND rejected_by IS NULL")
    )


def _compute_quality_metrics(docs_df: DataFrame, passthrough_col: Column) -> DataFrame:
    counts_df = docs_df.select(
        passthrough_col.alias("row"),
        expand_struct(compute_text_counts(text_or_empty())),
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counts_df.withColumns(ratios | {"base_failed": base_failed})


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram. Sorting the position-suffixed n-grams makes duplicates adjacent."""

    def filter_repeated(entries: Column) -> Column:
        ngrams = transform(
            entries, lambda entry: substring_index(entry, " ", REPEAT_NGRAM_SIZE)
        )
        return let_bind(
            ngrams,
            lambda x: F.filter(
                entries, lambda _, i: x[i].isin(get(x, i - 1), get(x, i + 1))
            ),
        )

    entries = sort_array(
        map_word_ngrams(
            words,
            REPEAT_NGRAM_SIZE,
            lambda ngram, pos: concat_ws(" ", *ngram, pos.cast("string")),
        )
    )
    starts = transform(
        let_bind(entries, filter_repeated),
        lambda entry: substring_index(entry, " ", -1).cast("int"),
    )
    covered_positions = transform(
        starts,
        lambda start: array(*[start + offset for offset in range(REPEAT_NGRAM_SIZE)]),
    )
    return size(array_distinct(flatten(covered_positions)))
