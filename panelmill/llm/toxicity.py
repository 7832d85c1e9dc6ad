"""Score document toxicity with an ordinal regression on bag-of-words features.

Terms are lowercased alphabetic words, plus prefix stems of the longer words. Features are binary (term presence), so
a toxic term has the same weight regardless of document length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from panelmill.llm.blocks import (
    iter_blocks_by_column,
    split_unicode_words,
    map_text_blocks,
    offsets_to_segment_ids,
)
from panelmill.llm.columns import text_or_empty
from panelmill.llm.joins import sample_labelled_documents
from panelmill.llm.ordinal import OrdinalModel, fit_ordinal
from panelmill.storage.scratch import materialize

# Prefix lengths, in characters, used for stemming.
STEM_LENGTHS = (4, 6)
# Thresholds on a term's log odds ratio for a higher grade: to be selected as a feature, and to get a toxic prior.
MIN_LOG_RATIO, STRONG_LOG_RATIO = 0.5, 3.0


class SeverityModel(NamedTuple):
    """An ordinal regression and its vocabulary, with one term per weight. Stems end in a hyphen."""

    terms: pa.Array
    regression: OrdinalModel


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_labelled: int = 50_000,
    min_z: float = 3.0,
) -> SeverityModel:
    """Fit a severity model on labelled documents, deduplicating by text and keeping the highest grade.

    The prior for each weight is derived from the term's odds ratio, following Wang and Manning's "Baselines and
    Bigrams". A toxic term therefore gets its full weight even if it only co-occurs with other toxic terms, and weakly
    correlated words cannot accumulate in long texts.

    Args:
        labels: `doc_id` and the integer column named by `grade_column`, whose lowest value means non-toxic. Any number
            of grades is supported, including binary 0/1 labels. Null grades are ignored. With a single grade the model
            always predicts it, and with none it predicts 0.
        max_labelled: Maximum number of training documents. Only their selected term ids are collected to the driver.
        min_z: Minimum z-score for feature selection: the rate at which a term's documents exceed some grade must be
            this many standard errors above the base rate. The number of selected terms is not capped.
    """
    sample = sample_labelled_documents(docs, labels, grade_column, max_labelled).select(
        "label", text_or_empty().alias("text")
    )
    sample = materialize(sample.groupBy("text").agg(F.max("label").alias("label")))
    terms, log_ratios = _select_informative_terms(sample, min_z)

    term_ids = map_text_blocks(
        col("text"), partial(_encode_term_ids, terms), "array<int>"
    )
    examples = sample.select(
        xxhash64("text").alias("order"), "label", term_ids.alias("terms")
    )
    examples = examples.orderBy("order").limit(max_labelled).toArrow()
    term_lists = examples["terms"].combine_chunks()
    row_ids = pc.list_parent_indices(term_lists).to_numpy()
    feature_ids = term_lists.flatten().to_numpy()
    prior = (
        1.5 * np.maximum(log_ratios - STRONG_LOG_RATIO, 0),
        3 * (log_ratios / STRONG_LOG_RATIO) ** 3,
    )
    return SeverityModel(
        terms, fit_ordinal(row_ids, feature_ids, examples["label"].to_numpy(), *prior)
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score every input row, including duplicates and rows with a null id. Null text is treated as empty.

    Texts are never truncated. An empty input produces an empty result.

    Returns:
        `doc_id`, `expected_severity` (mean of the predicted grade distribution), `grade` (its median),
        `toxic_probability` (probability of any grade above the lowest) and `toxic` (whether that exceeds 0.5).
    """
    schema = (
        "expected_severity double, grade long, toxic_probability double, toxic boolean"
    )
    scores = map_text_blocks(col("text"), partial(_score_block, model), schema)
    return docs.select("doc_id", scores.alias("graded")).select("doc_id", "graded.*")


def _select_informative_terms(
    sample: DataFrame, min_z: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms significantly associated with higher grades, and their log odds ratios."""
    grades, counts = (
        np.array(sorted(sample.groupBy("label").count().collect()), int)
        .reshape(-1, 2)
        .T
    )
    base_rates = 1 - np.cumsum(counts)[:-1] / counts.sum()

    def association_stats(grade: int, base_rate: float) -> Column:
        n = F.sum("n")
        n_above = F.sum(when(col("label") > grade, col("n")))
        z = (n_above - n * base_rate) / sqrt(n * base_rate * (1 - base_rate))
        # Smooth with two pseudo-counts at the base rate to keep the odds of rare terms finite.
        odds = (n_above + 2 * base_rate) / (n - n_above + 2 * (1 - base_rate))
        return struct(
            z.alias("z"), log(odds * (1 - base_rate) / base_rate).alias("log_ratio")
        )

    stats_by_grade = array(
        *map(association_stats, grades.tolist(), base_rates.tolist())
    )
    best_stats = array_max(
        stats_by_grade.cast("array<struct<z double, log_ratio double>>")
    )
    term_counts = sample.mapInArrow(
        _count_terms_by_label, "term string, label int, n long"
    )
    term_stats = (
        term_counts.groupBy("term")
        .agg(best_stats.alias("best"))
        .select("term", "best.*")
    )
    informative_terms = term_stats.where(
        (col("z") >= min_z) & (col("log_ratio") >= MIN_LOG_RATIO)
    )
    vocabulary = informative_terms.toArrow().sort_by("term")
    return (
        vocabulary["term"].combine_chunks().cast(pa.large_string()),
        vocabulary["log_ratio"].to_numpy(),
    )


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (`terms`, or all terms found) and the sorted, distinct (text id, term id) pairs."""
    words = split_unicode_words(texts)
    dict_encoded = words.values.view(pa.large_string()).dictionary_encode()
    unique_words = dict_encoded.dictionary
    lengths = pc.utf8_length(unique_words)
    stems = [
        pc.if_else(
            pc.greater(lengths, n),
            pc.utf8_replace_slice(unique_words, n, 1 << 31, "-"),
            None,
        )
        for n in STEM_LENGTHS
    ]
    word_forms = [unique_words, *stems]
    if terms is None:
        terms = pa.concat_arrays(word_forms).drop_null().unique()

    text_ids = offsets_to_segment_ids(words.offsets)
    pairs = []
    for form in word_forms:
        term_ids = (
            pc.index_in(form, terms)
            .fill_null(-1)
            .to_numpy()[dict_encoded.indices.to_numpy()]
        )
        pairs.append((text_ids * len(terms) + term_ids)[term_ids >= 0])
    pairs = np.sort(np.concatenate(pairs))
    return terms, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(terms), 1))


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for label, texts in iter_blocks_by_column(batches, "label"):
        terms, _, term_ids = _find_term_occurrences(texts)
        labels = pa.repeat(label, len(terms))
        yield pa.record_batch(
            {
                "term": terms.cast(pa.string()),
                "label": labels,
                "n": np.bincount(term_ids),
            }
        )


def _encode_term_ids(terms: pa.Array, texts: pa.Array) -> pa.Array:
    _, text_ids, term_ids = _find_term_occurrences(texts, terms)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), term_ids.astype(np.int32))


def _score_block(model: SeverityModel, texts: pa.Array) -> pa.Array:
    _, text_ids, term_ids = _find_term_occurrences(texts, model.terms)
    grades = model.regression.grades.astype(np.int64)
    exceedance_probs = model.regression.exceedance(
        np.bincount(text_ids, model.regression.weights[term_ids], len(texts))
    )
    toxic_probability = exceedance_probs.max(axis=1, initial=0)
    columns = {
        "expected_severity": grades[0] + exceedance_probs @ np.diff(grades),
        "grade": grades[(exceedance_probs > 0.5).sum(axis=1)],
        "toxic_probability": toxic_probability,
        "toxic": toxic_probability > 0.5,
    }
    return pa.record_batch(columns).to_struct_array()
