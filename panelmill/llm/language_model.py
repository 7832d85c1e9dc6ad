"""Score documents by their likelihood under a hidden Markov language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A null or empty text consists of
just the end token. The vocabulary contains every training token and is kept as a distributed table. All words use the
same class-based emission model: a state emits a word class, derived from the word's suffix and length, and the class
emits the word with add-one smoothing, reserving one extra pseudocount for all out-of-vocabulary words. The model is
therefore a proper distribution over an open vocabulary, and the part that is sent to tasks has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    log10,
    monotonically_increasing_id,
)

from panelmill.llm import blocks
from panelmill.llm.blocks import NOT_SPACE, TokenizedBlock
from panelmill.llm.columns import text_or_empty
from panelmill.llm.hmm import Hmm, expected_counts, log10_likelihoods
from panelmill.llm.joins import hot_key_join
from panelmill.storage.scratch import materialize

NUM_WORD_CLASSES = 4093

_SYMBOL_DTYPE = np.dtype("<u2")
_BLOCK_BYTES, _BLOCK_TOKENS = 3 << 20, 1 << 19
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_common long, log_counts double, log_probability double, rare array<binary>"


class Lexicon(NamedTuple):
    """The most frequent words and their counts. The choice of words affects only what is shuffled, not the scores."""

    words: pa.Array
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained class-based HMM language model.

    `symbol_weights` holds the sum of the add-one smoothed word counts for each class. `rare_words` (word, n) holds
    the words that are not in `lexicon`.
    """

    hmm: Hmm
    lexicon: Lexicon
    symbol_weights: np.ndarray
    rare_words: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    n_states: int = 8,
    iterations: int = 6,
    lexicon_words: int = 262_144,
) -> LanguageModel:
    """Train with Baum-Welch, treating each row's text as one sequence. On empty input, all words are equally likely.

    In each iteration, tasks compute expected counts, Spark aggregates them by class, and only the sums are collected.

    Args:
        lexicon_words: Maximum number of words whose counts are sent to every task. The rest are looked up with a join.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "word binary, word_class int, n long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word", "word_class").agg(F.sum("n").alias("n"))
    )

    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts. Words tied across the lexicon cutoff are all
    # excluded from it.
    counts, n_words = (
        np.array(vocabulary.groupBy("n").count().orderBy(desc("n")).collect(), int)
        .reshape(-1, 2)
        .T
    )
    is_rare = col("n") <= int(counts[np.cumsum(n_words) > lexicon_words].max(initial=0))
    common_words = vocabulary.where(~is_rare).select("word", "n").toArrow()
    lexicon = Lexicon(
        common_words["word"].combine_chunks().cast(pa.large_binary()),
        common_words["n"].to_numpy(),
    )

    weights = np.ones(NUM_WORD_CLASSES)
    for word_class, weight in (
        vocabulary.groupBy("word_class").agg(F.sum(col("n") + 1)).collect()
    ):
        weights[word_class] += weight

    # A block takes one time step per token of its longest text, so sort to batch texts of similar length together.
    encoded_df = materialize(
        texts.mapInArrow(_encode_texts, "symbols binary").sortWithinPartitions(
            length("symbols")
        )
    )
    hmm = _initialize_hmm(weights, n_states)
    for _ in range(iterations):
        hmm = _reestimate(_aggregate_expected_counts(encoded_df, hmm), weights)
    return LanguageModel(
        hmm,
        lexicon,
        weights,
        vocabulary.where(is_rare),
        int(counts @ n_words),
        int(n_words.sum()),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents, returning one row per input row, including duplicates and rows with a null id.

    A word is shuffled for the count lookup only if it is rare in both the training data and `docs`, so no word can
    skew that join.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability under an add-one
        unigram baseline), `score` (log10 probability under the hidden Markov model) and `perplexity`.
    """
    score_block = partial(_score_block, model.hmm, model.lexicon, model.symbol_weights)
    partial_scores = blocks.map_text_blocks(
        col("text"), score_block, _PARTIAL_SCORE_SCHEMA, _BLOCK_BYTES
    )
    scored_df = docs.select("doc_id", partial_scores.alias("partly"))
    # Materialize so that the generated row ids are stable.
    scored_df = materialize(
        scored_df.select(
            "doc_id", "partly.*", monotonically_increasing_id().alias("row")
        )
    )

    rare_df = hot_key_join(
        scored_df.select("row", explode("rare").alias("word")), model.rare_words, "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    score = expr("log_probability + log_rare")
    joined_df = scored_df.join(rare_df, "row", "left").fillna(0, ["n_rare", "log_rare"])
    return joined_df.select(
        "doc_id",
        "n_tokens",
        expr("n_common + n_rare").alias("n_known"),
        (expr("log_counts + log_rare") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> TokenizedBlock:
    """Tokenize texts, appending the empty string as the end token because it cannot occur as a word."""
    words = blocks.split_words(pc.ascii_lower(texts), NOT_SPACE)
    data, offsets = blocks.to_bytes(words.values)
    tokens = blocks.binary_array_from_bytes(
        data, np.insert(offsets, words.offsets[1:], offsets[words.offsets[1:]])
    )
    return TokenizedBlock(tokens, words.offsets + np.arange(len(words.offsets)))


def hash_word_classes(words: pa.Array) -> np.ndarray:
    """Hash each word to a class by its last three bytes and whether it is longer, which distinguishes short words."""
    data, offsets = blocks.to_bytes(words)
    preceding_bytes = np.ndarray(
        len(data) + 1, ">u4", bytes(4) + data.tobytes(), strides=1
    )
    suffixes = (
        preceding_bytes[offsets[1:]] & (1 << 8 * np.diff(offsets).clip(max=3)) - 1
    )
    return ((2 * suffixes + (np.diff(offsets) > 3)) % NUM_WORD_CLASSES).astype(np.int32)


def _iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedBlock]:
    for batch in batches:
        for block_slice in blocks.iter_block_slices(batch["text"], 2 * _BLOCK_BYTES):
            yield _tokenize(batch["text"][block_slice])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_blocks(batches):
        words, counts = pc.value_counts(tokens.values).flatten()
        yield pa.record_batch(
            {
                "word": words.cast(pa.binary()),
                "word_class": hash_word_classes(words),
                "n": counts,
            }
        )


def _encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_blocks(batches):
        symbols = hash_word_classes(tokens.values).astype(_SYMBOL_DTYPE)
        offsets = tokens.offsets * _SYMBOL_DTYPE.itemsize
        yield pa.record_batch(
            {
                "symbols": blocks.binary_array_from_bytes(symbols, offsets).cast(
                    pa.binary()
                )
            }
        )


def _initialize_hmm(weights: np.ndarray, n_states: int) -> Hmm:
    """Initialize an HMM with randomly perturbed unigram emissions.

    Self-transition probabilities start high, so that states are differentiated by neighbouring words.
    """
    rng = np.random.default_rng(0)
    emissions = weights[:, None] * rng.lognormal(0, 1, (len(weights), n_states))
    transitions = 0.95 * np.eye(n_states) + 0.05 * rng.dirichlet(
        np.ones(n_states), n_states
    )
    return Hmm(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def _aggregate_expected_counts(encoded_df: DataFrame, hmm: Hmm) -> Hmm:
    """Sum the expected counts across partitions, stacked into a single table with one column per state."""
    states = [f"state_{i}" for i in range(len(hmm.start))]
    schema = ", ".join(["row long", *[f"{state} double" for state in states]])
    hmm_float32 = Hmm(*[param.astype(np.float32) for param in hmm])
    partial_sums = encoded_df.mapInArrow(
        partial(_count_partition, hmm_float32, states), schema
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("row").sum(*states).toArrow().columns
    )
    counts = np.zeros_like(np.vstack(hmm))
    counts[row_indices] = np.column_stack(sums)
    return Hmm(counts[0], counts[1 : len(states) + 1], counts[len(states) + 1 :])


def _count_partition(
    hmm: Hmm, states: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(np.vstack(hmm).shape)
    for batch in batches:
        for block_slice in blocks.iter_block_slices(
            batch["symbols"], _BLOCK_TOKENS * _SYMBOL_DTYPE.itemsize
        ):
            data, offsets = blocks.to_bytes(batch["symbols"][block_slice])
            symbols = data.view(_SYMBOL_DTYPE).astype(int)
            counts += np.vstack(
                expected_counts(hmm, symbols, offsets // _SYMBOL_DTYPE.itemsize)
            )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([nonzero_rows, *counts[nonzero_rows].T], ["row", *states])


def _reestimate(counts: Hmm, weights: np.ndarray) -> Hmm:
    """Run the M-step, distributing the add-one pseudocounts across states in proportion to their occupancy."""
    start = counts.start + 1
    transitions = counts.transitions + 1
    occupancy = counts.emissions.sum(axis=0) + 1
    pseudocounts = np.maximum(weights - counts.emissions.sum(axis=1), 1)
    emissions = counts.emissions + np.outer(pseudocounts, occupancy / occupancy.sum())
    return Hmm(
        start / start.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions / emissions.sum(axis=0),
    )


def _score_block(
    hmm: Hmm, lexicon: Lexicon, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute partial scores using a count of zero for out-of-lexicon words, and return those words for lookup."""
    tokens = _tokenize(texts)
    symbols = hash_word_classes(tokens.values)
    lexicon_indices = (
        pc.index_in(tokens.values, lexicon.words)
        .fill_null(len(lexicon.words))
        .to_numpy()
    )
    text_indices = blocks.offsets_to_segment_ids(tokens.offsets)
    is_rare = lexicon_indices == len(lexicon.words)
    log_counts = np.bincount(
        text_indices, np.log10(np.append(lexicon.counts, 0) + 1)[lexicon_indices]
    )
    log_word_given_class = log_counts - np.bincount(
        text_indices, np.log10(weights)[symbols]
    )
    rare_offsets = blocks.lengths_to_offsets(is_rare)[tokens.offsets].astype(np.int32)
    columns = {
        "n_tokens": np.diff(tokens.offsets),
        "n_common": np.diff(tokens.offsets - rare_offsets),
        "log_counts": log_counts,
        "log_probability": log10_likelihoods(hmm, symbols, tokens.offsets)
        + log_word_given_class,
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.values.filter(is_rare).cast(pa.binary())
        ),
    }
    return pa.record_batch(columns).to_struct_array()
