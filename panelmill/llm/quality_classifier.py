"""Score document quality with a classifier trained on trusted examples and the unlabelled corpus.

Only positive examples are needed, and they are easy to identify. The negative class is inferred from how the corpus
differs from the trusted documents. See `positive_unlabelled` for the method and `text_features` for the features.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, pmod, xxhash64

from panelmill.llm.blocks import binary_array_from_bytes, map_text_blocks, to_bytes
from panelmill.llm.joins import lookup_join
from panelmill.llm.positive_unlabelled import Scan, SampleStats, fit_weights, sigmoid
from panelmill.llm.reduction import sum_over_batches
from panelmill.llm.text_features import (
    N_FEATURES,
    STATISTICS,
    WORD_BUCKETS,
    extract_text_features,
)
from panelmill.storage.scratch import materialize

# Expected weight scales. Word buckets are numerous and noisy, so they are regularised more than the text statistics.
INTERCEPT_DEVIATION = 10.0
STATISTIC_DEVIATION = 3.0
BUCKET_DEVIATION = 0.5

# Features are in [0, 1] and are quantized to one byte each.
_QUANTIZATION_SCALE = 255
_N_WEIGHTS = 1 + N_FEATURES


class QualityModel(NamedTuple):
    """Model weights (the intercept, then one per feature) and the class prior of good documents used to fit them."""

    weights: np.ndarray
    prior: float


def extract_document_features(docs_df: DataFrame) -> DataFrame:
    """Materialize (doc_id, features) for each row in shared scratch space, so fitting and scoring never read the text.

    Features depend only on the text, which is never truncated. Null text is treated as empty. Duplicate rows and null
    ids are preserved, and other columns are ignored.
    """
    return materialize(
        docs_df.select(
            "doc_id",
            map_text_blocks(col("text"), _encode_features, "binary").alias("features"),
        )
    )


def fit_quality_model(
    features_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on all rows from `extract_document_features`. Each scan collects only a fixed-size aggregate.

    Args:
        trusted_df: The `doc_id` of known good documents, which should be a representative sample of the good ones.
            Null, duplicate and unknown ids are ignored. With no trusted documents, or an empty corpus, the model
            scores every text 0.5.
        prior: Fraction of good documents in the corpus. Estimated from the data if None.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("prior must be above 0 and at most 1")
    trusted_ids_df = (
        trusted_df.select("doc_id").dropna().distinct().withColumn("trusted", lit(True))
    )
    flagged_df = lookup_join(features_df, trusted_ids_df, "doc_id", "features")
    examples_df = materialize(
        flagged_df.select("features", isnotnull("trusted").alias("trusted"))
    )

    def scan_fold(fold: int | None, weights: np.ndarray) -> Scan:
        # Assign folds by hashing the features, so duplicate texts cannot leak between training and evaluation.
        fold_df = (
            examples_df
            if fold is None
            else examples_df.where(pmod(xxhash64("features"), lit(2)) == fold)
        )
        sums = sum_over_batches(
            fold_df,
            partial(_summarise_batch, weights),
            (2, sum(SampleStats.sizes(_N_WEIGHTS))),
        )
        # Trusted documents are part of the corpus, so they are also included in the unlabelled sample.
        return Scan(
            weights,
            SampleStats.of(sums[0], _N_WEIGHTS),
            SampleStats.of(sums.sum(axis=0), _N_WEIGHTS),
        )

    group_stddevs = [INTERCEPT_DEVIATION, STATISTIC_DEVIATION, BUCKET_DEVIATION]
    return QualityModel(
        *fit_weights(
            scan_fold,
            np.repeat(group_stddevs, [1, len(STATISTICS), WORD_BUCKETS]),
            prior,
        )
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for each row from `extract_document_features`.

    `score` is the probability that the text is good, and identical texts get identical scores. `predicted` is 1 if the
    score is at least 0.5.
    """

    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid((_decode_features(features) * model.weights).sum(axis=1))
        )

    scored_df = features_df.select(
        "doc_id", arrow_udf(predict_proba, "double")(col("features")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _encode_features(texts: pa.Array) -> pa.Array:
    quantized = np.rint(extract_text_features(texts) * _QUANTIZATION_SCALE).astype(
        np.uint8
    )
    return binary_array_from_bytes(
        quantized.ravel(), np.arange(len(texts) + 1) * N_FEATURES
    ).cast(pa.binary())


def _decode_features(encoded: pa.Array) -> np.ndarray:
    return (
        np.insert(
            to_bytes(encoded)[0].reshape(-1, N_FEATURES), 0, _QUANTIZATION_SCALE, axis=1
        )
        / _QUANTIZATION_SCALE
    )


def _summarise_batch(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    features = _decode_features(batch["features"])
    is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
    return np.stack(
        [
            SampleStats.sums(features[mask], weights)
            for mask in (is_trusted, ~is_trusted)
        ]
    )
