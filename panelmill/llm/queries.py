"""Each corpus operator applied to a whole table, as a function of (spark, data_dir).

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from panelmill.llm.decontamination import find_overlap
from panelmill.llm.language_id import fit_language_filters, identify_languages
from panelmill.llm.language_model import fit_language_model, score_documents
from panelmill.llm.lexical_search import build_index, search
from panelmill.llm.license_notices import build_default_templates
from panelmill.llm.licenses import find_licenses
from panelmill.llm.packing import pack_documents
from panelmill.llm.quality import fit_quality_rules, evaluate_quality
from panelmill.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from panelmill.llm.secret_examples import generate_synthetic_findings
from panelmill.llm.secret_scan import fit_secret_classifier, scan_secrets
from panelmill.llm.simhash import near_duplicate_groups
from panelmill.llm.toxicity import fit_severity_model, score_toxicity
from panelmill.llm.warc import build_page_index, read_warc, write_warc
from panelmill.llm.whitening import fit_whitening, identity_error, whiten
from panelmill.storage.scratch import materialize, new_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
# An embedding in fixed point, in which sums are exact. An entry that is not finite or fits no long becomes null.
_FIXED_POINT_SQL = "transform(embedding, c -> IF(abs(c) < 9e15, floor(1024 * double(c)) + 100000, NULL))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def default_tokenizer_path() -> Path:
    """The byte-level BPE vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document is in the fold that a model does not learn from. One with a null id is not."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages in `output`, or in scratch space, and describe each page as it reads back from there."""
    archives = write_warc(
        read_table(spark, data_dir, "pages"), output or new_scratch_folder(spark)
    )
    return build_page_index(read_warc(archives, keep_payloads=False))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret, with the forest's verdict. Its digest stands in for its text."""
    classifier = fit_secret_classifier(generate_synthetic_findings(spark))
    findings = scan_secrets(
        read_table(spark, data_dir, "documents"), classifier, path="source"
    )
    digest = sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "length", digest, "score", "is_secret")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main counts, and whether the fixed rules and those learned from the quality labels keep it."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = evaluate_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hex, and the least id that links of at most four differing bits lead to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by filters built from three quarters of the documents. The rest is `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_filters(docs.where(~held_out(4)))
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of six sevenths of the documents. The rest is `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(7)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    counts = ["n_tokens", "n_known", train_tokens]
    scores = ["base_score", "score", "perplexity"]
    return score_documents(docs, model).select("doc_id", held_out(7), *counts, *scores)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common licenses that each document declares, and where. Documents without a notice have no row."""
    return find_licenses(
        read_table(spark, data_dir, "documents"), build_default_templates(spark)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected severity, on the scale of the grades in the `toxic` labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_severity_model(docs, read_table(spark, data_dir, "labels"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words lie in a passage of ten words from the benchmark, and from which items."""
    overlap = find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    longest = expr("get(filter(matches, match -> match.length = longest_match), 0)")
    place = longest["start"].alias("match_start"), longest["item_id"].alias(
        "match_item_id"
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest,
        "contaminated",
        "longest_match",
        *place,
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that BM25 ranks highest for each benchmark item: the likely sources of its wording."""
    return search(
        build_index(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finite embedding, in fixed point, on each of the eight leading components, with figures to verify them by.

    `deviation` is the exact squared distance of n times the vector from the sum of all, or null if no long holds it.
    `identity_error` is measured on the whitened vectors themselves.
    """
    fixed = materialize(
        read_table(spark, data_dir, "embeddings").selectExpr(
            "vec_id", f"{_FIXED_POINT_SQL} AS x"
        )
    )
    model = fit_whitening(fixed, column="x")
    n = lit(model.moments.n).cast("long")
    sums = lit(model.moments.sums).cast("array<long>")
    gaps = zip_with(
        "x", sums, lambda entry, total: try_subtract(try_multiply(n, entry), total)
    )
    deviation = aggregate(
        gaps,
        lit(0).cast("long"),
        lambda total, gap: try_add(total, try_multiply(gap, gap)),
    )
    rows = materialize(
        whiten(fixed, model, "x").select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return rows.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error(rows)).alias("identity_error"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good. The model trusts the good labels of two thirds; the rest is `held_out`."""
    described = extract_document_features(read_table(spark, data_dir, "documents"))
    unseen = held_out(3, fold=1)
    trusted = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~unseen
    )
    scores = score_quality(described, fit_quality_model(described, trusted))
    return scores.select("doc_id", unseen, "score", "predicted")
