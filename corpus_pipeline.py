"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. All stages except the last preserve the input schema,
including extra columns. Every stage returns an empty result for empty input. Long texts are never truncated; only
packing splits them, and it preserves every token.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from panelmill.llm.decontamination import drop_contaminated
from panelmill.llm.packing import assemble_sequences, pack_documents
from panelmill.llm.quality import fit_quality_rules, filter_by_quality
from panelmill.llm.queries import default_tokenizer_path, read_table
from panelmill.llm.secret_examples import generate_synthetic_findings
from panelmill.llm.secret_scan import fit_secret_classifier, redact_secrets
from panelmill.llm.simhash import drop_near_duplicates
from panelmill.session import build_session
from panelmill.storage.scratch import clear_scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed or learned quality rules, including null and empty texts.

    Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. Other rows are unchanged, and none are dropped."""
    return redact_secrets(
        docs,
        fit_secret_classifier(generate_synthetic_findings(spark)),
        path="source",
        length="n_chars",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null text is encoded as a single EOS token.
    """
    return pack_documents(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    try:
        assemble_sequences(run(spark, args.input)).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
