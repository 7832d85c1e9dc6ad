"""Detect license notices: retrieve candidate templates with MinHash LSH over text windows, then verify by containment.

Texts and templates are split into shingles of lowercase alphanumeric words. Each template is matched against sliding
windows with 50% overlap and a stride of at least 1.25 times the template length. A notice is therefore fully contained
in some window, regardless of its offset and even with some words inserted.

A window's signature uses only the shingles that occur in at least one template. This preserves containment, can only
increase the window's Jaccard similarity to a template, and filters out windows of ordinary prose before any shuffle.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from panelmill.llm.columns import document_key, let_bind, text_or_empty, map_word_ngrams
from panelmill.llm.joins import BROADCAST_ROWS, salted_join, prefiltered_join
from panelmill.storage.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
ROWS_PER_BAND = 2
WINDOW_SLACK = 1.25


def min_bands_for_recall(jaccard: Column, recall: float) -> Column:
    """Return the minimum number of LSH bands b for which the collision probability 1 - (1 - J^r)^b reaches `recall`."""
    return ceil(math.log1p(-recall) / log1p(-F.pow(jaccard, ROWS_PER_BAND))).cast("int")


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    recall: float = 0.999,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Match full documents against (license, text) templates. A license may have multiple templates.

    A window matches if it contains at least `min_containment` of a template's distinct shingles, including every
    shingle with a number, since numbers distinguish license versions. The band count is chosen so that even the least
    similar matching window is retrieved with probability `recall`. Overlapping matches are ranked by containment, then
    by length. Licenses that still tie are reported under one combined name, such as `ISC or MIT`.

    Null texts, empty texts and empty input produce no matches. Notices are detected at any position in texts of any
    length. Templates with a null license or shorter than one shingle are ignored. Duplicate rows are reported once,
    and null ids are preserved.

    Templates are broadcast if they have at most `broadcast_rows` shingles in total. Larger catalogs give the same
    result: a fixed-size Bloom filter keeps ordinary prose out of the shuffle, and salting spreads common licenses
    across tasks.

    Returns:
        The best match per document and license: `doc_id`, `license`, `containment`, and the `first_word` (0-based)
        and `n_words` of the matched passage.
    """
    prepared = _prepare_templates(templates, shingle_words, min_containment, recall)
    template_shingles = prepared.select(
        "stride", "n_bands", "fewest", explode("shingles").alias("shingle")
    )
    template_bands = prepared.select(
        "template", explode(_compute_band_keys(col("shingles"))).alias("band")
    )
    match_criteria = prepared.selectExpr(
        "template", "license", "needed", "decisive", "shingles AS wanted"
    )

    shingles = docs.select(
        document_key().alias("key"),
        posexplode(_build_shingles(shingle_words)).alias("at", "shingle"),
    )
    hits = prefiltered_join(
        shingles, template_shingles.distinct(), "shingle", "key", broadcast_rows
    )
    windows = (
        hits.withColumn(
            "window", explode(expr("array(at div stride, at div stride + 1)"))
        )
        .groupBy("key", "stride", "window", "n_bands", "fewest")
        .agg(collect_set(struct("at", "shingle")).alias("hits"))
        .where("size(hits) >= fewest")
    )
    window_bands = windows.select(
        "key",
        "window",
        "hits",
        explode(_compute_band_keys(col("hits.shingle"))).alias("band"),
    )
    candidate_pairs = (
        prefiltered_join(window_bands, template_bands, "band", "key", broadcast_rows)
        .drop("band")
        .distinct()
    )
    if template_shingles.count() <= broadcast_rows:
        candidates = candidate_pairs.join(broadcast(match_criteria), "template")
    else:
        candidates = salted_join(
            materialize(candidate_pairs), match_criteria, "template", "key"
        )

    verified = (
        candidates.withColumn("shared", array_intersect("hits.shingle", "wanted"))
        .where("size(shared) >= needed AND size(array_except(decisive, shared)) = 0")
        .withColumns(
            {"n_shared": size("shared"), "containment": size("shared") / size("wanted")}
        )
    )
    # All remaining steps operate per document, so repartition by key once and reuse that shuffle.
    return _select_best_per_license(
        _resolve_overlapping_matches(
            verified.drop("wanted", "decisive").repartition("key")
        ),
        shingle_words,
    )


def _build_shingles(shingle_words: int) -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)
    return let_bind(
        words,
        lambda tokens: map_word_ngrams(
            tokens, shingle_words, lambda ngram, _: concat_ws(" ", *ngram)
        ),
    )


def _compute_band_keys(shingles: Column) -> Column:
    """Compute one LSH key per band from `ROWS_PER_BAND` MinHash values. Keys of different strides do not collide."""

    def band_key(hashes: Column, band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return array_min(
                transform(hashes, lambda x: xxhash64(x, band * ROWS_PER_BAND + row))
            )

        return xxhash64("stride", *map(min_hash, range(ROWS_PER_BAND)))

    band_ids = sequence(lit(1), "n_bands")
    shingle_hashes = transform(shingles, lambda shingle: xxhash64(shingle))
    return let_bind(
        shingle_hashes,
        lambda hashes: transform(band_ids, lambda band: band_key(hashes, band)),
    )


def _prepare_templates(
    templates: DataFrame, shingle_words: int, min_containment: float, recall: float
) -> DataFrame:
    """Compute each template's shingles, required shingle count (`needed`) and window stride.

    Also attach the per-stride band count (`n_bands`) and minimum hit count (`fewest`).
    """
    shingles = sort_array(array_distinct(_build_shingles(shingle_words))).alias(
        "shingles"
    )
    length = size(_build_shingles(shingle_words)).alias("length")
    deduplicated = (
        templates.select("license", shingles, length)
        .where("license IS NOT NULL AND length > 0")
        .distinct()
    )
    enriched = deduplicated.withColumns(
        {
            "template": xxhash64("license", "shingles", "length"),
            "needed": greatest(
                ceil(F.round(min_containment * size("shingles"), 9)), lit(1)
            ),
            "decisive": F.filter(
                "shingles", lambda shingle: shingle.rlike("(^| )[0-9]+( |$)")
            ),
            "stride": F.pow(2, ceil(log2(WINDOW_SLACK * col("length")))).cast("long"),
        }
    )
    min_jaccard = expr("needed / (2 * stride + size(shingles) - needed)")
    stride_aggs = [
        F.max(min_bands_for_recall(min_jaccard, recall)).alias("n_bands"),
        F.min("needed").alias("fewest"),
    ]
    # Strides are powers of two, so the aggregate has fewer than 64 rows and is safe to broadcast.
    return materialize(
        enriched.join(broadcast(enriched.groupBy("stride").agg(*stride_aggs)), "stride")
    )


def _resolve_overlapping_matches(verified: DataFrame) -> DataFrame:
    """Assign each shingle position to its top-ranked match, and keep matches that retain a majority of their shingles.

    If a shingle occurs more than once in a window, a match uses the occurrence closest to its median position.
    """
    match_cols = ["key", "template", "window", "license", "containment", "n_shared"]
    shared_hits = verified.withColumn(
        "own",
        expr("sort_array(filter(hits, hit -> array_contains(shared, hit.shingle)))"),
    )
    occurrences = shared_hits.select(
        *match_cols, expr("own[int(size(own) / 2)].at AS middle"), inline("own")
    )
    positions = occurrences.groupBy(*match_cols, "shingle").agg(
        expr("min_by(at, abs(at - middle + 0.25)) AS at")
    )
    by_position = Window.partitionBy("key", "at")
    rank_order = [desc("containment"), desc("n_shared")]
    ranked = positions.withColumn(
        "rank",
        row_number().over(
            by_position.orderBy(*rank_order, "license", "template", "window")
        ),
    )
    ranked = ranked.withColumn(
        "tied",
        sort_array(collect_set("license").over(by_position.orderBy(*rank_order))),
    )
    # A match is ambiguous only if every shingle assigned to it is tied with another license.
    license_name = array_join(
        F.min(struct(size("tied"), "tied"))["tied"], " or "
    ).alias("name")
    match_aggs = [
        count("*").alias("n_won"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        license_name,
    ]
    resolved = (
        ranked.where("rank = 1")
        .groupBy(*match_cols)
        .agg(*match_aggs)
        .where("2 * n_won > n_shared")
    )
    return resolved.withColumn("license", col("name"))


def _select_best_per_license(matches: DataFrame, shingle_words: int) -> DataFrame:
    best_match = F.max(
        struct(
            "containment",
            "n_shared",
            (-col("first")).alias("earliness"),
            "first",
            "last",
        )
    )
    return (
        matches.groupBy("key", "license")
        .agg(best_match.alias("best"))
        .selectExpr(
            "key.doc_id",
            "license",
            "best.containment",
            "bigint(best.first) AS first_word",
            f"bigint(best.last - best.first + {shingle_words}) AS n_words",
        )
    )
