"""Ranked lexical search: BM25 over a document-sharded inverted index, evaluated with Block-Max MaxScore.

Each task splits its input documents into shards and indexes them locally, so no text is shuffled and posting list
length is bounded by the shard size. A search shuffles only the compressed posting lists of its query terms. Each shard
returns its top-k documents per query, and these results are merged. Term weights and length normalization use
corpus-wide statistics, and scores are integers, so the result does not depend on how documents are sharded.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    translate,
    xxhash64,
)

from panelmill.llm.blocks import (
    ALPHANUMERIC,
    TokenizedBlock,
    iter_block_slices,
    map_text_blocks,
    split_words,
)
from panelmill.llm.columns import text_or_empty
from panelmill.llm.joins import salted_join, screen
from panelmill.llm.max_score import find_top_documents
from panelmill.llm.postings import POSTING_LIST_SCHEMA, PostingLists, compress_lists
from panelmill.storage.scratch import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Broadcast the query terms when total query text is within this size. The term table is at most about 20x larger.
BROADCAST_QUERY_BYTES = 2 << 20

# The empty term never occurs in text. It keys each shard's document metadata row, which is joined like a posting list.
_DOCUMENTS_SENTINEL = b""
_ROW_BATCH_SIZE = 1 << 15


class Bm25(NamedTuple):
    """BM25 statistics and parameters: the number of documents with any term, the total term count, k1 and b."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return k1 * (1 - b + b * length / mean length) in thousandths, using Python integers to avoid overflow."""
        scaled_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )

    def weight(self, doc_frequency: Column) -> Column:
        """Return the non-negative inverse document frequency in thousandths."""
        return floor(1000 * ln(lit(2.0 * self.n_docs + 2) / (2 * doc_frequency + 1)))


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index. `lists` has one row per (shard, term), plus one row of `doc_ids` and `norms` per shard."""

    lists: DataFrame
    scoring: Bm25


def build_index(
    docs: DataFrame,
    k1_tenths: int = 8,
    b_percent: int = 75,
    shard_bytes: int = 16 << 20,
) -> SearchIndex:
    """Build a full-text index, materialized in shared scratch storage for reuse across searches.

    Null and empty texts have no terms, so they are excluded from corpus statistics and search results. Duplicate rows
    are indexed as separate documents, and null ids are preserved. A text larger than `shard_bytes` gets its own shard.
    Empty input produces an index that matches nothing. Extra columns are ignored.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
        )
    texts = docs.select("doc_id", col("text").cast("string")).where("text != ''")
    doc_lengths = texts.select(
        map_text_blocks(col("text"), _count_terms, "long").alias("n")
    )
    scoring = Bm25(
        *doc_lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first(),
        k1_tenths,
        b_percent,
    )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, term binary, {POSTING_LIST_SCHEMA}, doc_ids array<{id_type}>, norms array<long>"
    # A shard's id is the id of its first row. Row ids are stable once the index is materialized.
    numbered = texts.withColumn("row", monotonically_increasing_id())
    return SearchIndex(
        materialize(
            numbered.mapInArrow(partial(_index_shards, scoring, shard_bytes), schema)
        ),
        scoring,
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    top_k: int = 10,
    batch_bytes: int = 256 << 10,
) -> DataFrame:
    """Return the exact `top_k` documents with a positive score for each query (item_id, text).

    Terms are weighted by their frequency in the query. Ties are broken by ascending id, nulls last. Queries that are
    null, empty or have no indexed term return no rows. Queries are deduplicated on (item_id, text); ids may be null or
    shared by different texts. There is no limit on query count or length: queries are grouped into batches of about
    `batch_bytes` of text, and each batch is evaluated against each shard separately.

    Returns:
        `item_id`, `rank` (1-based), `doc_id` and `score`.
    """
    if top_k < 1:
        raise ValueError("top_k must be positive")
    distinct_queries = queries.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    numbered_queries = materialize(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )
    (n_bytes,) = numbered_queries.selectExpr(
        "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()
    query_terms = materialize(
        _group_queries_by_term(numbered_queries, 1 + n_bytes // batch_bytes)
    )

    posting_lists = materialize(screen(index.lists, query_terms, "term"))
    term_weights = posting_lists.groupBy("term").agg(
        index.scoring.weight(F.sum("n_docs")).alias("weight")
    )
    weighted_terms = query_terms.join(term_weights, "term").where(
        "weight IS DISTINCT FROM 0"
    )
    if n_bytes <= BROADCAST_QUERY_BYTES:
        query_postings = posting_lists.join(broadcast(weighted_terms), "term")
    else:
        query_postings = salted_join(posting_lists, weighted_terms, "term", "shard")

    id_type = posting_lists.schema["doc_ids"].dataType.elementType.simpleString()
    # Compressed posting lists are small but expensive to score, so Spark must not coalesce these partitions by size.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = query_postings.repartition(n_partitions, "shard", "batch").groupBy(
        "shard", "batch"
    )
    hits = groups.applyInArrow(
        lambda rows: _search_shard(rows, top_k),
        f"query long, doc_id {id_type}, score long",
    )
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    top_hits = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top_k
    )
    return top_hits.join(numbered_queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _group_queries_by_term(queries: DataFrame, n_batches: int) -> DataFrame:
    """Return (term, batch, uses), where `uses` lists the batch's queries containing the term and its count in each.

    The sentinel term is appended to every query because all queries need the shard's document metadata.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = array_append(
        regexp_extract_all(lowercased, lit(TERM_PATTERN), 0).cast("array<binary>"),
        lit(_DOCUMENTS_SENTINEL),
    )
    term_counts = (
        queries.select("query", explode(terms).alias("term"))
        .groupBy("query", "term")
        .count()
    )
    batch = pmod(xxhash64("query"), lit(n_batches)).alias("batch")
    return term_counts.groupBy("term", batch).agg(
        collect_list(struct("query", "count")).alias("uses")
    )


def _tokenize(texts: pa.Array) -> TokenizedBlock:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _count_terms(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(split_words(texts, ALPHANUMERIC).offsets))


def _index_shards(
    scoring: Bm25, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        for rows in iter_block_slices(batch["text"], shard_bytes // 8):
            if buffered_bytes + batch[rows].nbytes > shard_bytes and buffer:
                yield from _index_shard(pa.concat_batches(buffer), scoring)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[rows])
            buffered_bytes += buffer[-1].nbytes
    if buffer:
        yield from _index_shard(pa.concat_batches(buffer), scoring)


def _index_shard(shard: pa.RecordBatch, scoring: Bm25) -> list[pa.RecordBatch]:
    """Build the index rows for one shard. Documents are numbered by ascending id so that ties are broken by id."""
    shard_id, shard = shard["row"][0], shard.sort_by("doc_id")
    terms, term_ids, lengths = _encode_terms(shard["text"])
    if not len(terms):
        return []
    pairs, frequencies = np.unique(
        term_ids * len(shard) + np.repeat(np.arange(len(shard)), lengths),
        return_counts=True,
    )
    norms = scoring.norms(lengths)
    posting_lists = compress_lists(
        np.bincount(pairs // len(shard)), pairs % len(shard), frequencies, norms
    )
    doc_metadata = {"doc_ids": shard["doc_id"], "norms": norms}
    doc_metadata = {
        column: pa.ListArray.from_arrays([0, len(shard)], values)
        for column, values in doc_metadata.items()
    }
    tables = [
        pa.table({"term": terms, **posting_lists}),
        pa.table({"term": [_DOCUMENTS_SENTINEL], **doc_metadata}),
    ]
    rows = pa.concat_tables(tables, promote_options="default")
    return rows.add_column(0, "shard", pa.repeat(shard_id, len(rows))).to_batches(
        _ROW_BATCH_SIZE
    )


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the texts into a vocabulary, a flat array of term ids and the term count of each text."""
    blocks = [_tokenize(texts[rows]) for rows in iter_block_slices(texts)]
    encoded = pa.concat_arrays([block.values for block in blocks]).dictionary_encode()
    lengths = np.concatenate([np.diff(block.offsets) for block in blocks])
    return (
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy().astype(np.int64),
        lengths,
    )


def _search_shard(rows: pa.Table, top_k: int) -> pa.Table:
    """Return one shard's top-k hits for each query in a batch as (query, doc_id, score)."""
    is_posting_list = pc.not_equal(rows["term"], _DOCUMENTS_SENTINEL)
    posting_lists = rows.filter(is_posting_list)
    doc_metadata = rows.filter(pc.invert(is_posting_list))
    index = PostingLists(posting_lists, doc_metadata["norms"][0].values.to_numpy())

    query_terms = posting_lists["uses"].combine_chunks()
    list_ids = pc.list_parent_indices(query_terms).to_numpy().astype(np.int64)
    query_ids, term_counts = (
        field.to_numpy() for field in query_terms.flatten().flatten()
    )
    weights = posting_lists["weight"].to_numpy()[list_ids] * term_counts
    order = np.argsort(query_ids)
    hits = [
        (query_ids[term_indices[0]], *hit)
        for term_indices in np.split(
            order, np.flatnonzero(np.diff(query_ids[order])) + 1
        )
        for hit in find_top_documents(
            index, list_ids[term_indices], weights[term_indices], top_k
        )
    ]
    query, doc, score = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "query": query,
            "doc_id": doc_metadata["doc_ids"][0].values.take(doc),
            "score": score,
        }
    )
