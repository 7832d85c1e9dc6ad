"""Reference implementations of selected queries in plain DuckDB SQL. Used only by tests to compute expected results."""

# Valid only for URLs that need no percent-encoding.
WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       coalesce(url, 'about:blank') AS url, NULL::VARCHAR AS error
FROM originals
"""

_TOKENIZE_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id, {_TOKENIZE_SQL} AS words FROM benchmark
), windows AS (
    SELECT item_no, item_id, place, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
), texts AS (
    SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents
), passages AS (
    SELECT doc_id, unnest([{{'start': n, 'passage': words[n:n + size - 1]}} FOR n IN range(1, len(words) - size + 2)],
                          max_depth := 2)
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS size FROM texts)
), found AS (
    SELECT doc_id, item_no, item_id, start, len(passage) AS size, start - place AS shift,
           start - row_number() OVER (PARTITION BY doc_id, item_no, start - place ORDER BY start) AS run
    FROM passages JOIN windows USING (passage)
), matches AS (
    SELECT doc_id, item_id, range(min(start), max(start + size)) AS covered,
           row_number() OVER (PARTITION BY doc_id, item_no
                              ORDER BY min(start) - max(start + size), min(start) - shift, min(start)) = 1 AS is_best
    FROM found GROUP BY doc_id, item_no, item_id, shift, run
), hits AS (
    SELECT doc_id, list_unique(flatten(list(covered)))::BIGINT AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids,
           min({{'shortness': -len(covered), 'start': covered[1] - 1, 'item': item_id}}) FILTER (is_best) AS longest
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
       coalesce(-longest.shortness, 0) AS longest_match, longest.start AS match_start, longest.item AS match_item_id
FROM texts LEFT JOIN hits USING (doc_id)
"""

BENCHMARK_RANKINGS = f"""
WITH texts AS (
    SELECT doc_id, {_TOKENIZE_SQL} AS terms FROM documents
), corpus AS (
    SELECT count_if(len(terms) > 0)::BIGINT AS n_docs, sum(len(terms))::BIGINT AS n_terms FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf,
           25 + 75 * n * (SELECT n_docs FROM corpus) // (SELECT n_terms FROM corpus) AS norm
    FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM texts) GROUP BY doc_id, term, n
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT n_docs FROM corpus) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
), asked AS (
    SELECT item_no, item_id, unnest({_TOKENIZE_SQL}) AS term
    FROM (SELECT *, row_number() OVER () AS item_no FROM (SELECT DISTINCT item_id, text FROM benchmark))
), scores AS (
    SELECT item_no, item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
