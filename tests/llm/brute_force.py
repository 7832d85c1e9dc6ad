"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from tests.support.tables import make_arrow_table

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize_lowercase(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_MAP))


def windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated = {
        start + offset
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = tokenize_lowercase(text)
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    unsigned = [(key, bits % 2**64) for key, bits in fingerprints.items()]
    edges = (
        (a, b)
        for a, x in unsigned
        for b, y in unsigned
        if a < b and (x ^ y).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def find_benchmark_hits(
    texts: Iterable[str | None], items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return (n_words, n_hit, sorted item ids) for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := _BENCHMARK_WORD_PATTERN.findall(
            (text or "").translate(_ASCII_LOWERCASE_MAP)
        ):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words, hit_positions, matched_ids = (
            _BENCHMARK_WORD_PATTERN.findall(
                (text or "").translate(_ASCII_LOWERCASE_MAP)
            ),
            set(),
            set(),
        )
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return results


def compute_unigram_scores(
    training_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, float]]:
    """Return (n_tokens, n_known, add-one smoothed log10 probability) for each text. None represents the end token."""
    vocab_counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    total = vocab_counts.total() + len(vocab_counts) + 1
    counts_per_text = (
        [vocab_counts[token] for token in [*tokenize_lowercase(text), None]]
        for text in texts
    )
    return [
        (
            len(counts),
            sum(n > 0 for n in counts),
            sum(math.log10((n + 1) / total) for n in counts),
        )
        for counts in counts_per_text
    ]


def build_archive_records(pages: Iterable[tuple[int, str | None]]) -> list[tuple]:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) per (page_id, html), sorted by id."""
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return rows


def compute_bm25_rankings(
    docs: Iterable[tuple], items: Iterable[tuple], top_k: int = 10
) -> Counter:
    """Score every (doc_id, text) for every (item_id, text) and return the top (item_id, rank, doc_id, score) rows."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            _BENCHMARK_WORD_PATTERN.findall(
                (text or "").translate(_ASCII_LOWERCASE_MAP)
            )
        )

    doc_stats = [
        (doc_id, tf, tf.total()) for doc_id, text in docs if (tf := count_terms(text))
    ]
    n_docs = len(doc_stats)
    n_terms = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, tf, _ in doc_stats for term in tf)
    rows = Counter()
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in set(items):
        query_tf, hits = count_terms(text), []
        for doc_id, tf, length in doc_stats:
            norm = 25 + 75 * length * n_docs // n_terms
            term_scores = (
                query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * norm))
                for t in query_tf.keys() & tf
            )
            hits.append((doc_id, sum(term_scores)))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows.update(
            (item_id, rank, *hit)
            for rank, hit in enumerate(hits[:top_k], 1)
            if hit[1] > 0
        )
    return rows


def whitened(embeddings: dict[int, list | None]) -> pa.Table:
    """Compute the expected output of the whitening query using exact integer arithmetic and an SVD."""
    finite = {
        n: vec
        for n, vec in embeddings.items()
        if vec and all(c is not None and math.isfinite(c) for c in vec)
    }
    x = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vec] for vec in finite.values()],
        object,
    )
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    u, singular_values, vt = np.linalg.svd(
        (x - x.sum(axis=0) / len(x)).astype(float), full_matrices=False
    )
    scores = (
        u * math.sqrt(len(x)) * [np.sign(axis[np.abs(axis).argmax()]) for axis in vt]
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    rows = [
        (
            vec_id,
            component + 1,
            len(x),
            deviations[row],
            scores[row, component],
            variance_ratios[component],
            0.0,
        )
        for row, vec_id in enumerate(finite)
        for component in range(min(8, (variance_ratios > 1e-15).sum()))
    ]
    metrics_schema = "whitened double, explained double, identity_error double"
    return make_arrow_table(
        rows,
        f"vec_id bigint, component int, n bigint, deviation bigint, {metrics_schema}",
    )
