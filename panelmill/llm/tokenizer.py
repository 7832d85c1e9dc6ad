"""Encode blocks of texts to token ids using a `tokenizers` JSON definition."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from panelmill.llm.blocks import (
    binary_array_from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)

# Pre-tokenization regex for byte-level BPE. A match never extends from a visible character into a following space.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's runtime is quadratic in pre-token length, so texts with a longer word fall back to `tokenizers`.
_MAX_WORD_LENGTH = 4096


class BlockTokenizer:
    """Batch equivalent of `tokenizers.Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level BPE vocabularies use a fast path that produces the same ids: the words in a block are deduplicated
    and encoded once with tiktoken. The file is read at construction and serialized to the executors with the instance.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._merger = _build_tiktoken_encoding(json.loads(self._definition))
        if self._merger:
            tokens = self._merger.decode_tokens_bytes(range(self._merger.n_vocab))
            self._token_bytes = np.array([len(token) for token in tokens], np.int32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Null texts produce an empty array."""
        if not self._merger:
            return [self._encode_whole(text or "") for text in texts.to_pylist()]

        data, text_offsets = to_bytes(texts)
        splits = _find_safe_split_points(data, text_offsets)
        words = binary_array_from_bytes(data, splits)
        first_word_indices = np.searchsorted(splits, text_offsets)
        long_word_indices = np.flatnonzero(np.diff(splits) > _MAX_WORD_LENGTH)
        fallback_indices = set(
            np.searchsorted(first_word_indices, long_word_indices, "right") - 1
        )

        # Inner words start with a space and end with a visible character, so their encoding is context-independent.
        is_inner = np.ones(len(splits), bool)
        is_inner[first_word_indices] = is_inner[first_word_indices - 1] = is_inner[
            long_word_indices
        ] = False
        token_ids, token_offsets = self._encode_inner(words.filter(is_inner[:-1]))
        token_offsets = token_offsets[lengths_to_offsets(is_inner)[first_word_indices]]

        def encode_text(i: int) -> np.ndarray:
            first = first_word_indices[i]
            last = first_word_indices[i + 1] - 1
            if i in fallback_indices:
                return self._encode_whole(texts[i].as_py())
            if last <= first:
                return self._merge(data[text_offsets[i] : text_offsets[i + 1]])
            head, tail = (
                self._merge(data[splits[word] : splits[word + 1]])
                for word in (first, last)
            )
            return np.concatenate(
                [head, token_ids[token_offsets[i] : token_offsets[i + 1]], tail]
            )

        return [encode_text(i) for i in range(len(texts))]

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _merge(self, data: np.ndarray) -> np.ndarray:
        return self._merger.encode_to_numpy(
            data.tobytes().decode(), allowed_special="all", disallowed_special=()
        )

    def _encode_inner(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them."""
        dict_encoded = words.dictionary_encode()
        unique_bytes, byte_offsets = to_bytes(dict_encoded.dictionary)
        token_ids = self._merge(unique_bytes)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        word_indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(token_offsets)[word_indices]
        return token_ids[
            concat_ranges(token_offsets[word_indices], lengths)
        ], lengths_to_offsets(lengths)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces after visible ASCII or a character in U+00C0-U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Build an equivalent tiktoken encoding, or return None unless this is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *[
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ],
        *[
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ],
        *[" " in token["content"] for token in added_tokens],
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ranks = [
        vocabulary.get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    if merge_ranks + sorted(special_tokens.values()) != list(
        range(256, len(vocabulary) + len(special_tokens))
    ):
        return None

    # The file stores printable bytes as their Latin-1 characters and maps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
