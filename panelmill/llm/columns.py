"""Shared column expressions and literal DataFrames, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    greatest,
    inline,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id,
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element inside a higher-order function."""
    return transform(array(value), body)[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not re-evaluate it."""
    return inline(array(struct))


def map_word_ngrams(
    words: Column, size: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply `func(ngram_words, position)` to each n-gram of `size` words. Bind `words` with `let_bind` first."""
    first_words = F.slice(words, 1, greatest(F.size(words) - (size - 1), lit(0)))
    return transform(
        first_words,
        lambda word, pos: func([word, *[words[pos + n] for n in range(1, size)]], pos),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
