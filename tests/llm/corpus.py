"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelmill.storage.scratch import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ["ta", "ke", "mi", "no", "ru", "sa", "hi", "yo", "wa", "ne"],
    "bb": ["sch", "ung", "ber", "ei", "keit", "zu", "ö", "lich", "en", "ge"],
    "cc": ["про", "ка", "ст", "ли", "во", "да", "ен", "ро", "ть", "мы"],
}
# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "label",
    "kept",
    "score",
    "scored",
    "found",
    "fingerprint",
    "n_words",
    "start",
    "_salt",
    "x",
]


def prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


LONG_TEXT = prose(1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÀÉ İ ǅ no break em \x00nul\x1f 漢字 🙂🙂 é",
    "12 34 #*$%&|<> ...",
    "same line\nsame line\n \n \nsame line\r\nother",
    "echo " * 3000,
    "w" * 200_000,
    LONG_TEXT,
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create documents with only `doc_id` and `text` populated, plus the extra `CONFLICTING_COLUMNS`."""
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    df = create_local_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )
    return df.coalesce(2).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_documents(
    spark: SparkSession,
) -> tuple[DataFrame, list[tuple[int | None, str | None]]]:
    """Return a DataFrame and its rows: the edge-case texts, a duplicate row, an id with two texts and two null ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, prose(50))] * 2,
        (51, prose(51)),
        (51, prose(52)),
    ]
    rows += [(None, prose(53)), (None, None)]
    return (
        make_documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        ),
        rows,
    )


def make_labels(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, int | None]],
    label_column: str,
) -> DataFrame:
    return create_local_df(spark, rows, f"doc_id bigint, {label_column} int")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
