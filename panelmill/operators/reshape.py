"""Conversions between long format, wide format and array columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(elements: Iterable[str], element_type: str = "double") -> str:
    """Build the SQL for an array of SQL expressions. The cast preserves the element type of an empty array."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make `names` unique by appending '~' to duplicates. Like Spark, this compares names case-insensitively."""
    seen: dict[str, str] = {}
    for name in names:
        while name.casefold() in seen:
            name += "~"
        seen[name.casefold()] = name
    return list(seen.values())


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union `dfs`, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), dfs)


def to_long(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Unpivot `columns` to (*keys, name, value), dropping null values."""
    return df.unpivot(
        list(keys), [quoted(column) for column in columns], name, value
    ).where(isnotnull(value))


def stack_structs(name: str, records: Mapping[object, Mapping[str, Column]]) -> Column:
    """Build an array with one struct per entry of `records`, storing the entry's key in a first field called `name`.

    This lets a single aggregation cover many columns; `inline` then expands the result to one row per entry.
    """
    return array(
        *[
            struct(
                lit(key).alias(name),
                *[value.alias(field) for field, value in fields.items()],
            )
            for key, fields in records.items()
        ]
    )


def aggregate_to_long(
    df: DataFrame,
    name: str,
    aggregates: Mapping[object, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all `aggregates` in one pass over a wide table, and return a row per group and key of `aggregates`."""
    return (
        df.groupBy(*by)
        .agg(stack_structs(name, aggregates).alias("records"))
        .select(*by, inline("records"))
    )


def collect_ordered_arrays(
    df: DataFrame, keys: Sequence[str], place: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collect each of `value_cols` into one array per key, ordered by `place`. Only suitable for small groups."""
    grouped_df = df.groupBy(*keys).agg(
        sort_array(collect_list(struct(place, *value_cols))).alias("entries")
    )
    return grouped_df.select(
        *keys, *[col("entries")[column].alias(column) for column in value_cols]
    )


def to_wide(df: DataFrame, key: str, array_col: str, names: Sequence[str]) -> DataFrame:
    """Select `key` and expand the elements of `array_col` into columns called `names`."""
    elements = [f"{quoted(array_col)}[{i}]" for i in range(len(names))]
    return df.selectExpr(key, *elements).toDF(*deduplicate_column_names([key, *names]))


def from_wide(
    df: DataFrame,
    name: str,
    value: str,
    labels: Sequence[str] | None = None,
    place: str | None = None,
) -> DataFrame:
    """Unpivot a `to_wide` table, keeping null values. If `place` is set, add a position column with that name.

    The `name` column is populated from `labels`, which defaults to the column names.
    """
    key, *columns = df.columns
    label_array = lit(list(columns if labels is None else labels)).cast("array<string>")
    exploded_df = df.select(
        key, posexplode(expr(array_sql(map(quoted, columns)))).alias("_place", value)
    )
    position_cols = [col("_place").alias(place)] if place else []
    return exploded_df.select(
        key, get(label_array, "_place").alias(name), *position_cols, value
    )
