"""Feature standardisation. Fit and transform are separate steps, so saved statistics can be applied to new rows."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, when

from panelmill.functions.numeric import sample_std
from panelmill.operators.reshape import array_sql, quoted
from panelmill.storage.scratch import create_local_df

Name = TypeVar("Name", bound=Hashable)

RETURN, METRIC, RATIO, SERIES = KINDS = ("return", "metric", "ratio", "series")


class Moments(NamedTuple):
    """The count, mean and sample standard deviation of a column's non-null values."""

    n: int = 0
    mean: float | None = None
    std: float | None = None


@dataclass(frozen=True)
class Scale:
    """Standardisation parameters for one feature.

    A return is divided by its standard deviation but not centred, and has no mask. Any other feature becomes a
    z-score with mask 1, or 0 with mask 0 where it is missing. A zero-variance feature is 0 with mask 1 in every row.
    """

    feature: str
    kind: str
    n: int
    mean: float | None
    std: float | None

    @property
    def varies(self) -> bool:
        return self.std is not None and self.std > 0

    @property
    def mask(self) -> str | None:
        """The name of the feature's observation mask."""
        return None if self.kind == RETURN else f"{self.feature}_obs"

    def scaled_sql(self, value: str) -> str:
        """Build the SQL that standardises the SQL expression `value`."""
        centre = 0.0 if self.kind == RETURN else self.mean
        return (
            f"coalesce(({value} - double('{centre!r}')) / double('{self.std!r}'), 0D)"
            if self.varies
            else "0D"
        )

    def observed_sql(self, value: str) -> str:
        """Build the SQL for the observation mask of the SQL expression `value`."""
        return f"bigint({value} IS NOT NULL)" if self.varies else "1L"


def compute_moments(
    df: DataFrame, columns: Mapping[Name, Column | str]
) -> dict[Name, Moments]:
    """Compute the moments of all `columns` in one pass."""
    aggregates = [
        struct(count(column), avg(column), sample_std(column))
        for column in columns.values()
    ]
    return {
        name: Moments(*stats)
        for name, stats in zip(columns, df.agg(*aggregates).first(), strict=True)
    }


def weighted_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute (*by, n, mean, std) from (value, weight) rows, treating `weight` as a frequency weight.

    Intended for market series, where a group has one row per date.
    """
    window = Window.partitionBy(*by)
    mean = F.sum(expr("value * weight")).over(window) / F.sum("weight").over(window)
    is_constant = F.min("value").over(window) == F.max("value").over(window)
    with_mean = df.where("value IS NOT NULL").withColumn(
        "centre", when(is_constant, col("value")).otherwise(mean)
    )
    return with_mean.groupBy(*by).agg(
        expr("sum(weight) AS n"),
        expr("min(centre) AS mean"),
        expr(
            "sqrt(try_divide(sum(weight * (value - centre) * (value - centre)), sum(weight) - 1)) AS std"
        ),
    )


def scale_columns(
    df: DataFrame, keys: Sequence[str], scales: Sequence[Scale]
) -> DataFrame:
    """Standardise a table with one column per feature, returning (*keys, *features, *masks)."""
    features = [
        f"{scale.scaled_sql(quoted(scale.feature))} AS {quoted(scale.feature)}"
        for scale in scales
    ]
    masks = [
        f"{scale.observed_sql(quoted(scale.feature))} AS {quoted(scale.mask)}"
        for scale in scales
        if scale.mask
    ]
    return df.selectExpr(*keys, *features, *masks)


def scale_array(array_col: str, scales: Sequence[Scale]) -> tuple[Column, Column]:
    """Return the standardised values and the masks for a nullable array column with one element per scale."""
    values = [
        scale.scaled_sql(f"{quoted(array_col)}[{i}]") for i, scale in enumerate(scales)
    ]
    masks = [
        scale.observed_sql(f"{quoted(array_col)}[{i}]")
        for i, scale in enumerate(scales)
    ]
    return expr(array_sql(values)), expr(array_sql(masks, "bigint"))


def scales_to_df(spark: SparkSession, scales: Sequence[Scale]) -> DataFrame:
    """Convert `scales` to a DataFrame of (feature, position, kind, n, mean, std), recording order in `position`."""
    rows = [
        (scale.feature, i, scale.kind, scale.n, scale.mean, scale.std)
        for i, scale in enumerate(scales)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, position int, kind string, n bigint, mean double, std double",
    )


def scales_from_df(df: DataFrame) -> tuple[Scale, ...]:
    """Collect scales, in their original order, from a DataFrame created by `scales_to_df`."""
    rows = sorted(df.collect(), key=lambda row: row.position)
    return tuple(Scale(row.feature, row.kind, row.n, row.mean, row.std) for row in rows)
