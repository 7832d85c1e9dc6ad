"""Tables bucketed by ticker, so that windows, aggregations and joins on ticker need no shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelmill.operators.reshape import quoted
from panelmill.storage.filesystem import FileSystem
from panelmill.storage.scratch import new_scratch_folder

# Target compressed input size per bucket. One task sorts each bucket, whose rows expand to about 15x this size.
BUCKET_BYTES = 16 << 20


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a bucket count that covers the input size and default parallelism, capped at the session's limit."""
    target_count = max(spark.sparkContext.defaultParallelism, n_bytes // BUCKET_BYTES)
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def repartition_by_ticker(df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition into one partition per bucket. Input from a table with the same bucketing is not shuffled."""
    return df.repartition(n_buckets, "ticker")


def write_buckets(partitioned_df: DataFrame, folder: str, n_buckets: int) -> None:
    """Write the output of `repartition_by_ticker` to a new folder, sorting each bucket by ticker and date."""
    with _temp_table_name(partitioned_df.sparkSession) as name:
        writer = partitioned_df.write.bucketBy(n_buckets, "ticker").sortBy(
            "ticker", "date"
        )
        writer.saveAsTable(
            name,
            "parquet",
            path=FileSystem(partitioned_df.sparkSession, folder).qualified(folder),
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: StructType, n_buckets: int
) -> DataFrame:
    """Read the output of `write_buckets`, from any session, as a bucketed and sorted table."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    location = (
        FileSystem(spark, folder)
        .qualified(folder)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    bucket_spec = (
        f"CLUSTERED BY (ticker) SORTED BY (ticker, date) INTO {n_buckets} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


def materialize_by_ticker(df: DataFrame, n_buckets: int) -> DataFrame:
    """Materialize `df` like `scratch.materialize`, but bucketed by ticker."""
    folder = new_scratch_folder(df.sparkSession)
    write_buckets(repartition_by_ticker(df, n_buckets), folder, n_buckets)
    return read_buckets(df.sparkSession, folder, df.schema, n_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it deletes no files.
    """
    name = f"spark_catalog.default.panelmill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
