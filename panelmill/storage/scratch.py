"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.storage.filesystem import FileSystem

_RUN_FOLDER = f"panelmill-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()


def _get_run_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the session's checkpoint folder."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            temp_dir = tempfile.mkdtemp(prefix="panelmill-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path in shared scratch space."""
    return f"{_get_run_folder(spark)}/{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables written by this process. This invalidates any DataFrames built on them."""
    folder = _get_run_folder(spark)
    FileSystem(spark, folder).remove(folder)


def materialize(df: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Write `df` to scratch space as Parquet and read it back, so that it is computed only once.

    Besides truncating lineage, this enables column pruning downstream and gives Spark accurate size statistics: a
    join broadcasts the result if it is under the session's threshold and shuffles it otherwise.
    """
    folder = new_scratch_folder(df.sparkSession)
    parquet_writer(df, rows_per_group).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).save(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parquet_writer(df: DataFrame, rows_per_group: int | None = None) -> DataFrameWriter:
    """Return a Parquet writer with an optional row limit per row group.

    Readers load thousands of rows from a row group per batch, so very large rows need a low `rows_per_group`.
    """
    writer = df.write.format("parquet")
    return (
        writer.option("parquet.block.row.count.limit", rows_per_group)
        if rows_per_group
        else writer
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted parameters.

    Converting through Arrow embeds the rows in the query plan and avoids starting a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
