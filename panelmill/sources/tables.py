"""Schemas and readers for the six raw tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from panelmill.storage.filesystem import FileSystem
from panelmill.tasks import sized_tasks

SCHEMAS = {
    "daily_quotes": (
        "ticker string, quote_date date, close_price string, volume string, pvpa string, preco_lucro string, "
        "mktcap string, exported_at timestamp"
    ),
    "quarterly_reports": "ticker string, metric string, report_date date, cell_text string, exported_at timestamp",
    "export_files": "file_id bigint, file_name string, metric string, exported_at timestamp, csv_text string",
    "series_rows": "sheet_no int, sheet_name string, row_no int, cells array<string>",
    "sector_rows": "workbook_id bigint, row_no int, cells array<string>",
    "workbook_files": "upload_id bigint, file_name string, kind string, exported_at timestamp, file_bytes binary",
}
# Source tables for, respectively, the metrics, the market series, and a dataset built without vendor files.
CELL_TABLES = ("daily_quotes", "quarterly_reports", "export_files")
SERIES_TABLES = ("series_rows", "workbook_files")
HISTORY_TABLES = ("daily_quotes", "quarterly_reports", "series_rows", "sector_rows")


def repartition_files(files: DataFrame, id_column: str = "file_id") -> DataFrame:
    """Repartition by file ID if there are fewer partitions than the default parallelism.

    Vendor files compress well, so they can yield few input splits despite being expensive to parse.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= parallelism
        else files.repartition(parallelism, id_column)
    )


class RawTables:
    """Access to a directory that stores each raw table as `<name>.parquet`, either a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def csv_files(self) -> DataFrame:
        """Read `export_files`, repartitioned if needed so that parsing uses all cores."""
        return repartition_files(self.read("export_files"))

    def files(self, *tables: str) -> DataFrame:
        """List the files of `tables` as (path, length, modificationTime), without opening them."""
        files = self.spark.read.load(
            [self.path(table) for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
        return files.select("path", "length", "modificationTime")

    def version(self, *tables: str) -> list[int]:
        """Return a fingerprint of `tables`: the file count and a hash of the file metadata."""
        return list(
            self.files(*tables).selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        )

    def size(self, *tables: str) -> int:
        """Return the total size of `tables` in bytes."""
        return sum(
            FileSystem(self.spark, self.folder).size(self.path(table))
            for table in tables
        )

    def sized_tasks(self) -> AbstractContextManager[None]:
        """Return a `tasks.sized_tasks` context for processing the existing `CELL_TABLES` and data derived from them."""
        fs = FileSystem(self.spark, self.folder)
        return sized_tasks(
            self.spark,
            sum(map(fs.size, filter(fs.exists, map(self.path, CELL_TABLES)))),
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that processes each file once."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob. Without them, the file stream source rejects a single-file table.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
