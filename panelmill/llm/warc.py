"""Write web pages to WARC archives with payload deduplication, and read archives back into a DataFrame.

Tasks stream archives through PyArrow file systems, so the folder must be accessible from every executor: HDFS, an
object store or a shared mount.
"""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from panelmill.llm.joins import broadcast_if_small, lookup_join
from panelmill.llm.warc_format import REVISIT_PROFILE, encode_record, read_records
from panelmill.storage.filesystem import FileSystem
from panelmill.storage.scratch import materialize

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 2048
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per (page_id, url, html) row, and one uniquely named archive per task, to `folder`.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the lowest id is written as a response and the rest as revisits that refer to it. Rows
    tied on that id, such as duplicate rows, are all written as responses. Null ids sort last. A null url is written as
    about:blank, and characters that are invalid in a header are percent-encoded. An empty input writes no archives.
    Pages are never split across records, and other columns are ignored.

    Duplicates are detected by digest only. Each archive is written to a temporary file and renamed on completion, and
    a retried task overwrites its own archive, so losing an executor leaves no partial or duplicate records.

    Returns:
        One row per archive: (path, n_records, n_bytes).
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    dedup_candidates = materialize(hashed_pages.drop("payload")).where(
        col("payload_bytes") >= min_revisit_bytes
    )
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    revisits = lookup_join(
        dedup_candidates, digest_groups.where("n > 1").drop("n"), "digest", "page_id"
    )
    revisits = revisits.where(
        "original IS NOT NULL AND original IS DISTINCT FROM page_id"
    )

    join_key = struct("page_id", "digest")
    responses = hashed_pages.join(
        broadcast_if_small(revisits.select(join_key.alias("key"))),
        join_key == col("key"),
        "anti",
    )
    prefix = f"{FileSystem(pages.sparkSession, folder).qualified(folder)}/{uuid.uuid4().hex[:12]}"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = responses.unionByName(revisits, allowMissingColumns=True)
    write_partition = partial(_write_archive, prefix, date, level)
    return materialize(
        records.mapInArrow(write_partition, "path string, n_records long, n_bytes long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under `folder`."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return files.select("path")


def read_warc(archives: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Read the archives listed in the `path` column in parallel. Null and duplicate paths are skipped.

    Records are decompressed in chunks, framed by Content-Length and validated against their block and payload digests.
    An invalid record is returned with an `error` and no payload, and reading continues with the next record.

    Returns:
        One row per record: `path`, `offset` and `compressed_bytes`; `headers` and `http_headers`, keyed by lowercase
        name; `payload` (null unless `keep_payloads`), `payload_bytes` and `payload_digest` (hex SHA-256), which all
        describe the stored payload (empty for a revisit); `error`; and `record_type`, `record_id`,
        `refers_to_record`, `url` and `page_id`.
    """
    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartition(max(1, paths.count()))
    records = partitioned_paths.mapInArrow(
        partial(_read_archives, keep_payloads), from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
        }
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the responses, revisits and failed records from `read_warc`, resolving revisits to their original payload.

    Returns:
        (page_id, payload_bytes, payload_digest, record_type, refers_to, url, error). A revisit takes its size and
        digest from the original response, whose page id is `refers_to`. All three are null if that response is missing.
    """
    page_columns = ["page_id", "payload_bytes", "payload_digest"]
    pages = records.where("record_type IN ('response', 'revisit') OR error IS NOT NULL")
    pages = materialize(
        pages.select(
            *page_columns,
            "record_type",
            "record_id",
            "refers_to_record",
            "url",
            "error",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = pages.where(is_revisit)
    non_revisits = pages.where(~is_revisit)

    referenced_ids = broadcast_if_small(
        revisits.selectExpr("refers_to_record AS record_id").distinct()
    )
    originals = non_revisits.where("error IS NULL").join(
        referenced_ids, "record_id", "semi"
    )
    originals = originals.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(struct(*page_columns)).alias("to")
    )
    resolved = lookup_join(
        revisits, originals, "refers_to_record", "record_id"
    ).selectExpr(
        "page_id",
        "to.payload_bytes",
        "to.payload_digest",
        "record_type",
        "to.page_id AS refers_to",
        "url",
        "error",
    )
    return resolved.unionByName(
        non_revisits.select(*page_columns, "record_type", "url", "error"),
        allowMissingColumns=True,
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path. Hadoop paths aren't percent-encoded and use `s3a` for S3."""
    uri = "s3" + path.removeprefix("s3a") if path.startswith("s3a:") else path
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(uri, safe="/:@")
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _encode_page(page: dict[str, Any], date: str, level: int) -> bytes:
    fields = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if page["original"] is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], page["digest"]),
        }
    return encode_record(
        fields,
        _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + (page["payload"] or b""),
        level,
    )


def _write_archive(
    prefix: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    path = f"{prefix}-{TaskContext.get().partitionId():06d}.warc.gz"
    filesystem, target_path = _resolve_filesystem(path)
    folder = target_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    n_records = 0
    n_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            n_bytes += archive.write(_encode_page(page, date, level))
            n_records += 1
    filesystem.move(temp_path, target_path)
    yield pa.record_batch(
        {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _read_archives(
    keep_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, source_path = _resolve_filesystem(path)
        with io.BufferedReader(
            filesystem.open_input_file(source_path), _BUFFER_BYTES
        ) as archive:
            for record in read_records(archive, keep_payloads):
                buffer.append(record | {"path": path})
                buffered_bytes += len(record.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
