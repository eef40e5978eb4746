"""Write web pages to dictionary-compressed WARC files and read them back.

Pages are small and similar, so compressing them individually misses most of their redundancy. A
Zstandard dictionary, trained on a bounded sample of the records, recovers those savings. Each
distinct payload is stored once in a response record, and duplicates become revisit records that
refer to it.

Each task writes its own files. File names and contents depend only on the task's rows, and a file
becomes visible only once it is complete, so task retries are idempotent.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from hashlib import sha1
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import text_or_empty
from ledgerloom.llm.runtime import CHUNK_BYTES, Workspace, arrow_schema, to_record_batch
from ledgerloom.llm.warc_files import (
    SUFFIX,
    ArchiveWriter,
    format_record,
    format_digest,
    read_records,
)
from ledgerloom.operators.keyed import join_lookup, first_per_key, union_all
from ledgerloom.sources.files import HadoopFiles

DICTIONARY_BYTES = 112_640
# Maximum number of bytes of each sampled payload used to train the dictionary.
SAMPLE_BYTES = 16_384
# Zstandard training fails with too few samples, so small sets are repeated to reach this count.
_MIN_SAMPLES = 16
_PLACEHOLDER_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "page_id bigint, url string, record_type string, archive string, offset bigint, length int"
_RECORDS_SCHEMA = """page_id bigint, url string, record_type string, record_id string, refers_to string,
    payload binary, payload_digest string"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    sample_records: int = 2000,
    level: int = 6,
    archive_bytes: int = 1 << 27,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new `output_dir` and return the index saved with them.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    `min_revisit_bytes` are deduplicated by SHA-1. Exactly one row per digest becomes the response,
    even with duplicate rows: the first by id (nulls last), then URL. The others become revisits.
    A non-null id is stored in the `Page-ID` header. A null URL is stored as `about:blank`, and
    spaces and control characters in URLs are percent-encoded. `captured_at` is the records' date,
    in UTC.

    The dictionary is trained on at most `sample_records` records. Files roll over once they reach
    `archive_bytes`. The index in `_index/records` holds the `archive`, `offset` and `length` of
    every record's frame, and is committed only after all files are complete.
    """
    spark = pages.sparkSession
    files = HadoopFiles(pages.sparkSession)
    output_dir = files.absolute(output_dir)
    if files.exists(output_dir):
        raise FileExistsError(output_dir)
    payload = text_or_empty(html_col).cast("binary")
    pages = pages.select(
        F.col(id_col).cast("bigint"), F.make_valid_utf8(url_col), payload
    )
    pages = pages.toDF("page_id", "url", "payload").withColumns(
        {"size": F.length("payload"), "digest": F.unhex(F.sha1("payload"))}
    )
    job = _WriteJob(
        output_dir, captured_at, level, archive_bytes, arrow_schema(_INDEX_SCHEMA)
    )
    with Workspace(spark) as workspace:
        page_metadata = pages.drop("payload").withColumn(
            "row", F.monotonically_increasing_id()
        )
        page_metadata = workspace.table(page_metadata)
        sample = _sample_pages(pages, page_metadata.count(), sample_records)
        job = replace(job, dictionary=_train_dictionary(job, sample))
        files.create_folder(output_dir)
        records = _build_records(pages, page_metadata, min_revisit_bytes)
        sorted_records = records.sortWithinPartitions(
            "page_id", "url", "digest", "original"
        )
        sorted_records.mapInArrow(job.write_partition, _INDEX_SCHEMA).write.parquet(
            f"{output_dir}/_index/records"
        )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/_index/records")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from the `.warc.zst` files in a directory.

    A response has a `payload`, and its `payload_digest` is the base32 SHA-1 of the bytes read. A
    revisit has no payload, takes its digest from its header, and `refers_to` a response's
    `record_id`. A corrupt file fails the job with `CorruptArchive` instead of silently dropping
    records.
    """
    schema = arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for headers, block in read_records(path):
                if headers.get("warc-type") in ("response", "revisit"):
                    rows.append(_parse_record(headers, block))
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
        yield to_record_batch(rows, schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    return archives.select("path").mapInArrow(read_partition, _RECORDS_SCHEMA)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response and add that page's id as `original_id`.

    Both are null for a revisit whose response is missing, and `original_id` is null for a response.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_id"),
        *columns,
    )
    revisits = join_lookup(
        records.filter(is_revisit).drop(*columns), originals, "refers_to"
    )
    return union_all([responses, revisits])


def _build_records(
    pages: DataFrame, page_metadata: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Build response rows with their payloads and revisit rows with the URL of their `original`.

    Duplicate payloads are dropped within each task to avoid shuffling them. Revisits are derived
    from `page_metadata`, which has no payloads.
    """
    should_deduplicate = F.col("size") >= min_revisit_bytes
    sort_order = F.col("page_id").asc_nulls_last(), F.col("url")
    responses = first_per_key(pages.filter(should_deduplicate), "digest", *sort_order)
    originals = first_per_key(
        page_metadata.filter(should_deduplicate), "digest", *sort_order, F.col("row")
    )
    originals = originals.select(
        "digest",
        F.col("row").alias("first"),
        F.coalesce("url", F.lit(_PLACEHOLDER_URL)).alias("original"),
    )
    revisits = join_lookup(page_metadata, originals, "digest", "inner").filter(
        "row != first"
    )
    record_dfs = [
        responses.withColumn("is_original", F.lit(True)),
        revisits.drop("row", "first"),
    ]
    return union_all(
        [*record_dfs, pages.filter(~should_deduplicate)]
        if min_revisit_bytes > 0
        else record_dfs
    )


def _sample_pages(pages: DataFrame, row_count: int, sample_size: int) -> list[dict]:
    is_sampled = (
        F.pmod(
            F.xxhash64("page_id", "url"),
            F.lit(max(row_count // max(sample_size, 1), 1)),
        )
        == 0
    )
    sampled = pages.filter(is_sampled).withColumn(
        "payload", F.substring("payload", 1, SAMPLE_BYTES)
    )
    return [row.asDict() for row in sampled.take(sample_size)]


@dataclass(frozen=True)
class _WriteJob:
    folder: str
    captured_at: datetime
    level: int
    archive_bytes: int
    index_schema: pa.Schema
    dictionary: bytes = b""

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filenames = (
            f"{TaskContext.get().partitionId():06d}-{n:04d}{SUFFIX}" for n in count()
        )
        writer = filename = None
        for batch in batches:
            index_rows = []
            for page in batch.to_pylist():
                if writer is None:
                    filename = next(filenames)
                    writer = ArchiveWriter(
                        f"{self.folder}/{filename}", self.dictionary, self.level
                    )
                    writer.append(self.info_record(filename))
                frame_span = writer.append(
                    self.page_record(page, f"{filename}#{writer.size}")
                )
                index_rows.append(
                    (
                        page["page_id"],
                        page["url"],
                        _record_type(page),
                        filename,
                        *frame_span,
                    )
                )
                if writer.size >= self.archive_bytes:
                    writer.finish()
                    writer = None
            yield to_record_batch(index_rows, self.index_schema)
        if writer:
            writer.finish()

    def info_record(self, filename: str) -> bytes:
        headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        block = b"software: ledgerloom\r\nformat: WARC File Format 1.1\r\n"
        return format_record(self._identity("warcinfo", filename) | headers, block)

    def page_record(self, page: dict, location: str) -> bytes:
        """Serialize a page. An original's record id derives from its digest, so revisits can compute it."""
        record_key = page["digest"].hex() if page.get("is_original") else location
        headers = self._identity(_record_type(page), record_key) | {
            "WARC-Target-URI": _encode_header_url(page["url"]),
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": format_digest(page["digest"]),
        }
        if _record_type(page) == "revisit":
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(page["digest"].hex()),
                "WARC-Refers-To-Target-URI": _encode_header_url(page["original"]),
                "WARC-Refers-To-Date": headers["WARC-Date"],
                "WARC-Truncated": "length",
            }
        block = _HTTP_HEADER_TEMPLATE.format(page["size"]).encode() + (
            page["payload"] or b""
        )
        return format_record(headers, block)

    def _identity(self, record_type: str, record_key: str) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(record_key),
            "WARC-Date": f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}",
        }

    def _record_id(self, record_key: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self.folder}/{record_key}').urn}>"


def _record_type(page: dict) -> str:
    return "response" if page.get("original") is None else "revisit"


def _encode_header_url(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _train_dictionary(job: _WriteJob, sample: list[dict]) -> bytes:
    records = [job.info_record(SUFFIX)]
    records += [job.page_record(page, str(n)) for n, page in enumerate(sample)]
    records *= -(-_MIN_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=1024, d=8, level=job.level
    )
    return dictionary.as_bytes()


def _parse_record(headers: dict[str, str], block: bytes) -> tuple:
    record_type = headers["warc-type"]
    url = headers.get("warc-target-uri")
    page_id = headers.get("page-id")
    payload = block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
    header_digest = headers.get("warc-payload-digest")
    digest = header_digest if payload is None else format_digest(sha1(payload).digest())
    return (
        None if page_id is None else int(page_id),
        None if url == _PLACEHOLDER_URL else url,
        record_type,
        headers.get("warc-record-id"),
        headers.get("warc-refers-to"),
        payload,
        digest and digest.removeprefix("sha1:"),
    )
