"""Read and write WARC 1.1 archives with one gzip member per record.

File I/O goes through Spark's built-in writer and reader, so any file system available to the
cluster works, and failed or retried tasks leave no orphaned files.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewmeter.llm.capture_index import build_sorted_run, url_key
from viewmeter.llm.words import text_slices
from viewmeter.llm.work import stored
from viewmeter.operators.skew import lookup_join
from viewmeter.session import run_concurrently
from viewmeter.sources.paths import SharedPath
from viewmeter.sources.scratch import release_materialized

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_MAX_CONCURRENT_RENAMES = 16
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "url_key": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "run_place": pa.int64(),
    }
)


def _format_target_uri(capture: dict) -> str:
    url = _PLACEHOLDER_URL if capture["url"] is None else capture["url"]
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _format_warc_date(capture: dict) -> str:
    return f"{capture['fetched_at'].isoformat()}Z"


def _build_record_id(capture: dict, digest: str) -> str:
    name = f"{_format_target_uri(capture)} {_format_warc_date(capture)} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_record_id(capture, digest),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": _format_target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + _BLANK_LINE
    if original and original["page_id"] != capture["page_id"]:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}"
        for name, value in warc_headers.items()
        if value is not None
    )
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _build_archives(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive, omitting the final zero byte that the writer adds as ``lineSep``."""

    def finalize_archive(archive: bytearray) -> pa.RecordBatch:
        # A gzip member ends with the high byte of its uncompressed size, which is non-zero only for
        # very large records. In that case, append an empty member so the archive ends in zero.
        terminated = archive + gzip.compress(b"", mtime=0) if archive[-1] else archive
        return pa.record_batch({"content": [bytes(terminated[:-1])]})

    archive = bytearray()
    for batch in batches:
        for batch_slice in text_slices(batch["payload"]):
            for row in batch[batch_slice].to_pylist():
                archive += zlib.compress(
                    _serialize_record(**row), zlib.Z_BEST_SPEED, _GZIP_WBITS
                )
                if len(archive) >= archive_bytes:
                    yield finalize_archive(archive)
                    archive = bytearray()
    if archive:
        yield finalize_archive(archive)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID
    becomes a response record and the others become revisit records that refer to it. A new archive
    starts once the current one reaches ``archive_bytes``. Record dates come from the ``fetched_at``
    timestamp column, in UTC, and default to 1970-01-01.

    A null ``html`` is written as an empty payload, and long payloads are never truncated. Rows that
    tie for the smallest ID are all responses, and a null ID never counts as the smallest.
    Whitespace and control characters in URLs are percent-encoded. Other columns are ignored, and
    empty input produces no archives.
    """
    fetched_at = F.lit("1970-01-01").cast("timestamp_ntz")
    match dict(pages.dtypes).get("fetched_at"):
        case "timestamp_ntz":
            fetched_at = F.coalesce("fetched_at", fetched_at)
        case "timestamp":
            micros = F.zeroifnull(F.unix_micros("fetched_at"))
            fetched_at = F.timestamp_add("microsecond", micros, fetched_at)
    records = pages.select(
        F.struct("page_id", fetched_at.alias("fetched_at"), "url").alias("capture"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    digests = stored(
        records.select("digest", "capture", F.length("payload").alias("size"))
    )
    originals = stored(
        digests.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr(
                "min(capture) filter (where capture.page_id is not null) as original"
            ),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    (
        lookup_join(
            records, originals, "digest", "capture", "left", sample_from=digests
        )
        .mapInArrow(
            lambda batches: _build_archives(batches, archive_bytes), "content binary"
        )
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(output_dir, compression="none", lineSep="\0")
    )
    release_materialized(digests, originals)
    output_path = SharedPath(pages.sparkSession, output_dir)
    filenames = output_path.children()
    # Spark writes a file for the first partition even if it has no rows.
    if filenames and not (output_path / filenames[0]).size():
        del filenames[0]

    def rename_files(shard: int) -> None:
        for index in range(shard, len(filenames), _MAX_CONCURRENT_RENAMES):
            (output_path / filenames[index]).move_to(
                output_path / f"{index:08d}.warc.gz"
            )

    run_concurrently(
        pages.sparkSession,
        *(partial(rename_files, shard) for shard in range(_MAX_CONCURRENT_RENAMES)),
    )


def _members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each non-empty gzip member."""
    start = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        end = start
        while not decompressor.eof:
            if end == len(archive):
                raise ValueError(f"the record at offset {start} is cut short")
            chunks.append(decompressor.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        end -= len(decompressor.unused_data)
        if content := b"".join(chunks):
            yield start, end - start, content
        start = end


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parts(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Split a record into its WARC headers, HTTP headers and payload."""
    warc_headers, body = _split_headers(record)
    return warc_headers, *_split_headers(body[: int(warc_headers["content-length"])])


def _parse_capture(record: bytes) -> dict | None:
    warc_headers, http_headers, payload = _parts(record)
    if warc_headers.get("warc-type") not in ("response", "revisit"):
        return None
    algorithm, _, digest_value = warc_headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = (
        digest_value if algorithm == "sha256" and len(digest_value) == 64 else None
    )
    if warc_headers["warc-type"] == "response":
        payload_bytes = len(payload)
        payload_digest = hashlib.sha256(payload).hexdigest()
        if expected_digest not in (None, payload_digest):
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} does not match its digest"
            )
    else:
        payload_bytes = http_headers.get("content-length")
        payload_digest = expected_digest
    int_fields = {
        "page_id": warc_headers.get("warc-page-id"),
        "refers_to": warc_headers.get("warc-refers-to-page-id"),
        "payload_bytes": payload_bytes,
    }
    url = (
        None
        if warc_headers["warc-target-uri"] == _PLACEHOLDER_URL
        else warc_headers["warc-target-uri"]
    )
    return {
        name: None if value is None else int(value)
        for name, value in int_fields.items()
    } | {
        "url": url,
        "url_key": url_key(url),
        "fetched_at": datetime.fromisoformat(
            warc_headers["warc-date"].removesuffix("Z")
        ),
        "record_type": warc_headers["warc-type"],
        "payload_digest": payload_digest,
    }


def _load_payloads(captures: list[dict], archive: memoryview) -> Iterator[list[dict]]:
    """Yield captures in size-bounded batches, decompressing response payloads lazily."""
    batch, batch_bytes = [], 0
    for capture in captures:
        if capture["record_type"] == "response":
            record = zlib.decompress(
                archive[capture["offset"] :][: capture["length"]], _GZIP_WBITS
            )
            capture = capture | {"payload": _parts(record)[2]}
            batch_bytes += len(record)
        batch.append(capture)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = False) -> DataFrame:
    """Read the response and revisit records in a directory's ``*.warc.gz``, with their locations.

    Each archive produces a run sorted by URL key and time, with each record's position in
    ``run_place``. Responses are validated against their digest and include their ``payload`` if
    ``payloads`` is set. Revisits report only the payload's size and digest. A corrupt archive fails
    the job. Each task holds entire compressed archives in memory, but only a few megabytes of
    decompressed payloads at a time.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                filename = path.rpartition("/")[2]
                archive = memoryview(content.as_buffer())
                sorted_run = build_sorted_run(
                    capture | {"archive": filename, "offset": offset, "length": length}
                    for offset, length, record in _members(archive)
                    if (capture := _parse_capture(record))
                )
                for captures in (
                    _load_payloads(sorted_run, archive) if payloads else [sorted_run]
                ):
                    yield pa.RecordBatch.from_pylist(captures, _CAPTURES_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    schema = from_arrow_schema(_CAPTURES_SCHEMA, prefer_timestamp_ntz=True)
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def restore_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read pages written by :func:`write_warc`, resolving each revisit to its response's ``html``."""
    captures = stored(read_warc(spark, input_dir, payloads=True))
    responses = captures.where("record_type = 'response'")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = captures.where("record_type = 'revisit'").drop("payload")
    resolved_revisits = lookup_join(
        revisits, stored(payloads), "payload_digest", "offset", "left"
    )
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", "fetched_at", F.col("payload").cast("string").alias("html")
    )
