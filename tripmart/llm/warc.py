"""Write pages to web archives (WARC, ISO 28500), read WARC records, and assemble records into captures.

A capture is one HTTP transaction. Its request, response or revisit, and metadata are separate records, possibly in
separate files, linked by ``WARC-Concurrent-To``. All file I/O goes through Spark, so any filesystem available to the
session is supported and failed tasks leave no partial output.
"""

import base64
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.blocks import iter_blocks
from tripmart.llm.corpus import prepare_lookup, materialize
from tripmart.sources import files

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MAIN_TYPES = ("response", "revisit", "resource")

_FIELDS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "other_headers": _FIELDS,
        "start_line": pa.string(),
        "fields": _FIELDS,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
    }
)

_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
}
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_TARGET = re.compile(r"(?:.*?://([^/?#]*))?([^#]*)")
_BATCH_BYTES = 2**22


def _gzip_member(data: bytes) -> bytes:
    compressor = zlib.compressobj(1, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return compressor.compress(data) + compressor.flush()


def _encode_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return _gzip_member(
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _header_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _encode_capture(page: dict, date: str) -> bytes:
    """Encode one page as a request record, a response or revisit record, and a metadata record."""
    payload = page["payload"]
    page_id = page["page_id"]
    url = page["url"]
    original = page["original"]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    uri = _header_uri(url)
    host, target = _HOST_AND_TARGET.match(uri or "").groups("")
    record_ids = {
        part: _record_id(part, page_id, url, digest)
        for part in ("request", "main", "metadata")
    }

    def build_headers(
        record_type: str, part: str, content_type: str
    ) -> dict[str, str | None]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[part],
            "WARC-Date": date,
            "WARC-Target-URI": None if part == "metadata" else uri,
            "WARC-Concurrent-To": None if part == "main" else record_ids["main"],
            "Content-Type": content_type,
        }

    main_headers = build_headers(
        "revisit" if original else "response",
        "main",
        "application/http; msgtype=response",
    )
    main_headers["WARC-Payload-Digest"] = digest
    if original:
        main_headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        main_headers["WARC-Refers-To"] = _record_id(
            "main", original["page_id"], original["url"], digest
        )
        main_headers["WARC-Refers-To-Target-URI"] = _header_uri(original["url"])
        main_headers["WARC-Refers-To-Date"] = date
    request = f"GET {target or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = "" if page_id is None else f"page-id: {page_id}\r\n"
    return (
        _encode_record(
            build_headers("request", "request", "application/http; msgtype=request"),
            request.encode(),
        )
        + _encode_record(
            main_headers, http_head.encode() + (b"" if original else payload)
        )
        + _encode_record(
            build_headers("metadata", "metadata", "application/warc-fields"),
            fields.encode(),
        )
    )


def _encode_pages(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode pages as captures, dropping the trailing NUL byte that Spark's text writer restores as the line separator.

    The last byte is always zero: a gzip member ends with the most significant byte of its uncompressed size, and each
    capture ends with a short metadata record.
    """
    for block in iter_blocks(batches, "payload"):
        lines = [_encode_capture(page, date)[:-1] for page in block.to_pylist()]
        yield pa.record_batch({"value": pa.array(lines, pa.binary())})


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    pages_per_file: int = 50_000,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new ``output_dir`` as ``*.warc.gz``, compressed per record.

    Each page produces a request, a response, and a metadata record with its ``page-id``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest (ID, URL) is written as the response, and the
    others as revisit records that refer to it.

    Null HTML is written as an empty payload. A null ID or URL sorts first and is omitted from the records. Spaces and
    control characters in URLs are percent-encoded. Record IDs are derived from the page ID, URL and payload, so
    duplicate rows produce identical records. Other columns are ignored. Empty input gives a directory with no records.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    originals = prepare_lookup(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(
            F.count("*").alias("pages"), F.max(F.struct("page_id", "url")).alias("last")
        )
        .where("pages > 1")
        .selectExpr(
            "sha256", "pages", "last.page_id AS last_id", "last.url AS last_url"
        )
    )
    is_revisit = "pages IS NOT NULL AND NOT (page_id <=> last_id AND url <=> last_url)"
    (
        payloads.join(originals, "sha256", "left")
        .withColumn(
            "original",
            F.expr(
                f"if({is_revisit}, struct(last_id AS page_id, last_url AS url), null)"
            ),
        )
        .select("page_id", "url", "payload", "original")
        .mapInArrow(partial(_encode_pages, date=date), "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", pages_per_file)
        .text(output_dir, compression="none", lineSep="\0")
    )
    for name in files.glob_paths(pages.sparkSession, output_dir, "part-*.txt"):
        files.rename(
            pages.sparkSession,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


class _ConcatenatedStream(io.RawIOBase):
    """A read-only stream over consecutive chunks of a file."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _parse_header_fields(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse ``name: value`` header lines. A line that starts with whitespace continues the previous field."""
    fields: list[tuple[bytes, bytes]] = []
    for line in lines:
        if fields and line[:1] in (b" ", b"\t"):
            fields[-1] = (fields[-1][0], fields[-1][1] + b" " + line.strip())
        elif line.strip():
            name, _, value = line.partition(b":")
            fields.append((name.strip(), value.strip()))
    return [
        (name.decode(errors="replace"), value.decode(errors="replace"))
        for name, value in fields
    ]


def _parse_content(block: bytes, content_type: str) -> dict:
    start_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        http_head, payload = (*_END_OF_HEAD.split(block, maxsplit=1), b"")[:2]
        first_line, *header_lines = http_head.split(b"\n")
        start_line = first_line.strip().decode(errors="replace")
        fields = _parse_header_fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        fields = _parse_header_fields(block.split(b"\n"))
    payload_cols = {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }
    return {"start_line": start_line, "fields": fields} | payload_cols


def _parse_records(archive: str, stream: io.BufferedReader) -> Iterator[dict]:
    for index, version in enumerate(filter(bytes.strip, stream)):
        headers = _parse_header_fields(itertools.takewhile(bytes.strip, stream))
        headers_by_name = {name.lower(): value for name, value in headers}
        length = headers_by_name.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"record {index} of {archive} has no valid WARC header")
        block = stream.read(int(length))
        if len(block) < int(length) or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"record {index} of {archive} doesn't end where its header says"
            )
        record = {
            "archive": archive,
            "record_id": f"<{archive}#{index}>",
            "concurrent_to": [],
            "other_headers": [],
        }
        for name, value in headers:
            if name.lower() in _HEADER_TO_COLUMN:
                record[_HEADER_TO_COLUMN[name.lower()]] = value
            elif name.lower() == "warc-concurrent-to":
                record["concurrent_to"].append(value)
            else:
                record["other_headers"].append((name, value))
        yield record | _parse_content(
            block, headers_by_name.get("content-type", "").lower()
        )


def _decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row for block in iter_blocks(batches, "content") for row in block.to_pylist()
    )
    records, buffered_bytes = [], 0
    for archive, group in itertools.groupby(chunks, lambda row: row["archive"]):
        for record in _parse_records(
            archive,
            io.BufferedReader(_ConcatenatedStream(row["content"] for row in group)),
        ):
            records.append(record)
            buffered_bytes += 1_000 + record["payload_bytes"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``*.warc.gz`` and ``*.warc`` files in ``input_dir`` as one ``RECORD_SCHEMA`` row per record.

    ``start_line`` and ``fields`` hold the HTTP start line and headers, or the fields of a metadata record. ``payload``
    is the body as transmitted. Compressed files of any size are streamed; uncompressed files are loaded whole and must
    be under 2 GB. A missing record ID is generated from the archive path and record index. A malformed record fails
    the job with an error that identifies it.
    """
    reader = partial(spark.read.load, recursiveFileLookup=True)
    path = files.escape_glob(input_dir)
    archive = F.col("_metadata.file_path").alias("archive")
    # Gzip files are not splittable, so a single task reads all chunks of a file in order.
    gzip_chunks = reader(
        path, "text", pathGlobFilter="*.warc.gz", lineSep=_BLANK_LINE.decode()
    ).select(
        archive,
        F.concat(F.col("value").cast("binary"), F.lit(_BLANK_LINE)).alias("content"),
    )
    uncompressed_files = reader(path, "binaryFile", pathGlobFilter="*.warc").select(
        archive, "content"
    )
    return gzip_chunks.unionByName(uncompressed_files).mapInArrow(
        _decode_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _capture_record_pairs(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` and ``record_id`` pairs linked by ``WARC-Concurrent-To``.

    A link may point in either direction, and metadata may link to its capture indirectly through the request.
    """
    links = records.select(
        "record_id", "record_type", F.explode("concurrent_to").alias("named")
    )
    main_ids = records.where(F.col("record_type").isin(*MAIN_TYPES)).selectExpr(
        "record_id AS named"
    )
    request_ids = records.where("record_type = 'request'").select("record_id")
    direct_pairs = materialize(
        links.join(main_ids, "named", "left_semi")
        .selectExpr("named AS capture_id", "record_id")
        .union(
            links.where(F.col("record_type").isin(*MAIN_TYPES)).select(
                "record_id", "named"
            )
        )
        .distinct()
    )
    request_pairs = direct_pairs.join(
        request_ids, "record_id", "left_semi"
    ).withColumnRenamed("record_id", "named")
    unmatched = links.where("record_type = 'metadata'").join(
        direct_pairs, "record_id", "left_anti"
    )
    return direct_pairs.unionByName(
        unmatched.join(request_pairs, "named")
        .select("capture_id", "record_id")
        .distinct()
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``response``, and arrays of ``requests`` and ``metadata``.

    The structs contain all columns of ``records``; drop ``payload`` first if it isn't needed. Each response, revisit or
    resource record produces a row, including duplicates. Request and metadata records are deduplicated by ID, and each
    orphaned one gets its own row with a null response, so only records of other types are excluded.
    """
    records = materialize(records)
    record_struct = F.struct(*records.columns)
    auxiliary_records = records.where(
        "record_type IN ('request', 'metadata')"
    ).dropDuplicates(["record_id"])
    agg_exprs = {
        name: F.sort_array(
            F.collect_list(F.when(F.col("record_type") == record_type, record_struct))
        ).alias(name)
        for name, record_type in (("requests", "request"), ("metadata", "metadata"))
    }
    auxiliary_by_capture = materialize(
        auxiliary_records.join(_capture_record_pairs(records), "record_id", "left")
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            F.isnull("capture_id").alias("orphan"),
        )
        .agg(*agg_exprs.values())
    )
    captures_with_response = (
        records.where(F.col("record_type").isin(*MAIN_TYPES))
        .select(F.col("record_id").alias("capture_id"), record_struct.alias("response"))
        .join(auxiliary_by_capture.where("NOT orphan"), "capture_id", "left")
    )
    return captures_with_response.unionByName(
        auxiliary_by_capture.where("orphan"), allowMissingColumns=True
    ).select(
        "capture_id",
        "response",
        *(F.coalesce(name, F.array()).alias(name) for name in agg_exprs),
    )


def _resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Return one page per capture that has a response, taking ``columns`` from the record that stores its payload.

    Only revisits and the responses they refer to are joined, which avoids shuffling other payloads.
    """
    page_id_fields = "filter(flatten(metadata.fields), field -> field.name = 'page-id')"
    pages = materialize(
        captures.where(F.isnotnull("response")).selectExpr(
            f"try_cast(get({page_id_fields}, 0).value AS bigint) AS page_id",
            "response.target_uri AS url",
            "response.record_type",
            "if(response.record_type = 'revisit', response.refers_to, capture_id) AS holder",
            *(f"response.{name}" for name in columns),
        )
    )
    responses = pages.where("record_type != 'revisit'")
    revisits = pages.where("record_type = 'revisit'").drop(*columns)
    originals = (
        responses.join(
            prepare_lookup(revisits.select("holder").distinct()), "holder", "left_semi"
        )
        .selectExpr("holder", "page_id AS refers_to", *columns)
        .dropDuplicates(["holder"])
    )
    return responses.unionByName(
        revisits.join(prepare_lookup(originals), "holder", "left"),
        allowMissingColumns=True,
    )


def build_page_index(captures: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url``, ``record_type``, payload size and SHA-1 of each capture that has a response.

    A revisit takes its size and digest from the referenced response, whose page ID is in ``refers_to``. All three are
    null if that response is missing from ``captures``.
    """
    return _resolve_revisits(captures, "payload_bytes", "payload_sha1").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_sha1 AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each capture that has a response; the inverse of ``write_pages``.

    Payloads are decoded as UTF-8, replacing invalid bytes with U+FFFD. A revisit gets the HTML of the referenced
    response, or null if that response is not in ``input_dir``. Duplicate records produce duplicate rows, and a
    directory with no records produces an empty DataFrame.
    """
    pages = _resolve_revisits(
        assemble_captures(read_records(spark, input_dir)), "payload"
    )
    return pages.select(
        "page_id",
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )
