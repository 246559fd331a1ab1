"""Write and read WARC 1.1 archives (ISO 28500) in which each record is a separate gzip member.

Each archive is streamed sequentially by a single task, so memory holds one record rather than the whole file.
Parallelism comes from having many archives of bounded size.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsift.llm.arrays import split_batches
from fleetsift.llm.files import new_file, open_file
from fleetsift.llm.frames import text_or_empty
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "X-Page-Id"
_PAGE = "struct<page_id bigint, url binary>"
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_PIECE_BYTES = 2**14
_MAX_HEADER_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
_INTEGER = re.compile(r"-?[0-9]{1,19}")

_RECORD_FIELDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, has invalid framing, or doesn't match its digests."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into archives in the new `folder`.

    The payload is the full HTML in UTF-8; null is treated as empty. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the row with the largest (`page_id`, `url`) is written as a response and the others as revisits
    of it. Nulls sort first, and exact duplicates of that row are also responses. A null id is omitted from the
    headers, and a null url becomes `about:blank`.
    Each non-empty partition becomes one archive, so archive size is bounded by Spark's partition size.
    """
    folder = Folder(pages.sparkSession, folder).create_new()
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches(batches, rows=256)
        members = (
            _compress_record(_record(date=date, **row))
            for batch in sub_batches
            for row in batch.to_pylist()
        )
        if first_member := next(members, None):
            # Name the file by partition id so that a retried task overwrites the failed attempt's archive.
            filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with new_file(folder, filename) as archive:
                archive.writelines(chain([first_member], members))
            yield pa.record_batch({"archive": [filename]})

    rows = pages.select(
        struct(col("page_id").cast("long"), col("url").cast("string").cast("binary"))
        .cast(_PAGE)
        .alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 conventionally used in WARC is vulnerable to collision attacks.
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    by_content = rows.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_content.agg(
        F.max("page").alias("original"), count("*").alias("rows")
    ).where("rows > 1")
    with_originals = join_dimension(rows, duplicates.drop("rows"), ["content"], "left")
    with_originals.mapInArrow(write_partition, "archive string").write.save(
        format="noop", mode="append"
    )


def _record(
    page: dict, original: dict | None, content: bytes, payload: bytes, date: str
) -> bytes:
    def make_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target['page_id'], target['url'], content))).urn}>"

    def encode_uri(target: dict) -> str:
        return quote(target["url"] or b"about:blank", safe="!#$%&'()*+,/:;=?@[]")

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
    }
    if original in (None, page):
        block += payload
    else:
        headers["WARC-Type"] = "revisit"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = encode_uri(original)
        headers["WARC-Refers-To-Date"] = date
    if page["page_id"] is not None:
        headers[_PAGE_ID_HEADER] = page["page_id"]
    for name, data in (("WARC-Payload-Digest", payload), ("WARC-Block-Digest", block)):
        headers[name] = f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _compress_record(record: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP)
    return compressor.compress(record) + compressor.flush()


@dataclass(frozen=True)
class Record:
    """A WARC record. `offset` is the position of its gzip member in the archive, and header names are lowercased."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes | None:
        """The block with any HTTP headers stripped, or None for a revisit record."""
        if self.headers.get("warc-type") == "revisit":
            return None
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def stated_digest(self, header: str) -> tuple[str, bytes] | None:
        """Parse a base16 or base32 digest header into its algorithm and value. Return None if it is missing."""
        if header not in self.headers:
            return None
        algorithm, _, value = self.headers[header].partition(":")
        try:
            if not (digest_size := hashlib.new(algorithm).digest_size):
                raise ValueError(f"{algorithm} has no fixed length")
            if len(value) == 2 * digest_size and "=" not in value:
                return algorithm, bytes.fromhex(value)
            return algorithm, base64.b32decode(
                value + "=" * (-len(value) % 8), casefold=True
            )
        except ValueError as error:
            raise CorruptArchiveError(f"unreadable {header}") from error

    def verify(self) -> None:
        for header, data in (
            ("warc-block-digest", self.block),
            ("warc-payload-digest", self.payload),
        ):
            expected = self.stated_digest(header)
            if (
                expected
                and data is not None
                and hashlib.new(expected[0], data).digest() != expected[1]
            ):
                raise CorruptArchiveError(f"wrong {header}")


class RecordReader:
    """Iterates over the records in a stream. Decompression stops once a record exceeds its declared length."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._unread = b""
        self._fetched = 0

    def __iter__(self) -> Iterator[Record]:
        while self._has_input():
            self.offset = self._fetched - len(self._unread)
            yield self._read_record(zlib.decompressobj(_GZIP))

    def _read_record(self, decompressor) -> Record:
        data = bytearray()
        while (header_length := data.find(_BLANK_LINE)) < 0:
            if decompressor.eof or len(data) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("the headers don't end")
            data += self._inflate(decompressor, _PIECE_BYTES)
        headers = _parse_headers(data[:header_length].decode(errors="replace"))
        if (
            content_length := _parse_int64(headers.get("content-length", ""))
        ) is None or content_length < 0:
            raise CorruptArchiveError("no valid Content-Length")
        start = header_length + len(_BLANK_LINE)
        end = start + content_length
        while not decompressor.eof and len(data) <= end + len(_BLANK_LINE):
            data += self._inflate(decompressor, 64 * _PIECE_BYTES)
        if data[end:] != _BLANK_LINE:
            raise CorruptArchiveError(
                "the gzip member doesn't end where Content-Length says"
            )
        return Record(self.offset, headers, bytes(data[start:end]))

    def _has_input(self) -> bool:
        if not self._unread:
            self._unread = self._stream.read(_PIECE_BYTES)
            self._fetched += len(self._unread)
        return bool(self._unread)

    def _inflate(self, decompressor, max_bytes: int) -> bytes:
        if not self._has_input():
            raise CorruptArchiveError("the archive is cut short")
        try:
            data = decompressor.decompress(self._unread, max_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        self._unread = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        return data


def _parse_int64(text: str) -> int | None:
    """Parse a header value as a signed 64-bit integer. Return None if it is invalid or out of range."""
    return (
        int(text)
        if _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise CorruptArchiveError("not a WARC record")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` into one row per record, verifying block and payload digests.

    `payload_digest` is lowercase hex: the SHA-1 of the payload, or the declared digest for a revisit. If `payloads`
    is false, the `payload` column is null, which avoids transferring the bytes. A corrupt record fails the job if
    `strict` is true. Otherwise it produces a row with `error` set; invalid framing also skips the rest of that
    archive, because later record boundaries can't be determined.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            unquote(archive)
            for batch in batches
            for archive in batch["path"].to_pylist()
        )
        return _batch_rows(
            row
            for archive in archives
            for row in _read_archive(archive, payloads, strict)
        )

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_FIELDS)
    )


def _read_archive(archive: str, payloads: bool, strict: bool) -> Iterator[dict]:
    with open_file(archive) as stream:
        for row in _records_to_rows(RecordReader(stream), payloads):
            if strict and "error" in row:
                raise CorruptArchiveError(
                    f"{archive} at byte {row['offset']}: {row['error']}"
                )
            yield {"archive": archive, **row}


def _records_to_rows(reader: RecordReader, payloads: bool) -> Iterator[dict]:
    try:
        for record in reader:
            yield _record_to_row(record, payloads)
    except CorruptArchiveError as error:
        yield {"offset": reader.offset, "error": str(error)}


def _record_to_row(record: Record, payloads: bool) -> dict:
    try:
        record.verify()
    except CorruptArchiveError as error:
        return {"offset": record.offset, "error": str(error)}
    row = {
        "offset": record.offset,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "page_id": _parse_int64(record.headers.get(_PAGE_ID_HEADER.lower(), "")),
        "refers_to_record": record.headers.get("warc-refers-to"),
    }
    if (payload := record.payload) is not None:
        row.update(
            payload_digest=hashlib.sha1(payload).hexdigest(), payload_bytes=len(payload)
        )
        row["payload"] = payload if payloads else None
    elif declared_digest := record.stated_digest("warc-payload-digest"):
        row["payload_digest"] = declared_digest[1].hex()
    return row


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"") + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_FIELDS)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` and `payload_bytes` from its response, and add that page's id as `refers_to`.

    These columns stay null unless `records` contains a response with the referenced record id and payload digest.
    """
    materialized = materialize(records).frame
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_keys = ["refers_to_record", "payload_digest"]
    responses = materialized.where("record_type = 'response'").select(
        col("record_id").alias(join_keys[0]),
        join_keys[1],
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload",
    )
    revisits = materialized.where(is_revisit).drop("payload_bytes", "payload")
    originals = join_dimension(
        responses, revisits.select(*join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    non_revisits = materialized.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(
        join_dimension(revisits, originals, join_keys, "left")
    )
