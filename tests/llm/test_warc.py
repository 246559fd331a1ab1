"""The corrupt archives in this module are synthetic."""

import gzip
import hashlib
import io
from collections import Counter

import pytest

from fleetsift.llm.warc import (
    CorruptArchiveError,
    RecordReader,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import (
    LONG_TEXT,
    assert_matches_reference_sql,
    table,
    write_tables,
)
from tests.support import collect_rows

WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
HTML = [
    None,
    "",
    "",
    WARC_LIKE_PAYLOAD,
    LONG_TEXT,
    LONG_TEXT,
    *["x" * 999] * 2,
    *["é" * 500] * 40,
]
PAGES = [
    (page_id, f"http://a.example/{page_id}", html)
    for page_id, html in enumerate(HTML, -3)
]
PAGES += [
    PAGES[-1],
    (None, None, "é" * 500),
    (77, "http://a.example/é x\r\nWARC-Type: forged", "short"),
]


def record(block, length=None, digest=None):
    """Build a gzipped WARC record that mimics the output of a third-party writer."""
    digest = digest or hashlib.sha256(block).hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{digest}\r\n"
    )
    header += f"Content-Length: {length or len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_sample_tables_match_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, "archive_round_trip", data_root / "sf0.01")


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "none"])
def test_edge_case_rows_match_reference_sql(spark, tmp_path, tight_limits, pages):
    assert_matches_reference_sql(
        spark, "archive_round_trip", write_tables(spark, tmp_path, pages=pages)
    )


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    write_archives(table(spark, PAGES, "pages"), str(archive_dir))
    records_df = resolve_revisits(read_archives(spark, str(archive_dir)))
    assert collect_rows(records_df.select("page_id", "payload")) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    archives = list(archive_dir.iterdir())
    assert len(archives) == 3
    assert sum(
        gzip.decompress(archive.read_bytes()).count(b"\r\nWARC-Record-ID: ")
        for archive in archives
    ) == len(PAGES)


def test_record_framing_is_independent_of_read_size():
    class ShortReadStream(io.BytesIO):
        def read(self, size):
            return super().read(7)

    blocks = [b"", WARC_LIKE_PAYLOAD.encode(), bytes(5_000_000), b"last"]
    gzip_members = list(map(record, blocks))
    for stream_cls in (ShortReadStream, io.BytesIO):
        records = list(RecordReader(stream_cls(b"".join(gzip_members))))
        assert [(rec.headers["warc-type"], rec.payload) for rec in records] == [
            ("resource", block) for block in blocks
        ]
        assert [rec.offset for rec in records] == [
            sum(map(len, gzip_members[:count])) for count in range(4)
        ]


@pytest.mark.parametrize(
    "damaged",
    [
        record(b"block")[:-3],
        *(record(b"block", length) for length in (4, 6, "x", -5, "9" * 5000)),
        b"no gzip",
        gzip.compress(b"a\r\n\r\n"),
    ],
    ids=[
        "cut",
        "too long",
        "too short",
        "no length",
        "negative length",
        "absurd length",
        "no gzip",
        "no record",
    ],
)
def test_invalid_framing_raises(damaged):
    with pytest.raises(CorruptArchiveError):
        list(RecordReader(io.BytesIO(record(b"sound") + damaged)))


def test_overflowing_page_id_is_null_and_variable_length_digest_is_error(
    spark, tmp_path
):
    headers = [f"X-Page-Id: {2**63}", "WARC-Block-Digest: shake_128:"]
    records = (
        f"WARC/1.1\r\n{header}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()
        for header in headers
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = (
        read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .select("page_id", "error")
        .collect()
    )
    assert rows == [(None, None), (None, "unreadable warc-block-digest")]


def test_corrupt_records_raise_in_strict_mode_and_become_error_rows_otherwise(
    spark, tmp_path
):
    (tmp_path / "a.warc.gz").write_bytes(
        record(b"changed", digest="00" * 32) + record(b"sound") + record(b"cut")[:-9]
    )
    with pytest.raises(Exception, match="a.warc.gz at byte 0: wrong warc-block-digest"):
        read_archives(spark, str(tmp_path)).collect()
    rows = (
        read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .select("payload", "error")
        .collect()
    )
    assert rows == [
        (None, "wrong warc-block-digest"),
        (b"sound", None),
        (None, "the archive is cut short"),
    ]
