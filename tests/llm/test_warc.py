import gzip
import hashlib
import io
import random
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from outskirts.llm import queries, warc, warc_records
from outskirts.llm.warc_records import encode_record, labelled_digest, read_records
from outskirts.plans import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows
from tests.support import (
    create_arrow_table,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def expected_index(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html, *_ in pages]
    rows = []
    for page_id, payload in payloads:
        original_id = max(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 1000 and original_id != page_id
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return sort_rows(rows)


def run_index_sql(folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        return sort_rows(conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall())


def encode_resource_record(block):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(block)},
        block,
        6,
    )


def read(data, limit=1 << 30):
    return list(read_records(io.BytesIO(data), limit))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    embedded_warc_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 999,
        "é" * 500,
        embedded_warc_headers,
        "long " * 900_000,
    ] * 2
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/ü?q=%20",
    ]
    pages = [(n - 5, urls[n % 4], body, "clash", 1) for n, body in enumerate(bodies)]
    pages += [
        pages[15],
        pages[33],
        (None, None, "é" * 500, None, None),
        *[(None, None, "n" * 2000, None, None)] * 2,
    ]
    pages_df = create_dataframe(
        spark, pages, f"{PAGE_SCHEMA}, payload string, original_id int"
    )
    files_df = warc.write_archives(
        pages_df, str(tmp_path / "with space%20"), max_file_bytes=1000
    )
    assert sum(n for (n,) in collect_sorted_rows(files_df, "n_records")) == len(pages)
    assert collect_sorted_rows(
        warc.index_pages(warc.read_archives(files_df))
    ) == expected_index(pages)


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(n, "http://example.com/", "b" * 1000) for n in range(3)], PAGE_SCHEMA
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    remaining, members = archive_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    ] == [True] * 3
    assert [b"b" * 1000 in member for member in members] == [False, False, True]

    (tmp_path / "from-a-failed-attempt.warc.gz").write_bytes(
        archive_path.read_bytes()[:-9]
    )
    assert (
        warc.read_archives(warc.list_committed_archives(spark, str(tmp_path))).count()
        == 3
    )
    all_records_df = warc.read_archives(
        warc.find_archives(spark, f"{tmp_path}/*.warc.gz")
    )
    with pytest.raises(Exception, match="ends inside a gzip member"):
        warc.index_pages(all_records_df)


def test_empty_table_round_trip(spark, tmp_path):
    assert warc.index_pages(
        warc.read_archives(
            warc.write_archives(create_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path))
        )
    ).isEmpty()


@pytest.mark.parametrize("read_bytes", [3, 100, 1 << 15])
def test_reader_output_is_independent_of_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    blocks = [b"", random.Random(0).randbytes(70_000), b"z" * 3_000_000, b"\r\n\r\n"]
    members = [encode_resource_record(block) for block in blocks]
    assert [
        (record.offset, record.payload, record.problem)
        for record in read(b"".join(members))
    ] == [(sum(map(len, members[:i])), block, None) for i, block in enumerate(blocks)]


# The records below are corrupted on purpose.
@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"content", b"CONTENT", "wrong block digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "wrong payload digest"),
        (b"Length: 7", b"Length: 6", "does not end at its Content-Length"),
        (b"Length: 7", b"Length: 70", "longer than its gzip member"),
        (b"Length: 7", b"Length: 7000", "longer than 1000 bytes"),
        (b"Length: 7", b"Length: -7", "not a WARC header"),
        (b"WARC/1.1", b"HTTP/1.1", "not a WARC header"),
    ],
)
def test_reader_reports_corrupt_record_and_continues(old, new, problem):
    corrupt_member = gzip.compress(
        gzip.decompress(encode_resource_record(b"content")).replace(old, new), mtime=0
    )
    first, second, third = read(
        encode_resource_record(b"one")
        + corrupt_member
        + encode_resource_record(b"three"),
        limit=1000,
    )
    assert problem in second.problem
    assert [(record.payload, record.problem) for record in (first, third)] == [
        (b"one", None),
        (b"three", None),
    ]


def test_reader_resumes_after_invalid_gzip_data():
    records = read(
        b"junk" * 20_000
        + encode_resource_record(b"one")[:-8]
        + bytes(8)
        + encode_resource_record(b"two")
    )
    assert [record.payload for record in records] == [None, None, b"two"]


def test_reader_accepts_third_party_format_variants():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    raw_record = (
        b"WARC/1.0\r\nwarc-block-digest:\r\n SHA-256:"
        + digest
        + b"\r\nCONTENT-LENGTH:3\r\n\r\nabc\r\n\r\n"
    )
    assert [
        (record.payload, record.problem)
        for record in read(gzip.compress(raw_record * 2))
    ] == [(b"abc", None)] * 2
    assert read(b"") == []


def test_archived_pages_with_skewed_payloads(spark, tmp_path):
    bodies = ["é" * 500, "é" * 500, "x" * 999, "y" * 1000, "", None]
    pages = [(n - 9, None, bodies[n % 6]) for n in range(300)]
    pq.write_table(create_arrow_table(pages, PAGE_SCHEMA), tmp_path / "pages.parquet")
    assert (
        collect_sorted_rows(queries.archived_pages(spark, str(tmp_path)))
        == expected_index(pages)
        == run_index_sql(tmp_path)
    )


def test_archived_pages_on_stored_table(spark, tables):
    pages = read_stored_rows(tables, "pages", "page_id", "url", "html")
    assert (
        collect_sorted_rows(queries.archived_pages(spark, tables))
        == expected_index(pages)
        == run_index_sql(tables)
    )
