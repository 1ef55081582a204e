"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import hashlib
import struct
from collections import Counter

import pytest
import zstandard

from auscult.llm import jobs
from auscult.llm.warc import index_archives, read_archives, iter_records, write_archives
from auscult.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_records_decompress_independently_with_header_dictionary(spark, tmp_path):
    template = generate_text(0, 300)
    html_pages = [
        f"<html><nav>{template}</nav><p>{generate_text(page_id, 40)}</p></html>"
        for page_id in range(300)
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    write_archives(
        make_pages_df(spark, rows).coalesce(1), f"{tmp_path}/out", archive_bytes=30_000
    )
    archives = {
        path.name: path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")
    }
    assert len(archives) > 1

    for page_id, row in index_by_id(
        read_archives(spark, f"{tmp_path}/out"), "page_id"
    ).items():
        archive = archives[row.archive.rpartition("/")[2]]
        magic, dict_size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            archive[8 : 8 + dict_size], zstandard.DICT_TYPE_FULLDICT
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(archive[row.offset :])
        assert magic == 0x184D2A5D and row.payload == html_pages[page_id].encode()
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")
        assert (
            len(archive) - row.offset - len(decompressor.unused_data)
            < len(zstandard.compress(record)) / 2
        )


def test_duplicates_become_revisits_of_max_id_and_edge_cases_round_trip(
    spark, tmp_path, as_if_huge
):
    duplicate_html = "<p>same</p>"
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = generate_text(0, 300_000)
    rows = [
        (page_id, f"http://example.org/{page_id}", duplicate_html)
        for page_id in range(100, 160)
    ]
    rows += [
        (page_id, None, html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, large_html])
    ]
    rows += [
        (None, "", duplicate_html),
        *[(50, "http://example.org/é x\r\nWARC-Type: revisit", warc_like_html)] * 2,
    ]
    write_archives(make_pages_df(spark, rows).repartition(3), f"{tmp_path}/out")

    refers_to = dict.fromkeys([None, *range(100, 159)], 159) | {0: 1}
    record_types = dict.fromkeys(refers_to, "revisit")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(
        index_archives(spark, f"{tmp_path}/out").select(columns).collect()
    ) == Counter(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            record_types.get(page_id, "response"),
            refers_to.get(page_id),
        )
        for page_id, _, html in rows
    )
    payloads = {
        row.page_id: row.payload
        for row in read_archives(spark, f"{tmp_path}/out").collect()
    }
    assert payloads == {
        page_id: None if page_id in refers_to else html.encode()
        for page_id, _, html in rows
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(make_pages_df(spark, rows), f"{tmp_path}/out", min_revisit_bytes=4)
    records = index_archives(spark, f"{tmp_path}/out").collect()
    assert {row.page_id: row.refers_to for row in records} == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


def test_truncated_archive_raises_value_error():
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_records(zstandard.compress(generate_text(0, 100).encode())[:-5]))


def test_empty_table(spark, tmp_path):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert index_archives(spark, f"{tmp_path}/out").collect() == []


def test_job_round_trips_every_page(spark, small_dir):
    records = index_by_id(jobs.archive_pages(spark, small_dir), "page_id")
    html_by_id = {
        page["page_id"]: page["html"] for page in read_rows(small_dir, "pages")
    }
    expected = {
        page_id: (len(html.encode()), digest(html))
        for page_id, html in html_by_id.items()
    }
    assert {
        page_id: (row.payload_bytes, row.payload_digest)
        for page_id, row in records.items()
    } == expected
