"""Pages written as archived records and read back."""

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from casewise.llm import web_archives

SCHEMA = "page_id long, url string, html string, content string"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 3000)
    same = "<p>same\r\n\r\nWARC/1.1 é</p>"
    rows = [(n, f"http://a.example/{n}\r\nWARC-Type: x", same, "other") for n in range(40)]
    rows += [(100, None, None, None), (101, "", "", None), (102, "u", "x" * 300_000, None), (7, "u", "alone", None)]
    records = web_archives.read_archives(web_archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3)))
    found = sorted(map(tuple, records.collect()))
    expected = []
    for page, _, html, _ in rows:
        html = html or ""
        response = max(p for p, _, h, _ in rows if (h or "") == html)
        expected.append((page, len(html.encode()), sha1(html), "response" if page == response else "revisit",
                         None if page == response else response))
    assert found == sorted(expected, key=lambda r: (r[0], r[1]))


def test_repeated_rows_and_missing_ids_have_one_response(spark):
    rows = [(5, "u", "a", ""), (5, "u", "a", ""), (None, "u", "b", ""), (None, "u", "b", "")]
    found = web_archives.read_archives(web_archives.write_archives(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, "response", None), (0, "revisit", None), (5, "response", None), (5, "revisit", 5)]


def test_small_payloads_can_all_be_responses_and_empty_tables_have_none(spark):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", "")], SCHEMA)
    found = web_archives.read_archives(web_archives.write_archives(pages, least_revisit_bytes=3))
    assert [r.record_type for r in found.collect()] == ["response"] * 2
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directories_of_both_kinds_lead_to_stored_members(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("first", b"a" * 100)
        archive.writestr(zipfile.ZipInfo("packed"), b"b" * 100, zipfile.ZIP_DEFLATED)
        archive.writestr("last", b"c" * 50)
        archive.comment = b"a comment"
    data, reads = out.getvalue(), []

    def read(offset, length):
        reads.append((offset, length))
        return data[offset:offset + length]

    members = web_archives.stored_members(read, len(data))
    assert {name: data[at:at + size] for name, (at, size) in members.items()} == {"first": b"a" * 100, "last": b"c" * 50}
    with pytest.raises(web_archives.DamagedArchive):
        web_archives.stored_members(lambda o, n: data[:60][o:o + n], 60)


def test_only_ranges_of_records_are_read():
    name, payload = web_archives.record_name(3, 9), b"text"
    record = gzip.compress(web_archives.warc_record(name, "u", payload, web_archives.base32_sha1(payload), 4, "d", None))
    data = web_archives.pack_archive([record] * 2)
    found = list(web_archives.read_archive(lambda o, n: data[o:o + n], len(data)))
    assert found == [(3, 4, web_archives.base32_sha1(payload), "response", None)] * 2
