"""Web pages as WARC records in ZIP-packaged archives, and a reader that extracts nothing.

An archive is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.json``, a line
with offset and length for every record.  The reader finds both through the central
directory, ZIP64 fields included, and then reads only the byte ranges of records.

Equal payloads are stored once: one record is the response, the others are revisits
that refer to it and keep the HTTP header alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.json"
#: Size at which an archive is closed; a record is never split.
ARCHIVE_BYTES = 32 << 20
#: Each repeated payload's response is copied this often, so that its revisits spread over tasks.
SPREAD = 16
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

ReadRange = Callable[[int, int], bytes]


class DamagedArchive(ValueError):
    """The bytes are not a complete archive of stored members."""


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None, row: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{row}>"


def named_page(name: str) -> int | None:
    page_id = name.strip("<>").split(":")[2]
    return int(page_id) if page_id else None


def warc_record(name: str, url: str | None, payload: bytes, digest: str, size: int, date: str, refers_to: str | None) -> bytes:
    """One record; a revisit has a name to refer to and no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": name, "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": refers_to,
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block) + len(payload)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + payload + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, payload size, payload digest, type and referred page of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    record = fields_of(head)
    http, _, payload = rest[:int(record["content-length"])].partition(b"\r\n\r\n")
    digest, size = record["warc-payload-digest"].removeprefix("sha1:"), int(fields_of(http)["content-length"])
    if record["warc-type"] == "response" and (base32_sha1(payload), len(payload)) != (digest, size):
        raise DamagedArchive(f"payload of {record['warc-record-id']} does not match its digest")
    other = record.get("warc-refers-to")
    return named_page(record["warc-record-id"]), size, digest, record["warc-type"], named_page(other) if other else None


def pack_archive(records: list[bytes]) -> bytes:
    """A ZIP file with the compressed records and their index."""
    offset, lines = 0, []
    for record in records:
        lines.append(json.dumps({"offset": offset, "length": len(record)}))
        offset += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(zipfile.ZipInfo(DATA), b"".join(records))
        archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(lines))
    return out.getvalue()


def stored_members(read: ReadRange, size: int) -> dict[str, tuple[int, int]]:
    """Offset of the content and length of every stored member, from the central directory."""
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0 or len(tail) < end + 22:
        raise DamagedArchive("no end of central directory")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20)).startswith(b"PK\x06\x07"):
        end64 = read(struct.unpack_from("<Q", found, 8)[0], 56)
        if not end64.startswith(b"PK\x06\x06"):
            raise DamagedArchive("no ZIP64 end of central directory")
        count, length, start = struct.unpack_from("<3Q", end64, 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise DamagedArchive("central directory ends early")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<2I3H", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        packed, local = wide_fields(extra, full, packed, local)
        at += 46 + name_size + extra_size + comment_size
        if method == zipfile.ZIP_STORED:
            header = read(local, 30)
            if not header.startswith(b"PK\x03\x04"):
                raise DamagedArchive(f"no local header of {name}")
            members[name] = local + 30 + sum(struct.unpack_from("<2H", header, 26)), packed
    return members


def wide_fields(extra: bytes, full: int, packed: int, local: int) -> tuple[int, int]:
    """Stored size and header offset of a member; a full 32-bit field has its value in the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            full, packed, local = (next(values) if value == 0xFFFFFFFF else value for value in (full, packed, local))
        at += 4 + size
    return packed, local


def read_archive(read: ReadRange, size: int) -> Iterator[tuple]:
    """Every record that the archive's index lists, read by its own byte range."""
    members = stored_members(read, size)
    data, length = members[DATA]
    for line in read(*members[INDEX]).splitlines():
        entry = json.loads(line)
        if entry["offset"] + entry["length"] > length:
            raise DamagedArchive("the index points past the records")
        yield read_record(read(data + entry["offset"], entry["length"]))


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0) -> DataFrame:
    """Archives with one record per row of ``pages``, as rows of ``content`` (binary).

    Null html is an empty payload.  Of rows with equal payloads of at least
    ``least_revisit_bytes`` the one with the largest id is the response (of several
    with that id, or with none at all, any one), and the others revisit it.  Other
    columns are ignored; an empty table gives no archives.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"))
    # Written once, so that a row keeps its number.
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "*", F.sha1("payload").alias("digest"),
                              F.length("payload").alias("size")), "archive-pages")
    groups = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.max(F.struct("page_id", "row")).alias("response"), F.count("*").alias("n")).where("n > 1")
    groups = groups.select("digest", "response", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    revisits = (rows.select("row", "digest", F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int").alias("part"))
                .join(groups, ["digest", "part"]).where(F.col("row") != F.col("response.row")).select("row", "response"))
    marked = rows.join(revisits, "row", "left")
    # Payloads of revisits stay behind.
    marked = marked.withColumn("payload", F.when(F.col("response").isNull(), F.col("payload"))).select(
        "page_id", "row", "url", "payload", "digest", "size", F.col("response.page_id").alias("other_page"),
        F.col("response.row").alias("other_row"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, held = [], 0
        for batch in batches:
            for page in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                other = None if page.other_row is None else record_name(_whole(page.other_page), int(page.other_row))
                digest = base64.b32encode(bytes.fromhex(page.digest)).decode()
                record = gzip.compress(warc_record(record_name(_whole(page.page_id), page.row), page.url, page.payload or b"",
                                                   digest, page.size, date, other), mtime=0)
                if records and held + len(record) > ARCHIVE_BYTES:
                    yield pd.DataFrame({"content": [pack_archive(records)]})
                    records, held = [], 0
                records.append(record)
                held += len(record)
        if records:
            yield pd.DataFrame({"content": [pack_archive(records)]})

    return marked.mapInPandas(pack, "content binary")


def _whole(value) -> int | None:
    return None if value is None else int(value)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives held in a ``content`` column, as Spark's binary file source gives them."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                view = memoryview(content)
                found = read_archive(lambda offset, length: bytes(view[offset:offset + length]), len(view))
                yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.select("content").mapInPandas(read, RECORD)
