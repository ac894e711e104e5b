"""Web pages in WARC records, packed in ZIP archives and read back by ranges.

Each archive holds, uncompressed, a file of gzipped WARC records and an index of where each record lies. A reader needs
the archive's directory at its end, the index, and then only the bytes of the records: nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.tables import shared_folder

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 100
#: Compressed records in one archive, about.
ARCHIVE_BYTES = 16 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers alone."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = page["refers_to"] is not None
    head = {"WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": _DATE}
    if page["url"]:
        head["WARC-Target-URI"] = quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")
    if again:
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": _PROFILE}
    block = http if again else http + payload
    head |= {"WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _pack(records: list[bytes], index: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(zipfile.ZipInfo(RECORDS), b"".join(records))
        archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        archive.comment = b"\n"  # the text writer ends a row with it
    return out.getvalue()[:-1]


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, index, at = [], [], 0
    for batch in batches:
        for row in range(len(batch)):
            page = batch.slice(row, 1).to_pylist()[0]
            records.append(gzip.compress(_record(page), 5, mtime=0))
            index.append(json.dumps({"id": page["page_id"], "offset": at, "length": len(records[-1])}))
            at += len(records[-1])
            if at >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([_pack(records, index)], pa.binary())], ["content"])
                records, index, at = [], [], 0
    if records:
        yield pa.RecordBatch.from_arrays([pa.array([_pack(records, index)], pa.binary())], ["content"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write `pages` (`page_id`, `url`, `html`) as archives into the new folder `folder`, by any path that Spark writes to.

    Of equal payloads of 100 bytes and more, the page with the smallest id is a response and the others revisit it. A
    null html is an empty payload; a null url is left out. Pages that repeat the smallest id are responses too.
    """
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    firsts = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("response"), F.count("*").alias("n"))
    rows = rows.join(firsts.where("n > 1"), "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    rows = rows.select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    # One row of raw bytes for each archive, and one file for each row.
    rows.mapInArrow(_archives, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the uncompressed members of a ZIP archive begin and how long they are, from its directory, ZIP64 included."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        file.seek(tail_at + end - 20)
        locator = file.read(20)
        file.seek(struct.unpack_from("<Q", locator, 8)[0])
        count, length, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    directory, place, members = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, place)
        start = struct.unpack_from("<I", directory, place + 42)[0]
        title = directory[place + 46 : place + 46 + name].decode()
        fields = directory[place + 46 + name : place + 46 + name + extra]
        while len(fields) >= 4:
            kind, width = struct.unpack_from("<HH", fields)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", fields, 4))
                full, packed, start = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, start))
            fields = fields[4 + width :]
        if method == 0:
            file.seek(start + 26)
            members[title] = (start + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        place += 46 + name + extra + comment
    return members


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if (x := fields[name][len("<urn:page:") : -1]) == "None" else int(x)
    if fields["WARC-Type"] == "revisit":
        length = int(http.decode().lower().split("content-length: ")[1].split("\r\n")[0])
        return number("WARC-Record-ID"), length, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", number("WARC-Refers-To"), None
    return number("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload


_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in _READ.split(", ")]
    for batch in batches:
        for path, size in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            system, place = pyarrow.fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:8] != "file:///" else path)
            with system.open_input_file(place) as file:
                members = stored_members(file, size)
                start, length = members[INDEX]
                file.seek(start)
                index = [json.loads(line) for line in file.read(length).splitlines()]
                for at in range(0, len(index), 200):
                    rows = []
                    for entry in index[at : at + 200]:
                        file.seek(members[RECORDS][0] + entry["offset"])
                        rows.append(_parsed(gzip.decompress(file.read(entry["length"]))))
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in `folder`: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `payload`.

    Size and digest are those of the full payload; a revisit holds none itself and names the response that does.
    Archives are spread over tasks. Their store must be one that pyarrow opens (local or shared folders, S3, GCS, HDFS).
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    # Paths are short, so Spark would read all archives in one task if it chose the number of partitions itself.
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path").mapInArrow(_records, _READ)


def web_archives_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in `folder` below the session's checkpoint folder and read the records back."""
    place = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), place)
    return read_archives(spark, place).drop("payload")
