"""Archives written, read back and compared with the pages. The pages are made up for the test."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import web_archives
from parcelhouse.llm.web_archives import read_archives, stored_members, write_archives


def test_round_trip(spark, scratch):
    long, short = "<p>é😀</p>\r\n\r\n" * 30, "<b>tiny</b>"
    pages = [(9, "http://x/1", long), (4, None, long), (5, "http://x/é\r\nX: 1", long), (1, "u", short), (2, "u", short), (3, "u", None), (None, "u", "lone" * 50), (7, "u", "w" * 99), (8, "u", "w" * 99)]
    rows = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    write_archives(rows, f"{scratch}/archives")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        again = page in (5, 9)
        assert got[page][1:5] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 4 if again else None)
        assert got[page].payload == (None if again else payload)


def test_many_tasks_read(spark, scratch):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "concat('made up page ', id) as html")
    write_archives(pages.repartition(20), f"{scratch}/many-archives")
    tasks = read_archives(spark, f"{scratch}/many-archives").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and sum(r["count"] for r in tasks) == 40


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/no-archives")
    assert read_archives(spark, f"{scratch}/no-archives").count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directory(wide, monkeypatch):
    if wide:  # makes the standard library write ZIP64 directories
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
        archive.writestr("a", b"first" * 9)
        archive.writestr("b", b"second")
    data = out.getvalue()
    found = stored_members(io.BytesIO(data), len(data))
    assert {k: data[a : a + n] for k, (a, n) in found.items()} == {"a": b"first" * 9, "b": b"second"}
    assert web_archives.RECORDS not in found
