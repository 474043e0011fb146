"""Archives read back record by record, and with gzip alone."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

import pytest

from fairway.llm import warc

SCHEMA = "page_id long, url string, html string, size int, digest string"
LONG = "<p>same words on many pages</p>" * 5
# Made-up pages: equal texts of both sides of 100 bytes, nulls, a repeated row, record ends within texts.
PAGES = [(1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (3, None, "short"), (4, "http://a.example/ü \r\nX: y", "short"),
         (5, "http://a.example/5", None), (6, "http://a.example/6", ""), (7, "http://a.example/7", "a\r\n\r\nWARC/1.1\r\n\r\n" * 20),
         (8, "http://a.example/8", "ü😀" * 4000), (8, "http://a.example/8", "ü😀" * 4000), (None, "http://a.example/n", LONG),
         (-3, "http://a.example/m", "x" * 100), (0, "http://a.example/0", "x" * 99), (9, "http://a.example/9", "x" * 100)]


def _table(spark, pages, parts=4):
    return spark.createDataFrame([(*p, 7, "other") for p in pages], SCHEMA).repartition(parts)


def _expected(pages):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == payload and p is not None]
        first = min(same) if same and len(payload) >= 100 else page_id
        rows.append((page_id, "response" if first == page_id else "revisit", None if first == page_id else first,
                     len(payload), hashlib.sha256(payload).hexdigest(), payload if first == page_id else None))
    return sorted(rows, key=repr)


def _names(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".gz"))


def test_pages_come_back(spark, tmp_path):
    listed = warc.write_archives(_table(spark, PAGES), f"{tmp_path}/a", file_bytes=600, range_bytes=9000).collect()
    rows = warc.read_archives(spark, f"{tmp_path}/a").collect()
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=repr) == _expected(PAGES)
    assert {r.page_id: r.url for r in rows}[4] == "http://a.example/%C3%BC%20%0D%0AX:%20y"
    assert _names(tmp_path / "a") == sorted(f.file for f in listed) and len(listed) > 3
    assert not os.listdir(tmp_path / "a" / "unfinished")
    for f in listed:
        packed = (tmp_path / "a" / f.file).read_bytes()
        assert (len(packed), hashlib.sha256(packed).hexdigest()) == (f.bytes, f.sha256)
    plain = b"".join(gzip.decompress((tmp_path / "a" / n).read_bytes()) for n in _names(tmp_path / "a"))
    ids = re.findall(rb"WARC-Type: re\w+\r\nWARC-Record-ID: <urn:page:(-?\d*)>", plain)
    assert ids == sorted(ids, key=lambda i: int(i or -99)) and len(ids) == len(PAGES)


def test_same_pages_give_the_same_files(spark, tmp_path):
    many = [(i * i, f"http://b.example/{i}", f"text {i} " * (i % 90)) for i in range(400)]
    for name, pages, parts in (("a", many, 1), ("b", many[::-1], 7)):
        warc.write_archives(_table(spark, pages, parts), f"{tmp_path}/{name}", file_bytes=2000, range_bytes=20_000)
    assert len(_names(tmp_path / "a")) > 8
    assert {n: (tmp_path / "a" / n).read_bytes() for n in _names(tmp_path / "a")} == {
        n: (tmp_path / "b" / n).read_bytes() for n in _names(tmp_path / "b")}


def test_damage_is_an_error(spark, tmp_path):
    name = warc.write_archives(_table(spark, PAGES[:1]), f"{tmp_path}/a").first().file
    good = (tmp_path / "a" / name).read_bytes()
    with open(tmp_path / "cut", "wb") as out:
        out.write(good[:-20])
    with open(tmp_path / "cut", "rb") as stream, pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(stream))


def test_no_pages(spark, tmp_path):
    assert warc.write_archives(_table(spark, [], 1), f"{tmp_path}/a").count() == 0
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 0
