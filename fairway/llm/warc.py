"""Web pages as WARC archives: the same pages always give the same files.

Pages are sorted into key ranges, and every range is written as a row of files
that are closed once they hold enough compressed bytes.  Headers, lengths and
digests are made from the payloads.  A payload that occurs again is written
once; the other pages refer to it.

A task writes under a name of its own.  Only files of tasks that ended well are
listed, then renamed, and the list (the manifest) is written last.  Readers
follow the manifest, so they never see what a lost executor left behind.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm.common import small_side, stage

#: A file is closed once it has this many compressed bytes.
FILE_BYTES = 1 << 30
#: Payload bytes in a key range, and the greatest number of ranges.
RANGE_BYTES = 1 << 25
MOST_RANGES = 10_000
#: Shorter payloads are written again rather than referred to.
SHORTEST_REVISIT = 100

#: Bytes read at a time; small, as what follows a record is copied.
CHUNK = 1 << 16

_MANIFEST = "file string, records long, bytes long, sha256 string"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names with or without a scheme."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


# ---------------------------------------------------------------------------
# Records.
# ---------------------------------------------------------------------------

def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(kind: str, uri: str, date: str, block: bytes, **headers: str | None) -> bytes:
    """One record as a gzip member of its own.  Headers without a value are left out."""
    told = {"WARC-Type": kind, "WARC-Record-ID": uri, "WARC-Date": date,
            **{f"WARC-{name.replace('_', '-')}": value for name, value in headers.items() if value is not None},
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Type": "application/warc-fields" if kind == "warcinfo" else "application/http;msgtype=response",
            "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in told.items()) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(_END) + pack.flush()


def page_record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit of the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    url = None if page["url"] is None else quote(page["url"], safe="".join(map(chr, range(0x21, 0x7F))))
    told = {"Target_URI": url, "Payload_Digest": f"sha256:{page['digest']}"}
    if page["revisits"]:
        return record("revisit", _page_uri(page["page_id"]), date, http, **told, Profile=_SAME_PAYLOAD, Refers_To=_page_uri(page["refers_to"]))
    return record("response", _page_uri(page["page_id"]), date, http + page["payload"], **told)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a file, one at a time."""
    rest = b""
    while rest or (rest := stream.read(CHUNK)):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, block = b"".join(parts).partition(_END)
        headers = _fields(head)
        if not block.endswith(_END) or len(block) != int(headers["content-length"]) + len(_END):
            raise ValueError(f"{headers.get('warc-record-id')} has another length than it says")
        yield headers, block[:-len(_END)]


def _page(headers: dict[str, str], block: bytes) -> tuple:
    """A row of :data:`_RECORD`, after checking the digest."""
    http, _, payload = block.partition(_END)
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    response = headers["warc-type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{headers['warc-record-id']} has another payload than its digest says")
    return (_page_of(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"], _page_of(headers.get("warc-refers-to")),
            len(payload) if response else int(_fields(http)["content-length"]), digest, payload if response else None)


# ---------------------------------------------------------------------------
# Writing.
# ---------------------------------------------------------------------------

class _Writer:
    """Writes the records of a key range, closing a file once it is large enough."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.files, self.folder = _files(folder)
        self.file_bytes, self.date, self.stream = file_bytes, date, None
        self.range = self.number = -1

    def add(self, key_range: int, page: dict) -> Iterator[pa.RecordBatch]:
        """Write a page; yields the row of a file that this closes."""
        if key_range != self.range:
            yield from self.close()
            self.range, self.number = key_range, -1
        if self.stream is None:
            self.number += 1
            self.name = f"pages-{self.range:05d}-{self.number:05d}.warc.gz"
            self.kept = f"unfinished/{uuid.uuid4().hex}"
            self.stream = self.files.open_output_stream(f"{self.folder}/{self.kept}", compression=None)
            self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
            self._write(record("warcinfo", f"<urn:archive:{self.name}>", self.date, b"format: WARC File Format 1.1\r\n", Filename=self.name))
        self._write(page_record(page, self.date))
        self.records += 1
        if self.bytes >= self.file_bytes:
            yield from self.close()

    def _write(self, member: bytes) -> None:
        self.stream.write(member)
        self.digest.update(member)
        self.bytes += len(member)

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            yield pa.RecordBatch.from_pylist([{"file": self.name, "records": self.records, "bytes": self.bytes,
                                               "sha256": self.digest.hexdigest(), "kept": self.kept}])


def _key_ranges(pages: DataFrame, n: int, ranges: int) -> np.ndarray:
    """Page ids that part the pages into about equal ranges.

    They come from about 50 ids a range, chosen by their hash, so the same pages
    always give the same ranges.  At most half a million ids reach the driver.
    """
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(max(1, n // (50 * ranges)))) == 0).select("page_id").dropna().distinct()
    ids = np.sort(chosen.toPandas()["page_id"].to_numpy(np.int64))
    return ids[np.arange(1, ranges) * len(ids) // ranges] if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
                   range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files into ``folder`` and return the manifest.

    ``folder`` is one that all executors reach and that holds no archive yet.
    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id has the payload and the others revisit it.  A null ``html`` is
    an empty payload; a null ``url`` gives no target; pages without an id come
    first and are revisited only if no equal page has an id; rows that share the
    smallest id all have the payload.  Other columns are ignored, and an empty
    table gives an empty manifest.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    told = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    known = stage(told.select("page_id", "size", "digest"), "payloads")
    n, size = known.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = int(min(MOST_RANGES, size // range_bytes + 1))
    bounds = _key_ranges(known, n, ranges)

    @F.pandas_udf("int")
    def key_range(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right").astype(np.int32))

    shared = known.where(F.col("size") >= SHORTEST_REVISIT).groupBy("digest").agg(F.count("*").alias("pages"), F.min("page_id").alias("first"))
    shared = small_side(stage(shared.where("pages > 1").select("digest", "first"), "shared-payloads"))
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    placed = told.join(shared, "digest", "left").select(
        "page_id", "url", "size", "digest", revisits.alias("revisits"), F.col("first").alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"), key_range(F.coalesce("page_id", F.lit(-1 << 63))).alias("key_range"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(folder, file_bytes, date)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for page in batch.slice(at, 100).to_pylist():
                    yield from writer.add(page["key_range"], page)
        yield from writer.close()

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = _files(folder)
        for batch in batches:
            for name, kept in zip(batch["file"], batch["kept"], strict=True):
                if files.get_file_info(f"{path}/{kept}").type != fs.FileType.NotFound:  # else an earlier try has renamed it
                    files.move(f"{path}/{kept}", f"{path}/{name}")
            yield batch.drop(columns="kept")

    files, path = _files(folder)
    files.create_dir(f"{path}/unfinished")
    written = placed.repartitionById(ranges, F.col("key_range")).sortWithinPartitions("key_range", "page_id", "digest", "url")
    written = stage(written.mapInArrow(write, f"{_MANIFEST}, kept string"), "written")
    written.mapInPandas(rename, _MANIFEST).write.parquet(f"{folder}/manifest")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an archive: ``file, records, bytes, sha256``."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All pages of an archive, with their payload unless ``payloads`` is false.

    Returns ``page_id, url, record_type`` (response or revisit), ``refers_to,
    payload_bytes, payload_digest, payload``; a revisit has no payload of its
    own.  Files are read record by record.  A damaged file is an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = _files(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        if headers["warc-type"] == "warcinfo":
                            continue
                        row = _page(headers, block)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(row[-1] or b"") * payloads + 200
                        if held > 1 << 24:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    listed = manifest(spark, folder)
    return listed.repartition(max(1, min(MOST_RANGES, listed.count()))).mapInPandas(read, _RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})
