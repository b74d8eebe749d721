"""Web pages as WARC records inside ZIP packages, written and read by Spark tasks.

Each task writes packages that hold a record file (every record compressed on its
own) and an index of record positions, both stored uncompressed in the ZIP. A
reader finds them through the ZIP directory and fetches single records by range.
Pages whose payload equals that of another page become revisit records.

Packages go through ``pyarrow.fs``, so the folder may be local, HDFS or S3.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import shared_folder, stored, table, text_or_empty
from starloom.llm.zip_archive import data_offset, members, read_range

#: Smaller payloads are always written in full.
LEAST_REVISIT_BYTES = 1000
#: A task starts a new package when the record file has reached this size.
PACKAGE_BYTES = 512 * 1024 * 1024
#: Parts into which pages with one payload are dealt before they are combined.
SALTS = 256

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.tsv"
_GZIP = 16 + zlib.MAX_WBITS


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES, salts: int = SALTS) -> DataFrame:
    """Adds ``refers_to``: the largest ``page_id`` with the same payload, null for that page itself.

    Payloads under ``least_bytes`` refer to none. Rows repeating that page's id and
    payload are written in full as well, as are pages of groups without any id.
    """
    payload = F.encode("html", "UTF-8")
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html")).select(
        "*", F.when(F.octet_length("html") >= least_bytes, F.sha2(payload, 256)).alias("_digest"), F.pmod(F.xxhash64("page_id"), F.lit(salts)).alias("_salt")
    )
    salted = rows.where(F.col("_digest").isNotNull()).groupBy("_digest", "_salt").agg(F.max("page_id").alias("_id"), F.count(F.lit(1)).alias("_rows"))
    groups = salted.groupBy("_digest").agg(F.max("_id").alias("_first"), F.sum("_rows").alias("_rows"), F.collect_set("_salt").alias("_salts"))
    repeated = groups.where("_rows > 1").select("_digest", F.explode("_salts").alias("_salt"), "_first")  # at most `salts` rows for a payload
    first = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return rows.join(repeated, ["_digest", "_salt"], "left").select("page_id", "url", "html", first.alias("refers_to"))


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode("utf-8")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
    return packer.compress(b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (page_id, url, html, refers_to) into packages below ``folder``.

    Returns the stored list of packages (path, records). Packages of failed or
    repeated task attempts have names of their own and aren't in the list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row:
            name = f"pages-{uuid.uuid4().hex}.zip"
            index, position = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as records:
                    while row and position < PACKAGE_BYTES:
                        record = _record(*row, date)
                        records.write(record)
                        index.append(f"{position}\t{len(record)}\n")
                        position += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

    written = pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long")).mapInArrow(write, "path string, records long")
    return stored(written, "web-archive-list")


def _parsed(record: bytes) -> dict:
    head, block = zlib.decompress(record, _GZIP).split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, payload = block[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")

    def number(name: str) -> int | None:
        digits = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return {
        "page_id": number("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": digest.hex(),
        "payload": None if revisit else payload.decode("utf-8"),
    }


_PAGE_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())]
)


def read_archives(packages: DataFrame, records_per_batch: int = 500) -> DataFrame:
    """Every record of the packages in ``path``; a revisit's payload is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                found = members(file)
                index = read_range(file, found[INDEX], 0, found[INDEX].size).decode().splitlines()
                start = data_offset(file, found[RECORDS])
                for first in range(0, len(index), records_per_batch):
                    entries = [tuple(map(int, line.split("\t"))) for line in index[first : first + records_per_batch]]
                    rows = [_parsed(file.read_at(size, start + position)) for position, size in entries]
                    yield pa.RecordBatch.from_pylist(rows, schema=_PAGE_ARROW)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    return packages.select("path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    packages = write_archives(with_revisits(table(spark, folder, "pages")), shared_folder(spark, "web-archive"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
