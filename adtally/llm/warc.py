"""WARC archives of crawled pages and a two-level index to find captures in them.

Every page becomes one gzip member of an archive file, so it can be read by a range read.
Pages with equal payloads are stored once: the others are revisit records that refer to it.

The index sorts captures by reversed host and path. Its lines lie in compressed blocks,
and next to each index file a sparse directory keeps the first key of every block. A
lookup finds the index file by binary search over the files' first keys, then the block by
binary search over its directory, then the lines inside the block, and reads the record by
its offset and length.

Files are written through Arrow's file systems, so the folder may be local, HDFS or object
storage that all executors reach. A task that is run again writes a new file; only files named
in the stored results of successful tasks are ever read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.common import staged, table
from adtally.session import new_run_folder

CAPTURES = "key string, page_id long, file string, offset long, length long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")
BLOCK_LINES = 3000
GZIP = 31
# Adjacent records that one task reads together when an archive is read back.
READ_SPAN = 64 * 1024 * 1024


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32: ten hex digits make eight base32 digits."""
    digest = F.sha1(F.encode(payload, "UTF-8"))
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _printable(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def capture_key(url: str | None) -> str:
    """``https://www.example.com/a?b`` as ``com,example,www)/a?b``; a URL without ``://`` as it is."""
    url = _printable(url or "")
    if "://" not in url:
        return url
    host, rest = re.match(r"([^/?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(row: dict) -> bytes:
    headers = {"WARC-Type": "response" if row["refers_to"] is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Payload-Digest": f"sha1:{row['digest']}"}
    if row["url"] is not None:
        headers["WARC-Target-URI"] = _printable(row["url"])
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    block = http.encode()
    if row["refers_to"] is None:
        block += payload
    else:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's page, payload size and digest, type and the page it refers to.

    A response's size and digest are those of the payload as read, a revisit's those it states.
    """
    head, rest = record.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(headers[name][len("<urn:page:"):-1]) if name in headers else None
    row = {"page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"),
           "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                      "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:")}
    return row | {"payload_bytes": len(payload),
                  "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``; return the captures.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is a response and the others revisit it; smaller ones are all responses. A null
    ``html`` is an empty payload. Rows that repeat the largest id are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", payload_digest(payload).alias("digest"),
                          F.octet_length(payload).cast("long").alias("bytes"))
    # Only digests that occur more than once, one row each; the pages join them without their payloads.
    owners = staged(hashed.where(F.col("bytes") >= least_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n"))
                    .where("_n > 1").drop("_n"), "owners")
    revisits = (hashed.select("page_id", "digest").join(owners, "digest")
                .where(F.col("page_id") < F.col("refers_to")).distinct())
    rows = (hashed.join(revisits, ["page_id", "digest"], "left")
            .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/archive")
        system.create_dir(path)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            captures = []
            for row in batch.to_pylist():
                member = zlib.compress(_record(row), 3, GZIP)
                out.write(member)
                captures.append((capture_key(row["url"]), row["page_id"], name, offset, len(member)))
                offset += len(member)
            yield _as_captures(captures)
        if out:
            out.close()

    return staged(rows.mapInArrow(written, CAPTURES), "captures")


def _as_captures(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["key", "page_id", "file", "offset", "length"])


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple[str, str, str]]:
    """Write the index of ``captures`` into ``folder``; return first key, last key and name of each index file.

    There is one file for each range partition, so the list stays short however many captures there are.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/index")
        system.create_dir(path)
        name, offset, directory, last, held, out = uuid.uuid4().hex, 0, [], None, [], None

        def blocks(end: bool) -> None:
            nonlocal offset, last, held
            while len(held) >= block_lines or end and held:
                lines, held = held[:block_lines], held[block_lines:]
                block = zlib.compress("\n".join("\t".join(map(str, x)) for x in lines).encode(), 6, GZIP)
                out.write(block)
                directory.append(f"{lines[0][0]}\t{offset}\t{len(block)}")
                offset, last = offset + len(block), lines[-1][0]

        for batch in batches:
            out = out or system.open_output_stream(f"{path}/{name}.gz", compression=None)
            held += zip(*(c.to_pylist() for c in batch.columns))
            blocks(end=False)
        if not out:
            return
        blocks(end=True)
        out.close()
        if directory:
            with system.open_output_stream(f"{path}/{name}.dir", compression=None) as f:
                f.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_pylist([{"first": directory[0].split("\t")[0], "last": last, "name": name}])

    ranged = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = staged(ranged.mapInArrow(written, "first string, last string, name string"), "index-files")
    return sorted(tuple(f) for f in files.collect())


def find_captures(urls: DataFrame, folder: str, index: list[tuple[str, str, str]]) -> DataFrame:
    """The captures of every URL in the column ``url``, each once; URLs without one give no row."""
    firsts, lasts = [f[0] for f in index], [f[1] for f in index]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(capture_key(u),) for u in batch.column("url").to_pylist()]
            rows = [(k, index[i][2]) for (k,) in rows for i in range(bisect_left(lasts, k), bisect_right(firsts, k))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                             names=["key", "name"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/index")

        @lru_cache(1)
        def opened(name: str) -> tuple:
            with system.open_input_file(f"{path}/{name}.dir") as f:
                directory = [line.split("\t") for line in f.read().decode().split("\n")]
            return system.open_input_file(f"{path}/{name}.gz"), directory, [d[0] for d in directory]

        @lru_cache(2)
        def block(name: str, i: int) -> tuple[list[list[str]], list[str]]:
            source, directory, _ = opened(name)
            data = source.read_at(int(directory[i][2]), int(directory[i][1]))
            lines = [line.split("\t") for line in zlib.decompress(data, GZIP).decode().split("\n")]
            return lines, [line[0] for line in lines]

        for batch in batches:
            rows = []
            for key, name in zip(*(c.to_pylist() for c in batch.columns)):
                starts = opened(name)[2]
                for i in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                    lines, keys = block(name, i)
                    for k, page_id, file, offset, length in lines[bisect_left(keys, key):bisect_right(keys, key)]:
                        rows.append((k, int(page_id), file, int(offset), int(length)))
            yield _as_captures(rows)

    keys = urls.select("url").mapInArrow(placed, "key string, name string").distinct()
    return keys.repartition("name").sortWithinPartitions("name", "key").mapInArrow(found, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records that ``captures`` point to, read by ranges in archive order."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(f"{folder}/archive")
        opened = lru_cache(1)(lambda name: system.open_input_file(f"{path}/{name}"))
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")))
            yield pa.RecordBatch.from_pylist(
                [parse_record(zlib.decompress(opened(f).read_at(n, at), GZIP)) for f, at, n in places], schema)

    spans = captures.withColumn("_span", F.floor(F.col("offset") / READ_SPAN))
    return (spans.repartition("file", "_span").sortWithinPartitions("file", "offset")
            .select("file", "offset", "length").mapInArrow(read, RECORDS))


def archive_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stored page, look all their URLs up in the index and read the records back."""
    pages = table(spark, root, "pages")
    folder = new_run_folder(spark, "llm-warc")
    captures = write_archives(pages, folder)
    index = build_index(captures, folder)
    found = find_captures(pages, folder, index)
    return read_records(found, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
