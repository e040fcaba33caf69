"""WARC archives written from pages and read back as a table of payload chunks.

Each record is compressed on its own, as is usual for these archives, so that it can be read alone.
A payload seen before is written as a revisit record that refers to the first
one. Reading streams every archive: a record comes as rows of its identifier and a
chunk number, each with the digest of the payload up to its end, so that no task
ever holds a whole record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Rows of this many bytes in all are handed to Spark at once.
BATCH_BYTES = 8 << 20


def find_revisits(pages: DataFrame, key: str = "page_id", body: str = "html", least_bytes: int = 100) -> DataFrame:
    """Columns key, url, payload, digest and refers_to for each page.

    ``refers_to`` is the smallest key with an equal payload of ``least_bytes``
    or more, or null for that page itself. A null body is an empty payload.
    """
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col("url"),
                        F.encode(F.coalesce(F.col(f"`{body}`"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(repeated, "digest", "left")
            .select("key", "url", "payload", "digest",
                    F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def record_head(key, url: str | None, digest: str, size: int, refers_to) -> bytes:
    """The headers of a record, up to where its payload starts."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{key}>", "WARC-Date: 1970-01-01T00:00:00Z",
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else size)}")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(records: DataFrame, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Write what :func:`find_revisits` gives as WARC files; return the table of their names and sizes.

    ``folder`` must be new and open to all executors. A task that runs again writes
    a new file; the table, saved as ``files`` in the folder, names only those that count.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        n = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    refers_to = None if pd.isna(row.refers_to) else row.refers_to
                    record = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)  # a gzip member
                    file.write(record.compress(record_head(row.key, row.url, row.digest, len(row.payload), refers_to)))
                    if refers_to is None:
                        view = memoryview(row.payload)
                        for at in range(0, len(view), chunk_bytes):
                            file.write(record.compress(view[at:at + chunk_bytes]))
                    file.write(record.compress(b"\r\n\r\n") + record.flush())
                    n += 1
        yield pd.DataFrame({"file": [name], "n_records": [n]})

    # as text, so that a column with nulls doesn't turn whole numbers into floats
    (records.withColumns({c: F.col(c).cast("string") for c in ("key", "refers_to")})
     .mapInPandas(write, "file string, n_records long").write.parquet(f"{folder}/files"))
    return records.sparkSession.read.parquet(f"{folder}/files")


def _line(file) -> bytes:
    return file.readline().rstrip(b"\r\n")


def _fields(file) -> dict[str, str]:
    out = {}
    while line := _line(file):
        name, _, value = line.partition(b":")
        out[name.decode().lower()] = value.strip().decode()
    return out


def chunks(file, chunk_bytes: int) -> Iterator[tuple]:
    """(record, type, refers_to, chunk number, is last, bytes so far, digest so far, data) from an archive.

    A revisit has one chunk without data; its size and digest are those of the payload it refers to.
    """
    name = lambda x: x[len("<urn:page:"):-1] if x else None
    while version := _line(file):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _fields(file)
        _line(file)
        size = int(_fields(file)["content-length"])
        record = name(head["warc-record-id"]), head["warc-type"], name(head.get("warc-refers-to"))
        told = head["warc-payload-digest"].removeprefix("sha256:")
        if record[1] == "revisit":
            yield *record, 0, True, size, told, b""
        else:
            digest, number, at = hashlib.sha256(), 0, 0
            while not number or at < size:
                data = file.read(min(chunk_bytes, size - at))
                if at + len(data) < size and not data:
                    raise ValueError(f"record {record[0]} ends early")
                digest.update(data)
                at += len(data)
                yield *record, number, at == size, at, digest.hexdigest(), data
                number += 1
            if digest.hexdigest() != told:
                raise ValueError(f"record {record[0]} doesn't fit its digest")
        file.read(4)


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The chunk table of the archives named in ``files``.

    Columns record_id, record_type, refers_to, chunk, is_last, bytes_so_far,
    digest_so_far (SHA-256) and data. Raises if a payload doesn't fit its digest.
    """
    columns = ["record_id", "record_type", "refers_to", "chunk", "is_last", "bytes_so_far", "digest_so_far", "data"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                with store.open_input_stream(f"{root}/{name}", compression="gzip", buffer_size=1 << 16) as raw:
                    rows, held = [], 0
                    for row in chunks(Lines(raw), chunk_bytes):
                        rows.append(row)
                        held += len(row[-1]) + 200
                        if held >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    return (files.select("file").repartition(max(1, files.count()), "file")
            .mapInPandas(read, "record_id string, record_type string, refers_to string, chunk int, is_last boolean, "
                               "bytes_so_far long, digest_so_far string, data binary"))


class Lines:
    """``read`` and ``readline`` over a stream that has only ``read``."""

    def __init__(self, stream):
        self.stream, self.held = stream, b""

    def readline(self) -> bytes:
        while b"\n" not in self.held and (more := self.stream.read(1 << 16)):
            self.held += more
        line, end, self.held = self.held.partition(b"\n")
        return line + end

    def read(self, size: int) -> bytes:
        if not self.held:
            return self.stream.read(size)
        out, self.held = self.held[:size], self.held[size:]
        return out + self.stream.read(size - len(out)) if len(out) < size else out
