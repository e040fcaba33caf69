"""Token sequences in length-delimited binary files with a separate offset index.

A record is the payload's length (64 bits), the masked CRC-32 of those eight
bytes, the payload, and the masked CRC-32 of the payload; all numbers are
little-endian. The payload holds the sequence's ids, two bytes each if the
vocabulary allows it, else four. The index is a Parquet table with one row a
record: its key, file, byte offset and how many ids precede it in its file. Any
selection and order of index rows can be read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import in_parts
from .encode import encoder

BATCH_BYTES = 8 << 20


def masked(data: bytes) -> int:
    """A rotated CRC-32 plus a constant, so that a checksum of data with checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def read_frame(file, at: int) -> bytes:
    """The payload at a byte offset; raises ValueError if a checksum doesn't fit."""
    file.seek(at)
    head = file.read(12)
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError(f"damaged record length at byte {at}")
    size = struct.unpack("<Q", head[:8])[0]
    data = file.read(size + 4)
    if len(data) < size + 4 or masked(data[:size]) != struct.unpack("<I", data[size:])[0]:
        raise ValueError(f"damaged record at byte {at}")
    return data[:size]


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents into record files under ``folder``, in ascending key order; return the index.

    ``folder`` must be new and open to all executors. A null text has the end
    id alone; null keys come first. The index, also saved as ``index`` in the
    folder, has the columns ``key``, file, part (the files' order), at, before, n_ids and width.
    A task that runs again writes a new file, and the index names only the files of
    the tasks that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        width = 2 if known.tokenizer.get_vocab_size() <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.rec"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        at = before = 0
        with store.open_output_stream(f"{root}/{name}") as file:
            for batch in in_parts(batches):
                rows = []
                for value in batch["text"]:
                    ids = np.frombuffer(known.encode(value.as_py() or "") + end, "<u4")
                    data = frame(ids.astype(f"<u{width}").tobytes())
                    file.write(data)
                    rows.append((at, before, len(ids)))
                    at += len(data)
                    before += len(ids)
                same = [pa.array([name] * len(rows)), pa.array([part] * len(rows), pa.int32())]
                places = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch["key"], *same, *places, pa.array([width] * len(rows), pa.int32())],
                                                 ["key", "file", "part", "at", "before", "n_ids", "width"])

    kind = docs.schema[key].dataType.simpleString()
    (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(write, f"key {kind}, file string, part int, at long, before long, n_ids long, width int")
     .withColumnRenamed("key", key)
     .write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with ``ids``: each record's ids as little-endian unsigned 32-bit integers.

    Rows are read in the order and partitions in which they come.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name = file = None
        for batch in batches:
            ids, held, since = [], 0, 0
            for k, (wanted, at, width) in enumerate(zip(batch["file"], batch["at"], batch["width"])):
                if wanted != name:
                    if file:
                        file.close()
                    name, file = wanted, store.open_input_file(f"{root}/{wanted}")
                ids.append(np.frombuffer(read_frame(file, at), f"<u{width}").astype("<u4").tobytes())
                held += len(ids[-1])
                if held >= BATCH_BYTES:
                    yield batch.iloc[since:k + 1].assign(ids=ids)
                    ids, held, since = [], 0, k + 1
            yield batch.iloc[since:].assign(ids=ids)
        if file:
            file.close()

    columns = [c for c in index.columns if c != "ids"]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in index.select(columns).schema]
    return index.select(columns).mapInPandas(read, ", ".join([*kinds, "ids binary"]))


def with_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: how many ids all earlier records hold."""
    files = index.groupBy("part").agg(F.sum("n_ids").alias("total"))  # one row a file
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("first"))
    return index.join(first, "part").withColumn("start", F.col("first") + F.col("before")).drop("first")
