"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut. How the pieces go together depends
on their lengths alone, so the bins are planned on the counts of each length:
a table with at most one row for every possible length, however many documents
there are. A bin starts with the longest piece left and is filled greedily;
then its smallest piece gives way to two unpacked ones, if these fill the
bin more tightly. A bin's pattern is used as often as the counts allow. Spark
numbers the pieces of each length and looks up the place of each number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved
from .encode import encoder


def cut_documents(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of each document: key, piece, start, length and ids_crc32.

    ``tokenizer`` is a tokenizers file that the executors can read. Each
    document's ids end in ``end_id``; a null text has that id alone. Only
    documents longer than ``room`` are cut. ``ids_crc32`` is the CRC-32 of the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, value in zip(batch["key"], batch["text"]):
                ids = known.encode(value or "") + end
                rows += [(name, k, at // 4, min(4 * room, len(ids) - at) // 4, zlib.crc32(ids[at:at + 4 * room]))
                         for k, at in enumerate(range(0, len(ids), 4 * room))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("key", key))


def plan_bins(counts: dict[int, int], room: int) -> list[tuple[list[int], int]]:
    """Bins for ``counts`` pieces of each length, as (lengths in a bin, how many such bins)."""
    left = np.zeros(room + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(room + 1)

    def longest(most: int) -> int:
        found = np.flatnonzero(left[:most + 1])
        return int(found[-1]) if len(found) else 0

    def two(most: int) -> tuple[int, int]:
        """Two pieces of the largest sum up to ``most``."""
        fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        first = np.flatnonzero(left[:most])
        if not len(first):
            return 0, 0
        second = fits[most - first]
        single = (second == first) & (left[first] == 1)  # the same piece twice
        second[single] = fits[np.minimum(most - first[single], first[single] - 1)]
        sums = np.where(second > 0, first + second, 0)
        best = int(sums.argmax())
        return (int(first[best]), int(second[best])) if sums[best] else (0, 0)

    out = []
    while top := longest(room):
        held, gap = [top], room - top
        left[top] -= 1
        while gap and (fit := longest(gap)):
            held.append(fit)
            left[fit] -= 1
            gap -= fit
        while gap and len(held) > 1:
            a, b = two(gap + held[-1])
            if a + b <= held[-1]:
                break
            gap += held[-1] - a - b
            left[held.pop()] += 1
            left[[a]] -= 1
            left[[b]] -= 1
            held = sorted([*held, a, b], reverse=True)
        uses = Counter(held)
        more = min(int(left[x]) // n for x, n in uses.items())
        for x, n in uses.items():
            left[x] -= n * more
        out.append((held, 1 + more))
    return out


def pack(pieces: DataFrame, room: int = 2048, rows_per_bucket: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a packed sequence.

    ``pieces`` needs the column ``length``, from 1 to ``room``. Equal pieces
    may swap places. Sequences have no gaps between their pieces. Given
    columns with the names of the results are replaced. An empty table gives an
    empty one.
    """
    made = ("sequence_id", "offset")
    given = [c for c in pieces.columns if c not in made]
    # saved, so that the numbers stay the same if a task runs again
    rows = saved(pieces.select(F.struct(*(F.col(f"`{c}`") for c in given)).alias("row"), F.col("length").alias("size")))
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}  # one row a length
    buckets = 1 + sum(counts.values()) // rows_per_bucket
    bins = plan_bins(counts, room)

    slots, first = [], 0
    taken = Counter()
    for held, times in bins:
        at = 0
        for size in held:
            slots.append((size, taken[size], first, at))
            taken[size] += times
            at += size
        first += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    starts = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(starts, (size.to_numpy() << 48) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[k, 2] + number.to_numpy() - table[k, 1], "offset": table[k, 3]})

    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("size", "bucket").count().select(
        "size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("size", "bucket").orderBy("row")
    return (dealt.withColumn("number", F.row_number().over(within) - 1).join(sizes, ["size", "bucket"])
            .withColumn("place", place("size", F.col("before") + F.col("number")))
            .select("row.*", "place.*"))
