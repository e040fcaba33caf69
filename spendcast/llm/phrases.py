"""Phrases whose words stand together more often than chance: collocations by stripes.

A stripe is a counter of the words that follow one prefix. Each task counts its
texts into stripes, for the empty prefix (single words) and for prefixes of up to
``longest - 1`` words, and deals them over buckets; the stripes of a bucket are
then merged element by element. Counts of phrases, of their parts, and of the
longer phrases around them are all read from the merged stripes.

A stripe is dealt by prefix and next word, so that the followers of a frequent
prefix don't meet in one task. A bucket stands for a fixed amount of text: there
are more of them when there is more text, and none outgrows a worker's memory.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import written

#: Stands for the end of a piece: a byte that no UTF-8 text holds.
BREAK = b"\xff"
#: Lower-case letters for A-Z, and a break for each character that ends a piece.
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
STRIPES = "lang STRING, bucket INT, stripes BINARY"
COUNTS = "lang STRING, prefix STRING, next STRING, count BIGINT"


class Vocabulary(dict):
    """Numbers words in the order they come; the break is 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def blocks(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """A cleaned text in parts of about ``size`` bytes, cut only between pieces."""
    start = 0
    while start < len(text):
        end = text.find(BREAK, start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def count_followers(vocabulary: Vocabulary, ids: np.ndarray, longest: int) -> Iterator[tuple]:
    """(prefixes, next words, counts, hashes) for prefixes of 0 to ``longest - 1`` words, sorted by prefix."""
    words = pa.array(list(vocabulary), pa.binary())
    word_hash = np.fromiter(map(zlib.crc32, vocabulary), np.uint64, len(vocabulary))
    ids = np.append(ids, np.zeros(longest, np.int64))
    at = np.flatnonzero(ids)
    prefix, prefix_hash, code = pa.array([b""]), np.zeros(1, np.uint64), np.zeros(len(at), np.int64)
    for length in range(longest):
        follower = ids[at + length]
        inside = follower != 0
        at, follower, code = at[inside], follower[inside], code[inside]
        both, code, counts = np.unique(code * len(words) + follower, return_inverse=True, return_counts=True)
        before, after = np.divmod(both, len(words))
        before, after = prefix.take(pa.array(before)), words.take(pa.array(after))
        prefix_hash = (prefix_hash[both // len(words)] * np.uint64(0x9E3779B97F4A7C15)
                       + word_hash[both % len(words)] + np.uint64(1))
        yield before, after, counts, prefix_hash
        prefix = after if length == 0 else pc.binary_join_element_wise(before, after, b" ")


def packed_stripes(vocabulary: Vocabulary, ids: list[np.ndarray], longest: int, buckets: int) -> tuple[list, list]:
    """The buckets that get something, and for each a compressed line (prefix, next word, count) per follower."""
    before, after, counts, hashes = zip(*count_followers(vocabulary, np.concatenate(ids), longest))
    bucket = ((np.concatenate(hashes) >> np.uint64(24)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    lines = pc.binary_join_element_wise(pa.concat_arrays(before), pa.concat_arrays(after),
                                        pa.array(np.concatenate(counts)).cast(pa.string()).cast(pa.binary()), b"\t")
    filled, start = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(start, len(order)), pa.int32())
    texts = pc.binary_join(pa.ListArray.from_arrays(ends, lines.take(pa.array(order))), b"\n")
    pack = zstandard.ZstdCompressor(level=1).compress
    return filled.tolist(), [pack(t.as_buffer()) for t in texts]


def count_texts(batches: Iterator[pa.RecordBatch], longest: int, buckets: int,
                most_words: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """Packed stripes of (lang, text) rows, written out whenever ``most_words`` words have been read."""
    def flushed():
        for lang, (vocabulary, ids) in found.items():
            filled, packed = packed_stripes(vocabulary, ids, longest, buckets)
            yield pa.record_batch([pa.array([lang] * len(filled), pa.string()), pa.array(filled, pa.int32()),
                                   pa.array(packed, pa.binary())], ["lang", "bucket", "stripes"])

    found, read = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            for block in blocks(text.as_buffer().to_pybytes().translate(CLEAN)):
                words = block.replace(BREAK, b" \xff ").split()
                if not words:
                    continue
                words.append(BREAK)
                vocabulary, ids = found.setdefault(lang, (Vocabulary(), []))
                ids.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
                read += len(words)
                if read >= most_words:
                    yield from flushed()
                    found, read = {}, 0
    yield from flushed()


def merge_stripes(key: tuple, rows: pa.Table, least: int) -> pa.Table:
    """Adds up a bucket's stripes and keeps followers counted ``least`` times; a row without words has the word total."""
    def merged(parts):
        return pa.concat_tables(parts).group_by(["prefix", "next"], use_threads=False).aggregate(
            [("count", "sum")]).rename_columns(["prefix", "next", "count"])

    form = {"read_options": csv.ReadOptions(column_names=["prefix", "next", "count"], use_threads=False,
                                            block_size=1 << 24),
            "parse_options": csv.ParseOptions(delimiter="\t", quote_char=False, ignore_empty_lines=False),
            "convert_options": csv.ConvertOptions(
                column_types={"prefix": pa.string(), "next": pa.string(), "count": pa.int64()})}
    parts, waiting = [], 0
    for packed in rows["stripes"]:
        parts.append(csv.read_csv(io.BytesIO(zstandard.decompress(packed.as_buffer())), **form))
        waiting += len(parts[-1])
        if waiting > 2_000_000:
            parts, waiting = [merged(parts)], 0
    total = merged(parts)
    words = pc.sum(total.filter(pc.equal(total["prefix"], ""))["count"]).as_py() or 0
    kept = total.filter(pc.greater_equal(total["count"], least))
    kept = pa.concat_tables([kept, pa.table({"prefix": [None], "next": [None], "count": [words]}, kept.schema)])
    return kept.add_column(0, "lang", pa.array([key[0].as_py()] * len(kept), pa.string()))


def frequent_phrases(docs: DataFrame, longest: int, least: int, bucket_bytes: int = 1 << 23) -> DataFrame:
    """(lang, prefix, next, count) of all phrases found ``least`` times; rows without words add up to the word total."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(1 + size // bucket_bytes, (1 << 31) - 1)
    stripes = texts.mapInArrow(lambda batches: count_texts(batches, longest, buckets), STRIPES)
    return stripes.groupBy("lang", "bucket").applyInArrow(lambda key, rows: merge_stripes(key, rows, least), COUNTS)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words are tied.

    A phrase has 2 to ``longest`` words of one piece of text and is found at least
    ``least`` times (``a``). Cut in two, its parts are found ``l`` and ``r`` times;
    the score ``floor(1000000 a a / (l r))`` is that of the lowest-scoring cut, the
    first of several. A phrase goes if a longer one around it is found in at least
    ``inside`` percent of its places. ``n`` counts the language's words.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns
    are ignored. Repeated rows count each time. Ties in rank go by ``a``, then by the
    phrase's bytes. No texts give no rows.
    """
    found = written(frequent_phrases(docs, longest, least), "phrases")
    totals = found.where("next IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    counts = found.where("next IS NOT NULL").select(
        "lang", F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next").alias("phrase"), F.col("count").alias("a"))
    candidates = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    around = candidates.where("size(words) > 2").select("lang", "a", F.explode(F.expr("""
        flatten(transform(sequence(2, size(words) - 1), m ->
            transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))""")).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    cuts = candidates.select("lang", "phrase", "a", F.explode(F.expr("""
        transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') AS head,
            array_join(slice(words, k + 1, size(words)), ' ') AS tail))""")).alias("cut")).select("*", "cut.*")
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    exact = {c: F.col(c).cast("decimal(13,0)") for c in "alr"}  # products up to 33 digits
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumns(
        {f"{c}_": v for c, v in exact.items()}).withColumn(
        "score", F.expr("(a_ * a_ * CAST(1000000 AS DECIMAL(7,0))) DIV (l_ * r_)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = weakest.join(around, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside} * a")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
