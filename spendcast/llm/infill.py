"""Texts rearranged so that a model learns to fill in their middle.

One match of a repeated unit over the whole text keeps the end of every
repetition, which gives the number of units and both cuts at once. The text
between the cuts moves to the end, behind markers.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its end, or a last line without one.
LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@lru_cache
def repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*+")


def cut(text: str, unit: str, first: int, second: int) -> tuple[int, int, int]:
    """Units of ``text``, and the code points before the cuts at ``first`` and ``second`` modulo units + 1, sorted."""
    match = repeated(unit).fullmatch(text)
    if not match:
        raise ValueError(f"a text does not consist of units {unit!r}")
    ends = [0, *match.ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def draw(key: Column, seed: int, number: int) -> Column:
    """The ``number``-th unsigned 32-bit number that ``seed`` and ``key`` give, from 0."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   unit: str = LINE) -> DataFrame:
    """``docs`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Two draws from ``key`` cut the text between units. ``rate`` percent of the
    texts are rearranged, ``suffix_first`` percent of these as suffix, prefix,
    middle (``spm``), the others as prefix, suffix, middle (``psm``). Empty texts
    and those that hold a marker stay as they are: ``plain``, with null lengths.
    A null text is empty; rows with equal or null keys get equal draws. Columns of
    ``docs`` named as the new ones are replaced.
    """
    @F.arrow_udf("struct<n: long, low: long, high: long>")
    def places(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = [cut(t.as_py(), unit, a.as_py(), b.as_py()) for t, a, b in zip(text, first, second)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                          ["n", "low", "high"])

    text, at = F.coalesce("text", F.lit("")), F.col("_at")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (F.when((text == "") | marked | (draw(F.col(key), seed, 2) % 100 >= rate), "plain")
            .when(draw(F.col(key), seed, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    found = docs.withColumn("_at", places(text, draw(F.col(key), seed, 0), draw(F.col(key), seed, 1)))
    found = found.withColumns({"n": at["n"], "form": form})
    start, middle, end = (F.substring(text, F.lit(1), at["low"].cast("int")),
                          F.substring(text, (at["low"] + 1).cast("int"), (at["high"] - at["low"]).cast("int")),
                          F.substring(text, (at["high"] + 1).cast("int"), F.length(text)))
    rearranged = F.col("form") != "plain"
    return found.withColumns({
        "prefix_chars": F.when(rearranged, at["low"]), "middle_chars": F.when(rearranged, at["high"] - at["low"]),
        "output": F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), start, F.lit(SUFFIX), end, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), end, F.lit(PREFIX), start, F.lit(MIDDLE), middle))
        .otherwise(text)}).drop("_at")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    parts = F.split(output, "<[PSM]>", -1)  # what stands before the first marker is empty
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
