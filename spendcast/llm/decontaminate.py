"""Benchmark passages in documents, in DataFrame functions only.

A document window of an item's length is compared with the item by SimHash. Both
fingerprints are cut into more blocks than bits may differ, so two close ones
agree in at least one block; windows and items meet by their blocks. The exact
similarity of their weighted shingles decides. Windows are laid only where a
document shares so many shingles with an item that this similarity is within reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bound, saved, slot, slots, words

#: SimHash of the hashes h: a bit is 1 if set in over half of them.
SIMHASH = """aggregate(sequence(0, 63), 0L, (f, b) -> f | shiftleft(
    if(2 * aggregate(h, 0, (n, x) -> n + cast(shiftright(x, b) & 1L AS int)) > size(h), 1L, 0L), b))"""

#: Shingles that the arrays h and g share, counting repeated ones as often as both have them.
SHARED = """aggregate(array_distinct(g), 0, (n, x) -> n + least(
    size(filter(h, y -> y = x)), size(filter(g, y -> y = x))))"""


def runs(k: int, least: int = 0) -> str:
    """Hashes of all runs of k words in w; at least ``least`` of them, the last ones shorter."""
    parts = ", ".join(f"get(w, i + {j})" for j in range(k))
    return (f"if(size(w) < {k} - {k - 1} * {least}, cast(array() AS array<bigint>),"
            f" transform(sequence(0, greatest(size(w) - {k}, 0)), i -> xxhash64({parts})))")


def blocks(fingerprint: str, n: int) -> str:
    """The fingerprint's n blocks as (number, bits)."""
    cuts = [64 * j // n for j in range(n + 1)]
    return "array({})".format(", ".join(
        f"struct({j} AS block, shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L AS bits)"
        for j, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def find_passages(docs: DataFrame, items: DataFrame, least: float = 0.8, shingle_words: int = 5,
                  most_bits: int = 23, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Columns ``key``, item_id, start (its first word, from 0), n_shingles and similarity:
    the window of each document that is most like a benchmark item, for every item it holds.

    A shingle weighs as much as it occurs; the similarity is the sum of the lesser weights over
    the sum of the greater ones. Words are lower-cased and end at ASCII white
    space; an item of fewer words than a shingle is one shingle. Fingerprints of similar
    texts differ in about ten bits at 0.8; ``most_bits`` may differ. Null and empty
    texts and items match nothing. Rows that share a key count as one document each.
    """
    w = words(F.lower(F.col(f"`{item_text}`")))
    known = saved(items.select(F.col(f"`{item_key}`").alias("item_id"), w.alias("w")).where("size(w) > 0").select(
        "item_id", F.least(F.size("w"), F.lit(shingle_words)).alias("k"), F.expr(runs(shingle_words, 1)).alias("g")))
    lengths = [r["k"] for r in known.select("k").distinct().collect()] or [shingle_words]  # a few at most
    own = saved(known.select("item_id", "k", F.size("g").alias("n"), F.posexplode("g").alias("offset", "x")))

    told = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    in_words = r"array_remove(split(lower(text), '[\\x20\\x09-\\x0D]+'), '')"
    hashes = {k: F.expr(bound(in_words, "w", runs(k))) for k in lengths}
    there = slots(own, "x", 20)
    shared = reduce(DataFrame.union, (
        # outer, as a plain one would compute the hashes twice more to see whether there are any
        told.select("doc", F.posexplode_outer(h).alias("place", "x"))
        .join(there, slot(F.col("x"), 20) == F.col("slot"), "left_semi") for h in hashes.values()))
    hits = shared.join(own, "x")
    # a window of n shingles as similar as ``least`` shares this many with an item of n
    enough = F.ceil(F.lit(2 * least / (1 + least)) * F.col("n") - F.lit(1e-6))
    # the document may be shorter than the item, and then as similar with fewer
    enough = F.least(enough, F.ceil(F.lit(least) * F.col("n") - F.lit(1e-6)))
    likely = saved(hits.groupBy("doc", "item_id", "k", "n")
                   .agg(F.count_distinct("place").alias("hits"),
                        F.array_sort(F.collect_set(F.col("place") - F.col("offset"))).alias("a"))
                   .where(F.col("hits") >= enough))

    # the most similar window starts where a shared shingle puts it, or between two such places; those of
    # one window lie up to 2n - 2 apart, as when the item's last part comes first
    starts = F.expr("""array_distinct(flatten(transform(a, (x, i) ->
        if(i > 0 AND x - get(a, i - 1) < 2 * n, sequence(get(a, i - 1) + 1, x), array(x)))))""")
    near = likely.select(F.col("doc").alias("id"), "item_id", "k", F.explode(starts).alias("start"))
    found = told.join(slots(likely.select(F.xxhash64("doc").alias("d")), "d", 20),
                      slot(F.xxhash64("doc"), 20) == F.col("slot"), "left_semi")
    found = reduce(DataFrame.union, (found.select("doc", F.lit(k).alias("l"), h.alias("all")) for k, h in hashes.items()))
    windows = (found.join(near, (F.col("doc") == F.col("id")) & (F.col("l") == F.col("k")))
               .join(known.select("item_id", "g"), "item_id")
               .withColumn("start", F.greatest(F.lit(0), F.least("start", F.size("all") - F.size("g")))))
    windows = saved(windows.select("doc", "item_id", "start", F.expr("slice(all, start + 1, size(g))").alias("h")).distinct()
                    .repartition(docs.sparkSession.sparkContext.defaultParallelism)
                    .withColumn("f", F.expr(SIMHASH)))

    n = most_bits + 1
    marked = known.select("item_id", "g", F.expr(SIMHASH.replace("(h", "(g")).alias("e"))
    close = (windows.select("*", F.inline(F.expr(blocks("f", n))))
             .join(marked.select("*", F.inline(F.expr(blocks("e", n)))), ["item_id", "block", "bits"])
             .where(F.expr(f"bit_count(f ^ e) <= {most_bits}"))
             .select("doc", "item_id", "start", "h", "g").distinct()
             .withColumn("shared", F.expr(SHARED))
             .withColumn("similarity", F.col("shared") / (F.size("h") + F.size("g") - F.col("shared")))
             .where(F.col("similarity") >= least))
    best = F.max_by(F.struct("start", F.size("h").alias("n_shingles"), "similarity"),
                    F.struct("similarity", -F.col("start")))
    return close.groupBy(F.col("doc").alias(key), "item_id").agg(best.alias("best")).select(key, "item_id", "best.*")
