"""Removal of repeated and nearly repeated lines.

Equal lines are collapsed first. A different line's MinHash signature is the smallest hashes of its
character shingles. Every run of a few of them, in ascending order, is a band: an edit takes
single hashes out of the order, and the runs beside it stay equal. In each band, the lines are
compared with one of them, first by their signatures and then by the exact Jaccard similarity
of their shingles. Lines that only share a passage with that one meet again in bands of the
shingles that fewest lines have, until a round links no more. Connected lines form a
component, of which one line stays.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import connected_components, slot, slots, written

#: Up to LONG characters, a line is known by all of its shingles, from SHORT on by those at the start of a word.
#: Lines between them are known by both, so that similar lines always have one kind in common.
SHORT, LONG = 140, 200
#: Among lines with the same rare shingles, up to so many are all compared with each other.
FEW = 8


def split_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Columns doc, place (from 0), line and id, a hash of the line; blank lines are left out."""
    return (docs.select(F.col(f"`{key}`").alias("doc"), F.posexplode_outer(F.split(F.col(f"`{text}`"), "\n"))
                        .alias("place", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line")))


def shingles(line: Column, characters: int) -> Column:
    """All runs of ``characters`` in a line, repeats included; a shorter line is its own only one."""
    found = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{characters}}}))"), F.lit(1))
    return F.when(F.length(line) < characters, F.array(line)).otherwise(found)


def shingle_hashes(line: Column, characters: int) -> Column:
    """Two arrays of distinct hashes: of all shingles, and of those that start a word; null where not needed.

    A long line with few spaces counts as if each character started a word.
    """
    starts = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(\S.{{{characters - 1}}}))\S+"), F.lit(1))
    starts = F.transform(F.array(starts), lambda s: F.when(
        F.size(s) * 16 < F.length(line), shingles(line, characters)).otherwise(s))[0]

    def hashes(found: Column) -> Column:
        return F.array_distinct(F.transform(found, lambda s: F.hash(s)))

    return F.array(F.when(F.length(line) <= LONG, hashes(shingles(line, characters))),
                   F.when(F.length(line) >= SHORT, hashes(starts)))


def signature(hashes: Column, smallest: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, smallest)


def bands(signatures: DataFrame, run: int) -> DataFrame:
    """Columns band and id: a hash of each run of ``run`` hashes of ``h``; fewer make one band.

    Lines of few hashes get shorter runs too, as one more hash can break all of their longer ones.
    """
    def runs(h: Column, length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - length + 1, F.lit(1))),
                           lambda i: F.xxhash64(F.slice(h, i, length)))

    h = F.col("h")
    both = F.when(F.size(h) < 2 * run, F.concat(runs(h, run), runs(h, max(1, run - 1)))).otherwise(runs(h, run))
    return signatures.where(F.size("h") > 0).select(F.explode(F.array_distinct(both)).alias("band"), "id")


def candidates(members: DataFrame, every: int = 2) -> DataFrame:
    """Pairs (id, lead) of different lines that share a band, of which lead has the smaller id.

    In bands of up to ``every`` lines, all pairs are formed; in larger ones, each line meets the one with the
    smallest id, and ``crowded`` counts these bands, as the line may be closer to a third one.
    The bands are shuffled once, both to sum them up and to find their lines.
    """
    members = members.repartition("band")
    shared = members.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    near = members.join(shared.hint("shuffle_hash"), "band")
    if every <= 2:
        return near.where("id <> lead").groupBy("id", "lead").agg(F.sum((F.col("n") > 2).cast("int")).alias("crowded"))
    near = written(near, "line-bands")
    few = (near.where(F.col("n") <= every).groupBy("band").agg(F.collect_list("id").alias("ids"))
           .select("ids", F.explode("ids").alias("id")).select("id", F.explode("ids").alias("lead"), F.lit(0).alias("crowd"))
           .where("lead < id"))
    many = near.where((F.col("n") > every) & (F.col("id") != F.col("lead"))).select("id", "lead", F.lit(1).alias("crowd"))
    return few.union(many).groupBy("id", "lead").agg(F.sum("crowd").alias("crowded"))


def similar(pairs: DataFrame, texts: DataFrame, characters: int, least: float) -> DataFrame:
    """``pairs`` (id, lead) with ``alike``: whether the Jaccard similarity of their shingles is ``least`` or more.

    ``texts`` holds each line once.
    """
    sets = F.struct(F.array_distinct(shingles(F.col("line"), characters)).alias("s"),
                    F.array_distinct(shingles(F.col("other"), characters)).alias("t"))
    alike = F.transform(F.array(sets), lambda x: F.size(F.array_intersect(x.s, x.t)) * (1 + least)
                        >= least * (F.size(x.s) + F.size(x.t)) - 1e-6)[0]
    return pairs.join(texts, "id").join(texts.toDF("lead", "other"), "lead").select(*pairs.columns, alike.alias("alike"))


def texts_of(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Columns id and line, once for each of the ``ids``."""
    ids = written(ids, "line-ids")
    return written(lines.join(slots(ids, "id", 20), slot(F.col("id"), 20) == F.col("slot"), "left_semi")
                   .join(ids, "id", "left_semi").select("id", "line").dropDuplicates(["id"]), "line-texts")


def rare_signatures(texts: DataFrame, characters: int, smallest: int) -> DataFrame:
    """Columns id and h: the hashes of each line's shingles that fewest, but at least two, of ``texts`` have."""
    own = texts.select("id", F.posexplode(shingle_hashes(F.col("line"), characters)).alias("kind", "hashes")).select(
        "id", "kind", F.explode("hashes").alias("hash"))
    known = own.groupBy("kind", "hash").agg(F.count("*").alias("n")).where("n > 1")
    ranked = own.join(known, ["kind", "hash"]).groupBy("id", "kind").agg(
        F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("ranked"))
    return ranked.select("id", F.slice(F.col("ranked.hash"), 1, smallest).alias("h"))


def line_links(signatures: DataFrame, lines: DataFrame, characters: int, least: float, smallest: int,
               run: int) -> DataFrame:
    """Columns a and b: links between similar lines, enough to connect them."""
    members = bands(signatures.select("id", F.explode("signatures").alias("h")).where("h IS NOT NULL"), run)
    pairs = written(candidates(members), "line-pairs")
    known = signatures.select("id", F.flatten(F.filter("signatures", lambda h: h.isNotNull())).alias("h"))
    common = F.size(F.array_intersect("h", "g"))
    # similar lines share most of their smallest hashes; the texts decide on those that share enough
    sketched = written(pairs.join(known, "id").join(known.toDF("lead", "g"), "lead").select(
        "id", "lead", "crowded", (common >= F.least(F.lit(smallest // 2), F.size("h"), F.size("g"))).alias("close")),
        "line-sketches")
    close = sketched.where("close").drop("close")
    texts = texts_of(close.select("id").union(close.select("lead")).distinct(), lines)
    judged = written(similar(close, texts, characters, least), "line-links")
    links = judged.where("alike").select("id", "lead")
    left = judged.where("NOT alike").select("id", "lead", "crowded").union(
        sketched.where("NOT close").select("id", "lead", "crowded"))
    texts = lines
    while True:
        # a line that meets strangers in several of its bands may have missed the line it is like
        left = written(left.groupBy("id").agg(F.sum("crowded").alias("n")).where("n > 1").select("id"), "line-rest")
        if left.isEmpty():
            break
        texts = texts_of(left, texts)
        rare = written(rare_signatures(texts, characters, smallest), "line-rare")
        judged = written(similar(written(candidates(bands(rare, run), FEW), "line-pairs"), texts, characters, least),
                         "line-links")
        found = judged.where("alike").select("id", "lead")
        if found.isEmpty():
            break
        links = links.union(found)
        # twice as long runs split the large bands, so that no line meets the same strangers again
        smallest, run = 2 * smallest, 2 * run
        # lines that found a like one among those with the same rare shingles are settled
        left = judged.where("NOT alike").join(found.select("id").union(found.select("lead")).distinct(), "id", "left_anti")
    return links.toDF("a", "b")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", characters: int = 8,
                        least: float = 0.8, smallest: int = 10, run: int = 3) -> DataFrame:
    """``docs`` with one line of each group of equal or similar ones, and ``n_removed``.

    Lines are similar if the sets of their ``characters``-long shingles have a
    Jaccard similarity of ``least`` or more. The line with the smallest key, then
    place, stays. No document is dropped: one whose lines all stand
    elsewhere keeps an empty text. Blank lines stay. A null text stays null. Rows that
    share a key count as one document. A given column ``n_removed`` is replaced.
    """
    lines = split_lines(docs, key, text)
    hashes = shingle_hashes(F.col("line"), characters)
    different = written(lines.select("id", F.transform(hashes, lambda h: signature(h, smallest)).alias("signatures"))
                        .groupBy("id", "signatures").agg(F.count("*").alias("n")), "lines")
    near = connected_components(line_links(different.select("id", "signatures"), lines, characters, least, smallest, run))
    groups = (different.where("n > 1").select("id").join(near.withColumnRenamed("node", "id"), "id", "full")
              .select("id", F.coalesce("component", "id").alias("component")))
    found = written(lines.select("id", F.struct("doc", "place").alias("at")).join(groups, "id").select("component", "at"),
                    "line-groups")
    kept = found.groupBy("component").agg(F.min("at").alias("kept"))
    removed = (found.join(kept, "component").where("at <> kept")
               .groupBy("at.doc").agg(F.collect_set("at.place").alias("gone")))
    given = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in given)).alias("row"), F.col(f"`{key}`").alias("id"))
    left = F.transform(F.array(F.split(f"row.`{text}`", "\n")), lambda x: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("gone")), lambda i: x[i]), "\n"))[0]
    return rows.join(removed, F.col("id").eqNullSafe(F.col("doc")), "left").select(
        *(F.when(F.col("gone").isNull(), F.col(f"row.`{c}`")).otherwise(left).alias(c) if c == text
          else F.col(f"row.`{c}`") for c in given),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
