"""Allow and block lists of hosts and path prefixes, probed by hash.

The rules are written as one file: their 64-bit XXH64 digests in ascending
order, then the full rule strings. Spark hands the file to every executor,
where it is memory-mapped, so that all Python workers share its pages. A url
is looked up by the digests of the rule strings that could fit it, with one
binary search for a whole batch; a digest that is found counts only if the
stored string is equal.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end.
HOST = r"(?s)^.*?://([^/?#]*)"
#: Path: what follows the host up to ``?``, ``#`` or the end.
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Columns host (A-Z lower-cased) and path; empty without ``://`` or for null."""
    full = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(full, HOST, 1), UPPER, LOWER), F.regexp_extract(full, PATH, 1)


def write_rules(rules: list[tuple[str, str]], path: str) -> None:
    """Write (rule, verdict) pairs as a digest file; of equal rules the last counts."""
    pairs = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict == "block")
                   for rule, verdict in dict(rules).items())
    lengths = {len(rule) - rule.find(b"/") if b"/" in rule else 0 for _, rule, _ in pairs}
    head = np.array([len(pairs), len(lengths)], "<u8")
    ends = np.cumsum([0, *(len(rule) for _, rule, _ in pairs)]).astype("<u8")
    with open(path, "wb") as out:
        for part in (head, np.array([p[0] for p in pairs], "<u8"), ends,
                     np.array(sorted(lengths), "<u8"), np.array([p[2] for p in pairs], "u1")):
            out.write(part.tobytes())
        out.writelines(rule for _, rule, _ in pairs)


class RuleFile:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        n, k = (int(x) for x in data[:16].view("<u8"))
        longs = data[16:16 + 8 * (2 * n + 1 + k)].view("<u8")
        self.digests, self.ends = longs[:n], longs[n:2 * n + 1]
        self.path_lengths = [int(x) for x in longs[2 * n + 1:]]
        rest = data[16 + 8 * (2 * n + 1 + k):]
        self.blocks, self.text = rest[:n], rest[n:]

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Rule strings that would fit, the longest first."""
        labels, raw = host.split("."), path.encode()
        hosts = [".".join(labels[i:]).encode() for i in range(len(labels))]
        found = {h + raw[:n] for h in hosts if h for n in self.path_lengths if n <= len(raw)}
        return sorted(found, key=lambda x: (-len(x), x))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key in the file, or -1."""
        if not len(self.digests) or not keys:
            return np.full(len(keys), -1)
        digests = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), "u8", len(keys))
        at = np.searchsorted(self.digests, digests)
        hit = self.digests[np.minimum(at, len(self.digests) - 1)] == digests
        out = np.full(len(keys), -1)
        for i in np.flatnonzero(hit):
            for j in range(at[i], len(self.digests)):  # equal digests of different rules
                if self.digests[j] != digests[i]:
                    break
                if self.rule(j) == keys[i]:
                    out[i] = j
        return out

    def rule(self, at: int) -> bytes:
        return self.text[int(self.ends[at]):int(self.ends[at + 1])].tobytes()


@lru_cache(maxsize=4)
def _open(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow",
               url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` are pairs of a string like ``example.com/en/`` and ``allow`` or
    ``block``. A rule fits its host and all subdomains if the url's path
    starts with the rule's; the longest wins. Without one, ``rule`` is null
    and the verdict ``default``. Given columns of these names are replaced;
    a null url and one without ``://`` have an empty host, which no rule fits.
    """
    name = f"rules-{uuid.uuid4().hex}.bin"
    staged = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    write_rules(rules, staged)
    # Spark serves the file from here to executors for as long as the session lives
    pages.sparkSession.sparkContext.addFile(staged)

    @F.pandas_udf("rule string, verdict string")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = _open(name)
        for hosts, paths in batches:
            keys, owners = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                own = known.candidates(host, path)
                keys += own
                owners += [i] * len(own)
            out = [(None, default)] * len(hosts)
            places = known.find(keys)
            for k in np.flatnonzero(places >= 0)[::-1]:  # so that the longest comes last
                out[owners[k]] = (keys[k].decode(), "block" if known.blocks[places[k]] else "allow")
            yield pd.DataFrame(out, columns=["rule", "verdict"])

    host, path = url_parts(F.col(url))
    made = ("host", "path", "rule", "verdict")
    return (pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in made),
                         host.alias("host"), path.alias("path"))
            .withColumn("found", look_up("host", "path")).select("*", "found.*").drop("found"))
