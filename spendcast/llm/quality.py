"""Document quality rules, run as a short-circuit cascade of SQL conditions.

Every rule looks at one document's whole text. The base rules come first. The
others are tried on a sample, which gives each its cost and the share of
documents it rejects, and run in the order of rejections per cost: a document
that one rule rejects skips the dearer ones. The order changes the running
time only, never a verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved, words

#: Rejects a document before the cascade: too short, or mostly repeated phrases.
BASE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

#: Rule name and the condition under which it rejects a document. The text and
#: the measures that :func:`measured` adds are at hand.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": r"2 * length(regexp_replace(text, '\\P{L}+', '')) < word_chars",
    "capitals": r"2 * length(regexp_replace(text, '\\P{Lu}+', ''))"
                r" > length(regexp_replace(text, '\\P{L}+', ''))",
    "exclamations": "5 * (length(text) - length(replace(text, '!', ''))) > n_words",
}

#: Three-word windows as longs: the hash above, the first word's position in
#: the low bits. Sorted, so that equal windows are neighbours.
WINDOWS = """sort_array(transform(
    if(n_words < 3, cast(array() AS array<int>), sequence(0, cast(n_words AS int) - 3)),
    i -> shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), bits) | i))"""

#: Whether two neighbours hold the same words; their hashes are compared first.
SAME = """(shiftrightunsigned({0} ^ {1}, bits) = 0
    AND w[cast({0} & low AS int)] = w[cast({1} & low AS int)]
    AND w[cast({0} & low AS int) + 1] = w[cast({1} & low AS int) + 1]
    AND w[cast({0} & low AS int) + 2] = w[cast({1} & low AS int) + 2])"""

#: Positions of the windows that occur twice or more, in ascending order.
REPEATED = f"""sort_array(transform(filter(windows, (x, k) ->
    (k > 0 AND {SAME.format('x', 'windows[k - 1]')})
    OR (k < size(windows) - 1 AND {SAME.format('x', 'windows[k + 1]')})), x -> x & low))"""

#: Words covered by those windows; overlaps count once.
COVERED = """aggregate(repeated, named_struct('last', -3L, 'n', 0L),
    (s, p) -> named_struct('last', p, 'n', s.n + least(3L, p - s.last)), s -> s.n)"""


@dataclass(frozen=True)
class Rule:
    """A rejection rule with what the sample said about it."""

    name: str
    reject: str
    seconds: float = 0.0
    rejected: float = 0.0

    @property
    def worth(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """One row a document: ``doc``, the given columns as a struct, ``text``, never
    null, and the measures that the rules share, taken from the whole text.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_lines and n_dup_lines (lines with a word; those equal to an earlier one)
    and n_repeat_words (words in three-word windows found twice or more).
    A null text has no words, so every measure is 0.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"w": words(F.col("text")), "lines": lines})
            .withColumns({
                "n_words": F.size("w").cast("long"),
                "word_chars": F.length(F.array_join("w", "")).cast("long"),
                "n_symbols": (F.length("text") - F.length(
                    F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long"),
                "n_lines": F.size("lines").cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            })
            .withColumn("bits", F.length(F.bin("n_words")))
            .withColumn("low", F.expr("shiftleft(1L, bits) - 1"))
            .withColumn("windows", F.expr(WINDOWS))
            .withColumn("repeated", F.expr(REPEATED))
            .withColumn("n_repeat_words", F.expr(COVERED))
            # as a generated row: a filter on the verdict would else have every measure computed again
            .select("doc", "text", F.inline(F.array(F.struct(*MEASURES)))))


def fit_cascade(docs: DataFrame, sample_rows: int = 2000,
                rules: dict[str, str] = RULES) -> list[Rule]:
    """The rules in the order in which they should run over ``docs``.

    About ``sample_rows`` documents serve to time each rule and to count what
    it rejects. An empty table keeps the rules in their given order.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = saved(measured(docs.sample(share, seed=7)))
    tried = []
    for name, reject in rules.items():
        began = time.perf_counter()
        n, out = sample.agg(F.count("*"), F.count_if(F.expr(reject))).first()
        tried.append(Rule(name, reject, time.perf_counter() - began, out / max(1, n)))
    return sorted(tried, key=lambda r: -r.worth)


def judge(docs: DataFrame, sample_rows: int = 2000, rules: dict[str, str] = RULES) -> DataFrame:
    """``docs`` with the shared measures, ``base_failed`` and ``kept``.

    A document is kept if neither the base rules nor any rule of the cascade
    rejects it. Given columns with the name of a result column are replaced.
    Null and empty texts fail the base rules; repeated rows get one verdict.
    """
    kept = F.lit(True)
    for rule in reversed(fit_cascade(docs, sample_rows, rules)):
        kept = F.when(F.expr(rule.reject), False).otherwise(kept)
    made = [*MEASURES, "base_failed", "kept"]
    return (measured(docs).withColumn("base_failed", F.expr(BASE))
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(kept))
            .select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in made), *made))
