"""Personal data replaced by keyed surrogates of the same type and format.

Equal entities get equal surrogates everywhere, so that references stay intact, and
different ones different surrogates: these are drawn from a keyed hash and drawn again, for the
whole corpus, as long as two entities would share one or one would be a real entity.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved, text_key

#: Kinds of entities with their patterns; where two overlap, the first kind wins. A group holds the
#: value where a pattern takes in more, such as a secret's name and quotes.
PATTERNS = {
    "email": r"[\w.+%-]{1,64}+@(?:[\w-]{1,63}\.)+[A-Za-z]{2,24}",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:ghp|sk|pk)_[A-Za-z0-9_]{16,}\b",
    "password": r"""(?i:password|passwd|secret|token|api_key)[\\"']*\s*[:=]+>?"""
                r"""(?:\s*\\?(?:"([^"\n]{3,}[^"\n\\])\\?"|'([^'\n]{3,}[^'\n\\])\\?')"""
                r"""|[^\S\n]*["']?([^\s,;&"'][^\s,;&]{2,}[^\s,;&"']))""",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"\b(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,5}(?!\w)"
             r"|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)",
    "id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
#: What a text must hold for any of a kind to be in it.
NEEDS = {"email": re.compile("@"), "key": re.compile("AKIA|ASIA|ghp_|sk_|pk_"), "password": re.compile(r"""(?i)[dnty][\\"']*\s*[:=]""")}
DIGIT = re.compile(r"\d")
SIGN = re.compile(r"[^\W_]")
FOUND = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}

#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): "Alice Anna Carla Charlotte Clara Elena Emily Emma Julia Laura Linda Maria Marie Sarah Sofia".split(),
    ("latin", "m"): "Carlos Daniel David Felix Henry James John Louis Lucas Martin Michael Paul Peter Robert Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Елена Ирина Мария Наталья Ольга Светлана".split(),
    ("cyrillic", "m"): "Алексей Андрей Борис Виктор Дмитрий Иван Николай Сергей".split(),
}
KINDS_OF_NAMES = {name: kind for kind, names in GIVEN.items() for name in names}
CAPITALISED = r"[^\W\d_a-zа-я][^\W\d_]+"
NAME = re.compile(rf"\b{CAPITALISED}\b")
PERSON = re.compile(r"\b(?:(Mr|Mrs|Ms|Herr|Frau|Mme|Señor|Señora)\.? )?"
                    rf"(?:({'|'.join(KINDS_OF_NAMES)}) )?({CAPITALISED})\b")
HINT = re.compile(rf"\b(?:Mr|Mrs|Ms|Herr|Frau|Mme|Señor|Señora|{'|'.join(KINDS_OF_NAMES)})\b")
#: They follow a title or given name too, as in "Mr. and Mrs." of a headline, but name nobody elsewhere.
NO_NAMES = set("""And Are As At But By Can Did Do For From Had Has He Her His How If In Is It My Not Of On Or Our She That
    The They This To Was We Were What When Where Who Will With You Mr Mrs Ms Herr Frau Mme Señor Señora
    Da De Del Della Den Der Des Di Die Das Du El Et La Las Le Les Los Und Van Von Он Она Они Это Не На Но""".split())
SYLLABLES = {"latin": "ba del fo gar hin jo ker lan mor ne pol ris sa tom vel win".split(),
             "cyrillic": "ба вел гор дан жи кар лом мир не пол рис са тим фо хол яр".split()}


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the personal data in a text, in order and without overlaps.

    A name is found by a title or known given name before it, and then wherever it stands in the text.
    """
    text, out = text or "", []
    digits = DIGIT.search(text)
    for kind, pattern in FOUND.items():
        if NEEDS[kind].search(text) if kind in NEEDS else digits:
            # signs alone, as in a masked password, give nothing away
            out += [(*m.span(m.lastindex or 0), kind, value) for m in pattern.finditer(text)
                    if SIGN.search(value := m[m.lastindex or 0])]
    for hint in HINT.finditer(text):
        m = PERSON.match(text, hint.start())
        if m and (m[1] or m[2]):
            if m[2]:
                out.append((*m.span(2), "given", m[2]))
            out.append((*m.span(3), "surname", m[3]))
    order = {kind: i for i, kind in enumerate([*PATTERNS, "given", "surname"])}
    kept: list[tuple[int, int, str, str]] = []

    def keep(one: tuple[int, int, str, str]) -> None:
        i = bisect(kept, one)
        if (i == 0 or kept[i - 1][1] <= one[0]) and (i == len(kept) or one[1] <= kept[i][0]):
            kept.insert(i, one)

    for one in sorted(out, key=lambda x: (order[x[2]], x[0])):
        keep(one)
    # a person named once in full is often named by one word elsewhere
    names = {value: kind for _, _, kind, value in reversed(kept) if kind in ("given", "surname") and value not in NO_NAMES}
    for m in NAME.finditer(text) if names else ():
        if m[0] in names:
            keep((*m.span(), names[m[0]], m[0]))
    return kept


def surrogate(secret: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A replacement of the same kind: digits for digits, letters for letters of their case, the rest as it is."""
    def stream() -> Iterator[int]:
        block = 0
        while True:
            yield from hmac.digest(secret, f"{kind}\0{value}\0{attempt}\0{block}".encode("utf-8", "surrogatepass"),
                                   hashlib.sha256)
            block += 1

    draw = stream()
    pick = lambda among: among[(next(draw) << 8 | next(draw)) % len(among)]
    if kind == "given":  # a keyed cycle through the names of this gender and script
        names = sorted(GIVEN[KINDS_OF_NAMES[value]], key=lambda x: hmac.digest(secret, x.encode(), hashlib.sha256))
        return names[(names.index(value) + 1) % len(names)]
    if kind == "surname":
        script = "cyrillic" if re.search("[а-яё]", value, re.I) else "latin"
        end = ("ова" if value.endswith("а") else "ов") if script == "cyrillic" else ""
        name = "".join(pick(SYLLABLES[script]) for _ in range(3 + attempt)) + end
        return name.upper() if value.isupper() else name.capitalize()
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    kept = 0  # characters that say what the value is
    if kind in ("phone", "iban", "key"):
        kept = len(re.match(r"\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d)|AKIA|ASIA|[a-z]+_|", value)[0])
    own, rest = (value.rsplit(".", 1) + [""])[:2] if kind == "email" else (value, "")
    own += "0" * (attempt // 3)  # the values of a short form can all be taken
    out = own[:kept] + "".join(
        pick("0123456789") if c.isdigit() else pick("abcdefghijklmnopqrstuvwxyz") if c.islower()
        else pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isalpha() else c for c in own[kept:])
    if kind == "card" and luhn(value) == 0:
        out = next(x for x in (out[:-1] + d for d in "0123456789") if luhn(x) == 0)
    return f"{out}.{rest}" if rest else out


def luhn(number: str) -> int:
    """The remainder that is 0 for valid card numbers."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Columns kind, value and surrogate for the distinct ``entities`` (kind, value).

    Among entities with the same surrogate the least keeps it, unless it is itself an
    entity; the others draw again until no two share one.
    """
    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(secret.encode(), *x) for x in zip(kind, value, attempt)], dtype=object)

    real = entities.select(F.col("kind").alias("k"), F.col("value").alias("v"))
    now = saved(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt")))
    while True:
        first = now.groupBy("kind", "surrogate").agg(F.min("value").alias("first"))
        marked = (now.join(first, ["kind", "surrogate"])
                  .join(real, (F.col("kind") == F.col("k")) & (F.col("surrogate") == F.col("v")), "left")
                  .withColumn("clash", (F.col("kind") != "given") & ((F.col("value") != F.col("first"))
                                                                      | F.col("v").isNotNull())))
        marked = saved(marked.select("kind", "value", "attempt", "surrogate", "clash"))
        again = marked.where("clash").withColumn("attempt", F.col("attempt") + 1)
        if again.isEmpty():
            return marked.select("kind", "value", "surrogate")
        now = saved(marked.where("NOT clash").drop("clash").union(
            again.withColumn("surrogate", draw("kind", "value", "attempt")).drop("clash")))


def replace_entities(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``, and ``n_entities``, how many were replaced.

    ``secret`` keys the surrogates: with the same one, another run draws alike. Null
    and empty texts stay as they are. Equal texts get equal results. A given
    column ``n_entities`` is replaced.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(a, b, *entity) for a, b, value in zip(batch["a"], batch["b"], batch["text"])
                    for entity in find_entities(value)]
            yield pd.DataFrame(rows, columns=["a", "b", "start", "end", "kind", "value"])

    @F.pandas_udf("string")
    def put_in(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([_replaced(x, p) for x, p in zip(texts, places)], dtype=object)

    own: Column = F.col(f"`{text}`")
    found = saved(docs.where(own.isNotNull()).select(text_key(own).alias("key"), own.alias("text"))
                  .select("key.*", "text")
                  .mapInPandas(find, "a long, b long, start int, end int, kind string, value string").distinct())
    drawn = distinct_surrogates(found.select("kind", "value").distinct(), secret)
    places = (found.join(drawn, ["kind", "value"]).groupBy("a", "b")
              .agg(F.sort_array(F.collect_list(F.struct("start", "end", "surrogate"))).alias("places")))
    given = [c for c in docs.columns if c != "n_entities"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in given)).alias("row"), text_key(own).alias("key"))
    rows = rows.join(places, (F.col("key.a") == F.col("a")) & (F.col("key.b") == F.col("b")), "left")
    new = F.when(F.col("places").isNull(), F.col(f"row.`{text}`")).otherwise(put_in(F.col(f"row.`{text}`"), "places"))
    return rows.select(*(new.alias(c) if c == text else F.col(f"row.`{c}`") for c in given),
                       F.coalesce(F.size("places"), F.lit(0)).alias("n_entities"))


def _replaced(text: str | None, places) -> str | None:
    if text is None or places is None:
        return text
    out, at = [], 0
    for place in places:
        out += [text[at:place["start"]], place["surrogate"]]
        at = place["end"]
    return "".join([*out, text[at:]])
