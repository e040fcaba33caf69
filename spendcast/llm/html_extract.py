"""Main text of web pages, by container paths that the pages of a host agree on.

Each page scores its containers by the running text they hold against menus
and other furniture. Its best container votes, as a path of tags and classes
without digits, for its host; Spark adds up the votes, and every page is read
again with its host's winning path. A page that lacks that path uses its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved
from .url_filter import url_parts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[^<]*|[^<]+", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
#: Never part of an article.
FURNITURE = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu"}
#: Elements that may hold a whole article.
CONTAINERS = {"body", "article", "main", "section", "div", "td", "center"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A start tag closes an open element of these kinds, up to the next enclosing one.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"})}
#: Words in a class, id or role that mark furniture.
MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus",
         "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
         "pager", "pagination", "popup", "promo", "related", "respond", "search", "share", "sharing",
         "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Marks of texts beside the article that can be longer than it, or articles themselves.
OTHERS = {"comment", "comments", "disqus", "related", "respond"}
#: The words after these say what an element lacks or stands beside, as in "has-sidebar".
BESIDE = re.compile(r"(?<![^\s_-])(?:has|with|no)[_-]\S+")
#: These mark furniture only outside an article, where they hold its headline.
HEADERS = {"header", "masthead"}


#: What is open outside all elements: tag, container paths, furniture, in an article, path, marked elements, first block.
NOTHING = (None, (), False, False, "", (), 0)


def blocks(html: str) -> list[tuple[tuple[str, ...], bool, int, str]]:
    """The text blocks of a page in order: container paths from the outside in,
    whether it is furniture, characters in links, and the text."""
    out, stack, parts = [], [], []
    linked = 0
    marked: list[bool] = []  # for each element with a furniture word, whether it is one of OTHERS
    inside: list[tuple[int, ...]] = []  # the marked elements around each block
    articles: list[tuple[int, int, str, tuple[int, ...]]] = []  # first block, end, tag and marked elements around

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            top = stack[-1] if stack else NOTHING
            out.append((top[1], top[2], linked, text))
            inside.append(top[5])
        parts.clear()
        linked = 0

    def close(down_to: int) -> None:
        if any(x[0] not in INLINE for x in stack[down_to:]):
            flush()
        articles.extend((x[6], len(out), x[0], x[5]) for x in stack[down_to:] if x[0] in ("article", "main") and not x[2])
        del stack[down_to:]

    at, links = 0, 0
    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if not tag:
            text = token[0]
            if not text.startswith(("<!", "<?")):
                text = unescape(text) if "&" in text else text
                parts.append(text)
                linked += len(text) * (links > 0)
            continue
        tag = tag.lower()
        if token[1]:
            if tag == "a":
                links = max(0, links - 1)
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if place is not None:
                close(place)
            elif tag not in INLINE:
                flush()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag not in INLINE:
                flush()
            continue
        if tag == "a":
            links += 1
        if tag not in INLINE:
            ends, within = CLOSES.get(tag, ({"p"}, CONTAINERS))
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in within:
                    break
                if stack[i][0] in ends:
                    close(i)
                    break
            flush()
        _, paths, skipped, article, path, around, _ = stack[-1] if stack else NOTHING
        classes, marks = [], set()
        if token[3]:
            for name, *values in ATTRIBUTE.findall(token[3]):
                value = "".join(values).lower()
                if name.lower() == "class":
                    classes = sorted({re.sub(r"\d+", "", c) for c in value.split()} - {""})
                marks.update(re.split(r"[\s_-]+", BESIDE.sub("", value)))
        article = article or tag in ("article", "main")
        skipped = skipped or tag in FURNITURE or not article and (tag in HEADERS or bool(marks & HEADERS))
        if marks & MARKS and tag not in ("body", "html", "article", "main"):
            around = (*around, len(marked))
            marked.append(bool(marks & OTHERS))
        path = f"{path}/{'.'.join([tag, *classes])}" if tag not in INLINE else path
        stack.append((tag, (*paths, path) if tag in CONTAINERS else paths, skipped, article, path, around, len(out)))
    flush()
    close(0)
    if not marked:
        return out
    furniture = set(range(len(marked))) - wrappers(out, inside, articles, marked)
    return [(paths, skipped or not furniture.isdisjoint(around), linked, text)
            for (paths, skipped, linked, text), around in zip(out, inside)]


def wrappers(page: list, inside: list, articles: list, marked: list[bool]) -> set[int]:
    """The marked elements that hold the page's <main>, its longest <article> or most of its running text.

    Readers' comments and related articles count only on a page that has nothing else.
    """
    size = [0 if skipped or 2 * linked > len(text) else len(text) for _, skipped, linked, text in page]
    beside = [any(marked[i] for i in around) for around in inside]
    if any(n and not b for n, b in zip(size, beside)):
        size = [0 if b else n for n, b in zip(size, beside)]
    upto = [0, *accumulate(size)]
    held = defaultdict(int)
    for n, around in zip(size, inside):
        for i in around:
            held[i] += n
    found = {i for i, n in held.items() if 2 * n > upto[-1]}
    for tag in ("article", "main"):
        longest = max(((upto[end] - upto[start], -start, around) for start, end, name, around in articles if name == tag),
                      default=(0, 0, ()))
        if longest[0]:
            found.update(longest[2])
    return found


def best_container(page: list) -> tuple[str | None, float]:
    """The path with the most running text, less for the share of furniture in it."""
    good, bad = defaultdict(int), defaultdict(int)
    for paths, skipped, linked, text in page:
        for path in set(paths):
            (bad if skipped or 2 * linked > len(text) else good)[path] += len(text)
    scores = {p: n * n / (n + bad[p]) for p, n in good.items()}
    best = max(scores, key=lambda p: (scores[p], p.count("/"), p), default=None)
    return best, scores.get(best, 0.0)


def main_text(page: list, path: str | None) -> str:
    if not any(path in paths for paths, *_ in page):
        path = best_container(page)[0]
    return " ".join(text for paths, skipped, _, text in page if not skipped and (path is None or path in paths))


def vote(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_container(blocks(x or "")) for x in html], columns=["path", "score"])


def read_with(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([main_text(blocks(x or ""), p) for x, p in zip(html, path)], dtype=object)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each host: most votes, then highest score."""
    host, _ = url_parts(F.col("url"))
    votes = F.pandas_udf(vote, "path string, score double")
    return (pages.select(host.alias("host"), votes("html").alias("v")).where("v.path IS NOT NULL")
            .groupBy("host", "v.path").agg(F.count("*").alias("votes"), F.sum("v.score").alias("score"))
            .groupBy("host").agg(F.max_by("path", F.struct("votes", "score", "path")).alias("path")))


def extract(pages: DataFrame, most_hosts_to_broadcast: int = 100_000) -> DataFrame:
    """``pages`` with ``text``, the article without menus, adverts, forms and comments.

    Blocks keep the page's order and are joined by one space; white space in a
    block becomes one space. A null or empty html gives an empty text; pages
    with a null url form a host of their own. A given column ``text`` is
    replaced. The table of winning paths is sent to all executors if it has
    few hosts, else joined by host.
    """
    paths = saved(host_paths(pages))
    if paths.count() <= most_hosts_to_broadcast:
        paths = F.broadcast(paths)
    given = [c for c in pages.columns if c != "text"]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in given)).alias("page"),
                        url_parts(F.col("url"))[0].alias("host"))
    return (rows.join(paths, "host", "left")
            .select("page.*", F.pandas_udf(read_with, "string")("page.html", "path").alias("text")))
