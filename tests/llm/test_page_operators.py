"""Operators on web pages. The pages and urls are made up for these tests."""

import hashlib
import zlib

import numpy as np
import pytest

from spendcast.llm import html_extract, jobs, url_filter, warc
from spendcast.session import work_dir

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_urls_get_the_longest_rule(spark):
    urls = {None: ("", "", None, "allow"), "mailto:x": ("", "", None, "allow"),
            "http://A.Example.com/en/x?y=/en/": ("a.example.com", "/en/x", "example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://example.com": ("example.com", "", None, "allow"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "x://a.net/es/#f": ("a.net", "/es/", "net/es/", "block"), "http://net/es": ("net", "/es", None, "allow")}
    pages = spark.createDataFrame([(u, "given") for u in urls], "url string, host string")
    found = url_filter.judge_urls(pages, RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


def test_equal_digests_of_different_rules_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda x: 7)
    url_filter.write_rules(RULES, str(tmp_path / "rules"))
    known = url_filter.RuleFile(str(tmp_path / "rules"))
    assert [known.rule(i) if i >= 0 else None for i in known.find([b"com/", b"net/es/", b"org/"])] == [b"com/", b"net/es/", None]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="col9"><article><h1>Head &amp; tail</h1><p>First <b>bold</b>
 text&nbsp;here, long enough to count as running text of the page.<p>Second<br>line</p><aside>Aside</aside><form>Name<input></form>
<script>var t="</p>";</script><!-- hidden --></article></div><section class="comments"><p>Reader says a lot of things,
 far more than the article itself does, again and again and again and again and again and again.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_odd_pages(spark):
    text = "Head & tail First bold text here, long enough to count as running text of the page. Second line"
    rows = [(1, "http://a.com/1", PAGE, "x"), (2, None, PAGE, "x"), (3, "http://a.com/2", None, "x"),
            (4, "http://a.com/3", "", "x"), (5, "http://a.com/4", "just text", "x"), (6, "http://a.com/5", "<p>open <b", "x")]
    out = {r.page_id: r.text for r in html_extract.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert (out[1], out[2], out[3], out[4], out[5]) == (text, text, "", "", "just text")
    assert out[6].startswith("open")


@pytest.mark.parametrize("wrapper, tag", [
    ("content has-sidebar", "div"), ("no-comments", "div"), ("elementor-widget-container", "div"), ("widget", "article"),
    ("page with_menu", "main")])
def test_wrappers_with_furniture_words_keep_the_article(wrapper, tag):
    text = "The article's text, which is long enough to be most of the page."
    page = html_extract.blocks(f"""<body><div class="{wrapper}"><{tag}><p>{text}</p><div class="share">Share it</div></{tag}></div>
        <div class="sidebar">Other things</div><div class="comments"><article>{'A reader says a lot. ' * 20}</article></div></body>""")
    assert html_extract.main_text(page, html_extract.best_container(page)[0]) == text


def test_archives_round_trip_in_chunks(spark):
    draw = np.random.default_rng(0)
    big = "".join(map(chr, draw.integers(32, 1000, 5000)))
    html = {1: big, 2: None, 3: "short", 4: "short", 7: big, 5: "\r\n\r\nWARC/1.1\r\n" * 20, 9: big + "x"}
    pages = spark.createDataFrame([(k, f"http://x/{k}\r\nInjected: é", v) for k, v in html.items()],
                                  "page_id long, url string, html string").repartition(3)
    folder = work_dir(spark, "test-archives")
    files = warc.write_archives(warc.find_revisits(pages), folder, chunk_bytes=1000)
    rows = warc.read_archives(files, folder, chunk_bytes=999).collect()
    for key, value in html.items():
        data = (value or "").encode()
        own = sorted((r for r in rows if r.record_id == str(key)), key=lambda r: r.chunk)
        assert own[-1].is_last and own[-1].bytes_so_far == len(data)
        assert own[-1].digest_so_far == hashlib.sha256(data).hexdigest()
        if key == 7:
            assert (own[0].record_type, own[0].refers_to) == ("revisit", "1")
        else:
            assert own[0].record_type == "response" and b"".join(r.data for r in own) == data
            assert max(len(r.data) for r in own) <= 999


def test_archives_are_compressed_record_by_record(spark):
    pages = spark.createDataFrame([(k, None, f"<p>page {k}</p>" * 500) for k in range(20)], "page_id long, url string, html string")
    folder = work_dir(spark, "test-archives")
    names = [r.file for r in warc.write_archives(warc.find_revisits(pages.coalesce(1)), folder).collect()]
    stored = [open(f"{folder.removeprefix('file:')}/{name}", "rb").read() for name in names]
    assert sum(map(len, stored)) < 20 * 500 * 13 / 5
    first = zlib.decompressobj(16 + zlib.MAX_WBITS)
    assert first.decompress(stored[0]).count(b"WARC/1.1") == 1 and first.eof


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    folder = work_dir(spark, "test-archives")
    assert url_filter.judge_urls(none, []).count() == html_extract.extract(none).count() == 0
    assert warc.read_archives(warc.write_archives(warc.find_revisits(none), folder), folder).count() == 0


@pytest.mark.parametrize("rules", [[], [("com/", "block")]])
def test_few_rules(spark, rules):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert url_filter.judge_urls(pages, rules).first().verdict == ("block" if rules else "allow")


def test_archived_page_without_an_id(spark, tmp_path):
    rows = [(None, "http://a.example/", "<p>short</p>"), (7, "http://b.example/", "x" * 200), (9, None, "x" * 200)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {None: (12, "response", None), 7: (200, "response", None), 9: (200, "revisit", 7)}
