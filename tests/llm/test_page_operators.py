"""Main texts, address rules and archives of small made-up pages."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import main_text, web_archive as arc
from tripstar.llm.main_text import content_lines, extract_main_text
from tripstar.llm.url_filter import UrlRule, filter_list_rules, host_rule, judge_urls, rule_table, word_rule
from tripstar.session import fresh_folder

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body>
<header><h2>Site</h2></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
{open}<h1>Big &amp; small</h1><p>First   paragraph with <b>bold</b> words,<br>on two lines of text that go on.<p>Ok.
<p>A last long paragraph of text that says more about it, and more again.</p><form>Your name</form>{close}
<aside>Related</aside><section id="comments"><p>Nice article, thank you so much for writing all of this!</p></section>
<footer>&copy; Site</footer></body></html>"""
LINES = ["Big & small", "First paragraph with bold words, on two lines of text that go on.", "Ok.",
         "A last long paragraph of text that says more about it, and more again."]


def test_the_article_stays_whole_and_alone():
    assert content_lines(PAGE.format(open="<article>", close="</article>")) == LINES
    assert content_lines(PAGE.format(open="<div>", close="</div>")) == LINES


@pytest.mark.parametrize("start, end", [
    ('<div class="content no-sidebar">', "</div>"), ('<article class="post tag-social">', "</article>"),
    ('<div class="no-sidebar"><article>', "</article></div>"), ("<form><div>", "</div></form>"),
    ('<form><div class="has-comments"><main>', "</main></div></form>")])
def test_marked_elements_around_the_text_keep_it(start, end):
    page = PAGE.replace("<form>Your name</form>", '<div class="share">Share this</div>')
    assert content_lines(page.format(open=start, close=end)) == LINES


def test_text_dealt_over_marked_siblings_stays_whole():
    texts = [f"Paragraph {i} stands in an element of its own, as page builders write it." for i in range(5)]
    parts = "".join(f'<div class="part-{i} text-widget"><p>{t}</p></div>' for i, t in enumerate(texts))
    assert content_lines(f'<body><nav>Home</nav><div>{parts}</div><div class="sidebar">News</div></body>') == texts


def test_long_comments_do_not_replace_a_short_text():
    page = PAGE.replace("<p>Nice", "<p>I read all of this and have more to say about it than its author.</p>" * 6 + "<p>Nice")
    for tag in ("article", "div"):
        assert content_lines(page.format(open=f"<{tag}>", close=f"</{tag}>")) == LINES


STORY = [f"Paragraph {i} of a long story that goes on for a while, with enough words to stand out on its page." for i in range(12)]
BODY = '<div class="body">' + "".join(f"<p>{p}</p>" for p in STORY) + "</div>"
MENU = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul>"


@pytest.mark.parametrize("page", ["<body>{menu}<div>{top}{body}</div>{menu}</body>", "<body>{menu}{top}{body}{menu}</body>"])
def test_headline_and_lead_beside_the_body_stay(page):
    top = '<h1>Headline</h1><div class="lead">A lead of a few words.</div>'
    assert content_lines(page.format(menu=MENU, top=top, body=BODY)) == ["Headline", "A lead of a few words.", *STORY]


def test_a_teaser_article_does_not_replace_a_longer_story():
    teaser = "<article><p>Another story is told here in one line that is long enough to be dense.</p></article>"
    for page in (f"<body>{BODY}{MENU}{teaser}</body>", f"<body>{teaser}{MENU}{BODY}</body>"):
        assert set(STORY) <= set(content_lines(page))


def unmarked(html: str) -> str:
    """The page with plain div elements for its sections, and without classes, ids and roles."""
    html = re.sub(r"<(/?)(article|main|section|nav|header|footer|aside|form|menu|dialog)\b", r"<\1div", html, flags=re.I)
    return re.sub(r"""\s(class|id|role)=("[^"]*"|'[^']*'|[^\s>]+)""", "", html)


def test_pages_need_no_marks(spark, sf001):
    pages = [r["html"] or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    same = sum(content_lines(unmarked(html)) == content_lines(html) for html in pages)
    assert same >= 0.95 * len(pages) > 100


def test_density_tells_a_text_from_a_longer_menu(monkeypatch):
    menu = "".join(f"<li><a href='/{i}'>Topic number {i}</a></li>" for i in range(200))
    text = ["A headline", *(f"Sentence {i} goes on for a while, as those of running text do, and then it ends." for i in range(9))]
    page = f"<body><div><ul>{menu}</ul></div><div><h1>{text[0]}</h1>{''.join(f'<p>{t}</p>' for t in text[1:])}</div></body>"
    assert content_lines(page) == text
    monkeypatch.setattr(main_text, "_dense", lambda lines: np.ones(len(lines), bool))
    assert content_lines(page) != text


def test_pages_without_text_and_blocks_apart(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "<p>", "a"), (4, "plain", "a"), (5, "<p>a<p>b", "a")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: "", 2: "", 3: "", 4: "plain", 5: "a\n\nb"}


def test_the_longest_address_rule_wins(spark):
    rules = (host_rule("org/", "block"), host_rule("example.org/en/", "allow"), host_rule("a.b/x", "block"), word_rule("casino", "block"))
    urls = ["http://Example.ORG/en/1?q#f", "http://example.org/de", "http://example.org", "x://notexample.org/en/", "https://a.b/xyz",
            "https://a.b/y", "http://my-casino.net/", "http://casinos.net/", "no address", None, "http://example.org/de"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["example.org/en/", "org/", None, "org/", "a.b/x", None, "casino", None, None, None, "org/"]
    assert [r["verdict"] for r in got] == ["block" if r["rule"] not in (None, "example.org/en/") else "allow" for r in got]
    assert (got[0]["host"], got[0]["path"], got[8]["host"]) == ("example.org", "/en/1", "")


def test_rules_of_a_filter_list(spark):
    lines = ["! made up for the test", "[Adblock Plus 2.0]", "", "||ads.example.com^", "@@||ads.example.com/help/", "/banner/*/img^", "|https://old.net/",
             "track?id=", "||popup.org^$document", "||third.org^$third-party", "example.com##.ad", "/page.html|", "||B\u00fccher.de^"]
    rules = filter_list_rules(spark.createDataFrame([(t,) for t in lines], "value string"))
    fits = {"http://x.ads.example.com/a": "||ads.example.com^", "http://ads.example.com": "||ads.example.com^", "http://ads.example.com.net/": None,
            "http://ads.example.com/help/1": "@@||ads.example.com/help/", "http://a.b/banner/x/img": "/banner/*/img^", "http://a.b/banner/ximg": None,
            "https://old.net/": "|https://old.net/", "http://old.net/": None, "https://a.b/?u=https://old.net/": None, "http://a.b/mytrack?id=3": "track?id=",
            "http://popup.org/": "||popup.org^$document", "http://third.org/": None, "http://a.b/PAGE.html": "/page.html|", "http://a.b/page.html?x": None,
            "http://b\u00fccher.de/": "||B\u00fccher.de^", "http://a.b/?u=ads.example.com": None}
    got = judge_urls(spark.createDataFrame([(u,) for u in fits], "url string"), rules).collect()
    assert {r["url"]: r["rule"] for r in got} == fits
    assert all(r["verdict"] == ("allow" if r["rule"] is None or r["rule"].startswith("@@") else "block") for r in got)
    assert judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(spark.createDataFrame([("http://a.b/",), (None,)], "url string"), ()).collect()} == {"allow"}


def test_as_many_rules_as_published_lists_have(spark):
    lines = spark.range(50_000).select(F.format_string("||host%d.example.com^", "id").alias("value"))
    urls = spark.range(0, 100_000, 100).select(F.format_string("http://www.host%d.example.com/", "id").alias("url"))
    rules = filter_list_rules(lines).union(rule_table(spark, (UrlRule("any", "host7.*/", (), "allow", 0),)))
    verdicts = judge_urls(urls, rules).groupBy("verdict").count().collect()
    assert {r["verdict"]: r["count"] for r in verdicts} == {"block": 500, "allow": 500}


def test_both_archive_versions_become_equal_records(spark):
    """Made-up archives of two versions with equal, empty and misleading payloads."""
    payloads = [b"<p>\r\n\r\nWARC/1.1\r\n", b"", b"same", b"same", b""]
    folder, out = fresh_folder(spark, "arc"), fresh_folder(spark, "warc")
    archives = []
    for version, names, more in ((1, arc.VERSION_1, b""), (2, arc.VERSION_2, b" 200 - - 0 f")):
        body = b"%d 0 Maker\n%b\n" % (version, names)
        data = b"filedesc://f 0.0.0.0 20200102030405 text/plain %d\n%b\n" % (len(body), body)
        for i, payload in enumerate(payloads):
            block = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n%b" % (10 * version + i, payload)
            data += b"http://a/ 1.2.3.4 20200102030405 text/html%b %d\n%b\n" % (more, len(block), block)
        archives.append((data,))
    arc.write_archives(spark.createDataFrame(archives, "archive binary"), folder, b"\n", "gzip")
    arc.convert_arc(spark, folder, out, F.regexp_extract("http_header", r"X-Key: (\d+)", 1))
    got = {r["key"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in arc.read_warc(spark, out).collect()}
    first = {}
    for key in sorted(got):
        payload = payloads[key % 10]
        start = first.setdefault(payload, key)
        kind = ("response", None) if start == key else ("revisit", start)
        assert got[key] == (*kind, len(payload), arc.payload_digest(payload))
    assert len(got) == 10
    for row in spark.read.format("binaryFile").load(out).collect():
        data, types = bytes(row["content"]), []
        while data:  # every gzip member is one record
            member = zlib.decompressobj(wbits=31)
            types.append([fields["warc-type"] for fields, _ in arc.parse_warc(member.decompress(data))])
            data = member.unused_data
        assert types[0] == ["warcinfo"] and types[-1] == [] and all(len(t) == 1 and t != ["warcinfo"] for t in types[1:-1])


def test_no_records_give_no_archives(spark):
    folder, out = fresh_folder(spark, "arc"), fresh_folder(spark, "warc")
    arc.write_archives(spark.createDataFrame([], "archive binary"), folder, b"\n", "gzip")
    arc.convert_arc(spark, folder, out, F.lit(1))
    assert arc.read_warc(spark, out).count() == 0
