"""Web archives and main-text extraction on small made-up pages."""

import hashlib
import time
import zlib

import pytest
from pyspark.sql import functions as F

from eventkeel.llm import archives, main_text

SCHEMA = "page_id long, url string, html string, text string, file string"


def pages(spark):
    long = "<p>" + "wort ä " * 40
    rows = [(5, "https://a.example/1", long), (3, "https://a.example/2 x", long), (9, None, long), (1, "https://b.example", "<p>short"),
            (2, "https://b.example", "<p>short"), (4, "u", None), (6, "u", ""), (7, "u", "\r\n\r\n" + long * 400)]
    return spark.createDataFrame([(*r, "t", "f") for r in rows], SCHEMA).repartition(3), {r[0]: (r[2] or "").encode() for r in rows}


def test_archives_give_back_what_was_written(spark, tmp_path):
    table, payloads = pages(spark)
    index = archives.write(table, str(tmp_path))
    got = {r.page_id: r for r in archives.read_records(index, str(tmp_path)).collect()}
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in got.items()} == {
        k: (len(p), hashlib.sha256(p).hexdigest()) for k, p in payloads.items()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    assert all(r.payload == payloads[k] for k, r in got.items() if r.record_type == "response")
    some = archives.read_records(index.filter("page_id in (1, 7)"), str(tmp_path))
    assert {r.page_id for r in some.collect()} == {1, 7}
    first = index.orderBy("file", "offset").first()
    with open(f"{tmp_path}/{first.file}", "rb") as archive:
        archive.seek(first.offset)
        assert zlib.decompress(archive.read(first.length), 31).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_neighbouring_ranges_are_read_at_once():
    gap = archives.READ_GAP
    assert list(archives.ranges([(0, 10), (10, 5), (16 + gap, 4)])) == [(2, 0, 15), (1, 16 + gap, 20 + gap)]


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
    <div class="cookie-banner">We use cookies for a better visit to this page.</div><article><h1>A &amp; B</h1>
    <p>First   line<br>goes&nbsp;on.<p>Yes.<form><input><p>Your name</form><div id="comments"><p>I do not agree at all.</div></article>
    <script>var x = "</p><p>no";</script><footer>&copy; all of us</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>open < end <b>bold"), (4, "u", "<p>x")],
                                 "page_id long, url string, html string")
    got = main_text.extract(rows.withColumn("text", F.lit(1))).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [
        (1, "A & B\nFirst line goes on.\nYes.", 30), (2, "", 0), (3, "", 0), (4, "open < end bold", 15), (4, "x", 1)]


TITLE = "Bridge reopens"
STORY = ["The old bridge over the river opened again on Monday after two years of work.", "Traffic returns to normal within a week."]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in STORY)


@pytest.mark.parametrize("page", [
    '<article class="post category-social">{}</article>', '<div class="post tag-search">{}</div>', '<div id="search-engines-explained">{}</div>',
    '<div class="layout-sidebar-right"><article>{}</article><div class="sidebar">Older stories from the valley</div></div>',
    '<div class="elementor-widget-container">{}</div>', '<div class="node comments-enabled">{}</div>',
    '<form action="/"><nav><a href="/">Home</a></nav>{}</form>', '<svg/>{}', '<article><svg width="1" />{}</article>',
    '<article>{}</article><p><a href="/x">Nine words of a linked teaser outside the article</a></p>',
    '<div>{}</div><p><a href="/x">Nine words of a linked teaser below the text</a></p><div id="cookieNotice">We use cookies on this site.</div>',
    '<main>{}</main><div class="site-footer">All rights reserved.</div><ol class="comment-list2"><li>I do not agree at all with this.</ol>'])
def test_articles_survive_what_surrounds_them(page):
    tree = main_text.train()
    want = "\n".join([TITLE, *STORY])
    assert main_text.main_text(page.replace("{}", ARTICLE), tree) == want
    linked = ARTICLE.replace(TITLE, f'<a href="/bridge">{TITLE}</a>')
    assert main_text.main_text(page.replace("{}", linked), tree) == want


@pytest.mark.parametrize("piece", ["<a ", '<a href="', "<b \"<i '", "<!", "<!-", "<", "</div>", "<p class=", "<script ", "<title>", "&amp"])
def test_a_megabyte_of_broken_markup_is_read_once(piece):
    tree, start = main_text.train(), time.process_time()
    main_text.main_text(piece * (1_000_000 // len(piece)), tree)
    main_text.main_text("<div>" * 100_000 + "</p>" * 100_000, tree)
    assert time.process_time() - start < 2
