"""Main text, archive derivatives and packing on made-up pages and texts."""

from __future__ import annotations

import gzip
import json
import os
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.packing import build_sequences, pack, slack_plan, token_pieces
from blotter.llm.page_text import best_path, main_text, page_blocks, text_below
from blotter.llm.warc_derivatives import build_derivatives, derivative_index, digest, page_of, unpacked
from tests.llm.texts import DOCUMENTS, odd_rows, prose

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="post-12" class="post"><h1>Head&shy;line &amp; more</h1><p>First <b>para</b>graph<br>goes   on.<script>x("</p>")</script>
<p>Second &lt;one&gt;</p><!-- <p>hidden</p> --><form>Subscribe <input></form><div class='ad'>Buy</div></div>
<div class="comments"><p>Nice article, long comment, very long comment indeed, longer than the article itself was.</div>
<footer>(c)</footer></body></html>"""


def test_main_text(spark):
    pages = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("post-12", "post-7").replace("First", "Other")),
             (3, None, "<p>Bare &eacute;</p>"), (4, "http://a.example/4", None), (5, "x", ""), (6, "http://b.example", "<article>A<p>B</article>C"),
             (7, "http://a.example/7", "<main><p>Another template</p></main>"), (8, None, "<nav>open for ever <p>x")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "Head\xadline & more\nFirst paragraph goes on.\nSecond <one>"
    assert got == {1: text, 2: text.replace("First", "Other"), 3: "Bare é", 4: "", 5: "", 6: "A\nB", 7: "Another template", 8: ""}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("wrapper", ["layout with-sidebar", "elementor-widget-container", "page has-comments", "site cookie-banner"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_wrapper_named_like_boilerplate_keeps_its_article(wrapper, tag):
    page = f"""<body><div class="{wrapper}"><{tag}><h1>Title</h1><p>The text of the article.</p></{tag}><div class="sidebar">Other</div>
        <div id="comments"><article class="comment-body">A made-up comment that is much longer than the article.</article></div></div>"""
    assert [text for _, text, _ in page_blocks(page)] == ["Title", "The text of the article."]


def test_heading_and_lead_outside_the_inner_container_stay():
    page = f"""<body><div class="post"><h1>Title</h1><p>Lead.</p><div class="entry-content"><p>{"Long text. " * 500}</div></div>
        <div class="more"><a href=/>Other pages</a></div></body>"""
    blocks = page_blocks(page)
    assert text_below(blocks, best_path(blocks)).startswith("Title\nLead.\nLong text.")


def test_a_teaser_in_the_path_of_the_host_does_not_replace_the_article(spark):
    usual = '<div class="post"><p>An article in the usual place of this host.</p></div>'
    other = '<div class="post"><p>Teaser.</p></div><article><p>The article of a page with another template.</p></article>'
    pages = [(i, f"http://a.example/{i}", usual) for i in range(3)] + [(3, "http://a.example/3", other)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == "An article in the usual place of this host." and got[3] == "The article of a page with another template."


def test_malformed_pages_take_no_longer_than_others():
    """Made-up pages with tags that never end, and with a table and containers that are never closed."""
    cells = "".join(f"<td>cell {i}" for i in range(20_000))
    pages = ["<p>text" + "<b " * 350_000, f"<article><p>text<table><tr>{cells}</table></article>", "<div>" * 20_000 + "text",
             '<a href="' * 100_000, "<!-- " * 200_000]
    for html in pages:
        start = time.process_time()
        blocks = page_blocks(html)
        text = text_below(blocks, best_path(blocks) or "")
        assert time.process_time() - start < 3
        assert ("text" in text) == ("text" in html)
    assert text_below(page_blocks(pages[1]), "article/table/tr/td").count("\n") == 19_999


def test_a_cell_may_stay_open():
    html = "<table><tr><td>a<div>b<td>c<tr><td>d<table><tr><td>inner</table>e</table>f"
    assert [(path, text) for path, text, _ in page_blocks(html)] == [
        ("table/tr/td", "a"), ("table/tr/td/div", "b"), ("table/tr/td", "c"), ("table/tr/td", "d"), ("table/tr/td/table/tr/td", "inner"),
        ("table/tr/td", "e"), ("", "f")]


def test_archive_bodies_are_unpacked():
    body = b"<p>one two</p>" * 9
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (body[:50], body[50:]))
    raw = zlib.compressobj(wbits=-15)
    for fields, sent in [
            ([], body), ([("Transfer-Encoding", "chunked")], chunks + b"0\r\n\r\n"), ([("transfer-encoding", "Chunked")], chunks),
            ([("Content-Encoding", "gzip")], gzip.compress(body)), ([("Content-Encoding", "deflate")], zlib.compress(body)),
            ([("Content-Encoding", "deflate")], raw.compress(body) + raw.flush()), ([("Content-Encoding", "gzip")], body),
            ([("Transfer-Encoding", "chunked")], body)]:
        assert unpacked(sent, fields) == body
    for charset in ("undefined", "idna", "no-such-charset", "base64", "utf-8"):
        assert page_of("é".encode(), f"text/html; charset={charset}") == "é"
    assert page_of(b"\xe9", "text/html; charset=latin-1") == "é"


def test_images_give_no_conversion_record(spark):
    responses = spark.createDataFrame([({}, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nx")] * 2, "headers map<string,string>, block binary")
    assert [r.record_type for r in derivative_index(responses).collect()] == ["metadata"] * 2
    assert derivative_index(responses.limit(0)).count() == 0


def test_archive_derivatives_point_back(spark):
    body = "<html><head><title>x</title></head><p>One&amp;two<p>three</html>".encode()
    head = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2020-01-01T00:00:00Z"}
    responses = spark.createDataFrame([(head, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body), (None, None)],
                                      "headers map<string,string>, block binary")
    rows = {(r.refers_to, r.record_type): r for r in derivative_index(responses).collect()}
    text, about = rows["<urn:uuid:1>", "conversion"], json.loads(rows["<urn:uuid:1>", "metadata"].content)
    assert text.content == "One&two\nthree" and text.source_digest == digest(body) == about["payload_digest"]
    assert text.block_digest == digest(text.content.encode()) and text.content_length == 13
    assert about["http_headers"] == [["Content-Type", "text/html"]] and about["warc_headers"] == head
    assert build_derivatives(responses).count() == 4


def test_packing_round_trip(spark):
    texts = [(i, prose(i, 40 * i)) for i in range(30)] + [(50, "<|endoftext|> x"), (51, None), (52, " " * 3_000_000)]
    pieces = token_pieces(spark.createDataFrame(texts, "doc_id long, text string")).cache()
    placed = pack(pieces).cache()
    sequences = {r.sequence_id: np.frombuffer(r["ids"], "<u4") for r in build_sequences(placed).collect()}
    assert max(map(len, sequences.values())) <= 1024 and set(sequences) == set(range(len(sequences)))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    built: dict[int, list] = {}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(built.setdefault(r.doc_id, []))
        built[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert built == {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for d, t in texts}


def test_plan_fills_windows_and_uses_each_piece_once():
    counts = {1000: 3, 700: 5, 324: 4, 24: 3, 10: 7, 1: 2}
    plan, used = slack_plan(counts), dict.fromkeys(counts, 0)
    for pattern, times in plan:
        assert sum(length * copies for length, copies in pattern.items()) <= 1024
        for length, copies in pattern.items():
            used[length] += copies * times
    assert used == counts and plan[0] == ({1000: 1, 24: 1}, 3) and plan[1] == ({700: 1, 324: 1}, 4)


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_packing_odd_and_empty_tables(spark, rows):
    pieces = token_pieces(spark.createDataFrame(rows, DOCUMENTS)).cache()
    assert pack(pieces).count() == pieces.count() >= len(rows)
