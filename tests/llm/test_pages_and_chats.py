"""Page and conversation operators on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json

from tickloom.llm import labelled_pages, main_text, tool_calls, url_filter, web_archive


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "x", "")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    got = {r["id"]: r for r in web_archive.read_archive(spark, f"{scratch}/archive").collect()}
    assert {k: bytes(r["payload"]).decode() for k, r in got.items()} == {k: html or "" for k, _, html in pages}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}


def test_archive_of_many_copies_and_broken_addresses(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "_RECORDS_PER_READ", 3)
    # Made-up addresses that try to end their header field and begin another.
    forged = "http://a/\r\nWARC-Refers-To: <urn:record:99>\u2028WARC-Type: revisit"
    html = {k: "same" if k % 3 else f"own {k} é" for k in range(40)} | {40: "x" * 100_000, 41: None, 42: ""}
    pages = spark.createDataFrame([(k, forged, text, "clash") for k, text in html.items()], "page_id long, url string, html string, content string")
    web_archive.write_archive(pages, f"{scratch}/archive")
    rows = web_archive.read_archive(spark, f"{scratch}/archive").collect()
    last = {text or "": k for k, text in html.items()}
    for row in rows:
        payload = (html[row["id"]] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (bytes(row["payload"]), row["payload_bytes"], row["payload_digest"]) == (payload, len(payload), digest)
        keep = last[payload.decode()]
        assert (row["record_type"], row["refers_to"]) == (("response", None) if keep == row["id"] else ("revisit", keep))
        assert row["url"] == forged.replace("\r\n", "%0D%0A")
    assert sorted(row["id"] for row in rows) == sorted(html)
    web_archive.write_archive(pages.where("false"), f"{scratch}/none")
    assert web_archive.read_archive(spark, f"{scratch}/none").count() == 0


def test_url_rules_and_distrust(spark):
    rules = [url_filter.Rule("block", "bad.org"), url_filter.Rule("allow", "www.bad.org", "/ok")]
    pages = [(1, "http://WWW.bad.org/ok?x", None), (2, "http://m.bad.org/", None), (3, "http://notbad.org/", None), (4, None, None),
             (5, "http://farm.net/a", '<a href="http://m.bad.org/">x</a>'), (6, "no address", None)]
    rows = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == {
        1: ("www.bad.org", "/ok", "www.bad.org/ok", "allow"), 2: ("m.bad.org", "/", "bad.org/", "block"),
        3: ("notbad.org", "/", None, "allow"), 4: ("", "", None, "allow"), 5: ("farm.net", "/a", None, "block"),
        6: ("", "", None, "allow")}


def test_distrust_reaches_far_hosts_beside_many_seeds(spark):
    chain = [(f"h{k}", f"h{k + 1}") for k in range(30)]
    edges = spark.createDataFrame(chain + [("a", "b"), ("b", "a")], "source string, target string")
    seeds = spark.createDataFrame([("h0", 1.0), ("a", 1.0)] + [(f"s{k}", 1.0) for k in range(500)], "host string, weight double")
    scores = {r["host"]: r["score"] for r in url_filter.spread(edges, seeds, follow=0.5).collect()}
    assert all(abs(scores[f"h{k}"] / 0.5 ** (k + 1) - 1) < 1e-5 for k in range(31))
    assert abs(scores["a"] - 2 / 3) < 1e-5 and abs(scores["b"] - 1 / 3) < 1e-5


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>
    <p>One  <b>two</b>\n three.</p></article><div class="comments"><p>Nice!</p></div><footer>(c)</footer><script>x()</script></body>"""
    assert main_text.main_text(page) == "A & B\nOne two three."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_main_text_of_malformed_and_deep_pages():
    page = "<article><p>One</p><![foo[x]]><![CDATA[a]]><!foo><?php x ?><p>Two</p>{}</article><footer>(c)</footer>"
    deep = "<div>" * 600 + "deep" + "</div>" * 600 + "<p>after</p>"
    assert main_text.main_text(page.format("")) == "One\nTwo"
    assert main_text.main_text(page.format(deep)) == "One\nTwo\ndeep\nafter"
    open_spans = "<span>" * 20_000 + "x" + "</p>" * 3000
    assert main_text.main_text(page.format(open_spans)).startswith("One\nTwo\nx")


def test_names_of_subjects_are_not_layout():
    # The page is made up for this test.
    page = """<body><nav><a>Home</a></nav><article><header><h1>Shares</h1></header><p class="share-price">It rose.</p>
    <section id="search-algorithms"><p>They search.</p></section><div class="warning">Take care.</div>
    <div class="share-buttons">Tell a friend</div><div class="search">Find</div></article>
    <div class="toc">1. Shares</div><div id="feedback">Was this useful?</div><div class="outbrain">More</div></body>"""
    assert main_text.main_text(page) == "Shares\nIt rose.\nThey search.\nTake care."


def test_a_page_without_any_marks():
    links = "".join(f"<li><a href=/{k}>Part {k}</a></li>" for k in range(6))
    page = f"<body><div><ul>{links}</ul></div><h1>A tale</h1><p>Once there was <a href=/x>a page</a>.</p><p>It ended.</p><p>© 2020 Somebody</p></body>"
    assert main_text.main_text(page) == "A tale\nOnce there was a page.\nIt ended."


def test_main_text_of_a_page_that_leaves_out_the_end_of_its_head():
    head = "<html><head><meta charset=utf-8><title>t</title><style>p {}</style><noscript><img src=x></noscript><script>x()</script>"
    for body in ("<body><article><p>One</p></article></body>", "<article><p>One</p></article>", "<p>One", "One", "<br>One"):
        assert main_text.main_text(f"{head}\n{body}</html>") == main_text.main_text(f"{head}</head>{body}</html>") == "One"


def test_words_of_the_layout_around_the_main_text():
    # The page is made up for this test.
    inner = """<nav><a>Home</a></nav>{}<div class="comments"><article><p>Nice!</p></article></div>
    <div class="sidebar"><div class="text"><p>Other news</p></div></div><footer>(c)</footer>"""
    text = "<h1>A tale</h1><p>" + "Once there was a page. " * 9 + "</p>"
    want = main_text.main_text(f"<article>{text}</article>")
    assert want.startswith("A tale\nOnce")
    for word in labelled_pages.OTHER_WORDS:
        for main in ("<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>'):
            page = inner.format(main.format(text))
            for around in ('<body class="right-{0}">{1}</body>', '<body><a>Skip</a><div id="page" class="{0}-fixed">{1}</div></body>',
                           '<body class="{0}"><a>Skip</a><div class="{0}"><div class="has-{0}">{1}</div></div></body>'):
                assert main_text.main_text(around.format(word, page)) == want, (word, main, around)
    assert main_text.main_text(f'<body class="right-sidebar"><div>{text}</div></body>') == want
    assert main_text.main_text(f'<body><form id="form">{inner.format(f"<article>{text}</article>")}</form></body>') == want
    assert main_text.main_text(f'<div>{text}</div><div class="comments"><article><p>Nice!</p></article></div>') == want
    assert main_text.main_text('<div class="cookie"><div class="content"><p>We use cookies.</p></div></div>') == ""


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # The conversation is made up for this test.
    schema = "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"
    rows = [(1, 0, "tool", "9", None, "b"), (1, 1, "assistant", None, [("a", "add", '{"y": 2, "x": 1}'), ("b", "add", '{"x": "1"}')], None),
            (1, 2, "tool", "3", None, "a"), (1, 3, "tool", "?", None, "c"), (2, 0, "user", "hi", None, None)]
    got = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), {"add": {"x": ("integer", True), "y": ("integer", True)}}).collect()
    order = [r["turn"] for r in sorted((r for r in got if r["conv_id"] == 1), key=lambda r: r["position"])]
    assert order == [1, 2, 0, 3]
    by_turn = {r["turn"]: r for r in got if r["conv_id"] == 1}
    assert by_turn[1]["problems"] == ["b: x is not of type integer", "b: y is missing"]
    assert by_turn[3]["problems"] == ["c: no such call"]
    assert json.loads(by_turn[1]["message"])["tool_calls"][0] == {"arguments": {"x": 1, "y": 2}, "id": "a", "name": "add"}
