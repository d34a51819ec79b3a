import datetime as dt
import re

from strata.llm import decontamination, html_extraction
from strata.llm.decontamination import contained_items
from strata.llm.html_extraction import host_wrappers, main_texts
from strata.llm.line_dedup import drop_recurring_lines
from strata.llm.url_filters import lists_at_fetch

PASSAGE = " ".join(f"item{i}" for i in range(30))


def test_benchmark_items_in_long_and_changed_texts(spark):
    filler = lambda k, n: " ".join(f"f{k}x{i}" for i in range(n))
    docs = spark.createDataFrame(
        [(1, f"{filler(1, 5000)} {PASSAGE} {filler(2, 3000)}", 0), (2, PASSAGE.upper().replace(" ", "!! "), 0), (3, filler(3, 500), 0),
         (4, None, 0), (5, "", 0), (6, " ".join(PASSAGE.split()[:15]), 0), (7, " ".join(PASSAGE.split()[:27]), 0)],
        "doc_id bigint, text string, item_id int",
    )
    items = spark.createDataFrame([(10, PASSAGE), (10, PASSAGE), (11, "not there"), (12, None), (None, PASSAGE)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(1, 10), (2, 10), (7, 10)}
    assert contained_items(docs, items.where("false")).count() == 0


def test_short_items_are_found_as_whole_sequences(spark):
    docs = spark.createDataFrame(
        [(1, "So, what is the CAPITAL of it?"), (2, "what is a capital"), (3, "capital"), (4, "the capital what is"), (5, None), (6, " ")],
        "doc_id bigint, text string",
    )
    items = [(1, "What is the capital"), (2, "capital"), (3, "is the"), (4, "..."), (5, "capital!"), (6, "what is the capital of it")]
    found = contained_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    words = lambda text: re.findall("[a-z]+", (text or "").lower())
    holds = lambda text, item: any(words(text)[i : i + len(item)] == item for i in range(len(words(text))))
    expected = {(d.doc_id, i) for d in docs.collect() for i, item in items if words(item) and holds(d.text, words(item))}
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected) and (1, 1) in expected


def test_every_block_of_items_is_searched_for(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    docs = spark.createDataFrame([(i, f"before {text(i)} after") for i in range(5)], "doc_id bigint, text string")
    items = spark.createDataFrame([(i, text(i)) for i in range(5)], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in contained_items(docs, items).collect()) == [(i, i) for i in range(5)]


def test_recurring_templates_are_dropped_and_copies_are_not(spark):
    rows = [(d, f"intro {d} of text\nPage {d} of 99 in all\nown line number {'x' * d}", "t") for d in range(1, 6)]
    rows += [(d, "same opening words\nsame middle words here\nsame closing words", "t") for d in range(10, 16)]
    rows += [(20, None, "t"), (21, "", "t"), (22, "\n\n", "t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place string")
    # the neighbours of "Page ..." differ by more than digits
    docs = docs.selectExpr("doc_id", "replace(text, 'intro', concat('intro', repeat('y', cast(doc_id AS int)))) AS text", "place")
    cleaned = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert all("Page" not in cleaned[d].text and "own line" in cleaned[d].text and cleaned[d].n_dropped == 1 for d in range(1, 6))
    assert all(cleaned[d].n_dropped == 0 for d in range(10, 16))
    assert (cleaned[20].text, cleaned[20].n_lines, cleaned[21].text, cleaned[22].text) == (None, 0, "", "\n\n")


def test_lines_recur_whatever_surrounds_them(spark):
    # made-up texts: a block of four lines, then a footer of five documents of which one was copied often
    own = lambda d: " ".join(f"w{'abcdefghij'[d % 10]}{'klmnopqrst'[i % 10]}{'uvwxyz'[i // 10]}" for i in range(60))
    block = "first shared line here\nsecond shared line here\nthird shared line here\nfourth shared line here"
    rows = [(d, f"{own(d)}\n{block}") for d in range(4)]
    rows += [(d, f"{own(d)}\nall rights are reserved") for d in range(4, 9)] + [(d, f"{own(8)}\nall rights are reserved") for d in range(100, 150)]
    # near copies of one text: a word of each differs
    rows += [(d, f"{own(9)}\n{own(9).upper()} {'abcd'[d % 4] * 9}") for d in range(200, 204)]
    cleaned = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(cleaned[d].text == own(d) for d in range(9))
    assert all(cleaned[d].text == own(8) for d in range(100, 150))
    assert all(cleaned[d].n_dropped == 0 for d in range(200, 204))


def test_fields_vary_in_lines_of_any_length(spark):
    # made-up texts: template lines among sentences that open alike
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = lambda d: " ".join(f"w{letters[d % 26]}{letters[i % 26]}{letters[(i * d) % 26]}" for i in range(40))
    name = lambda d: letters[d % 26].upper() + letters[(d * 7) % 26] * 3
    template = lambda d: f"Posted by {name(d)} in section {name(d + 5)} today\nRead more\nShare {d}"
    sentence = lambda d: f"Posted by {name(d)} {name(2 * d + 1)} {name(3 * d)} said {name(d + 9)}\nYes {name(d)}\nOnly {name(d)} knows"
    rows = [(d, f"{own(d)}\n{template(d)}\n{own(d + 3)}x") for d in range(1, 13)]
    rows += [(d, f"{own(d)}\n{sentence(d)}") for d in range(20, 24)]
    cleaned = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(cleaned[d].text == f"{own(d)}\n{own(d + 3)}x" for d in range(1, 13))
    assert all(cleaned[d].n_dropped == 0 for d in range(20, 24))


def test_article_text_without_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>Cookies</div>"
        "<article><h1>Title &amp; {0}</h1><p>One <b>bold</b>word\n {0}<p>Two<br>lines<div class=share>Share</div><ul><li>a<li>b</ul>"
        "</article><section class=comments><article class=comment>Nice</article></section><footer>&copy; x</footer>"
    )
    rows = [(i, f"https://h.example/{i}", page.format(i), "") for i in range(3)]
    rows += [(8, None, None, ""), (9, "https://h.example/9", "", ""), (10, "https://o.example/", "just <i>text</i> 1 < 2", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    texts = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert texts[1] == "Title & 1 One boldword 1 Two lines a b"
    assert (texts[8], texts[9], texts[10]) == ("", "", "just text 1 < 2")
    assert "<article>" in {r.host: r.wrapper for r in host_wrappers(pages).collect()}["h.example"]


def _words(seed, n):
    return " ".join(f"w{(seed * 7919 + i * 104729) % 9973}" for i in range(n))


def test_template_text_is_learnt_from_the_pages(spark, monkeypatch):
    # made-up templates without any telling element or name
    monkeypatch.setattr(html_extraction, "ALIGNED_TOGETHER", 4)
    templates = {
        "a.example": "<div>Welcome to our site</div><div><h1>{title}</h1>{body}</div><div>All rights reserved</div>",
        "b.example": "<table><tr><td>Our other offers<td>{title}<p>{body}</table><span>Made by us</span>",
        "c.example": "<article><p>Read this first</p><h2>{title}</h2>{body}</article>",
    }
    rows, expected = [], {}
    for h, (host, template) in enumerate(templates.items()):
        for i in range(40):
            # pages differ in structure: every one has its own order of elements
            parts = [(("p", "pre", "blockquote")[(i // 3**k) % 3], _words(1000 * h + 10 * i + k, 12)) for k in range(4)]
            title = f"Title {h} {i}"
            rows.append((100 * h + i, f"https://{host}/{i}", template.format(title=title, body="".join(f"<{e}>{t}</{e}>" for e, t in parts))))
            expected[100 * h + i] = " ".join([title, *(t for _, t in parts)])
    # variants of one article: one paragraph of each differs
    shared = [_words(5000 + k, 30) for k in range(4)]
    for i in range(10):
        texts = [*shared, _words(6000 + i, 20)]
        rows.append((900 + i, f"https://d.example/{i}", "".join(f"<p>{t}</p>" for t in texts)))
        expected[900 + i] = " ".join(texts)
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == expected
    assert host_wrappers(pages).count() == 4
    assert main_texts(pages.where("false")).count() == 0


def test_lists_hold_from_their_date_until_taken_off(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    entries = spark.createDataFrame(
        [("ads", "Bad.example", day(5), True), ("ads", "bad.example", day(6), True), ("ads", "bad.example", day(10), False),
         ("spam", "example", day(8), True), (None, "x.example", day(1), True)],
        "list_name string, domain string, at timestamp_ntz, listed boolean",
    )
    url = "http://u@www.BAD.example:80/p"
    captures = spark.createDataFrame(
        [(1, url, day(4), 0), (2, url, day(5), 0), (3, url, day(9), 0), (4, url, day(10), 0), (5, None, day(9), 0), (6, url, None, 0)],
        "page_id bigint, url string, fetched_at timestamp_ntz, lists int",
    )
    found = {r.page_id: r.lists for r in lists_at_fetch(captures, entries).collect()}
    assert found == {1: [], 2: ["ads"], 3: ["ads", "spam"], 4: ["spam"], 5: [], 6: []}
