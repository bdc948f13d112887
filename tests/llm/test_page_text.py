"""Article text of web pages whose markup is made up for the tests."""

from __future__ import annotations

import random

from pintscope.llm.page_text import extract_text, node_importance, read_pages

PAGES = "page_id bigint, url string, html string, text string, site int, blocks string"


def make_pages(spark, rows):
    """Pages with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, url, html, "x", 1, "y") for i, (url, html) in enumerate(rows)], PAGES)


def texts(df):
    return {r["page_id"]: r["text"] for r in df.collect()}


FULL = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><{tag}><h1>{title}</h1><!-- no -->
<p>First &amp; <b>bold</b>&nbsp;text<br>next   line<p>Second <a href="#">linked</a> text {mark}</p>
<div class="ad">Buy now</div><form><label>Mail</label><input></form><ul><li>One</li><li>Two</li></ul></{end}>
<section id="comments"><article class="comment"><p>Nice post</p></article></section>
<aside>Related</aside><footer>&copy; Site</footer></body></html>"""
WANT = "{title}\n\nFirst & bold text next line\n\nSecond linked text {mark}\n\nOne\n\nTwo"


def test_the_article_stays_and_everything_around_it_goes(spark):
    kinds = [("article", "article"), ("main", "main"), ('div class="post"', "div")]
    rows = [(f"https://a.example/{i}", FULL.format(tag=tag, end=end, title=f"Title {i}", mark=i)) for i, (tag, end) in enumerate(kinds)]
    assert texts(extract_text(make_pages(spark, rows))) == {i: WANT.format(title=f"Title {i}", mark=i) for i in range(3)}


def test_the_style_tree_finds_frames_that_no_name_gives_away(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choice(["heron", "lake", "reed", "wind", "boat", "mill"]) + str(rng.randrange(99)) for _ in range(n))
    rows, want = [], {}
    for i in range(60):
        # Every third page is a copy: copies on a site are no frame.
        body = [words(9), words(5)] if i % 3 else ["The same story", "on many pages"]
        want[i] = "\n\n".join(body)
        frame = "<div><p>Start<p>Topics</div>", "<div><p>All rights with us</div>"
        rows.append(("http://B.example/x", f"{frame[0]}<div>{''.join(f'<p>{b}' for b in body)}</div>{frame[1]}"))
    rows += [("http://small.example/1", rows[1][1])]
    got = extract_text(make_pages(spark, rows))
    want[60] = "Start\n\nTopics\n\n" + want[1] + "\n\nAll rights with us"
    assert texts(got) == want
    assert {r["n_unimportant"] for r in got.collect() if r["page_id"] < 60} == {3}


def test_importance_runs_from_the_same_on_all_pages_to_something_else_on_each(spark):
    rows = [("http://c.example/", f"<div>same</div><section>{i}</section>") for i in range(200)]
    found = sorted(r["importance"] for r in node_importance(read_pages(make_pages(spark, rows))).collect())
    assert len(found) == 2 and found[0] < 0.05 and found[1] > 0.99


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "<p>x" * 2000
    rows = [(None, None), ("no address", ""), ("http://d.example", "just text &lt;p&gt;"), ("http://d.example", "<p>cut off <b"), ("http://d.example", deep), ("http://d.example", "<nav>only a menu</nav>"), ("http://d.example", "word " * 300_000)]
    rows += rows[2:3]
    got = texts(extract_text(make_pages(spark, rows)))
    assert got == {0: "", 1: "", 2: "just text <p>", 3: "cut off", 4: "\n\n".join(["deep"] + ["x"] * 2000), 5: "", 6: ("word " * 300_000).strip(), 7: "just text <p>"}
    assert extract_text(make_pages(spark, rows).limit(0)).count() == 0
