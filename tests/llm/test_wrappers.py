"""Wrapper inference and the main text of made-up pages."""

from __future__ import annotations

from commentlens.llm import wrappers

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head><body class="x">
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><header>Site</header><!-- ad > --><div class="ad">Buy</div>
<div class="wrap"><%s><h1>Title %d</h1><p>First <b>bo</b>ld &lt;one&gt;&nbsp;x<br>line <div class="cookie-notice">We use <div>cookies</div></div><p>Second   é
%s</%s></div><aside>Side</aside><form><p>Ask</p></form><section id="comments"><p>Nice!</p></section><footer>&copy; me</footer>"""


def page(i, tag="article", extra=""):
    return PAGE % (tag, i, extra, tag.split()[0])


def test_main_text_of_hosts(spark):
    more = "".join(f"<p>More text {k} of the page</p>" for k in range(4))
    rows = [(i, f"http://News.example.com/{i}?x", page(i)) for i in range(12)] + [(20 + i, "https://b.example.org", page(i, "div class='text'", more)) for i in range(5)]
    rows += [(90, None, None), (91, "", ""), (92, "http://news.example.com", "<p>No frame"), (93, "http://c.example.net", "a < b <i>c</i>"), (94, "http://news.example.com", "<div")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 host", "2 text").repartition(3)
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(df).collect()}
    assert all(got[i] == f"Title {i}\nFirst bold <one> x line\nSecond é" for i in range(12))
    assert all(got[20 + i] == f"Title {i}\nFirst bold <one> x line\nSecond é\n" + "\n".join(f"More text {k} of the page" for k in range(4)) for i in range(5))
    assert (got[90], got[91], got[92], got[93]) == ("", "", "No frame", "a < b c")


def test_alignment_finds_slots_repeats_and_options():
    short, long = "<body><h1>%s</h1><div class='a'>Same</div><div class='b'>%s</div>", "<p>x</p>"
    one = wrappers.stream(short % ("A", "text"))
    two = wrappers.stream(short % ("B", "other" + long) + "<div class='c'>new</div>")
    got = [(name.split(".")[-1], text, repeated, optional) for name, text, _, repeated, optional in wrappers.align(one, two)]
    assert got == [("body", None, False, False), ("a", "Same", False, False), ("b", None, True, False), ("c", "new", False, True)]


def test_leaves_out_what_a_host_repeats(spark):
    long = "Read all our stories in the app, on every device that you own, wherever you go and whenever you like."
    html = "<body><div class='k1'>Story %d<p>Told once</div><div class='k2'>Get the app<p>" + long + "</div><div class='k1'>End %d</div></body>"
    rows = [(i, "http://a.example.com", html % (i, i)) for i in range(8)] + [(20 + i, "http://copies.example.com", "<body><article>One story</article>") for i in range(4)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert all(got[i] == f"Story {i}\nTold once\nEnd {i}" for i in range(8))
    assert all(got[20 + i] == "One story" for i in range(4))


def test_keeps_articles_whole(spark):
    html = ("<body><nav>Menu</nav><article><div class='article-header'><h1>Recipe %d</h1></div><section class='s1'><p>Preheat the oven to 200 degrees.</section>"
            "<section class='s2'><p>Bake it %d minutes.</section><div class='share-price'><p>Shares cost 5</div><div class='share-buttons'>Send</div></article></body>")
    rows = [(i, "http://a.example.com", html % (i, i)) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert got == {i: f"Recipe {i}\nPreheat the oven to 200 degrees.\nBake it {i} minutes.\nShares cost 5" for i in range(6)}


def test_pages_that_name_their_article_differently(spark):
    html = "<body><div class='x'>Top %d</div><article id='%s' class='post'><h1>Title %d</h1><p>Its own text</p><div class='k'>Get the app</div></article></body>"
    rows = [(i, "http://a.example.com", html % (i, f"post-{i}", i)) for i in range(9)]
    rows += [(20 + i, "http://b.example.com", html % (i, f"story-{chr(97 + i)}", i)) for i in range(9)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert all(got[k + i] == f"Title {i}\nIts own text\nGet the app" for k in (0, 20) for i in range(9))
    wrapper = []
    for _, _, page in rows[9:]:
        wrapper = wrappers.align(wrapper, wrappers.stream(page)) if wrapper else wrappers.stream(page)
    assert [x[0] for x in wrapper] == ["body/div.x", "body/article.post", "body/article.post/div.k"]


def test_long_broken_markup_takes_linear_time():
    for text in ("<" * 100_000, "<div " * 50_000, "<!-- " * 20_000, "<b>" * 100_000, "&" * 100_000, "<div>x" * 1_000):
        wrappers.main_text(text, None)


def test_empty_table(spark):
    assert wrappers.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
