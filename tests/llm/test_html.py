"""Main-text extraction on small made-up pages."""

from __future__ import annotations

from ledgerlens.llm import html

PROSE = "This is the text of the page and it has many of the words that are in every text, so it is easy to tell. " * 3


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head>
    <body class="with-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="ad">Buy this and be happy.</div>
    <article><header><h1>A &amp; B</h1></header><p>{PROSE}<p>Short.<br>Same&nbsp;&#8217;block\n\n here
    <p>See <a href="x">this</a>.</p><pre>zzz zzz</pre><form>Name <input></form>
    <section id="comments"><p>{PROSE}</p></section></article>
    <aside>{PROSE}</aside><footer>&copy; us</footer></body></html>"""
    assert html.main_text(page).split("\n") == ["A & B", PROSE.strip(), "Short. Same ’block here", "See this.", "zzz zzz"]


def test_page_without_article_uses_densities():
    page = f"""<body><div>Home</div><div><a href="a">One link</a> <a href="b">two links</a></div>
    <div class="story"><h2>The title</h2><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p></div>
    <div><a href="x">More</a></div><div>Copyright</div></body>"""
    assert html.main_text(page).split("\n") == ["The title", PROSE.strip(), "Yes.", PROSE.strip()]


def test_furniture_words_in_class_names_around_the_article():
    article = f"<h1>The title</h1><p>{PROSE}</p>"
    expected = f"The title\n{PROSE.strip()}"
    for name in ("post comments-open", "category-social", "tag-promo hentry"):
        assert html.main_text(f'<body><article class="{name}">{article}</article></body>') == expected
    for inner in (f"<article>{article}</article>", f"<main>{article}</main>", article):
        page = f'<div class="has-sidebar"><nav>Home</nav><div class="noSidebar">{inner}</div><div class="sidebar">{PROSE}</div></div>'
        assert html.main_text(page) == expected
    comments = f'<div class="comments-area"><article class="comment-body"><p>{PROSE}</p></article></div>'
    assert html.main_text(f'<article class="comments-open">{article}{comments}</article><div class="cookie-bar">{PROSE}</div>') == expected
    assert html.main_text(f'<article>{article}</article><article class="comment">{PROSE}</article>') == expected


def test_sentences_of_links_stay_and_lists_of_links_go():
    links = ["<a href='1'>first report</a>", "<a href='2'>second report</a>", "<a href='3'>third one</a>"]
    page = "<article><p>{}</p><p>See the {}, the {} and the {}.</p><p>{} | {} | {}</p></article>".format(PROSE, *links, *links)
    assert html.main_text(page) == f"{PROSE.strip()}\nSee the first report, the second report and the third one."


def test_odd_pages():
    assert html.main_text(None) == html.main_text("") == html.main_text("<p>") == html.main_text("<script>x") == ""
    assert html.main_text("<article><p>never closed <b>bold") == "never closed bold"
    assert html.main_text("<article>1 < 2 &notanentity; &#x41;</article>") == "1 < 2 ¬anentity; A"
    assert len(html.main_text("<article>" + "<p>word</p>" * 50_000 + "</article>").split("\n")) == 50_000


def test_every_row_is_returned(spark):
    rows = [(1, "u", "<article>a  b</article>", 5), (1, "u", "<article>a  b</article>", 5), (None, None, None, None), (2, "v", "", 1)]
    got = html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "u", "a b", 3), (1, "u", "a b", 3), (None, None, "", 0), (2, "v", "", 0)], key=str
    )
    assert html.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
