"""Main text of made-up pages."""

from shelfwise.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">menu</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy</div>
<article><h1>One &amp; two</h1><p><b>Three<br><p>fo<i>ur</i>\n  five&nbsp;</p><form>name<input></form>%s<p>six &lt;b&gt;</p></article>
<section id="comments"><article>me too</article></section><footer>&copy; us"""


def test_page():
    assert main_text(PAGE % "") == "One & two Three four five six <b>"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain <b>te</b>xt") == "plain text"
    assert main_text("<p>a</p>" * 20_000) == " ".join("a" * 20_000)
    assert main_text("<div><i>" * 5_000 + "deep") == "deep"


def test_names_and_forms_around_an_article_do_not_drop_it():
    story = "<h1>Tides</h1><p>The harbour fills twice a day.</p>"
    for page in ('<div class="content has-sidebar"><article>%s</article><div class="sidebar">more</div></div>',
                 '<article class="post category-social">%s<div class="share">tell others</div></article>',
                 '<main><article class="post comments-open">%s</article></main>',
                 '<form><div class="page with-menu">%s</div><nav>a menu</nav></form>',
                 '<form><main>%s</main></form><section class="comments"><article>me too</article></section>'):
        assert main_text(f"<body>{page % story}</body>") == "Tides The harbour fills twice a day."


def test_unchanging_elements_of_a_host_are_left_out(spark):
    rows = [(i, f"https://H.example/{i}", PAGE % f'<div class="box">join us today</div><div class="lead">news {i}</div>') for i in range(8)]
    rows += [(20, "http://few.example/", PAGE % '<div class="box">join us today</div>'), (21, None, "<p>x</p>"), (None, "nohost", None), (None, "nohost", None)]
    df = spark.createDataFrame([(*r, "h") for r in rows], "page_id bigint, url string, html string, host string")
    got = sorted(((r.page_id, r.text) for r in extract_text(df).collect()), key=str)
    want = [(i, f"One & two Three four five news {i} six <b>") for i in range(8)]
    want += [(20, "One & two Three four five join us today six <b>"), (21, "x"), (None, ""), (None, "")]
    assert got == sorted(want, key=str)


def test_copies_of_one_article_keep_their_text(spark):
    df = spark.createDataFrame([(i, "http://h.example/a", PAGE % '<div class="lead">news</div>') for i in range(9)], "page_id bigint, url string, html string")
    assert {r.text for r in extract_text(df).collect()} == {"One & two Three four five news six <b>"}
    assert extract_text(df.limit(0)).count() == 0


def test_unchanging_elements_without_names_are_left_out(spark):
    page = ("<body><article><p>Tides of day %d.</p><div>Read us every morning.</div><div>Wind %d</div><section><ul><li>Our shop</ul></section>"
            "</article></body>")
    df = spark.createDataFrame([(i, "http://h.example/", page % (i, i)) for i in range(8)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in extract_text(df).collect()} == {i: f"Tides of day {i}. Wind {i}" for i in range(8)}


def test_article_is_read_from_its_slot_whatever_the_names(spark):
    def page(i):
        links = "".join(f'<a href="/{i}{k}">Go to place {i * k}</a> ' for k in range(9))
        cards = "".join(f"<article>Teaser {i + k}</article>" for k in range(2))
        said = "".join(f'<div class="r">Reader {i}{k} liked it a lot.</div>' for k in range(i % 4 + 2))
        return (f'<body><div class="top">{links}</div><div class="wrap"><div class="rail">Weather {i}</div><div class="story"><header><h1>Tide {i}</h1></header>'
                f'<p>{f"The harbour of town {i} fills twice a day. " * 9}</p></div><div class="cards">{cards}</div><div class="reactions">{said}</div></div></body>')

    df = spark.createDataFrame([(i, "http://h.example/", page(i)) for i in range(12)], "page_id bigint, url string, html string")
    want = {i: " ".join([f"Tide {i}"] + [f"The harbour of town {i} fills twice a day."] * 9) for i in range(12)}
    assert {r.page_id: r.text for r in extract_text(df).collect()} == want


def test_names_of_article_parts_stay():
    """Names that only mention a share or a search belong to the text around them; the page is made up."""
    kept = ["share-price", "search-history", "market-share", "menu-of-the-day", "notice-period"]
    gone = ["share", "social-share-left", "search_box", "sidebar", "post-comments", "ad-slot-3", "related-posts wide", "main-nav"]
    parts = "".join(f'<div class="{name}">about {name}</div>' for pair in zip(kept + ["lead"] * 3, gone) for name in pair)
    text = main_text(f"<html><body><article><h1>Markets</h1><p>{'long story ' * 30}</p>{parts}</article></body></html>")
    assert all(f"about {name}" in text for name in kept) and not any(f"about {name}" in text.replace("about share-price", "") for name in gone)
