import random

from lakeml.llm.main_text import extract_main_text, main_of

# Pages made up for these tests.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Home</a></li></ul></nav><!-- <article>no</article> --><div class="ad">Buy</div>
<article><h1>Title {n} &amp; more</h1><p><b>One   two<br>three<p>A &lt; b{n}</p><form><p>Mail</p></form>
<div id="comments"><p>Nice!</p></div><p>last</article><footer>&copy; us</footer>"""
PLAIN = """<body><div class=top><p>Welcome to our site</p></div><div class='text'><p>Story {n} begins</p><p>and ends {n}.</p></div>
<div><p>All rights reserved</p></div></body>"""


def texts(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")
    return sorted((r["page_id"], r["url"], r["text"]) for r in extract_main_text(df).collect())


def test_article_without_side_matter(spark):
    rows = [(n, "https://a.example/x", ARTICLE.format(n=n)) for n in range(3)] + [(9, None, ARTICLE.format(n=9))]
    assert [t for *_, t in texts(spark, rows)] == [f"Title {n} & more\nOne two three\nA < b{n}\nlast" for n in (0, 1, 2, 9)]


def test_the_host_template_is_cut_where_no_element_tells(spark):
    rows = [(n, f"http://b.example:80/{n}", PLAIN.format(n=n)) for n in range(6)]
    assert [t for *_, t in texts(spark, rows)] == [f"Story {n} begins\nand ends {n}." for n in range(6)]


def test_class_words_on_what_holds_the_article(spark):
    comments = '<div id="comments"><article class="comment"><p>Nice!</p></article></div>'
    rows = [(1, None, f'<body class="has-sidebar"><article class="post has-comments"><p>Story</p></article>{comments}</body>'),
            (2, None, f'<main class="search"><div class="with-sidebar"><article><p>Story</p><p class="share">Share</p></article></div>{comments}</main>')]
    rows += [(n, "http://d.example/", f'<div class="top"><p>Welcome</p></div><div class="has-sidebar"><p>Story {n}</p><p>The end</p></div>') for n in range(3, 9)]
    assert [t for *_, t in texts(spark, rows)] == ["Story", "Story"] + [f"Story {n}" for n in range(3, 9)]


def test_pages_filled_from_templates_give_back_what_was_filled_in(spark):
    rng = random.Random(5)
    frames = [  # the second is used on few of its host's pages, the third frames articles from within
        ("<div class='top'><p>Welcome</p></div><div class='text'>{}</div><div class='low'><p>All rights reserved</p></div>", 20),
        ("<div class='shop'><p>Prices include taxes</p><section>{}</section><p>Sold by us</p></div>", 6),
        ("<article class='news'><p>From our desk</p>{}<div class='more'><p>Follow the desk</p></div></article>", 9)]
    rows, want = [], []
    for frame, pages in frames:
        for _ in range(pages):
            story = [f"{rng.getrandbits(40)} said so" for _ in range(rng.randint(1, 9))]
            story.insert(rng.randint(0, len(story)), rng.choice(["A line of many stories", "Another such line"]))
            rows.append((len(rows), "https://f.example/", f"<body>{frame.format(''.join(f'<p>{x}</p>' for x in story))}</body>"))
            want.append("\n".join(story))
    assert [t for *_, t in texts(spark, rows)] == want


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div><p>The only story</p><p>of this site</p></div></body>"
    assert {t for *_, t in texts(spark, [(n, "https://g.example/", page) for n in range(20)])} == {"The only story\nof this site"}


def test_a_story_beside_a_teaser_and_class_names_that_only_sound_like_side_matter():
    story = "<div><p>A long story about many things.</p><p>It has an end.</p></div>"
    assert main_of(f"<body>{story}<article><p>Read this too</p></article></body>", {}) == "A long story about many things.\nIt has an end."
    page = """<form><article><header><h1>Title</h1></header><p class="social-history">Once</p><p class="share-price">Up</p>
        <ul class="comment-list"><li>Nice!</ul><div id="ad-12">Buy</div></article></form>"""
    assert main_of(page, {}) == "Title\nOnce\nUp"


def test_deep_nesting_takes_time_and_memory_in_proportion():
    assert main_of("<div>" * 200_000 + "deep" + "</p></section>" * 200_000, {}) == "deep"


def test_odd_pages(spark):
    rows = [(1, "http://c.example/", None), (2, "not a url", ""), (3, None, "just text < 5 & \n more"), (3, None, "just text < 5 & \n more"),
            (4, "http://c.example/", "<p class=\"open>broken</p> text"), (5, "http://c.example/", "<script>x"), (6, "http://c.example/", "<div>" * 3000 + "deep")]
    got = texts(spark, rows)
    assert [t for *_, t in got] == ["", "", "just text < 5 & more", "just text < 5 & more", "broken\ntext", "", "deep"]


def test_empty_table(spark):
    assert texts(spark, []) == []
