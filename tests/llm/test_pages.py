"""Page text and URL verdicts on pages made up for the tests."""

from pyspark.sql import functions as F

import itertools
import random
import time

from storelens.llm import page_text, url_filter

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class=x>
<header>Shop</header><nav><ul><li>Home</ul></nav><div class="cookie-notice">Cookies!</div>{}
<div id="comments"><p>First!</p></div><form>Mail <input></form><footer>&copy; all</footer></body></html>"""


def test_article_without_its_surroundings():
    article = "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<p>x < y<aside>advert</aside></article>"
    assert page_text.main_text(PAGE.format(article), set(), None) == "A & B\nOne two three four\nx < y"
    assert page_text.main_text(PAGE.format("<div><p>Only</p></div>"), set(), None) == "Only"
    assert page_text.main_text("", set(), None) == ""


def test_names_do_not_hide_the_article():
    story = "<p>A story of many words, told at length</p>"
    for page in (
        "<body class='right-sidebar'><article>{}</article></body>",
        "<article class='post comment-open'>{}</article>",
        "<div style='overflow:hidden' aria-hidden=false><article>{}</article></div>",
        "<form id=page><div>{}</div><div class=sidebar>More</div></form>",
        "<div class='content with-sidebar'>{}</div><div class=related>More</div>",
    ):
        assert page_text.main_text(page.format(story), set(), None) == "A story of many words, told at length"
    assert page_text.main_text(f"<article hidden>{story}</article><p>Seen</p>", set(), None) == "Seen"
    assert page_text.main_text(f"<p>A short note</p><div id=comments>{story}</div>", set(), None) == "A short note"


def test_host_template_text_is_left_out(spark):
    body = "<div class=body><p>Story {0} of many words, {0}</p><p>Read on, dear reader</p></div>"
    rows = [(i, f"http://a.org/{i}", PAGE.format(body.format(i))) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.org", PAGE.format(body.format(5)))]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 of many words, 3" and got[20] == ""
    assert got[21] == "Story 5 of many words, 5\nRead on, dear reader"  # one page shows no template
    assert len(got) == len(rows)


def test_copied_articles_are_no_template(spark):
    plain = PAGE.format("<div class=body><p>A story of many words</p><p>and its end</p></div>")
    marked = "<article><p>Story {}</p><p>Said in every article</p></article>"
    rows = [(i, f"http://copies.org/{i}", plain) for i in range(12)]
    rows += [(100 + i, f"http://marked.org/{i}", PAGE.format(marked.format(i))) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(12)} == {"A story of many words\nand its end"}
    assert got[103] == "Story 3\nSaid in every article"


def test_urls(spark):
    urls = {
        1: ("HTTP://A.Example.ORG/es/x?q", "a.example.org", "/es/x", "example.org/es/", "block"),
        2: ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        4: ("http://b.com/fr/1://z", "b.com", "/fr/1://z", "com/fr/", "allow"),
        5: (None, "", "", None, "allow"),
        6: ("no host", "", "", None, "allow"),
        7: ("http://c.org?x", "c.org", "", None, None),
    }
    pages = spark.createDataFrame([(k, v[0]) for k, v in urls.items()], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for k, (_, host, path, rule, verdict) in urls.items():
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert got[k].verdict == (verdict or got[k].verdict)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_judge_urls_without_a_curated_one(spark):
    rows = [(i, f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(200)] + [(900, "http://k.net/de/7"), (901, "http://k.net/fr/7")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[900].rule, got[900].verdict, got[901].verdict) == (None, "block", "allow")


def test_page_operators_take_clashing_columns(spark):
    names = ("host", "path", "rule", "verdict", "text", "n_chars", "template", "class", "tokens", "token", "items", "rules", "label", "size", "n", "slots", "pages", "block", "hash", "id", "key")
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", PAGE.format(f"<p>Story {i}</p>")) for i in range(12)], "page_id long, url string, html string")
    crowded = pages.select("*", *[F.lit("own").alias(c) for c in names])
    for operator, result in ((page_text.extract_main_text, "text"), (url_filter.judge_urls, "verdict")):
        plain, found = [sorted(map(tuple, operator(p).select("page_id", result).collect())) for p in (pages, crowded)]
        assert plain == found and len(found) == 12


def test_mined_rules_equal_brute_force(spark):
    draw = random.Random(2)
    shared = [f"path:w{i}" for i in range(30)]
    rows = [({f"path:{draw.choice('abcde')}" for _ in range(3)} | ({*shared} if i % 3 else set()), draw.choice(["allow", "block", "block"])) for i in range(60)]
    labelled = spark.createDataFrame([(sorted(tokens), verdict) for tokens, verdict in rows], "tokens array<string>, verdict string")
    got = {}
    for rule in url_filter.mine_rules(labelled, 0.1, 0.6).collect():
        for tokens in itertools.product(*rule.antecedent):
            got[frozenset(tokens), rule.verdict] = (round(rule.confidence, 9), round(rule.support, 9))
    expected = {}
    for n in (1, 2, 3):
        for tokens in itertools.combinations([f"path:{c}" for c in "abcde"] + shared, n):
            fitting = [verdict for own, verdict in rows if own.issuperset(tokens)]
            for verdict in ("allow", "block"):
                both = fitting.count(verdict)
                # Several tokens of one group say no more than one of them.
                if both >= 6 and both >= 0.6 * len(fitting) and len({*tokens} & {*shared}) < 2:
                    expected[frozenset(tokens), verdict] = (round(both / len(fitting), 9), round(both / 60, 9))
    assert got == expected and len(got) > 40


def test_rules_of_long_shared_paths_are_found_fast(spark):
    long = "/".join(f"word{chr(97 + i)}" for i in range(25))
    rows = [(i, f"http://x{i}.com/de/{long}/{i}") for i in range(100)] + [(100 + i, f"http://y{i}.com/fr/news") for i in range(100)]
    rows += [(500, f"http://new.net/{long}"), (501, "http://new.net/wordc"), (502, "http://new.net/news")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(got[i].rule, got[i].verdict) for i in (500, 501, 502)] == [(None, "block"), (None, "block"), (None, "allow")]


def test_comments_longer_than_the_article_stay_out(spark):
    comments = "".join(f'<article class="comment"><p>Reader {i} has a long opinion on this short text.</p></article>' for i in range(20))
    html = [f'<body><article><p>Short.</p></article><div id="comments">{comments}</div></body>', '<article><p>a</p><svg class="i"/><p>b</p></article>']
    pages = spark.createDataFrame([(i, "http://a.org/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()} == {0: "Short.", 1: "a\nb"}


def test_unclosed_quotes_and_tags_take_no_longer_than_others():
    for piece in ('<a title="x ', "<a title='x ", """<a ">" ' """, '<a ">"', "<svg '", "<div class=\"a' "):
        began = time.monotonic()
        page_text.main_text("<article><p>Story</p></article>" + piece * (1_000_000 // len(piece)), set(), None)
        assert time.monotonic() - began < 20
    assert page_text.main_text("<p>a > b</p><p>The end<a href='x", set(), None) == "a > b\nThe end"
    assert page_text.main_text("<p>1 < 2", set(), None) == "1 < 2"
    assert page_text.main_text('<p title="a > b">c</p>', set(), None) == "c"
