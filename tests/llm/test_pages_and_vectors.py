"""Page extraction and vector search on rows made up for the tests."""

import numpy as np
import pytest

from demandlens.llm.html_text import extract_text, main_text
from demandlens.llm.topk_search import nearest


def test_pages_follow_their_hosts_path(spark):
    story = "<h1>Title &amp; more</h1><p>First  part,\n with <a href='#'>link</a><br>break.<p>Second <b>part"
    around = "<nav><a href='/'>Home</a></nav><div class='post-{0}'>{1}</div><div class='comments'><p>I disagree</p></div><footer>f</footer>"
    pages = [around.format(i, story) for i in range(3)] + [None, "", "<script>x</script>", "<p>loose</p>"]
    rows = spark.createDataFrame([(i, "http://a.example/x", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(rows).collect()}
    text = "Title & more\nFirst part, with link break.\nSecond part"
    assert got == {0: text, 1: text, 2: text, 3: "", 4: "", 5: "", 6: "loose"}


def test_text_beside_a_nested_body_is_kept(spark):
    body = "".join(f"<p>Sentence {{0}}-{k} of a long article body.</p>" for k in range(30))
    page = (
        "<body><div class='top'><a href='/'>Home</a> <a href='/all'>All stories</a></div><article><h1>Headline {0}</h1><p>Lead of story {0}.</p>"
        "<div class='wrap'><div class='inner'><div class='entry-content'>" + body + "</div></div></div></article><div class='end'>All rights reserved.</div></body>"
    )
    rows = [(i, "http://b.example/x", page.format(i)) for i in range(4)] + [(9, "http://b.example/y", page.format(9).replace("article", "section"))]
    got = {r.page_id: r.text.split("\n") for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i] == [f"Headline {i}", f"Lead of story {i}.", *(f"Sentence {i}-{k} of a long article body." for k in range(30))]
    assert got[9][:2] == ["Headline 9", "Lead of story 9."]


@pytest.mark.parametrize("name", ["site has-sidebar", "no-comments", "search-engine-news", "widget page"])
def test_names_do_not_hide_whole_articles(name):
    story = "<header><h1>Headline</h1></header>" + "".join(f"<p>Sentence {k} of the article.</p>" for k in range(9))
    page = f"<body><div class='{name}'><article>{story}</article><div class='sidebar'><p>Beside</p></div><div id='comments'><p>So true</p></div></div></body>"
    assert main_text(page, None).split("\n") == ["Headline", *(f"Sentence {k} of the article." for k in range(9))]


def test_comments_stay_out_however_long():
    page = "<article><p>A short story.</p></article><div class='comments'>" + "<p>I have a lot to say.</p>" * 50 + "</div>"
    assert main_text(page, None) == "A short story."


def test_nearest_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(np.float32(x)) for x in rng.normal(size=12)] for _ in range(300)]
    vectors[7] = vectors[8] = vectors[100]
    rows = [*enumerate(vectors), (300, None), (301, [float("nan")] * 12), (302, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 100 = 0"), 5).collect()
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [(i, scores[i]) for i in want]
    assert {r.query_id for r in got} == {0, 100, 200}
    assert nearest(table, table.limit(0)).count() == 0
