import itertools
import random

import pytest

from tillroll.llm.main_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="comments-open">
<header><a href=/>Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- ad 1 > --><div class="ad">Buy this great thing now.</div>
<div id="cookie-notice">We use cookies.</div>
<article><header><h1>A&amp;B  title</h1></header><p><b>First   line &eacute;t&#233;.<br><p>Second
line with <a href="x>y">a link</a>.</p><aside>See also</aside><ul><li>one<li>two</ul><form><label>Mail</label><input value="x"></form>
<p>Go.</p><section class="comments"><p>Nice article, I liked it a lot. Thank you for it!</p></section></article>
<div class="sidebar"><p>More stories you may like to read on this site.</p></div><footer>&copy; site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A&B title\nFirst line été.\nSecond line with a link.\none\ntwo\nGo."


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="elementor-widget"', 'form id="aspnetForm"', 'form class="search"><div id="widget"'])
def test_wrappers_of_the_whole_page_keep_its_text(wrapper):
    ends = "".join(f"</{w}>" for w in ("div", "form") if w in wrapper)
    around = f"<body><{wrapper}><nav><a href=/>Home</a></nav>%s<div class=sidebar><p>More stories you may like to read.</p></div>{ends}"
    text = "<header><h1>Title of it</h1></header>" + "<p>A sentence that belongs to the article.</p>" * 3
    comments = "<section class=comments><article><p>" + "I liked this article very much. " * 20 + "</p></article></section>"
    whole = "\n".join(["Title of it"] + ["A sentence that belongs to the article."] * 3)
    assert main_text(around % f"<article>{text}</article>{comments}") == whole
    assert main_text(around % f"<main>{text}</main>{comments}") == whole
    assert main_text(around % text.replace("header>", "div>")) == whole


def test_asides_stay_out_though_they_hold_articles_or_most_text():
    post = "<div><p>A short post, but all that this page is about. It has two sentences.</p></div>"
    teaser = "<div class=related><article><p>Read this one too.</p></article></div>"
    comments = "<div class=comments>" + "<p>I liked this post very much.</p>" * 12 + "</div>"
    assert main_text(f"<article>{post}</article>" + comments * 20) == main_text(post)
    assert main_text(post + teaser + comments) == "A short post, but all that this page is about. It has two sentences."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<body><div><h2>Opening hours</h2></div><div>Nine to five</div><div><a href=/>Home</a></div></body>", "Opening hours\nNine to five"),
        ("<article><section class='search-algorithms'><p>Binary search.</p></section><section id=notice-board><p>On the board.</p></section></article>", "Binary search.\nOn the board."),
        ("<article><p>Some words.</p><div class=cookieBanner><p>We use cookies.</p></div><div id=userComments><p>So true.</p></div></article>", "Some words."),
        ("<article><p>Some words.</p><div class='comment-list'><p>So true.</p></div><div class='x related-posts'><p>More.</p></div></article>", "Some words."),
        ("<article><p>Some <span class=ad>cheap shoes</span> words.</p></article>", "Some words."),
        ("<article><p>Some <span style='display: none'>a <span>b</span> c</span>words.</p></article>", "Some words."),
        ("<article><p>Some <span hidden>a <b>b</b> <span>c</span> d</span>words, <a class=x href=y>linked</a> too.</p></article>", "Some words, linked too."),
        ("<article><pre><code>x = 1 <span class=comment># one</span></code></pre></article>", "x = 1 # one"),
    ],
)
def test_short_pages_names_and_elements_within_lines(html, text):
    assert main_text(html) == text


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        odds = [rng.randint(-6, 6) / 2 for _ in range(n)]
        ties = [(i, j, rng.randint(0, 4) / 2) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5]
        cost = lambda kept: sum(max(o, 0) if not k else max(-o, 0) for o, k in zip(odds, kept, strict=True)) + sum(w for a, b, w in ties if kept[a] != kept[b])
        assert cost(minimum_cut(odds, ties)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_odd_pages(spark):
    long = "<article>" + "<p>Some words here.</p>" * 3000 + "</article>"
    rows = [(1, None, None, 1), (2, "u", "", 1), (3, "u", "<nav>x</nav>", 1), (4, "u", "<p>unclosed <b>text", 1), (5, "u", long, 1), (6, "u", "<" * 50 + "</div></p>", 1)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert [got[i].text for i in (1, 2, 3, 4)] == ["", "", "", "unclosed text"]
    assert got[5].text.count("\n") == 2999 and got[5].n_chars == len(got[5].text)
    assert len(got) == 6
