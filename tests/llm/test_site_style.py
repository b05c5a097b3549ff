"""Main text of pages: what pages mark themselves, and what only the site's style tree shows."""

import math
import random
from collections import Counter

import pytest

from tallyspark.llm import site_style


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (None, ""),
        ("", ""),
        ("plain  text &amp; more", "plain text & more"),
        ("<p>one<p>two <b>bo</b>ld\n x<br>y</p>", "one two bold x y"),
        ("<body><header>site</header><article><header><h1>T</h1></header><p>a &lt;b&gt; &#233;</article><p>other", "T a <b> é"),
        ("<nav>m</nav><div class='ad-box'>x</div><div id=comments>y</div><p>text</p><aside>z</aside><form>f</form>", "text"),
        ("<script>var t='<p>no</p>'</script><style>p{}</style><!-- no --><p>yes", "yes"),
        ("<article><p><b>bold<br><p>next</p></article><footer>f</footer>", "bold next"),
        ("<article>real<article class=comment>reader</article></article>", "real"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a b c d"),
        ("<p>cut <a href='x", "cut"),
        ("<div class=has-sidebar><article>the whole story</article><div class=sidebar>more</div></div>", "the whole story"),
        ("<div class=elementor-widget-container><p>the whole story</div><div class=widget>more</div>", "the whole story"),
        ("<form action=page.aspx><div class=ad>buy</div><p>the whole story<form>find</form></form>", "the whole story"),
        ("<p>a story</p><div id=comments><p>much longer words of its readers</div>", "a story"),
        ("<p>the whole long story of the day</p><div class=related><article>a card</article></div>", "the whole long story of the day"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>" * 300 + "<script>var leak=1</script><nav>menu</nav>deep", "deep"),
        ("<article>a card</article><div>the whole long story of the day, told here</div>", "a card the whole long story of the day, told here"),
        ("<div class=ad>an advert with more text than the story</div><article>the whole story</article>", "the whole story"),
        ("<article>a</article><div class=widget><p>the whole long story of the day</div>", "a the whole long story of the day"),
        ("<p>the story</p><p class='share-price'>fell by a tenth</p>", "the story fell by a tenth"),
        ("foo<script>x</script>bar<button>b</button>", "foobar"),
    ],
)
def test_marked_pages(html, want):
    assert site_style.main_text(site_style.parse(html)) == want


def page(i, host="a.example"):
    text = " ".join(f"w{i * k % 97}" for k in range(1, 20))
    body = f"<div><div>Welcome to our site</div><div><h2>Story {i}</h2><p>{text}</p></div><div>All rights <i>reserved</i></div></div>"
    return (i, f"https://{host}/{i}", f"<html><body>{body}</body></html>", f"Story {i} {text}")


def test_unmarked_boilerplate_goes(spark):
    pages = [page(i) for i in range(1, 40)]
    pages += [(100 + i, *pages[0][1:]) for i in range(60)]  # copies of one story don't make it boilerplate
    alone = page(500, "b.example")
    rows = [*pages, alone, (None, None, None, ""), (600, "no url", "<p>x", "x")]
    table = spark.createDataFrame([r[:3] for r in rows], "host long, url string, html string")
    found = site_style.extract_main_text(table).select("row.*", "text").collect()
    want = {(r[0], r[3]) for r in rows} - {(500, alone[3])} | {(500, f"Welcome to our site {alone[3]} All rights reserved")}
    assert {(r.host, r.text) for r in found} == want and len(found) == len(rows)
    assert site_style.extract_main_text(table.limit(0)).collect() == []


def extracted(spark, bodies):
    rows = [(i, f"https://a.example/{i}", f"<body>{b}</body>") for i, b in enumerate(bodies)]
    found = site_style.extract_main_text(spark.createDataFrame(rows, "id long, url string, html string"))
    return [r.text for r in found.orderBy("row.id").collect()]


def story(seed, paragraphs):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(9999)}" for _ in range(30)) for _ in range(paragraphs)]


def test_near_copies_and_long_stories_stay_whole(spark):
    long, other = story(1, 10), story(2, 10)
    copies = [[f"Version {i}", *long] for i in range(10)]
    texts = [*copies, other, *[story(10 + i, 2) for i in range(20)]]
    for tag in ("p", "div"):
        bodies = ["<div>Welcome to our site</div><div>" + "".join(f"<{tag}>{t}</{tag}>" for t in ts) + "</div>" for ts in texts]
        assert extracted(spark, bodies) == [" ".join(ts) for ts in texts]


@pytest.mark.parametrize("others", [0, 180, 900])
def test_a_notice_goes_whatever_the_size_of_the_host(spark, others):
    texts = [story(i, 1)[0] for i in range(20 + others)]
    bodies = [f"<div class=main>{t}</div>" + "<div class=x>Closed on Monday</div>" * (i < 20) for i, t in enumerate(texts)]
    assert extracted(spark, bodies) == texts


def test_importance_equals_a_plain_entropy(spark):
    rng = random.Random(5)
    rows = [(n, int(rng.random() ** 3 * 9)) for n in range(6) for _ in range(rng.randrange(1, 40))]
    found = {r.node: r.importance for r in site_style.importances(spark.createDataFrame(rows, "node long, value long")).collect()}
    for node in {n for n, _ in rows}:
        counts = [*Counter(v for n, v in rows if n == node).values(), 1]
        total = sum(counts)
        assert found[node] == pytest.approx(-sum(c / total * math.log(c / total) for c in counts) / math.log(total))


def test_hosts(spark):
    urls = ["HTTP://User@Www.Example.com:80/x", "https://a.b?x@y", "/path", "", None]
    table = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in table.select(site_style.host_of("u")).collect()] == ["www.example.com", "a.b", None, None, None]
