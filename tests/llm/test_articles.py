"""Article extraction on made-up pages."""

from shoplake.llm.articles import extract_articles

PAGE = """<!DOCTYPE html><html><head><title>Shop</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home {i}</a></ul></nav><div class="cookie-notice">We use cookies {i}</div>
<article><h1>Title&nbsp;{i} &amp; more</h1><div class="meta">Read
this next</div><p>First <b>bo</b>ld {i}<br>line {i}<p>Second {i}
  part</article><section id="comments"><article>Nice {i}!</article></section><footer>&copy; {i}"""


def extracted(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, texts long")
    return {r.page_id: r.text for r in extract_articles(pages, **options).collect()}


def test_template_texts_and_outer_parts_go(spark):
    rows = [(i, f"https://Shop.example.com/{i}", PAGE.replace("{i}", str(i)), "x", 1) for i in range(12)]
    got = extracted(spark, rows)
    assert got == {i: f"Title {i} & more First bold {i} line {i} Second {i} part" for i in range(12)}


def test_texts_stay_where_few_articles_share_them(spark):
    rows = [(i, "https://shop.example.com/a", PAGE.replace("{i}", str(i)), None, None) for i in range(3)]
    assert extracted(spark, rows)[2] == "Title 2 & more Read this next First bold 2 line 2 Second 2 part"
    # Twenty copies of one article are no template.
    same = [(i, "https://shop.example.com/a", PAGE.replace("{i}", "7"), None, None) for i in range(20)]
    assert set(extracted(spark, same).values()) == {"Title 7 & more Read this next First bold 7 line 7 Second 7 part"}


def test_odd_pages(spark):
    rows = [
        (1, None, "<p>No article, no host", None, None),
        (2, "not a url", None, None, None),
        (3, "https://a.example.com", "", None, None),
        (4, "https://a.example.com", "plain &lt;text&gt; &am", None, None),
        (5, "https://a.example.com", '<div class="ad">Buy<article>Kept<p>whole</article>', None, None),
        (6, "https://a.example.com", "<main><header>Above</header><aside>x</aside>In<form>y</form></main>Out", None, None),
        (None, "https://a.example.com", "<script>unclosed", None, None),
    ]
    assert extracted(spark, rows) == {
        1: "No article, no host", 2: "", 3: "", 4: "plain <text> &am", 5: "Kept whole", 6: "Above In", None: "",
    }
    assert extracted(spark, []) == {}
