import random
import re
import time

from vidmart.llm.html_text import Page, main_texts

# all pages here are made up
CASES = {
    "<p>a &amp; b&nbsp;\n c<br>d<p>e<b>f</b>": "a & b c d\n\nef",
    "<html><head><title>t</title></head><body><nav>n</nav><article><header><h1>H</h1></header><p>x</p>"
    "<div class='share-bar'>s</div><section id=comments><p>c</p></section></article><footer>f</footer>tail": "H\n\nx\n\ntail",
    "<main><ul><li>one<li>two<ul><li>deep</ul></ul><table><tr><td>1<td>2</table></main>": "one\n\ntwo\n\ndeep\n\n1\n\n2",
    "<script>var a='<p>no</p>'</script><style>p{}</style><!-- no --><form>f</form>text &lt;b&gt;": "text <b>",
    "": "", "<": "<", "</p></div>a<div>": "a",
}


def test_blocks_of_single_pages(spark):
    rows = [(i, "http://one.example/", html) for i, html in enumerate(CASES)] + [(99, None, None)]
    got = {r["page_id"]: r["text"] for r in main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string"), min_pages=99).collect()}
    assert got == {**dict(enumerate(CASES.values())), 99: ""}


def test_subtrees_on_many_pages_of_a_host_are_removed(spark):
    page = "<div class=x1><p>all rights</p></div><div><p>story {}</p><p>quote</p></div>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)]
    rows += [(10 + i, f"https://b.example/{i}", page.format(0)) for i in range(6)]  # copies of one page
    rows += [(20 + i, f"https://c.example/{i}", f"<article><p>{i}</p><p>quote</p></article>") for i in range(6)]
    got = {r["page_id"]: r["text"] for r in main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "story 3"
    assert got[12] == "all rights\n\nstory 0\n\nquote"
    assert got[23] == "3\n\nquote"


def texts_of(spark, pages):
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_template_inside_articles_goes_but_quotes_stay_on_large_hosts(spark):
    quote = "<p>quote</p>"
    pages = [f"<article><p>story {i}</p>{quote * (i < 12)}<div class=x1>read our terms</div></article>" for i in range(60)]
    assert texts_of(spark, pages) == [f"story {i}" + "\n\nquote" * (i < 12) for i in range(60)]
    pages = [f"<div><p>story {i}</p>{quote * (i < 12)}</div><div>all rights</div>" for i in range(60)]
    assert texts_of(spark, pages) == [f"story {i}" + "\n\nquote" * (i < 12) for i in range(60)]


def test_text_beside_an_article_stays_whatever_its_length(spark):
    for size in (1, 190, 210, 3000):
        text = "word " * size
        assert texts_of(spark, [f"<article><p>{'story ' * 400}</p></article><div><p>{text}</p></div>"]) == [
            f"{'story ' * 400}".strip() + "\n\n" + text.strip()]


def test_counting_equals_brute_force(spark):
    # made-up pages of nested boxes: a box whose whole markup stands on half of the host's pages goes
    rng = random.Random(6)
    boxes = ["<div><p>a</p></div>", "<p>b</p>", "<div><p>b</p><p>c</p></div>", "<nav>menu</nav>", "<ul><li>d</ul>"]
    pages = [rng.sample(boxes, rng.randint(0, 4)) + [f"<p>own {i}</p>"] for i in range(40)]
    wanted = []
    for page in pages:
        def common(*parts):
            return sum(any(part in box for box in other for part in parts) for other in pages) >= 20
        kept = []
        for box in page:
            for text, markup in re.findall("(<(?:p|li|nav)>([^<]*))", box):
                inner = f"<p>{markup}</p>"
                if "menu" != markup and not common(box) and not common(inner if inner in box else box):
                    kept.append(markup)
        wanted.append("\n\n".join(kept))
    rows = [(i, f"https://a.example/{i}", "".join(p)) for i, p in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), min_share=0.5)
    assert [r["text"] for r in found.orderBy("page_id").collect()] == wanted


def test_long_pages_of_unclosed_elements_take_time_in_proportion():
    began = time.perf_counter()
    page = Page("<div>x" * 60_000 + "</p></section>" * 60_000)
    assert len(page.blocks) == len(page.subtrees) == 60_000
    assert Page("<div>" * 3000 + "x").blocks == ["x"]
    assert time.perf_counter() - began < 60
