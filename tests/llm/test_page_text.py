import pytest

from reelhouse.llm.page_text import extract_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header>Site</header><nav><ul><li><a href="/">Home<li>About</ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article><h1>Head &amp; line</h1><p><b>First
   part,<br>second.<br><p>A&nbsp;B &lt;tag&gt; <a title="x>y">link</a>ed</p><form><input>Mail</form>
<table><tr><td>1<td>2</table></article><section class="comments"><p>Nice!</p></section><footer>&copy; x</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Head & line\nFirst part, second.\nA B <tag> linked\n1\n2"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("plain   text", "plain text"), ("<p>a<p>b", "a\nb"), ("</div></p>a</b>", "a"), ("a < b", "a < b"),
        ("<nav>menu<article>kept</article>", "kept"), ("<p>cut off <a hre", "cut off"), ("<script>x", ""), ("<P>A</P>\n<DIV>B</DIV>", "A\nB"),
        ("<p>it's</p><p class='x>quote</p><p>next</p>", "it's\nquote\nnext"), ("<div>" * 3000 + "deep", "deep"), ("<body>" + "word " * 50000, ("word " * 50000).strip()),
    ],
)
def test_odd_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["{}", "<article>{}</article>", "<article><p>Other</p></article><article>{}</article>"])
@pytest.mark.parametrize("name", ["content with-sidebar", "entry no-comments", "has-header-image", "page widget"])
def test_wrappers_named_after_boilerplate_keep_the_article(page, name):
    """Names of missing or neighbouring parts do not count, nor does any name of an element with most of the text."""
    body = f"<div class='{name}'><p>A story that is told in full</p><p>and goes on</p><div class='share'>Share</div></div>"
    text = main_text(page.format(body + "<div class='casino-ads'>Play</div>"))
    assert text.removeprefix("Other\n") == "A story that is told in full\nand goes on"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body><form action='/'><nav>Menu</nav><h1>Head</h1><p>The whole page stands in a form</p></form></body>", "Head\nThe whole page stands in a form"),
        ("<article><form><p>So does this article</p></form></article>", "So does this article"),
        ("<p>A story that is told in full</p><form><label>Your name</label><input>Send it</form>", "A story that is told in full"),
        ("<form><label>Name</label><input><label>Password</label><input><button>Log in</button></form>", ""),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be</p>", "Let x=2 be"),
        ("<p>One <script>track()</script>line</p>", "One line"),
        ("<header>Site</header><article><header><h1>Headline</h1></header><p>Story</p></article>", "Headline\nStory"),
    ],
)
def test_forms_formulas_and_article_headers_keep_their_text(page, text):
    assert main_text(page) == text


def test_site_templates_are_removed_where_they_recur(spark):
    """Unmarked menus and sign-offs go once they recur on a host; an article published twice stays."""
    def page(i):
        return f"<div>Home | News</div><div><p>Story number {'one two three four five'.split()[i % 5]} {i} is long enough</p></div><div>All rights reserved</div>"

    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(12)] + [(50, "http://b.org/1", page(1)), (51, None, None)]
    rows += [(60 + i, f"http://c.org/{i}", "<article><p>Same story</p><p>Signed</p></article>") for i in range(9)] + [(60, "http://c.org/0", "x")]
    got = [(r.page_id, r.text, r.n_chars) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    texts = {i: t for i, t, _ in got if i < 60}
    assert texts[3] == "Story number four 3 is long enough"
    assert texts[50] == "Home | News\nStory number two 1 is long enough\nAll rights reserved"
    assert texts[51] == "" and all(n == len(t) for _, t, n in got)
    assert sorted(t for i, t, _ in got if i >= 60) == ["Same story\nSigned"] * 9 + ["x"]
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def texts_of(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    return [r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_paragraphs(spark):
    """Exact copies, and copies that differ in a date, on a host with other pages."""
    story = "<div><p>First part of it</p><p>Second part of it</p><p>Third part of it</p></div>"
    same = [(f"http://a.org/{i}", story) for i in range(6)] + [(f"http://a.org/x{i}", f"<p>Page {i}</p>") for i in range(20)]
    dated = [(f"http://b.org/{i}", f"{story}<p>{i} May</p>") for i in range(6)]
    got = texts_of(spark, same + dated)
    want = "First part of it\nSecond part of it\nThird part of it"
    assert got[:6] == [want] * 6 and got[26:] == [f"{want}\n{i} May" for i in range(6)]


def test_a_section_menu_goes_on_a_host_of_any_size(spark):
    """Six pages share a menu, among ten or among hundreds; a short line that six pages share is no template."""
    menu = "<div>Football | Tennis | Golf</div>"
    section = [f"{menu}<p>The match number {i} was played to its end today</p><p>Read on</p>" for i in range(6)]
    for host_pages in (10, 300):
        pages = section + [f"<p>Other page {i}</p>" for i in range(host_pages - 6)]
        got = texts_of(spark, [(f"http://a.org/{i}", p) for i, p in enumerate(pages)])
        assert [t.split("\n")[0] for t in got[:6]] == [f"The match number {i} was played to its end today" for i in range(6)]
    assert got[0].endswith("\nRead on")


def test_notices_inside_articles_go_when_most_pages_have_them(spark):
    """A quotation that a third of the articles share stays, and so do words within a line."""
    quote = "<blockquote>To be or not to be, that is the question</blockquote>"
    pages = [
        f"<article><p>The story number {i} is told <b>here</b> in full</p>{quote if i < 6 else ''}<div>Sent from our newsroom</div></article>"
        for i in range(18)
    ]
    got = texts_of(spark, [(f"http://a.org/{i}", p) for i, p in enumerate(pages)])
    assert got[0] == "The story number 0 is told here in full\nTo be or not to be, that is the question"
    assert got[6:] == [f"The story number {i} is told here in full" for i in range(6, 18)]
