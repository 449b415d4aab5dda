"""Tests for HTML main text extraction. All hosts and pages, even malformed ones, are synthetic."""

import html
import re
import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from studylog.llm.html_extraction import (
    extract_main_text,
    html_extraction_query,
    find_consensus_paths,
)
from studylog.llm.page_outline import OutlineParser
from tests.llm.support import assert_rows, physical_plan, make_text, read_stored_rows

SCHEMA = "page_id long, url string, html string"
MENU = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a><li><a href=/c>Three</a></ul>"


def own_text(markup):
    outline = OutlineParser(markup)
    container = outline.best_container()
    return outline.text_of(outline.containers_at(container.path())) if container else ""


def make_article_page(page_id, n_words, n_noise_words):
    """Build a page whose tag and class names do not distinguish the article from boilerplate."""
    return (
        f"<div class='wrap p{page_id}'>{MENU}<div class='x'><p>{make_text(page_id, n_words)}</div>"
        f"<div class='y'><p>{make_text(-page_id, n_noise_words)}</div></div>"
    )


def test_sample_extraction_matches_article_elements(spark, sample_dir):
    def article_text(markup):
        body = re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            re.sub(r"</?b>|<br>", "", block)
            for block in re.split(r"</?(?:p|h1)>", body)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_stored_rows(sample_dir, "pages", ("page_id", "url", "html"))
    expected = [
        (*page, article_text(markup), len(article_text(markup)))
        for *page, markup in pages
    ]
    extracted = html_extraction_query(spark, sample_dir)
    assert_rows(extracted.select("page_id", "url", "text", "n_chars"), expected)
    assert physical_plan(extracted).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain  text\n only", "plain text only"),
        ("<p>a &amp;lt; b &#233;&#x1F600;&nbsp;&copy</p>", "a &lt; b é😀 ©"),
        ("<p>un<b>bro</b>ken<br>line<p>next<hr>last", "unbroken line\nnext\nlast"),
        ("<P TITLE='a > b'>1 < 2<!-- <p>no --></P>", "1 < 2"),
        (
            "<script>s='</p><p>no'</script><style>p{}</style><p>yes<script>cut off",
            "yes",
        ),
        ("<table><tr><td>one<td>two<tr><td>six</table>", "one\ntwo\nsix"),
        (
            f"<div><p>see <a href=x>this</a><p><a href=y>that</a></p>{MENU}</div>",
            "see this\nthat",
        ),
        (
            "<article><header><h1>Title</h1>by me</header><p>body</article>",
            "Title\nbody",
        ),
        (
            "<article><section><p>a long part</section><section>b</section>",
            "a long part\nb",
        ),
        ("<form><div class=sidebar-layout><main><p>kept</main></div></form>", "kept"),
        (
            "<div class='post has-comments'><h2 id=cookies>Baking</h2>how</div>",
            "Baking\nhow",
        ),
        ("<b><div><p><a name=top>one</b> two</div>", "one two"),
        ("<aside><article><h1>A long teaser</h1></article></aside><p>text", "text"),
        (
            "<article><h1>T</h1><div class=comments><article><h1>Re</h1>no</article></div>",
            "T",
        ),
        ("<p>a<span hidden>b</span><i style='display: none'>c</i><svg/>d", "ad"),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        pytest.param(f"<p>&#{'9' * 5000};&#000000000065;", "�A", id="endless number"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert own_text(markup) == text


def test_removes_boilerplate_inside_and_outside_article():
    noise = make_text("noise", 80)
    tags = "".join(
        f"<{tag}><p>{noise}</{tag}>" for tag in "header nav aside form footer".split()
    )
    attrs = [
        "class=ad",
        "id=cookieNotice",
        "class='box comment-list'",
        "role=navigation",
    ]
    boilerplate = tags + "".join(
        f"<div {attr}><article>{noise}</article></div>" for attr in attrs
    )
    page = f"{boilerplate}<div class=story><p>first</p>{boilerplate}<p>second</p></div>{boilerplate}"
    assert own_text(page) == "first\nsecond"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b><p>", "<a x='", "<!--", "</i>", "<main>", "<"]
)
def test_parses_long_and_deeply_nested_markup(opening):
    assert own_text(f"<p>start</p>{opening * 100_000}").startswith("start")
    assert own_text("<div>" * 50_000 + "end") == "end"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(re.split(" ", "< </ > /> a p td h1 article nav main ' = &# x"))
    )
)
def test_arbitrary_markup_yields_normalised_text(parts):
    assert all(
        line == " ".join(line.split()) for line in own_text("".join(parts)).split("\n")
    )


def test_pickled_parser_runs_without_package_installed():
    code = "import pickle, sys; sys.modules['studylog'] = None;"
    code += "pickle.load(sys.stdin.buffer)('<p class=a>text').best_container().path()"
    subprocess.run(
        [sys.executable, "-c", code], input=cloudpickle.dumps(OutlineParser), check=True
    )


def test_host_consensus_overrides_page_heuristic(spark):
    outlier_page = make_article_page(9, 10, 300)
    rows = [
        (n, f"https://Big.example/{n}", make_article_page(n, 200, 10))
        for n in range(1, 6)
    ]
    rows += [(9, "http://user@big.example:80/9", outlier_page)] * 20
    rows += [
        (10, "http://lone.example/", outlier_page),
        (11, "//big.example", "<p>other template"),
    ]
    extracted = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    actual = {row.page_id: (row.text, row.by_consensus) for row in extracted}
    assert len(extracted) == len(rows)
    assert actual[9] == (make_text(9, 10), True)
    assert actual[10] == (make_text(-9, 300), False)
    assert actual[11] == ("other template", False)


def test_consensus_paths_are_ranked_by_votes_then_name(spark):
    classes = ["b"] * 3 + ["a"] * 3 + ["c"] * 9 + ["d"] * 2 + ["e"]
    rows = [
        (n, f"http://h.example/{n}", f"<div class={c}>text")
        for n, c in enumerate(classes)
    ]
    consensus_paths = find_consensus_paths(
        spark.createDataFrame(rows, SCHEMA)
    ).collect()
    assert consensus_paths == [
        ("h.example", ["body/div.c", "body/div.a", "body/div.b"], [])
    ]


def test_removes_notice_repeated_in_most_articles_of_a_host(spark):
    notice = "Please support our work."
    closing = "The end."

    def make_page(title, body, callout):
        return (
            f"<article><h1>{title}</h1><div class=k><p>{callout}</div><h2 class=s>Method</h2>"
            f"<p class=t>{body}<p>{closing}</article>"
        )

    def to_text(title, body, callout):
        return "\n".join(filter(None, [title, callout, "Method", body, closing]))

    articles = [(f"Story {n}", make_text(n, 40)) for n in range(10)]
    # Each case is (host, article, callout text, whether to keep the callout).
    cases = [("usual", article, notice, False) for article in articles[:8]]
    cases += [("usual", articles[8], "A remark of its own.", True)]
    cases += [("usual", ("Short", "Hi."), notice, False)]
    cases += [("small", article, notice, True) for article in articles[:4]]
    cases += [("versions", ("One title", body), notice, True) for _, body in articles]
    cases += [
        ("reprints", (title, make_text(0, 40)), title, True) for title, _ in articles
    ]
    cases += [
        ("half", a, notice if n % 2 else a[0], True) for n, a in enumerate(articles)
    ]
    rows = [
        (n, f"http://{host}.example/{n}", make_page(*article, callout))
        for n, (host, article, callout, _) in enumerate(cases)
    ]
    expected = list(
        enumerate(
            to_text(*article, callout * keep) for _, article, callout, keep in cases
        )
    )
    extracted = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert_rows(extracted.select("page_id", "text"), expected)


def test_handles_nulls_empty_input_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, None, "<p>é😀"),
        (3, "no url at all", None),
    ]
    colliding_columns = dict.fromkeys(
        ["host", "path", "paths", "page", "text", "n_chars"], F.lit("x")
    )
    pages = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)
    expected = [
        (None, "", 0, "x"),
        (1, "", 0, "x"),
        (2, "é😀", 2, "x"),
        (3, "", 0, "x"),
    ]
    assert_rows(
        extract_main_text(pages).select("page_id", "text", "n_chars", "paths"), expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
