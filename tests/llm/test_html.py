"""Tests for main text extraction from HTML. All sites are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymill.llm import queries
from daymill.llm.html.extraction import infer_templates, extract_main_text
from daymill.llm.html.outline import parse_outline
from daymill.llm.html.templates import Template, extract_article_text
from daymill.llm.inputs import CORPUS_SCHEMAS, read_corpus
from tests.helpers import to_multiset
from tests.llm.by_hand import prose

LONG_TEXT = prose("long", 100)


def extract_without_template(html: str) -> str:
    return extract_article_text(parse_outline(html), Template())


def article(seed: object, size: int) -> list[str]:
    return [
        prose((seed, "title"), 5),
        *(prose((seed, i), 40) for i in range(1 + size % 4)),
    ]


def blocks_to_html(blocks: list[str]) -> str:
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def unlabelled_site(number: int) -> tuple[str, list[str]]:
    """Build a page with no semantic tags or classes, so boilerplate is detectable only by comparing pages."""
    title, *paragraphs = blocks = article("unlabelled" + str(number), number)
    comment_template = (
        "<div class=r><div class=u>user {}</div><div class=t>{}</div></div>"
    )
    comments = "".join(
        comment_template.format(n, prose((number, n), 50)) for n in range(number % 5)
    )
    return (
        f"<div class=a><h1>The Site</h1>{prose('welcome', 300)}</div><div class=b><h1>{title}</h1><div class=c>"
        f"{''.join(f'<p>{text}</p>' for text in paragraphs)}<div class=d>Enjoyed this? Tell a friend.</div></div>"
        f"<div class=e>{comments}</div></div><div class=f>{prose(number, 8)}</div>"
    ), blocks


def copying_site(number: int) -> tuple[str, list[str]]:
    """Build a page of a site where half the pages duplicate one article and most others share their last line."""
    blocks = (
        article("copy", 2)
        if number % 2
        else article(number, number) + ["A common line."] * (number > 0)
    )
    return (
        f"<nav><a href=/>Home</a></nav><article>{blocks_to_html(blocks)}</article><footer>{number}</footer>",
        blocks,
    )


def mirror_site(number: int) -> tuple[str, list[str]]:
    return (
        f"<!-- {number} --><div>{blocks_to_html(article('mirror', 0))}</div>",
        article("mirror", 0),
    )


def two_layout_site(number: int) -> tuple[str, list[str]]:
    blocks = article(("layout", number), number)
    layouts = [
        "<table><tr><td class=l>{0}<td class=m>{1}</table>",
        "<div id=x>{1}</div><div id=y>{0}</div>",
    ]
    return layouts[number % 2].format(prose(number, 5), blocks_to_html(blocks)), blocks


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (
            "<p>a&amp;b &#233;&#x41; &lt;p&gt;\n\t c<br>d<b>e</b><p>f",
            "a&b éA <p> c de\n\nf",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x',
            "x",
        ),
        ("<nav>n</nav><footer>f</footer>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x<aside>s</aside></article>",
            "T\n\nx",
        ),
        (
            "<article><p>x<span class=ad>buy</span><div class='ad-slot'>b</div><form>f</form>",
            "x",
        ),
        ("<article>x<ul><li>1<li>2</ul>", "x\n\n1\n\n2"),
        (
            "<main><p>x</main><section id=comments><article><p>a much longer remark</article></section>",
            "x",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>x<p style='display: none'>y</div></form>",
            "T\n\nx",
        ),
        (
            "<div class=layout-sidebar><div class=post-header><h1>T</h1></div><p>x</div>",
            "T\n\nx",
        ),
        (
            "<div><a href=/>Home page</a> | <a href=/n>All news</a></div><p><a href=/x>x</a><p>y",
            "x\n\ny",
        ),
        (
            f"<div><h1>T</h1><div id=a>by me</div><div id=b>{'y' * 80}</div><div>{LONG_TEXT}",
            f"T\n\n{'y' * 80}\n\n{LONG_TEXT}",
        ),
        ("<div>" * 50_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


@pytest.mark.parametrize("title", ["<h1>T</h1>", "<div class=top><h1>T</h1></div>", ""])
def test_keeps_content_siblings_of_longest_block(title):
    more_text = prose("more", 30)
    comment = "<div class=r><div class=u>user</div><div class=t>remark</div></div>"
    html = (
        f"<div id=content>{title}<div class=lead>Short lead</div><div class=body><p>{LONG_TEXT}</div>"
        f"<div class=more><p>{more_text}</div><aside>aside</aside><ul><li><a href=/>Home</a></ul>{comment * 2}</div>"
        "<div class=end>elsewhere</div>"
    )
    assert extract_without_template(html).split("\n\n") == ["T"] * bool(title) + [
        "Short lead",
        LONG_TEXT,
        more_text,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<> p",
                "</",
                "<div>",
                "</div>",
                "<h1>",
                "<article>",
                "<nav>",
                "<!--",
                '="',
                "&#",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_without_template("".join(fragments))
    assert text == text.strip()


def test_templates_separate_articles_from_boilerplate(spark, at_either_scale):
    pages = [(None, None, ""), ("no url", "", ""), *[(None, "<p>twice", "twice")] * 2]
    for site in (unlabelled_site, copying_site, mirror_site, two_layout_site):
        for number in range(12):
            html, blocks = site(number)
            pages.append(
                (f"https://{site.__name__}.example/{number}", html, "\n\n".join(blocks))
            )
    schema = "url string, html string, expected string, text string, host string, _salt string"
    pages_df = spark.createDataFrame(
        [(*page, "own", "own", "own") for page in pages], schema
    )
    extracted = extract_main_text(pages_df, infer_templates(pages_df)).collect()
    assert (
        len(extracted) == len(pages)
        and [row.url for row in extracted if row.text != row.expected] == []
    )
    assert {(row.host, row._salt) for row in extracted} == {("own", "own")}
    assert extract_without_template(unlabelled_site(4)[0]) != "\n\n".join(
        unlabelled_site(4)[1]
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], CORPUS_SCHEMAS["pages"])
    assert extract_main_text(pages_df, infer_templates(pages_df)).isEmpty()


def test_query_returns_article_element_text(spark, tables):
    expected = []
    for page_id, url, html in read_corpus(spark, tables, "pages").collect():
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        parts = re.split("</?p>|</?h1>", re.sub("<b>|<br>", "", article_html))
        blocks = (" ".join(unescape(part).split()) for part in parts)
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert to_multiset(queries.main_texts(spark, tables)) == to_multiset(expected)
