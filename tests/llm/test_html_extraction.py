from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.html_extraction import extract_article, extract_main_text
from tests.llm.corpus import make_documents_df, generate_text, rows_equal

# The pages in this file are synthetic.
FIRST, SECOND, CHATTER = (
    f"{generate_text(seed, 30)}, {generate_text(-seed, 30)}." for seed in (1, 2, 3)
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(
    f"<li><a href='/{n}'>{generate_text(n, 12)}, more</a>" for n in range(30)
)
COMMENTS = f"<div class='comment'><p>{CHATTER}</p></div>" * 20


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{CHATTER}</nav><article>{BODY}</article><footer>{CHATTER}</footer>",
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Imprint</div>",
        f"<div id='mainContent'>{BODY}<div class='share-bar'>Share</div></div>{COMMENTS}",
        f"<header><h1>Site</h1><p>Motto</p></header><main>{BODY}<form>Sign up</form></main>",
        f"<form><div class='page has-sidebar'><div>{BODY}</div><aside>{CHATTER}</aside></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
        f"<div><h1>Title</h1><div><p>{FIRST}</div><div class=ad>Buy</div><div><p>{SECOND}</div>",
        f"<head><title>Site</title><script>s = '</p>'</script><body>{BODY}<p hidden>{CHATTER}",
        f"<div class='cookie-notice'><p>{CHATTER}</div><article>{BODY}<!-- x --></article><p>Top",
        f"<article><header><h1>Title</h1></header><div><p>{FIRST}<p>{SECOND}</div></article>",
        f"<div><h1>Title</h1><div><div><p>{FIRST}</div></div><div><div><p>{SECOND}</div></div>",
        f"<article>{BODY}</artic",
        f"<div class='post tag-social has-comments category-ads'>{BODY}</div>{COMMENTS}",
        f"<div class='sidebar-left'><article><header><h1>Title</header><div><p>{FIRST}<p>{SECOND}",
        f"<form><div role='main'><h2>Title</h2><p>{FIRST}<p>{SECOND}</div>{COMMENTS}</form>",
        f"<form><div id='story'><h2>Title</h2><p>{FIRST}<p>{SECOND}</div>{COMMENTS}</form>",
        f"<div class='promo'><div><h1>Sale</h1>{f'<p>{CHATTER}' * 5}</div></div><div>{BODY}</div>",
        f"<body><div><a href='/'>Home page</a> | <a href='/a'>About us</a></div>{BODY}</body>",
        f"<article>{BODY}<div itemprop='comment'><p>{CHATTER}</div></article>",
    ],
)
def test_extracts_only_the_article_across_layouts(page):
    assert extract_article(page) == f"Title\n{FIRST}\n{SECOND}"


def test_heading_ids_and_code_classes_are_not_treated_as_boilerplate():
    code = "<pre>x = 1 <span class='hl-comment'># one</span></pre>"
    page = f"<article><p>{FIRST}</p><h2 id='related-work'>Related work</h2>{code}</article>"
    assert extract_article(page) == f"{FIRST}\nRelated work\nx = 1 # one"


def test_comments_only_page_returns_empty_text():
    page = f"<form><p>Sign up</form><div id='comments'><article><p>{CHATTER}</article></div>"
    assert extract_article(page) == ""


def test_splits_blocks_collapses_whitespace_and_decodes_entities():
    page = (
        "<article><h2> A&amp;B </h2><p><b>un<i>broken</i>\n\t word<br>more<p>&#233;&#x1F600;&lt;p>"
        "<ul><li>one<li><a href=x>two</a></ul>loose<table><tr><td>a<td>b</table></article>"
    )
    assert (
        extract_article(page)
        == "A&B\nunbroken word more\né😀<p>\none\ntwo\nloose\na\nb"
    )


def test_selects_container_by_comma_count_and_link_density():
    def make_page(first, second):
        return f"<div><div><p>{first}</div>x</div><ul>{LINKS}</ul><div><div><p>{second}</div>y"

    with_commas = "a, b, c, d, e, f, g, h, i"
    without_commas = "a b c d e f g h i j k l m n"
    assert extract_article(make_page(without_commas, with_commas)) == with_commas
    assert extract_article(
        make_page(without_commas, f"<a href=x>{with_commas}</a>")
    ).startswith(without_commas)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href=x> <li> <td> <h1> </h2> <main> <form> <![x <!-- --> <? "
            "<script> <article> <header> <table> </html> <p/> "
            "< > & &#xD800; &#0; text, ' \"".split()
        )
    )
)
def test_malformed_html_produces_trimmed_lines(fragments):
    text = extract_article(" ".join(fragments))
    assert text.encode() == b"" or all(
        line and line == line.strip() for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, "<nav>menu</nav>", ""),
        (3, "bare text", "bare text"),
        (3, "bare text", "bare text"),
        (4, f"<p>{long_text}", long_text),
        (5, "<div>" * 20_000 + "deep", "deep"),
        (6, "<p>&#" + "9" * 5000 + ";", "�"),
    ]
    pages = make_documents_df(spark, cases, "page_id long, html string, text string")
    actual = pages.select("page_id", "html", extract_main_text(F.col("html")))
    assert rows_equal(actual.collect(), cases)
    assert pages.limit(0).select(extract_main_text(F.col("html"))).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    actual_by_id = {
        row.page_id: row for row in queries.page_texts(spark, sample_dir).collect()
    }
    pages = queries.read(spark, sample_dir, "pages").collect()
    assert len(actual_by_id) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in article.split("<p>")
        )
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        assert actual_by_id[page.page_id] == (page.page_id, page.url, text, len(text))
