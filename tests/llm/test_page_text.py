"""Tests for HTML text extraction. The pages built here are synthetic."""

import html
import re

from hypothesis import given
from hypothesis import strategies as st

from foliomart.llm.html_lines import parse_page
from foliomart.llm.page_text import longest_common_subsequence, extract_text
from foliomart.llm.queries import page_texts
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id, generate_text


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def build_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome</div><div>All on {section}</div><div>{body}</div><div><p>Imprint</div>"


def test_extracts_sample_articles_exactly(spark, sample_dir, sample):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )

    texts = {
        n: row.text for n, row in index_by_id(page_texts(spark, sample_dir)).items()
    }
    assert texts == {
        page["page_id"]: extract_article(page["html"]) for page in sample("pages")
    }


def test_page_diffing_removes_section_boilerplate_without_semantic_markup(spark):
    rows = [
        (
            n,
            f"http://Host{n % 2}.org/{n % 5}/{n}",
            build_non_semantic_page(n % 10, generate_text(n, 9), generate_text(-n, 8)),
        )
        for n in range(1, 400)
    ]
    result = index_by_id(
        extract_text(pages(spark, rows).selectExpr("*", "1 key", "2 host", "3 text"))
    )
    assert {n: (row.text, row.template_lines) for n, row in result.items()} == {
        n: (f"{generate_text(n, 9)}\n{generate_text(-n, 8)}", 3) for n in range(1, 400)
    }


def test_duplicate_and_quoted_content_is_not_removed_as_boilerplate(spark):
    a, b, c, d = (generate_text(seed, 30) for seed in range(4))
    bodies = [(d,), (a, b), (a, b), (a, c), (d, c)]
    rows = [
        (n, f"http://x.org/{n}", build_non_semantic_page("x", *body))
        for n, body in enumerate(bodies)
    ]
    result = index_by_id(extract_text(pages(spark, rows)))
    assert [tuple(result[n].text.split("\n")) for n in range(5)] == bodies


def test_removes_page_specific_teasers_and_comments_without_semantic_markup(spark):
    def build_page_row(n: int, body: str, comment_words: int) -> tuple:
        teaser = f"<div><h3>Also read</h3><div>{generate_text(100 + n, 8)}</div></div>"
        comments = f"<div><h3>Opinions</h3><div><p>{generate_text(200 + n, comment_words)}</div></div>"
        return n, f"http://x.org/{n}", f"<body>{teaser}<div>{body}</div>{comments}"

    texts = {
        n: [generate_text(10 * n + line, 20) for line in range(6)] for n in range(3)
    }
    rows = [
        build_page_row(
            0, "<h1>{}</h1><p>{}<p>{}<ul><li>{}<li>{}</ul><p>{}".format(*texts[0]), 500
        ),
        build_page_row(
            1,
            "<p>{}<p>{}<p>{}<div>Share</div><ul><li>{}</ul><p>{}<p>{}".format(
                *texts[1]
            ),
            9,
        ),
        build_page_row(
            2,
            "<p>{}<p>{}<p>{}<div>Share</div><ul><li>{}</ul><p>{}<p>{}".format(
                *texts[2]
            ),
            9,
        ),
    ]
    rows[0] = 0, "http://x.org", rows[0][2]
    result = index_by_id(extract_text(pages(spark, rows)))
    assert {n: row.text.split("\n") for n, row in result.items()} == texts


def test_markup_based_extraction_handles_edge_cases(spark):
    semantic_page = """<head><title>t</title><script>a="</p>"</script><header>Site</header><nav>menu</nav>
        <div class="cookie-notice">ok?</div><article><header><h1>A &amp;amp;&#233;</h1></header>
        <p>one<b>word <span class=ad>buy</span>\n two<p>three<!-- no --><form>Name</form>
        <section id="comments"><article><p>first!</article></section></article><aside>more"""
    expected = {
        semantic_page: "A &amp;é\noneword two\nthree",
        '<form><article class="comments-open"><h1>Title</h1><p>Text</form>': "Title\nText",
        "<article><p>teaser</article><article><p>the much longer story": "the much longer story",
        None: "",
        "": "",
        "plain &lt; text <![x]> <a href='": "plain < text",
        "<ul><li><a href=/>Home</a><li>item</ul><p hidden>no": "item",
        "<div>line" * 30_000: "\n".join(["line"] * 30_000),
    }
    rows = [(None, None, page) for page in expected] + [(1, "http://a/", "<p>twin")] * 2
    texts = [row.text for row in extract_text(pages(spark, rows)).collect()]
    assert sorted(texts) == sorted([*expected.values(), "twin", "twin"])
    assert extract_text(pages(spark, [])).isEmpty()


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <p <b <a <li & &# ; = ' x -- script ]".split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    parse_page("".join(fragments))


@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_a_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                max(row[-1], prev_row[j + 1], prev_row[j] + (left_char == right_char))
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == row[-1] and indices == sorted(set(indices))
    assert all(left[j] in right_iter for j in indices)
