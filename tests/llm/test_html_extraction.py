"""Test main text extraction on synthetic HTML pages with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drainsift.llm.html_extraction import (
    TokenScorer,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from drainsift.llm.markup import Page
from tests.llm.corpus import prose, count_shuffles, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_page(rng, article_tag):
    """Return a synthetic HTML page and its main text. Only ``article_tag`` explicitly marks the main content."""
    paragraphs = [prose(rng, rng.randint(8, 60)) for _ in range(rng.randint(2, 6))]
    links = "".join(
        f'<li><a href="/{i}">{prose(rng, 2)}</a></li>' for i in range(rng.randint(3, 9))
    )
    body = f"<h1>{paragraphs[0]}</h1>" + "".join(
        f"<p>{paragraph}</p>\n" for paragraph in paragraphs[1:]
    )
    header = f"<div><ul>{links}</ul></div><div>{prose(rng, 5)}</div>"
    footer = f"<div>{prose(rng, 4)}</div><ul>{links}</ul>"
    return (
        f"<html><body>{header}<div><{article_tag}>{body}</{article_tag}></div>{footer}",
        " ".join(paragraphs),
    )


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(1)
    rows = [(page_id, "", make_page(rng, "article")[0]) for page_id in range(300)]
    return fit_weights(spark.createDataFrame(rows, PAGE_SCHEMA), sample_pages=200)


@given(st.lists(st.integers(-5, 5), max_size=20))
@settings(deadline=None)
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


def test_learned_weights_generalize_to_pages_without_semantic_tags(weights):
    rng = random.Random(2)
    pages = [make_page(rng, "div") for _ in range(100)]
    assert [extract_page_text(html, weights) for html, _ in pages] == [
        text for _, text in pages
    ]
    assert any(
        extract_page_text(html, TokenScorer(tag_cost=1)) != text for html, text in pages
    )


def test_teaser_is_not_extracted_or_labeled_as_content(weights):
    story = prose(random.Random(4), 500)
    html = f"<main><h1>T</h1><p>{story}</p></main><div><article>read this other story too</article></div>"
    assert extract_page_text(html, weights) == f"T {story}"
    assert Page(html).content == [range(1, 7)]


def test_extracts_all_articles_and_trailing_paragraph(weights):
    rng = random.Random(5)
    paragraphs = [prose(rng, n_words) for n_words in (200, 300, 150)]
    html = "<article><p>{}</p></article><article><p>{}</p></article><p>{}</p>".format(
        *paragraphs
    )
    assert extract_page_text(html, weights) == " ".join(paragraphs)


def test_learned_scores_select_content_within_article_tag(weights):
    story = prose(random.Random(6), 100)
    html = f"<article><p>{story}</p><ul>{'<li><a href=x>more</a></li>' * 20}</ul><p>back to top</p></article>"
    list_biased_scorer = TokenScorer(
        {(tag, "apart"): (10_000, 10_000) for tag in ("ul", "li", "a")}
    )
    assert extract_page_text(html, weights) == story
    assert (
        extract_page_text(html, list_biased_scorer)
        == f"{story} {'more ' * 20}back to top"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p>a &amp;lt;\n b&#233;&nbsp;<b>c</b>d<br>e<p>1 < 2</article>",
            "a &lt; bé cd e 1 < 2",
        ),
        (
            '<title>no</title><script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            '<article><h1>A</h1><div class="ad-slot"><p>buy it</p></div><form>name</form><p>B</p></article>',
            "A B",
        ),
        (
            "<header><h1>Site</h1></header><ARTICLE><header><h1>A</h1></header>b c<footer>no</footer></ARTICLE>",
            "A b c",
        ),
        (
            "<article><p>Short.</p></article><div id=comments><article>"
            + "long talk " * 99,
            "Short.",
        ),
        (
            "<div id=cookieNotice>"
            + "we bake " * 50
            + '</div><div class="post"><p>A</p><ul><li>B</ul></div>',
            "A B",
        ),
        (
            "<main><p>see <a href=x>this</a><table><tr><td>1<td>2</table><p hidden>no<p>end</main>",
            "see this 1 2 end",
        ),
        (
            '<form><div class="sidebar-layout"><h1>A</h1><p>b c d</p><aside>no</aside></div></form>',
            "A b c d",
        ),
        (
            '<h1>A</h1><div><div class="entry tag-social"><p class="x7ad3f">b</p><p id="ad2">no</p></div></div>',
            "A b",
        ),
        ("<header><h1>Site</h1></header><article>a b</article>", "a b"),
        ("<nav>only a menu</nav><article></article><footer>and this</footer>", ""),
        ("no markup &#" + "9" * 5000 + "; at all <b", "no markup � at all"),
    ],
)
def test_extracts_expected_text_from_handwritten_pages(weights, html, text):
    assert (
        extract_page_text(html, weights)
        == extract_page_text(html, TokenScorer())
        == text
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "</div>",
        "<nav>x",
        "<article>",
        "&",
    ],
)
def test_parses_repeated_malformed_markup_in_one_pass(weights, piece):
    assert extract_page_text("<p>start</p>" + piece * 20_000, weights).startswith(
        "start"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = prose(random.Random(3), 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (None, "u", "<p>a"),
        (3, "u", f"<main>{text}</main>"),
    ]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA), "text")
    result_df = extract_main_text(pages, fit_weights(pages))
    assert result_df.collect() == [
        (1, None, ""),
        (2, "u", ""),
        (None, "u", "a"),
        (None, "u", "a"),
        (3, "u", text),
    ]
    assert count_shuffles(result_df) == 0
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert extract_main_text(empty_df, fit_weights(empty_df)).collect() == []
