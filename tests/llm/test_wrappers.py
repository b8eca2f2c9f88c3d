"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import html_tree
from blotter.llm.queries import page_texts, read_table
from blotter.llm.wrappers import extract, extract_main_text
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_HTML = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second paragraph of the story.</p>"
ARTICLE_TEXT = "Title\nFirst paragraph of the story.\nSecond paragraph of the story."


def extract_texts(*pages: str) -> list[str]:
    return extract([html_tree.parse(page) for page in pages])


def render_paragraphs(blocks) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def generate_articles(count: int) -> list[list[str]]:
    rng = random.Random(count)
    return [
        [generate_text(rng, rng.randint(3, 20)) for _ in range(rng.randint(1, 5))]
        for _ in range(count)
    ]


def make_non_semantic_page(blocks, prefix_html: str = "") -> str:
    """Build a page with no semantic markup and more template text than content."""
    greeting = "Welcome, visitor. " * 90
    return f"{prefix_html}<div><p>{greeting}</p></div><div>{render_paragraphs(blocks)}</div><div><p>Imprint</p></div>"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp; b&nbsp;&lt;c&gt; &#233;&#x41;\n\t d</p>", "a & b <c> éA d"),
        (
            "<p>un<b>broken</b> <a href=x>word</a>s<br>go on<p>next",
            "unbroken words go on\nnext",
        ),
        (
            "<article>before<ul><li>one<li>two</ul>after<hr>end</article>",
            "before\none\ntwo\nafter\nend",
        ),
        ("<div>one<br>line<br> <br>another</div>", "one line\nanother"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>no'</script><!-- <p>no --><p>yes",
            "yes",
        ),
        (
            "<p hidden>no</p><p style='display: none'>no</p><p>yes <button>no</button><span class=ad>no</span></p>",
            "yes",
        ),
        (
            "<article><pre><span class=comment># kept</span></pre><p><a href=x>a link</a></article>",
            "# kept\na link",
        ),
        ("<nav>Home</nav><header><h1>Site</h1></header><footer>Imprint</footer>", ""),
        ("plain 1 < 2 <![if x]>text", "plain 1 < 2 text"),
    ],
)
def test_converts_markup_to_text(page, text):
    assert extract_texts(page) == [text]


@pytest.mark.parametrize(
    "page",
    [
        "<header><h1>Site</h1></header><nav>Home</nav><article>{}</article><aside>More</aside><footer>End</footer>",
        "<div id=cookieBanner>We bake.</div><div class='post'>{}</div><div class='side sidebar-2'><p>More</p></div>",
        "<article>{}<div class=ad-slot>Buy</div><form>Join</form><section id=comments><p>Nice</p></section></article>",
        "<main>{}</main><div class=comments>"
        + "<article><p>A long comment by a reader.</p></article>" * 9
        + "</div>",
        "<div>{}</div><div>"
        + "<div><p>An unmarked comment by a reader.</p></div>" * 4
        + "</div>",
        "<form><div class='page has-sidebar'><div class='content-sidebar-wrap'>{}</div></div></form>",
        "<div><a href=a>Home</a> | <a href=b>About us</a></div>{}<ul><li><a href=c>Next story</a></ul>",
        "<div role=navigation>Home</div><article class='post tag-cookies'>{}",
    ],
)
def test_removes_boilerplate_from_single_page(page):
    assert extract_texts(page.format(ARTICLE_HTML)) == [ARTICLE_TEXT]


@pytest.mark.parametrize("count", [2, 3, 30])
def test_nodes_repeated_across_pages_are_removed_as_template(count):
    pages = [make_non_semantic_page(blocks) for blocks in generate_articles(count)]
    assert "Welcome" in extract_texts(pages[0])[0]
    assert extract_texts(*pages) == [
        "\n".join(blocks) for blocks in generate_articles(count)
    ]


# Layouts without descriptive class names, where menus, adverts, teasers and comments all vary from page to page.
NON_SEMANTIC_LAYOUTS = [
    "{menu}<div class=a>{advert}</div><div class=b><h1>{title}</h1>{body}</div>{teasers}{comments}{legal}",
    "{menu}<div><p>{advert}</p></div><div><div><h1>{title}</h1>{body}{comments}</div>{teasers}</div>{legal}",
    "{menu}<div><div class=b><h1>{title}</h1></div><div class=c>{advert}</div><div>{body}</div>{comments}</div>",
    "<table><tr><td>{menu}<td>{advert}<tr><td>{teasers}<td><h1>{title}</h1>{body}<tr><td>{comments}{legal}</table>",
    "{menu}<div class=a>{advert}</div><div class=b><h2>{title}</h2>{body}</div>{teasers}{comments}{legal}",
    "{legal}<main><h1>{title}</h1>{sections}<div class=a>{advert}</div></main>{teasers}",
    "{menu}<div class=a>{advert}</div><div class=b><h1>{title}</h1>{boxes}</div>{comments}",
    "{menu}<article><h1>{title}</h1>{body}{comments}</article>{teasers}{legal}",
]


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS)
def test_distinguishes_article_from_varying_boilerplate(layout):
    rng, pages, expected = random.Random(17), [], []

    def render_items(markup: str, max_items: int, *word_counts: int) -> str:
        return "".join(
            markup.format(*(generate_text(rng, n) for n in word_counts))
            for _ in range(rng.randint(1, max_items))
        )

    for _ in range(40):
        title, *blocks = (
            generate_text(rng, rng.randint(5, 60)) for _ in range(rng.randint(2, 8))
        )
        expected.append("\n".join([title, *blocks]))
        fragments = {
            "menu": f"<div class=m>{render_items('<a href=x>{}</a> ', 6, 1)}</div>",
            "advert": generate_text(rng, 10),
            "teasers": f"<div class=t>{render_items('<div><a href=x>{}</a><p>{}</p></div>', 4, 3, 12)}</div>",
            "comments": f"<div class=k>{render_items('<div class=i><div>{}</div><p>{}</p></div>', 12, 2, 25)}</div>",
            "legal": f"<div class=l><p>{'No liability is accepted. ' * 30}</p></div>",
            "sections": "".join(
                f"<section><p>{block}</p></section>" for block in blocks
            ),
            "boxes": "".join(f"<div class=p>{block}</div>" for block in blocks),
        }
        pages.append(
            layout.format(title=title, body=render_paragraphs(blocks), **fragments)
        )
    assert extract_texts(*pages) == expected


def test_alignment_handles_optional_sibling_nodes():
    links = "<div><div><a href=x>Breaking news</a></div></div>"
    pages = [
        make_non_semantic_page(blocks, links * (index % 3))
        for index, blocks in enumerate(generate_articles(9))
    ]
    assert extract_texts(*pages) == [
        "\n".join(blocks) for blocks in generate_articles(9)
    ]


def test_article_blocks_are_removed_only_when_on_nearly_all_pages():
    articles = [
        [f"Title {n}", *blocks, *["A much quoted line."] * (n % 2 * 2)]
        for n, blocks in enumerate(generate_articles(10))
    ]
    pages = [
        f"<article><h1>{title}</h1>{render_paragraphs(blocks)}<p>Tell a friend!</p></article>"
        for title, *blocks in articles
    ]
    assert extract_texts(*pages) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_duplicate_articles_are_not_treated_as_template(tag):
    assert (
        extract_texts(
            *[f"<nav>{n}</nav><{tag}>{ARTICLE_HTML}</{tag}>" for n in range(6)]
        )
        == [ARTICLE_TEXT] * 6
    )
    near_duplicates = [f"<{tag}>{ARTICLE_HTML}<p>{n}</p></{tag}>" for n in range(6)]
    assert extract_texts(*near_duplicates) == [f"{ARTICLE_TEXT}\n{n}" for n in range(6)]


def test_deeply_nested_and_wide_pages_are_not_truncated():
    deep_pages = [
        f"<article>{'<div><span>' * 5_000}deep {n}<script>no</script>{'</span></div>' * 5_000}end {n}"
        for n in (0, 1)
    ]
    assert extract_texts(*deep_pages) == ["deep 0\nend 0", "deep 1\nend 1"]
    lines_by_page = [[f"line {page} {n}" for n in range(20_000)] for page in (0, 1)]
    wide_pages = [
        "".join(
            f"<div class={'ab'[n % 2]}>{line}</div>" for n, line in enumerate(lines)
        )
        for lines in lines_by_page
    ]
    assert extract_texts(*wide_pages) == ["\n".join(lines) for lines in lines_by_page]


TAGS = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> </h1> <article> <main> <nav> </nav> <svg/> <!-- --> <![ < & &#x"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TAGS.split()) | st.text(max_size=4)).map("".join),
        max_size=5,
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(pages):
    for text in filter(None, extract_texts(*pages)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_hosts_are_processed_separately_and_large_hosts_are_batched(spark):
    articles = generate_articles(200)
    rows = [
        (
            n,
            f"https://{'Big' if n % 2 else 'big'}.example:8/{n}",
            make_non_semantic_page(articles[n]),
        )
        for n in range(200)
    ]
    actual_df = extract_main_text(
        make_df(
            PAGE_SCHEMA,
            *rows,
            (200, "http://small.example", "<div><p>Imprint</p></div>"),
        ),
        25,
    )
    expected = [*enumerate(map("\n".join, articles)), (200, "Imprint")]
    assert to_multiset(actual_df.select("page_id", "text")) == to_multiset(expected)


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "::", "<p>😀 é"),
        (2, "::", "<p>😀 é"),
        (3, "//a", "<p>" + "word " * 10**6),
    ]
    colliding_columns = dict.fromkeys(
        ("text", "host", "batch", "tree", "n_chars"), F.lit("mine")
    )
    expected = [(1, None, "", 0), (None, "", "", 0), *[(2, "::", "😀 é", 3)] * 2]
    expected.append((3, "//a", ("word " * 10**6).strip(), 5 * 10**6 - 1))
    assert to_multiset(
        extract_main_text(make_df(PAGE_SCHEMA, *rows).withColumns(colliding_columns))
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert not extract_main_text(make_df(PAGE_SCHEMA)).collect()


def test_extracts_complete_articles_from_sample_data(spark, samples):
    expected = []
    for page in read_table(spark, samples, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append(
            (page.page_id, page.url, text := "\n".join(filter(None, blocks)), len(text))
        )
    assert to_multiset(page_texts(spark, samples)) == to_multiset(expected)
