import re
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandwright.llm.html_extraction import extract_main_text, infer_wrappers
from bandwright.llm.markup import Page
from bandwright.llm.wrappers import (
    align,
    expression,
    from_json,
    walk,
    without_rare_terms,
)
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    sorted_rows,
    make_text,
    table,
    with_clashing_columns,
    words,
)

PAGE_SCHEMA = "wanted string, url string, html string"

# Three synthetic page layouts: with semantic tags, with descriptive class names, and with neither.
LAYOUTS = (
    """<!DOCTYPE html><html><head><title>{title}</title><script>var a = "</p>";</script><style>p {{}}</style></head>
    <body><header><h1>The site</h1></header><nav><ul>{menu}</ul></nav><!-- <p>hidden</p> --><main><article><header>
    <h1>{title}</h1></header>{body}<div class="inline-ad">{other}</div><form><p>{other}</p></form></article>
    <section id=comments>{replies}</section></main><aside>{other}</aside><footer>&copy; {other}</footer>""",
    """<div class="page with-sidebar"><div class="top-menu">{menu}</div><div class=cookieNotice>{other}</div>
    <div class="post post-{number}"><h1>{title}</h1><div class="body">{body}</div></div>
    <div class="comment-list">{replies}</div><div class="sidebar"><p>{other}</p></div></div>""",
    """<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}<div class="k">Sign up for our letter.</div></div>
    <div><h4>{other}</h4></div><div>"""
    + make_text(300, 0)
    + "</div>",
)


def make_page(layout, page_id):
    title = make_text(4, page_id)
    blocks = [make_text(40, 100 * page_id + i) for i in range(1 + page_id % 5)]
    tags = [("p", "p", "h2", "p", "blockquote")[i] for i in range(len(blocks))]
    html = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
        menu="".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in words(3 + page_id % 3, -page_id)
        ),
        replies="".join(
            f"<div><h5>{word}</h5><p>{make_text(90, word)}</p></div>"
            for word in words(page_id % 4, page_id)
        ),
        other=make_text(6, page_id + 0.5),
    )
    return (
        "\n".join([title, *blocks]),
        f"https://site{layout}.example.org/{page_id}",
        html,
    )


PAGES = [make_page(layout, page_id) for layout in range(3) for page_id in range(1, 21)]
EDGE_CASE_PAGES = [
    ("", "https://site0.example.org/null", None),
    ("", None, ""),
    ("", "no host", "<nav>only a menu</nav><script>never closed <p>text"),
    ("plain text, 1 < 2", "http://a.example.org", "plain  text,\n1 < 2"),
    ("A & B <é>", "http://b.example.org", "<P title='>'>A &amp; B &lt;&#233;&gt;"),
    ("bold and on\nnext", "http://b.example.org", "<p><b>bo</b>ld and on<br>next<di"),
    ("deep\ner", "http://c.example.org", "<div>" * 5000 + "deep<div>er"),
    (
        "\n".join(words(20_000, 1)),
        "http://d.example.org",
        "".join(f"<p>{word}" for word in words(20_000, 1)),
    ),
    *[(make_page(0, 7)[0], "http://copies.example.org", make_page(0, 7)[2])] * 3,
    (make_page(1, 3)[0], "http://single.example.org", make_page(1, 3)[2]),
]


def assert_extracted(extracted_df, n_rows):
    rows = extracted_df.collect()
    assert len(rows) == n_rows and [(row.url, row.text) for row in rows] == [
        (row.url, row.wanted) for row in rows
    ]


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["usual", "without broadcasts"]
)
def test_extracts_only_article_text(spark, configured, limits):
    with configured(limits):
        pages = with_clashing_columns(
            table(spark, PAGES + EDGE_CASE_PAGES, PAGE_SCHEMA)
        )
        assert_extracted(extract_main_text(pages), len(PAGES + EDGE_CASE_PAGES))


def test_wrappers_are_independent_of_partitioning_and_generalize_to_new_pages(spark):
    single_partition, multi_partition = (
        infer_wrappers(table(spark, PAGES, PAGE_SCHEMA, n)) for n in (1, 7)
    )
    assert sorted_rows(single_partition) == sorted_rows(multi_partition)
    assert_extracted(
        extract_main_text(
            table(spark, [make_page(layout, 50) for layout in range(3)], PAGE_SCHEMA),
            multi_partition,
        ),
        3,
    )


def test_wrapper_respects_max_terms_without_losing_text(spark):
    names = sorted({re.sub("[éü]", "e", word) for word in words(200, 1)})
    rows = [
        (
            name,
            "http://example.org",
            f"<article><div class={name}>{name}</div></article>",
        )
        for name in names
    ]
    wrappers = infer_wrappers(table(spark, rows, PAGE_SCHEMA), max_terms=20)
    assert len(list(walk(from_json(wrappers.first().wrapper)))) <= 21
    assert_extracted(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), wrappers), len(rows)
    )


def make_distinct_elements(n, seed):
    """Return the texts and HTML of `n` elements with unique class names, so they never merge into a repeated group."""
    names = map("".join, product("bdgklmnprst", repeat=3))
    texts = [make_text(3, f"{seed} {i}") for i in range(n)]
    return texts, "".join(
        f"<div class={name}>{text}</div>" for name, text in zip(names, texts)
    )


@pytest.mark.parametrize(
    "container", ["form", "div class=with-sidebar", "div class=page"]
)
def test_pages_exceeding_max_terms_keep_article_and_drop_boilerplate(spark, container):
    rows = []
    for page_id in range(4):
        title, (texts, body) = make_text(4, page_id), make_distinct_elements(
            600, page_id
        )
        html = f"<{container}><h1>{title}</h1>{body}<div class=k>Sign up for our letter.</div>"
        rows.append(("\n".join([title, *texts]), f"http://example.org/{page_id}", html))
    assert_extracted(extract_main_text(table(spark, rows, PAGE_SCHEMA)), len(rows))


def test_detects_page_level_form_missing_from_wrapper(spark):
    wrappers = infer_wrappers(table(spark, PAGES, PAGE_SCHEMA))
    row = (
        f"Title\n{make_text(40, 1)}",
        "https://site0.example.org/form",
        f"<form><h1>Title</h1><p>{make_text(40, 1)}</form>",
    )
    assert_extracted(extract_main_text(table(spark, [row], PAGE_SCHEMA), wrappers), 1)


def test_prunes_leaves_first_among_equally_rare_terms():
    pages = [make_distinct_elements(15, 0)[1], *["<p>text"] * 20]
    wrapper = reduce(
        align, (Page(html).expression(with_blocks=False) for html in pages)
    )
    pruned = without_rare_terms(wrapper, 20)
    assert [len(child.children) for child in pruned.children] == [1] * 3 + [0] * 12 + [
        1
    ]


def induce_wrapper(*pages):
    return expression(
        reduce(align, (Page(html).expression(with_blocks=False) for html in pages))
    )


def test_mismatches_become_optional_and_repeated_groups():
    inferred = induce_wrapper(
        "<h1>a</h1><ul><li>b</li></ul>",
        "<h1>c</h1><h2>d</h2><ul><li>e</li><li>f</li></ul>",
    )
    assert inferred == "<h1>#text</h1>(<h2>#text</h2>)?<ul>(<li>#text</li>)+</ul>"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("p h2 address center main".split()), max_size=6),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_matches_all_training_pages(pages):
    html_pages = ["".join(f"<{tag}>#text</{tag}>" for tag in tags) for tags in pages]
    assert all(re.fullmatch(induce_wrapper(*html_pages), html) for html in html_pages)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
