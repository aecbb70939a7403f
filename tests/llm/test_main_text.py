"""Tests for wrapper inference and main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_df, rows
from tests.llm.corpora import LONG_TEXT, generate_prose, with_conflicting_columns
from tillstream.llm.html_tokens import parse_page
from tillstream.llm.main_text import extract_main_text, extract_host_texts
from tillstream.llm.wrappers import infer_wrapper

LAYOUTS = {
    "semantic": """<head><title>{title}</title><script>a = "</p>";</script></head>
        <header><h1>The Site</h1></header><nav>{menu}</nav><main><article class="has-comments">
        <header><h1>{title}</h1></header>{paragraphs}<div class="ad">{other}</div>
        <form><label>Mail</label></form><section id="comments">{comments}</section></article></main>
        <aside>{other}</aside><footer>{other}</footer>""",
    "named": """<div class="cookieNotice">{other}</div><div id="menu">{menu}</div>
        <div class="page"><h1>{title}</h1><div class="post">{paragraphs}</div>
        <div class="sidebar"><p>{other}</p></div>{comments}</div>""",
    "misnamed": """<div class="wrap sidebar-left"><div class="post tag-social"><h1>{title}</h1>
        {paragraphs}</div><div class="sidebar"><p>{other}</p></div></div>""",
    "obscure": """<div class="qa">{menu}</div><div class="qb"><h1>{title}</h1>{paragraphs}
        <p class="qc">Tell your friends about this very fine site of ours.</p><ul>{menu}</ul></div>
        <div class="qd">{comments}</div><div class="qe">{other}</div>""",
    "nameless": """<div>{menu}</div><div>{terms}</div><div><h1>{title}</h1>{paragraphs}</div>
        <div>{comments}</div><div>{other}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{lines}<tr><td>{terms}</table>""",
    "sections": """<div>{menu}</div><div class="x"><h1>{title}</h1>{sections}</div><p>{terms}""",
    "chatty": """<div class="za no-ads"><h1>{title}</h1>{paragraphs}</div>
        <div class="zb"><p>{other} {terms}</div>""",
    "thread": """<article><h1>{title}</h1><div class="qa">{paragraphs}</div>
        <div class="qb"><h3>What readers say</h3>{comments}</div></article>""",
    "listed thread": """<article><h1>{title}</h1>{paragraphs}
        <div class="qf"><h3>What readers say</h3><ol>{listed}</ol></div></article>""",
    "long listed thread": """<div class="qg"><h2>{title}</h2>{paragraphs}</div>
        <div class="qh"><h3>What readers say</h3><ul>{listed}{listed}{listed}</ul></div>""",
    "framed": """<div class="layout sidebar-right"><div class="qi"><h2>{title}</h2>{paragraphs}
        </div><div class="sidebar-right"><p>{other}</p></div></div>""",
}


def make_page(layout, seed):
    """Return a page's HTML and main text. A host's first page (seed 0) has a very short article."""
    title, *lines = generate_prose(seed, 14 + 40 * (seed % 7)).split("\n")
    comments = generate_prose(f"comments {seed}", 36 * (1 + seed % 3)).split("\n")
    html = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{line}" for line in lines) + "</p>",
        lines="<br><br>".join(lines),
        sections="".join(f"<div class='y'><p>{line}</p></div>" for line in lines),
        menu="".join(
            f"<li><a href='/{n}'>Topic {n * seed}</a>" for n in range(3 + seed % 4)
        ),
        comments="".join(
            f"<div><b>Reader</b><p>{comment}</p></div>" for comment in comments
        ),
        listed="".join(
            f"<li><b>Reader</b><p>{comment}</p></li>" for comment in comments
        ),
        other=generate_prose(f"other {seed}", 12),
        terms=generate_prose("terms", 300),
    )
    return html, "\n".join([title, *lines])


def infer_wrapper_html(*pages):
    return str(infer_wrapper([parse_page(html) for html in pages]))[
        len("<body>") : -len("</body>")
    ]


def test_infers_slots_optionals_and_repetitions_from_mismatches():
    assert (
        infer_wrapper_html("<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b")
        == "<h1>Shop</h1><p>#slot</p>"
    )
    assert infer_wrapper_html("<h1>x</h1><p>a", "<p>a") == "(<h1>x</h1>)?<p>a</p>"
    assert (
        infer_wrapper_html("<ul><li>a<li>b</ul>", "<ul><li>c</ul>")
        == "<ul>(<li>#slot</li>)+</ul>"
    )
    assert infer_wrapper_html("<p>a<p>b", "") == "(<p>#slot</p>)*"


def test_infers_nested_repeated_groups():
    pages = ["<h2>a</h2><p>b<h2>c</h2><p>d<p>e", "<h2>f</h2><p>g"]
    assert (
        infer_wrapper_html(*pages)
        == infer_wrapper_html(*pages[::-1])
        == "(<h2>#slot</h2>(<p>#slot</p>)+)+"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(12)))
    assert extract_host_texts(pages) == list(expected)


def test_handles_multiple_layouts_per_host():
    pages, expected = zip(
        *(make_page(layout, seed) for seed in range(12) for layout in LAYOUTS)
    )
    assert extract_host_texts(pages) == list(expected)


@pytest.mark.parametrize("layout", ["semantic", "named", "misnamed"])
def test_extracts_article_from_single_and_duplicate_pages(layout):
    html, expected = make_page(layout, 3)
    assert extract_host_texts([html]) == [expected]
    assert (
        extract_host_texts([f"{html}<!-- {n} -->" for n in range(5)]) == [expected] * 5
    )


def test_preserves_lists_tables_and_quotes_in_article():
    def make_article(seed):
        title, line = generate_prose(seed, 14).split("\n")
        table = f"<table><tr><th>Name<th>Value<tr><td><a href=x>{seed}</a><td>{line}</table>"
        html = f"<div><h1>{title}</h1><ul><li>Yes<li>No</ul>{table}<blockquote><p>Quote</div>"
        return html, "\n".join(
            [title, "Yes", "No", "Name", "Value", str(seed), line, "Quote"]
        )

    pages, expected = zip(*map(make_article, range(12)))
    assert extract_host_texts(pages) == list(expected)


def test_steps_and_outlines_are_not_misclassified_as_comments():
    def make_article(seed):
        title, lead, *lines = generate_prose(seed, 48 + 12 * (seed % 3)).split("\n")
        steps = "".join(f"<li><b>Step</b><p>{line}</p></li>" for line in lines)
        outline = "".join(f"<li>Part<ul><li>{line}</ul></li>" for line in lines)
        html = f"<article><h1>{title}</h1><p>{lead}<ol>{steps}</ol><div><ul>{outline}</ul></div>"
        list_lines = [
            text
            for label in ("Step", "Part")
            for line in lines
            for text in (label, line)
        ]
        return html, "\n".join([title, lead, *list_lines])

    pages, expected = zip(*map(make_article, range(12)))
    assert extract_host_texts(pages) == list(expected)


def test_removes_menu_and_footer_when_article_has_no_container():
    def make_article(seed):
        title, *lines = generate_prose(seed, 30 + 12 * (seed % 4)).split("\n")
        body = f"<h1><a href=x>{title}</a></h1><p>{'<p>'.join(lines)}"
        html = f"<p><a href=/>Home</a> | <a href=/a>About</a>{body}<hr><p>All rights reserved."
        return html, "\n".join([title, *lines])

    pages, expected = zip(*map(make_article, range(12)))
    assert extract_host_texts(pages) == list(expected)


def test_decodes_entities_and_normalizes_whitespace():
    html = """<article><H1 title="a>b">A &amp;amp; b&#233;<i>t</i>a</H1><p> 1 <\t2\n &copy
        <!-- <p> --><span hidden>not <span>this</span> either</span><b>end<br>
        <p><a href=x>A link</a></article>"""
    assert extract_host_texts([html]) == ["A &amp; béta\n1 < 2 © end\nA link"]


@given(
    st.lists(
        st.lists(
            st.sampled_from("<p> </p> <div> </div> <li> <a < ' > x y <nav>".split())
        )
    )
)
def test_returns_one_result_per_page_for_malformed_html(token_lists):
    pages = [None, *map(" ".join, token_lists)]
    assert len(extract_host_texts(pages)) == len(pages)


def test_splits_large_host_into_cohorts_without_mixing_hosts(spark):
    layouts = ["nameless"] * 150 + ["obscure"] * 10
    html, expected = zip(
        *(make_page(layout, seed) for seed, layout in enumerate(layouts))
    )
    urls = [f"https://{layout}.example/{seed}" for seed, layout in enumerate(layouts)]
    pages = make_df(spark, page_id=range(160), url=urls, html=html)
    assert rows(extract_main_text(pages, cohort_pages=32)) == list(
        zip(range(160), urls, expected)
    )


def test_counts_rare_boilerplate_across_all_host_cohorts(spark):
    def make_article(host, seed, css_class=None, inset=None, keep_inset=True):
        title, *lines = generate_prose(seed, 30 + 12 * (seed % 4)).split("\n")
        inset_html = f'<div class="{css_class}">{inset}</div>' if inset else ""
        html = (
            f"<article><h1>{title}</h1><p>{'<p>'.join(lines)}</p>{inset_html}</article>"
        )
        expected_insets = [inset] if inset and keep_inset else []
        return (
            f"https://{host}.example/{seed}",
            html,
            "\n".join([title, *lines, *expected_insets]),
        )

    cases = [
        *(
            make_article("a", n, "qa", "Tell your friends.", keep_inset=False)
            for n in range(12)
        ),
        *(
            make_article("a", n, "qb", f"Photo by number {max(n, 22)}.")
            for n in range(12, 40)
        ),
        *[make_article("a", 40, "qc", "Only on copies of one page.")] * 12,
        *(make_article("a", n) for n in range(41, 200)),
        make_article("b", 0, "qa", "Tell your friends."),
        *(make_article("b", n) for n in range(1, 40)),
    ]
    urls, html, expected = zip(*cases)
    pages = make_df(spark, page_id=range(len(cases)), url=urls, html=html)
    for cohort_pages in (1_000, 16):
        texts = extract_main_text(pages, cohort_pages)
        assert rows(texts, "page_id", "text") == list(enumerate(expected))


def test_handles_edge_cases_and_empty_input(spark):
    cases = [
        (None, None, "<p>No id", "No id"),
        (1, "no url at all", None, ""),
        (2, "//a.example", "<nav>Menu</nav><footer>Only furniture</footer>", ""),
        (3, "//b.example", "<div>" * 5_000 + "Deep", "Deep"),
        *[(4, "//c.example", LONG_TEXT.replace("\n", "<p>"), LONG_TEXT)] * 2,
        (5, "//d.example", "<p>Cut off<script>var", "Cut off"),
        (6, "//e.example", f"<p>&#{'9' * 5_000};", "�"),
    ]
    page_id, url, html, _ = zip(*cases)
    pages = with_conflicting_columns(
        make_df(spark, page_id=page_id, url=url, html=html, text=html)
    )
    assert rows(extract_main_text(pages)) == [(*case[:2], case[3]) for case in cases]
    assert rows(extract_main_text(pages.limit(0))) == []
