"""Test that full articles are extracted without boilerplate from synthetic pages of many layouts."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartwright.llm import queries
from chartwright.llm.main_text import extract_main_text, main_text
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_prose

LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1>
        <p>By someone</p></header>{body}<aside>{notice}</aside><footer>{menu}</footer></article>
        <section id=comments>{comments}</section></main><footer>{notice}</footer>""",
    "named": """<div class="page with-sidebar"><div id=topMenu>{menu}</div>
        <div class=cookie-bar><p>{notice}</p></div><div class="post tag-social"><h1>{title}</h1>
        <div class=entry>{body}<div class=ad>{notice}</div></div></div>
        <div class=comment-list>{comments}</div><form><p>{notice}</p><input></form></div>""",
    "unnamed": """<div class=a>{menu}</div><div class=b>{notice}<button>OK</button></div>
        <div class=c><h1>{title}</h1>{body}</div><div class=d>{comments}</div>
        <div class=e><h3>More</h3>{menu}</div><div class=f>{notice}</div>""",
    "by id": """<div id=a><h1><a href=/>Site</a></h1>{menu}</div><div class=post-header>
        <h1>{title}</h1></div><div id=b>{body}</div><div id=c><p>{notice}<p>{notice} {notice}
        <p>{notice} {notice} {notice}</div>""",
    "flat": """<div>{menu}</div><div>{notice}</div><h1>{title}</h1>{body}<div>{menu}</div>
        <div>{notice}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td colspan=2><div>{notice}</div></table>""",
    "in a form": """<form><nav>{menu}</nav><div><h1>{title}</h1>{body}</div></form>""",
}


def generate_sentence(n_words, seed):
    return " ".join(generate_prose(n_words, seed).split())


def build_page(layout, seed):
    rng = Random(seed)
    sizes = [60, *rng.choices([1, 3, 20, 50, 120], k=rng.randint(1, 8))]
    rng.shuffle(sizes)
    paragraphs = [generate_sentence(size, (seed, n)) for n, size in enumerate(sizes)]
    linked_paragraphs = (
        text.replace(" the ", " <a href=x>the</a> ", 1) for text in paragraphs
    )
    title = generate_sentence(5, seed)
    body = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in linked_paragraphs),
        menu=f"<ul>{'<li><a href=x>Section</a>' * 6}</ul>",
        notice=generate_sentence(18, "notice"),
        comments="".join(
            f"<div><div><a href=x>Reader</a></div><p>{generate_sentence(25, n)}</p></div>"
            for n in range(5)
        ),
    )
    head = "<title>Tab</title><style>p{}</style><script>var end='</p>'</script>"
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}", "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    for seed in range(40):
        page, article = build_page(layout, seed)
        assert main_text(page) == article


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain \n text", "plain text"),
        ("<p>a&amp;b &lt;i&gt; &#x1F600;&nbsp;c<b>d</b></p>", "a&b <i> 😀 cd"),
        pytest.param(
            f"a&#{'9' * 5000};&#{'0' * 5000}98;", "a\ufffdb", id="long references"
        ),
        ("<div>one line<br>and another</div>", "one line\nand another"),
        (
            "<p><b>unclosed<p>next<!-- note --><![odd]> one<a href='cut",
            "unclosed\nnext one",
        ),
        (
            "<p>shown<span hidden>not</span></p><p style='display: none'>not</p>",
            "shown",
        ),
        ("<nav>menu</nav><article></article><footer>a long notice</footer>", ""),
        ("<ul><li><a href=x>only</a><li><a href=x>links</a></ul>", ""),
        (
            "<article><h2 id=cookies>Cookies</h2><ul><li>flour<li>eggs",
            "Cookies\nflour\neggs",
        ),
    ],
)
def test_extracts_text_from_small_pages(page, expected):
    assert main_text(page) == expected


def test_selects_between_unmarked_regions_by_text_density():
    paragraphs = [generate_sentence(30, n) for n in range(3)]
    tag_heavy_html = "".join(f"<p>{'<i>word</i> ' * 60}</p>" for _ in range(8))
    page = f"<div>{tag_heavy_html}</div><section><div>{''.join(f'<p>{x}</p>' for x in paragraphs)}</div>"
    assert main_text(page) == "\n".join(paragraphs)


def test_extracts_full_article_split_across_sections_or_divs():
    blocks = [generate_sentence(size, size) for size in (3, 70, 2, 4, 5, 40)]
    pairs = zip(blocks[::2], blocks[1::2])
    sections = "".join(
        f"<section><h2>{heading}</h2><p>{body}</p></section>" for heading, body in pairs
    )
    assert main_text(f"<div>{sections}</div>") == "\n".join(blocks)
    assert main_text(
        f"<div>{''.join(f'<div>{x}</div>' for x in blocks)}</div>"
    ) == "\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><p>{}</p><div class=x><p>{}</p><p>{}</p></div><p>{}</p></main>",
        "<div class=post><h1>{}</h1><div class=x><p>{}<p>{}</div><div class=y><p>{}<p>{}</div>",
        "<div><h1>{}</h1><p>{}</p><div class=x><p>{}</p><p>{}</p><p>{}</p></div></div>",
    ],
)
def test_includes_lead_and_paragraphs_in_separate_wrappers(layout):
    blocks = [generate_sentence(size, size) for size in (4, 40, 200, 150, 3)]
    menu = "<p><a href=x>Section</a>" * 5
    assert main_text(f"<div>{menu}</div>{layout.format(*blocks)}") == "\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<a href=x>Home<div><h1>{}</h1><p>{}</p><p>{}</p></div>",
        "<article><a name=top><h1>{}</h1><p>{}</p><p>{}</p></a></article>",
        "<article><h1>{}</h1><a href=1>one <a href=2>two</a><p>{}</p><p>{}</p></article>",
        "<div><h1>{}</h1><p>{}</p><p>{}</p><a href=x><h3>Next</h3><p>{other}</p></a></div>",
        "<form><nav><a href=x>Section</a></nav><div><h2>{}</h2><p>{}</p><p>{}</p></div></form>",
        "<div class=sidebar-wrap><main><h2>{}</h2><p>{}<p>{}</main></div><div>{other}</div>",
        "<article><h1>{}</h1><p>{}<p>{}<section><article><p>{other}</article></section></article>",
        "<article><h1>{}</h1><article><p>{}</article><article><p>{}</article></article>",
        "<article><h1>{}</h1><article><p>{}</article><p>{}</article>",
        "<article><h1>{}</h1><p>{}</p> <ins class=advert><b>Buy</b> {other}</ins> <p>{}</article>",
        "<article><h1>{}</h1><p>{}</p><pre><span class=comment>{}</span></pre></article>",
    ],
)
def test_handles_unclosed_links_wrappers_replies_and_inline_ads(layout):
    blocks = [generate_sentence(size, size) for size in (4, 40, 50)]
    assert main_text(
        layout.format(*blocks, other=generate_sentence(30, "other"))
    ) == "\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=main-side><h1>{}</h1><p>{}<p>{}</div><div class=comments>{long}</div>",
        "<article class=comments-open><h1>{}</h1><p>{}<p>{}</article><aside>{long}</aside>",
        "<div class=layout-sidebar><article><h1>{}</h1><p>{}<p>{}</article></div><footer>{long}",
        "<div aria-hidden=true><h1>{}</h1><p>{}<p>{}</div><div role=dialog>{long}</div>",
        "<nav><ul><li><a href=x>Home</a></ul><article><h1>{}</h1><p>{}<p>{}</article>",
        "<header><a href=x>Home</a><main><h1>{}</h1><p>{}<p>{}</main>",
        "<div class=sidebar><h1>About</h1>{long}</div><div><h1>{}</h1><p>{}<p>{}</div>",
        "<aside><h1>About</h1>{long}</aside><div><h2>{}</h2><p>{}<p>{}</div>",
        "<article><h1>{}</h1><p>{}<div aria-hidden=true>{long}</div><p>{}</article>",
        "<article><h1>{}</h1><p>{}<div aria-label=Advertisement>{long}</div><p>{}</article>",
        "<article><h1>{}</h1><p>{}<div aria-label='Social life'><p>{}</div></article>",
        "<article><h1>{}</h1><p>{}<div data-ad-slot=3>{long}</div><p>{}</article>",
        "<article><h1>{}</h1><p>{}<p>{}<div itemprop=comment>{long}</div></article>",
        "<article><h1>{}</h1><p>{}<p>{}<section><h2>3 Comments</h2>{long}</section></article>",
        "<div><h2>{}</h2><p>{}<p>{}</div><div><h3>Kommentare (5)</h3>{long}</div>",
        "<div itemprop=articleBody><h2>{}</h2><p>{}<div class=x><p>{}</div></div><div>{long}</div>",
    ],
)
def test_extracts_short_article_despite_misleading_markup_and_longer_boilerplate(
    layout,
):
    blocks = [generate_sentence(size, size) for size in (4, 40, 50)]
    boilerplate = f"<p>{generate_sentence(30, 'other')}</p>" * 5
    assert main_text(layout.format(*blocks, long=boilerplate)) == "\n".join(blocks)


def test_site_header_is_not_extracted_as_article():
    assert (
        main_text("<div><header><h1>Site</h1><p>Its motto</p></header><footer>A notice")
        == ""
    )


def test_unmatched_end_tags_separate_words():
    assert main_text("<div>one</p>two</br>three</div>") == "one\ntwo\nthree"


def test_extracts_all_text_from_deeply_nested_blockquotes():
    assert main_text("<blockquote>Some words." * 30_000) == "\n".join(
        ["Some words."] * 30_000
    )


TAGS = "p div td tr table li ul a h1 article section main header nav form script b br".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&;!-[]? ",
    "&#",
    "word",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *["some longer text "] * 12]), max_size=40)
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    lines = ["Some words."] * 20_000
    long_page = "<div>" * 5000 + "".join(f"<p>{line}" for line in lines)
    rows = [(1, None, None, "x"), (2, "u", "", "x"), *[(None, "u", "a", "x")] * 2]
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([*rows, (3, "u", long_page, "x")], schema)
    assert collect_sorted_rows(extract_main_text(pages, carry=("url",))) == [
        *[(None, "u", "a")] * 2,
        (1, None, ""),
        (2, "u", ""),
        (3, "u", "\n".join(lines)),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_report_returns_article_for_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_main_text(spark, sample_dir)) == expected
