"""Tests for page parsing and classification. All HTML is synthetic, and much of it is malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartwright import schemas
from chartwright.functions.markup import ROW_CLASS, ChartRowParser
from chartwright.operators import pages
from chartwright.plans.pages import page_slots
from tests import page_tree
from tests.helpers import (
    assert_same_table,
    database,
    list_row,
    make_timestamp,
    make_page,
    collect_sorted_rows,
    saturday,
)

ROW = list_row(1, "Sky", "Amy")
FINDER = ChartRowParser()


@pytest.mark.parametrize(
    ("before", "slot"),
    [
        ("", 1),
        ("text<!-- <div> -->", 1),
        ("<hr><br/><img src=a>", 4),
        ("<p>unclosed", 2),
        ("</p>", 2),
        ("</b></li>", 1),
        ('<a title="a > b <div>">x</a>', 2),
        (f"<script>let a = 1 < 2, row = '{ROW}'</script>", 2),
        (f"<!-- {ROW} -->", 1),
        (f"<textarea>{ROW}</TEXTAREA >", 2),
        ("<svg><path/><g><path/></g></svg><svg/>", 3),
        ("<div><span><b></div>", 2),
        ("<h1>a</h2>", 2),
        ("<table><tr><td>a</table>", 2),
        (f'<div class="{ROW_CLASS}-end"></div><div id="{ROW_CLASS}"></div>', 3),
    ],
)
def test_slot_is_row_position_among_sibling_elements(before, slot):
    assert FINDER.find(f"<main>{before}{ROW}</main>", 10) == [(slot, "1", "Sky", "Amy")]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("\n <a>Amy</a> And <b> Bob </b>", "AmyAndBob"),
        ("&nbsp;A&amp;B &#x1F600; &lt;i&gt;\u3000", "A&B \U0001f600 <i>"),
        ("Amy <!-- note --> Lee", "AmyLee"),
        ("Amy </i> Lee", "Amy  Lee"),
        ("RE-\r\nENTRY 1 < 2", "RE-\nENTRY 1 < 2"),
        (" ", ""),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}98;", "\ufffdb", id="long references"
        ),
    ],
)
def test_field_text_concatenates_stripped_text_nodes(markup, text):
    assert FINDER.find(ROW.replace("Amy", markup) * 3, 10) == [
        (slot, "1", "Sky", text) for slot in (1, 2, 3)
    ]


@pytest.mark.parametrize("wrapper", ["<html><head></head><body><main>", "<body>", ""])
@pytest.mark.parametrize(
    ("markup", "n_elements"),
    [
        ("<a href=x><div>ad</a></div>", 2),
        ("<b><span><div><p>ad</b></p></div>", 2),
        ("<body class=again>", 0),
        ("<html><head></head><body><p>pasted page</p></body></html>", 1),
        ("<td>", 0),
        ("<tr><th>ad</th></tr>", 0),
        (f"<template>{list_row('{{rank}}')}</template>", 1),
        (
            f"<template><template></template>{list_row('{{rank}}')}<table><td></template>",
            1,
        ),
    ],
)
def test_stray_and_misnested_tags_do_not_drop_rows(wrapper, markup, n_elements):
    rows = [list_row(position) for position in range(1, 11)]
    html = "".join([wrapper, *rows[:3], markup, *rows[3:]])
    expected = [(n + n_elements * (n > 3), str(n), "Song", "Amy") for n in range(1, 11)]
    assert FINDER.find(html, 60) == FINDER.find(html, 60) == expected


def test_ignores_rows_and_text_inside_template_elements():
    template_row = list_row("{{rank}}")
    row = ROW.replace("Amy", "A<template>unseen</template>my")
    html = f"<body><template>{template_row}</template><main>{row * 2}</main>"
    assert FINDER.find(html, 60) == [(1, "1", "Sky", "Amy"), (2, "1", "Sky", "Amy")]


def test_head_elements_do_not_count_toward_body_slots():
    head = "<meta charset=utf-8><title>Top</title><script></script>"
    assert FINDER.find(head + ROW, 9)[0][0] == 1
    assert FINDER.find(f"{head}<body><script></script>{ROW}", 9)[0][0] == 2


def test_joins_text_nodes_with_custom_separator():
    html = ROW.replace("Amy", "<a>Amy</a> And <a>Bob</a>")
    assert ChartRowParser(" ").find(html, 1) == [(1, "1", "Sky", "Amy And Bob")]


def test_tolerates_uppercase_tags_single_quotes_and_unclosed_list_items():
    malformed_row = (
        ROW.replace("</li>", "")
        .replace('"', "'")
        .replace("div", "DIV")
        .replace("<ul", "<UL")
    )
    assert FINDER.find(malformed_row, 1) == FINDER.find(ROW, 1)


def test_each_field_uses_first_match_in_document():
    html = f"<main>{list_row(1, 'Sky', None)}</main><aside>{list_row(9, 'Ad', 'Bob') * 3}</aside>"
    assert FINDER.find(html, 2) == [(1, "1", "Sky", "Bob"), (2, "9", "Ad", "Bob")]


def test_parses_page_truncated_at_any_offset():
    for end in range(len(ROW) + 1):
        FINDER.find(ROW + ROW[:end], 2)
    assert FINDER.find(ROW[: ROW.index("ky</h3>")], 1) == [(1, "1", "S", None)]
    assert FINDER.find(ROW[: ROW.index("an>Amy")], 1) == [(1, "1", "Sky", None)]


_PIECES = [
    ROW,
    ROW,
    list_row(2, "Sea", None),
    ROW.replace("</li>", ""),
    ROW.removesuffix("</div>"),
]
_PIECES += [
    "<div>",
    "</div>",
    "<ul>",
    "</ul>",
    "<hr>",
    " text ",
    "<!-- c -->",
    "<div><p>ad</div>",
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_PIECES), max_size=14))
def test_single_pass_parser_matches_tree_parser(fragments):
    html = "".join(fragments)
    assert FINDER.find(html, 6) == page_tree.parse_slots(html, 6)


def test_page_slots_query_matches_tree_parser(spark, data_dir):
    expected = database(data_dir).sql("FROM parsed_slots").to_arrow_table()
    assert_same_table(page_slots(spark, data_dir), expected)


def test_classifies_responses_for_three_position_chart(spark):
    def make_rows_html(*positions):
        return "".join(map(list_row, positions))

    cases = [
        (make_rows_html(1, 2, 3, "-"), "complete", 3),
        ("<hr>" * 50 + make_rows_html(1, 2, 3), "complete", 3),
        ("<hr>" * 51 + make_rows_html(1, 2, 3), "shell", 0),
        (
            make_rows_html(1) + list_row("-", credit=None) + make_rows_html("+03"),
            "complete",
            2,
        ),
        (make_rows_html(1, 2) + list_row(3, credit=None), "shell", 0),
        (make_rows_html(3, 2, 1), "complete", 1),
        (make_rows_html(1, 1, 1, 3), "complete", 3),
        (make_rows_html(1, "2.0", 3), "bad_position", 0),
        (make_rows_html(2**31), "bad_position", 0),
        (None, "shell", 0),
    ]
    raw_pages = [
        (n, "top", saturday(0), 1, 200, make_timestamp(0), case[0])
        for n, case in enumerate(cases)
    ]
    classified_df = pages.classify_responses(
        spark.createDataFrame(raw_pages, schemas.RAW_PAGES),
        spark.createDataFrame([(1, "top", 3, [])], schemas.CATALOG),
    )
    assert collect_sorted_rows(
        pages.page_status(classified_df), "run_id", "outcome", "n_entries"
    ) == [(n, *case[1:]) for n, case in enumerate(cases)]


@pytest.mark.parametrize(
    ("legacy", "entry"),
    [(True, ("RE", "S AndyWithBob")), (False, ("RENEW", "Sandy With Bob"))],
)
def test_legacy_flag_selects_entry_cleaning_rules(spark, legacy, entry):
    html = ROW.replace("Sky", "RENEW").replace("Amy", "<a>Sandy</a> With <a>Bob</a>")
    response = (1, "top", saturday(0), 1, 200, make_timestamp(0), html)
    classified_df = pages.classify_responses(
        spark.createDataFrame([response], schemas.RAW_PAGES),
        spark.createDataFrame([(1, "top", 1, [])], schemas.CATALOG),
        legacy,
    )
    assert collect_sorted_rows(
        pages.page_entries(classified_df), "song_title", "artist"
    ) == [entry]


def test_extract_slots_limits_output_batch_size(spark, monkeypatch):
    html = make_page(*[f"Song {n}" for n in range(100)])
    rows = [
        (1, "top", saturday(week), 1, 200, make_timestamp(0), html)
        for week in range(300)
    ]
    responses_df = spark.createDataFrame(rows, schemas.RAW_PAGES)
    catalog_df = spark.createDataFrame(
        [("top", 100)], "chart_name string, chart_length int"
    )

    def map_in_single_batch(df, parse, schema):
        return list(parse(iter(df.toArrow().combine_chunks().to_batches())))

    monkeypatch.setattr(type(responses_df), "mapInArrow", map_in_single_batch)
    batches = pages.extract_slots(responses_df, catalog_df)
    assert [len(slots) for batch in batches for slots in batch["slots"]] == [100] * 300
    assert max(map(len, batches)) * len(html) < 2 << 20
