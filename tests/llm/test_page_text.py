"""Page texts of made-up hosts: what their template is, what is not, and pages that never end a tag."""

import time

import pytest

from sheaf.llm import page_text

SCHEMA = "page_id long, url string, html string, host string"  # with a column whose name the operator uses itself


def extracted(spark, pages):
    rows = [(k, "http://h.org/", p, "x") for k, p in enumerate(pages)]
    return [r["text"] for r in sorted(page_text.extract_pages(spark.createDataFrame(rows, SCHEMA)).collect())]


def test_nested_divisions_keep_title_and_lead(spark):
    got = extracted(spark, [f"<div><h1>Title {k}</h1><p>Lead {k}</p><div class=x1>Body {k}, which is longer</div></div>" for k in range(5)])
    assert got == [f"Title {k}\n\nLead {k}\n\nBody {k}, which is longer" for k in range(5)]


def test_repeated_notice_goes_under_any_name(spark):
    got = extracted(spark, [f"<article><div class='x7'>Buy now</div><div class='x8'><p>Text {k}</p></div></article>" for k in range(5)])
    assert got == [f"Text {k}" for k in range(5)]


def test_copies_of_a_page_are_no_template(spark):
    same = "<article><h1>News</h1><p>The only text</p></article>"
    assert extracted(spark, [same] * 6 + ["<article><p>Other</p></article>"]) == ["News\n\nThe only text"] * 6 + ["Other"]


def test_form_around_the_page_is_its_frame(spark):
    got = extracted(spark, [f"<form><nav>Menu</nav><p>A long enough text {k}</p><form>Name</form></form>" for k in range(2)])
    assert got == [f"A long enough text {k}" for k in range(2)]


@pytest.mark.parametrize("piece", ["<a b", "<!a", "<div>", "<b><p></i>", "<a '", "<script", "&#x", "</div"])
def test_malformed_pages_take_time_in_proportion(piece):
    start = time.process_time()
    page_text.parse(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_null_and_empty_pages(spark):
    assert extracted(spark, [None, ""]) == ["", ""]
    assert page_text.extract_pages(spark.createDataFrame([], SCHEMA)).count() == 0
