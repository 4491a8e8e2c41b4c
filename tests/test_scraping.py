"""Tests for scraping rules on malformed HTML."""

import re
import time

import pytest

from claimloom.functions import html
from claimloom.functions.html import Rule, SelectorStep, scrape
from claimloom.plans.scraping.queries import configured_page_scrape
from claimloom.plans.scraping.records import scrape_records
from claimloom.session import create_small_dataframe
from tests.brute_force import parse_html, extract_text
from tests.support import assert_same_rows, collect_sorted_rows, read_table_rows


@pytest.mark.parametrize(
    ("html", "tags", "texts"),
    [
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", ["li"], ["a", "bc", "c", "d"]),
        (
            "<table><tr><td>a<td>b<tr><td><table><tr><td>c</table>d</table>e",
            ["tr"],
            ["ab", "cd", "c"],
        ),
        ("<p><b>a<br>b<p>c<div>d</div>", ["p"], ["ab", "c"]),
        ("<div><div><b>once</b></div></div>", ["div", "b"], ["once"]),
        ("<b title='> <b>no</b>'>a < b</i> c</B >", ["b"], ["a < b c"]),
        (
            "<b>a<!-- <b>no</b> --><SCRIPT>'</b>'</script><style>b{}</style>z</b><!-- <b>open",
            ["b"],
            ["az"],
        ),
        (
            "<b>&nbsp;&amp;lt;\n&#x1F600; &copy; </b><b>never closed",
            ["b"],
            ["&lt; 😀 ©", "never closed"],
        ),
        ("<div>" * 5000 + "<b>deep</b>", ["b"], ["deep"]),
        (None, ["b"], []),
    ],
    ids=lambda value: str(value)[:20],
)
def test_scrape_follows_browser_nesting_rules(spark, html, tags, texts):
    scraped = scrape(
        "html", Rule([SelectorStep(tag) for tag in tags], {"text": Rule()})
    )
    assert (
        create_small_dataframe(spark, [(html,)], "html string")
        .select(scraped["text"])
        .first()[0]
        == texts
    )


def test_extracts_titles_links_and_paragraphs_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table_rows(sample_dir, "pages"):
        tree = parse_html(html)
        page_fields = {
            name: extract_text(tree.find(f".//{tag}"))
            for name, tag in [
                ("title", "title"),
                ("headline", "h1"),
                ("footer", "footer"),
            ]
        }
        records_by_rule = {
            "page": [{"language": tree.find("html").get("lang"), **page_fields}],
            "navigation_link": [
                {"label": extract_text(link), "target": link.get("href")}
                for link in tree.findall(".//nav//a")
            ],
            "paragraph": [
                {"text": extract_text(parse_html(f"{inner_html}<br>"))}
                for inner_html in re.findall(r"(?s)<p>(.*?)(?=</?p>|</article>)", html)
            ],
        }
        for rule, records in records_by_rule.items():
            for record_no, record in enumerate(records, start=1):
                expected += [
                    (page_id, url, rule, record_no, *field)
                    for field in record.items()
                    if field[1] is not None
                ]
    assert_same_rows(configured_page_scrape(spark, sample_dir), expected)


def test_missing_pages_and_fields_produce_no_rows(spark, awkward_dir):
    assert collect_sorted_rows(
        configured_page_scrape(spark, awkward_dir).drop("url")
    ) == [
        (2, "navigation_link", 1, "label", "x"),
        (2, "navigation_link", 2, "label", ""),
        (2, "navigation_link", 2, "target", "/y?a&b"),
        (2, "page", 1, "language", "en"),
        (2, "paragraph", 1, "text", "1"),
        (2, "paragraph", 2, "text", "2"),
    ]


def test_nested_fields_serialize_to_json_and_siblings_stop_at_next_record(spark):
    pages_df = create_small_dataframe(
        spark, [("<dl><dt>A<dd>1<dd>2<dt>B<dd>3</dl><dd>4",)], "html string"
    )
    meanings_rule = {"select": [{"tag": "dd", "sibling": True}], "fields": {"n": {}}}
    records_df = scrape_records(
        pages_df,
        {"term": {"select": [{"tag": "dt"}], "fields": {"meanings": meanings_rule}}},
    )
    assert collect_sorted_rows(records_df, "record_no", "field_value") == [
        (1, '[{"n":"1"},{"n":"2"}]'),
        (2, '[{"n":"3"}]'),
    ]


def test_rejects_rule_without_fields(spark):
    with pytest.raises(ValueError, match="fields"):
        scrape_records(
            create_small_dataframe(spark, [], "html string"),
            {"title": {"select": [{"tag": "title"}]}},
        )


def test_unmatched_end_tags_do_not_scan_open_element_stack():
    start_time = time.process_time()
    page = html._ParsedPage("<i><table>" + "<b>" * 30_000 + "</i></u>" * 30_000)
    assert len(page.elements) == 30_003
    assert time.process_time() - start_time < 5
