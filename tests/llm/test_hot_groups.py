"""End-to-end data skew tests: one hot key holds a third of the rows, with no full-table broadcasts."""

import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.decontamination import build_contamination_report
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.line_dedup import drop_boilerplate_lines
from tallyhouse.llm.web_archive import read_archive_inventory, archive_pages
from tests.llm.corpus import documents, generate_text, table
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("nothing_is_small")

IDS = range(7_500)
PAGE_SCHEMA = "page_id long, url string, html string"
COMMON_TEXT = generate_text(60, -1)


def test_near_dedup_keeps_groups_bounded_and_work_linear(spark, monkeypatch):
    def spy_map_groups(df, keys, *args):
        group_sizes.extend(
            size for (size,) in collect_sorted_rows(df.groupBy(*keys).count(), "count")
        )
        return map_groups(df, keys, *args)

    group_sizes = []
    map_groups = near_dedup.map_groups
    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    text_factories = (
        lambda n: "the same",
        lambda n: f"{COMMON_TEXT} {n}",
        lambda n: generate_text(20, n),
    )
    docs = documents(spark, ((n, text_factories[n % 3](n)) for n in IDS))
    components = near_dedup.find_near_duplicates(docs, block_docs=100)
    assert collect_sorted_rows(components, "doc_id", "component_id") == [
        (n, (0, 1, n)[n % 3]) for n in IDS
    ]
    assert max(group_sizes) < 300 and sum(group_sizes) <= 2 * len(IDS) / 3


def test_contamination_report_with_hot_benchmark_item(spark):
    docs = documents(
        spark, ((n, generate_text(20, n + 2) if n % 3 else COMMON_TEXT) for n in IDS)
    )
    report = build_contamination_report(
        docs, table(spark, [(1, COMMON_TEXT)], "item_id long, text string")
    )
    assert collect_sorted_rows(report, "doc_id", "contaminated") == [
        (n, n % 3 == 0) for n in IDS
    ]


def test_boilerplate_removal_with_hot_host_and_line(spark):
    rows = ((n, "a.test", str(n) if n % 3 else f"menu\n{n}") for n in IDS)
    cleaned = drop_boilerplate_lines(
        table(spark, rows, "doc_id long, url string, text string")
    )
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [(n, str(n)) for n in IDS]


def test_extracts_and_archives_frequently_recrawled_page(spark, tmp_path):
    page_keys = [n if n % 3 else 0 for n in IDS]
    rows = (
        (n, f"http://a.test/{k}", f"<p>{COMMON_TEXT}<p>{k}")
        for n, k in enumerate(page_keys)
    )
    pages = table(spark, rows, PAGE_SCHEMA)
    texts = collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    assert texts == list(enumerate(map(str, page_keys)))

    archive_pages(pages, str(tmp_path))
    revisits = read_archive_inventory(spark, str(tmp_path)).filter(
        "refers_to = 0 AND is_intact"
    )
    assert collect_sorted_rows(revisits, "page_id") == [(n,) for n in IDS[3::3]]
