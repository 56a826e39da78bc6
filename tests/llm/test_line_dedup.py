from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.line_dedup import drop_boilerplate_lines
from tallyhouse.llm.urls import extract_host, extract_path
from tests.llm.corpus import query_duckdb, table, with_conflicting_columns, words
from tests.support import assert_tables_equal, collect_sorted_rows

PAGE_SCHEMA = "doc_id long, url string, text string"


def test_matches_sql(spark, larger_dir, either_plan):
    actual = queries.without_site_boilerplate(spark, larger_dir).toArrow()
    assert_tables_equal(
        actual, query_duckdb(larger_dir, queries_sql.WITHOUT_SITE_BOILERPLATE)
    )
    assert sum(actual["n_lines_dropped"].to_pylist()) > 0


def test_line_frequency_threshold_applies_per_host(spark):
    def make_pages(host, num_pages, num_with_menu):
        return [
            (
                n,
                f"https://{host}/{n}",
                f"menu\n{n}\nmenu" if n < num_with_menu else str(n),
            )
            for n in range(num_pages)
        ]

    rows = (
        make_pages("over.test", 7, 4)
        + make_pages("exactly.test", 8, 4)
        + make_pages("tiny.test", 2, 2)
    )
    cleaned = drop_boilerplate_lines(table(spark, rows, PAGE_SCHEMA), ratio=0.5)
    assert collect_sorted_rows(cleaned.filter("n_lines_dropped > 0")) == [
        (n, f"https://over.test/{n}", str(n), 3, 2) for n in range(4)
    ]
    assert cleaned.count() == len(rows)


def test_edge_case_rows(spark, either_plan):
    long_text = "\n".join(words(50_000, 1))
    rows = [
        (1, None, " ad \r\n\n keep \n"),
        (None, "", "ad"),
        (2, None, f"{long_text}\nad"),
        (3, None, None),
        (4, None, ""),
        *[(5, "http://copies.test", "same\n")] * 3,
    ]
    pages = with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    cleaned = drop_boilerplate_lines(pages)
    assert cleaned.columns == [*pages.columns, "n_lines", "n_lines_dropped"]
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_lines_dropped"
    ) == [
        (None, "", 1, 1),
        (1, "\n keep \n", 4, 1),
        (2, long_text, 50_001, 1),
        (3, None, 0, 0),
        (4, "", 1, 0),
        *[(5, "", 2, 1)] * 3,
    ]


def test_empty_input(spark):
    assert drop_boilerplate_lines(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_url_host_and_path(spark):
    cases = [
        (None, "", ""),
        ("//cdn.test", "cdn.test", ""),
        ("/only/path", "", "/only/path"),
        ("HTTP://who@A.Test:80/a b@c?q=1#top", "a.test", "/a b@c?q=1"),
        ("http://[::1]:8/x", "[::1]", "/x"),
        ("site7", "site7", ""),
    ]
    urls = table(spark, [case[:1] for case in cases], "url string")
    assert (
        collect_sorted_rows(
            urls.select("url", extract_host("url"), extract_path("url"))
        )
        == cases
    )
