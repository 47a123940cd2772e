"""Tests for line-level boilerplate removal. All sites and pages defined here are synthetic."""

from collections import Counter

from adtally.llm import corpus, queries
from adtally.llm.boilerplate import drop_boilerplate
from adtally.llm.web import extract_host, extract_visible_text
from tests.llm.corpora import (
    to_sorted_tuples,
    uses_python_udf,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, host string, text string"


def reference_remove_boilerplate(
    pages, max_ratio=corpus.BOILERPLATE_RATIO, min_pages=corpus.BOILERPLATE_MIN_PAGES
):
    def normalize(line):
        return line.strip(" \t\r\f\v")

    pages_per_host = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for _, host, text in pages
        if host
        for line in set(map(normalize, text.split("\n"))) - {""}
    )
    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        content_lines = [
            line
            for line in lines
            if (n := doc_freq[host, normalize(line)]) < min_pages
            or n / pages_per_host[host] <= max_ratio
        ]
        yield page_id, host, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def test_drops_only_lines_above_per_host_page_ratio(unbroadcast):
    rows = [
        (1, "a", "Menu\nhalf\n\nfirst\nMenu"),
        (2, "a", " Menu\r\nhalf\n\nsecond"),
        (3, "a", "Menu\n\nagain\nagain\nagain"),
        (4, "a", None),
        (5, "b", "Menu"),
        (6, None, "Menu"),
        (7, None, "Menu"),
        (None, "c", "copy"),
        (None, "c", "copy"),
    ]
    cleaned = drop_boilerplate(
        with_clashing_columns(table(unbroadcast, rows, PAGES_SCHEMA), "lines"),
        max_ratio=0.5,
    )
    assert not uses_python_udf(cleaned)
    assert to_sorted_tuples(cleaned) == [
        (None, "c", "", 1, 1),
        (None, "c", "", 1, 1),
        (1, "a", "half\n\nfirst", 5, 2),
        (2, "a", "half\n\nsecond", 4, 1),
        (3, "a", "\nagain\nagain\nagain", 5, 1),
        (4, "a", "", 0, 0),
        (5, "b", "Menu", 1, 0),
        (6, None, "Menu", 1, 0),
        (7, None, "Menu", 1, 0),
    ]


def test_removes_all_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(50_000))
    cleaned = drop_boilerplate(
        table(
            spark,
            [(page_id, "a", f"{boilerplate}\nend {page_id}") for page_id in (1, 2)],
            PAGES_SCHEMA,
        )
    )
    assert to_sorted_tuples(cleaned) == [
        (page_id, "a", f"end {page_id}", 50_001, 50_000) for page_id in (1, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_host_and_visible_text_from_raw_pages(spark):
    html = '<title>T</title><SCRIPT>a="</p>"</script><!-- <p>x --><p>1 < 2 <b>&amp;lt;</b><br/> next </p><style>cut'
    rows = [
        (1, "HTTPS://me@WWW.Example.com.:80/a b?x=@", html),
        (2, "no url", None),
        (3, None, "<p></p>"),
    ]
    pages = table(spark, rows, "page_id bigint, url string, html string")
    assert to_sorted_tuples(
        pages.select("page_id", extract_host("url"), extract_visible_text("html"))
    ) == [
        (1, "www.example.com", "T\n1 < 2 &lt;\nnext"),
        (2, None, ""),
        (3, None, ""),
    ]


def test_query_matches_reference_implementation(spark, samples):
    sf_dir = str(samples / "sf0.1")
    pages = to_sorted_tuples(
        corpus.read(spark, sf_dir, "pages").select(
            "page_id", extract_host("url"), extract_visible_text("html")
        )
    )
    cleaned = to_sorted_tuples(queries.pages_without_boilerplate(spark, sf_dir))
    assert cleaned == list(reference_remove_boilerplate(pages))
    assert sum(row[4] for row in cleaned) > 0
