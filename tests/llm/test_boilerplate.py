"""Tests for boilerplate removal based on per-host line frequency."""

import random
from collections import Counter

from pyspark.sql import functions as F

from editpulse.llm import queries
from editpulse.llm.boilerplate import drop_boilerplate, host_of, visible_text
from editpulse.llm.corpus import PAGES
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import df_from_tuples, collect_tuples

PAGE_SCHEMA = "doc_id bigint, host string, text string"


def brute_force(pages: list[tuple], max_ratio: float, min_pages: int) -> list[tuple]:
    def split_and_strip(text: str | None) -> list[str]:
        return [line.strip(" \t\r") for line in (text or "").split("\n")]

    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, text in pages for line in set(split_and_strip(text))
    )
    boilerplate = {
        (host, line)
        for (host, line), n in pages_per_line.items()
        if host is not None
        and line
        and n >= min_pages
        and n / pages_per_host[host] > max_ratio
    }
    results = []
    for doc_id, host, text in pages:
        lines = list(zip((text or "").split("\n"), split_and_strip(text)))
        retained_lines = [
            line for line, stripped in lines if (host, stripped) not in boilerplate
        ]
        non_blank_count = sum(bool(stripped) for _, stripped in lines)
        results.append(
            (
                doc_id,
                host,
                non_blank_count,
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sorted(results)


def apply_to_values(spark, column_fn, values: list[str | None]) -> list[str | None]:
    df = df_from_tuples(spark, "n int, value string", enumerate(values))
    return [
        value
        for _, value in collect_tuples(
            df.select("n", column_fn(F.col("value")).alias("value"))
        )
    ]


def test_detects_boilerplate_per_host(spark):
    texts_by_host = {
        "small": ["menu\none", " menu\r\n\ntwo\nmenu", "three\nthree\nthree"],
        "large": ["menu", "menu", "four", None],
        "single": ["menu"],
        None: ["menu", "menu"],
    }
    rows = [(host, text) for host, texts in texts_by_host.items() for text in texts]
    pages_df = df_from_tuples(
        spark, PAGE_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )
    actual = collect_tuples(drop_boilerplate(pages_df, max_ratio=0.5, min_pages=2))
    assert actual[:2] == [(0, "small", 2, 1, "one"), (1, "small", 3, 2, "\ntwo")]
    assert [row[3:] for row in actual[2:]] == [(0, text or "") for _, text in rows[2:]]


def test_skewed_hosts_and_edge_case_texts_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def make_page(num_lines: int) -> str:
        return "\n".join(
            f"line {int(rng.paretovariate(0.7))}" for _ in range(num_lines)
        )

    texts = (
        [make_page(rng.randint(1, 9)) for _ in range(300)]
        + EDGE_CASE_TEXTS * 3
        + [make_page(40_000)]
    )
    pages = [
        (n, rng.choice(["hot", "hot", "a", "b", "", None]), t)
        for n, t in enumerate(texts)
    ]
    result_df = drop_boilerplate(
        df_from_tuples(spark, PAGE_SCHEMA, pages).repartition(3), 0.2, 3
    )
    assert collect_tuples(result_df) == brute_force(pages, 0.2, 3)


def test_extracts_host_from_url(spark):
    cases = {
        "HTTPS://user:x@WWW.Site.example:8080/a?b=//c": "site.example",
        "//m.site.example#top": "m.site.example",
        "http://[::1]:80/a@b": "[::1]",
        "no address": None,
        None: None,
    }
    assert apply_to_values(spark, host_of, list(cases)) == list(cases.values())


def test_extracts_visible_text_from_html(spark):
    cases = {
        '<!DOCTYPE html><script>t="</p>"</script><p>A <b>b</b><br>c</p> <!-- <p>x --><li>d': (
            "A b\nc\nd"
        ),
        '<A href="/">1 < 2</A> &amp;lt; &copy;<STYLE>never closed': "1 < 2 &lt; ©",
        "<div>" * 50_000 + "deep": "deep",
        None: None,
    }
    assert apply_to_values(spark, visible_text, list(cases)) == list(cases.values())


def test_sample_pages_match_brute_force(spark, sample_data):
    pages_df = PAGES.read(spark, sample_data)
    pages = collect_tuples(
        pages_df.select("page_id", host_of(pages_df.url), visible_text(pages_df.html))
    )
    actual = collect_tuples(queries.pages_without_boilerplate(spark, sample_data))
    assert actual == brute_force(pages, 0.05, 3)
    assert any(num_dropped for _, _, _, num_dropped, _ in actual)
