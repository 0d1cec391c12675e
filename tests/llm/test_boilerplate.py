"""Tests for boilerplate removal, which drops lines based on their document frequency within a site."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from caudal.llm.boilerplate import remove_boilerplate
from caudal.llm.corpus import SCHEMAS
from caudal.llm.expressions import search_sorted
from caudal.llm.queries import boilerplate_free_pages
from caudal.llm.urls import extract_host
from caudal.sources.tables import table_path
from tests.llm.support import documents
from tests.support import make_arrow_table, make_df, collect_dicts, collect_tuples

LONG_TEXT = "\n".join(f"line {i}" for i in range(20_000))

# (input, expected) text per site, removing lines found on more than half of the site's pages and on at least two.
PAGES = {
    "shop": [
        ("menu\na\nhalf\n \nmenu", "a\nhalf\n "),
        ("menu\nb\nhalf\n ", "b\nhalf\n "),
        ("Menu\nc\nc\nc\n ", "Menu\nc\nc\nc\n "),
        ("menu", ""),
    ],
    "blog": [("menu\nd", "menu\nd"), ("e", "e"), (None, None), ("", "")],
    "mirror": [("copied\ntext", "copied\ntext")] * 5,
    "manual": [(f"{LONG_TEXT}\nf", "f"), (f"g\n{LONG_TEXT}", "g")],
    None: [("h\nfooter", "h"), ("i\nfooter", "i")],
}


@pytest.fixture(scope="module")
def cleaned(cluster) -> list[dict]:
    rows = [
        {"doc_id": None, "source": site, "text": text}
        for site, pages in PAGES.items()
        for text, _ in pages
    ]
    docs_df = documents(cluster, rows)
    result_df = remove_boilerplate(docs_df, col("source"), ratio=0.5, min_pages=2)
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    return collect_dicts(result_df)


@pytest.mark.parametrize("site", PAGES)
def test_removes_boilerplate_per_site(cleaned, site):
    actual = [row["text"] for row in cleaned if row["source"] == site]
    assert sorted(actual, key=str) == sorted(
        (expected for _, expected in PAGES[site]), key=str
    )


def test_counts_removed_lines_and_preserves_other_columns(cleaned):
    assert sorted(
        row["n_removed_lines"] for row in cleaned if row["source"] == "shop"
    ) == [0, 1, 1, 2]
    assert {
        (row["boilerplate"], row["kept_lines"], row["site"]) for row in cleaned
    } == {("extra",) * 3}


def test_groups_pages_by_url_host(spark):
    hosts = ["a.example", "A.EXAMPLE", "a.example", "b.example"]
    rows = [(f"http://{host}/{i}", f"{i}\nmenu") for i, host in enumerate(hosts)]
    pages_df = make_df(spark, "url string, text string", rows)
    assert collect_tuples(
        remove_boilerplate(pages_df, extract_host("url")), "text"
    ) == [("0",), ("1",), ("2",), ("3\nmenu",)]


def test_search_sorted_across_array_lengths(spark):
    cases = [
        (list(range(0, 2 * length, 2)), value)
        for length in range(10)
        for value in range(-1, 20)
    ]
    ranks_df = make_df(spark, "numbers array<int>, value int", cases).select(
        "*", search_sorted(col("numbers"), col("value"))
    )
    assert all(
        rank == sum(number <= value for number in numbers)
        for numbers, value, rank in collect_tuples(ranks_df)
    )


def test_crawled_pages_match_per_host_line_count_reference(spark, tmp_path):
    """The pages are made up for the test."""
    rng, page_contents = random.Random(1), []
    for i in range(900):
        lines = [
            f"own {i}",
            *(f"notice {int(rng.paretovariate(0.6))}" for _ in range(4)),
        ]
        page_contents.append(
            (rng.choice(["big.test"] * 6 + ["BIG.test", "small.test", ""]), lines)
        )
    html_template = "<title>t</title><script>'</p>'</script><!-- <p>x --><ul><li><b>{}</b></li></ul>"
    pages = [
        (n, host and f"http://{host}/", html_template.format("<br>".join(page_lines)))
        for n, (host, page_lines) in enumerate(page_contents)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["pages"], [*pages, (900, "x://none", None)]),
        table_path(str(tmp_path), "pages"),
    )

    pages_per_host = Counter(host.lower() for host, _ in page_contents)
    line_counts = Counter(
        (host.lower(), line) for host, lines in page_contents for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 3 and count / pages_per_host[key[0]] > 0.01
    }
    expected = [
        "\n".join(line for line in lines if (host.lower(), line) not in boilerplate)
        for host, lines in page_contents
    ]
    assert collect_tuples(
        boilerplate_free_pages(spark, str(tmp_path)), "page_id", "text"
    ) == list(enumerate([*expected, None]))
