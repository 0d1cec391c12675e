"""Written rules, and templates learned from labels. The addresses are made up for the test."""

import random
from collections import defaultdict
from statistics import fmean
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from caudal.llm import urls
from caudal.llm.corpus import SCHEMAS
from caudal.llm.queries import URL_RULES, url_verdicts
from caudal.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from caudal.sources.tables import table_path
from tests.support import make_arrow_table, make_df, collect_dicts, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"
RULES = [*URL_RULES, UrlRule(ALLOW, "tie.test", "/"), UrlRule(BLOCK, "test", "/tie/")]

RULE_CASES = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://É.example.com/de/#": ("É.example.com", "/de/", "example.com/de/", "block"),
    "://org/fr/" + "x/" * 20_000: ("org", "/fr/" + "x/" * 20_000, "org/fr/", "allow"),
    "http://tie.test/tie/": ("tie.test", "/tie/", "test/tie/", "block"),
}
UNLABELLED_CASES = {
    "http://shop.test/en/ads/9001": ("/~/ads/*", "block"),
    "http://shop.test/de/ads/new-offer": ("/~/ads/*", "block"),
    "http://shop.test/de/news/9002": ("/~/news/*", "allow"),
    "http://blog.test/en/ads/9003": ("/en/ads/*", "allow"),
    "http://small.test/9004": ("/*", "allow"),
    "http://spam.org/fr/9005": ("/fr/*", "allow"),
}


def make_labelled_pages() -> list[tuple]:
    """Build training pages. On shop.test, ad pages are labelled bad and all German pages are unlabelled."""
    pages = [
        (
            f"http://shop.test/{language}/{section}/{i}",
            None if language == "de" else section == "ads",
        )
        for language in ("en", "es", "de")
        for section in ("ads", "news")
        for i in range(10)
    ]
    pages += [(f"http://blog.test/en/ads/{i}.html", False) for i in range(60)]
    pages += [(f"http://spam.org/fr/{i}", True) for i in range(20)]
    return [(None, url, bad) for url, bad in [*pages, ("http://small.test/1", True)]]


@pytest.fixture(scope="module")
def judged(cluster) -> dict[str | None, dict]:
    case_urls = [*RULE_CASES, *UNLABELLED_CASES]
    rows = [
        (page_id, url, None) for page_id, url in enumerate(case_urls)
    ] + make_labelled_pages()
    pages_df = make_df(cluster, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["host", "template", "pages"], lit("extra"))
    )
    result = collect_dicts(classify_urls(pages_df, RULES))
    assert len(result) == len(rows)
    return {
        case_urls[row["page_id"]]: row for row in result if row["page_id"] is not None
    }


@pytest.mark.parametrize("url", RULE_CASES, ids=lambda url: str(url)[:40])
def test_longest_matching_rule_takes_precedence(judged, url):
    assert (
        tuple(judged[url][column] for column in ("host", "path", "rule", "verdict"))
        == RULE_CASES[url]
    )


@pytest.mark.parametrize("url", UNLABELLED_CASES)
def test_unlabelled_pages_use_template_verdict_unless_rule_matches(judged, url):
    assert (judged[url]["template"], judged[url]["verdict"]) == UNLABELLED_CASES[url]


def test_single_bad_label_is_smoothed_towards_overall_rate(judged):
    overall_rate = 41 / (121 + 5)
    assert judged["http://small.test/9004"]["bad_share"] == pytest.approx(
        (1 + 5 * overall_rate) / 6
    )


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test")


def classify_paths(
    session, paths: list[tuple[str, bool | None]]
) -> list[tuple[str, str]]:
    rows = [
        (page_id, f"http://deep.test{path}", bad)
        for page_id, (path, bad) in enumerate(paths)
    ]
    result = collect_dicts(
        classify_urls(make_df(session, PAGES_SCHEMA, rows)).orderBy("page_id")
    )
    return [(row["template"], row["verdict"]) for row in result]


@pytest.mark.parametrize(("levels", "ads"), [(6, 100), (2000, 300)])
def test_separates_bad_branch_from_sibling_at_any_depth(spark, levels, ads):
    prefix = "/a" * levels
    paths = [(f"{prefix}/ads/{n}", True) for n in range(ads)] + [
        (f"{prefix}/news/{n}", False) for n in range(100)
    ]
    assert (
        classify_paths(spark, paths)
        == [(f"{prefix}/ads/*", BLOCK)] * ads + [(f"{prefix}/news/*", ALLOW)] * 100
    )


def test_rare_and_merged_branches_pool_pages_for_deeper_splits(cluster):
    prefix = "/a" * 7
    expected = {("/a" * n, None): ("/a" * n or "/", ALLOW) for n in range(8)}
    for language in ("en", "es"):
        for author in "bcdefg":
            expected[f"{prefix}/{language}/{author}/ads", True] = (
                f"{prefix}/~/*/ads",
                BLOCK,
            )
            expected[f"{prefix}/{language}/{author}/news/{author}", False] = (
                f"{prefix}/~/*/news/*",
                ALLOW,
            )
    assert classify_paths(cluster, list(expected)) == list(expected.values())


def reference_templates(
    pages: list[tuple[int, list[str], bool | None]], template: str = ""
) -> dict[int, str]:
    """Return the expected template for each page ID by recursing over the path tree."""
    templates = {
        page_id: template or "/" for page_id, segments, _ in pages if not segments
    }
    descendants = [page for page in pages if page[1]]
    branches = defaultdict(list)
    for page_id, (segment, *rest), bad in descendants:
        segment_labels, sibling_labels = (
            [page[2] for page in descendants if (page[1][0] == segment) == is_match]
            for is_match in (True, False)
        )
        segment_sample, sibling_sample = (
            [label for label in labels if label is not None]
            for labels in (segment_labels, sibling_labels)
        )
        is_significant = False
        if segment_sample and sibling_sample:
            pooled_rate = fmean(segment_sample + sibling_sample)
            std_error = (
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(segment_sample) + 1 / len(sibling_sample))
            ) ** 0.5
            is_significant = (
                abs(fmean(segment_sample) - fmean(sibling_sample)) > 2.5 * std_error
            )
        token = (
            "*"
            if len(segment_labels) < 5 or segment == "*"
            else segment if is_significant or not sibling_labels else "~"
        )
        branches[token].append((page_id, rest, bad))
    for token, branch in branches.items():
        templates |= reference_templates(branch, f"{template}/{token}")
    return templates


@pytest.mark.parametrize("shapes_per_row", [0, 40, 8_192])
def test_templates_match_reference_for_any_shapes_per_row_limit(
    spark, monkeypatch, shapes_per_row
):
    monkeypatch.setattr("caudal.llm.urls.SHAPES_PER_ROW", shapes_per_row)
    rng, pages = random.Random(3), []
    for page_id in range(500):
        segments = rng.choices(
            ["ads", "ads", "a", "a", "b", "*", f"rare{'x' * (page_id % 40)}"],
            k=rng.randrange(4),
        )
        pages.append(
            (
                page_id,
                segments,
                rng.choice(
                    [None, "ads" in segments, "ads" in segments, rng.random() < 0.5]
                ),
            )
        )
    result = classify_paths(
        spark,
        [
            ("/" + "/".join(segments).replace("*", "7"), bad)
            for _, segments, bad in pages
        ],
    )
    assert dict(enumerate(template for template, _ in result)) == reference_templates(
        pages
    )


def test_deep_crawler_trap_is_processed_in_single_pass(spark):
    pages = [
        (5 * depth + n, ["next"] * depth + ["leaf", "*"], None)
        for depth in range(200)
        for n in range(5)
    ]
    with mock.patch.object(urls, "_descend") as mock_descend:
        result = classify_paths(
            spark,
            [
                ("/" + "/".join(segments).replace("*", "7"), bad)
                for _, segments, bad in pages
            ],
        )
    assert not mock_descend.called
    assert [template.count("/") for template, _ in result] == [
        len(segments) for _, segments, _ in pages
    ]


def test_labels_are_joined_on_document_id_in_last_path_segment(spark, tmp_path):
    pages = [
        (n, f"http://shop.test/{'ads' if n < 20 else 'news'}/{n}.html", None)
        for n in range(40)
    ]
    labels = [(n, int(n >= 10), int(10 <= n < 20)) for n in range(1, 39)]
    for table_name, rows in {"pages": pages, "labels": labels}.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            table_path(str(tmp_path), table_name),
        )
    verdicts = collect_tuples(url_verdicts(spark, str(tmp_path)), "page_id", "verdict")
    assert verdicts == list(enumerate([BLOCK] * 20 + [ALLOW] * 20))
