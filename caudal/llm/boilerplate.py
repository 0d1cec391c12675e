"""Remove boilerplate: lines repeated across many pages of a site, such as menus, footers, banners and notices.

Line frequency is computed per site, so a footer is removed even from a small site, while a sentence quoted once on
many sites is kept. Only line hashes are shuffled, and they are pre-aggregated within each task, so neither a large
site nor a common line causes skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    btrim,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from caudal.functions.values import evaluate_once
from caudal.llm.corpus import null_safe_join, unique_column_name
from caudal.llm.expressions import sorted_array_contains, split_lines, non_blank_lines
from caudal.operators.combine import lookup
from caudal.sources.storage import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

# Patterns for non-rendered content, block-level tags that start or end a line, and any other tag.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(script|style|title)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:article|aside|blockquote|br|div|footer|h[1-6]|header|li|main|nav|ol|p|pre|section|tr|ul)\b[^<>]*>"
_TAG_PATTERN = r"<[A-Za-z/!][^<>]*>"


def html_to_text(html: Column | str) -> Column:
    """Strip HTML markup, emitting one line per block element so that menus and footers get their own lines."""
    with_breaks = regexp_replace(
        regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    return btrim(
        regexp_replace(regexp_replace(with_breaks, _TAG_PATTERN, ""), "\n{2,}", "\n"),
        lit("\n"),
    )


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find the lines that appear on more than ``ratio`` of a site's pages.

    Returns ``site``, ``line_hash``, the line's page count as ``pages`` and the site's total as ``site_pages``.

    A line must also appear on at least ``min_pages`` pages; otherwise a single-page site would lose all its text. Each
    line counts once per page. Pages of a site with identical lines are deduplicated first, so that duplicate pages
    don't turn their content into boilerplate.
    """
    hashes = array_distinct(
        transform(non_blank_lines("text"), lambda line: xxhash64(line))
    )
    distinct_pages = pages.select(site.alias("site"), hashes.alias("hashes")).distinct()
    # Append a null sentinel per page so that a single aggregation counts both lines and pages.
    exploded = distinct_pages.select(
        "site",
        explode(array_append("hashes", lit(None).cast("long"))).alias("line_hash"),
    )
    counts = exploded.groupBy("site", "line_hash").agg(count("*").alias("pages"))
    counts = materialize(counts.filter(col("pages") >= min_pages))
    is_total = col("line_hash").isNull()
    totals = counts.filter(is_total).select("site", col("pages").alias("site_pages"))
    line_stats = lookup(
        counts.filter(~is_total), totals, ["site"], "inner", nulls_match=True
    )
    return line_stats.filter(col("pages") / col("site_pages") > ratio)


def _with_boilerplate_hashes(
    pages: DataFrame, site: Column, boilerplate: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to each page, holding the sorted ``boilerplate`` line hashes of its site."""
    per_site = materialize(
        boilerplate.groupBy("site").agg(
            sort_array(collect_list("line_hash")).alias(output_col)
        )
    )
    return null_safe_join(pages, site, per_site, "left")


def _filter_by_original_content(
    pages: DataFrame, site: Column, candidates: DataFrame, min_pages: int
) -> DataFrame:
    """Keep the candidate lines that appear on at least ``min_pages`` mostly original pages.

    A page is mostly original if the candidate lines make up at most half of its text.
    """
    with_hashes = _with_boilerplate_hashes(
        pages.select(site.alias("site"), "text"), col("site"), candidates, "listed"
    )
    matched_lines = F.filter(
        split_lines("text"),
        lambda line: sorted_array_contains(col("listed"), xxhash64(line)),
    )

    def hash_if_mostly_original(lines: Column) -> Column:
        is_mostly_original = 2 * length(array_join(lines, "")) <= length("text")
        return when(
            is_mostly_original,
            array_distinct(transform(lines, lambda line: xxhash64(line))),
        )

    occurrences = with_hashes.select(
        "site",
        explode(evaluate_once(matched_lines, hash_if_mostly_original)).alias(
            "line_hash"
        ),
    )
    return (
        occurrences.groupBy("site", "line_hash")
        .count()
        .filter(col("count") >= min_pages)
    )


def remove_boilerplate(
    pages: DataFrame,
    site: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text`` and add the number removed as ``n_removed_lines``.

    ``site`` is the host of the page URL, or any other origin identifier; nulls are grouped as one site. Lines are
    matched exactly. Blank lines and lines whose frequency equals ``ratio`` are kept. Null text stays null, and a page
    containing only boilerplate becomes empty. Duplicate rows are preserved, ids are not used, and empty input returns
    no rows. Other columns pass through, but an existing ``n_removed_lines`` is overwritten.

    The paragraphs of an article reposted with small edits are also frequent lines, and would be removed from every
    copy. With ``spare_copies``, a line is only removed if at least ``min_pages`` of its pages are mostly original
    content. The article then stays intact, so that near-duplicate removal can keep one copy.

    A site's boilerplate list doesn't grow with the site: its length is less than the mean lines per page divided by
    ``ratio``. Lookups use binary search, so very long pages are handled efficiently.
    """
    hashes_col = unique_column_name(pages, "boilerplate")
    kept_lines_col = unique_column_name(pages, "kept_lines")
    boilerplate = find_boilerplate_lines(pages, site, ratio, min_pages)
    if spare_copies:
        boilerplate = _filter_by_original_content(pages, site, boilerplate, min_pages)
    return (
        _with_boilerplate_hashes(pages, site, boilerplate, hashes_col)
        .withColumn(
            kept_lines_col,
            F.filter(
                split_lines("text"),
                lambda line: ~sorted_array_contains(col(hashes_col), xxhash64(line)),
            ),
        )
        .withColumns(
            {
                "text": when(col("text").isNotNull(), array_join(kept_lines_col, "\n")),
                "n_removed_lines": (
                    size(split_lines("text")) - size(kept_lines_col)
                ).cast("long"),
            }
        )
        .drop(hashes_col, kept_lines_col)
    )
