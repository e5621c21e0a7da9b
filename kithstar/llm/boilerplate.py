"""Line deduplication by site-relative frequency.

Menus, footers and banners repeat across a site's pages even when they are rare in the corpus as a
whole. A line is boilerplate for a site if the fraction of the site's pages that contain it exceeds
a threshold. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.llm.columns import WHITESPACE, let, pack_row
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import broadcast_if_small, materialize, save

MAX_RATIO = 0.05
MIN_PAGES = 3


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str = "host",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies_once: bool = False,
    standard_errors: float = 0.0,
) -> DataFrame:
    """Remove from each page the lines that appear on more than `max_ratio` of its site's pages.

    A line must also appear on at least `min_pages` pages, so small sites do not lose all content.
    Lines are split on line feeds and compared by a 64-bit hash, ignoring surrounding whitespace.
    Blank lines are kept. All rows are preserved, with `text` rewritten and `n_lines` and
    `n_dropped_lines` added, replacing any input columns of those names.

    A page crawled many times would have all of its lines classified as boilerplate. With
    `count_copies_once`, a site's pages with the same set of lines count as one page, including in
    the site total, so duplicates stay intact for a later deduplication step.

    On a small site, a few pages are already a large fraction. `standard_errors` raises the
    threshold by that many standard errors of a proportion, given the site's page count: with 2,
    the default ratio requires 6 of 50 pages instead of 3, and 544 of 10,000 instead of 501.

    Counting shuffles only partial aggregates of hashes. A site has at most 1 / max_ratio times as
    many boilerplate lines as its average page has lines, so they fit in one short list. The lists
    are broadcast if their total entry count is small, which avoids shuffling the texts. Otherwise
    a skew-aware join allows a dominant site to be split across tasks.

    Pages with a null site are treated as one site. A null text stays null and has no lines, and a
    page with all lines removed becomes empty. Both count as pages, as does every duplicate row.
    Empty input produces empty output.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    if not standard_errors >= 0:
        raise ValueError("standard_errors must be 0 or more")
    threshold = max_ratio + standard_errors * F.sqrt(
        max_ratio * (1 - max_ratio) / F.col("site_pages")
    )
    keyed_df = pages.select(
        pack_row(pages, text, "n_lines", "n_dropped_lines"),
        F.xxhash64(site).alias("site"),
        F.col(text).alias("text"),
    )
    frequent_lines = _frequent_lines(
        _line_sets(keyed_df, count_copies_once), threshold, min_pages
    )
    site_boilerplate = save(
        frequent_lines.groupBy("site").agg(
            F.sort_array(F.collect_list("line")).alias("boilerplate")
        ),
        entries=F.sum(F.size("boilerplate")),
    )
    lookup_df = broadcast_if_small(
        site_boilerplate.frame, site_boilerplate.metrics["entries"] or 0
    )
    joined_df = skew_join(keyed_df, lookup_df, "site", "left").withColumn(
        "lines", F.split("text", "\n")
    )

    boilerplate_hashes = F.col("boilerplate")
    filtered_lines = F.filter(
        "lines", lambda line: ~_sorted_contains(boilerplate_hashes, _hash_line(line))
    )
    retained_lines = F.when(F.isnull(boilerplate_hashes), F.col("lines")).otherwise(
        filtered_lines
    )
    cleaned_df = joined_df.withColumn("kept", retained_lines).select(
        "row.*",
        F.array_join("kept", "\n").alias(text),
        _count_lines("lines").alias("n_lines"),
        (_count_lines("lines") - _count_lines("kept")).alias("n_dropped_lines"),
    )
    count_cols = ["n_lines", "n_dropped_lines"]
    return cleaned_df.select(pack_row(pages, *count_cols), *count_cols).select(
        "row.*", *count_cols
    )


def _line_sets(df: DataFrame, count_copies_once: bool) -> DataFrame:
    """Return (site, lines) with the distinct hashes of each counted page's non-blank lines."""
    hashes = F.transform(F.split("text", "\n"), _hash_line)
    non_blank_hashes = F.array_except(hashes, F.array(_hash_line(F.lit(""))))
    if count_copies_once:
        return materialize(
            df.select("site", F.sort_array(non_blank_hashes).alias("lines")).distinct()
        )
    return df.select("site", non_blank_hashes.alias("lines"))


def _frequent_lines(
    line_sets: DataFrame, max_ratio: Column, min_pages: int
) -> DataFrame:
    """Return the (site, line) hashes of all boilerplate. `max_ratio` may depend on `site_pages`."""
    site_totals = line_sets.groupBy("site").agg(F.count("*").alias("site_pages"))
    eligible_sites = save(site_totals.filter(F.col("site_pages") >= min_pages))
    # With a plain `explode`, Spark adds an empty-array filter that would compute the hashes twice.
    line_counts = (
        line_sets.select("site", F.explode_outer("lines").alias("line"))
        .filter(F.isnotnull("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    ratio = F.col("pages") / F.col("site_pages")
    return skew_join(line_counts, eligible_sites.join_side, "site").filter(
        ratio > max_ratio
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITESPACE)))


def _count_lines(lines: str) -> Column:
    return F.coalesce(F.array_size(lines), F.lit(0)).cast("long")


def _sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search to avoid quadratic time on long, boilerplate-heavy pages."""
    exponents = F.sequence(
        F.log2(F.size(sorted_array)).cast("int"), F.lit(0), F.lit(-1)
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return let(value, binary_search)
