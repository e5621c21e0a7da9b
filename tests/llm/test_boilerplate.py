"""Test line deduplication by per-site frequency. Pages and URLs are synthetic."""

import math
from collections import Counter

from pyspark.sql import functions as F

from kithstar.llm import boilerplate, queries, webpages
from kithstar.llm.columns import WHITESPACE
from kithstar.llm.tables import read_corpus_table
from kithstar.sources.scratch import materialize
from tests.llm.support import uses_python_udf, table, with_placeholder_columns
from tests.support.compare import get_physical_plan

PAGES_SCHEMA = "page_id bigint, host string, text string"


def brute_force_remove_boilerplate(pages, standard_errors=0):
    max_ratio = boilerplate.MAX_RATIO
    min_pages = boilerplate.MIN_PAGES
    page_counts = Counter(host for _, host, _ in pages)
    line_counts = Counter()
    for _, host, text in pages:
        line_counts.update(
            {(host, line.strip(WHITESPACE)) for line in text.split("\n")} - {(host, "")}
        )

    def should_keep(host, line):
        count = line_counts[host, line.strip(WHITESPACE)]
        margin = standard_errors * math.sqrt(
            max_ratio * (1 - max_ratio) / page_counts[host]
        )
        return count < min_pages or count / page_counts[host] <= max_ratio + margin

    return {
        page_id: "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for page_id, host, text in pages
    }


def test_drops_lines_only_on_sites_where_frequent(spark):
    rows = [(n, "a", f"menu\n\nown {n}\n  menu\r") for n in range(4)]
    rows += [(4 + n, "a", "half\nhalf\nown") for n in range(3)] + [
        (7, "a", "own\nmenu")
    ]
    rows += [(8, "b", "menu"), (9, "b", "menu")]
    cleaned_df = boilerplate.drop_boilerplate_lines(
        spark.createDataFrame(rows, PAGES_SCHEMA), max_ratio=0.5
    )
    actual = {row.page_id: row[2:] for row in cleaned_df.collect()}
    assert actual[0] == ("\nown 0", 4, 2)
    # "own" is on exactly half the pages; "half" is on three, as repeats within a page count once.
    assert actual[4] == ("half\nhalf\nown", 3, 0)
    assert actual[8] == ("menu", 1, 0)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = "\n".join(f"line {n}" for n in range(60_000))
    rows = [
        (None, None, "x\ny"),
        (1, None, "x"),
        (1, None, "x"),
        (2, None, None),
        (3, None, ""),
    ]
    rows += [(10 + n, "long", f"{long_page}\nend {n}") for n in range(3)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    pages_df = with_placeholder_columns(pages_df, "site", "lines", "n_lines", "row")
    cleaned_df = boilerplate.drop_boilerplate_lines(pages_df)
    assert cleaned_df.columns == [
        *pages_df.drop("n_lines").columns,
        "n_lines",
        "n_dropped_lines",
    ]
    assert Counter(
        map(tuple, cleaned_df.drop("host", "site", "row").collect())
    ) == Counter(
        [(None, "y", "lines", 2, 1), (2, None, "lines", 0, 0), (3, "", "lines", 1, 0)]
        + [(1, "", "lines", 1, 1)] * 2
        + [(10 + n, f"end {n}", "lines", 60_001, 60_000) for n in range(3)]
    )


def test_duplicate_pages_can_be_counted_once(spark):
    rows = [(n, "a", f"menu\nown {n}") for n in range(6)]
    rows += [(6 + n, "a", f"footer\nother {n}") for n in range(4)]
    rows += [(10 + n, "a", "menu\nstory" + " " * n) for n in range(90)]
    rows += [(100, "a", None), (101, "a", ""), (102, None, "story")]
    pages_df = materialize(spark.createDataFrame(rows, PAGES_SCHEMA))
    cleaned_df = boilerplate.drop_boilerplate_lines(
        pages_df, max_ratio=0.3, count_copies_once=True
    )
    assert not uses_python_udf(cleaned_df)
    # The footer is on 4 of the site's 13 distinct pages; duplicates do not dilute its frequency.
    assert {row.page_id: row.text for row in cleaned_df.collect()} == {
        page_id: text and text.removeprefix("menu\n").removeprefix("footer\n")
        for page_id, _, text in rows
    }


def test_error_margin_keeps_article_with_few_duplicates_on_small_site(spark):
    site_counts = {
        "tiny": (3, 0),
        "few": (50, 5),
        "more": (50, 6),
        "large": (5000, 300),
    }
    rows = [
        (n, host, "menu\nstory" if n < num_copies else f"menu\nown {n}")
        for host, (num_pages, num_copies) in site_counts.items()
        for n in range(num_pages)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    cleaned_df = boilerplate.drop_boilerplate_lines(pages_df, standard_errors=2).filter(
        "page_id = 0"
    )
    expected = {"tiny": "own 0", "few": "story", "more": "", "large": ""}
    assert {row.host: row.text for row in cleaned_df.collect()} == expected


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert boilerplate.drop_boilerplate_lines(pages_df).collect() == []
    assert (
        boilerplate.drop_boilerplate_lines(pages_df, count_copies_once=True).collect()
        == []
    )


def test_documents_match_brute_force_without_broadcast(spark, medium_data, as_if_large):
    docs_df = read_corpus_table(spark, medium_data, "documents")
    cleaned_df = boilerplate.drop_boilerplate_lines(docs_df, site="source")
    assert "Broadcast" not in get_physical_plan(cleaned_df)
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in table(medium_data, "documents")
    ]
    assert {
        row.doc_id: row.text for row in cleaned_df.collect()
    } == brute_force_remove_boilerplate(rows)


def test_pages_match_brute_force_without_shuffling_text(spark, medium_data):
    cleaned_df = queries.pages_without_boilerplate(spark, medium_data)
    assert not uses_python_udf(cleaned_df)
    assert "hashpartitioning" not in get_physical_plan(cleaned_df)
    pages_df = read_corpus_table(spark, medium_data, "pages")
    text_df = pages_df.select(
        "page_id", webpages.extract_host("url"), webpages.extract_visible_text("html")
    )
    rows = cleaned_df.collect()
    expected = brute_force_remove_boilerplate(
        text_df.collect(), queries.BOILERPLATE_STANDARD_ERRORS
    )
    assert {row.page_id: row.text for row in rows} == expected
    assert sum(row.n_dropped_lines for row in rows) > 0


def test_extracts_host_and_visible_text(spark):
    hosts = {
        "HTTP://me@Www.A.test:80/x": "www.a.test",
        "//b.test?u=//c": "b.test",
        "nothing": None,
    }
    texts = {
        '<script>a="</p>"</script><P>x <b>y</b></P> <li>1 &lt; 2 &amp;lt;': "\nx y\n1 < 2 &lt;",
        "a < b<!-- never closed <p>c": "a < b",
        "&eacute;&#233;&#X1F600;": "éé😀",
        "R&D &#xD800; &#9999999; &nope;&": "R&D &#xD800; &#9999999; &nope;&",
        None: None,
    }
    columns = [webpages.extract_host(F.lit(url)) for url in hosts]
    columns += [
        webpages.extract_visible_text(F.lit(html).cast("string")) for html in texts
    ]
    assert list(spark.range(1).select(*columns).first()) == [
        *hosts.values(),
        *texts.values(),
    ]


def test_handles_angle_brackets_in_attributes_and_normalizes_hosts(spark):
    # The pages are synthetic, and the last one has an intentionally unclosed quote.
    pages = [
        ('<p title="a>b">one', "HTTP://Site.Example.:80/x"),
        ("<a onclick='if(a<b)f()'>two</a> 1 < 2", "https://site.example\\path"),
        ("th<p-card>ree</p-card>", "//site.example"),
        ('<a href="x>fo</a><b id="y">ur</b>', "https://site.example/"),
    ]
    actual_df = spark.createDataFrame(pages, "html string, url string").select(
        webpages.extract_visible_text("html"), webpages.extract_host("url")
    )
    expected = [
        (text, "site.example") for text in ("\none", "two 1 < 2", "three", "four")
    ]
    assert actual_df.collect() == expected
