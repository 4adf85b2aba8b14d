"""Boilerplate lines: lines that a large share of a site's pages repeat.

For every host, the pages that contain a line are counted and divided by the
host's pages.  Lines above the ratio go.  A host can have no more such lines than
its pages have lines on average, divided by the ratio, so they fit in one array
per host.  Where the arrays of all hosts are too big to broadcast, large hosts are
split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text import written
from eventflow.session import materialize

MAX_RATIO = 0.1
MIN_PAGES = 3
#: A host with more than one in this many of all pages is split, into parts of about that size.
PARTS = 1000

_UNSEEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_BREAKS = r"(?i)</?(p|br|div|li|ul|ol|h[1-6]|tr|td|th|table|title|head|body|nav|article|section|header|footer|pre|blockquote|hr)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible lines of a page: block tags and line breaks part them, other tags vanish."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _UNSEEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[a-zA-Z/!][^>]*>", "")
    for written, sign in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(written), F.lit(sign))
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
    return F.filter(lines, lambda x: x != "")


def url_host(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def with_common_lines(lines: DataFrame, common: DataFrame, n_pages: int, parts: int = PARTS) -> DataFrame:
    """Each row of ``lines`` with its host's array ``common``, null where the host has none.

    ``common`` has a row a host, with its number of ``pages``.
    """
    # Fewer than ``parts`` hosts can have more than that share of all pages, so these always fit in a broadcast.
    large = F.broadcast(common.where(F.col("pages") * parts > n_pages)
                        .select("host", F.ceil(F.col("pages") * parts / n_pages).alias("parts")))
    split = F.coalesce("parts", F.lit(1).cast("long"))
    lines = lines.join(large, "host", "left").withColumn("part", F.monotonically_increasing_id() % split)
    common = common.join(large, "host", "left").select("host", "common", F.explode(F.sequence(F.lit(0).cast("long"), split - 1)).alias("part"))
    # Written, as Spark takes a join for as big as the product of its sides.
    return lines.join(written(common, "site-lines-split"), ["host", "part"], "left")


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """page_id, host, n_lines, n_removed and text (kept lines) of each row of ``pages``.

    A line goes where more than ``max_ratio`` of its host's pages contain it, and
    at least ``min_pages`` do.  Several times in one page count once.  Null HTML has no
    lines; pages without a host form one site; repeated rows count as pages of
    their own.
    """
    lines = materialize(pages.select("page_id", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines")))
    held = (lines.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    totals = written(lines.groupBy("host").agg(F.count("*").alias("pages")), "site-pages")
    common = written(held.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
                     .groupBy("host", "pages").agg(F.collect_list("line").alias("common")), "site-lines")
    n_pages = totals.agg(F.sum("pages")).first()[0] or 1
    known = F.coalesce("common", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda x: ~F.array_contains(known, F.xxhash64(x)))
    return (with_common_lines(lines, common, n_pages).withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))
