"""Remove boilerplate lines from web pages, judged by how common they are on their site.

A line's site-relative frequency is the number of the host's pages that contain
it, divided by the host's pages.  Lines above a ratio are dropped from that
host's pages only: a menu repeated all over one site goes, the same words in an
article elsewhere stay.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import scratch_path

# Elements that a page doesn't show as text, and those that end a line.  As in browsers, one that is never closed
# lasts to the end; a tag ends before the next one begins.  So time stays in proportion to the page's length.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\z)"
BREAKS = r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """The lower-case host name without port; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The non-empty lines of text that a page shows, in order, with runs of white space made one blank."""
    text = F.regexp_replace(html, HIDDEN, " ")
    text = F.regexp_replace(text, BREAKS, "\n")
    text = F.regexp_replace(text, "<[^<>]*>", "")
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def drop_boilerplate(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                     ratio: float = 0.1, least_pages: int = 5) -> DataFrame:
    """Drop lines found on more than ``ratio`` of their host's pages.

    Where that would be fewer than ``least_pages``, as on small sites, a line also
    goes if more than half of the pages have it: a menu does, a sentence that two
    pages share by chance does not.  The lines of a site's only page stay.

    Returns one row per input row: ``id_col``, ``host``, ``text`` (the lines that
    stay, joined by newlines), ``n_lines`` and ``n_dropped``.  Pages without a host,
    or with null or empty html, keep what lines they have.  A repeated row counts as
    another page.  Lines are compared by a 64-bit hash.

    Lines are counted per host before they are shuffled, so a large host or a line
    on every page costs one row per task.  The lines to drop are few for any host:
    their ratios sum to at most the mean number of lines of its pages.
    """
    split = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), visible_lines(F.col(html_col)).alias("lines"))
    own = split.filter("host IS NOT NULL").select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
    sizes = pages.groupBy(host_of(F.col(url_col)).alias("host")).agg(F.count("*").alias("of"))
    needed = F.greatest(F.lit(ratio) * F.col("of"), F.least(F.lit(least_pages - 1), F.col("of") / 2))
    folder = scratch_path(pages.sparkSession, "common-lines")
    (own.groupBy("host", "line").agg(F.count("*").alias("pages")).filter("pages > 1")
     .join(sizes, "host").filter(F.col("pages") > needed)
     .groupBy("host").agg(F.collect_set("line").alias("common")).write.parquet(folder))
    # A table of known size: if it is small, no page text is shuffled, else Spark can split a large host's pages over tasks.
    common = pages.sparkSession.read.parquet(folder)
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", F.xxhash64(line)), F.lit(False)))
    return (split.join(common, "host", "left")
            .select(F.col(id_col), "host", F.array_join(kept, "\n").alias("text"), F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size(kept)).alias("n_dropped")))
