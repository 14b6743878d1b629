"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.joins import skew_aware_join, hash_key, broadcast_if_small
from rulewatch.sources.scratch import materialize

WHITESPACE_CHARS = " \t\x0b\x0c\r"


def drop_boilerplate(
    pages: DataFrame,
    page_col: str,
    site_col: str,
    max_ratio: float = 0.05,
    min_pages: int = 3,
    count_as: str | None = None,
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text``, optionally counting them in the ``count_as`` column.

    ``page_col`` and ``site_col`` identify the page and its site. A line is boilerplate on a site if it
    appears on more than ``max_ratio`` of that site's pages and on at least ``min_pages`` pages, which
    keeps small sites from losing their content. The same line is preserved on sites where it is rare.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are preserved. Each page counts
    once, even if it repeats a line or has duplicate rows. Null text counts as a page and stays null,
    text with every line removed becomes empty, and null sites are treated as a single site.
    """
    page_key = hash_key(page_col, site_col, "text")
    lines = F.split("text", "\n")
    hashed_pages = pages.select(
        page_key.alias("page"),
        hash_key(site_col).alias("site"),
        F.transform(lines, _line_key).alias("lines"),
    )
    unique_pages = materialize(hashed_pages.dropDuplicates(["page", "site"]))
    boilerplate = materialize(find_boilerplate(unique_pages, max_ratio, min_pages))

    page_lines = unique_pages.select(
        "page", "site", F.posexplode("lines").alias("position", "line")
    ).dropna(subset="line")
    matches = skew_aware_join(
        page_lines.select("page", "position", _site_line_key()),
        boilerplate,
        "site_line",
        "n_pages",
    )
    # Input columns pass through, so give temporary columns unique names to avoid collisions.
    key_col, drop_positions_col, lines_col = (
        f"{name}_{uuid4().hex}" for name in ("page", "drops", "lines")
    )
    removals = broadcast_if_small(
        matches.groupBy(F.col("page").alias(key_col)).agg(
            F.collect_list("position").alias(drop_positions_col)
        )
    )

    joined = pages.join(removals, page_key == F.col(key_col), "left").withColumn(
        lines_col, lines
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_positions_col
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.col(lines_col)[position]), "\n"
    )
    column_updates = {
        "text": F.when(F.col(drop_positions_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        )
    }
    if count_as:
        column_updates[count_as] = F.coalesce(
            F.array_size(drop_positions_col), F.lit(0)
        ).cast("long")
    return joined.withColumns(column_updates).drop(
        key_col, drop_positions_col, lines_col
    )


def find_boilerplate(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site_line`` key and page count (``n_pages``) of each boilerplate line.

    Counts are hash-partitioned by both site and line, which spreads a hot site across all tasks.
    """
    site_totals = materialize(
        hashed_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    site_lines = hashed_pages.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    line_counts = (
        site_lines.groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    line_stats = skew_aware_join(line_counts, site_totals, "site", "site_pages")
    return line_stats.filter(F.col("n_pages") / F.col("site_pages") > max_ratio).select(
        _site_line_key(), "n_pages"
    )


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _site_line_key() -> Column:
    return F.xxhash64("site", "line").alias("site_line")
