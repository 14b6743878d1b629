"""Render HTML message bodies. Rows are rendered within their partitions, then aggregated per message."""

import html
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.markup import render_table_row
from rulewatch.operators.digest import DIGEST_HEADINGS
from rulewatch.settings import MailSettings


class MessageLayout(NamedTuple):
    """A message's opening sentence, optional row count label and table headings."""

    opening: str
    count_label: str | None
    headings: Mapping[str, str]


DIGEST_LAYOUT = MessageLayout(
    "These quality rules found invalid records yesterday.", "Findings", DIGEST_HEADINGS
)

VOLUME_LAYOUT = MessageLayout(
    "Yesterday this table's row count outgrew both of its baselines by more than your threshold.",
    None,
    {
        "table_name": "Table",
        "today_total_count": "Rows",
        "last_week_avg": "Week average",
        "week_diff": "Growth over week",
        "last_3_months_avg": "Quarter average",
        "quarter_diff": "Growth over quarter",
    },
)

RATE_HEADINGS = {
    "db_name": "Database",
    "table_name": "Table",
    "domain": "Domain",
    "run_date": "Run date",
    "invalid_percent": "Invalid percent",
    "total_count": "Rows checked",
    "week_avg": "Week average",
    "month_avg": "Month average",
    "quarter_avg": "3-month average",
    "biannual_avg": "6-month average",
    "weekly_diff": "Change from week",
    "monthly_diff": "Change from month",
    "quarterly_diff": "Change from 3 months",
    "biannual_diff": "Change from 6 months",
}


def build_rate_layout(threshold: float) -> MessageLayout:
    opening = (
        f"Yesterday some rules' invalid percentages were more than {threshold:g} points from a baseline. "
        "The figures are sums over each table's spiking runs."
    )
    return MessageLayout(opening, "Tables with spikes", RATE_HEADINGS)


def render_report_row(report: DataFrame, layout: MessageLayout) -> Column:
    return render_table_row(report.schema[name] for name in layout.headings)


def render_rows_by_key(
    report: DataFrame, keys: list[str], layout: MessageLayout, max_bytes: int
) -> DataFrame:
    """Return ``row_count`` and the concatenated ``rows_html`` per key, dropping rows with a null key.

    Rows are sorted by ``invalid_percent`` descending, with the other columns as tiebreakers. Size is checked
    before rows are collected, so a key over ``max_bytes`` raises an error naming it instead of running out of memory.
    """
    tiebreakers = [
        F.col(name) for name in report.columns if name not in (*keys, "invalid_percent")
    ]
    sort_keys = [
        expr
        for value in (-F.col("invalid_percent"), *tiebreakers)
        for expr in (value.isNull(), value)
    ]
    error_message = F.format_string(
        f"the alert for %s needs %d bytes, over {max_bytes}",
        F.concat_ws(" ", *keys),
        "size",
    )
    markup = F.when(F.col("size") > max_bytes, F.raise_error(error_message)).otherwise(
        F.col("markup")
    )
    sorted_markup = F.sort_array(
        F.collect_list(F.struct(*sort_keys, markup.alias("markup")))
    )["markup"]
    return (
        report.dropna(subset=keys)
        .withColumn("markup", render_report_row(report, layout))
        .withColumn(
            "size", F.sum(F.octet_length("markup")).over(Window.partitionBy(*keys))
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.array_join(sorted_markup, "").alias("rows_html"),
        )
    )


def body_html(layout: MessageLayout, mail: MailSettings) -> Column:
    """Build a complete HTML document from the ``rows_html`` and ``row_count`` columns."""
    link, contact, team = map(
        html.escape, (mail.dashboard_url, mail.contact, mail.team)
    )
    headings = "".join(
        f"<th>{html.escape(heading)}</th>" for heading in layout.headings.values()
    )
    header = f'<html><head><meta charset="utf-8"/></head><body><p>Hello,</p><p>{html.escape(layout.opening)}</p>'
    label = layout.count_label
    count_html = (
        F.format_string(f"<p>{label}: <strong>%d</strong></p>", "row_count")
        if label
        else F.lit("")
    )
    table_header = (
        f'<p><a href="{link}">Open the dashboard</a></p>'
        f'<table border="1" cellpadding="4" cellspacing="0"><thead><tr>{headings}</tr></thead><tbody>'
    )
    footer = f'</tbody></table><p>Questions go to <a href="mailto:{contact}">{team}</a>.</p></body></html>'
    return F.concat(
        F.lit(header), count_html, F.lit(table_header), "rows_html", F.lit(footer)
    )
