"""Tests for per-site boilerplate removal, checked against a pure-Python reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rulewatch.llm.joins import skew_aware_join, broadcast_if_small
from rulewatch.llm.line_dedup import WHITESPACE_CHARS, drop_boilerplate
from rulewatch.llm.web import extract_visible_text
from rulewatch.session import session_options
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_mixed_texts, get_executed_plan


def reference_line_dedup(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> list[tuple]:
    pages_per_site = Counter(site for _, _, _, site in set(rows))
    pages_per_line = Counter(
        (site, line)
        for _, text, _, site in set(rows)
        for line in {
            raw_line.strip(WHITESPACE_CHARS) for raw_line in (text or "").split("\n")
        }
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if key[1] and n >= min_pages and n / pages_per_site[key[0]] > max_ratio
    }
    cleaned_rows = []
    for doc_id, text, _, site in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if (site, line.strip(WHITESPACE_CHARS)) not in boilerplate
        ]
        cleaned_rows.append(
            (doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines))
        )
    return cleaned_rows


def test_drops_line_only_above_per_site_ratio(spark):
    rows = [
        (n, f"{'menu' if n < 4 else ''}\nown {n}\n{'half' if n < 3 else ''}", "en", "a")
        for n in range(6)
    ]
    rows += [
        (6, "menu\ntwice", "en", "b"),
        (7, "menu\ntwice", "en", "b"),
        (7, "menu\ntwice", "en", "b"),
    ]
    cleaned_df = drop_boilerplate(
        documents(spark, rows), "doc_id", "source", max_ratio=0.5
    ).select("doc_id", "text")
    assert_rows(
        cleaned_df,
        [
            (n, text.removeprefix("menu\n") if site == "a" else text)
            for n, text, _, site in rows
        ],
    )


def test_edge_case_pages_match_reference(spark):
    rng = random.Random(4)
    shared_lines = [
        "Home",
        " Home \r",
        "© made up",
        "",
        "  ",
        *[f"line {number}" for number in range(30)],
    ]
    texts = [*make_mixed_texts(), "Home", "Home\n" * 50_000]
    texts += [
        "\n".join(
            rng.choices(
                shared_lines, range(len(shared_lines), 0, -1), k=rng.randint(1, 9)
            )
        )
        for _ in range(150)
    ]
    rows = [
        (doc_id, text, None, rng.choice(["hot", "hot", "a", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        *rows[60:70],
        (None, "Home\nno id", None, "hot"),
        (61, "other text\nHome", None, "hot"),
    ]
    input_df = documents(spark, rows)
    cleaned_df = drop_boilerplate(
        input_df, "doc_id", "source", max_ratio=0.15, count_as="n_dropped"
    )
    assert cleaned_df.columns == [*input_df.columns, "n_dropped"]
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_dropped"),
        reference_line_dedup(rows, 0.15, 3),
    )


def test_handles_empty_input(spark):
    assert_rows(drop_boilerplate(documents(spark, []), "doc_id", "source"), [])


def test_extracts_html_block_elements_as_lines(spark):
    html = '<!DOCTYPE html><script>a="</p>"</script><!-- x -->'
    html += '<li><a href="/">Home</a></li> <p>1 &lt; <b>2</b> &amp;lt;<br>end'
    assert (
        spark.range(1).select(extract_visible_text(F.lit(html))).first()[0]
        == "Home\n1 < 2 &lt;\nend"
    )


def test_joins_return_same_rows_above_broadcast_limits(spark):
    df = spark.range(90).select(
        "id", F.when(F.col("id") < 30, 0).otherwise(F.col("id") % 20).alias("key")
    )
    counts = df.groupBy("key").count().filter("key != 7")
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(
            skew_aware_join(df, counts, "key", "count", hot_keys=5),
            df.join(counts, "key").collect(),
        )
        assert "Broadcast" in get_executed_plan(
            df.join(broadcast_if_small(counts), "key")
        )
        assert "Broadcast" not in get_executed_plan(
            df.join(broadcast_if_small(counts, limit=100), "key")
        )
