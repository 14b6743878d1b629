"""Tests for parsing and loading the rule runners' feed and quarantining invalid rows. Corrupt lines are synthetic."""

import json
import math
import random
import re
from datetime import datetime

import pytest

from rulewatch.operators import parsing
from rulewatch.plans import ingestion
from rulewatch.sources.inputs import read_table
from rulewatch.sources.schemas import RUN_COLUMNS, SCHEMAS
from tests import tables
from tests.compare import assert_rows

TIME = "2000-03-13 06:00:00"
VALID_JSON = json.dumps(dict(zip(RUN_COLUMNS, [1, TIME, 10, 0, 0.5])))


def make_feed_rows(line_format, lines):
    return [
        (line_id, "drop", tables.at(TIME), line_format, line)
        for line_id, line in enumerate(lines)
    ]


def parse(spark, data_dir, line_format, lines):
    feed_df = read_table(
        spark,
        tables.write(data_dir, result_feed=make_feed_rows(line_format, lines)),
        "result_feed",
    )
    return parsing.parse_feed(feed_df, line_format).select(
        "line_id", "status", *RUN_COLUMNS
    )


def parse_json_in_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    def full_match(pattern, value):
        return isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)

    try:
        fields = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        rule, time, *counts, percent = map(fields.get, RUN_COLUMNS)
    except (ValueError, AttributeError):
        return "malformed", *[None] * 5
    try:
        key = int(full_match(r"\d{1,18}", rule)[0]), datetime.fromisoformat(
            full_match(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", time)[0]
        )
    except (ValueError, TypeError):
        return "bad_key", *[None] * 5
    if not all(count is None or full_match(r"\d{1,18}", count) for count in counts):
        return "bad_count", *[None] * 5
    is_valid_percent = full_match(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", percent
    ) and math.isfinite(float(percent))
    return (
        "ok",
        *key,
        *[count and int(count) for count in counts],
        float(percent) if is_valid_percent else None,
    )


def test_json_parsing_matches_strict_reference_parser(spark, tmp_path):
    rng = random.Random(3)
    values = [
        "-0",
        "1e1",
        "1.0",
        "01",
        "1e999",
        "NaN",
        "true",
        "null",
        "[1]",
        "{}",
        '""',
        '" 1"',
        '"\\u0031"',
        "'1'",
    ]
    lines = [
        VALID_JSON.replace(f" {old}", f" {new}", 1)
        for old in ("1", "10", "0.5")
        for new in values
    ]
    lines += [
        VALID_JSON + suffix
        for suffix in (
            " ",
            "x",
            "}",
            "]",
            ",",
            ",{}",
            "] {}",
            VALID_JSON,
            ',{"_end":"0"}]',
        )
    ]
    lines += [
        "",
        "null",
        "1",
        "{}",
        "[]",
        f"[{VALID_JSON}]",
        f" \t{VALID_JSON}",
        VALID_JSON.replace("{", '{"x":[1,],'),
    ]
    extras = [
        '"\\ud800"',
        '"\\u0000"',
        '"\0"',
        '"\\x"',
        f'"{"x" * 100_000}"',
        "[" * 200 + "]" * 200,
        '{"rule_id": 2}',
    ]
    lines += [
        f'{VALID_JSON[:-1]}, "{name}": {value}}}'
        for name in ("RULE_ID", "_end")
        for value in extras
    ]
    for _ in range(3000):
        position = rng.randrange(len(VALID_JSON))
        mutation = rng.choice(["", *'{}[]",:\\-+.e0 9\t\n/'])
        lines.append(
            VALID_JSON[:position]
            + mutation
            + VALID_JSON[position + rng.choice([0, 1, 1, 5, 200]) :]
        )
    expected = [
        (line_id, *parse_json_in_python(line)) for line_id, line in enumerate(lines)
    ]
    assert_rows(parse(spark, tmp_path, "json", lines), expected)


def test_csv_parsing_assigns_expected_statuses(spark, tmp_path):
    invalid_timestamps = [
        "1900-02-29 00:00:00",
        "2000-03-13 24:00:00",
        "2000-03-13 23:59:60",
        "2000-3-13 06:00:00",
    ]
    lines_by_status = {
        "ok": [
            f" 1 , {TIME} ,,, ",
            f"{'9' * 18},{TIME},0,0,NA",
            "1,1999-10-03 02:30:00,1,1,1",
        ],
        "header": [" rule_id,rule_run_dt , col_tot_cnt,col_invld_cnt,col_invld_pct"],
        "malformed": [None, "", f"1,{TIME},1,1", f"1,{TIME},1,1,1,"],
        "bad_key": [",,,,", f"\t1,{TIME},1,1,1", f"{'9' * 19},{TIME},x,1,1"]
        + [f"1,{timestamp},1,1,1" for timestamp in invalid_timestamps],
        "bad_count": [f"1,{TIME},-1,1,1", f"1,{TIME},1,1.0,1", f"1,{TIME},1\n,1,1"],
    }
    cases = [
        (status, line) for status, lines in lines_by_status.items() for line in lines
    ]
    parsed_df = parse(spark, tmp_path, "csv", [line for _, line in cases])
    assert_rows(
        parsed_df.select("line_id", "status"),
        [(line_id, status) for line_id, (status, _) in enumerate(cases)],
    )


def test_incremental_load_adds_only_new_lines(spark, tmp_path):
    feed_rows = make_feed_rows(
        "csv",
        [
            f"1,{TIME},10,1,10",
            "junk",
            f"1,{TIME},10,1,10",
            "2,2000-03-12 00:00:00,5,0,0",
            "more junk",
        ],
    )
    output = tmp_path / "out"
    for name, batch in (
        ("first", feed_rows[:2]),
        ("second", feed_rows[2:]),
        ("second", feed_rows[2:]),
    ):
        tables.write_file(
            tmp_path / "result_feed.parquet" / f"{name}.parquet", "result_feed", batch
        )
        loaded_df = ingestion.ingest_result_csv(
            spark, str(tmp_path), output=str(output)
        )
    assert loaded_df.count() == 5
    ingested_df = spark.read.parquet(str(output / "ingested_results"))
    assert ingested_df.columns == [
        *SCHEMAS["rule_results"].names,
        "line_id",
        "run_date",
    ]
    assert_rows(
        ingested_df.selectExpr("line_id", "day(run_date)"), [(0, 13), (2, 13), (3, 12)]
    )
    quarantined_df = spark.read.parquet(str(output / "quarantine/feed_lines")).select(
        "line_id", "raw_line", "reason"
    )
    assert_rows(
        quarantined_df, [(1, "junk", "malformed"), (4, "more junk", "malformed")]
    )


@pytest.mark.parametrize(
    ("job", "count_faulty"),
    [
        (ingestion.validate_rule_results, "sum(rows_read - clean_rows)"),
        (
            ingestion.validate_data_owners,
            "count_if(threshold IS NULL OR addresses = bad_addresses)",
        ),
    ],
)
def test_every_invalid_row_is_quarantined_with_reason(
    spark, messy_data, tmp_path, job, count_faulty
):
    invalid_count = (
        job(spark, messy_data, output=str(tmp_path)).selectExpr(count_faulty).first()[0]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*")
    assert invalid_count > 0
    assert tuple(quarantined_df.selectExpr("count(*)", "count(reason)").first()) == (
        invalid_count,
        invalid_count,
    )
