"""Input tables for the tests. All rows, addresses and corrupted lines are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rulewatch.sources.schemas import RUN_COLUMNS, SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_quantity": pa.float64(),
            "l_discount": pa.float64(),
            "l_tax": pa.float64(),
            "l_returnflag": pa.string(),
            "l_shipdate": pa.timestamp("us"),
        }
    ),
    "orders": pa.schema({"o_orderkey": pa.int64(), "o_orderdate": pa.timestamp("us")}),
}


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = ARROW_SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write(source_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as one Parquet file and return the directory for use as a job's ``source``."""
    for name, rows in tables.items():
        write_file(source_dir / f"{name}.parquet", name, rows)
    return str(source_dir)


def write_landing_files(
    source_dir: Path, name: object, **tables: Iterable[tuple]
) -> str:
    """Add one Parquet file to each table's directory and return the parent for use as a job's ``source``."""
    for table, rows in tables.items():
        write_file(source_dir / f"{table}.parquet" / f"{name}.parquet", table, rows)
    return str(source_dir)


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_result(
    rule: int | None,
    run_time: str | datetime | None,
    total=100,
    invalid=10,
    percent=10.0,
    loaded=None,
) -> tuple:
    return (
        rule,
        at(run_time) if isinstance(run_time, str) else run_time,
        total,
        invalid,
        percent,
        loaded and at(loaded),
    )


def entry(
    rule: int | None,
    table="orders",
    domain="Sales",
    flag="Y",
    db="erp",
    description="is set",
) -> tuple:
    return rule, db, table, "amount", "Validity", description, domain, flag


# A history small enough to verify by hand, for an as_of of Tuesday 2000-03-14.
EDGE_CASE_TABLES = {
    "rule_catalog": [
        entry(901, "invoices", "Finance"),
        entry(902, "invoices", "Finance"),
        entry(903, "refunds", "FINANCE", "N"),  # an inactive rule in an active domain
        entry(904, "stock", "Supply", db="wms"),
        entry(905, "bins", "Legacy", "N", db="wms"),  # a domain without an active rule
        entry(906, "leads", None, db="crm"),
        entry(907, "calls", "Sales", db="crm"),
        entry(908, "picks", "Supply", db="wms"),
    ],
    "rule_results": [
        make_result(
            901, "1999-08-31 06:00", 100, 99, 99
        ),  # the day before the six-month window
        make_result(
            901, "1999-09-01 00:00", 100, 40, 40
        ),  # the exact start of the six-month window
        make_result(
            901, "1999-12-01 06:00", 100, 30, 30
        ),  # the first day of the three-month window
        make_result(
            901, "1999-12-14 06:00", 900, 180, 20
        ),  # just outside the volume job's lookback window
        make_result(901, "1999-12-15 06:00", 200, 20, 10),
        make_result(
            901, "2000-02-29 23:59:59", 400, 80, 20
        ),  # the last second of every monthly baseline
        make_result(
            901, "2000-03-04 06:00", 700, 630, 90
        ),  # a Saturday outside all baselines
        make_result(
            901, "2000-03-05 06:00", 100, 10, 10
        ),  # Sunday, the first day of the weekly baseline
        make_result(
            901, "2000-03-11 06:00", 200, 40, 20
        ),  # Saturday, the last day of the weekly baseline
        make_result(
            901, "2000-03-12 06:00", 800, 720, 90
        ),  # would be included if weeks began on Monday
        make_result(901, "2000-03-13 06:00", 1000, 800, 80),
        make_result(902, "2000-02-01 06:00", 100, 70, 70),
        make_result(902, "2000-03-08 06:00", 600, 420, 70),
        make_result(902, "2000-03-13 06:00", 500, 50, 10),
        make_result(902, "2000-03-13 18:00", 1000, 600, 60),  # a rerun
        make_result(903, "2000-03-13 06:00", 40, 2, 5),
        make_result(
            904, "2000-03-13 06:00", 50, 50, 100
        ),  # a 100% failure rate with no history
        make_result(
            905, "2000-03-13 06:00", 10, 5, 50
        ),  # exactly 50 percentage points from a missing baseline
        make_result(906, "2000-03-13 06:00", 20, 12, 60),
        make_result(907, "2000-03-08 06:00", 300, 3, 1),  # no result on the run date
        make_result(908, "2000-03-13 06:00", 0, 0, None),
        make_result(999, "2000-03-13 06:00", 10, 7, 70),  # not in the catalog
    ],
    "data_owners": [
        ("FINANCE", "invoices", "a@example.com,b@example.com", "'600'"),
        (
            "FINANCE",
            "invoices",
            "b@example.com,c@example.com",
            "625",
        ),  # threshold equals the weekly growth
        ("Finance", "refunds", "d@example.com, a@example.com,", "0"),
        ("Supply", "stock", "e@example.com", "'49'"),
        ("Supply", "picks", None, "n/a"),
    ],
}

FIRST_DAY, DAYS = datetime(1999, 7, 20), 245
RULES = range(1, 31)
TABLES = [
    "usage_events",
    "invoices",
    "Invoices",
    "stock",
    "picks",
    "a<b>&'c\"",
    "é",
    "😀",
    "￮",
    " ",
    "",
    None,
]
DOMAINS = [
    "Billing",
    "BILLING",
    "billing",
    " Billing",
    "Crédit & <Risk>",
    "CRÉDIT & <RISK>",
    "O'Neil",
    "",
    None,
]
THRESHOLDS = [
    "0",
    "'5'",
    " '40' ",
    "+7",
    "-300",
    "n/a",
    "5.5",
    "1\n",
    "\t2",
    "٣",
    "9223372036854775808",
    "",
    None,
]
ADDRESSES = [
    "a@example.com",
    "A@example.com",
    " b@example.com ",
    "c@example.com;d@example.com",
    "@",
    "x y@z",
    "",
    " ",
]


def make_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, extreme values, ties and skew (one key in about a third of rows)."""
    rng = random.Random(seed)

    def add_noise(
        rows: list[tuple],
        non_null_indices: Iterable[int] = (),
        add_duplicates: bool = True,
    ) -> list[tuple]:
        rows = [
            tuple(
                None if i not in non_null_indices and rng.random() < 0.03 else v
                for i, v in enumerate(row)
            )
            for row in rows
        ]
        rows += rng.sample(rows, len(rows) // 15) if add_duplicates else []
        return rng.sample(rows, len(rows))

    def random_rule_id() -> int:
        return 1 if rng.random() < 0.33 else rng.randint(2, 33)

    def random_timestamp(day: int) -> datetime:
        return FIRST_DAY + timedelta(
            days=day, seconds=rng.choice([0, 7200, 14400, 86399, rng.randrange(86400)])
        )

    def random_catalog_entry(rule: int) -> tuple:
        flag = rng.choice([*"YYYYYYNy", "Y "])
        db = rng.choice(["erp", "erp", "wms"])
        return entry(
            rule,
            rng.choice(TABLES),
            rng.choice(DOMAINS),
            flag,
            db,
            rng.choice(['x < 1 & "y"', "a\nb"]),
        )

    results = add_noise(
        [
            _make_messy_result(rng, rule, random_timestamp(day))
            for rule in RULES
            for day in _random_run_days(rng, rule)
        ]
    )
    catalog_edits = [random_catalog_entry(random_rule_id()) for _ in range(25)]
    return {
        "rule_results": results,
        "rule_catalog": [
            entry(1, "usage_events", "Billing"),
            entry(7, "stock"),
            entry(12, "stock"),
        ]
        + add_noise(
            [random_catalog_entry(rule) for rule in [*range(3, 33), 1, 1, 5, 5, 6, 8]]
        ),
        "data_owners": add_noise(
            [
                (
                    rng.choice(DOMAINS),
                    rng.choice(TABLES),
                    ",".join(rng.choices(ADDRESSES, k=2)),
                    rng.choice(THRESHOLDS),
                )
                for _ in range(30)
            ]
        ),
        "result_feed": [
            (
                line_id,
                "drop",
                random_timestamp(DAYS - rng.randrange(4)),
                line_format,
                _make_messy_line(rng, line_format, random_timestamp(DAYS - 5)),
            )
            for line_id, line_format in enumerate(["csv", "json", "CSV"] * 150)
        ],
        "result_corrections": _make_messy_corrections(rng, results),
        "catalog_changes": add_noise(
            [
                (
                    change_id,
                    edit[0],
                    random_timestamp(rng.randrange(0, DAYS, 7)),
                    rng.choice("UUUUDX"),
                    *edit[1:],
                )
                for change_id, edit in enumerate(rng.choices(catalog_edits, k=200))
            ],
            non_null_indices=(0, 2),
            add_duplicates=False,
        ),
        "delivery_log": [
            (
                delivery_id,
                rng.choice(["digest", "rate"]),
                date(2000, 3, rng.choice([13, 14])),
                rng.choice(DOMAINS[:6]),
            )
            + (
                rng.choice(ADDRESSES),
                random_timestamp(DAYS),
                rng.choice(["sent", "Sent", "deferred", None]),
                None,
            )
            for delivery_id in range(300)
        ],
        "run_reviews": [
            (review_id, random_rule_id(), random_timestamp(rng.randrange(DAYS)).date())
            + (
                rng.choice(["incident", "benign", "unsure", None]),
                random_timestamp(DAYS),
            )
            for review_id in range(200)
        ],
        "lineitem": add_noise(
            [
                (
                    random_rule_id(),
                    rng.randint(1, 30),
                    rng.choice([1, 40, 41, NAN, INFINITY]),
                    rng.choice([0.075, 0.08, NAN]),
                    rng.choice([0.0, -0.0, 0.05, 0.05]),
                    rng.choice("ARNr"),
                    random_timestamp(rng.randrange(6)),
                )
                for _ in range(400)
            ],
            non_null_indices=(0,),
        ),
        "orders": add_noise(
            [(key, random_timestamp(rng.randrange(3))) for key in RULES],
            non_null_indices=(0,),
            add_duplicates=False,
        ),
    }


def _random_run_days(rng: random.Random, rule: int) -> list[int]:
    if rule == 1:
        return [*range(DAYS)] * 8
    run_probability = rng.choice([1, 1, 0.9, 0.5, 0.05])
    return [
        day
        for day in range(rng.choice([0, 0, 200, 236]), DAYS)
        if rng.random() < run_probability
    ]


def _make_messy_result(rng: random.Random, rule: int, run_time: datetime) -> tuple:
    day = (run_time - FIRST_DAY).days
    base_percent = [
        0,
        3,
        80 * (day % 9 == 3),
        10 + 40 * (day > 100),
        100 * (day % 11 == rule % 2),
    ][rule % 5]
    percent = min(
        base_percent * rng.uniform(0.9, 1.1) + 70 * (rng.random() < 0.03), 100
    )
    total = rng.choice([1, 1, 1, 1, 0.3, 4]) * (10 ** (rule % 11) + day)
    edge_case_percent = rng.choice(
        [NAN, INFINITY, -INFINITY, -1.0, 150.0, 1.005, 0.125]
    )
    return (
        rule,
        run_time,
        rng.choice([0, -1]) if rng.random() < 0.03 else int(total),
        int(total * percent / 100),
        (
            edge_case_percent
            if rng.random() < 0.02
            else round(percent, rng.choice([2, 2, 9]))
        ),
        run_time + timedelta(hours=rng.choice([0, 1, 30, 31, 900])),
    )


def _make_messy_corrections(rng: random.Random, results: list[tuple]) -> list[tuple]:
    run_keys = [row[:2] for row in rng.sample(results, 120)] + [
        (77, FIRST_DAY),
        (78, datetime(1998, 1, 1)),
    ]
    corrections = [
        (
            correction_id,
            rule,
            run_time,
            rng.choice(["U", "U", "D", "u", None]),
            10,
            0,
            rng.choice([0.0, 5.0, NAN, None]),
        )
        + ((run_time or FIRST_DAY) + timedelta(hours=rng.choice([-1, 0, 5, 72, 73])),)
        for correction_id, (rule, run_time) in enumerate(rng.choices(run_keys, k=300))
    ]
    return corrections + corrections[:20]


def _make_messy_line(
    rng: random.Random, line_format: str, run_time: datetime
) -> str | None:
    fields = [
        rng.randint(1, 3),
        str(run_time),
        100,
        rng.choice([5, None]),
        rng.choice([5.0, -1, "NA", "4.2%", "1e1"]),
    ]
    if rng.random() < 0.3:
        fields[rng.randrange(4)] = rng.choice(
            ["2000-02-30 00:00:00", "2000-03-01", -1, 1.5, 10**18, " 7", "7\n", None]
        )
    if line_format == "json":
        line = json.dumps(dict(zip(RUN_COLUMNS, fields)))
    else:
        line = ",".join("" if field is None else str(field) for field in fields)
    return rng.choice(
        [line] * 20
        + [None, "", line[:15], line + ",", f"[{line}]", ",".join(RUN_COLUMNS)]
    )
