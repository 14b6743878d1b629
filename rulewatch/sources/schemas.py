"""Input table schemas. All columns are nullable, and timestamps are in UTC."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has the wrong type."""


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RUN_KEY = {"rule_id": LONG, "rule_run_dt": TIME}
RUN_VALUES = {"col_tot_cnt": LONG, "col_invld_cnt": LONG, "col_invld_pct": DOUBLE}
RUN_COLUMNS = RUN_KEY | RUN_VALUES
CATALOG_ATTRIBUTES = dict.fromkeys(
    [
        "db_name",
        "src_tbl",
        "src_col",
        "dq_pillar",
        "meas_rule_desc",
        "data_dmn",
        "is_active_flg",
    ],
    TEXT,
)

SCHEMAS = {
    "rule_results": columns(**RUN_COLUMNS, loaded_at=TIME),
    "rule_catalog": columns(rule_id=LONG, **CATALOG_ATTRIBUTES),
    "data_owners": columns(
        domain=TEXT, table_name=TEXT, tech_owner_email=TEXT, table_threshold=TEXT
    ),
    "result_feed": columns(
        line_id=LONG, file_name=TEXT, received_at=TIME, line_format=TEXT, raw_line=TEXT
    ),
    "result_corrections": columns(
        correction_id=LONG, **RUN_KEY, change_type=TEXT, **RUN_VALUES, corrected_at=TIME
    ),
    "catalog_changes": columns(
        change_id=LONG,
        rule_id=LONG,
        changed_at=TIME,
        change_type=TEXT,
        **CATALOG_ATTRIBUTES,
    ),
    "delivery_log": columns(
        attempt_id=LONG,
        job=TEXT,
        as_of=DATE,
        alert_key=TEXT,
        recipient=TEXT,
        attempted_at=TIME,
        outcome=TEXT,
        error_text=TEXT,
    ),
    "run_reviews": columns(
        review_id=LONG, rule_id=LONG, run_date=DATE, verdict=TEXT, reviewed_at=TIME
    ),
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise a ``SchemaError`` listing every declared column that is missing or has the wrong type.

    Rule IDs are opaque and may also be strings. ``loaded_at`` is optional in rule results.
    """
    actual_types = {"loaded_at": TIME} | {
        field.name: field.dataType for field in actual_schema
    }
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType
        and (field.name, actual_types.get(field.name)) != ("rule_id", TEXT)
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
