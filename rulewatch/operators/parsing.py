"""Parse raw lines from rule runners into typed run records.

Both parsers preserve the input columns and add ``status`` and the five run columns, which are
null unless the status is ``ok``. The percentage is parsed, never recomputed, and an unparseable
percentage such as ``NA`` does not cause the line to be rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rulewatch.functions.numbers import read_percent
from rulewatch.functions.text import is_full_match
from rulewatch.sources.schemas import RUN_COLUMNS, TEXT, TIME, columns

WHOLE_NUMBER_PATTERN = "[0-9]{1,18}"
TIMESTAMP = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as five comma-separated, unquoted fields, which may be padded or empty."""
    field_names = list(RUN_COLUMNS)
    tokenized = lines.withColumn("_items", F.split("raw_line", ","))
    tokens = [
        F.nullif(F.trim(F.get("_items", index)), F.lit(""))
        for index in range(len(field_names))
    ]
    fields = F.struct(*[token.alias(name) for token, name in zip(tokens, field_names)])
    header = F.struct(*[F.lit(name).alias(name) for name in field_names])
    has_expected_field_count = F.array_size("_items").eqNullSafe(len(field_names))
    format_error = F.when(~has_expected_field_count, "malformed").when(
        F.col("_fields") == header, "header"
    )
    return _validate_and_cast(
        tokenized.withColumn("_fields", fields), format_error, DECIMAL_PATTERN
    ).drop("_items")


def parse_json(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as a single JSON object. Fields may be numbers or strings, and are validated as text."""
    # Spark would render an unquoted -0 as 0, which would be accepted as a valid count.
    normalized = F.regexp_replace("raw_line", r"(:\s*-0)(?=\s*[,}])", "$1.0")
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the line in an array
    # and append a sentinel: the line is a single complete object only if the sentinel is the second element.
    sentinel = F.xxhash64("raw_line").cast("string")
    wrapped = F.concat(
        F.lit("["), normalized, F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )
    element_schema = columns(**dict.fromkeys(RUN_COLUMNS, TEXT), _end=TEXT)
    parsed = lines.withColumn(
        "_items", F.from_json(wrapped, ArrayType(element_schema), STRICT_JSON_OPTIONS)
    )
    is_object = F.col("_fields").isNotNull() & (F.get("_items", 1)["_end"] == sentinel)
    format_error = F.when(~F.coalesce(is_object, F.lit(False)), "malformed")
    return _validate_and_cast(
        parsed.withColumn("_fields", F.get("_items", 0)),
        format_error,
        JSON_NUMBER_PATTERN,
    ).drop("_items")


def _validate_and_cast(
    lines: DataFrame, format_error: Column, percent_pattern: str
) -> DataFrame:
    """Validate the strings in ``_fields`` and replace them with a ``status`` and typed columns."""
    raw_fields = F.col("_fields")

    def cast_field(name: str, pattern: str) -> Column:
        return F.when(
            is_full_match(raw_fields[name], pattern),
            raw_fields[name].try_cast(RUN_COLUMNS[name]),
        )

    patterns = {
        name: TIMESTAMP if dtype == TIME else WHOLE_NUMBER_PATTERN
        for name, dtype in RUN_COLUMNS.items()
    }
    typed_cols = {name: cast_field(name, pattern) for name, pattern in patterns.items()}
    typed_cols["col_invld_pct"] = read_percent(
        cast_field("col_invld_pct", percent_pattern)
    )

    def is_unparseable(name: str) -> Column:
        return raw_fields[name].isNotNull() & F.col(name).isNull()

    status = (
        format_error.when(
            F.col("rule_id").isNull() | F.col("rule_run_dt").isNull(), "bad_key"
        )
        .when(
            is_unparseable("col_tot_cnt") | is_unparseable("col_invld_cnt"), "bad_count"
        )
        .otherwise("ok")
    )
    validated = (
        lines.withColumns(typed_cols).withColumn("status", status).drop("_fields")
    )
    return validated.withColumns(
        {name: F.when(F.col("status") == "ok", F.col(name)) for name in RUN_COLUMNS}
    )


PARSERS = {"csv": parse_csv, "json": parse_json}


def parse_feed(feed: DataFrame, line_format: str) -> DataFrame:
    """Parse the feed lines that have the given ``line_format``."""
    return PARSERS[line_format](feed.filter(F.col("line_format") == line_format))


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return valid records in the results table schema, with their source ``line_id``."""
    return parsed.filter(F.col("status") == "ok").select(
        *RUN_COLUMNS,
        F.col("received_at").alias("loaded_at"),
        "line_id",
        F.to_date("rule_run_dt").alias("run_date")
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected lines in their raw form, with the rejection ``reason``."""
    return parsed.filter(F.col("status") != "ok").select(
        "line_id",
        "file_name",
        "received_at",
        "raw_line",
        F.col("status").alias("reason"),
    )
