"""HTML fragments as column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

# Reserved HTML characters. The ampersand must be escaped first because the other entities contain one.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def escape(text: Column) -> Column:
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding half up, with no scientific notation below 36 digits."""
    return F.coalesce(
        value.try_cast("decimal(38, 2)").cast("string"), value.cast("string")
    )


def cell_text(field: StructField) -> Column:
    """Format a column's value for an HTML table cell. Null becomes an empty string."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        text = escape(value)
    elif isinstance(field.dataType, DoubleType):
        text = two_decimals(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def render_table_row(fields: Iterable[StructField]) -> Column:
    cells = F.concat_ws("</td><td>", *map(cell_text, fields))
    return F.concat(F.lit("<tr><td>"), cells, F.lit("</td></tr>"))
