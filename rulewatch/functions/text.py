"""String expressions for domains, thresholds, address lists and email subjects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulewatch.functions.periods import DateLike, format_long_date

# Subject templates by job, formatted with environment, date and alert key. Owners' mail filters depend on them.
SUBJECT_FORMATS = {
    "digest": "<%1$s> DQ Invalid Records - %2$s - %3$s",
    "rate": "<%1$s> Spike Alert - %3$s - %2$s",
    "volume": "<%1$s> Spike Alert - %3$s - %2$s",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def normalize_domain(domain: Column) -> Column:
    """Uppercase a domain for the digest, without trimming whitespace."""
    return F.upper(domain)


def parse_threshold(text: Column) -> Column:
    """Parse an owner's threshold, often single-quoted, as a 64-bit integer. Return null if it is invalid."""
    unquoted = F.trim(F.replace(text, F.lit("'")))
    return F.when(is_full_match(unquoted, "[+-]?[0-9]+"), unquoted.try_cast("long"))


def split_recipients(address_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty items. Null yields an empty array."""
    items = F.transform(
        F.split(F.coalesce(address_list, F.lit("")), ","), lambda item: F.trim(item)
    )
    return F.array_distinct(F.array_remove(items, ""))


def has_recipient(address_list: Column) -> Column:
    return F.coalesce(address_list.rlike("[^, ]"), F.lit(False))


def is_email_address(address: Column) -> Column:
    """Check for exactly one ``@`` with text on both sides, and no spaces or semicolons."""
    return is_full_match(address, "[^@ ;]+@[^@ ;]+")


def to_header(recipients: Column) -> Column:
    return F.array_join(recipients, ", ")


def alert_subject(
    job: str, environment: str, alert_key: Column, as_of: DateLike
) -> Column:
    """Build an alert's subject line, using the date the job ran rather than the date it reports on."""
    return F.format_string(
        SUBJECT_FORMATS[job], F.lit(environment), format_long_date(as_of), alert_key
    )
