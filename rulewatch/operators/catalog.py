"""Views of the rule catalog.

The catalog grows with the number of rules, so none of these views has a broadcast hint. The jobs treat
the active flag differently on purpose: the digest applies it per domain, the volume job per rule,
and the rate job not at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.predicates import is_active
from rulewatch.functions.text import normalize_domain

TABLE_DETAIL_COLUMNS = ["db_name", "src_tbl", "data_dmn"]


def get_active_rules(catalog: DataFrame) -> DataFrame:
    return catalog.filter(is_active())


def get_active_domains(catalog: DataFrame) -> DataFrame:
    """Return the distinct normalized domains that have an active rule. The result may include null."""
    return (
        get_active_rules(catalog)
        .select(normalize_domain(F.col("data_dmn")).alias("domain"))
        .distinct()
    )


def filter_by_domain(
    df: DataFrame, domain: str, domain_col: str = "data_dmn"
) -> DataFrame:
    """Filter to one domain, case-insensitively. ``domain`` is passed as a literal and never parsed as SQL."""
    return df.filter(
        normalize_domain(F.col(domain_col)) == normalize_domain(F.lit(domain))
    )


def get_rule_details(catalog: DataFrame) -> DataFrame:
    """Return each rule's distinct database, table and domain combinations, without normalization."""
    return catalog.select("rule_id", *TABLE_DETAIL_COLUMNS).distinct()


def get_rule_tables(catalog: DataFrame) -> DataFrame:
    """Return each rule's distinct table names. Tables with the same name in different databases count as one."""
    return (
        catalog.select("rule_id", F.col("src_tbl").alias("table_name"))
        .dropna()
        .distinct()
    )


def rule_domains(catalog: DataFrame) -> DataFrame:
    """Return each rule's distinct normalized domains."""
    return (
        catalog.select("rule_id", normalize_domain(F.col("data_dmn")).alias("domain"))
        .dropna()
        .distinct()
    )
