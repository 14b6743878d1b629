"""Shared filter predicates for rule results and catalog rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active() -> Column:
    """Check whether a catalog row is active. The flag must be exactly ``Y``."""
    return F.col("is_active_flg") == "Y"


def is_partial_failure() -> Column:
    """Check whether the run has a nonzero row count and some, but not all, rows failed."""
    invalid_pct = F.col("col_invld_pct")
    return (invalid_pct > 0) & (invalid_pct < 100) & (F.col("col_tot_cnt") != 0)


def has_run_key() -> Column:
    """Check that both ``rule_id`` and ``rule_run_dt`` are non-null."""
    return F.col("rule_id").isNotNull() & F.col("rule_run_dt").isNotNull()


def has_valid_counts() -> Column:
    """Check that the total count is positive and the invalid count is between 0 and the total, inclusive."""
    total = F.col("col_tot_cnt")
    return (total > 0) & F.col("col_invld_cnt").between(0, total)
