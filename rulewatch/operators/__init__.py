"""Reusable DataFrame transformations that jobs are composed from.

Results must include ``run_date``, which ``rulewatch.sources.inputs.conform_to_schema`` adds.
"""
