"""Data-quality monitoring and alerting on Spark.

Quality rules run against monitored tables and log counts. This library turns those counts into
reports, baselines and ready-to-send alerts for the tables' owners.

- ``rulewatch.plans`` and ``rulewatch.streaming`` contain the jobs: ``job(spark, source, ...)``.
- ``rulewatch.operators`` and ``rulewatch.models`` contain the DataFrame transformations they use.
- ``rulewatch.functions`` contains column expressions, and ``rulewatch.sources`` contains readers and sinks.
"""

from rulewatch.settings import MailSettings
from rulewatch.sources.inputs import Inputs

__all__ = ["Inputs", "MailSettings"]
