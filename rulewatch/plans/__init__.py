"""Batch jobs. Each is called as ``job(spark, source, ...)`` and returns a DataFrame.

``source`` is the folder containing the input tables, or an ``Inputs`` with each table's location. Jobs that
write data take an ``output`` folder. If it is omitted, they do a dry run that writes to a scratch
folder, which exists for the lifetime of the Spark application.

``sql/`` contains unoptimized reference queries for most jobs. The tests compare job output against them.
"""
