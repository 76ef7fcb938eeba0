"""Jobs: each reads the input tables of a data folder and returns one result table.

Every job takes ``(spark, data_dir)`` and chains operators; module constants
ending in ``_SQL`` state the same result in plain SQL over the input tables
(registered as views under their table names), used to test the jobs.
"""
