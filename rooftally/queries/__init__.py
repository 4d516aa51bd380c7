"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that run a job write its outputs to scratch space. To persist them, call the job in `plans`
with an output directory. The `sql` directory has SQL versions of the queries that SQL can express.
"""
