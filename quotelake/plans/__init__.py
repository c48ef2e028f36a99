"""Named queries. Each takes a SparkSession and a data directory (see ``sources.dataset``) and returns a DataFrame.

Queries that run a job use a new scratch directory and return the job's output. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
