"""PySpark pipelines that load market quotes from raw provider responses into bronze, silver and gold tables."""

__version__ = "0.1.0"
