"""Data sources and sinks: topics, the API response landing zone and Parquet tables."""
