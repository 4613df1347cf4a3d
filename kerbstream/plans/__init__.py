"""Built-in jobs.

Every job takes ``(spark, source)`` and returns its result as a DataFrame. Streaming jobs also
accept a :class:`~kerbstream.streaming.job.Run`; by default they process the entire source and
stop. Each ``*_sql`` module provides DuckDB reference queries for the corresponding job module.
"""
