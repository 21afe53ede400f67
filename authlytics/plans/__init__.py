"""Runnable queries: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

``data_dir`` is a folder holding ``auth_raw``, ``auth_messages`` and
``topic_routes`` as Parquet.  Parameters default to the dashboard's defaults.
"""
