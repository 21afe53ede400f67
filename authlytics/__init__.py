"""Payment-authorization analytics on Spark.

Card-authorization events land in a raw table; this package deduplicates them,
builds the serving and curated rollups, and answers the dashboard, trend,
monitoring and data-quality questions asked of them.  Every operator is a
``DataFrame -> DataFrame`` function; the jobs in :mod:`authlytics.plans` and
:mod:`authlytics.streaming` wire them to tables and streams.
"""

DEFAULT_AS_OF = "2026-03-02 00:00:00"
"""Moment at which the sample data's live traffic ends; the default ``as_of``."""

DEFAULT_MONITOR_AS_OF = "2026-03-02 00:00:30"
"""Default moment for the landing monitors, just after the last live rows land."""
