"""Rainfall ingestion, quality control and analytics on Apache Spark.

A *reading* is one city's rainfall during the hour before ``record_ts``. Readings arrive every few
minutes, so their windows overlap and must never be summed. *Bronze* stores deduplicated readings.
*Silver* keeps each city's earliest reading per UTC hour, and all totals are computed from those.
"""

__version__ = "0.1.0"
