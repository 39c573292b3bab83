"""hygrotherm: warehouse temperature and humidity monitoring on Apache Spark.

The library decodes sensor messages read from a message log (or files that
replay it), averages each metric per site over sliding event-time windows,
aligns the metrics, classifies every site and window by configurable condition
bands, and produces the reports, audits and streaming jobs built on those
steps.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code serves batch backfills and
Structured Streaming queries.
"""

__version__ = "0.1.0"
