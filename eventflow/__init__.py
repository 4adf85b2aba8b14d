"""Spark-native analytics for message-log event streams.

The package turns raw topic messages (ad clicks, page views, student records)
into typed rows, counts exact distinct devices per ad and event-time window
under a watermark, finds users who go quiet before reaching a goal page, and
loads results into relational tables.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same logic runs on a stored table and, where Spark allows it, on a stream.

Layout:

* ``functions``  column expressions: strict decoding, windows, record text
* ``operators``  table operators: de-duplication, watermarks, distinct counts,
  inactivity detection
* ``sources``    reading topic tables and streams, writing relational tables
* ``streaming``  Structured Streaming jobs with checkpointed state
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

from eventflow.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
