"""Record layouts of the topics and of the job results.

Times are epoch milliseconds in ``BIGINT`` columns at every edge; event-time
operators convert to ``TIMESTAMP`` only where Spark needs one (watermarks).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope every landed message carries.  (msg_partition, msg_offset) names a
# message; delivery is at-least-once, so a message may land more than once as
# an exact copy.
PARTITION = "msg_partition"
OFFSET = "msg_offset"
MESSAGE_KEY = (PARTITION, OFFSET)

# Goal page of the inactivity rule: exact text, case and blanks matter.
SHOP_PAGE = "shop_page"

# Default window and watermark parameters of the live jobs.
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
MINUTE_MS = 60_000
WATERMARK_DELAY_MS = 60_000
INACTIVITY_TIMEOUT_MS = 120_000

TOPIC_TEXT = T.StructType([
    T.StructField(PARTITION, T.IntegerType(), False),
    T.StructField(OFFSET, T.LongType(), False),
    T.StructField("broker_time", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

AD_CLICK = T.StructType([
    T.StructField(OFFSET, T.LongType(), False),
    T.StructField(PARTITION, T.IntegerType(), False),
    T.StructField("arrival_ms", T.LongType(), False),
    T.StructField("ad_id", T.IntegerType(), False),
    T.StructField("device_id", T.StringType(), True),
    T.StructField("time_ms", T.LongType(), False),
])

PAGE_VIEW = T.StructType([
    T.StructField(OFFSET, T.LongType(), False),
    T.StructField(PARTITION, T.IntegerType(), False),
    T.StructField("arrival_ms", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("page", T.StringType(), True),
    T.StructField("time_ms", T.LongType(), False),
])

STUDENT = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("password", T.StringType(), True),
    T.StructField("age", T.IntegerType(), False),
])

UNIQUES = T.StructType([
    T.StructField("window_end_ms", T.LongType(), False),
    T.StructField("ad_id", T.IntegerType(), False),
    T.StructField("devices", T.LongType(), False),
])

ALERT = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("deadline_ms", T.LongType(), False),
])
