"""Arrival delay behind event time, to pick a watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.windows import window_end_ms
from eventflow.schemas import HOUR_MS


def delay_percentiles(df: DataFrame, time: str = "time_ms", arrival: str = "arrival_ms",
                      size_ms: int = HOUR_MS, accuracy: int = 10_000) -> DataFrame:
    """Per arrival window: click count, the 0.5, 0.99 and 0.999 quantiles of
    ``arrival - time`` and its exact maximum.

    ``percentile_approx`` keeps a mergeable quantile summary per window, so a
    window of any size is summarised map-side in fixed memory; each returned
    quantile is an observed delay whose rank is within ``1 / accuracy`` of the
    window's count from the exact rank.  Negative delays (clocks running ahead)
    are kept.  Output: ``window_end_ms, clicks, p50_ms, p99_ms, p999_ms, max_ms``.
    """
    delay = (F.col(arrival) - F.col(time)).alias("_delay")
    quantiles = F.percentile_approx("_delay", [0.5, 0.99, 0.999], accuracy)
    return (df.select(window_end_ms(arrival, size_ms).alias("window_end_ms"), delay)
            .groupBy("window_end_ms")
            .agg(F.count(F.lit(1)).alias("clicks"), quantiles.alias("_q"), F.max("_delay").alias("max_ms"))
            .select("window_end_ms", "clicks",
                    F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p99_ms"),
                    F.col("_q")[2].cast("bigint").alias("p999_ms"),
                    F.col("max_ms").cast("bigint").alias("max_ms")))
