"""Epoch-aligned tumbling windows over millisecond event times.

Windows are half-open ``[start, start + size)`` with ``start - offset``
divisible by ``size``.  ``pmod`` keeps the floor correct for negative times.
These are plain arithmetic columns, so they fold into whole-stage codegen and
can serve as grouping keys without a ``window`` struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.schemas import HOUR_MS


def window_start_ms(time_ms: Column | str, size_ms: int = HOUR_MS, offset_ms: int = 0) -> Column:
    """Start of the window that holds ``time_ms``."""
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def window_end_ms(time_ms: Column | str, size_ms: int = HOUR_MS, offset_ms: int = 0) -> Column:
    """End (exclusive) of the window that holds ``time_ms``; names the window."""
    return window_start_ms(time_ms, size_ms, offset_ms) + F.lit(size_ms)


def window_end_or_null(time_ms: Column | str, size_ms: int = HOUR_MS, offset_ms: int = 0) -> Column:
    """:func:`window_end_ms`, or null for a time so extreme that its window's bounds do not fit 64 bits."""
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    start = F.try_subtract(t, F.pmod(F.try_subtract(t, F.lit(offset_ms)), F.lit(size_ms)))
    return F.try_add(start, F.lit(size_ms))


def has_window(time_ms: Column | str, size_ms: int = HOUR_MS, offset_ms: int = 0) -> Column:
    """False for a time so extreme that its window's bounds do not fit 64 bits."""
    return window_end_or_null(time_ms, size_ms, offset_ms).isNotNull()


def last_closed_window_end_ms(watermark_ms: Column, size_ms: int = HOUR_MS, offset_ms: int = 0) -> Column:
    """Largest window end ``E`` with ``E + 1 <= watermark_ms``: every window up
    to and including the one ending at ``E`` is closed under that watermark."""
    return window_start_ms(watermark_ms - F.lit(1), size_ms, offset_ms)


#: Times further from the epoch than this (about 250 000 years) are drawn together.
FAR_MS = 8_000_000_000_000_000


def millis_to_timestamp(time_ms: Column | str) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP`` (needed by ``withWatermark``).

    A ``TIMESTAMP`` reaches only a thousandth as far as 64-bit milliseconds.  Times
    beyond :data:`FAR_MS`, such as nanoseconds sent by mistake, keep their order but
    move 8192 times closer together, so that all of them fit.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    far = F.lit(FAR_MS)
    return F.timestamp_millis(F.when(t > far, far + F.shiftright(t - far, 13))
                              .when(t < -far, -far + F.shiftright(t + far, 13)).otherwise(t))
