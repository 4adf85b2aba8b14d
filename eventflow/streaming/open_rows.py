"""Rows that a live job still needs, in files that go when they are no longer needed.

Every micro-batch writes its own rows to a folder of its own.  Every ``merge_every``
batches the folder holds all rows still needed instead, and the folders before it are
removed in the next batch.  A batch thus reads what is still open plus a bounded number
of batches, and the files do not grow with the age of the stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import MadeFolders


@dataclass
class OpenRows:
    """The open rows of one job, in its ``folder``.

    A batch that is retried writes its rows again, so readers must bear exact copies.
    Only folders that this process made are removed: those of a run before a restart stay.
    """

    folder: str
    merge_every: int = 20
    made: MadeFolders = field(default_factory=MadeFolders, repr=False)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def _since(self, batch_id: int) -> int:
        """The batch from which on files hold all that ``batch_id`` needs."""
        return max(batch_id // self.merge_every * self.merge_every - 1, 0)

    def earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows of earlier batches, with the columns of ``rows``."""
        if batch_id == 0:
            return rows.sparkSession.createDataFrame([], rows.schema)
        files = [self._path(i) for i in range(self._since(batch_id), batch_id)]
        return rows.sparkSession.read.schema(rows.schema).parquet(*files)

    def with_earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` of this batch and those of earlier ones."""
        return rows if batch_id == 0 else self.earlier(rows, batch_id).unionAll(rows)

    def save(self, rows: DataFrame, needed: DataFrame, batch_id: int) -> None:
        """Save ``rows`` of this batch or, when it is time to merge, ``needed``: all rows still open."""
        merges = batch_id > 0 and (batch_id + 1) % self.merge_every == 0
        (needed if merges else rows).write.mode("append").parquet(self._path(batch_id))
        self.made.add(batch_id, self._path(batch_id))
        self.made.remove_before(self._since(batch_id), rows.sparkSession)


def passed(column: Column, since: int | None, until: int | None) -> Column:
    """True for times that the watermark passed when it rose from ``since`` to ``until`` (None: not set yet)."""
    if until is None:
        return F.lit(False)
    return (column < until) if since is None else (column >= since) & (column < until)
