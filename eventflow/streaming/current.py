"""A table that a stream keeps at one current row per key.

Plain files cannot be updated in place, so every micro-batch writes the rows it
changed to a folder of its own and readers take the latest row of each key.  Every
``merge_every`` batches the folder holds the current rows of all keys instead, and
readers start from there: reading costs the table plus a bounded number of batches,
however long the stream has run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CurrentRows:
    """One row per ``key``: the one that is largest by ``order``, whatever order
    rows come in.  ``put`` is a ``foreachBatch`` function; a batch that is retried,
    or a row that comes again, changes nothing."""

    folder: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    merge_every: int = 20

    def _latest(self, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*self.key).agg(F.max_by(F.struct(*rows.columns), F.struct(*self.order)).alias("_row"))
                .select("_row.*"))

    def _since_merge(self, spark: SparkSession, newest: int) -> DataFrame:
        """All rows that batches up to ``newest`` wrote since the last full copy."""
        merged = (newest + 1) // self.merge_every * self.merge_every - 1
        return (spark.read.parquet(self.folder)
                .filter(F.col("batch_id").between(merged, newest)).drop("batch_id"))

    def put(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id and (batch_id + 1) % self.merge_every == 0:
            rows = rows.unionByName(self._since_merge(rows.sparkSession, batch_id - 1))
        self._latest(rows).write.mode("append").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        newest = spark.read.parquet(self.folder).agg(F.max("batch_id")).first()[0]
        return self._latest(self._since_merge(spark, -1 if newest is None else newest))
