"""Relational table targets and text sinks.

A job appends its rows to a :class:`TableTarget`:

* :class:`JdbcTable` -- a table in an external database reached through
  Spark's JDBC writer.  Rows are spread over ``writers`` partitions, so that
  many tasks insert concurrently, each through its own connection with
  batched prepared statements (``batch_size`` rows per round trip) inside one
  transaction per task.  A database error fails the task; after Spark's task
  retries it fails the job, and a failed task's uncommitted rows roll back.
* :class:`ParquetTable` -- a folder-backed table in the shared file system,
  for reporting copies and for running the jobs without a database.
* :class:`BatchFiles` -- the results of a stream by micro-batch, each row once.

Writes are appends: an existing table is never replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from eventflow.session import stored


class TableTarget:
    """Something rows can be appended to and read back from."""

    writers: int = 5

    def append(self, df: DataFrame) -> None:
        raise NotImplementedError

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a stream's micro-batch, which can come again after a failure."""
        self.append(df)

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def _spread(self, df: DataFrame) -> DataFrame:
        # Upstream stages keep their full parallelism; only the write runs on
        # ``writers`` concurrent tasks.
        return df.repartition(self.writers) if self.writers else df


@dataclass
class JdbcTable(TableTarget):
    """A database table written through JDBC.

    ``properties`` carries the driver class, user and password; none has a
    default.  For MySQL, add ``rewriteBatchedStatements=true`` to the URL so a
    batch travels as one multi-row insert.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    writers: int = 5
    batch_size: int = 1000

    def append(self, df: DataFrame) -> None:
        (self._spread(df).write.format("jdbc")
         .option("url", self.url).option("dbtable", self.table)
         .option("batchsize", self.batch_size).option("numPartitions", self.writers)
         .options(**self.properties)
         .mode("append").save())

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
                .options(**self.properties).load())


@dataclass
class ParquetTable(TableTarget):
    """A table stored as Parquet files in one folder of the shared file system."""

    path: str
    writers: int = 5

    def append(self, df: DataFrame) -> None:
        self._spread(df).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


@dataclass
class BatchFiles(TableTarget):
    """The results of a stream, one folder for each micro-batch, whose rows are all different.

    A batch that comes again writes the same rows again; readers see them once.
    """

    path: str

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("batch_id").distinct()


def print_lines(df: DataFrame, column: str = "line", write: Callable[[str], object] = print) -> None:
    """Print every value of a text column to the standard output of the
    executors holding it, partition by partition; nothing is gathered on the
    driver.  ``write`` takes each line instead of ``print``, a log's method for
    example."""
    def print_partition(rows) -> None:
        for row in rows:
            write(row[0])

    df.select(column).foreachPartition(print_partition)


@dataclass
class PrintedLines(TableTarget):
    """Prints each appended row as ``line``, for live jobs that report to a console or log.

    With ``record``, a folder of the job, rows and their lines are saved there by the tasks
    that print them.  A micro-batch that comes again prints only what its record lacks.  Lines
    of a batch that failed while it was printing can come twice.
    """

    line: Column
    write: Callable[[str], object] = print
    record: str | None = None

    def append(self, df: DataFrame) -> None:
        print_lines(df.withColumn("line", self.line), write=self.write)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        if self.record is None:
            self.append(df)
            return
        path = f"{self.record}/batch_id={batch_id}"
        lines = df.withColumn("line", self.line)
        printed = stored(df.sparkSession, path)
        if printed is not None:
            lines = lines.join(printed.select("line"), "line", "left_anti").select(*lines.columns)
        write = self.write

        def print_batches(batches):
            for batch in batches:
                for line in batch.column(batch.schema.get_field_index("line")).to_pylist():
                    write(line)
                yield batch

        lines.mapInArrow(print_batches, lines.schema).write.mode("append").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.record).drop("batch_id")


def console_lines(df: DataFrame, column: str = "line", write: Callable[[str], object] = print):
    """Start printing every value of a streaming text column, micro-batch by
    micro-batch, as :func:`print_lines` does; returns the running query."""
    return (df.select(column).writeStream.outputMode("append")
            .foreachBatch(lambda batch, _: print_lines(batch, column, write)).start())
