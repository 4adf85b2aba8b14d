"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC so epoch milliseconds and timestamps agree,
# adaptive execution for runtime re-planning (partition coalescing, skew-join
# splitting, size-checked broadcast), and RocksDB for streaming state so large
# per-window device sets spill to local disk instead of the JVM heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove reliable-checkpoint files once their DataFrame is no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "eventflow",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with :data:`SESSION_DEFAULTS` applied.

    ``master`` is left to ``spark-submit`` when ``None``.  ``shuffle_partitions``
    should be sized so one shuffle partition holds roughly 100-200 MB at the
    target data volume; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting (a developer machine, a unit test) gets a
    fresh temporary folder; on a cluster a missing setting is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventflow-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an intermediate table that several branches of a plan read: it is
    computed once instead of once per branch, and its lineage is cut, so the
    loss of an executor re-reads the checkpoint rather than recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class MadeFolders:
    """Numbered folders that this process wrote, so that it can remove them when they have served."""

    def __init__(self) -> None:
        self._paths: dict[int, str] = {}

    def add(self, number: int, path: str) -> None:
        self._paths[number] = path

    def remove_before(self, number: int, spark: SparkSession) -> None:
        """Remove the folders with a smaller number, on whatever file system they are."""
        for old in [n for n in self._paths if n < number]:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(old))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
