"""Session helpers: time zone and the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Makes Spark remove a job's shuffle files when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder of each table that ``saved`` wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def use_utc(spark: SparkSession) -> None:
    """Wire times carry no zone and are read as UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``. A local session that leaves it
    unset gets a fresh local folder; on a cluster that is an error, because
    executors and the driver do not see each other's local folders.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="chorus-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, keeps the rows when executors are lost, and lets
    Spark choose joins by the table's real size. The shuffles behind the table
    are removed once it is written.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``saved`` returned and that nothing will read again.

    Tables from elsewhere, also those derived from a saved one, are left alone.
    """
    for table in tables:
        path = _folders.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
