"""File inputs and outputs: tables, landed chat items, the chat log, datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus import schemas


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table of a data folder, spread over the cores if it is read in few splits."""
    return spread(spark.read.parquet(table_path(root, name)))


#: Inputs of at most this many splits are dealt out anew; that is 256 MB with Spark's default split size.
FEW_SPLITS = 2


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an input with one or two splits over all cores.

    A table stored as one Parquet row group is scanned by one task, which would
    then do all per-row work (regexes, scoring) alone. Any larger input is never
    shuffled here, however many cores the cluster has.
    """
    if df.rdd.getNumPartitions() <= FEW_SPLITS:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_chat_items(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed chat items, read with the chat item schema (JSON lines or Parquet)."""
    reader = spark.read.schema(schemas.CHAT_ITEM)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: for a single file, its folder and a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_reader(spark: SparkSession, schema: str, path: str,
                  max_files_per_trigger: int | None = None):
    """A file stream reader with a fixed schema, and the folder it should load."""
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader, folder


def read_chat_items_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed chat-item files as a stream, with the chat item schema."""
    reader, folder = stream_reader(spark, schemas.CHAT_ITEM, path, max_files_per_trigger)
    return reader.json(folder) if fmt == "json" else reader.parquet(folder)


def read_chat_log(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Chat-log lines as a ``value STRING`` table (text files or Parquet).

    Text files are split at newlines only, so a carriage return at a line's
    end stays in the value for the line parser to remove.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.CHAT_LOG).parquet(path)
    return spark.read.option("lineSep", "\n").text(path)


def write_json(df: DataFrame, path: str, keep_nulls: bool = True) -> None:
    """Replace a JSON-lines dataset; UTF-8, non-ASCII unescaped."""
    (df.write.mode("overwrite")
     .option("ignoreNullFields", "false" if keep_nulls else "true")
     .json(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders inside a folder whose write has ended, in order; none if it is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = [s.getPath() for s in fs.listStatus(path) if s.isDirectory()]
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(p.getName() for p in done if fs.exists(jvm_path(p, "_SUCCESS")))
