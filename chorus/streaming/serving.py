"""A serving table that a stream updates and that can shrink to one row a key while both go on.

Micro-batches write the rows that changed to ``updates/batch_id=N``. A compaction
writes the current row of every key to ``compacted/upto=N``; once that folder is
complete, readers use it and the later updates alone. What it supersedes is
removed in a second step, so readers that began before the switch can end first.
An interrupted compaction leaves a folder that no reader uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.sources.files import finished_folders


class ServingTable:
    """Rows with the given key columns under one folder, whose schema is that of the updates.

    Only folders that this object wrote are ever removed. Superseded ones of
    earlier runs are ignored by readers; :meth:`expire` returns their paths.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]) -> None:
        self.spark, self.root, self.schema, self.keys = spark, root, schema, keys
        self.written: set[str] = set()

    def _numbers(self, part: str) -> dict[int, str]:
        names = finished_folders(self.spark, f"{self.root}/{part}")
        return {int(n.partition("=")[2]): f"{self.root}/{part}/{n}" for n in names}

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self.written.add(path)

    def _used(self) -> dict[int, str]:
        """The folders that readers use, by the last micro-batch in each."""
        compacted = self._numbers("compacted")
        upto = max(compacted, default=-1)
        later = {n: path for n, path in self._numbers("updates").items() if n > upto}
        return ({upto: compacted[upto]} if compacted else {}) | later

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch. One that was stored and compacted before changes nothing."""
        if batch_id > max(self._numbers("compacted"), default=-1):
            self._write(batch, f"{self.root}/updates/batch_id={batch_id}")

    def stored(self) -> DataFrame:
        """All rows that readers have to look at, superseded ones included, with the batch of each."""
        rows = self.spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("bigint"))
        for number, path in self._used().items():
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(path).withColumn("batch_id", F.lit(number).cast("bigint")))
        return rows

    def current(self) -> DataFrame:
        """One row a key: the one that the last micro-batch with that key wrote."""
        rows = self.stored()
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
        return last.select(*self.keys, "last.*").select(*(c for c in rows.columns if c != "batch_id"))

    def compact(self) -> None:
        """Write the current rows to one folder and let readers switch to it; without newer updates nothing changes."""
        newest = max(self._used(), default=-1)
        if newest > max(self._numbers("compacted"), default=-1):
            self._write(self.current(), f"{self.root}/compacted/upto={newest}")

    def expire(self) -> list[str]:
        """Remove superseded folders that this object wrote; return the paths of the others, for their owner to remove."""
        used, left = set(self._used().values()), []
        for path in [*self._numbers("updates").values(), *self._numbers("compacted").values()]:
            if path in used:
                continue
            if path not in self.written:
                left.append(path)
                continue
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.discard(path)
        return left

    def feed(self, updates: DataFrame, checkpoint: str, compact_every: int = 100, available_now: bool = True) -> StreamingQuery:
        """Run a streaming aggregate in update mode into the table, compacted after every ``compact_every`` micro-batches."""

        def store(batch: DataFrame, batch_id: int) -> None:
            self.update(batch, batch_id)
            if batch_id % compact_every == compact_every - 1:
                self.compact()
                self.expire()

        writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
