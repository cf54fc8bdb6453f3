"""Exactly-once batch outputs for ``foreachBatch`` and a runner for streaming jobs.

``foreachBatch`` may run a batch again after a failure (the output was written but the
checkpoint was not yet committed).  Each batch therefore writes into its own folder,
``<table>/batch_id=<n>/attempt=<id>``: a batch that already has a complete attempt is skipped,
and readers take exactly one complete attempt per batch.  Nothing is ever deleted, and two
outputs of one batch (say raw rows and predictions) are each written exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


class BatchTable:
    """A table made of per-batch folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, batch_dir) -> str | None:
        if not self._fs.exists(batch_dir):
            return None
        attempts = sorted(
            s.getPath().getName() for s in self._fs.listStatus(batch_dir)
            if s.isDirectory() and self._fs.exists(self._Path(s.getPath(), "_SUCCESS"))
        )
        return f"{batch_dir.toString()}/{attempts[0]}" if attempts else None

    def batch_path(self, batch_id: int) -> str | None:
        """The complete attempt of a batch, if it has one."""
        return self._complete(self._Path(f"{self.root}/batch_id={batch_id:012d}"))

    def write(self, df: DataFrame, batch_id: int, by: str | None = None) -> None:
        """Write a batch's rows unless that batch already has a complete attempt.

        ``by`` names a column whose values get folders of their own; a value with very many rows is
        written by several tasks.
        """
        if self.batch_path(batch_id) is not None:
            return
        writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        writer.parquet(f"{self.root}/batch_id={batch_id:012d}/attempt={uuid.uuid4().hex}")

    def paths(self) -> list[str]:
        base = self._Path(self.root)
        if not self._fs.exists(base):
            return []
        out = []
        for s in sorted(self._fs.listStatus(base), key=lambda s: s.getPath().getName()):
            if s.isDirectory() and s.getPath().getName().startswith("batch_id="):
                done = self._complete(s.getPath())
                if done:
                    out.append(done)
        return out

    def read(self, schema: T.StructType | str | None = None, before: int | None = None) -> DataFrame:
        """All complete batches (or those ``before`` one); an empty frame of ``schema`` when there are none."""
        paths = self.paths()
        if before is not None:
            paths = [p for p in paths if int(p.rsplit("batch_id=", 1)[1].split("/")[0]) < before]
        if not paths:
            if schema is None:
                raise ValueError(f"no complete batch under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop("batch_id", "attempt")


class RunningTable:
    """A table that every batch replaces by merging its own rows into the previous state.

    Each state is one batch folder, so a replayed batch finds its state written and changes
    nothing.  Only the newest state is read; earlier ones are listed once, when the job starts.
    """

    def __init__(self, states: BatchTable, schema: T.StructType | str, merge: Callable[[DataFrame], DataFrame]):
        self.states, self.schema, self.merge = states, schema, merge
        self.newest = (states.paths() or [None])[-1]

    def read(self) -> DataFrame:
        spark = self.states.spark
        return spark.read.schema(self.schema).parquet(self.newest) if self.newest else spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        done = self.states.batch_path(batch_id)
        if done is None:
            self.states.write(self.merge(self.read().unionByName(rows)), batch_id)
            done = self.states.batch_path(batch_id)
        self.newest = done


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``handle`` on every non-empty micro-batch; by default process what is available, then stop.

    Pass ``trigger={"processingTime": "10 seconds"}`` for a continuously running consumer.
    """

    def guarded(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        handle(df, batch_id)

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode).trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def count_per_interval(rows: DataFrame, time_col: str, interval: str = "10 seconds") -> DataFrame:
    """Rows per tumbling interval of ``time_col``, aligned to the epoch."""
    return rows.groupBy(F.window(time_col, interval).start.alias("window_start")).agg(F.count(F.lit(1)).alias("count"))
