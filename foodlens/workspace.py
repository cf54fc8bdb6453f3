"""Where jobs put outputs that the caller did not name.

A cluster names a shared folder in ``spark.checkpoint.dir``; checkpoints, stream state and
default output locations all live below it.  Only a local-mode session with nothing configured
gets a fresh scratch folder of its own; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="foodlens-local-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the whole cluster, "
            "or pass explicit output locations"
        )
    return root.rstrip("/")


def location(spark: SparkSession, job: str, name: str, run_id: str | None = None) -> str:
    """A folder for output ``name`` of ``job``; a fresh run id keeps runs apart."""
    return f"{shared_root(spark)}/foodlens/{job}/{run_id or new_run_id()}/{name}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/foodlens/rdd-checkpoints")
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, job: str, name: str = "result") -> DataFrame:
    """Write ``df`` once to a fresh run folder and return it read back.

    Later sinks and the caller then reuse the written files instead of recomputing the plan.
    """
    path = location(df.sparkSession, job, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
