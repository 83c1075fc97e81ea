"""Fixing intermediate results in shared storage, so that lost executors cost no recomputation."""

from __future__ import annotations

import tempfile
import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name storage that every
    executor reaches. Only a single-machine session may leave it unset; it
    then gets a folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            if context.master != "local" and not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
            shared = tempfile.mkdtemp(prefix="larder-checkpoints-")
        context.setCheckpointDir(shared)
    return context.getCheckpointDir()


def written(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` computed once into a compressed table of its own in the shared folder, and read from there.

    The table stays, as results may be read from it at any later time.
    """
    folder = folder or f"{shared_folder(df.sparkSession).rstrip('/')}/larder-tables"
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Passing:
    """Tables that only the steps of one job read: written like :func:`written`, and removed at the end of the block."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, f"{shared_folder(spark).rstrip('/')}/larder-tables/{uuid.uuid4().hex}"

    def written(self, df: DataFrame) -> DataFrame:
        return written(df, self.folder)

    def remove(self) -> None:
        """Remove the tables written so far."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Passing:
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.remove()


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a checkpoint.

    Spark removes its files once the result is no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
