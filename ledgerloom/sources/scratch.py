"""Materialize intermediate results so that they are computed once and survive executor loss.

Results are written as Parquet to the shared folder. This truncates their lineage and gives Spark
accurate sizes, so downstream joins broadcast them exactly when they are below the threshold.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import HadoopFiles


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session falls back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/ledgerloom/{prefix}-{uuid4().hex}"


class ScratchSpace:
    """A dedicated temporary folder for one job's intermediate tables.

    The folder is deleted when the `with` block ends, or on application exit at the latest.
    `compression` overrides the session's Parquet codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._compression = compression
        self._files = HadoopFiles(spark)
        self._folder = new_scratch_path(spark, "scratch")
        self._files.create_temporary_folder(self._folder)
        self._named: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._files.remove(self._folder)

    def table(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write `df` as Parquet and read it back.

        Reusing a `name` deletes the previous table with that name, so an iterative job keeps one
        copy of its state regardless of the number of iterations.
        """
        path = f"{self._folder}/{uuid4().hex}"
        # Dictionary encoding costs more time than it saves for a table read only a few times.
        writer = df.write.option("parquet.enable.dictionary", False)
        writer.parquet(path, compression=self._compression)
        if name in self._named:
            self._files.remove(self._named[name])
        if name:
            self._named[name] = path
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for the lifetime of the session, so it is safe to return to callers."""
    return ScratchSpace(df.sparkSession).table(df)
