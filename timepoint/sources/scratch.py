"""Materialize intermediate DataFrames on the cluster's shared storage.

Writing a DataFrame out truncates its lineage, lets several readers reuse one computation and
survives executor loss. Using Parquet also gives each reader column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from timepoint.session import is_local
from timepoint.sources.location import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_step_scratch: ContextVar[ScratchDir | None] = ContextVar(
    "scratch of this step", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="timepoint-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A temporary directory, deleted when its ``with`` block exits or otherwise when the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._home = HadoopPath(
            spark, f"{get_checkpoint_dir(spark)}/timepoint-{uuid.uuid4().hex}"
        )
        self._home.make_folder()
        self._home.file_system.deleteOnExit(self._home.hadoop_path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        self._home.remove()
        self._home.file_system.cancelDeleteOnExit(self._home.hadoop_path)

    @property
    def path(self) -> str:
        return self._home.path

    def hold(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Applies a series of transformations, keeping only the latest result on storage."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._holder: ScratchDir | None = None

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Checkpoint the result of ``step``, then delete its intermediate data and the previous checkpoint."""
        spark = self.rows.sparkSession
        previous_dir = self._holder
        with ScratchDir(spark) as step_scratch:
            token, self._holder = _current_step_scratch.set(step_scratch), ScratchDir(
                spark
            )
            try:
                self.rows = self._holder.hold(step(self.rows))
            finally:
                _current_step_scratch.reset(token)
        if previous_dir:
            previous_dir.release()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and write the result to scratch storage.

    The result is kept until the enclosing :class:`RollingCheckpoint` step ends, or until the
    application ends if called outside a step.
    """
    return (_current_step_scratch.get() or ScratchDir(df.sparkSession)).hold(df)
