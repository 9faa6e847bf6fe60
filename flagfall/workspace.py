"""Working folders in the storage that all executors share, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flagfall.storage import Location


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="flagfall-")
        context.setCheckpointDir(path)
    return Location(spark, path)


def new_output_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the checkpoint directory for output that must outlive the job."""
    return _unique_child_path(get_checkpoint_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the DataFrame's lineage with a reliable checkpoint that survives executor loss."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_folder(df.sparkSession).path)
    return df.checkpoint()


class ScratchDir:
    """A uniquely named directory for intermediate tables, deleted on exit from a ``with`` block.

    The library deletes nothing else.
    """

    def __init__(self, spark: SparkSession, parent: Location | None = None) -> None:
        self.folder = _unique_child_path(
            parent or get_checkpoint_folder(spark), "scratch"
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, which also provides size statistics."""
        location = _unique_child_path(self.folder, "table")
        df.write.options(**options).parquet(location.path)
        return self.folder.spark.read.schema(df.schema).parquet(location.pattern)

    def store_observed(
        self, df: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also return ``metrics`` aggregated over all rows during the write."""
        observation = Observation()
        exprs = (metric.alias(name) for name, metric in metrics.items())
        return (
            self.store(df.observe(observation, *exprs), **(options or {})),
            observation.get,
        )

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        """Delete the directory if the ``with`` block raises, and keep it otherwise."""
        try:
            yield
        except BaseException:
            self.remove()
            raise

    def remove(self) -> None:
        self.folder.file_system.delete(self.folder.hadoop_path, True)


def _unique_child_path(parent: Location, prefix: str) -> Location:
    return parent / f"{prefix}-{uuid.uuid4().hex}"
