"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import atexit
import copy
import tempfile
from collections.abc import Mapping
from contextlib import suppress
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


class Scratch:
    """Context manager for a unique temporary directory under ``spark.checkpoint.dir``, deleted on exit."""

    def __init__(
        self, spark: SparkSession, parquet_options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._parquet_options = parquet_options or {}
        self._partition_by: str | None = None
        self._shared = Folder(spark, get_checkpoint_dir(spark))
        self._name = f"wardlake-{uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._remove()

    def until_exit(self) -> Self:
        """Schedule cleanup for process exit, so DataFrames backed by this directory stay valid until then."""
        atexit.register(self._remove_if_possible)
        return self

    def partitioned_by(self, column: str) -> Self:
        """Return a view whose ``hold`` partitions by a low-cardinality column, moving it to the end of the schema."""
        scratch = copy.copy(self)
        scratch._partition_by = column
        return scratch

    def new_path(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return self._shared.path(f"{self._name}/{prefix}-{uuid4().hex[:12]}")

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back.

        This truncates lineage, and the result survives executor loss. It also gives downstream joins accurate
        size statistics and enables column pruning in later scans.
        """
        path = self.new_path("held")
        df.write.options(**self._parquet_options).parquet(
            path, partitionBy=self._partition_by
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove(self) -> None:
        self._shared.remove(self._name)

    def _remove_if_possible(self) -> None:
        # The JVM may have already shut down.
        with suppress(Py4JError, ConnectionError):
            self._remove()
