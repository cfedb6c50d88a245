"""Where jobs keep the tables they write.

Every materialised table lives under one warehouse root.  The root is taken
from the session, never from a machine-local temporary folder:

1. ``spark.blueline.warehouse`` when set,
2. otherwise a folder under the session's checkpoint directory
   (``spark.checkpoint.dir``), the shared location a cluster names for
   lineage-cutting writes,
3. otherwise a folder under ``spark.sql.warehouse.dir``.

Each :class:`Warehouse` adds a unique run folder below the root, so that two
processes never write into each other's tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


#: Folder for the steps of the innermost running :func:`stored_result`.
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def warehouse_root(spark: SparkSession) -> str:
    """Return the shared folder under which this session writes tables."""
    explicit = spark.conf.get("spark.blueline.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/blueline"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/blueline"


def step_path(spark: SparkSession) -> str:
    """A new path in the session's shared folder, removed with the steps of the running :func:`stored_result`."""
    return f"{_steps_folder.get() or warehouse_root(spark)}/step-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    Later steps start from files, so a lost executor never recomputes what
    led to this table, and every use of it sees the same rows in the same
    files.
    """
    path = step_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``build`` return a stored table and remove the steps that led to it.

    All that ``build`` passes to :func:`stored` goes to a new folder, which is
    deleted once the result is written, or if ``build`` fails.  Tables from
    before the call are left alone.  The first argument of ``build`` must be a
    DataFrame.
    """
    @wraps(build)
    def run(source: DataFrame, *args, **kwargs) -> DataFrame:
        spark = source.sparkSession
        folder = f"{warehouse_root(spark)}/steps-{uuid.uuid4().hex}"
        try:
            outer = _steps_folder.set(folder)
            try:
                result = build(source, *args, **kwargs)
            finally:
                _steps_folder.reset(outer)
            return stored(result)
        finally:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return run


class Warehouse:
    """A run folder of Parquet tables, addressed by ``layer/name``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else warehouse_root(spark)
        self.root = f"{base}/run-{uuid.uuid4().hex[:12]}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by=None,
              mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as ``layer/name`` and return the table read back.

        Reading the written files back cuts the lineage: later stages start
        from stored Parquet, so a lost executor never recomputes the chain
        that produced this table.
        """
        target = self.path(layer, name)
        if partition_by:  # a few files for each partition value, with large values split
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))
