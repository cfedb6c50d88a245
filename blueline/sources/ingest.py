"""Loading feed files into raw tables, with quarantine and restartable commits.

The raw table of a feed is stored partitioned by ``load_batch``: one
partition per load job, named after the files it loads, written with
dynamic partition overwrite.  Each load job commits atomically, so:

* a file is either fully present in the raw table or absent;
* rerunning a batch of the same files replaces its partition instead of
  duplicating rows;
* a small table beside the raw one records each batch's files before and
  after loading, so a restart repeats an unfinished batch with the same
  files and skips those already loaded, even if all their rows were rejected.

Rows with an over-long strict value go to the quarantine table instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.sources.feeds import Feed, read_csv_tree, rejected, relative_path, truncate_lenient
from blueline.sources.tables import read_if_present


def list_feed_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Files of a feed below ``root`` as ``(path, source_file)``, listed by Spark.

    The binary-file source lists the tree in parallel; file contents are
    not read because the content column is not selected.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", True).option("pathGlobFilter", feed.glob)
            .load(root)
            .select(F.col("path"), relative_path(root).alias("source_file")))


def recorded_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """The files of all batches begun: ``load_batch``, ``source_file``, ``path``, ``loaded``."""
    table = read_if_present(spark, files_path(raw_path))
    if table is None:
        return spark.createDataFrame([], "source_file string, path string, load_batch string, loaded boolean")
    return table.select("source_file", "path", F.col("load_batch").cast("string"), F.col("loaded").cast("boolean"))


def files_path(raw_path: str) -> str:
    """Where the record of a raw table's files lies."""
    return raw_path.rstrip("/") + "_files"


def batch_name(source_files: Sequence[str]) -> str:
    """A stable partition name for a batch of files."""
    digest = hashlib.sha1("\n".join(sorted(source_files)).encode("utf-8")).hexdigest()[:16]
    return f"{min(source_files)}-{digest}".replace("/", "_")


def load_files(spark: SparkSession, files: Sequence[tuple[str, str]], root: str, feed: Feed,
               raw_path: str, quarantine_path: str) -> None:
    """Read, check and commit one batch of (source file, path) pairs.

    The batch is recorded before its rows are written and marked as loaded
    after; each write replaces the batch's own partition.
    """
    batch = F.lit(batch_name([name for name, _ in files]))

    def put(rows: DataFrame, path: str, *partitions: str) -> None:
        (rows.withColumn("load_batch", batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_batch", *partitions).parquet(path))

    record = spark.createDataFrame(list(files), "source_file string, path string")
    put(record.withColumn("loaded", F.lit(False)), files_path(raw_path), "loaded")
    rows = read_csv_tree(spark, [path for _, path in files], root, feed, recursive=False)
    bad = rejected(feed)
    put(rows.filter(bad), quarantine_path)
    put(truncate_lenient(rows.filter(~bad), feed), raw_path)
    put(record.withColumn("loaded", F.lit(True)), files_path(raw_path), "loaded")


def ingest_feed(spark: SparkSession, root: str, feed: Feed, raw_path: str, quarantine_path: str,
                batch_files: int = 2000,
                stop_after: Callable[[str], bool] | None = None) -> DataFrame:
    """Load every not yet loaded feed file under ``root`` into the raw table.

    A batch that an earlier run began but did not finish is loaded again
    first, with the same files.  New files follow in batches of
    ``batch_files`` files, in path order.  ``stop_after`` lets a caller end
    the run early: loading stops before the first file for which it returns
    True (used to exercise restarts).  Returns the raw table.
    """
    recorded = recorded_files(spark, raw_path)
    finished = recorded.filter("loaded").select("load_batch").distinct()
    batches: dict[str, list[tuple[str, str]]] = {}
    for row in recorded.join(finished, "load_batch", "left_anti").collect():
        batches.setdefault(row["load_batch"], []).append((row["source_file"], row["path"]))
    todo = list_feed_files(spark, root, feed).join(recorded, "source_file", "left_anti")
    # Only file names reach the driver, to drive the commit batches.
    pending = sorted((r["source_file"], r["path"]) for r in todo.collect())
    if stop_after is not None:
        cut = [i for i, (sf, _) in enumerate(pending) if stop_after(sf)]
        pending = pending[:cut[0]] if cut else pending
    new = [pending[i:i + batch_files] for i in range(0, len(pending), batch_files)]
    for files in [*batches.values(), *new]:
        load_files(spark, files, root, feed, raw_path, quarantine_path)
    return read_raw(spark, raw_path, feed)


def read_raw(spark: SparkSession, raw_path: str, feed: Feed) -> DataFrame:
    table = read_if_present(spark, raw_path)
    if table is None:
        return spark.createDataFrame([], feed.schema.add("source_file", "string"))
    return table.select(*feed.names, "source_file")
