"""Fixity audit of web archives with Merkle trees.

Pages are written as WARC files, each record as a gzip member of its own, and a
replica is judged by the bytes that its files hold.  Every record has a digest.  The records that start within one
range of byte offsets are hashed in order to a leaf, neighbouring ranges to a
wider range, and so on up to one root for each file.  Two replicas agree where
their roots do.  Where they differ, the audit descends only into the ranges
whose hashes differ, down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.session import stored

#: Bytes of the narrowest range, how many ranges form the next wider one, and how many widths there are (up to 64 GB a file).
RANGE_BYTES, FANOUT, LEVELS = 1 << 16, 16, 6


#: A gzip member without content; all members start like it, and end in a zero byte if their content is under 16 MB.
_EMPTY = gzip.compress(b"", 6, mtime=0)
_START = _EMPTY[:10]


def _header_value(value: Column) -> Column:
    """A value for one header line; line breaks in it are percent-encoded."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def warc_record(url: Column, identity: Column, number: Column, body: Column, date: str) -> Column:
    """The bytes of a WARC resource record; ``number`` makes its id unique where ``identity`` is missing or repeated."""
    content = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-page:"), number.cast("string"), F.lit(":"),
        _header_value(identity), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), _header_value(url),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary"))


def write_files(contents: DataFrame, folder: str) -> None:
    """Write ``content`` (binary, ending in a zero byte) to the file of its number ``file`` in a new folder.

    The rows of one file must lie in one partition; they are written as they
    are, without anything between them.
    """
    line = F.expr("substring(content, 1, octet_length(content) - 1)").cast("string")  # the writer adds the zero byte
    contents.select("file", line.alias("value")).write.partitionBy("file").option("lineSep", "\0").text(folder)


def _compress(file_bytes: int) -> Callable:
    """One gzip member for each record, with the number of the file that it goes to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for record in batch.column("record"):
                member = gzip.compress(record.as_py(), 6, mtime=0)
                member += b"" if member[-1] == 0 else _EMPTY
                if size and size + len(member) > file_bytes:
                    file, size = file + 1, 0
                size += len(member)
                yield pa.record_batch({"file": pa.array([file]), "content": pa.array([member], pa.binary())})
    return run


def write_archive(pages: DataFrame, folder: str, file_bytes: int = 64 << 20, date: str | None = None) -> None:
    """Write pages as compressed WARC files of at most ``file_bytes`` in a new folder; a larger record has a file of its own.

    Each task writes the pages it reads, one file after the other, whatever
    their ids are.  A page without an id, URL or body makes a valid record.
    ``date`` is when the pages were archived, by default now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = warc_record(F.col("url"), F.col("page_id"), F.monotonically_increasing_id(), F.col("html"), date)
    write_files(pages.select(record.alias("record")).mapInArrow(_compress(file_bytes), "file long, content binary"), folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` and ``content`` of all files that :func:`write_files` left in a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.regexp_extract("path", r"/file=(\d+)/[^/]*$", 1).cast("long").alias("file"), "content")


def _read_member(data: bytes, start: int) -> tuple[int, bytes]:
    """Where the gzip member at ``start`` ends and how its content begins; raises ``zlib.error`` if it is damaged."""
    reader, at, head = zlib.decompressobj(31), start, b""
    while not reader.eof:
        part = data[at:at + (1 << 16)]
        if not part:
            raise zlib.error("The member is cut off")
        at += len(part)
        content = reader.decompress(part)
        head = head or content[:1 << 14]
    return at - len(reader.unused_data), head


def split_records(data: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Offset, length and page id of each record in a compressed WARC file, which together cover all its bytes.

    A damaged record reaches to the next start of a record and has no id.
    """
    start = 0
    while start < len(data):
        try:
            stop, head = _read_member(data, start)
        except zlib.error:
            stop, head = data.find(_START, start + 1), b""
            stop = stop if stop >= 0 else len(data)
        while data.startswith(_EMPTY, stop):
            stop += len(_EMPTY)
        identity = re.search(rb"\r\nWARC-Record-ID: <urn:x-page:\d+:([^\r\n]+)>\r\n", head)
        yield start, stop - start, identity[1].decode(errors="replace") if identity else None
        start = stop


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column("file"), batch.column("content")):
            data = content.as_py()
            records = list(split_records(data))
            offsets, lengths, ids = zip(*records) if records else ((), (), ())
            digests = [hashlib.sha256(memoryview(data)[at:at + length]).hexdigest() for at, length in zip(offsets, lengths)]
            yield pa.record_batch({
                "file": pa.array([file.as_py()] * len(records), pa.int64()), "offset": pa.array(offsets, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "page_id": pa.array(ids, pa.string()),
                "digest": pa.array(digests, pa.string())})


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bytes of all files of an archive: ``file``, ``offset``, ``length``, ``page_id``, ``digest``."""
    return read_files(spark, folder).mapInArrow(_index, "file long, offset long, length long, page_id string, digest string")


def _hash_in_order(part: str, *columns: str) -> Column:
    parts = F.array_sort(F.collect_list(F.struct(part, *columns)))
    return F.sha2(F.to_json(parts).cast("binary"), 256).alias("hash")


def merkle_tree(index: DataFrame) -> list[DataFrame]:
    """The hashes of all ranges (``file``, ``range``, ``hash``), from the narrowest width to one range a file."""
    part = F.floor(F.col("offset") / RANGE_BYTES)
    levels = [stored(index.groupBy("file", part.alias("range")).agg(_hash_in_order("offset", "length", "digest")))]
    for _ in range(LEVELS - 1):
        wider = levels[-1].select("file", F.floor(F.col("range") / FANOUT).alias("wider"), "range", "hash")
        levels.append(stored(wider.groupBy("file", F.col("wider").alias("range")).agg(
            F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(wider["range"], "hash")))).cast("binary"), 256).alias("hash"))))
    return levels


def _differences(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    same = reduce(Column.__and__, (F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")) for key in keys))
    return (left.alias("a").join(right.alias("b"), [F.col(f"a.{key}") == F.col(f"b.{key}") for key in keys], "full")
            .where(~(same & F.col(f"a.{value}").eqNullSafe(F.col(f"b.{value}")))))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two indexes from :func:`archive_index` differ.

    Returns ``file``, ``offset``, ``page_id``, ``status`` (``changed``,
    ``missing`` from the replica, or ``extra`` in it), ``expected`` and
``found``, the digests.  Equal indexes give no rows.  Records are compared
    by their place: where bytes are gone from the middle of a file, all records
    behind the gap count as missing and, at their new offsets, as extra.
    """
    original, replica = stored(original), stored(replica)
    trees = merkle_tree(original), merkle_tree(replica)
    suspects = None
    for left, right in zip(*map(reversed, trees)):
        if suspects is not None:  # only below ranges that differ
            wider = F.floor(F.col("range") / FANOUT).alias("wider")
            left, right = (side.select("*", wider).join(suspects, ["file", "wider"], "left_semi") for side in (left, right))
        found = _differences(left, right, ["file", "range"], "hash")
        leaves = found.select(F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.range", "b.range").alias("wider"))
        suspects = stored(leaves)
    wider = F.floor(F.col("offset") / RANGE_BYTES).alias("wider")
    left, right = (side.select("*", wider).join(suspects, ["file", "wider"], "left_semi") for side in (original, replica))
    status = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "extra").otherwise("changed")
    return _differences(left, right, ["file", "offset"], "digest").select(
        *(F.coalesce(f"a.{name}", f"b.{name}").alias(name) for name in ("file", "offset", "page_id")),
        status.alias("status"), F.col("a.digest").alias("expected"), F.col("b.digest").alias("found"))
