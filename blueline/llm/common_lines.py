"""Removal of lines that many documents share, kept up to date as documents come and go.

An exact table counts the documents that hold each line.  Lines found in enough
documents are also kept in cuckoo filters, one for each shard of the lines: a
filter takes a few bytes a line, so that all of them fit beside the documents,
and unlike a Bloom filter it can forget a line again.  The exact counts say
which lines enter and leave the filters; therefore inserting documents and
deleting them again leads back to the same decisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.llm.hashing import text_chunks
from blueline.session import stored, stored_result

#: Fingerprints that share a bucket, and the moves tried before a filter counts as full.
SLOTS, MOVES = 4, 500
#: Lines of a shard when its filter is built, with room for twice as many, and how full filters may be before all are built anew.
SHARD_LINES, MOST_FILLED = 1 << 20, 0.8
#: Largest filters that travel to the documents, in bytes, and most lines that pass them by chance.  Beyond, lines are joined.
MOST_BYTES, MOST_PASSING = 64 << 20, 1 << 20
_LINE = ["high", "low"]


def line_keys(text: bytes) -> list[bytes]:
    """What each line of a text is compared by: without white space at both ends, A-Z in lower case."""
    return [line.strip().lower() for line in text.split(b"\n")]


def _digests(keys: list[bytes]) -> np.ndarray:
    """128 bits for each key, in two columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64).reshape(-1, 2)


def _texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Some texts at a time, with the first one's row; missing ones are empty."""
    for row, data, bounds in text_chunks(column):
        yield row, [data[low:high].tobytes() for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _lines_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each different line of each text; empty lines are left out."""
    for batch in batches:
        for _, texts in _texts(batch.column("text")):
            found = _digests([key for text in texts for key in set(line_keys(text)) if key])
            yield pa.record_batch({"high": pa.array(found[:, 0]), "low": pa.array(found[:, 1])})


def _places(high: np.ndarray, low: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fingerprint (1 to 65535) of each line and the two buckets where it may lie."""
    fingerprint = (high.view(np.uint64) >> np.uint64(48)).astype(np.int64) % 65535 + 1
    first = low & (buckets - 1)
    return fingerprint, first, first ^ _step(fingerprint, buckets)


def _step(fingerprint, buckets: int):
    """From one bucket of a fingerprint to the other, both ways."""
    return fingerprint * 0x5BD1E995 >> 8 & (buckets - 1)


def _insert(slots: list[int], buckets: int, fingerprint: int, bucket: int, other: int) -> bool:
    """Put a fingerprint into one of its buckets, moving others on if both are full; leaves all as it was if that fails."""
    for at in (bucket, other):
        for slot in range(at * SLOTS, at * SLOTS + SLOTS):
            if not slots[slot]:
                slots[slot] = fingerprint
                return True
    moved = []
    for move in range(MOVES):
        slot = other * SLOTS + move % SLOTS
        moved.append((slot, slots[slot]))
        slots[slot], fingerprint = fingerprint, slots[slot]
        other ^= _step(fingerprint, buckets)
        for free in range(other * SLOTS, other * SLOTS + SLOTS):
            if not slots[free]:
                slots[free] = fingerprint
                return True
    for slot, before in reversed(moved):
        slots[slot] = before
    return False


def update_filter(filter_: bytes, high: np.ndarray, low: np.ndarray, enters: np.ndarray) -> bytes | None:
    """A shard's filter after lines have left and entered it, or None if it has no room for them."""
    slots = np.frombuffer(filter_, np.uint16).tolist()
    buckets = len(slots) // SLOTS
    order = np.argsort(enters, kind="stable")  # first those that leave
    rows = zip(enters[order].tolist(), *(x[order].tolist() for x in _places(high, low, buckets)))
    for enter, fingerprint, bucket, other in rows:
        if enter:
            if not _insert(slots, buckets, fingerprint, bucket, other):
                return None
        else:
            places = (*range(bucket * SLOTS, bucket * SLOTS + SLOTS), *range(other * SLOTS, other * SLOTS + SLOTS))
            slots[next(slot for slot in places if slots[slot] == fingerprint)] = 0
    return np.array(slots, np.uint16).tobytes()


def _update_shard(left: pa.Table, right: pa.Table) -> pa.Table:
    changes = [right[name].to_numpy() for name in ("high", "low", "enters")]
    return pa.table({"shard": left["shard"], "slots": pa.array([update_filter(left["slots"][0].as_py(), *changes)], pa.binary())})


class _Filters:
    """All shards' filters side by side, for use in tasks."""

    def __init__(self, filters: list[bytes], passing: np.ndarray):
        self._slots = np.frombuffer(b"".join(filters), np.uint16).reshape(len(filters), -1, SLOTS)
        self._passing = {(high, low) for high, low in passing.tolist()}

    def hold(self, lines: np.ndarray) -> np.ndarray:
        """Whether each line is in its filter and not known to be there by chance only."""
        high, low = np.ascontiguousarray(lines[:, 0]), np.ascontiguousarray(lines[:, 1])
        fingerprint, first, second = _places(high, low, self._slots.shape[1])
        shard, wanted = high % len(self._slots), fingerprint[:, None].astype(np.uint16)
        found = ((self._slots[shard, first] == wanted) | (self._slots[shard, second] == wanted)).any(axis=1)
        for k in np.flatnonzero(found) if self._passing else ():
            found[k] = (high[k], low[k]) not in self._passing
        return found


def _held(filters) -> Callable:
    """The different lines of each part of the texts that are in a filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _lines_of_texts(batches):
            lines = np.stack([batch.column(name).to_numpy() for name in _LINE], axis=1)
            lines = np.unique(lines[filters.value.hold(lines)], axis=0)
            yield pa.record_batch({"high": pa.array(lines[:, 0]), "low": pa.array(lines[:, 1])})
    return run


def _drop(filters) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _texts(batch.column("text")):
                keys = [line_keys(text) for text in texts]
                held = iter(filters.value.hold(_digests([key for of_text in keys for key in of_text])).tolist())
                kept, dropped = [], []
                for text, of_text in zip(texts, keys):
                    stays = [not (common and key) for key, common in zip(of_text, held)]
                    dropped.append(len(stays) - sum(stays))
                    kept.append(b"\n".join(line for line, stay in zip(text.split(b"\n"), stays) if stay) if dropped[-1] else text)
                yield pa.record_batch({
                    "row": batch.column("row").slice(row, len(texts)), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                    "n_lines": pa.array(list(map(len, keys)), pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})
    return run


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of every text with its place; empty ones have no digest."""
    for batch in batches:
        for row, texts in _texts(batch.column("text")):
            for place, text in zip(batch.column("place").slice(row, len(texts)).to_pylist(), texts):
                keys, lines = line_keys(text), text.split(b"\n")
                found, empty = _digests(keys), np.array([not key for key in keys])
                yield pa.record_batch({
                    "place": pa.array([place] * len(lines), pa.int64()), "at": pa.array(range(len(lines)), pa.int64()),
                    "line": pa.array(lines, pa.binary()).cast(pa.string()),
                    "high": pa.array(found[:, 0], mask=empty), "low": pa.array(found[:, 1], mask=empty)})


@dataclass(frozen=True)
class LineIndex:
    """Which lines occur in how many documents, as of the documents inserted so far.

    ``counts`` has one row for each different line: ``high`` and ``low`` (its
    digest) and ``documents``.  ``filters`` has one row for each shard:
    ``shard`` and ``slots``.  Both are stored tables; to go on in a later
    session, copy them and pass them in again.  Lines found in ``least``
    documents or more are common.

    Updates return a new index and leave this one as it is.  Each reads and
    writes the counts of all lines once, and moves only digests.
    """

    counts: DataFrame
    filters: DataFrame
    least: int = 10

    @classmethod
    def empty(cls, spark: SparkSession, least: int = 10) -> LineIndex:
        """An index without documents."""
        counts = spark.createDataFrame([], "high long, low long, documents long")
        return cls(counts, _empty_filters(counts, SHARD_LINES), least)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index after documents with a ``text`` have been added; equal ones count one by one."""
        return self._updated(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index after documents that were inserted before have been taken out again."""
        return self._updated(docs, -1)

    def _updated(self, docs: DataFrame, sign: int) -> LineIndex:
        change = docs.select("text").mapInArrow(_lines_of_texts, "high long, low long").groupBy(_LINE).count()
        before = self.counts.select(*_LINE, F.col("documents").alias("before"), F.lit(0).cast("long").alias("change"))
        both = before.unionAll(change.select(*_LINE, F.lit(0).cast("long"), F.col("count") * sign))
        merged = stored(both.groupBy(_LINE).agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("documents")))
        enters = F.col("documents") >= self.least
        changed = merged.where((F.col("before") >= self.least) != enters).select(*_LINE, enters.alias("enters"))
        updated = LineIndex(merged.where("documents > 0").select(*_LINE, "documents"), self.filters, self.least)
        common = updated.common_lines()
        if common.count() <= MOST_FILLED * self._filter_bytes() / 2:
            filters = _update_filters(self.filters, changed)
            if filters.where("slots IS NULL").isEmpty():
                return replace(updated, filters=filters)
        return replace(updated, filters=_fill_filters(common))

    def _filter_bytes(self) -> int:
        return self.filters.agg(F.sum(F.octet_length("slots"))).first()[0]

    def common_lines(self) -> DataFrame:
        """The digests of all common lines."""
        return self.counts.where(F.col("documents") >= self.least).select(_LINE)

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """Take the common lines out of texts.

        ``docs`` needs ``text`` and may hold any other columns.  Returns
        ``row`` (the input row as a struct), ``kept`` (the other lines, joined
        by line feeds), ``n_lines`` and ``n_dropped``.  A missing or empty
        text has one empty line.  Lines of white space are never dropped.
        Texts need not have been inserted.

        Texts stay where they are: the filters come to them, with a list of
        the lines that pass a filter by chance.  Where those are too large to
        be sent to every task, lines are joined with the exact counts instead.
        """
        rows = docs.select(F.struct("*").alias("row"), "text")
        if self._filter_bytes() > MOST_BYTES:
            return self._joined(rows)
        context = docs.sparkSession.sparkContext
        filters = [bytes(row.slots) for row in self.filters.orderBy("shard").collect()]
        held = docs.select("text").mapInArrow(_held(context.broadcast(_Filters(filters, np.zeros((0, 2), np.int64)))), "high long, low long")
        passing = stored(held.distinct().join(self.common_lines(), _LINE, "left_anti"))
        if passing.count() > MOST_PASSING:
            return self._joined(rows)
        by_chance = np.array(passing.collect(), np.int64).reshape(-1, 2)
        kind = rows.schema["row"].dataType.simpleString()
        return rows.mapInArrow(_drop(context.broadcast(_Filters(filters, by_chance))),
                               f"row {kind}, kept string, n_lines long, n_dropped long")

    def _joined(self, rows: DataFrame) -> DataFrame:
        rows = stored(rows.withColumn("place", F.monotonically_increasing_id()))
        lines = rows.select("place", "text").mapInArrow(_numbered_lines, "place long, at long, line string, high long, low long")
        marked = lines.join(self.common_lines().withColumn("common", F.lit(True)), _LINE, "left")
        kept = F.array_sort(F.collect_list(F.when(F.col("common").isNull(), F.struct("at", "line"))))
        texts = marked.groupBy("place").agg(F.array_join(F.transform(kept, lambda x: x.line), "\n").alias("kept"),
                                            F.count("*").alias("n_lines"), F.count("common").alias("n_dropped"))
        return rows.join(texts, "place").select("row", "kept", "n_lines", "n_dropped")


def _empty_filters(lines: DataFrame, shard_lines: int) -> DataFrame:
    """Empty filters with room for at least twice the lines of a table, in shards of about ``shard_lines``."""
    count = lines.count()
    shards = max(1, -(-count // shard_lines))
    buckets = max(16, 1 << (2 * count // shards // SLOTS).bit_length())
    return lines.sparkSession.range(shards).select(F.col("id").alias("shard"), F.lit(bytes(2 * SLOTS * buckets)).alias("slots"))


def _update_filters(filters: DataFrame, changed: DataFrame) -> DataFrame:
    """Filters after the lines of ``changed`` have entered or left; ``slots`` is missing where a shard has no room."""
    changed = changed.select(F.pmod("high", F.lit(filters.count())).alias("shard"), "*")
    updated = filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInArrow(_update_shard, "shard long, slots binary")
    return stored(updated)


def _fill_filters(common: DataFrame) -> DataFrame:
    """Filters that hold the given lines, in smaller shards if chance leaves one without room."""
    shard_lines = SHARD_LINES
    while True:
        filters = _update_filters(_empty_filters(common, shard_lines), common.select(*_LINE, F.lit(True).alias("enters")))
        if filters.where("slots IS NULL").isEmpty():
            return filters
        shard_lines = max(1, min(shard_lines, common.count()) // 2)


@stored_result
def common_line_digest(docs: DataFrame, least: int = 10) -> DataFrame:
    """How many lines each document has and loses to lines found in ``least`` documents, with a digest of the rest."""
    docs = docs.select("doc_id", "text")
    index = LineIndex.empty(docs.sparkSession, least).insert(docs)
    return index.drop_common_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
