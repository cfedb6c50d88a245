"""Passages that occur more than once, by prefix-free parsing.

A rolling hash triggers phrases: each text position belongs to the phrase of
the smallest hash in the window that starts there, so equal passages are
parsed alike wherever they stand.  A phrase with all its continuations is one
entry of a dictionary, and the parse of the corpus refers to entries by
number.  Suffixes of the corpus that share their first bytes then fall into
the same class of the same entries, so only the few entries whose
continuations differ, at the edges of repeated passages, are compared suffix
by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.llm.hashing import Substrings, mix, signed, text_chunks
from blueline.llm.joins import likely_matches
from blueline.session import stored, stored_result

_LOW = np.uint64((1 << 32) - 1)
_KEY = ["row_id", "text_key"]


def window_of(length: int) -> int:
    """Positions among which the smallest rolling hash triggers a phrase: a power of two, at most a third of ``length``."""
    return 1 << ((length // 3).bit_length() - 1)


def _triggers(data: np.ndarray, window: int) -> np.ndarray:
    """For each position the trigger of its phrase: the last smallest rolling hash of the window from there on."""
    grams = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    lowest = (mix(grams * np.uint64(0x9E3779B97F4A7C15)) & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
    step = 1
    while step < window:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    return (_LOW - (lowest & _LOW)).astype(np.int64)


def parse(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the texts in a chunk: text, first position, number of positions and trigger.

    Only positions with ``length`` bytes left in their text count.
    """
    long_enough = np.flatnonzero(np.diff(bounds) >= length)
    if not len(long_enough):
        return (np.zeros(0, np.int64),) * 4
    trigger = _triggers(data, window_of(length))
    begins = np.zeros(len(trigger) + 1, dtype=bool)
    begins[1:-1] = trigger[1:] != trigger[:-1]
    begins[bounds[long_enough]] = True
    first = np.flatnonzero(begins[:-1])
    text = np.searchsorted(bounds, first, "right") - 1
    stop = np.minimum(np.append(first[1:], len(trigger)), bounds[text + 1] - length + 1)
    valid = first < stop
    first, stop, text = first[valid], stop[valid], text[valid]
    return text, first, stop - first, trigger[first]


def _phrases(length: int):
    core = length - window_of(length) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                text, first, count, trigger = parse(data, bounds, length)
                if not len(text):
                    continue
                sums = Substrings(data)
                entry = sums.hash(first, first + count - 1 + length)
                # A text that goes on repeating itself has the same phrase many times in a row: one row for all of them.
                new = np.flatnonzero(np.append(True, (entry[1:] != entry[:-1]) | (text[1:] != text[:-1])))
                times = np.diff(np.append(new, len(text)))
                text, first, count, trigger = text[new], first[new], count[new], trigger[new]
                at = pa.array(text + row)
                yield pa.record_batch({
                    "core": pa.array(signed(sums.hash(trigger, trigger + core))), "entry": pa.array(signed(entry[new])),
                    "row_id": batch.column("row_id").take(at), "text_key": batch.column("text_key").take(at),
                    "first": pa.array(first - bounds[text]), "count": pa.array(count.astype(np.int32)),
                    "times": pa.array(times.astype(np.int32))})
    return run


def _suffixes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("entries")
            for row, data, bounds in text_chunks(batch.column("text")):
                entries = wanted.slice(row, len(bounds) - 1)
                text = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy(zero_copy_only=False))
                core, first, count, many = (entries.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
                each = np.repeat(np.arange(len(first)), count)
                place = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                start = place + bounds[text[each]]
                at = pa.array(text[each] + row)
                yield pa.record_batch({
                    "core": pa.array(core[each]), "suffix": pa.array(signed(Substrings(data).hash(start, start + length))),
                    "row_id": batch.column("row_id").take(at), "text_key": batch.column("text_key").take(at),
                    "first": pa.array(place), "many": pa.array(many[each])})
    return run


@stored_result
def _shared_phrases(docs: DataFrame, length: int) -> DataFrame:
    """The phrases whose core occurs more than once, and whether it does so in different entries (``mixed``)."""
    phrases = stored(docs.mapInArrow(
        _phrases(length), "core long, entry long, row_id long, text_key long, first long, count int, times int"))
    # The core lies in every string that starts in the phrase: where it is unique, so are they all.
    cores = stored(phrases.groupBy("core").agg(F.sum("times").alias("n"), (F.min("entry") != F.max("entry")).alias("mixed"))
                   .where("n > 1").select("core", "mixed"))
    return phrases.join(cores, "core")


@stored_result
def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere in ``docs``.

    ``docs`` holds ``row_id``, ``text_key`` and ``text``.  Returns for each
    text with such strings ``row_id``, ``text_key`` and ``runs``, a list of
    (``first``, ``count``) for neighbouring starts.
    """
    shared = _shared_phrases(docs, length)
    mixed = shared.where("mixed")
    entries = stored(mixed.groupBy("core", "entry").agg(
        (F.sum("times") > 1).alias("many"), F.min(F.struct(*_KEY, "first", "count")).alias("at")))
    compared = (entries.select("at.row_id", "at.text_key", F.struct("core", "at.first", "at.count", "many").alias("x"))
                .groupBy(*_KEY).agg(F.collect_list("x").alias("entries")))
    compared = stored(compared)
    suffixes = stored(likely_matches(docs, compared, "text_key").join(compared, _KEY).select(*_KEY, "text", "entries").mapInArrow(
        _suffixes(length), "core long, suffix long, row_id long, text_key long, first long, many boolean"))
    repeated = stored(suffixes.groupBy("core", "suffix")
                      .agg(F.sum(F.when(F.col("many"), 2).otherwise(1)).alias("n"), F.min("many").alias("all_many"))
                      .where("n > 1 AND NOT all_many").select("core", "suffix"))
    found = [*_KEY, "first", (F.col("count") * F.col("times")).alias("count")]
    return (shared.where("NOT mixed").select(*found)
            .union(mixed.join(entries.where("many").select("core", "entry"), ["core", "entry"]).select(*found))
            .union(suffixes.where("NOT many").join(repeated, ["core", "suffix"])
                   .select(*_KEY, "first", F.lit(1).alias("count")))
            .groupBy(*_KEY).agg(F.collect_list(F.struct("first", "count")).alias("runs")))


def _cut(length: int, whole_characters: bool):
    def spans_of(data: bytes, runs: pa.Scalar) -> list[tuple[int, int]]:
        if not runs.is_valid:
            return []
        first, count = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
        order = np.argsort(first, kind="stable")
        start, end = first[order], np.maximum.accumulate((first + count - 1 + length)[order])
        opens = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        spans = []
        for low, high in zip(start[opens].tolist(), end[np.append(opens[1:], len(end)) - 1].tolist()):
            while whole_characters and low < high and data[low] & 0xC0 == 0x80:
                low += 1
            while whole_characters and low < high < len(data) and data[high] & 0xC0 == 0x80:
                high -= 1
            if low < high:
                spans.append((low, high))
        return spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for row, data, bounds in text_chunks(batch.column("text")):
                spans, kept = [], []
                for k in range(len(bounds) - 1):
                    text = data[bounds[k]:bounds[k + 1]].tobytes()
                    cuts = spans_of(text, runs[row + k])
                    edges = [0, *(edge for cut in cuts for edge in cut), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if cuts else text)
                    spans.append([{"start": a, "end": b} for a, b in cuts])
                yield pa.record_batch({
                    "row": batch.column("row").slice(row, len(kept)),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Cut out every passage of ``length`` bytes or more that also occurs elsewhere.

    ``docs`` needs ``doc_id`` and ``text`` and may hold any other columns.
    A byte goes if it lies in any string of ``length`` bytes that starts at a
    second place too, in the same text or another; overlapping places count
    and all of them go.  With ``whole_characters`` a cut never splits a UTF-8
    character.  Returns ``row`` (the input row as a struct), ``spans`` (the
    removed byte ranges, in order) and ``kept`` (the remaining bytes).  A
    missing text counts as empty; texts shorter than ``length`` stay whole;
    each of several equal rows gets its own result.
    """
    keyed = docs.select(F.struct("*").alias("row"), "text", F.coalesce("doc_id", F.lit(-1)).alias("row_id"),
                        F.xxhash64("text").alias("text_key"))
    runs = repeated_starts(keyed.select(*_KEY, "text"), length)
    row = keyed.schema["row"].dataType.simpleString()
    return keyed.join(runs, _KEY, "left").select("row", "text", "runs").mapInArrow(
        _cut(length, whole_characters), f"row {row}, spans array<struct<start:long,end:long>>, kept binary")


def repeat_digest(docs: DataFrame, length: int = 400) -> DataFrame:
    """What :func:`remove_repeats` takes from each text, with what stays and a digest of its bytes.

    In ``text``, a character that a cut has split is replaced by U+FFFD.
    """
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return remove_repeats(docs.select("doc_id", "text"), length).select(
        "row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
