"""Drawing documents that resemble a target text collection.

Every document and every target text is described by its runs of one to a few
words.  Each run falls into a bucket by its checksum, and a bucket's gain tells
how much commoner its runs are in the target than in the corpus.  A document's
weight is the sum of the gains of its runs; with Gumbel noise added, the
highest scores are a draw without replacement in proportion to the weights.

Words come from an untrained splitter.  A run's checksum is put together from
those of its words, so that no run is ever written out.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from blueline.llm.hashing import text_chunks
from blueline.operators.keys import add_surrogate_key
from blueline.session import stored, stored_result

#: Words: ASCII letters and digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW = np.uint32(255)


def _advance(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """CRC-32 registers after as many zero bytes as ``tables`` stands for."""
    return (tables[..., 0, :].ravel()[sums & _LOW] ^ tables[..., 1, :].ravel()[sums >> np.uint32(8) & _LOW]
            ^ tables[..., 2, :].ravel()[sums >> np.uint32(16) & _LOW] ^ tables[..., 3, :].ravel()[sums >> np.uint32(24)])


@lru_cache(maxsize=1)
def _byte_tables() -> np.ndarray:
    """For 2**k zero bytes and each byte of a register: the register that remains of it."""
    byte = np.arange(256, dtype=np.uint32)
    first = byte.copy()
    for _ in range(8):
        first = np.where(first & np.uint32(1), first >> np.uint32(1) ^ np.uint32(0xEDB88320), first >> np.uint32(1))
    tables = np.zeros((40, 4, 256), np.uint32)
    tables[0] = [first, byte, byte << np.uint32(8), byte << np.uint32(16)]
    for k in range(1, len(tables)):
        tables[k] = _advance(tables[k - 1], tables[k - 1])
    return tables


@lru_cache(maxsize=1)
def _short_tables() -> np.ndarray:
    """The same for 0 to 63 zero bytes, one after the other."""
    byte = np.arange(256, dtype=np.uint32)
    tables = np.zeros((64, 4, 256), np.uint32)
    tables[0] = [byte << np.uint32(8 * k) for k in range(4)]
    for size in range(1, len(tables)):
        tables[size] = _advance(_byte_tables()[0], tables[size - 1])
    return tables


def joined_checksums(left: np.ndarray, right: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """CRC-32 of concatenated strings, from the checksums of both parts and the bytes of the right ones."""
    flat, at = _short_tables().ravel(), (right_size & 63) << 10
    moved = flat[at + (left & _LOW)]
    for k in (1, 2, 3):
        moved ^= flat[at + (k << 8) + (left >> np.uint32(8 * k) & _LOW)]
    for k in range(6, int(right_size.max(initial=0)).bit_length()):
        longer = np.flatnonzero(right_size >> k & 1)
        moved[longer] = _advance(_byte_tables()[k], moved[longer])
    return moved ^ right


def _runs(column: pa.Array, longest: int) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Word runs of whole texts, some texts at a time.

    Yields the first row, the number of words in each text, and for each run
    length the text and the checksum of every run.
    """
    splitter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
    for row, data, bounds in text_chunks(column):
        folded, words, counts = _FOLDED[data].tobytes(), [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            text = PreTokenizedString(folded[low:high].decode())
            splitter.pre_tokenize(text)
            found = text.get_splits("original", "byte")  # offsets in characters would take most of the time
            words += [word for word, _, _ in found]
            counts.append(len(found))
        coded = pa.array(words, pa.string()).dictionary_encode()
        known = coded.dictionary.cast(pa.binary()).to_pylist()
        code, text = coded.indices.to_numpy(), np.repeat(np.arange(len(counts)), counts)
        sums = np.array([zlib.crc32(word) for word in known], np.uint32)[code]
        spaced = np.array([zlib.crc32(b" " + word) for word in known], np.uint32)[code]
        sizes = np.array([len(word) + 1 for word in known], np.int64)[code]
        runs = [(text, sums)]
        for more in range(1, longest):  # a run of one word more: up to the last word's predecessor, a space, the last word
            sums = joined_checksums(sums[:-1], spaced[more:], sizes[more:])
            whole = text[more:] == text[:len(text) - more]
            runs.append((text[more:][whole], sums[whole]))
        yield row, np.array(counts, np.int64), runs


def _histogram(longest: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, runs in _runs(batch.column("text"), longest):
                for _, sums in runs:
                    counts += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(used), "count": pa.array(counts[used])})
    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; only these counts reach the driver."""
    counts = np.zeros(buckets, np.int64)
    found = (texts.select("text").mapInArrow(_histogram(longest, buckets), "bucket long, count long")
             .groupBy("bucket").agg(F.sum("count")).collect())
    for bucket, count in found:
        counts[bucket] = count
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, one added to each count."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, runs in _runs(batch.column("text"), longest):
                features, weight = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
                for text, sums in runs:
                    features += np.bincount(text, minlength=len(words))
                    each = gains[sums % np.uint32(len(gains))]
                    weight += np.bincount(text, each, len(words)).astype(np.int64)  # whole numbers, exact in doubles
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(row, len(words)), "n_words": pa.array(words),
                                       "n_features": pa.array(features), "weight": pa.array(weight)})
    return run


def _noise(seed: int) -> Column:
    """Thousandths of standard Gumbel noise that depends on ``doc_id`` only, so that a task run again draws the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


@stored_result
def resampling_draws(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3,
                     buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, by likeness to the texts of ``target``.

    Both tables need ``text``, ``docs`` also ``doc_id``.  Returns ``doc_id``,
    ``n_features`` (word runs, repeats counted), ``weight``, ``score`` (the
    weight with noise) and ``rank`` (from 1, missing if not drawn) for every
    row; equal scores rank by ``doc_id``.  A missing text has no words and
    weighs 0.  Without ``doc_id`` a row has no score and is never drawn.
    Equal rows get equal scores and are drawn one by one.  With an empty
    target, runs that are common in the corpus count against a document.

    All texts are read twice, for the counts and for the weights; only ids
    and numbers are sorted.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + _noise(seed)))
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    drawn = weighed.where(eligible).count() * percent // 100
    order = [F.when(eligible, F.col("score")).desc_nulls_last(), F.col("doc_id")]
    place = F.when(F.col("place") <= drawn, F.col("place"))
    return add_surrogate_key(weighed, order, "place").select("doc_id", "n_features", "weight", "score", place.alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5, **options) -> DataFrame:
    """The documents that :func:`resampling_draws` draws, with all their columns; rows that share a drawn id all stay."""
    drawn = resampling_draws(docs, target, percent, **options).where("rank IS NOT NULL").select(F.col("doc_id").alias("drawn"))
    return docs.join(drawn, F.col("doc_id") == F.col("drawn"), "left_semi")
