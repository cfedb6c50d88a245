"""Selection of documents by importance resampling.

Two generative models of hashed byte n-grams, one of example documents and
one of the whole corpus, give each document a log weight: how much likelier
the examples' model makes it.  Adding Gumbel noise to the log weights and
keeping the k largest draws k documents without replacement in proportion to
their weights.

A few insults hardly change the weight of a long text.  Therefore a third
model, of toxic texts against clean ones, judges each text by its strongest
passage of a few letters, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blueline.llm.hashing import mix, text_chunks
from blueline.session import stored

#: Bytes of an n-gram, and the number of buckets they are hashed to.
GRAM, BUCKETS = 4, 1 << 16
#: Toxic passages are looked for without regard to the case of ASCII letters.
_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram at each position of a chunk."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    grams = np.ndarray((len(data),), "<u4", padded, 0, (1,)).astype(np.uint64)
    return (mix(grams + np.uint64(1)) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each bucket in all texts and in the examples, once for the whole partition."""
    corpus, examples = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        chosen = batch.column("example").to_numpy(zero_copy_only=False).astype(bool)
        for row, data, bounds in text_chunks(batch.column("text")):
            found, sizes = _buckets(data), np.diff(bounds)
            left = np.repeat(bounds[1:], sizes) - np.arange(len(data))
            whole = left >= GRAM
            corpus += np.bincount(found[whole], minlength=BUCKETS)
            example = np.repeat(chosen[row:row + len(sizes)], sizes)
            examples += np.bincount(found[whole & example], minlength=BUCKETS)
    used = np.flatnonzero(corpus)
    yield pa.record_batch({"bucket": pa.array(used), "corpus": pa.array(corpus[used]),
                           "examples": pa.array(examples[used])})


def _whole(bounds: np.ndarray) -> np.ndarray:
    """Whether the n-gram at each position of a chunk ends within its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1]) >= GRAM


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic texts that have each bucket, and in a last row all of them, once for the whole partition."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for row, data, bounds in text_chunks(batch.column("text")):
            sizes, whole = np.diff(bounds), _whole(bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            found = np.unique((text * BUCKETS + _buckets(_FOLDED[data]))[whole])
            for kind in (0, 1):
                of_kind = toxic[row:row + len(sizes)] == kind
                counts[kind, :-1] += np.bincount(found[of_kind[found // BUCKETS]] % BUCKETS, minlength=BUCKETS)
                counts[kind, -1] += np.count_nonzero(of_kind & (sizes > 0))
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"bucket": pa.array(used), "clean": pa.array(counts[0, used]), "toxic": pa.array(counts[1, used])})


def _strongest(ratios: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The largest sum of ratios over ``GRAM`` neighbouring n-grams of each text, 0 at least."""
    whole, filled = _whole(bounds), np.diff(bounds) > 0
    each = np.concatenate([np.where(whole, ratios[_buckets(_FOLDED[data])], 0.0), np.zeros(GRAM)])
    passages = np.where(whole, sum(each[i:i + len(data)] for i in range(GRAM)), 0.0)
    strongest = np.zeros(len(filled))
    if filled.any():
        strongest[filled] = np.maximum(np.maximum.reduceat(passages, bounds[:-1][filled]), 0.0)
    return strongest


def _weigh(ratios: np.ndarray, toxic_ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sums = np.concatenate([[0.0], np.cumsum(ratios[_buckets(data)], dtype=np.float64)])
                last = np.maximum(bounds[1:] - GRAM + 1, bounds[:-1])
                weights = pa.array(sums[last] - sums[bounds[:-1]], mask=np.diff(bounds) == 0)
                yield pa.record_batch({"row": batch.column("row").slice(row, len(weights)), "log_weight": weights,
                                       "toxicity": pa.array(_strongest(toxic_ratios, data, bounds))})
    return run


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The k-th largest value of a one-column table of doubles, by counting within ever narrower ranges."""
    value = F.col(values.columns[0])
    low, high, total = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 0 < k <= total:
        return None
    while low < high:
        width = (high - low) / 4096
        inside = values.where(value.between(low, high))
        slot = F.least(F.floor((value - low) / width), F.lit(4095))
        counts = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(value), F.max(value))
        for _, n, least, most in sorted(map(tuple, counts.collect()), reverse=True):
            if k <= n:
                break
            k -= n
        if (least, most) == (low, high):
            break
        low, high = least, most
    return low


def gumbel_noise(seed: int) -> Column:
    """Standard Gumbel noise that depends on the row's id and text only, so that a rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


class Selection:
    """A fitted model with the cut that the kept documents reach.

    ``examples`` has the ``doc_id`` of documents that are as wanted.  At most
    ``sample`` of them are used, chosen by a hash: one half fits the
    examples' model and the other half sets how many documents are kept, so
    that ``loss`` of such documents at most would be left out.  The corpus
    model and all weights cover every document.

    ``toxicity`` has ``doc_id`` and ``toxic`` (0 or 1) of labelled documents.
    About ``sample`` of the toxic and of the clean ones are used, chosen by a
    hash: one half fits the model of toxic passages, and the clean texts of
    the other half set the cut, so that ``loss`` of them would be left out.
    Documents with a passage beyond the cut are never kept.  Without toxic
    or without clean labels no document counts as toxic.
    """

    def __init__(self, docs: DataFrame, examples: DataFrame, toxicity: DataFrame | None = None,
                 sample: int = 20_000, loss: float = 0.005, seed: int = 1):
        self._seed = seed
        self._toxic_ratios, self._toxic_cut = np.zeros(BUCKETS), None
        judged = self._fit_toxicity(docs, toxicity, sample) if toxicity is not None else None
        order = F.xxhash64("doc_id", F.lit(seed))
        chosen = (examples.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(order).limit(sample)
                  .select(F.col("doc_id").alias("example_id"), (order % 2 == 0).alias("fits")))
        chosen = F.broadcast(stored(chosen))  # bounded by ``sample``
        marked = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("example_id"), "left")
        counts = (marked.select("text", F.coalesce("fits", F.lit(False)).alias("example"))
                  .mapInArrow(_count, "bucket long, corpus long, examples long")
                  .groupBy("bucket").agg(F.sum("corpus"), F.sum("examples")).toPandas().to_numpy(np.int64))
        corpus, good = np.ones(BUCKETS), np.ones(BUCKETS)  # one is added to every count
        corpus[counts[:, 0]] += counts[:, 1]
        good[counts[:, 0]] += counts[:, 2]
        self._ratios = np.log(good / good.sum()) - np.log(corpus / corpus.sum()) if counts[:, 2].any() else corpus * 0
        self.weights = stored(self._weighed(docs.select("doc_id", "text"))
                              .select("row.doc_id", "log_weight", "toxicity", "draw"))
        if judged is not None:
            clean = self.weights.join(judged, F.col("doc_id") == F.col("judged_id")).where("NOT fits AND toxic = 0")
            self._toxic_cut = clean.agg(F.percentile("toxicity", F.lit(1 - loss))).first()[0]
        held_out = self.weights.join(chosen, F.col("doc_id") == F.col("example_id")).where("NOT fits")
        limit = held_out.agg(F.percentile("log_weight", F.lit(loss))).first()[0]
        clean = self.weights.where(self._is_clean())
        kept = clean.where(F.col("log_weight") >= limit) if limit is not None else clean
        self.cut = kth_largest(clean.select("draw"), kept.where("log_weight IS NOT NULL").count())

    def _fit_toxicity(self, docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame | None:
        """Fit the model of toxic passages; returns the labels used: ``judged_id``, ``toxic`` and ``fits``."""
        labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
                  .groupBy(F.col("doc_id").alias("judged_id")).agg(F.max("toxic").alias("toxic")))
        sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
        order = F.xxhash64("judged_id", F.lit(self._seed))
        share = F.when(F.col("toxic") == 1, sample / max(1, sizes.get(1, 0))).otherwise(sample / max(1, sizes.get(0, 0)))
        chosen = labels.where(F.shiftrightunsigned(order, 11) / float(1 << 53) < share)
        chosen = F.broadcast(stored(chosen.withColumn("fits", order % 2 == 0)))  # bounded by ``sample``
        counts = (docs.select("doc_id", "text").join(chosen.where("fits"), F.col("doc_id") == F.col("judged_id"))
                  .select("text", (F.col("toxic") == 1).alias("toxic"))
                  .mapInArrow(_count_texts, "bucket long, clean long, toxic long")
                  .groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).toPandas().to_numpy(np.int64))
        texts = np.zeros((2, BUCKETS + 1))
        texts[:, counts[:, 0]] = counts[:, 1:].T
        (clean, toxic), totals = texts[:, :-1], texts[:, -1]
        if not totals.all():
            return None
        least = 1 / totals.min()  # added to both shares, so that unknown n-grams count for neither side
        self._toxic_ratios = np.log(toxic / totals[1] + least) - np.log(clean / totals[0] + least)
        return chosen

    def _is_clean(self) -> Column:
        return F.col("toxicity") <= self._toxic_cut if self._toxic_cut is not None else F.lit(True)

    def _weighed(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(F.struct("*").alias("row"), "text")
        kind = rows.schema["row"].dataType.simpleString()
        return (rows.mapInArrow(_weigh(self._ratios, self._toxic_ratios), f"row {kind}, log_weight double, toxicity double")
                .withColumn("draw", F.col("log_weight") + gumbel_noise(self._seed)))

    def _reaches(self) -> Column:
        if self.cut is None:
            return F.lit(False)
        return F.coalesce((F.col("draw") >= self.cut) & self._is_clean(), F.lit(False))

    def decisions(self) -> DataFrame:
        """``doc_id``, ``log_weight`` and ``keep`` for each document."""
        return self.weights.select("doc_id", "log_weight", self._reaches().alias("keep"))

    def select(self, docs: DataFrame) -> DataFrame:
        """The documents that are kept, with all their columns."""
        return self._weighed(docs).where(self._reaches()).select("row.*")


def quality_decisions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Decide for each document whether to keep it, by examples labelled as good and not toxic.

    Returns ``doc_id``, ``log_weight`` (missing for missing and empty texts,
    which are never kept; 0 for texts under four bytes) and ``keep``.  Equal
    rows get equal decisions.  Without any example all texts weigh the same
    and all are kept, except those with a toxic passage.
    """
    return Selection(docs, labels.where("quality = 1 AND toxic = 0"), labels).decisions()
