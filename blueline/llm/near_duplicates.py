"""Exact Jaccard join of word shingle sets by parity sketches.

Every shingle flips one bit of a sketch.  A shingle that two texts share
flips the same bit in both, so their sketches differ in at most as many bits
as there are shingles in only one of them.  A similarity threshold bounds
that number for texts of a size band.  A sketch cut into one more segment
than the bound has, for each pair that links, at least one equal segment:
joining on segments finds all links.  Most linked pairs must agree in many
segments, so that each text can do without some of its most common ones.
Further sketches discard most other candidates before the shingle sets
themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blueline.operators.components import connected_components
from blueline.llm.hashing import mix, signed, text_chunks
from blueline.llm.joins import likely_matches
from blueline.llm.shingles import shingle_sets
from blueline.session import stored, stored_result

#: 64-bit words of the sketch that every candidate pair is compared by; what it leaves is compared by longer ones.
FOLD_WORDS = 8


def size_bands(limit: int = 1 << 33) -> list[int]:
    """Smallest set size of each band; a band reaches half as far again."""
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return edges


_EDGES = size_bands()


def most_apart(total: int, percent: int) -> int:
    """Most shingles that lie in only one of two linked sets of ``total`` shingles together."""
    return (100 - percent) * total // (100 + percent)


def _parity(slots: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words with the parity of how many values fall on each bit."""
    odd = np.bincount(slots, minlength=64 * words).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def segment_keys(found: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each sketch segment, in each size band where a partner can be.

    The last three bits of a key name the band.  Also returns, by those bits,
    how many keys the text can do without: one less than it shares with any
    linked text of the band.

    A segment's value is the XOR of the hashes that fall into it.  Unrelated
    texts agree where both segments are empty, so empty segments make no
    keys: there are a few segments more than the bound needs, and a linked
    pair still agrees in a filled one.  Only a text with more empty segments
    than that makes keys of them as well, to meet others of its kind.
    """
    band = int(np.searchsorted(_EDGES, len(found), "right")) - 1
    keys, surplus = [], np.zeros(8, np.int32)
    while 100 * len(found) >= percent * _EDGES[band]:
        largest = _EDGES[band + 1] - 1
        apart = most_apart(2 * largest, percent)
        spare = apart // 12 + (apart > 0)
        segments = apart + spare + 1
        segment = ((found >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)  # ascending, as ``found`` is
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        place, value = segment[starts], np.bitwise_xor.reduceat(found, starts)
        differ = most_apart(len(found) + min(largest, 100 * len(found) // percent), percent)
        surplus[band & 7] = segments - differ - min(segments - len(starts), spare) - 1
        if segments - len(starts) > spare:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place)
            place, value = np.append(place, empty), np.append(value, np.zeros(len(empty), np.uint64))
        key = mix(value ^ mix((place << np.uint64(8)) + np.uint64(band + 1)))
        keys.append((key & ~np.uint64(7)) | np.uint64(band & 7))
        band += 1
    return np.concatenate(keys), surplus


def _sketches(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sizes, nodes, keys, surpluses, folds, wides = [], [], [], [], [], []
                for found in shingle_sets(data, bounds, words):
                    sizes.append(len(found))
                    total = mix(found + np.uint64(0x632BE5AB)).sum(dtype=np.uint64) + np.uint64(len(found))
                    node = int(signed(total.reshape(1))[0])
                    nodes.append(node if len(found) else None)
                    if not len(found) or node in seen:  # a partition sketches equal sets once
                        keys.append(None)
                        surpluses.append(None)
                        folds.append(None)
                        wides.append(None)
                        continue
                    seen.add(node)
                    made, surplus = segment_keys(found, percent)
                    keys.append(signed(made))
                    surpluses.append(surplus)
                    slots = (mix(found) >> np.uint64(32)).astype(np.int64)
                    folds.append(signed(_parity(slots % (64 * FOLD_WORDS), FOLD_WORDS)))
                    width = 1 << (len(found) // 32).bit_length()  # at least two bits for each shingle
                    wides.append([signed(_parity(slots % (64 * words), words)) for words in (width, 2 * width)])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, len(sizes)),
                    "text_key": batch.column("text_key").slice(row, len(sizes)),
                    "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                    "surplus": pa.array(surpluses, pa.list_(pa.int32())), "fold": pa.array(folds, pa.list_(pa.int64())),
                    "wide": pa.array([None if w is None else w[0] for w in wides], pa.list_(pa.int64())),
                    "wider": pa.array([None if w is None else w[1] for w in wides], pa.list_(pa.int64()))})
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sets = [signed(found) for found in shingle_sets(data, bounds, words)]
                yield pa.record_batch({"node": batch.column("node").slice(row, len(sets)),
                                       "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return run


def _near_enough(apart: Column, percent: int) -> Column:
    """Whether sketches of ``a`` and ``b`` that are ``apart`` bits apart leave a link possible."""
    return (100 + percent) * apart <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose longer sketches leave a link possible.

    Their length grows with the set.  Sets of similar size have sketches of
    the same length or of half and double, so each has two lengths.
    """
    sketches = nodes.select("node", "n_shingles", "wide", "wider")
    left = F.when(F.size("a.wide") < F.size("b.wide"), F.col("a.wider")).otherwise(F.col("a.wide"))
    right = F.when(F.size("b.wide") < F.size("a.wide"), F.col("b.wider")).otherwise(F.col("b.wide"))
    apart = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    similar = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    return (pairs.join(sketches.alias("a"), pairs["a"] == F.col("a.node"))
            .join(sketches.alias("b"), pairs["b"] == F.col("b.node"))
            .where(similar).where(_near_enough(apart, percent)).select(pairs["a"], pairs["b"]))


def _linked(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    wanted = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
                    .join(nodes.select("node", "text_key"), "node"))
    texts = likely_matches(texts, wanted, "text_key").dropDuplicates(["text_key"])
    sets = stored(texts.join(wanted, "text_key").select("node", "text")
                  .mapInArrow(_sets(words), "node long, shingles array<long>"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(100 * shared >= percent * union).select("a", "b"))


@stored_result
def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``root``, equal for all rows of a group; missing without shingles."""
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(source.mapInArrow(
        _sketches(words, percent),
        "doc_id long, text_key long, n_shingles long, node long, keys array<long>, surplus array<int>, "
        "fold array<long>, wide array<long>, wider array<long>"))
    filled = sketches.where("node IS NOT NULL")
    sketched = sketches.where("keys IS NOT NULL")
    nodes = stored(sketched.select("node", "text_key", "n_shingles", "surplus", "fold", "wide", "wider").dropDuplicates(["node"]))
    texts = source.select("text_key", "text")
    segments = sketched.select("node", F.explode("keys").alias("key"))
    same = Window.partitionBy("key")  # moves the keys only once, which a grouping joined back would not
    members = (segments.select("key", "node", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"),
                               F.count("*").over(same).alias("n"))
               .where("low <> high").select("key", "node", "n").dropDuplicates(["key", "node"]))
    # Two texts that share more keys than either leaves out share the rarest of them, which both keep.
    band = F.col("key").bitwiseAND(7).cast("int")
    commonest = F.row_number().over(Window.partitionBy("node", band).orderBy(F.desc("n"), "key"))
    members = stored(members.withColumn("place", commonest).join(nodes.select("node", "surplus"), "node")
                     .where(F.col("place") > F.get("surplus", band)).select("key", "node", "n"))
    # The text that meets most others is likely the one that they were copied from: it is compared first.
    company = stored(members.groupBy("node").agg(F.sum("n").alias("company")))
    members = stored(members.join(company, "node").select("key", "node", "company"))
    hubs = stored(members.groupBy("key").agg(F.max(F.struct("company", "node")).alias("hub")).select("key", "hub.node"))

    small = nodes.select("node", "n_shingles", "fold")
    spokes = members.join(hubs.withColumnRenamed("node", "hub"), "key").where("node <> hub").select(
        F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    near = stored(_possible(spokes, nodes, percent))
    links = stored(_linked(near, texts, nodes, words, percent))
    roots = connected_components(links)

    placed = stored(members.select("key", "node").join(roots, "node", "left")
                    .select("key", "node", F.coalesce("root", "node").alias("root")))
    mixed = stored(placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low <> high").select("key"))
    open_members = stored(placed.join(mixed, "key").join(small, "node"))
    folded = F.expr(" + ".join(f"bit_count(a.fold[{k}] ^ b.fold[{k}])" for k in range(FOLD_WORDS)))
    across = (open_members.alias("a").join(open_members.alias("b"), "key")
              .where((F.col("a.root") < F.col("b.root")) & _near_enough(folded, percent))
              .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
    untried = stored(_possible(stored(across), nodes, percent).join(near, ["a", "b"], "left_anti"))
    more = _linked(untried, texts, nodes, words, percent)
    roots = connected_components(stored(links.union(more)))

    filled = filled.select("doc_id", "text_key", "n_shingles", "node")
    alone = sketches.where("node IS NULL").select("doc_id", "text_key", "n_shingles", "node")
    return (filled.join(roots, "node", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("root")).union(alone))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``words`` words) and ``component_id``, the smallest ``doc_id`` reachable
    over links.  Missing, empty and blank texts have no shingles and stay
    alone.  A row without ``doc_id`` takes part and can connect others.

    Equal sets are one node from the start, so exact copies cost nothing
    further.  Each segment's members are first compared with only one of
    them; pairs are formed only between members that this leaves in
    different groups, so a large group of copies never becomes all its pairs.
    """
    rows = _grouped(docs, words, percent)
    grouped = rows.where("root IS NOT NULL")
    smallest = stored(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    alone = rows.where("root IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of :func:`near_duplicate_groups`, with all its columns.

    The smallest ``doc_id`` stays; rows without one stay only if their group
    has no other.  Rows equal in ``doc_id`` and ``text`` count as one.
    """
    rows = _grouped(docs, words, percent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("row_id"), "text_key")
    first = rows.where("root IS NOT NULL").groupBy("root").agg(F.min(order).alias("first")).select("first.*")
    kept = stored(first.union(rows.where("root IS NULL").select(order.alias("first")).select("first.*").distinct()))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").isNull().alias("unnamed"),
                        F.coalesce("doc_id", F.lit(0)).alias("row_id"), F.xxhash64("text").alias("text_key"))
    keys = ["unnamed", "row_id", "text_key"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
