"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder for the text of a byte-level BPE ``tokenizer.json``, with the same ids.

    Such files write each byte as a printable character and list merges in
    the order of their ids; then an id is also the rank of its merge.
    """
    model = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    vocabulary = model["model"]["vocab"]
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))]
              for pair in model["model"]["merges"]]
    if merged != sorted(merged) or model.get("normalizer") or model["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("Expected a byte-level BPE whose ids follow its merges, without normalisation")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: White space that the fast encoder might not survive: it goes one call deeper for each character of a run.
_LONG_SPACE = re.compile(r"\s{20000}")


def text_encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from a text, whatever it holds, to its ids by a byte-level BPE ``tokenizer.json``."""
    encoding = byte_level_encoding(definition)
    special = encoding.special_tokens_set
    reference = lru_cache(maxsize=1)(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> list[int]:
        if len(text) >= 20000 and _LONG_SPACE.search(text):
            return reference().encode(text, add_special_tokens=False).ids
        if any(token in text for token in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)
    return encode


class OpenBins:
    """Online best fit with a bounded number of open bins.

    Bins are keyed by free space, and bit ``f`` of ``spaces`` is set while a
    bin with ``f`` free places is open; the lowest set bit from a piece's
    length on is therefore its best fit.  When a bin is needed beyond the
    limit, the fullest one closes.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._open, self._spaces, self._bins, self._next = 0, 0, [[] for _ in range(capacity + 1)], 0

    def _take(self, free: int) -> int:
        bins = self._bins[free]
        found = bins.pop()
        if not bins:
            self._spaces ^= 1 << free
        self._open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece, and the offset of the piece in it."""
        fitting = self._spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            if self._open >= self._limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            free, found = self._capacity, self._next
            self._next += 1
        left = free - length
        if left:
            self._bins[left].append(found)
            self._spaces |= 1 << left
            self._open += 1
        return found, self._capacity - free


def cut_pieces(size: int, capacity: int) -> Iterable[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but perhaps the first."""
    first = size if size <= capacity else (size - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, size, capacity))]


def _pack(definition: str, capacity: int, end: int, open_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        bins, base = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text")
            for low in range(0, len(texts), 1000):
                tokens, pieces = [], []
                for row, text in enumerate(texts.slice(low, 1000).to_pylist(), low):
                    ids = [*encode(text or ""), end]
                    data = np.array(ids, dtype="<u4").tobytes()
                    for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                        pieces.append((length, row, piece, start))
                        tokens.append(data[4 * start:4 * (start + length)])
                placed = [None] * len(pieces)
                for k in sorted(range(len(pieces)), key=lambda k: -pieces[k][0]):  # large pieces first leave smaller gaps
                    placed[k] = bins.place(pieces[k][0])
                length, row, piece, start = map(list, zip(*pieces))
                sequence, offset = map(list, zip(*placed))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "tokens": pa.array(tokens, pa.binary()), "sequence_id": pa.array([base + s for s in sequence]),
                    "offset": pa.array(offset, pa.int64())})
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end: int = 2,
                   open_bins: int = 1024) -> DataFrame:
    """Pack documents into as few sequences of ``capacity`` tokens as best fit can.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that the
    driver reads (by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names); each document ends with the id ``end``.  Only
    documents longer than a sequence are cut.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset``.  A missing text packs like an empty one,
    and equal rows are packed one by one.

    Each partition of ``docs`` is packed by itself, in one pass and without
    a shuffle; it can leave a few sequences unfilled at its end.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return docs.select("doc_id", "text").mapInArrow(
        _pack(definition, capacity, end, open_bins),
        "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")


def packing_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of :func:`pack_documents` lies, with a checksum of its ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
