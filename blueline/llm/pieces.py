"""SentencePiece encoding and decoding with suffix arrays.

Texts are cut wherever no vocabulary piece holds the characters on both sides,
which leaves words and punctuation.  A batch's new words are joined to one text
and its suffixes are sorted.  One
binary search for each vocabulary piece then yields all places where it
stands.  Sorted by position, these edges are relaxed from left to right: every
position keeps the one last piece that byte-pair merging would leave there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes by which suffixes are sorted; longer pieces are compared in full afterwards.
_DEPTH = 16
#: Words whose pieces a task remembers, and pairs of pieces that may stand side by side.
_MEMORY = 400_000
#: Slots for pairs of characters, numbered by 20 bits; two pairs that share one only leave a text in longer parts.
_PAIRS = 1 << 20


class PieceEncoder:
    """Encodes like the byte-pair model that ``model`` (a SentencePiece file's bytes) holds."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._bytes = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        self._texts = {i: processor.id_to_piece(i).replace("▁", " ").encode() for i in ids
                       if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))}
        if any(b"\n" in text for text in self._texts.values()) or len(self._bytes) != 256:
            raise ValueError("Expected a model with byte pieces whose other pieces hold no line breaks")
        self._scores = {text: processor.get_score(i) for i, text in self._texts.items()}
        self._ids = {text: i for i, text in self._texts.items()}
        order = sorted(self._texts, key=lambda i: self._texts[i])
        self._sorted = np.array(order)
        decoded = self._texts | {i: bytes([byte]) for byte, i in self._bytes.items()}
        self._decoded = [decoded.get(i, b"") for i in range(processor.get_piece_size())]
        self._keys = np.array([self._texts[i][:_DEPTH] for i in order], dtype=f"S{_DEPTH}")
        self._ends = np.array([self._texts[i][:_DEPTH].ljust(_DEPTH, b"\xff") for i in order], dtype=f"S{_DEPTH}")
        self._sizes = np.array([len(self._texts[i]) for i in order])
        self._joined = np.zeros(_PAIRS, bool)
        for text in self._texts.values():
            self._joined[self._pairs(text.decode())] = True
        self._stays: dict[tuple[bytes, bytes], bool] = {}
        self._known: dict[str, list[int]] = {}

    @staticmethod
    def _pairs(text: str) -> np.ndarray:
        """The slot of each pair of neighbouring characters."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(12)

    def _merged(self, text: bytes) -> list[bytes]:
        """The pieces of a short text by merging the best pair again and again."""
        parts = [character.encode() for character in text.decode()]
        while True:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _edges(self, text: bytes) -> tuple[list[int], list[int]]:
        """The lengths of all pieces that end at each position of ``text``, the longest first, and where each position's begin."""
        data = np.frombuffer(text + b"\xff" * _DEPTH, np.uint8)
        keys = [np.ndarray((len(text),), ">u8", data, 8 * k, (1,)).astype(np.uint64) for k in range(_DEPTH // 8)]
        order = np.lexsort(keys[::-1])
        suffixes = np.stack([key[order] for key in keys], axis=1).astype(">u8").view(f"S{_DEPTH}").ravel()
        low = np.searchsorted(suffixes, self._keys, "left")
        count = np.searchsorted(suffixes, self._ends, "right") - low
        size = np.repeat(self._sizes, count)
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        long = np.flatnonzero(size > _DEPTH)
        if len(long):
            piece = np.repeat(np.arange(len(count)), count)[long]
            right = [text.startswith(self._texts[int(self._sorted[p])], int(s)) for p, s in zip(piece, start[long])]
            keep = np.ones(len(size), bool)
            keep[long[~np.array(right)]] = False
            size, start = size[keep], start[keep]
        end = start + size
        order = np.lexsort([-size, end])
        return size[order].tolist(), np.searchsorted(end[order], np.arange(len(text) + 2)).tolist()

    def _learn(self, words: list[str]) -> None:
        coded = [word.encode() for word in words]
        sizes, begins = self._edges(b"\xff".join(part.replace(b"\0", b"\xfe") for part in coded))
        stays, base = self._stays, 0
        for word, part in zip(words, coded):
            last: list[bytes | None] = [None] * (len(part) + 1)
            last[0] = b""
            at = 0
            while at < len(part):
                width = 1 if part[at] < 128 else 2 if part[at] < 224 else 3 if part[at] < 240 else 4
                at += width
                for size in sizes[begins[base + at]:begins[base + at + 1]]:
                    before = last[at - size] if size <= at else None
                    if before is None:
                        continue
                    piece = part[at - size:at]
                    if before:
                        pair = (before, piece)
                        fits = stays.get(pair)
                        if fits is None:
                            fits = stays[pair] = self._merged(before + piece) == [before, piece]
                        if not fits:
                            continue
                    last[at] = piece
                    break
                else:  # characters without a piece of their own stand alone
                    last[at] = part[at - width:at]
            found, at = [], len(part)
            while at:
                piece = last[at]
                known = self._ids.get(piece)
                found += [known] if known is not None else [self._bytes[byte] for byte in reversed(piece)]
                at -= len(piece)
            self._known[word] = found[::-1]
            base += len(part) + 1

    def _words(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """The parts of all texts, each led by a space, and where those of each text begin."""
        texts = [" " + text.replace("▁", " ") if text else "" for text in texts]
        whole, bounds = "".join(texts), np.cumsum([0, *map(len, texts)])
        cut = np.ones(len(whole) + 1, bool)
        if whole:
            cut[1:-1] = ~self._joined[self._pairs(whole)]
        cut[bounds] = True
        places = np.flatnonzero(cut)
        edges = places.tolist()
        return [whole[a:b] for a, b in zip(edges, edges[1:])], np.searchsorted(places, bounds).tolist()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; a space is put before the first word."""
        words, begins = self._words(texts)
        for memory in (self._known, self._stays):
            if len(memory) > _MEMORY:
                memory.clear()
        known = self._known
        new = [word for word in dict.fromkeys(words) if word not in known]
        if new:
            self._learn(new)
        return [[i for word in words[a:b] for i in known[word]] for a, b in zip(begins, begins[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the leading space that encoding adds."""
        texts = self._decoded
        return b"".join([texts[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder that a worker keeps for ``model``."""
    return PieceEncoder(model)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every text: ``doc_id``, ``text`` and ``ids`` as the model's own library would give them.

    ``model`` is the path of a SentencePiece byte-pair model with byte pieces
    and without text normalisation, read by the driver (by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names).  A
    missing text has the ids of an empty one: none.
    """
    content = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = encoder(content).encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.record_batch({"doc_id": part.column("doc_id"), "text": part.column("text"),
                                       "ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, ids array<int>")


def decode_documents(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``doc_id``, ``text`` and ``ids``."""
    content = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                flat, ends = part.column("ids").flatten().to_numpy().tolist(), np.cumsum(
                    part.column("ids").value_lengths().to_numpy()).tolist()
                decode = encoder(content).decode
                texts = [decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return rows.select("doc_id", "text", "ids").mapInArrow(run, "doc_id long, text string, ids array<int>, decoded string")


def encoded_round_trip(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, their number and whether decoding them gives the text back.

    The character that pieces use for a space decodes to a space.
    """
    whole = F.replace(F.coalesce("text", F.lit("")), F.lit("▁"), F.lit(" "))
    return decode_documents(encode_documents(docs, model), model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), (F.col("decoded") == whole).alias("restored"))
