import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from blueline.llm.packing import OpenBins, cut_pieces, pack_documents, packing_digest
from tests.conftest import data_dir


def check(rows, texts, capacity=1024):
    """Pieces rebuild each document's ids, and sequences have neither gaps nor overlaps."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        pieces.sort(key=lambda row: row.piece)
        assert [(row.start, row.length) for row in pieces] == list(cut_pieces(len(ids), capacity))
        for row in pieces:
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    for parts in sequences.values():
        parts.sort()
        assert [start for start, _ in parts] == [sum(size for _, size in parts[:k]) for k in range(len(parts))]
        assert sum(size for _, size in parts) <= capacity
    return len(sequences)


def test_corpus_packs_tightly(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = packing_digest(docs).collect()
    count = check(rows, {row.doc_id: row.text for row in docs.collect()})
    assert count <= 1.02 * sum(row.length for row in rows) / 1024 + 1


def test_odd_texts(documents):
    texts = [None, "", " ", "<|endoftext|> is one id", "don't\t\n\n  x \0", "日本語 ½ ١٢ 😀", "a" * 5000, "the " * 1023,
             "the " * 1024, "the " * 4096]
    check(packing_digest(documents(texts)).collect(), dict(enumerate(texts)))
    assert pack_documents(documents([])).collect() == []


def test_pieces_are_full_but_the_first():
    assert list(cut_pieces(1024, 1024)) == [(0, 1024)]
    assert list(cut_pieces(2050, 1024)) == [(0, 2), (2, 1024), (1026, 1024)]
    assert list(cut_pieces(2048, 1024)) == [(0, 1024), (1024, 1024)]


def test_best_fit_equals_a_search_over_all_open_bins():
    chooser, bins, free, count = random.Random(5), OpenBins(50, 6), {}, 0
    for _ in range(3000):
        length = chooser.randint(1, 50)
        fits = [space for space in free.values() if space >= length]
        found, offset = bins.place(length)
        if fits:
            assert free[found] == min(fits)
        else:
            if len(free) == 6:
                lowest = min(free.values())
                closed = next(b for b in reversed(list(free)) if free[b] == lowest)
                free = {b: s for b, s in free.items() if b != closed}
            assert (found, offset) == (count, 0)
            free[found], count = 50, count + 1
        assert offset == 50 - free[found]
        left = free.pop(found) - length
        if left:
            free[found] = left


def test_very_long_runs_of_white_space(spark, documents):
    # made-up texts, each with one run that is far longer than in any real text
    runs = [" " * 1_000_000, "\t" * 1_000_000, "\n" * 1_000_000, "\r\n" * 300_000]
    texts = runs + [f"a{run}b" for run in runs] + ["word " * 100_000, "<|endoftext|>" + " " * 30_000]
    assert check(packing_digest(documents(texts)).collect(), dict(enumerate(texts)))
