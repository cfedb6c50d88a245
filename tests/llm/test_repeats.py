import hashlib
import random
from collections import Counter

import pytest

from blueline.llm.repeats import remove_repeats, repeat_digest, repeated_starts


def brute_force(texts, length):
    """Count every string of ``length`` bytes, then drop all bytes that a repeated one covers."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    rows = []
    for k, text in enumerate(texts):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(a and not b for a, b in zip(gone, [False, *gone]))
        kept = bytes(byte for byte, cut in zip(text, gone) if not cut)
        rows.append((k, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
    return rows


def varied(words, seed):
    """Texts that share passages of lengths around the limit, with periodic and odd ones among them."""
    chooser = random.Random(seed)
    passages = [" ".join(chooser.choices(words, k=size)) for size in (5, 12, 14, 15, 16, 17, 40, 90, 300)]
    texts = [None, "", "short", "a" * 700, "b" + "a" * 130, "ab" * 200, "é" * 300, "x" * 99, "x" * 100, "\0" * 150]
    for _ in range(60):
        parts = [" ".join(chooser.choices(words, k=chooser.randint(0, 60))) for _ in range(3)]
        for _ in range(chooser.randint(0, 3)):
            cut = chooser.choice(passages)
            parts.insert(chooser.randint(0, 3), cut[chooser.randint(0, 30):])
        texts.append("".join(parts))
    return texts + [texts[20], texts[30], texts[30]]


@pytest.mark.parametrize("length", [64, 100, 400])
def test_digest_equals_counting_every_string(documents, words, length):
    texts = varied(words, length)
    found = repeat_digest(documents(texts), length)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    assert sorted(tuple(row) for row in found.collect()) == brute_force(texts, length)


def test_whole_characters_stay_and_other_columns_pass(documents):
    shared = "äöü€" * 40
    found = remove_repeats(documents(["x" + shared, "yy€" + shared, None]), 100, whole_characters=True).collect()
    assert {row.row.doc_id: row.kept.decode() for row in found} == {0: "x", 1: "yy", 2: ""}
    assert {row.row.node for row in found} == {"x"}


def test_empty_table_and_repeated_rows(documents):
    assert repeat_digest(documents([])).collect() == []
    rows = repeat_digest(documents(["z" * 10 + "long text " * 60] * 2, [5, 5])).collect()
    assert [row.n_removed for row in rows] == [610, 610]


def test_a_repeating_text_gives_no_more_runs_when_it_goes_on(spark):
    """Texts made of one short line over and over, each with its own first and last words."""
    def runs(lines):
        texts = [(k, k, f"begin {k} " + "same line. " * lines + f"end {k}") for k in range(5)]
        found = repeated_starts(spark.createDataFrame(texts, "row_id long, text_key long, text string"), 100)
        return [len(row.runs) for row in found.orderBy("row_id").collect()]
    assert len(runs(100)) == 5 and runs(100) == runs(1000)
