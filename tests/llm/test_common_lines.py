import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from blueline.llm import common_lines
from blueline.llm.common_lines import LineIndex, common_line_digest
from tests.conftest import data_dir

WHITE = " \t\n\x0b\x0c\r"


def plain_result(texts, least):
    lines = [(text or "").split("\n") for text in texts]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))
    counts = Counter(k for of_text in lines for k in {key(line) for line in of_text} if k)
    kept = [[line for line in of_text if counts[key(line)] < least] for of_text in lines]
    return [("\n".join(stay), len(every), len(every) - len(stay)) for every, stay in zip(lines, kept)]


def result(df):
    return [tuple(r) for r in df.orderBy("row.doc_id").select("kept", "n_lines", "n_dropped").collect()]


@pytest.fixture
def texts(words):
    # invented lines: some common, some in other case or with white space around them
    chooser = random.Random(5)
    common = [" ".join(words[i:i + 3]) for i in range(0, 60, 3)]
    made = [None, "", "\n", " \n\t", "\n\n", common[0], common[0] + "\n", "\r\n".join(common), "ÄÖ\n" * 5, "äö", "\x85", "x" * 300_000]
    for i in range(200):
        chosen = chooser.sample(common, 2) + [" ".join(words[i:i + 4]), ""]
        made.append("\n".join(chooser.choice([str, str.upper, "\t{} \r".format])(line) for line in chosen))
    return made + made[20:40]


def test_common_lines_go_and_others_stay(spark, documents, texts):
    docs = documents(texts)
    index = LineIndex.empty(spark, 10).insert(docs)
    found = index.drop_common_lines(docs)
    assert result(found) == plain_result(texts, 10)
    assert found.select("row.*").columns == docs.columns


def test_deletion_undoes_insertion(spark, documents, texts):
    first, second = texts[:120], texts[120:]
    only_first = LineIndex.empty(spark, 8).insert(documents(first))
    both = only_first.insert(documents(second))
    again = both.delete(documents(second))
    state = lambda index: sorted(map(tuple, index.counts.collect()))
    assert state(again) == state(only_first) and state(both) == state(LineIndex.empty(spark, 8).insert(documents(texts)))
    docs = documents(texts)
    assert result(both.drop_common_lines(docs)) == plain_result(texts, 8)
    assert result(again.drop_common_lines(docs)) == result(only_first.drop_common_lines(docs))
    assert again.delete(documents(first)).counts.isEmpty()


def test_lines_are_joined_where_filters_are_too_large(spark, documents, texts, monkeypatch):
    docs = documents(texts)
    index = LineIndex.empty(spark, 10).insert(docs)
    monkeypatch.setattr(common_lines, "MOST_BYTES", 0)
    assert result(index.drop_common_lines(docs)) == plain_result(texts, 10)


def test_lines_that_pass_a_filter_by_chance_stay(documents, spark):
    # of half a million different lines, some share their fingerprint and bucket with one of 5,000 common ones
    common = ["c%d" % i for i in range(5000)]
    rare = ["r%d" % i for i in range(500_000)]
    docs = documents(["\n".join(common)] * 2 + ["\n".join(rare)])
    index = LineIndex.empty(spark, 2).insert(docs)
    filters = common_lines._Filters([bytes(r.slots) for r in index.filters.orderBy("shard").collect()], np.zeros((0, 2), int))
    by_chance = filters.hold(common_lines._digests([line.encode() for line in rare]))
    assert by_chance.any()
    assert result(index.drop_common_lines(docs)) == [("", 5000, 5000)] * 2 + [("\n".join(rare), 500_000, 0)]


def test_filters_forget_lines_and_refuse_too_many():
    chooser = np.random.default_rng(2)
    lines = chooser.integers(-2**63, 2**63 - 1, (900, 2))
    enter = lambda filter_, part, enters: common_lines.update_filter(
        filter_, part[:, 0].copy(), part[:, 1].copy(), np.full(len(part), enters))
    held = lambda filter_, part: common_lines._Filters([filter_], lines[:0]).hold(part)
    full = enter(bytes(2 * 4 * 256), lines, True)
    assert held(full, lines).all()
    half = enter(full, lines[:450], False)
    assert held(half, lines[450:]).all() and held(half, lines[:450]).mean() < 0.01
    assert not any(enter(half, lines[450:], False))
    assert enter(full, chooser.integers(-2**63, 2**63 - 1, (400, 2)), True) is None


def test_many_shards(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(common_lines, "SHARD_LINES", 10)
    docs = documents(texts)
    index = LineIndex.empty(spark, 1).insert(docs)
    assert index.filters.count() > 3
    assert result(index.drop_common_lines(docs)) == plain_result(texts, 1)


def test_digest_of_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    expected = {r.doc_id: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
                for r, (kept, n, gone) in zip(rows, plain_result([r.text for r in rows], 10))}
    found = {r.doc_id: tuple(r)[1:] for r in common_line_digest(docs).collect()}
    assert found == expected and any(gone for _, gone, _ in expected.values())


def test_empty_table(documents):
    assert common_line_digest(documents([])).count() == 0
