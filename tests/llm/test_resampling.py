import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from blueline.llm.resampling import draw_documents, joined_checksums, resampling_draws
from tests.conftest import data_dir


def features(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_draws(docs, targets, percent=5, buckets=10_000):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    found = {i: features(text) for i, text in docs}
    corpus = Counter(bucket(f) for _, fs in found.values() for f in fs)
    target = Counter(bucket(f) for text in targets for f in features(text)[1])
    s, t = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = {}
    for i, (_, fs) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in fs)
        rows[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[:len(order) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def draws(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_checksums_of_joined_strings():
    chooser = np.random.default_rng(1)
    pairs = [(chooser.bytes(a), chooser.bytes(b)) for a in (0, 1, 9, 70) for b in (0, 1, 3, 63, 64, 65, 1000, 70_000)]
    left, right = (np.array([zlib.crc32(pair[k]) for pair in pairs], np.uint32) for k in (0, 1))
    found = joined_checksums(left, right, np.array([len(b) for _, b in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_odd_texts_equal_a_plain_computation(documents, words):
    # invented texts, made odd for the test
    texts = [None, "", " ", "one", "Two words", "ÄB İx K ß 数据 data", "a\x00b\x7fc_d-e", "z" * 200_000, "x " * 3000,
             " ".join(words), "\n\t".join(words[:19]), "--".join(words[:20]).upper(), *(" ".join(words[i:i + 40]) for i in range(60))]
    target = [None, "", *(" ".join(words[i:i + 30]) for i in range(0, 50, 7))]
    found = draws(resampling_draws(documents(texts), documents(target), percent=30))
    assert found == plain_draws(list(enumerate(texts)), target, percent=30)


def test_stored_documents_equal_a_plain_computation(spark):
    docs, target = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_draws([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert draws(resampling_draws(docs, target)) == expected


def test_missing_and_repeated_ids(documents, words):
    text = " ".join(words[:50])
    found = resampling_draws(documents([text] * 6, [1, 1, 2, None, 3, None]), documents([text]), percent=100).collect()
    assert sorted(r["rank"] for r in found if r.doc_id is not None) == [1, 2, 3, 4]
    assert all(r.score is None and r["rank"] is None for r in found if r.doc_id is None)
    assert len({r.score for r in found if r.doc_id == 1}) == 1


def test_empty_tables(documents):
    assert resampling_draws(documents([]), documents(["a b"])).count() == 0
    assert resampling_draws(documents(["a b"]), documents([])).first().n_features == 3


def test_drawn_documents_resemble_the_target(documents, words):
    near, far = words[:200], words[200:]
    texts = [" ".join((near if i % 4 == 0 else far)[i:i + 60]) for i in range(120)]
    drawn = draw_documents(documents(texts), documents([" ".join(near)]), percent=20)
    assert drawn.columns == ["doc_id", "text", "node", "key", "n"]
    assert drawn.count() == 24 and all(r.doc_id % 4 == 0 for r in drawn.collect())
