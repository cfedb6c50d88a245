import random

import numpy as np
import pytest

from blueline.operators.components import connected_components
from blueline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, segment_keys


def shingles(text, words):
    found = (text or "").encode().lower().split()
    if not found:
        return frozenset()
    if len(found) < words:
        return frozenset([tuple(found)])
    return frozenset(tuple(found[i:i + words]) for i in range(len(found) - words + 1))


def brute_force(texts, words, percent):
    """Compare every pair, then follow the links."""
    sets = [shingles(text, words) for text in texts]
    root = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= (root[i], root[j]) != (low, low)
            root[i] = root[j] = low
    return {(i, len(sets[i]), root[i]) for i in range(len(texts))}


def varied(words, seed):
    """Texts of many sizes with copies that differ in a few words, chains of copies, and odd texts."""
    chooser = random.Random(seed)
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c", "A  b\nc", "\x1c a b", "x " * 500]
    for size in (5, 12, 30, 80, 400, 3000):
        for _ in range(3):
            base = [chooser.choice(words) for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 4):
                base = list(base) if edits % 2 else base
                for _ in range(edits * max(1, size // 100)):
                    base[chooser.randrange(size)] = chooser.choice(words)
                texts.append(" ".join(base))
    return texts


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_comparison_of_all_pairs(documents, words, size, percent):
    texts = varied(words, size)
    found = near_duplicate_groups(documents(texts), size, percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(row) for row in found.collect()} == brute_force(texts, size, percent)


def test_empty_table_and_missing_ids(documents):
    assert near_duplicate_groups(documents([])).collect() == []
    rows = near_duplicate_groups(documents(["a b c d e f"] * 3 + [None], [None, 4, 9, None])).collect()
    assert sorted(row.component_id or -1 for row in rows) == [-1, 4, 4, 4]


def test_one_document_of_each_group_stays(documents):
    text = "one two three four five six seven"
    docs = documents([text, text.upper(), "other text", None, "", text, "lonely words", "lonely words", "other text"],
                     [3, 2, 5, 6, 7, None, None, None, 5])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or -1, row.text) for row in kept.where("text <> ''").collect()) == [
        (-1, "lonely words"), (2, text.upper()), (5, "other text")]
    assert kept.where("text IS NULL OR text = ''").count() == 2


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {(row.node, row.root) for row in found} == (
        {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)})


def test_linked_sets_share_more_keys_than_either_leaves_out():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (1, 4, 9, 40, 333, 1000, 4000):
            for _ in range(20):
                whole = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
                apart = int(rng.integers(0, (100 - percent) * size // 100 + 1))
                cut = int(rng.integers(0, apart + 1))
                left, right = whole[cut:], np.sort(rng.permutation(whole)[apart - cut:])
                shared = len(np.intersect1d(left, right))
                if 100 * shared < percent * len(np.union1d(left, right)):
                    continue
                (a, spare_a), (b, spare_b) = segment_keys(left, percent), segment_keys(right, percent)
                common = np.intersect1d(a, b)
                bands = set((a & np.uint64(7)).tolist()) & set((b & np.uint64(7)).tolist())
                assert bands
                for band in bands:
                    assert np.sum(common & np.uint64(7) == band) > max(spare_a[band], spare_b[band]) >= 0
