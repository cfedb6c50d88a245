import random

import pytest


@pytest.fixture
def words():
    """Invented words, the same for every test run."""
    chooser = random.Random(7)
    return ["".join(chooser.choices("abcdefgh", k=chooser.randint(2, 9))) for _ in range(3000)]


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; further columns carry names that operators use themselves."""
    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, text, "x", 1, None) for i, text in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, node string, key int, n int").repartition(3)
    return build
