import random

import pytest
from pyspark.sql import functions as F

from blueline.llm.quality import Selection, kth_largest, quality_decisions
from tests.conftest import data_dir


def test_kth_largest_equals_sorting(spark):
    chooser = random.Random(3)
    values = [chooser.gauss(0, 10) ** 3 for _ in range(500)] + [7.5] * 300 + [None]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 250, 400, 799, 800):
        assert kth_largest(table, k) == ordered[k - 1]
    assert kth_largest(table, 0) is None and kth_largest(table, 801) is None


def test_held_out_accuracy(spark):
    """Examples with even ids fit the model; labelled documents with odd ids judge it."""
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    decided = Selection(docs, labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")).decisions()
    shares = {row.quality: row.share for row in decided.join(labels, "doc_id").where("doc_id % 2 = 1 AND toxic = 0")
              .groupBy("quality").agg({"keep": "count", "doc_id": "count"}).join(
                  decided.where("keep").join(labels, "doc_id").where("doc_id % 2 = 1 AND toxic = 0")
                  .groupBy("quality").count(), "quality").selectExpr("quality", "count / `count(doc_id)` AS share").collect()}
    assert shares[1] > 0.98 and shares[0] < 0.15


def test_held_out_toxic_texts(spark):
    """Labels with even ids fit the models; those with odd ids judge them."""
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    known = labels.where("doc_id % 2 = 0")
    decided = Selection(docs, known.where("quality = 1 AND toxic = 0"), known).decisions()
    insult = F.col("text").rlike("idiot|moron|scum|stupid|worthless")  # the other toxic labels stand on ordinary prose
    judged = decided.join(labels.where("doc_id % 2 = 1 AND quality = 1"), "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    kept = {tuple(row)[:2]: row.kept for row in judged.groupBy("toxic", insult.alias("insult")).agg(
        F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[1, True] < 0.02 and kept[0, False] > 0.98


def test_one_toxic_passage_in_a_long_text(documents, spark, words):
    # Made up for the test: "grumblefink" stands for an insult.
    chooser = random.Random(5)
    texts = [" ".join(chooser.choices(words, k=60)) for _ in range(400)]
    texts = [text + " Grumblefink " * (i % 4 == 0) for i, text in enumerate(texts)]
    long = " ".join(chooser.choices(words, k=20_000))
    docs = documents([*texts, long, long[:60_000] + " GRUMBLEFINK " + long[60_000:]])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {row.doc_id for row in quality_decisions(docs, labels).where("keep").collect()}
    assert not any(i in kept for i in range(0, 400, 4)) and 401 not in kept
    model = Selection(docs, labels.where("toxic = 0"), labels)
    assert {row.doc_id for row in model.select(docs).collect()} == kept


def test_odd_texts_and_selected_rows(documents, spark):
    # Texts made up for the test: plain words are wanted, runs of symbols are not.
    texts = ["plain words in a row " * 5] * 40 + ["#$%& @@!! ^^~~ " * 9] * 10 + [None, "", "abc"]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(45, 0, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = {row.doc_id: row for row in quality_decisions(docs, labels).collect()}
    assert len(rows) == len(texts)
    assert not any(rows[i].keep for i in range(40, 52))
    assert rows[50].log_weight is None and rows[51].log_weight is None and rows[52].log_weight == 0
    kept = Selection(docs, labels.where("quality = 1")).select(docs)
    assert kept.columns == docs.columns and kept.where("doc_id BETWEEN 40 AND 51").count() == 0


@pytest.mark.parametrize("texts, kept", [([], 0), (["some text", "other text"], 2)])
def test_empty_tables(documents, spark, texts, kept):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_decisions(documents(texts), labels).where("keep").count() == kept
