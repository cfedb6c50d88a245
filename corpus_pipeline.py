"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left and
the folder of the other tables, and works on every document it gets.  Between
stages the documents are written as Parquet, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.llm.near_duplicates import drop_near_duplicates
from blueline.llm.packing import pack_documents
from blueline.llm.quality import Selection
from blueline.llm.repeats import remove_repeats
from blueline.session import stored

#: Repeated passages of this many bytes go: some 35 words, so that a passage of 50 short words is long enough.
PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents unlike those labelled as good and not toxic, and those with a toxic passage."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return Selection(docs, labels.where("quality = 1 AND toxic = 0"), labels).select(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that also occur elsewhere out of the texts."""
    text = F.col("kept").cast("string")
    changed = F.size("spans") > 0
    row = F.col("row").withField("text", F.when(changed, text).otherwise(F.col("row.text")))
    row = row.withField("n_chars", F.when(changed, F.length(text).cast("long")).otherwise(F.col("row.n_chars")))
    return remove_repeats(docs, PASSAGE_BYTES, whole_characters=True).select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
