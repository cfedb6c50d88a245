"""The operators applied to the stored tables ``documents``, ``benchmark``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blueline.llm.common_lines import common_line_digest
from blueline.llm.licenses import scan_licenses
from blueline.llm.metric_tree import largest_products
from blueline.llm.near_duplicates import near_duplicate_groups
from blueline.llm.neighbours import nearest_neighbours
from blueline.llm.packing import packing_digest
from blueline.llm.pieces import encoded_round_trip
from blueline.llm.quality import quality_decisions
from blueline.llm.repeats import repeat_digest
from blueline.llm.resampling import resampling_draws
from blueline.llm.url_filter import filter_urls
from blueline.llm.whitening import whitening_digest

#: Verdict, and the host and path that a URL must fall under.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that occur more than once."""
    return repeat_digest(_table(spark, folder, "documents"), 400)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in sequences of 1024 tokens."""
    return packing_digest(_table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least nine tenths of their 3-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents resemble those labelled as good."""
    return quality_decisions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The subword ids of each document, and whether they decode to its text."""
    return encoded_round_trip(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for each hundredth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), every=100, count=10)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the host rules and the list of parametrised hosts allow."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return scan_licenses(_table(spark, folder, "documents"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of each fiftieth vector with all others."""
    return largest_products(_table(spark, folder, "embeddings"), every=50, count=5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading components of each vector, uncorrelated and of unit variance."""
    return whitening_digest(_table(spark, folder, "embeddings"), count=32)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that at least ten documents share."""
    return common_line_digest(_table(spark, folder, "documents"), least=10)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a twentieth of the documents, in favour of those that resemble the benchmark texts."""
    return resampling_draws(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)
