"""Joins that leave long texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be in ``wanted``, found without moving them.

    A join that keeps few of many long texts would shuffle them all.  This
    leaves out most of the others beforehand, by the last 20 bits of the key;
    the table it broadcasts never has more than 2**20 rows.
    """
    slot = F.col(key).bitwiseAND((1 << 20) - 1)
    slots = wanted.select(slot.alias("slot")).distinct()
    return rows.join(F.broadcast(slots), slot == F.col("slot"), "left_semi")
