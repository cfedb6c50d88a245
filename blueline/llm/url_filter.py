"""URL filtering by host rules and a Bloom filter cascade.

The cascade answers exactly whether a host is on a list, for every host of
the corpus, without a join.  Its first filter holds the listed hosts; the
second holds the unlisted ones that pass the first by chance; the third the
listed ones that pass the second; and so on until nothing passes by chance.
The first filter that a host fails tells on which side it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blueline.session import stored

#: Bits of a filter for each key in it, and hash functions for each key.
BITS_PER_KEY, HASHES = 10, 4
#: Largest filter in 64-bit words (64 MB): hosts that would need a larger one are looked up by a join instead.
MOST_WORDS = 1 << 23
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract("url", parts, k), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def _bits(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(64 * words)) for k in range(HASHES)]


def _filter(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row: the filter of the column ``host`` as an array of 64-bit words."""
    bits = keys.select(F.explode(F.array(*_bits(F.col("host"), level, words))).alias("bit"))
    one = F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
    used = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(one).alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    full = used.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return full.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x.bits).alias("words"))


def _passes(key: Column, words: Column, level: int, size: int) -> Column:
    hit = lambda bit: F.get(words, F.floor(bit / 64).cast("int")).bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))) != 0
    return reduce(Column.__and__, map(hit, _bits(key, level, size)))


class Cascade:
    """Exact membership of ``listed`` for all hosts of ``universe``; both have the column ``host``."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        hosts = universe.select("host").distinct().join(listed.select("host", F.lit(True).alias("in")).distinct(), "host", "left")
        rest = stored(hosts.select("host", F.coalesce("in", F.lit(False)).alias("in")))
        self._levels, self.rest = [], None
        inside = True
        while count := rest.where(F.col("in") == inside).count():
            words = -(-count * BITS_PER_KEY // 64)
            if words > MOST_WORDS:
                self.rest = rest.where("in").select("host")
                break
            level = len(self._levels)
            self._levels.append((stored(_filter(rest.where(F.col("in") == inside), level, words)), words))
            passed = _passes(F.col("host"), self._levels[-1][0].scalar(), level, words)
            rest = stored(rest.where((F.col("in") == inside) | passed))
            inside = not inside

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add whether ``host`` is listed as ``name``."""
        answer = F.lit(len(self._levels) % 2 == 1)
        if self.rest is not None:  # hosts that pass all filters are listed if they are among the rest
            rows = rows.join(self.rest.select("host", F.lit(True).alias("__rest")), "host", "left")
            answer = F.col("__rest").isNotNull()
        for level in reversed(range(len(self._levels))):
            words, size = self._levels[level]
            answer = F.when(~_passes(F.col("host"), words.scalar(), level, size), F.lit(level % 2 == 1)).otherwise(answer)
        return rows.withColumn(name, answer).drop("__rest")


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, ``host/path``) rules that fits ``host`` and ``path``, as a struct, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def parameter_heavy_hosts(urls: DataFrame, share: float = 0.5) -> DataFrame:
    """Hosts where at least ``share`` of the URLs carry a query string: mostly copies of other pages."""
    query = F.coalesce(F.contains("url", F.lit("?")), F.lit(False)).cast("int")
    return urls.groupBy("host").agg(F.avg(query).alias("share")).where((F.col("share") >= share) & (F.col("host") != "")).select("host")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge each page's URL: by the rule that fits, or else block hosts with mostly parametrised URLs.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (missing where none
    fits) and ``verdict`` (``allow`` or ``block``).  A missing URL has an
    empty host and path and is allowed.
    """
    urls = with_host_and_path(pages.select("page_id", "url"))
    cascade = Cascade(urls, parameter_heavy_hosts(urls))
    judged = cascade.mark(urls, "listed").withColumn("match", matching_rule(rules))
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce(
        "match.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
