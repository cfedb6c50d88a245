import re

import pytest
from pyspark.sql import functions as F

from blueline.llm import url_filter
from blueline.llm.url_filter import Cascade, filter_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def judged(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES for h, p in [rule.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_parts(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/en/12?x=http://b/", "x://example.org/en/2#a", "x://notexample.org/es/",
            "https://org", "https://org/", "http://Ä.com/fr/a/b?c#d", "http://a.com/de", "http://a.com/de/?q", "http://com/de/",
            "http://b.net/a?x=1", "http://b.net/a?x=2", "http://c.net/a", "x://u@h:80?/a", "a\nb://c.net/\nx"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rows = {row.page_id: row for row in filter_urls(pages, RULES).collect()}
    assert len(rows) == len(urls)
    for k, url in enumerate(urls):
        host, path, rule, verdict = judged(url)
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule)
        assert rows[k].verdict == (verdict or ("block" if host in ("a.com", "b.net", "u@h:80") else "allow"))
    assert filter_urls(pages.limit(0), RULES).collect() == []


@pytest.mark.parametrize("hosts, share, words, filters", [
    (3000, 0, 9999, 0), (3000, 3, 9999, None), (3000, 50, 9999, None), (3000, 100, 9999, 1), (3000, 50, 1, 0), (60_000, 1, 94, 1)])
def test_cascade_is_exact_for_all_hosts(spark, monkeypatch, hosts, share, words, filters):
    """Also where the first or the second filter would exceed the limit."""
    monkeypatch.setattr(url_filter, "MOST_WORDS", words)
    hosts = spark.range(hosts).select(F.concat(F.lit("h"), "id").alias("host"), (F.col("id") % 100 < share).alias("wanted"))
    cascade = Cascade(hosts, hosts.where("wanted"))
    assert filters in (None, len(cascade._levels)) and (cascade.rest is None) == (words == 9999)
    found = cascade.mark(hosts, "found")
    assert found.columns == ["host", "wanted", "found"]
    assert found.where("found <> wanted OR found IS NULL").count() == 0 and found.count() == hosts.count()
