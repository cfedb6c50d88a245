import gzip
import hashlib
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blueline.llm.archives import archive_index, audit_replicas, merkle_tree, write_archive


def pages(spark, count):
    rows = [(i, f"http://a.example/{i}", "é" * (i * 37 % 5000), "x") for i in range(count)]
    return spark.createDataFrame(rows + [(None, None, None, None)], "page_id long, url string, html string, digest string")


@pytest.fixture
def archive(spark, tmp_path):
    """Write pages to a new folder and return it."""
    def build(table, file_bytes, **options):
        folder = tmp_path / "archive"
        write_archive(table, str(folder), file_bytes, **options)
        return folder
    return build


def test_index_lays_out_whole_records(spark, archive):
    folder = archive(pages(spark, 200), 5000, date="2026-01-02T03:04:05Z")
    rows = sorted(archive_index(spark, str(folder)).collect(), key=lambda row: (row.file, row.offset))
    assert len(rows) == 201
    for before, row in zip([None, *rows], rows):
        assert row.offset == (before.offset + before.length if before and before.file == row.file else 0)
    stored = {int(path.parent.name[5:]): path.read_bytes() for path in folder.rglob("part-*")}
    row = next(row for row in rows if row.page_id == "5")
    member = stored[row.file][row.offset:row.offset + row.length]
    assert hashlib.sha256(member).hexdigest() == row.digest
    body, record = ("é" * (5 * 37)).encode(), gzip.decompress(member)
    assert re.fullmatch(
        rb"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-page:\d+:5>\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n"
        rb"WARC-Target-URI: http://a.example/5\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body), record)
    ids = re.findall(rb"WARC-Record-ID: (.*)", b"".join(gzip.decompress(data) for data in stored.values()))
    assert len(set(ids)) == len(ids) == 201


def test_equal_ids_and_large_pages_are_spread_over_bounded_files(spark, archive):
    same = spark.range(1000).select(F.lit(7).alias("page_id"), F.lit("u\r\n\r\nv").alias("url"), F.lit("WARC/1.0\r\n").alias("html"))
    folder = archive(same, 3000)
    assert archive_index(spark, str(folder)).count() == 1000
    assert all(path.stat().st_size <= 3000 for path in folder.rglob("part-*"))


def test_records_beyond_16_mb(spark, archive):
    large = spark.range(3).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("0123456789"), 1_800_000).alias("html"))
    folder = archive(large.coalesce(1), 1 << 20)
    index = archive_index(spark, str(folder))
    assert sorted(row.page_id for row in index.collect()) == ["0", "1", "2"]
    assert sum(row.length for row in index.collect()) == sum(path.stat().st_size for path in folder.rglob("part-*"))


def test_audit_reads_damage_in_stored_bytes(spark, archive, tmp_path):
    folder = archive(pages(spark, 300).coalesce(1), 1 << 20)
    index = archive_index(spark, str(folder))
    copy = shutil.copytree(folder, tmp_path / "replica", ignore=shutil.ignore_patterns("*.crc"))
    at = {row.page_id: row for row in index.collect()}

    def change(page, edit):
        path = next(Path(copy, f"file={at[page].file}").glob("part-*"))
        data = bytearray(path.read_bytes())
        edit(data, at[page].offset, at[page].length)
        path.write_bytes(data)

    # Damage made up for the test: flipped bytes in content, starts, checksum and length, and a cut file.
    def flip(place):
        def edit(data, offset, length):
            data[offset + (place if place >= 0 else length + place)] ^= 1
        return edit
    for page, place in (("50", 60), ("60", 0), ("65", 3), ("70", 5), ("150", -6), ("160", -1)):
        change(page, flip(place))

    def cut(data, offset, length):
        del data[offset + length // 2:]
    change("297", cut)
    found = {(row.page_id, row.status) for row in audit_replicas(index, archive_index(spark, str(copy))).collect()}
    assert found == {*((page, "changed") for page in ("50", "60", "65", "70", "150", "160", "297")),
                     *((page, "missing") for page in ("298", "299", None))}


def test_audit_finds_exactly_the_damage(spark, archive):
    index = archive_index(spark, str(archive(pages(spark, 1500), 20_000)))
    damaged = (index.where("page_id IS NULL OR page_id NOT IN (7, 1400)")
               .withColumn("digest", F.when(F.col("page_id").isin(0, 700, 701), "broken").otherwise(F.col("digest")))
               .union(spark.createDataFrame([(2, 10 ** 9, 10, "9999", "new")], index.schema)))
    found = {(int(row.page_id), row.status) for row in audit_replicas(index, damaged).collect()}
    assert found == {(7, "missing"), (1400, "missing"), (0, "changed"), (700, "changed"), (701, "changed"), (9999, "extra")}
    assert audit_replicas(index, index).collect() == []
    assert audit_replicas(index.limit(0), index.limit(0)).collect() == []
    roots = merkle_tree(index)[-1]
    assert roots.count() == index.select("file").distinct().count()
