"""Archives by round trip, URL verdicts by a walk over links, shards by their laws."""

import base64
import gzip
import hashlib
import itertools
import random
import re
import zlib

from pyspark.sql import functions as F

from georoute.llm.hilbert import assign_shards, hilbert_index, write_shards
from georoute.llm.url_filter import RULES, Rule, judge_urls
from georoute.llm.warc import read_records, write_archives
from georoute.session import fresh_dir


def test_archives_hold_every_page(spark):
    rng = random.Random(6)
    bodies = [None, "", "<p>é</p>", "same", "same\r\n\r\n", "x" * 3_000_000]
    rows = [(i, f"http://h/{i} é\n", rng.choice(bodies), "x") for i in range(80)]
    rows += [(200, None, "only here", None), (None, "u", "no id", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, file string").repartition(4)
    folder = fresh_dir(spark, "warc-test")
    index = write_archives(pages, folder)
    got = {r["page_id"]: r for r in read_records(index, folder).collect()}
    assert len(got) == len(rows) == index.count()
    first = {}
    for i, _, html, _ in rows:
        first.setdefault(html or "", i)
    for i, _, html, _ in rows:
        data, r = (html or "").encode(), got[i]
        origin = first[html or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if origin == i else ("revisit", origin))
        assert r["payload"] == (data if origin == i else None)
    some = index.filter("page_id % 7 = 3")
    assert {r["page_id"] for r in read_records(some, folder).collect()} == {i for i, *_ in rows if i and i % 7 == 3}
    assert read_records(index, folder).select(F.spark_partition_id()).distinct().count() > 1
    names = [f"{folder}/archives/{r['file']}".removeprefix("file:") for r in index.select("file").distinct().collect()]
    heads = [head for name in names for head in re.findall(rb"WARC/1\.1\r\n.*?\r\n\r\n", gzip.open(name).read(), re.S)]
    assert len(heads) == len(rows) and all(re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", h) for h in heads)
    assert all((b"WARC-Type: revisit" in h) == (b"WARC-Profile: " in h) for h in heads)
    empty = fresh_dir(spark, "warc-test")
    assert read_records(write_archives(pages.limit(0), empty), empty).count() == 0


def test_longest_rule_wins_and_aliases_inherit(spark):
    link = '<LINK href="{}" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://Example.com/en/a", None, "com/ en", "block"), (2, "https://www.example.com/en/a?x", "", None, "allow"),
        (3, "http://x.net/es/1#t", None, None, "block"), (4, "http://x.net", None, None, "allow"), (5, None, None, None, "allow"),
        (6, "no scheme", None, None, "allow"), (7, "http://a.org/1", link.format("http://a.net/fr/1"), None, "block"),
        (8, "http://a.org/2", refresh.format("/1"), None, "block"), (9, "http://a.org/d/3", link.format("4"), None, "allow"),
        (10, "http://a.org/d/4", link.format("https://b.com/"), None, "allow"),
        (11, "http://a.org/d/5", refresh.format("http://a.org/d/4") + link.format("http://z.net/es/"), None, "allow"),
        (12, "http://a.org/1#again", None, None, "block"), (12, "http://a.org/1#again", None, None, "block"),
        (13, "http://a.org/5", link.format("http://q.org/?a=1&amp;b=2"), None, "block"),
        (14, "http://q.org/?a=1&b=2", link.format("http://a.net/fr/1"), None, "block"),
    ]
    table = spark.createDataFrame([(i, u, h, r) for i, u, h, r, _ in pages], "page_id bigint, url string, html string, rule string")
    got = judge_urls(table, RULES).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in got) == [(i, v) for i, *_, v in pages]
    by_id = {r["page_id"]: r for r in got}
    assert (by_id[1]["host"], by_id[1]["path"], by_id[1]["rule"]) == ("example.com", "/en/a", "example.com/en/")
    assert (by_id[5]["host"], by_id[5]["path"], by_id[5]["rule"]) == ("", "", None)
    known = spark.createDataFrame([("http://x.net", "http://bad.org/x")], "url string, target string")
    moved = judge_urls(table, [*RULES, Rule("block", "bad.org", "/")], known).filter("page_id = 4").first()
    assert moved["verdict"] == "block" and judge_urls(table.limit(0), RULES).count() == 0


def test_curve_visits_neighbouring_cells_once(spark):
    for n, bits in ((2, 3), (3, 2), (4, 2)):
        cells = list(itertools.product(range(1 << bits), repeat=n))
        table = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(n)))
        index = hilbert_index([F.col(f"c{i}") for i in range(n)], bits)
        rows = sorted((r[-1], tuple(r[:-1])) for r in table.withColumn("at", index).collect())
        assert [at for at, _ in rows] == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(rows, rows[1:]))


def test_shards_have_equal_rows_and_files_narrow_ranges(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, "", "é", "same " * 9, f"t{i}"]), rng.choice(["a", "b", None]), rng.randrange(1000), i) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars int, shard int").repartition(7)
    got = assign_shards(docs, ["lang", "n_chars"]).collect()
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == {(i, len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {62, 63}
    few = assign_shards(docs.limit(3), ["lang", "n_chars"])
    assert few.count() == 3 and assign_shards(docs.limit(0), ["lang"]).count() == 0
    folder = fresh_dir(spark, "shards")
    write_shards(docs, ["lang", "n_chars"], folder)
    files = spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.min("n_chars").alias("low"), F.max("n_chars").alias("high")).collect()
    assert sum(r["low"] <= 500 <= r["high"] for r in files) <= len(files) / 2
