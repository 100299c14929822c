"""Benchmark matches against a window-by-window comparison of all texts."""

import hashlib
import random
import re

import pytest

from georoute.llm.decontamination import benchmark_matches, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(doc, items, size):
    own, hit, found = words(doc), set(), set()
    for name, text in items:
        item = words(text)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(name))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_matches_a_window_by_window_comparison(spark, block_bytes):
    rng = random.Random(11)
    vocabulary = ["a", "B", "ä", "c3", "D"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.randrange(30))) for i in range(40)] + [(90, None), (91, "?!"), (92, "rare word")]
    docs = [(i, text(rng.randrange(150))) for i in range(60)]
    docs += [(100 + i, text(20) + items[i][1] * 2 + text(5)) for i in range(30)]
    docs += [(200, None), (201, ""), (202, "a " * 40_000), (203, "A rare, WORD"), (203, "A rare, WORD")]
    got = benchmark_matches(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, hits string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), window=5, block_bytes=block_bytes)
    rows = [(r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in got.collect()]
    assert sorted(rows) == sorted((i, *brute_force(t, items, 5)) for i, t in docs)


def test_drops_contaminated_documents_only(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame(
        [(1, f"x {item} y", "k"), (2, "clean text", "k"), (3, f"{item} " + "z " * 400, "k"), (None, None, None)],
        "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert sorted(r["doc_id"] or 0 for r in drop_contaminated(docs, items).collect()) == [0, 2, 3]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert benchmark_matches(docs.limit(0), items).count() == 0
