"""Exact duplicates against a dictionary of the whole texts."""

import hashlib
import random

import pytest

from georoute.llm.exact_dedup import Trie, drop_exact_copies, entries, exact_duplicates, merge_equal

SCHEMA = "doc_id bigint, text string, owner string, copies int"


@pytest.mark.parametrize("limit", [1 << 20, 40, 1])
def test_trie_merges_equal_keys_with_and_without_spilling(limit):
    rng = random.Random(3)
    rows = [(bytes(rng.choices(b"ab", k=rng.randrange(12))), i, 1) for i in range(600)]
    want = {}
    for key, i, _ in rows:
        owner, n = want.get(key, (i, 0))
        want[key] = min(owner, i), n + 1
    got = list(merge_equal(iter(rows), min, limit))
    assert len(got) == len(want)
    assert {k: (o, n) for k, o, n in got} == want


def test_texts_that_begin_alike_are_held_once():
    header = b"the same first lines " * 500
    trie = Trie(min)
    for i in range(200):
        trie.insert(header + str(i).encode(), i, 1)
    assert trie.held < len(header) + 200 * 3
    assert list(entries(trie.root)) == sorted((header + str(i).encode(), i, 1) for i in range(200))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_matches_a_dictionary_of_texts(spark, keep):
    rng = random.Random(5)
    texts = ["", None, "Abc É", "aBC É", "abc é", "x" * 300_000, "X" * 300_000, " a", "a"]
    rows = [(i, rng.choice(texts), "o", i) for i in range(150)]
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = set()
    for t, ids in groups.items():
        best = max(ids) if keep == "largest" else min(ids)
        want |= {(i, best, len(ids), i == best, hashlib.sha256(t).hexdigest()) for i in ids}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = exact_duplicates(docs, keep, trie_bytes=400_000).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    kept = drop_exact_copies(docs, keep)
    assert {r["doc_id"] for r in kept.collect()} == {k for _, k, *_ in want}
    assert set(kept.columns) == set(docs.columns)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(1, "a", None, 0), (1, "a", None, 0), (None, "a", None, 0), (None, "b", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
