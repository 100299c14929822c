"""Repeated passages against a dictionary of all windows."""

import random

import pytest

from georoute.llm import repeats
from georoute.llm.repeats import WINDOW, strip_repeats

SCHEMA = "doc_id bigint, text string, digest string, id int"


def expected(rows):
    """Kept words of the distinct documents, in order of their ids."""
    seen, gone = set(), {}
    for doc_id, text in rows:
        words = (text or "").split()
        gone[doc_id] = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone[doc_id] |= set(range(i, i + WINDOW))
            seen.add(window)
    return {d: (len((t or "").split()), len(gone[d]),
                " ".join(w for i, w in enumerate((t or "").split()) if i not in gone[d])) for d, t in rows}


def sample(rng):
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(15, 70))) for _ in range(6)]
    texts = ["", None, "a", "a " * 200, "B " * 19, " ".join(["é\t", "x\n"] * 40)]
    for _ in range(80):
        texts.append("  ".join(rng.choice([*passages, " ".join(rng.choices("abcXYZ", k=rng.randrange(30)))])
                               for _ in range(rng.randrange(1, 6))))
    return [(i * 3 - 50, t) for i, t in enumerate(rng.sample(texts, len(texts)))]


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_matches_a_dictionary_of_windows(spark, bits):
    rows = sample(random.Random(bits))
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in strip_repeats(docs, bits).collect()}
    assert got == expected(rows)


def test_small_slices_and_frequent_runs_give_the_same(spark, monkeypatch):
    """The steps in this process, with slices of a few texts and most runs barred."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(repeats, "SLICE_BYTES", 500)
    rows = sample(random.Random(9))
    table = pa.table({"id": [r[0] for r in rows], "digest": [0] * len(rows), "text": [r[1] for r in rows]})
    counts = {}
    for b in repeats.count_minimisers(iter(table.to_batches())):
        for key, n in zip(b.column("key").to_pylist(), b.column("n").to_pylist(), strict=True):
            counts[key] = counts.get(key, 0) + n
    barred = np.sort(np.array([k for k, n in counts.items() if n > 3], np.int64).view(np.uint64))
    assert len(barred)
    everything = np.full(1, (1 << 64) - 1, np.uint64)
    packed = pa.Table.from_batches(repeats.pack_windows(iter(table.to_batches()), everything, barred)).sort_by("bucket")
    gone = {r[0]: set() for r in rows}
    for b in repeats.sort_buckets(iter(packed.to_batches(max_chunksize=5))):
        for r in b.to_pylist():
            gone[r["id"]] |= set(range(r["start"], r["end"]))
    assert {i: len(g) for i, g in gone.items()} == {i: n for i, (_, n, _) in expected(rows).items()}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame(
        [(1, text, None, 0), (1, text, None, 0), (2, text, None, 0), (3, f"x {text}", None, 0)], SCHEMA)
    got = sorted((r["doc_id"], r["n_removed"]) for r in strip_repeats(docs).collect())
    assert got == [(1, 0), (1, 0), (2, 25), (3, 25)]
    nameless = docs.union(spark.createDataFrame([(None, text, None, 0)], SCHEMA))
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in strip_repeats(nameless).collect())
    assert got == [(0, 0), (1, 25), (1, 25), (2, 25), (3, 25)]
    assert strip_repeats(docs.limit(0)).count() == 0
