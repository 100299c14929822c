"""Near-duplicate groups against a comparison of all pairs, and components against a walk."""

import random

import pytest

from georoute.llm.components import connected_components
from georoute.llm.jaccard_join import drop_near_copies, near_duplicates


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in ((a, b) for a, b in links if a != b):
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingle_set(text, n):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split(" ")
    words = [w for part in words for w in part.split("\n") if w]
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(components(nodes, links).items())


@pytest.mark.parametrize("ngram, percent", [(4, 85), (2, 60)])
def test_matches_a_comparison_of_all_pairs(spark, ngram, percent):
    rng = random.Random(7)
    shared = [f"s{i}" for i in range(30)]
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 16)):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(9)}"
            texts.append(rng.choice([" ", "\n", "  "]).join(own + shared * (rng.random() < 0.4)))
    texts += [None, "", " ", "a b", "A b", "a b c", "z " * 20_000, "Z " * 19_000, texts[0], texts[0].upper()]
    docs = [(i, t) for i, t in enumerate(texts)]
    sets = {i: shingle_set(t, ngram) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, set_id string").repartition(4)
    got = near_duplicates(table, ngram, percent)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == [
        (i, len(sets[i]), want[i]) for i in sorted(sets)]
    assert sorted(r["doc_id"] for r in drop_near_copies(table, ngram, percent).collect()) == sorted(set(want.values()))


def test_missing_ids_repeated_rows_and_an_empty_table(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "A b c d e f"), (None, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(3, 2, 3), (5, 2, 3), (5, 2, 3), (None, 0, None), (None, 2, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
