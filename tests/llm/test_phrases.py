"""Phrases against counts of every n-gram in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from georoute.llm.phrases import collocations, count_pairs, count_windows, score_phrases

SCHEMA = "doc_id bigint, text string, lang string, n string, words int"


def expected(rows, min_count, top):
    f = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            f[lang or "und"][()] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    f[lang or "und"][tuple(words[i:i + size])] += 1
    out = set()
    for lang, found in f.items():
        n, scored = found[()], []
        frequent = [p for p, a in found.items() if len(p) > 1 and a >= min_count]
        inside = Counter()
        for p in frequent:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], found[p])
        for p in frequent:
            a = found[p]
            score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if inside[p] < a:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize(("bits", "min_count", "top"), [(64, 3, 10_000), (1 << 20, 3, 10_000), (1 << 20, 12, 15)])
def test_matches_counts_of_all_n_grams(spark, bits, min_count, top):
    rng = random.Random(4)
    chunks = ["New York", "new  york city", "a", "b c", "É", "é", "|", "x.y", "of the", "\t", "in spite of the rain", ", ", "\n", "-"]
    rows = [(" ".join(rng.choices(chunks, k=rng.randrange(40))), rng.choice(["en", "fr", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "de"), ("a b " * 3000, "fr"), ("same words here", None)] + [("same words here", "und")] * 4
    docs = spark.createDataFrame([(i, t, lang, "clash", 0) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = collocations(docs, min_count, top, bits).collect()
    want = expected(rows, min_count, top)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_scores_of_very_large_counts_are_exact(spark):
    a, n, left, right = 9_999_999_999_937, 999_999_999_999_989, 10_000_000_000_051, 9_999_999_999_971
    counts = spark.createDataFrame(
        [("en", [], n), ("en", [1], left), ("en", [2], right), ("en", [1, 2], a)], "lang string, words array<bigint>, f bigint")
    assert score_phrases(counts).first()["score"] == 1000 * a * n // (left * right)


def test_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_memory_does_not_follow_the_size_of_a_batch():
    rng = random.Random(4)
    texts = [" ".join(f"{rng.randrange(5_000)}" for _ in range(500)) for _ in range(4_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    everything = np.full(1, -1, np.int64).view(np.uint64)
    for count in (count_pairs, lambda batches: count_windows(batches, everything)):
        tracemalloc.start()
        assert sum(sum(part.column("n").to_pylist()) for part in count(iter([batch]))) >= 499 * len(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 150 << 20
