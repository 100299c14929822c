"""Language labels by held-out accuracy on made-up languages, and forward-backward against
a sum over all label sequences."""

import itertools
import random

import numpy as np

from georoute.llm.language import UNKNOWN, drop_unidentified, fit, forward_backward, identify_languages, predict

SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ein", "ung", "ö"], "cc": ["the", "ing", "wh", "ed"]}
SCHEMA = "doc_id bigint, text string, lang string, score string"


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n))


def made_up_documents(spark, n=400):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 90)), lang, "x") for i in range(n) for lang in [rng.choice("abc") * 2]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_forward_backward_equals_the_sum_over_all_sequences():
    rng = np.random.default_rng(0)
    scores, move = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    share, moves = np.zeros((4, 3)), np.zeros((3, 3))
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[t, 0, y] for t, y in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, y in enumerate(path):
            share[t, y] += weight
        for a, b in zip(path, path[1:]):
            moves[a, b] += weight
    padded = np.concatenate([scores, rng.normal(size=(2, 1, 3))])
    got, got_moves = forward_backward(padded, np.arange(6)[:, None] < 4, move, count_moves=True)
    assert np.allclose(got[:4, 0], share / total) and np.allclose(got_moves, moves / total)


def test_held_out_accuracy_and_switching_texts(spark):
    docs = made_up_documents(spark)
    rows = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    unseen = [r for r in rows if r["held_out"]]
    assert len(rows) == 400 and 50 < len(unseen) < 150
    assert sum(r["lang"] == r["lang_pred"] for r in unseen) / len(unseen) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)
    rng = random.Random(9)
    mixed = sentence(rng, "aa", 20) + " " + sentence(rng, "bb", 30)
    runs = predict(spark.createDataFrame([(1, mixed)], "doc_id bigint, text string"), fit(docs)).first()["runs"]
    assert [r["lang"] for r in runs] == ["aa", "bb"] and abs(runs[0]["words"] - 20) <= 2


def test_odd_texts_missing_labels_and_an_empty_table(spark):
    docs = made_up_documents(spark)
    odd = [(900, None), (901, ""), (902, "12 + 3 — …"), (903, "Ж"), (904, "katori " * 50_000), (904, "katori"), (None, "riri mumu")]
    table = docs.union(spark.createDataFrame([(i, t, None, None) for i, t in odd], SCHEMA))
    got = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(table).filter("doc_id is null or doc_id >= 900").collect()]
    labels = dict(got)
    assert len(got) == 7 and labels[904] == labels[None] == "aa" and labels[903] in SYLLABLES
    assert labels[900] == labels[901] == labels[902] == UNKNOWN
    assert {900, 901, 902}.isdisjoint(r["doc_id"] for r in drop_unidentified(table).collect())
    assert identify_languages(docs.limit(0)).count() == 0
    unlabelled = identify_languages(docs.drop("lang").selectExpr("*", "cast(null as string) lang"))
    assert {(r["lang_pred"], r["score"]) for r in unlabelled.collect()} == {(UNKNOWN, 0.0)}
