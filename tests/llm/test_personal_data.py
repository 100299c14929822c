"""Personal data spans against the plain patterns. All addresses, numbers and secrets here are
made up for the test."""

import hashlib
import random
import re

import numpy as np

from georoute.llm.personal_data import estimate, find_personal_data, likely_spans, luhn, strict_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def some_texts(n):
    rng = random.Random(12)
    parts = ["a", "@", ".", "b.c", "1", "22", "255", "256", "0", "+", "-", " ", "(", ")", "é", "4539578763621486", "x@y.z", "+49 30 123456", "10.0.0.1"]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(n)]


def test_strict_spans_equal_the_plain_patterns():
    for text in [*some_texts(4000), "a@b.c@d.e", " @b.c@d.e", "1.2.3.4.5.6.7.8"]:
        assert strict_spans(text) == plain_spans(text), text


def test_very_long_runs_end_in_time():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000, "+1 " * 100_000, "a@" * 150_000, "(" * 300_000):
        strict_spans(text)


def test_secrets_are_reported_to_their_end(spark):
    values = ["eyJ0eXAi." + "aB3_" * 150, "k7-jane@mail.example/Zq81x", "Rt5#10.20.30.40#mW9"]
    texts = [f"login password={value} end" for value in values]
    for text, value in zip(texts, values):
        assert [s[:3] for s in likely_spans(text, strict_spans(text))] == [("secret", 15, 15 + len(value))]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts * 10)], "doc_id bigint, text string")
    for r in find_personal_data(docs).collect():
        assert f"secret:15:{15 + len(values[r['doc_id'] % 3])}" in r["spans"].split(",")


def test_check_digits_tell_card_numbers_from_others(spark):
    rng = random.Random(7)
    numbers = [str(rng.randrange(10**15, 10**16)) for _ in range(600)]
    # A card number twice in a row is one run of 32 digits to the strict pattern.
    texts = [f"card {n} {n} it" if luhn(n) else f"so {n} it" for n in numbers]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert found == {i: "number:5:21,number:22:38" if luhn(n) else "" for i, n in enumerate(numbers)}


def test_unreliable_labelers_lose_weight():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    noisy = lambda right: np.where(rng.random(len(truth)) < right, truth, ~truth)
    votes, counts = np.unique(["".join("ny"[int(v)] for v in row) for row in zip(noisy(0.95), noisy(0.9), noisy(0.85), noisy(0.5))], return_counts=True)
    chance = dict(zip(votes, estimate(list(votes), counts.astype(float))))
    assert chance["yyyn"] > 0.9 and chance["nnny"] < 0.1 and abs(chance["yynn"] - chance["yyny"]) < 0.1


def test_spans_of_documents(spark):
    secret = 'login password=53a1ccd0b1a92ebcb6 and token = "0641917ea4e9feb9cda8" end'
    texts = [None, "", "é mail a.b@c.example, 10.1.2.3", secret, *[secret] * 20, *some_texts(60), "word " * 50_000 + "x@y.example"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, likely int").repartition(3)
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_spans(texts[r["doc_id"]] or "")
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in base)
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(b[0] == k for b in base) for k in PLAIN]
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest() and r["spans"].startswith(joined)
    assert next(r for r in rows if r["doc_id"] == 3)["spans"] == f"secret:15:33,secret:{secret.index('0641')}:{secret.index('0641') + 20}"
    assert find_personal_data(docs.limit(0)).count() == 0
