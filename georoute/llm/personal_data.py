"""Personal data in texts: strict patterns, and more spans learned from weak labelers.

Addresses, card numbers and phone numbers that pass their checks are always reported. Other
likely spans (values of secrets, numbers that may be phone or account numbers) are put to
four labelers: a stricter pattern, a gazetteer, the words before the span and the variety of
its characters. Each may vote yes or no or abstain. Expectation-maximisation over the vote
counts of the whole corpus estimates how reliable each labeler is, and its probabilities
train the classifier of a span's shape that decides which spans are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone", "secret", "number"]
#: Characters before a span that the context labeler reads.
CONTEXT = 32
#: Least probability of an added span.
CERTAIN = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number run is only tried from its first digit: later starts fail as it does.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SECRET = re.compile(r"(?i)\b(password|passwd|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key)[ \t]{0,3}[=:][ \t]{0,3}[\"']?([^\s\"']{6,}+)")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_GROUPED = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
#: Words that name a secret for sure, and words before personal and impersonal numbers.
_SURE = {"password", "passwd", "pwd", "passphrase"}
_FOR = re.compile(r"(?i)\b(phone|tel|telephone|mobile|call|fax|ssn|card|account|iban|login|user|credentials?)\b")
_AGAINST = re.compile(r"(?i)\b(isbn|issn|version|page|figure|total|order|invoice|example|placeholder|size)\b")
#: First three digits of service numbers that belong to no person.
_SERVICE = {"800", "888", "877", "866", "855", "844", "833", "900"}


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) in code points, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def likely_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str, str]]:
    """Kind, start, end, votes and shape of secrets, and of numbers that the strict patterns
    leave out. A vote is ``y``, ``n`` or ``-``."""
    found = []
    vote = lambda yes, no: "y" if yes else "n" if no else "-"
    for m in _SECRET.finditer(text):
        found.append(("secret", *m.span(2), m[1].lower() in _SURE, False))
    for m in _NUMBER.finditer(text):
        found.append(("number", *m.span(), False, re.sub("[^0-9]", "", m[0])[:3] in _SERVICE))
    out = []
    for kind, start, end, listed, excluded in found:
        # A secret is kept whole whatever lies in it. As it may be refused later, numbers beside
        # a strict span in it stay candidates too.
        overlaps = any(start < e and s < end for _, s, e in taken)
        if overlaps and kind != "secret":
            continue
        span, before = text[start:end], text[max(0, start - CONTEXT):start]
        digits, variety = sum(c.isdigit() for c in span), len(set(span))
        # Numbers as long as a card's have a check digit. Two cards side by side are no strict span.
        checked = luhn(re.sub("[^0-9]", "", span)) if kind == "number" and digits >= 13 else None
        strict = len(span) >= 12 and 0 < digits < len(span) if kind == "secret" else checked or bool(_GROUPED.fullmatch(span))
        votes = (vote(strict, len(span) < 8 or checked is False) + vote(listed, excluded) + vote(_FOR.search(before), _AGAINST.search(before))
                 + vote(kind == "secret" and variety >= 6, variety <= 3))
        shape = f"{min(len(span) // 4, 9)}{digits * 4 // len(span)}{min(variety // 3, 4)}{int(not span.isalnum())}{vote(checked, checked is False)}"
        out.append((kind, start, end, votes, shape))
        if not overlaps:
            taken = [*taken, (kind, start, end)]
    return out


def estimate(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks personal data. Labelers are taken to err
    independently; their rates of each vote for true and false spans are estimated together
    with the probabilities."""
    cast = np.array([["-ny".index(v) for v in row] for row in votes])
    true = np.clip(0.5 + 0.2 * ((cast == 2).sum(1) - (cast == 1).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        belief = np.stack([1 - true, true]) * counts
        log = np.log(belief.sum(1) + 1)[:, None] + np.zeros(len(votes))
        for labeler in cast.T:
            rates = np.stack([np.bincount(labeler, b, 3) for b in belief]) + 1
            log += np.log(rates / rates.sum(1, keepdims=True))[:, labeler]
        true = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return true


def classify(shapes: list[str], weights: np.ndarray, targets: np.ndarray, steps: int = 300) -> np.ndarray:
    """The probability of each shape by logistic regression on its characters."""
    names = sorted({(i, c) for s in shapes for i, c in enumerate(s)})
    x = np.array([[s[i] == c for i, c in names] for s in shapes], float)
    w, b, share = np.zeros(len(names)), 0.0, weights / weights.sum()
    for _ in range(steps):
        miss = share * (targets - 1 / (1 + np.exp(-(x @ w + b))))
        w += 2 * (x.T @ miss - 1e-4 * w)
        b += 2 * miss.sum()
    return 1 / (1 + np.exp(-(x @ w + b)))


def accepted_shapes(patterns: list[tuple[str, str, str, int]]) -> list[str]:
    """Of rows of kind, votes, shape and count, the kinds with shapes that are personal data."""
    out = []
    for kind in sorted({k for k, *_ in patterns}):
        own = sorted(p[1:] for p in patterns if p[0] == kind)
        counts = np.array([n for *_, n in own], float)
        chance = classify([s for _, s, _ in own], counts, estimate([v for v, *_ in own], counts))
        out += sorted({f"{kind}{s}" for (_, s, _), p in zip(own, chance) if p >= CERTAIN})
    return out


_SPAN = "struct<kind: string, start: bigint, end: bigint"


def _scan(docs: DataFrame) -> DataFrame:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    voted = pa.struct([*span, ("votes", pa.string()), ("shape", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            base, likely = [], []
            for text in rows.column("text"):
                text = text.as_py() or ""
                own = strict_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                likely.append([dict(zip(("kind", "start", "end", "votes", "shape"), s)) for s in likely_spans(text, own)])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(likely, pa.list_(voted))],
                                             ["doc_id", "base", "likely"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, base array<{_SPAN}>>, likely array<{_SPAN}, votes: string, shape: string>>")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` of every whole text.

    ``spans`` lists ``kind:start:end`` in code points, by kind and start, joined by commas;
    ``base_sha256`` is the digest of the strict ones alone. Null and empty texts have none.
    Repeated rows are each reported; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _scan(docs).checkpoint()
    patterns = (found.select(F.explode("likely").alias("s")).groupBy("s.kind", "s.votes", "s.shape").count().collect())
    accepted = F.array(*map(F.lit, accepted_shapes([tuple(r) for r in patterns]))).cast("array<string>")
    added = F.filter("likely", lambda s: F.array_contains(accepted, F.concat(s["kind"], s["shape"])))
    # Spans stand by kind in the order of KINDS; secrets precede numbers in the scan.
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    base, more = joined(F.col("base")), joined(added)
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:4]), F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(more, F.lit(""))).alias("spans"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
