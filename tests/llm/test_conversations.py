"""Conversation repair against a search over all edits, and its digests against the turns."""

import hashlib
import random
from functools import lru_cache

import pytest

from georoute.llm import conversations
from georoute.llm.conversations import repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, symbol string"
#: Made up for the test: texts that are whole, cut off, blank or without letters.
TEXTS = ["Yes.", "No?  ", "and then", "", " \n", "Yes", "é!", "?"]
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Every edit of every turn, by role put out last; ``turns`` are (initial, fault)."""
    @lru_cache(None)
    def rest(i, before):
        found = [(0, "")] if i == len(turns) and before in ("", "a") else []
        if i < len(turns):
            initial, fault = turns[i]
            cost, audit = rest(i + 1, before)
            found.append((cost + 2, "D" + audit))
            for role in FOLLOWING[before]:
                if fault in ("blank", "duplicate") or (role == "s" and initial != "s"):
                    continue
                cost, audit = rest(i + 1, role)
                edit = "K" if role == initial else "R"
                found.append((cost + (edit == "R") + 5 * (fault == "truncated"), edit + audit))
        return min(found, default=(10**9, ""))

    @lru_cache(None)
    def with_inserts(i, before, depth):
        found = [(0, "")] if i == len(turns) and before in ("", "a") else []
        if depth:
            for role in FOLLOWING[before].replace("s", ""):
                cost, audit = with_inserts(i, role, depth - 1)
                found.append((cost + 5, "I" + audit))
        if i < len(turns):
            initial, fault = turns[i]
            cost, audit = with_inserts(i + 1, before, 3)
            found.append((cost + 2, "D" + audit))
            for role in FOLLOWING[before]:
                if fault in ("blank", "duplicate") or (role == "s" and initial != "s"):
                    continue
                cost, audit = with_inserts(i + 1, role, 3)
                edit = "K" if role == initial else "R"
                found.append((cost + (edit == "R") + 5 * (fault == "truncated"), edit + audit))
        return min(found, default=(10**9, ""))

    return min(rest(0, ""), with_inserts(0, "", 3))


def fault_of(role, text, seen):
    visible = text.strip(" \t\n\v\f\r")
    if not visible:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def expected(turns):
    """The report of one conversation; turns are (turn, role, text) in order."""
    seen, marked = set(), []
    for _, role, text in turns:
        marked.append((role[:1], fault_of(role, text, seen)))
        seen.add((role, text))
    cost, audit = cheapest(tuple(marked))
    lines, at, before = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(at)[1:]
        if letter == "D":
            continue
        role = role if letter == "K" else "assistant" if before == "u" else "user"
        before = role[0]
        lines.append(f"{role}:{text}")
    numbers = {t for t, *_ in turns if t is not None}
    faults = [f for _, f in marked]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marked, marked[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def random_turns(rng, n):
    turns = [(rng.choice([None, *range(2 * n)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]),
              rng.choice([*TEXTS, f"{rng.random()}."])) for _ in range(n)]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("piece", [1, 2, 3, 50])
def test_pieces_chain_to_the_cheapest_edits(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(150):
        turns, seen, rows = random_turns(rng, rng.randrange(9)), set(), []
        for turn, role, text in turns:
            rows.append({"turn": turn, "role": role, "text": text, "fault": fault_of(role, text, seen)})
            seen.add((role, text))
        got = conversations._repair(iter(rows))
        assert tuple(got[c] for c in [f for f in conversations._REPORT.names if f != "conv_id"]) == expected(turns), turns


def test_reports_and_repaired_turns_of_a_table(spark):
    rng = random.Random(1)
    wanted = {i: random_turns(rng, rng.randrange(1, 12)) for i in range(60)} | {
        60: [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(200)]}
    rows = [(i, *turn, "clash") for i, turns in wanted.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    named = spark.createDataFrame([(i,) for i in [*wanted, 99, None]], "conv_id bigint")
    reports = repair_conversations(turns, named)
    got = {r[0]: tuple(r[1:]) for r in reports.collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: expected(t) for i, t in wanted.items()} | {99: nothing, None: nothing}
    repaired = {}
    for r in sorted(repaired_turns(turns, reports).collect(), key=lambda r: (r["conv_id"], r["place"])):
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for i in wanted:
        assert hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest() == got[i][-1]


def test_nulls_and_an_empty_table(spark):
    rows = [(None, None, None, None, None), (1, 0, None, "Yes.", None), (1, 0, None, "Yes.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert (got[None]["blank"], got[None]["audit"]) == (1, "D")
    assert (got[1]["duplicate"], got[1]["gaps"], got[1]["audit"]) == (1, 0, "DD")
    assert repair_conversations(turns.limit(0)).count() == 0
