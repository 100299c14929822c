"""Repair of the turn order of conversations.

A sound conversation is an optional system turn followed by pairs of user and assistant
turns. Wagner-Fischer tables align the turns with that alternating role string at each length
that can still win: a table is filled only inside the diagonals (Ukkonen's band) that the best
cost so far leaves open. Of equally cheap alignments the backtraced edits that come first in
ASCII order win.

Long conversations are aligned in pieces of ``PIECE`` turns, once for each role that may have
gone before, and the pieces are chained by their last roles. Edits end each piece with one of
its own turns, so the chained result is the one that a single table would give. A task reads
its conversations in order and holds one piece, the edits so far and a digest for each possible
last role, however long a conversation is. All turns of one conversation pass through one
task, because the digest of a text can only be taken in order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns aligned in one table.
PIECE = 32
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: Roles that may follow each role; '' stands for the start of a conversation.
_FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
_ORDER = ["turn", "role", "text"]
_NUMBERS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORT = pa.schema([(c, pa.int64()) for c in _NUMBERS] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
_NON_SPACE = r"[^\x20\x09-\x0D]"


def _target(first: str, length: int) -> str:
    """The alternating role string of one length that begins with ``first``."""
    tail = "au" if first == "u" else "ua"
    return (first + tail * length)[:length]


def _align(turns: str, target: str, limit: float, last: bool) -> tuple[float, str]:
    """The least cost of turning ``turns`` into ``target``, if at most ``limit``, and the first
    edits in ASCII order that reach it. Turns are role initials, in capitals when the text is
    cut off; '-' must go. Only the ``last`` piece may end with an inserted turn."""
    n, m = len(turns), len(target)

    def gap(d: int) -> int:
        return INSERT * d if d > 0 else -DELETE * d

    band = [d for d in range(m, -n - 1, -1) if gap(d) + gap(m - n - d) <= limit]
    table = [[math.inf] * (m + 2) for _ in range(n + 2)]

    def edits(i: int, j: int) -> Iterator[tuple[float, str, int, int]]:
        if i < n:
            yield DELETE + table[i + 1][j], "D", i + 1, j
        if j < m and target[j] != "s" and (i < n or last):
            yield INSERT + table[i][j + 1], "I", i, j + 1
        if i < n and j < m and turns[i] != "-":
            extra = TRUNCATED if turns[i].isupper() else 0
            if turns[i].lower() == target[j]:
                yield extra + table[i + 1][j + 1], "K", i + 1, j + 1
            elif target[j] != "s":
                yield extra + REROLE + table[i + 1][j + 1], "R", i + 1, j + 1

    table[n][m] = 0
    for i in range(n, -1, -1):
        for d in band:
            if 0 <= i + d <= m and (i, i + d) != (n, m):
                table[i][i + d] = min((e[0] for e in edits(i, i + d)), default=math.inf)
    if table[0][0] > limit or table[0][0] == math.inf:
        return math.inf, ""
    audit, i, j = "", 0, 0
    while (i, j) != (n, m):
        _, letter, i, j = min(edits(i, j), key=itemgetter(0, 1))
        audit += letter
    return table[0][0], audit


@lru_cache(1 << 16)
def alignments(turns: str, before: str, last: bool) -> dict[str, tuple[float, str]]:
    """For each role that a repaired piece can end with, the least cost and its edits.
    ``before`` is the role that the earlier pieces end with, and the end of an empty piece."""
    n = len(turns)
    best = {before: (DELETE * n, "D" * n)}
    lengths = sorted((INSERT * (m - n) if m > n else DELETE * (n - m), m) for m in range(1, 2 * n + 3))
    for first in _FOLLOWING[before]:
        if first == "s" and "s" not in turns.lower():
            continue
        for least, length in lengths:
            target = _target(first, length)
            incumbent = best.get(target[-1], (math.inf, ""))
            if least <= incumbent[0]:
                found = _align(turns, target, incumbent[0], last)
                if found[0] < math.inf:
                    best[target[-1]] = min(incumbent, found)
    return best


class Path(NamedTuple):
    """The cheapest repair that ends with one role. ``rank`` orders the paths by their edits;
    ``edits`` links each piece's edits to those before."""

    cost: float
    rank: int
    edits: tuple | None
    digest: object


def _write(digest, before: str, audit: str, turns: list[dict]) -> object:
    """The digest after the repaired turns of one piece."""
    digest, at = digest.copy(), iter(turns)
    for letter in audit:
        turn = {"text": ""} if letter == "I" else next(at)
        if letter == "D":
            continue
        role = turn["role"] if letter == "K" else "assistant" if before == "u" else "user"
        digest.update(f"{chr(10) if before else ''}{role}:{turn['text']}".encode())
        before = role[0]
    return digest


def _extend(paths: dict[str, Path], turns: list[dict], last: bool) -> dict[str, Path]:
    symbols = "".join(t["symbol"] for t in turns)
    best: dict[str, tuple] = {}
    for before, path in paths.items():
        for end, (cost, audit) in alignments(symbols, before, last).items():
            found = (path.cost + cost, path.rank, audit, before)
            best[end] = min(best.get(end, found), found)
    order = {end: i for i, end in enumerate(sorted(best, key=lambda e: best[e][1:3]))}
    return {end: Path(cost, order[end], (paths[before].edits, audit),
                      _write(paths[before].digest, before, audit, turns))
            for end, (cost, _, audit, before) in best.items()}


def _repair(turns: Iterator[dict]) -> dict:
    """The report of one conversation, from its turns in order."""
    paths = {"": Path(0, 0, None, hashlib.sha256())}
    counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    piece, illegal, initial = [], 0, None
    least = latest = None
    distinct = 0
    for turn in turns:
        if turn["fault"]:
            counts[turn["fault"]] += 1
        own = turn["role"][:1]
        illegal += initial is not None and initial + own not in ("su", "ua", "au")
        initial = own
        if turn["turn"] is not None and turn["turn"] != latest:
            least, latest = turn["turn"] if least is None else least, turn["turn"]
            distinct += 1
        if len(piece) == PIECE:
            paths, piece = _extend(paths, piece, last=False), []
        turn["symbol"] = _symbol(own, turn["fault"])
        piece.append(turn)
    paths = _extend(paths, piece, last=True)
    path = min((paths[end] for end in ("", "a") if end in paths), key=itemgetter(0, 1))
    audit, edits = [], path.edits
    while edits:
        edits, part = edits
        audit.append(part)
    return counts | {
        "gaps": latest - least + 1 - distinct if distinct else 0, "illegal": illegal,
        "cost": path.cost, "audit": "".join(reversed(audit)), "repaired_sha256": path.digest.hexdigest()}


def _symbol(initial: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    known = initial if initial in ("s", "u", "a") else "o"
    return known.upper() if fault == "truncated" else known


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(0, batch.num_rows, 1000):
            yield from batch.slice(row, 1000).to_pylist()


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)


def _fault() -> Column:
    """The first fault of a turn: no visible text, said before, or not ended."""
    return (F.when(~F.col("text").rlike(_NON_SPACE), "blank")
            .when(F.col("seen") > 1, "duplicate")
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One report per ``conv_id`` of the turns ``conv_id, turn, role, text``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns
    with that first fault, ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` holds the cheapest edits in order (Keep, Rerole, Delete, Insert), ``cost`` their
    cost and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    Turns are read by number, those without one first; of equal numbers by role, then text.
    A null role or text is one space. Repeated turns count as duplicates, turns without a
    ``conv_id`` as one conversation. ``conversations`` may name more ``conv_id``s: those
    without turns get zeros and empty results. Other columns are ignored.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = (
        turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), _filled("role"), _filled("text"))
        .repartition("conv_id")
        .withColumn("seen", F.row_number().over(same))
        .select("conv_id", *_ORDER, "seen", _fault().alias("fault"))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = []
        for conv_id, own in groupby(_turns(batches), itemgetter("conv_id")):
            reports.append({"conv_id": conv_id} | _repair(own))
            if len(reports) == 1000:
                yield pa.RecordBatch.from_pylist(reports, _REPORT)
                reports = []
        if reports:
            yield pa.RecordBatch.from_pylist(reports, _REPORT)

    found = ordered.mapInArrow(
        repair, ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in _REPORT))
    if conversations is None:
        return found
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = conversations.select(F.col("conv_id").alias("named")).distinct()
    return every.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"),
        *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]))


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations, ``conv_id, place, role, text, edit``, from the turns and the
    reports that ``repair_conversations`` gave for them. ``place`` counts from 1."""
    numbered = turns.select("conv_id", F.col("turn").cast("bigint"), _filled("role"), _filled("text")).select(
        F.col("conv_id").alias("own"), F.col("role").alias("said_by"), "text",
        F.row_number().over(Window.partitionBy("conv_id").orderBy(
            F.col("turn").asc_nulls_first(), "role", "text")).alias("n"))
    so_far = Window.partitionBy("conv_id").orderBy("pos")
    edits = (
        reports.select("conv_id", F.posexplode(F.split("audit", "")).alias("pos", "edit"))
        .filter("edit <> ''")
        .select("conv_id", "edit",
                F.sum(F.when(F.col("edit") == "I", 0).otherwise(1)).over(so_far).alias("taken"),
                F.sum(F.when(F.col("edit") == "D", 0).otherwise(1)).over(so_far).alias("place"))
        .filter("edit <> 'D'"))
    joined = edits.join(
        numbered, F.col("own").eqNullSafe(F.col("conv_id")) & (F.col("n") == F.col("taken")) & (F.col("edit") != "I"), "left")
    led = F.max(((F.col("place") == 1) & (F.col("edit") == "K") & F.col("said_by").startswith("s")).cast("int")).over(
        Window.partitionBy("conv_id"))
    return joined.withColumn("led", led).select(
        "conv_id", "place",
        F.when(F.col("edit") == "K", F.col("said_by"))
        .when((F.col("place") - F.col("led")) % 2 == 1, "user").otherwise("assistant").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
