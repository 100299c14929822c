"""Benchmark decontamination with suffix arrays of the training texts.

Every task cuts its documents into shards, sorts all suffixes of a shard's words into a
suffix array, and binary-searches every window of the test items in it. The range found
lists every place where the window stands, so the documents' hit words, the longest
verbatim match and the items found come from one search. Documents are never shuffled;
test items are broadcast in blocks of bounded size, one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.llm.rows import named, without
from georoute.llm.words import ALPHANUMERIC, hash_words, row_slices
from georoute.session import ensure_checkpoint_dir

#: Consecutive item words that count as a verbatim match.
WINDOW = 13
#: A document is contaminated when at least this share (1 in 20) of its words is hit.
HIT_SHARE = 20
#: Text bytes in one suffix array, and test-item bytes broadcast at once.
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_FOUND = "hits array<struct<start: bigint, end: bigint>>, items array<string>"


class Windows(NamedTuple):
    """Distinct windows of one length: row m of ``words`` stands in the items
    ``items[first[m]:first[m + 1]]``."""

    words: np.ndarray
    first: np.ndarray
    items: np.ndarray


def item_windows(names: list[str], texts: list[str | None], size: int) -> list[Windows]:
    """The windows of all items by length; an item shorter than ``size`` is one window."""
    words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i in range(len(names)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        if len(own):
            n = min(size, len(own))
            by_length.setdefault(n, []).append((np.lib.stride_tricks.sliding_window_view(own, n), i))
    out = []
    for parts in by_length.values():
        rows = np.concatenate([w for w, _ in parts])
        owner = np.repeat([i for _, i in parts], [len(w) for w, _ in parts])
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.reshape(-1), owner], 1), axis=0)
        first = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
        out.append(Windows(distinct, first, pairs[:, 1]))
    return out


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in order of their first ``depth`` words at least.
    Ranks of 1, 2, 4, ... words are sorted until they tell all suffixes apart or span the
    depth."""
    rank, span = words.astype(np.int64), 1
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        fresh = np.r_[True, ordered[1:] != ordered[:-1]]
        if span >= depth or fresh.all():
            return order
        rank = np.empty(len(words), np.int64)
        rank[order] = np.cumsum(fresh)
        following = np.zeros(len(words), np.int64)
        following[:-span] = rank[span:]
        rank = rank * (len(words) + 1) + following
        span *= 2


def search(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each row of ``wanted``, how many suffixes begin with smaller words; with
    ``after``, smaller or the same words. ``text`` is padded past its last suffix."""
    rows, span = np.arange(len(wanted)), np.arange(wanted.shape[1])
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    while (low < high).any():
        middle = (low + high) // 2
        found = text[order[np.minimum(middle, len(order) - 1)][:, None] + span]
        differs = found != wanted
        at = differs.argmax(1)
        below = np.where(differs[rows, at], found[rows, at] < wanted[rows, at], after)
        open_ = low < high
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each run, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def shard_matches(shard: pa.RecordBatch, windows: list[Windows], names: list[str],
                  size: int) -> pa.RecordBatch:
    """Each document's id, word count, hit word spans and found items, joined to what
    earlier passes found."""
    words = hash_words(shard.column("text"), ALPHANUMERIC)
    n_docs, counts = shard.num_rows, np.diff(words.first)
    known, ids = np.unique(words.hashes, return_inverse=True)
    # Ids start at 1; a 0 ends each document, so no window matches across two.
    begin = words.first[:-1] + np.arange(n_docs)
    text = np.zeros(len(ids) + n_docs + size, np.int64)
    text[_runs(begin, counts)] = ids + 1
    change = np.zeros(len(text) + 1, np.int64)
    pairs = np.empty((0, 2), np.int64)
    order = suffix_array(text[: len(ids) + n_docs], size) if len(ids) else None
    for w in windows if len(ids) else []:
        at = np.minimum(np.searchsorted(known, w.words), len(known) - 1)
        rows = np.flatnonzero((known[at] == w.words).all(1))
        if not len(rows):
            continue
        low = search(text, order, at[rows] + 1, after=False)
        high = search(text, order, at[rows] + 1, after=True)
        places = order[_runs(low, high - low)]
        np.add.at(change, places, 1)
        np.add.at(change, places + w.words.shape[1], -1)
        docs = np.searchsorted(begin, places, "right") - 1
        found = np.unique(np.stack([docs, np.repeat(rows, high - low)], 1), axis=0)
        n_items = w.first[found[:, 1] + 1] - w.first[found[:, 1]]
        own = np.stack([np.repeat(found[:, 0], n_items), w.items[_runs(w.first[found[:, 1]], n_items)]], 1)
        pairs = np.unique(np.concatenate([pairs, own]), axis=0)
    earlier = shard.column("hits").to_pylist() if "hits" in shard.schema.names else None
    for i, spans in enumerate(earlier or []):
        for s in spans:
            change[begin[i] + s["start"]] += 1
            change[begin[i] + s["end"]] -= 1
    covered = np.r_[0, np.cumsum(change[:-1]) > 0, 0].astype(np.int8)
    edges = np.diff(covered)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(begin, starts, "right") - 1
    hits: dict[int, list[dict[str, int]]] = {}
    for d, s, e in zip(owner.tolist(), (starts - begin[owner]).tolist(), (ends - begin[owner]).tolist(), strict=True):
        hits.setdefault(d, []).append({"start": s, "end": e})
    items: dict[int, set[str]] = {}
    for d, i in pairs.tolist():
        items.setdefault(d, set()).add(names[i])
    if earlier is not None:
        for i, found_before in enumerate(shard.column("items").to_pylist()):
            items.setdefault(i, set()).update(found_before)
    return pa.RecordBatch.from_pydict({
        "doc_id": shard.column("doc_id"), "text": shard.column("text"), "n_words": pa.array(counts, pa.int64()),
        "hits": pa.array([hits.get(i, []) for i in range(n_docs)], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "items": pa.array([sorted(items.get(i, ())) for i in range(n_docs)], pa.list_(pa.string())),
    })


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, longest_match, items, hits,
    items_sha256, contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.
    ``hits`` are the word spans inside a window of ``window`` item words, ``longest_match``
    the longest of them. Null texts have no words; items without a word match nothing;
    items with the same or no id count once by their id as text ('' for null). Repeated
    documents are judged one by one. Other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = docs.select("doc_id", "text")
    id_type = found.schema["doc_id"].dataType.simpleString()
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        names = [r["item_id"] for r in rows]
        sent = docs.sparkSession.sparkContext.broadcast(
            (item_windows(names, [r["text"] for r in rows], window), names))
        last = b == blocks - 1

        def match(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            windows, names = sent.value
            for shard in row_slices(batches, "text", SHARD_BYTES):
                out = shard_matches(shard, windows, names, window)
                yield out.drop_columns(["text"]) if last else out

        text = "" if last else "text string, "
        found = found.mapInArrow(match, f"doc_id {id_type}, {text}n_words bigint, {_FOUND}")
        if not last:
            ensure_checkpoint_dir(docs.sparkSession)
            found = found.checkpoint()
    lengths = F.transform("hits", lambda s: s["end"] - s["start"])
    n_hit = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max(lengths), F.lit(0)).alias("longest_match"), "items", "hits",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Rows without an id
    cannot be named by the result and stay."""
    marked = benchmark_matches(named(docs), benchmark).filter("contaminated")
    return without(docs, marked.select("doc_id.*"))


def match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches of the ``benchmark`` items in all ``documents``."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                             spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
