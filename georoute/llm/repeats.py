"""Passages that repeat across and within documents, found in super-k-mers.

Every 20 consecutive words are a window. Its minimiser is the least hash of any 5 consecutive
words in it. Consecutive windows mostly share their minimiser, so they travel as one packed
string to the bucket of that minimiser, where equal windows meet and sorting tells the first
of them from the repeats.

Three things keep the traffic small and even. Windows whose minimiser stands only once in the
corpus cannot repeat and stay at home. Each slice of documents sorts its own windows first and
sends one of those that are equal. Very frequent runs of words, such as a footer line, are no
minimisers: windows around them go by their next one, and windows made of nothing else by their
own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.llm.key_filter import MAX_BITS, key_filter, may_hold
from georoute.llm.words import NON_SPACE, hash_spans, row_slices, run_hashes, text_bytes, word_spans
from georoute.session import ensure_checkpoint_dir

#: Words in a window, and in the runs whose least hash is its minimiser.
WINDOW = 20
RUN = 5
#: Text bytes that one task sorts at a time.
SLICE_BYTES = 8 << 20
#: A run is too frequent to be a minimiser beyond this many places, and beyond one in
#: 2**HOT_SHARE of all: at most 2**HOT_SHARE runs, which every task can hold.
HOT_RUNS = 1000
HOT_SHARE = 20
#: The id that stands for none; such documents come first.
_NO_ID = -(1 << 63)
_NONE = np.uint64((1 << 64) - 1)
_SPANS = "id bigint, digest bigint, start bigint, end bigint"
_PACKED = pa.schema([("bucket", pa.int64()), ("id", pa.int64()), ("digest", pa.int64()),
                     ("start", pa.int64()), ("end", pa.int64()), ("words", pa.string())])


class Windows(NamedTuple):
    """The windows of all texts in a column: the ``text`` and word each starts at, the hash of
    the ``whole`` window and the hashes of all ``runs``. ``starts`` and ``ends`` are the byte
    offsets of words in ``data``, ``first`` the first word of each text."""

    at: np.ndarray
    text: np.ndarray
    whole: np.ndarray
    runs: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_windows(column: pa.Array) -> Windows:
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, NON_SPACE)
    words = hash_spans(data, starts, ends, fold=False)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    at = np.flatnonzero(text[:len(text) - WINDOW + 1] == text[WINDOW - 1:]) if len(text) >= WINDOW else np.empty(0, np.int64)
    return Windows(at, text[at], run_hashes(words, WINDOW)[at], run_hashes(words, RUN), data, starts, ends, first)


def minimisers(w: Windows, barred: np.ndarray | None = None) -> np.ndarray:
    """The least run hash of each window; of runs in the sorted ``barred`` none counts."""
    least = w.runs
    if barred is not None and len(barred):
        known = barred[np.minimum(np.searchsorted(barred, least), len(barred) - 1)] == least
        least = np.where(known, _NONE, least)
    width, span = WINDOW - RUN + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least[w.at] if len(least) else np.empty(0, np.uint64)


def _stretches(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch over which every array stays equal; of ``same``,
    the first array has to grow by one at each step."""
    n = len(same[0])
    new = np.ones(n + 1, bool)
    if n:
        new[1:-1] = np.diff(same[0]) != 1
        for values in same[1:]:
            new[1:-1] |= values[1:] != values[:-1]
    edges = np.flatnonzero(new)
    return edges[:-1], edges[1:] - 1


def repeated(whole: np.ndarray, bucket: np.ndarray, when: np.ndarray) -> np.ndarray:
    """Which windows have an equal one with a smaller ``when``."""
    order = np.lexsort((when, bucket, whole))
    a, b, t = whole[order], bucket[order], when[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    leader = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = t > t[leader]
    return out


def _order(rows: pa.RecordBatch, own: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers that sort windows by document, then by ``place`` in it; ``own`` is each
    window's row. Equal documents count as one."""
    ids, digests = _numbers(rows, "id"), _numbers(rows, "digest")
    order = np.lexsort((digests, ids))
    new = np.zeros(len(order), bool)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (digests[order][1:] != digests[order][:-1])
    document = np.empty(len(order), np.int64)
    document[order] = np.cumsum(new)
    return document[own] * (place.max(initial=0) + 1) + place


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _spans(w: Windows, gone: np.ndarray, batch: pa.RecordBatch, offset: np.ndarray) -> dict[str, np.ndarray]:
    """The word spans that the windows ``gone`` cover; texts begin ``offset`` words into their
    documents."""
    at, text = w.at[gone], w.text[gone]
    a, b = _stretches(at, text)
    own = text[a]
    shift = offset[own] - w.first[own]
    return {"id": _numbers(batch, "id")[own], "digest": _numbers(batch, "digest")[own],
            "start": at[a] + shift, "end": at[b] + WINDOW + shift}


def count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At how many places each minimiser stands. Equal windows have theirs at two places, also
    within one stretch."""
    for part in row_slices(batches, "text", SLICE_BYTES):
        w = find_windows(part.column("text"))
        least = minimisers(w)
        places = np.zeros(len(w.runs), bool)
        for i in range(WINDOW - RUN + 1):
            places[w.at + i] |= w.runs[w.at + i] == least
        keys, n = np.unique(w.runs[places], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def pack_windows(batches: Iterator[pa.RecordBatch], table: np.ndarray, barred: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The super-k-mers of windows that may repeat elsewhere, and the spans that repeat here,
    which have no words."""
    for part in row_slices(batches, "text", SLICE_BYTES):
        w = find_windows(part.column("text"))
        chosen = may_hold(table, minimisers(w))
        bucket = minimisers(w, barred)[chosen]
        w = w._replace(at=w.at[chosen], text=w.text[chosen], whole=w.whole[chosen])
        bucket = np.where(bucket == _NONE, w.whole, bucket)
        gone = repeated(w.whole, bucket, _order(part, w.text, w.at - w.first[w.text]))
        spans = _spans(w, gone, part, np.zeros(part.num_rows, np.int64))
        # Spans need no bucket of their own; their ids spread them.
        yield pa.RecordBatch.from_pydict(
            {"bucket": spans["id"], **spans, "words": pa.nulls(len(spans["id"]), pa.string())}, _PACKED)
        at, text, bucket = w.at[~gone], w.text[~gone], bucket[~gone]
        a, b = _stretches(at, text, bucket)
        own, raw = text[a], w.data.tobytes()
        begin, end = w.starts[at[a]].tolist(), w.ends[at[b] + WINDOW - 1].tolist()
        words = pa.array([raw[s:e] for s, e in zip(begin, end, strict=True)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_pydict(
            {"bucket": bucket[a].view(np.int64), "id": _numbers(part, "id")[own], "digest": _numbers(part, "digest")[own],
             "start": at[a] - w.first[own], "end": at[b] + WINDOW - w.first[own], "words": words}, _PACKED)


def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of repeated windows, from packed strings in the order of their buckets. Rows
    of a bucket that may go on are kept for the next round, as far as they hold a window not
    seen before."""
    held, size = [], 0

    def settle() -> Iterator[pa.RecordBatch]:
        nonlocal held, size
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        w = find_windows(rows.column("words"))
        bucket, start = _numbers(rows, "bucket"), _numbers(rows, "start")
        place = start[w.text] + w.at - w.first[w.text]
        gone = repeated(w.whole, bucket[w.text], _order(rows, w.text, place))
        yield pa.RecordBatch.from_pydict(_spans(w, gone, rows, start))
        going_on = np.zeros(rows.num_rows, bool)
        going_on[w.text[~gone]] = True
        going_on &= bucket == bucket[-1]
        held, size = [rows.filter(pa.array(going_on))], 0

    for batch in batches:
        settled = batch.filter(batch.column("words").is_null())
        yield settled.select(["id", "digest", "start", "end"])
        packed = batch.filter(batch.column("words").is_valid())
        if packed.num_rows:
            held.append(packed)
            size += packed.nbytes
        if size > SLICE_BYTES:
            yield from settle()
    if size:
        yield from settle()


def strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words outside its spans, joined by one space."""
    for part in row_slices(batches, "text", SLICE_BYTES):
        counts, removed, kept = [], [], []
        for text, spans in zip(part.column("text").cast(pa.binary()), part.column("spans"), strict=True):
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            if spans.is_valid:
                stays = np.ones(len(words), bool)
                for s in spans.as_py():
                    stays[s["start"]:s["end"]] = False
                words = list(compress(words, stays))
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def repeated_spans(docs: DataFrame, filter_bits: int = MAX_BITS) -> DataFrame:
    """``id, digest, start, end``: word spans of the rows ``id, digest, text`` that repeat an
    earlier passage. Spans may overlap."""
    ensure_checkpoint_dir(docs.sparkSession)
    counted = (docs.select("text").mapInArrow(count_minimisers, "key bigint, n bigint")
               .groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1").checkpoint())
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.filter(F.col("n") > max(HOT_RUNS, total >> HOT_SHARE)).select("key").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(
        (key_filter(counted, filter_bits), np.sort(frequent.column("key").to_numpy().view(np.uint64))))
    schema = _SPANS.replace("id bigint", "bucket bigint, id bigint", 1) + ", words string"
    return (docs.mapInArrow(lambda batches: pack_windows(batches, *sent.value), schema)
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(sort_buckets, _SPANS))


def strip_repeats(docs: DataFrame, filter_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text``, the text without the words
    of any 20-word passage that also starts earlier: in a document with a smaller ``doc_id``,
    or further up in the same one.

    Words are what white space separates. All passages are judged on the whole input. A null
    text is empty; texts under 20 words lose nothing. Documents without an id count as the
    first. Of documents with one id and different texts, one comes first, always the same; rows
    that repeat both share one answer and are no repeats of each other. Other columns are
    ignored.
    """
    keyed = docs.select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64("text").alias("digest"))
    spans = repeated_spans(keyed.select("id", "digest", "text"), filter_bits).groupBy("id", "digest").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, ["id", "digest"], "left").select("doc_id", "text", "spans").mapInArrow(
        strip_spans, f"doc_id {id_type}, n_words bigint, n_removed bigint, text string")


def strip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats leave of all ``documents``: word counts and the digest of the kept words."""
    kept = strip_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
