"""Exact duplicates found by full comparison in Patricia tries.

Texts are partitioned by length and content hash. The task that owns a partition inserts
the full byte strings into a compressed radix trie, whose terminal nodes hold the document
that stands for all equal texts and their number. The same step runs before the shuffle,
so a text with a million copies crosses it once per task. A trie beyond its memory bound
spills its largest subtrees to a file, in the order of their texts; in the end all files and
what the trie still holds are merged in that order.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import string
import tempfile
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text bytes that one task's trie may hold before it spills.
TRIE_BYTES = 48 << 20
BATCH_BYTES = 4 << 20
#: Spilled files of one task that are open at once; more are merged into one.
OPEN_FILES = 64
_CLASS = "length bigint, digest binary, text binary, owner bigint, copies bigint"
_FIELDS = ["length", "digest", "text", "owner", "copies"]

Entry = tuple[bytes, int | None, int]


class Node:
    """An edge label, the children by first byte, and, where a string ends, its owner and
    number of copies."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.children: dict[int, Node] = {}


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie. ``better`` picks the owner of two ids."""

    def __init__(self, better: Callable[[int, int], int]):
        self.root, self.better = Node(b""), better
        self.held = 0

    def insert(self, key: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = Node(key[at:], owner, copies)
                self.held += len(key) - at
                return
            if not key.startswith(child.label, at):
                same = _common(child.label, key[at:])
                fork = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                node.children[key[at]] = child = fork
            at += len(child.label)
            node = child
        if node.copies and node.owner is not None and owner is not None:
            owner = self.better(node.owner, owner)
        node.owner = node.owner if owner is None else owner
        node.copies += copies

    def cut_largest(self) -> Node:
        """Take out the largest subtree below the root."""
        held = {}
        for byte, child in self.root.children.items():
            stack, held[byte] = [child], 0
            while stack:
                node = stack.pop()
                held[byte] += len(node.label)
                stack += node.children.values()
        byte = max(held, key=held.get)
        self.held -= held[byte]
        return self.root.children.pop(byte)


def entries(node: Node) -> Iterator[Entry]:
    """All strings below a node with owner and copies, in byte order."""
    stack = [(node, b"")]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.owner, node.copies
        stack += [(node.children[byte], key) for byte in sorted(node.children, reverse=True)]


def _merged(runs: list[Iterator[Entry]], better: Callable[[int, int], int]) -> Iterator[Entry]:
    """Entries that come in byte order from each run as one run, equal keys taken together."""
    for key, same in groupby(heapq.merge(*runs, key=itemgetter(0)), itemgetter(0)):
        _, owners, copies = zip(*same)
        known = [owner for owner in owners if owner is not None]
        yield key, reduce(better, known) if known else None, sum(copies)


def _stored(run: Iterator[Entry]) -> Iterator[Entry]:
    """The run, kept in a file of the task until it is read."""
    file = tempfile.TemporaryFile()
    for entry in run:
        pickle.dump(entry, file)
    file.seek(0)
    return _reload(file)


def _reload(file) -> Iterator[Entry]:
    with file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def merge_equal(rows: Iterator[Entry], better: Callable[[int, int], int],
                limit: int = TRIE_BYTES) -> Iterator[Entry]:
    """One entry per distinct key, in byte order. Once the trie holds over ``limit`` bytes, its
    largest subtrees go to a file until half of that is free."""
    trie, runs = Trie(better), []
    for row in rows:
        trie.insert(*row)
        if trie.held <= limit:
            continue
        cut = []
        while trie.held > limit / 2:
            cut.append(trie.cut_largest())
        cut.sort(key=attrgetter("label"))
        runs.append(_stored(entry for node in cut for entry in entries(node)))
        del cut
        if len(runs) == OPEN_FILES:
            runs = [_stored(_merged(runs, better))]
    yield from _merged([*runs, entries(trie.root)], better) if runs else entries(trie.root)


def _batches(found: Iterator[Entry]) -> Iterator[pa.RecordBatch]:
    """Entries as rows, with the length and digest of each text."""
    types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    rows, size = [], 0
    for text, owner, copies in found:
        rows.append((len(text), hashlib.sha256(text).digest(), text, owner, copies))
        size += len(text)
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), _FIELDS)
            rows, size = [], 0
    yield pa.RecordBatch.from_arrays(
        list(map(pa.array, zip(*rows) if rows else [[]] * 5, types)), _FIELDS)


def normalised(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text with A-Z as a-z; null is empty."""
    return (b"" if t is None else t.lower() for t in column.cast(pa.binary()).to_pylist())


def text_classes(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: ``length, digest`` (SHA-256), ``owner`` (the smallest or
    largest ``doc_id`` of its documents) and ``copies``."""
    better = {"smallest": min, "largest": max}[keep]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((t, i, 1) for b in batches
                for t, i in zip(normalised(b.column("text")), b.column("doc_id").to_pylist()))
        yield from _batches(merge_equal(rows, better, trie_bytes))

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(f).to_pylist() for f in ("text", "owner", "copies"))))
        for batch in _batches(merge_equal(rows, better, trie_bytes)):
            yield batch.drop_columns(["text"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(local, _CLASS)
            .repartition("length", "digest")
            .mapInArrow(owned, _CLASS.replace("text binary, ", "")))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, length, digest`` of every document's normalised text."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = list(normalised(b.column("text")))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                ["doc_id", "length", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        digests, "doc_id bigint, length bigint, digest binary")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are, with A-Z as a-z; a null text is an empty one. Of
    equal texts the document with the smallest (or largest) id is kept. Rows that repeat an
    id and its text share one answer. A row without an id is kept only if no equal text has
    one. Other columns are ignored.
    """
    classes = text_classes(docs, keep, trie_bytes)
    return text_digests(docs).join(classes, ["length", "digest"]).select(
        "doc_id", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("owner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One document of each group of equal texts, with all its columns: the one with the kept
    id, and of rows that repeat it, one."""
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    owners = text_classes(docs, keep).select(F.col("owner").alias("_owner"), F.lower(F.hex("digest")).alias("_owned"))
    named = docs.withColumn("_digest", F.sha2(lowered, 256))
    kept = named.join(owners, (F.col("_digest") == F.col("_owned")) & F.col("doc_id").eqNullSafe(F.col("_owner")), "left_semi")
    # The join has dealt the rows by id and digest already.
    copy = F.row_number().over(Window.partitionBy("_digest", "doc_id").orderBy("_digest"))
    return kept.withColumn("_copy", copy).filter("_copy = 1").drop("_digest", "_copy")


def find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of all ``documents``; the largest id of a group stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")
