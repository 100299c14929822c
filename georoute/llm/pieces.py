"""SentencePiece encoding with seeded merge dropout, and decoding.

A text is cut before each run of spaces and around line ends, where no piece of the
vocabulary reaches across. In each part the best-scored pair of neighbouring pieces is
merged first, from an agenda. Each candidate merge is skipped with the same chance, by a hash
keyed with the seed, the document's id, where the part starts in the text, and the number of
the candidate in the part. A run can so be repeated exactly, while every occurrence of a word
is segmented anew. Every segmentation decodes to the text it came from.

Parts of equal length lie side by side in arrays, so that one array step takes the next
candidate of all of them.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from georoute.llm.words import mix, row_slices

#: Share of candidate merges that are skipped.
DROPOUT = 0.1
SEED = 1
MODEL = "piece_bpe_32k.model"
#: Text bytes that one task encodes at a time, in about 50 times as much memory.
SLICE_BYTES = 1 << 20
#: Parts of up to so many characters are merged side by side, in blocks of so many parts.
LONGEST = 61
BLOCK = 1 << 14

#: An agenda entry is the rank of a merge, then the place of its left piece in this many bits.
_PLACE_BITS = 6
_PLACES = (1 << _PLACE_BITS) - 1
_NEVER = np.int32(2**31 - 1)
_SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Encoder:
    """The merges of a vocabulary. A symbol below ``len(ids)`` is the piece of that rank, best
    first; higher ones are characters that are no piece and get spelled in bytes."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Only ordinary pieces can be merged or stand for a character; scores fall with rank.
        ordinary = sorted((-pieces.get_score(i), i) for i in range(pieces.get_piece_size())
                          if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)))
        self.ids = np.array([i for _, i in ordinary], np.int32)
        self.byte = np.array([pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        symbols = {pieces.id_to_piece(i): r for r, (_, i) in enumerate(ordinary)}
        merged = [p for p in symbols if len(p) > 1]
        for character in sorted(set("".join(merged))):
            symbols.setdefault(character, len(symbols))
        self.foreign = len(symbols)
        self.of_character = np.full(0x110000, self.foreign, np.int32)
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = symbol
        # A literal space mark is spelled in bytes, so that it is not taken for a space.
        self.of_character[ord(" ")] = self.of_character[ord(_SPACE)]
        self.of_character[ord(_SPACE)] = self.foreign
        self.pairs = {}
        for piece in merged:
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left * (self.foreign + 1) + right] = symbols[piece]
        self._fill_table()
        self.seed = seed
        self.skipped = np.uint64(min(max(dropout, 0), 1) * 2**53)

    def _fill_table(self) -> None:
        """``pairs`` as a hash table in arrays; a pair whose place is taken has the next free one."""
        bits = max(len(self.pairs) * 8, 2).bit_length()
        self.shift = np.uint64(64 - bits)
        size = (1 << bits) + len(self.pairs) + 1
        self.keys, self.merges = np.full(size, -1, np.int64), np.full(size, _NEVER, np.int32)
        keys = np.fromiter(self.pairs, np.int64, len(self.pairs))
        places = ((keys.view(np.uint64) * _STEP) >> self.shift).astype(np.int64)
        for key, place in zip(keys.tolist(), places.tolist()):
            while self.keys[place] >= 0:
                place += 1
            self.keys[place], self.merges[place] = key, self.pairs[key]

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair of symbols makes, or ``_NEVER``."""
        keys = left.astype(np.int64) * (self.foreign + 1) + right
        places = ((keys.view(np.uint64) * _STEP) >> self.shift).astype(np.int64)
        there = self.keys[places]
        found = np.where(there == keys, self.merges[places], _NEVER)
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while open_.size:
            places[open_] += 1
            there = self.keys[places[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.merges[places[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found

    def draw(self, keys: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Whether the candidate merges of these numbers are skipped in the parts with these keys."""
        return mix(keys + _STEP * (candidates + 1).astype(np.uint64)) >> np.uint64(11) < self.skipped

    def merge_equal(self, symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The merged symbols of parts of one length, a part per column; a piece stands where it
        starts, and -1 in the rest of it."""
        length, n = symbols.shape
        edge = np.full((1, n), self.foreign, np.int32)
        symbols = np.concatenate([edge, symbols, edge])
        place = np.repeat(np.arange(length + 2, dtype=np.int32), n)
        agenda = np.full(symbols.shape, _NEVER, np.int32)
        first = self.merge_of(symbols[1:-2].ravel(), symbols[2:-1].ravel()).reshape(length - 1, n)
        agenda[1:-2] = np.where(first < _NEVER, first << _PLACE_BITS | np.arange(1, length, dtype=np.int32)[:, None], _NEVER)
        flat, entries = symbols.reshape(-1), agenda.reshape(-1)
        after = np.arange(n, flat.size + n)
        before = np.arange(-n, flat.size - n)

        def enter(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            merge = self.merge_of(left, right)
            entries[at] = np.where(merge < _NEVER, merge << _PLACE_BITS | place[at], _NEVER)

        candidate = 0
        while True:
            best = agenda.min(axis=0)
            parts = np.flatnonzero(best < _NEVER)
            if not parts.size:
                return symbols[1:-1]
            best = best[parts]
            at = (best & _PLACES).astype(np.int64) * n + parts
            if self.skipped:
                skip = self.draw(keys[parts], np.array([candidate]))
                entries[at[skip]] = _NEVER
                at, best = at[~skip], best[~skip]
            candidate += 1
            piece, right = best >> _PLACE_BITS, after[at]
            beyond, left = after[right], before[at]
            flat[at], flat[right], entries[right] = piece, -1, _NEVER
            after[at], before[beyond] = beyond, at
            enter(at, piece, flat[beyond])
            enter(left, flat[left], piece)

    def merge_one(self, symbols: np.ndarray, key: np.uint64) -> np.ndarray:
        """As ``merge_equal`` for one part of any length, with the agenda in a heap."""
        found, last, many = symbols.tolist(), len(symbols), self.foreign + 1
        merge = self.pairs.get
        # A piece from i to e has end[i] = e and start[e] = i; inside it end is 0.
        end, start = list(range(1, last + 1)), list(range(-1, last))
        agenda = [(r, i, i + 2) for i in range(last - 1) if (r := merge(found[i] * many + found[i + 1])) is not None]
        heapq.heapify(agenda)
        candidate, draws = 0, []
        while agenda:
            r, i, e = heapq.heappop(agenda)
            middle = end[i]
            if not middle or middle >= e or end[middle] != e:
                continue
            if candidate % 1024 == 0:
                draws = self.draw(np.array([key]), np.arange(candidate, candidate + 1024)).tolist()
            candidate += 1
            if draws[(candidate - 1) % 1024]:
                continue
            end[i], end[middle], start[e], found[i], found[middle] = e, 0, i, r, -1
            if e < last and (r := merge(found[i] * many + found[e])) is not None:
                heapq.heappush(agenda, (r, i, end[e]))
            if i and (r := merge(found[start[i]] * many + found[i])) is not None:
                heapq.heappush(agenda, (r, start[i], e))
        return np.array(found, np.int32)

    def encode(self, texts: list[str], documents: list[object], longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and how many each text has; the draws are those
        of the document with the same place in ``documents``."""
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        characters = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
        if not characters.size:
            return np.empty(0, np.int32), sizes
        symbols = self.of_character[characters]
        space, line = characters == ord(" "), characters == ord("\n")
        opens = line | space
        opens[1:] &= ~(space[1:] & space[:-1])
        opens[1:] |= line[:-1]
        opens[starts[sizes > 0]] = True
        parts = np.flatnonzero(opens)
        lengths = np.diff(parts, append=characters.size)
        owner = np.searchsorted(starts[sizes > 0], parts, "right") - 1
        seeds = np.array([int.from_bytes(blake2b(f"{self.seed} {d}".encode(), digest_size=8).digest())
                          for d, t in zip(documents, texts) if t], np.uint64)
        keys = mix(seeds[owner] + (parts - starts[sizes > 0][owner]).astype(np.uint64) * _STEP)
        for i in np.flatnonzero(lengths > longest):
            part = slice(parts[i], parts[i] + lengths[i])
            symbols[part] = self.merge_one(symbols[part], keys[i])
        order = np.argsort(np.minimum(lengths, longest + 1).astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(np.minimum(lengths, longest + 1), minlength=longest + 1))
        for length in range(2, longest + 1):
            for block in range(ends[length - 1], ends[length], BLOCK):
                chosen = order[block:min(block + BLOCK, ends[length])]
                at = parts[chosen] + np.arange(length)[:, None]
                symbols[at] = self.merge_equal(symbols[at], keys[chosen])
        return self._spell(symbols, characters, starts, sizes)

    def _spell(self, symbols: np.ndarray, characters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = (symbols >= 0) & (symbols < len(self.ids))
        spelled = np.flatnonzero(symbols >= len(self.ids))
        counts = known.astype(np.int64)
        own, which = np.unique(characters[spelled], return_inverse=True)
        letters = [chr(c).encode() for c in own.tolist()]
        counts[spelled] = np.array([len(b) for b in letters], np.int64)[which] if len(own) else 0
        before = np.r_[0, np.cumsum(counts)]
        ids = np.empty(before[-1], np.int32)
        ids[before[:-1][known]] = self.ids[symbols[known]]
        for k in range(4):
            byte = np.array([b[k] if k < len(b) else -1 for b in letters], np.int64)[which] if len(own) else which
            has = byte >= 0
            ids[before[spelled[has]] + k] = self.byte[byte[has]]
        return ids, before[starts + sizes] - before[starts]


@lru_cache(maxsize=8)
def encoder(path: str, dropout: float, seed: int) -> Encoder:
    with open(path, "rb") as file:
        return Encoder(file.read(), dropout, seed)


@lru_cache(maxsize=1)
def piece_texts(path: str) -> pa.Array:
    """The bytes that each piece id stands for."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    return pa.array([bytes([int(vocabulary.id_to_piece(i)[3:5], 16)]) if vocabulary.is_byte(i)
                     else b"" if vocabulary.is_control(i) else vocabulary.id_to_piece(i).replace(_SPACE, " ").encode()
                     for i in range(vocabulary.get_piece_size())], pa.large_binary())


def decode_texts(ids: np.ndarray, sizes: np.ndarray, texts: pa.Array) -> list[bytes]:
    """The text of each run of piece ids, without the space that encoding puts in front."""
    found = texts.take(pa.array(ids))
    _, offsets, letters = found.buffers()
    at = np.frombuffer(offsets, np.int64)[np.r_[0, np.cumsum(sizes)]].tolist() if len(ids) else [0] * (len(sizes) + 1)
    letters = memoryview(letters) if letters else b""
    return [bytes(letters[a + 1:b]) for a, b in zip(at, at[1:])]


def encode_batches(batches: Iterator[pa.RecordBatch], own: Encoder, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """``doc_id, pieces, n_pieces, lossless`` of the rows ``doc_id, text``, a slice at a time;
    ``texts`` are those of :func:`piece_texts`."""
    for rows in row_slices(batches, "text", SLICE_BYTES):
        column = rows.column("text").to_pylist()
        ids, sizes = own.encode(column, rows.column("doc_id").to_pylist())
        missing = pa.array([t is None for t in column], pa.bool_())
        pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(ids), mask=missing)
        lossless = [None if t is None else d == t.encode() for d, t in zip(decode_texts(ids, sizes, texts), column)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pieces, pa.array(sizes), pa.array(lossless, pa.bool_())],
            ["doc_id", "pieces", "n_pieces", "lossless"])


def _share(spark: SparkSession, model: str) -> str:
    """Send the vocabulary file to all executors; returns its name there."""
    spark.sparkContext.addFile(model)
    return os.path.basename(model)


def encode(docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless`` of every whole text.

    ``model`` is the path of a SentencePiece BPE vocabulary with byte fallback and without
    normalisation. ``lossless`` says that the pieces decode to the same text, which holds for
    every text. Null gives null pieces, an empty text none. Other columns are ignored.
    """
    name = _share(docs.sparkSession, model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        return encode_batches(batches, encoder(path, dropout, seed), piece_texts(path))

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, pieces array<int>, n_pieces bigint, lossless boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` of encoded documents; null pieces give a null text."""
    name = _share(encoded.sparkSession, model)
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = piece_texts(SparkFiles.get(name))
        for rows in batches:
            column = rows.column("pieces")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            decoded = decode_texts(column.flatten().to_numpy(), sizes, texts)
            found = [d.decode() if there else None for d, there in zip(decoded, column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {id_type}, text string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all ``documents``, with the vocabulary in the folder TOKENIZER_DIR."""
    return encode(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
