"""Language identification with a linear-chain conditional random field over words.

Each word is scored for each language by its character trigrams (those at its edges are
affixes) and by a lexicon of frequent words. Learned transition scores join neighbouring
words, and the forward-backward algorithm gives every word its language probabilities, so
texts that switch languages are labelled word by word. A text's language is the one with
the largest share over its words.

Training takes a bounded sample of labelled texts. Pieces of different texts are spliced
into one chain, so that the transitions learn how often a language gives way to another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.llm.rows import named, without
from georoute.llm.words import Words, _alphabet, hash_words, row_slices, text_bytes, word_spans

#: Training texts per language and characters taken of each.
SAMPLE_TEXTS = 500
SAMPLE_CHARS = 2000
#: Words of the lexicon, and the table size of hashed trigrams.
LEXICON = 4096
TRIGRAMS = 1 << 16
#: Words labelled as one chain; a longer text is several consecutive chains.
CHAIN = 128
UNKNOWN = "und"
SLICE_BYTES = 1 << 20
_RUNS = "array<struct<lang: string, words: bigint>>"

#: ASCII letters and all non-ASCII characters.
LETTERS = _alphabet({b for b in range(128) if not chr(b).isalpha()})
_folded = np.where(LETTERS, np.arange(256), 0).astype(np.uint32)
_folded[65:91] = _folded[97:123]


class Model(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    transitions: np.ndarray


class Features(NamedTuple):
    """Per word: the range ``first[w]:first[w + 1]`` of ``trigrams`` and a lexicon row."""

    trigrams: np.ndarray
    first: np.ndarray
    lexicon: np.ndarray


def features(column: pa.Array, lexicon: np.ndarray) -> tuple[Words, Features]:
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, LETTERS)
    words = hash_words(column, LETTERS)
    letters = np.zeros(len(data) + 2, np.uint32)
    letters[1:-1] = _folded[data]
    inner = letters[1:-1] > 0
    code = (letters[:-2][inner] << 16) | (letters[1:-1][inner] << 8) | letters[2:][inner]
    trigrams = (code * np.uint32(2654435761)) >> np.uint32(16)
    first = np.r_[0, np.cumsum(ends - starts)]
    at = np.minimum(np.searchsorted(lexicon, words.hashes), max(len(lexicon) - 1, 0))
    known = lexicon[at] == words.hashes if len(lexicon) else np.zeros(len(at), bool)
    return words, Features(trigrams, first, np.where(known, at + 1, 0))


def emissions(model: Model, f: Features) -> np.ndarray:
    """One score per word and language."""
    if len(f.first) == 1:
        return np.empty((0, len(model.languages)), np.float32)
    return np.add.reduceat(model.trigrams[f.trigrams], f.first[:-1], axis=0) + model.words[f.lexicon]


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray,
                     count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each step of many chains and, if asked for, the expected
    number of moves between labels. ``scores`` is steps x chains x labels; ``real`` marks the
    steps that a chain has."""
    steps, chains, labels = scores.shape
    fit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions)
    ahead, behind = np.empty_like(fit), np.ones_like(fit)
    now = fit[0]
    for t in range(steps):
        now = now if t == 0 else (now @ move) * fit[t]
        now = now / now.sum(1, keepdims=True)
        ahead[t] = now
    for t in range(steps - 2, -1, -1):
        back = (fit[t + 1] * behind[t + 1]) @ move.T
        behind[t] = np.where(real[t + 1][:, None], back / back.sum(1, keepdims=True), 1)
    share = ahead * behind
    share /= share.sum(2, keepdims=True)
    moves = np.zeros((labels, labels))
    if count_moves and steps > 1:
        pair = np.einsum("tni,ij,tnj->tnij", ahead[:-1], move, fit[1:] * behind[1:], optimize=True)
        moves = (pair * (real[1:] / pair.sum((2, 3)))[:, :, None, None]).sum((0, 1))
    return share, moves


def word_shares(model: Model, words: Words, f: Features) -> np.ndarray:
    """The language probabilities of every word, each text in chains of its own."""
    counts = np.diff(words.first)
    chains = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(text)) - words.first[text]
    chain = (np.cumsum(chains) - chains)[text] + inside // CHAIN
    step = inside % CHAIN
    steps = int(step.max(initial=-1)) + 1
    scores = np.zeros((steps, int(chains.sum()), len(model.languages)), np.float32)
    real = np.zeros(scores.shape[:2], bool)
    scores[step, chain] = emissions(model, f)
    real[step, chain] = True
    if not steps:
        return scores.reshape(0, len(model.languages))
    return forward_backward(scores, real, model.transitions.astype(np.float32))[0][step, chain]


def train(texts: list[str], labels: list[str], epochs: int = 4, seed: int = 1) -> Model:
    """Maximum likelihood by adaptive gradient steps on spliced chains."""
    languages = sorted(set(labels))
    size, rng = len(languages), np.random.default_rng(seed)
    words, _ = features(pa.array(texts, pa.string()), np.empty(0, np.uint64))
    found, n = np.unique(words.hashes, return_counts=True)
    lexicon = np.sort(found[np.argsort(-n, kind="stable")[:LEXICON]])
    words, f = features(pa.array(texts, pa.string()), lexicon)
    model = Model(languages, np.zeros((TRIGRAMS, size), np.float32), lexicon,
                  np.zeros((len(lexicon) + 1, size), np.float32), np.zeros((size, size)))
    label = np.repeat(np.searchsorted(languages, labels), np.diff(words.first))
    cuts = np.unique(np.r_[words.first, np.cumsum(rng.integers(3, 60, len(label) // 3 + 1))])
    cuts = cuts[cuts <= len(label)]
    pieces = [np.arange(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    steps, grown = 64, [np.full(x.shape, 1e-6) for x in (model.trigrams, model.words, model.transitions)]
    for _ in range(epochs):
        order = np.concatenate([np.empty(0, np.int64), *(pieces[i] for i in rng.permutation(len(pieces)))])
        for part in np.array_split(order, max(1, len(order) // 16_000)):
            part = np.resize(part, -(-len(part) // steps) * steps) if len(part) else part
            if not len(part):
                continue
            sizes = f.first[part + 1] - f.first[part]
            owner = np.repeat(np.arange(len(part)), sizes)
            ends = np.cumsum(sizes)
            trigrams = f.trigrams[np.arange(ends[-1]) + np.repeat(f.first[part] - ends + sizes, sizes)]
            scores = emissions(model, Features(trigrams, np.r_[0, ends], f.lexicon[part]))
            shape = (-1, steps, size)
            share, moves = forward_backward(scores.reshape(shape).swapaxes(0, 1), np.ones((steps, len(part) // steps), bool), model.transitions, count_moves=True)
            miss = np.eye(size)[label[part]] - share.swapaxes(0, 1).reshape(-1, size)
            true = label[part].reshape(-1, steps)
            moved = np.zeros((size, size))
            np.add.at(moved, (true[:, :-1], true[:, 1:]), 1)
            by_label = lambda rows, n, values: np.stack([np.bincount(rows, values[:, y], n) for y in range(size)], 1)
            slopes = (by_label(trigrams, TRIGRAMS, miss[owner]), by_label(f.lexicon[part], len(lexicon) + 1, miss), moved - moves)
            for weights, square, slope in zip((model.trigrams, model.words, model.transitions), grown, slopes):
                square += slope * slope
                weights += 0.2 * slope / np.sqrt(square)
    return model


def fit(docs: DataFrame, texts_per_language: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> Model | None:
    """A model of the languages in ``lang``, from about ``texts_per_language`` texts of each,
    drawn by a hash of ``doc_id``; None without labelled texts."""
    labelled = docs.filter("lang is not null and text is not null and doc_id is not null")
    shares = {r["lang"]: texts_per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    rows = labelled.filter(draw < share).select("lang", F.substring("text", 1, chars).alias("text")).collect()
    rows = sorted((r["lang"], r["text"]) for r in rows)
    return train([t for _, t in rows], [lang for lang, _ in rows]) if rows else None


def _has_letter(column: pa.Array, words: Words) -> np.ndarray:
    """Texts with a letter of any script; only texts without an ASCII letter are read by
    character."""
    data, offsets = text_bytes(column)
    ascii_letters = np.r_[0, np.cumsum(LETTERS[data] & (data < 128))][offsets]
    found = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~found & (np.diff(words.first) > 0)).tolist():
        found[i] = any(map(str.isalpha, column[i].as_py()))
    return found


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, runs`` of every whole text.

    ``score`` is the language's share of the text's words, from 0 to 1, and ``runs`` lists
    the stretches of words in one language. A text that is null or has no letters is ``und``
    with score 0, as is every text without a model. Only ``text`` is read for a prediction.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast(_RUNS).alias("runs"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("lang", pa.string()), ("words", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = pa.array([*model.languages, UNKNOWN])
        for rows in row_slices(batches, "text", SLICE_BYTES):
            words, f = features(rows.column("text"), model.lexicon)
            share = word_shares(model, words, f)
            counts = np.diff(words.first)
            text = np.repeat(np.arange(rows.num_rows), counts)
            best, score = np.full(rows.num_rows, len(model.languages)), np.zeros(rows.num_rows)
            first, n_runs = np.empty(0, int), np.zeros(rows.num_rows, int)
            spoken = _has_letter(rows.column("text"), words)
            if spoken.any():
                total = np.stack([np.bincount(text, share[:, y], rows.num_rows) for y in range(share.shape[1])], 1)
                best = np.where(spoken, total.argmax(1), best)
                score = np.where(spoken, total.max(1) / np.maximum(counts, 1), 0).clip(0, 1)
                top = share.argmax(1)
                first = np.flatnonzero(np.r_[True, (top[1:] != top[:-1]) | (text[1:] != text[:-1])] & spoken[text])
                n_runs = np.bincount(text[first], minlength=rows.num_rows)
                ends = np.minimum(np.r_[first[1:], len(text)], words.first[text[first] + 1])
                runs = pa.StructArray.from_arrays([names.take(pa.array(top[first])), pa.array(ends - first)], fields=list(run))
            else:
                runs = pa.array([], run)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), names.take(pa.array(best)), pa.array(score, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_runs)].astype(np.int32)), runs)],
                ["doc_id", "lang_pred", "score", "runs"])

    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {id_type}, lang_pred string, score double, runs {_RUNS}")


def held_out() -> F.Column:
    """One in four documents, by the checksum of the id; they are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents that are not held out and predict all of them."""
    return predict(docs, fit(docs.filter(~held_out()))).withColumn("held_out", held_out())


def drop_unidentified(docs: DataFrame, least: float = 0.35) -> DataFrame:
    """The documents with a language: texts without letters go, and those in which no
    language reaches the ``least`` share. Rows without an id stay."""
    found = predict(named(docs), fit(docs.filter(~held_out())))
    lost = found.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least))
    return without(docs, lost.select("doc_id.*"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages of all ``documents``."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
