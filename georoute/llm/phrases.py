"""Word phrases that stand together more often than their parts would by chance.

Every word is the start of one window: itself and the words after it in its piece of text, up
to the longest phrase, padded where the piece ends. Only these windows are counted. A ROLLUP
over their columns then sums the counts of ever shorter beginnings, which are the counts of all
phrases of every length.

A phrase can only be frequent if each pair of neighbours in it is. Pairs are therefore counted
first, and windows are cut where a pair is too rare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georoute.llm.key_filter import MAX_BITS, key_filter, may_hold
from georoute.llm.words import hash_spans, mix, row_slices, text_bytes, word_spans
from georoute.session import ensure_checkpoint_dir

#: Words in the longest phrase, and how often a phrase has to occur.
LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Text bytes that one task counts at a time. Counting takes about 60 times as much memory; larger
#: slices hold fewer distinct windows in all, which saves little.
SLICE_BYTES = 2 << 20

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~(_BREAKS | np.isin(np.arange(256), list(b" \t")))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS = [f"w{i}" for i in range(LONGEST)]


class Texts(NamedTuple):
    """The words of a slice of documents. ``joined`` says whether the next word stands in the
    same piece, ``lang`` is each word's index in ``langs``."""

    words: np.ndarray
    joined: np.ndarray
    pairs: np.ndarray
    lang: np.ndarray
    langs: list[str]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_words(part: pa.RecordBatch) -> Texts:
    data, offsets = text_bytes(part.column("text"))
    starts, ends = word_spans(data, offsets, _WORD)
    words = hash_spans(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data], dtype=np.int32)])
    joined = np.zeros(len(words), bool)
    joined[:-1] = (breaks[starts[1:]] == breaks[ends[:-1]]) & (owner[1:] == owner[:-1])
    coded = part.column("lang").dictionary_encode()
    langs = coded.dictionary.to_pylist()
    lang = coded.indices.to_numpy()[owner]
    seeds = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest()) for v in langs], np.uint64)
    pairs = np.zeros(len(words), np.uint64)
    if len(words):
        pairs[:-1] = mix((words[:-1] * _FACTOR + words[1:]) * _FACTOR + seeds[lang[:-1]])
    return Texts(words, joined, pairs, lang, langs, data, starts, ends)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in row_slices(batches, "text", SLICE_BYTES):
        t = read_words(part)
        keys, n = np.unique(t.pairs[t.joined], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def count_windows(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each slice with their counts; words are hashes, padding null."""
    for part in row_slices(batches, "text", SLICE_BYTES):
        t = read_words(part)
        if not len(t.words):
            continue
        joined = t.joined & may_hold(table, t.pairs)
        distinct, ids = np.unique(t.words, return_inverse=True)
        # Equal windows get equal numbers, one word at a time.
        _, number = np.unique(t.lang.astype(np.int64) * len(distinct) + ids, return_inverse=True)
        length = np.ones(len(ids), np.int64)
        going, top = np.arange(len(ids)), len(ids)
        for k in range(1, LONGEST):
            going = going[joined[going + k - 1]]
            _, longer = np.unique(number[going] * len(distinct) + ids[going + k], return_inverse=True)
            number[going] = top + longer
            length[going] = k + 1
            top += len(going)
        _, at, n = np.unique(number, return_index=True, return_counts=True)
        columns = [pa.array(t.words[np.minimum(at + k, len(ids) - 1)].view(np.int64), mask=length[at] <= k)
                   for k in range(LONGEST)]
        lang = pa.array(t.langs, pa.string()).take(pa.array(t.lang[at]))
        yield pa.RecordBatch.from_arrays([lang, *columns, pa.array(n)], ["lang", *_WORDS, "n"])


def spell_words(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The text of the words that may be among the wanted ones."""
    for part in row_slices(batches, "text", SLICE_BYTES):
        t = read_words(part)
        distinct, at = np.unique(t.words, return_index=True)
        wanted = may_hold(table, distinct)
        at = at[wanted]
        words = [t.data[s:e].tobytes().lower() for s, e in zip(t.starts[at].tolist(), t.ends[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct[wanted].view(np.int64)), pa.array(words, pa.binary()).cast(pa.string())], ["key", "word"])


def phrase_counts(texts: DataFrame, min_count: int, filter_bits: int = MAX_BITS) -> DataFrame:
    """``lang, words, f`` of all phrases of up to ``LONGEST`` words that occur ``min_count``
    times in a language, from the rows ``lang, text``. The words are hashes; the empty phrase
    has the number of all words of the language."""
    ensure_checkpoint_dir(texts.sparkSession)
    pairs = (texts.mapInArrow(count_pairs, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= min_count).select("key").checkpoint())
    sent = texts.sparkSession.sparkContext.broadcast(key_filter(pairs, filter_bits))
    windows = texts.mapInArrow(lambda batches: count_windows(batches, sent.value),
                               f"lang string, {', '.join(f'{w} bigint' for w in _WORDS)}, n bigint")
    words = F.filter(F.array(*_WORDS), lambda w: w.isNotNull())
    # The sums over w0 to w(k-1) hold shorter, padded windows too; those are counted one level up.
    level = F.expr(f"shiftleft(1, {LONGEST} - size(words)) - 1")
    return (windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
            .withColumn("words", words)
            .filter((F.col("summed") == level) & ((F.col("f") >= min_count) | (F.size("words") == 0)))
            .select("lang", "words", "f").checkpoint())


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, words, a, l, r, n, score`` of each phrase of two words or more, for the cut that
    scores least; of equal scores the first cut counts."""
    f = counts.select("lang", F.col("words").alias("part"), F.col("f").alias("found"))
    total = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))

    def look_up(rows: DataFrame, part: Column, name: str) -> DataFrame:
        return rows.withColumn("part", part).join(f, ["lang", "part"]).withColumnRenamed("found", name).drop("part")

    cuts = counts.filter(F.size("words") > 1).select(
        "lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = look_up(cuts, F.slice("words", F.lit(1), F.col("k")), "l")
    cuts = look_up(cuts, F.slice("words", F.col("k") + 1, F.size("words")), "r").join(total, "lang")
    # Whole numbers of up to 38 digits, so that nothing is rounded.
    score = F.expr("cast(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(least).select(
        "lang", "words", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def drop_parts(scored: DataFrame) -> DataFrame:
    """The phrases without those that only ever occur inside one longer phrase."""
    size = F.size("words")
    parts = scored.filter(size > 2).select(
        "lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at")).groupBy(
        "lang", F.slice("words", F.col("at"), F.col("length")).alias("words")).agg(F.max("a").alias("inside"))
    return scored.join(parts, ["lang", "words"], "left").filter("inside is null or inside < a").drop("inside")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, filter_bits: int = MAX_BITS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line ends; phrases
    are 2 to 5 words of one piece, separated by blanks. ``a`` counts the phrase, ``l`` and ``r``
    the parts of its weakest cut, ``n`` all words of the language, and ``score`` is 1000 times
    how much more often the parts meet than by chance. Ties go to the more frequent phrase, then
    to the first in byte order. A null language is 'und', a null text is empty, and repeated
    rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = drop_parts(score_phrases(phrase_counts(texts, min_count, filter_bits))).checkpoint()
    wanted = found.select(F.explode("words").alias("key")).distinct()
    sent = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, filter_bits))
    spelled = texts.select("lang", "text").mapInArrow(
        lambda batches: spell_words(batches, sent.value), "key bigint, word string").distinct()
    phrases = (found.select("*", F.posexplode("words").alias("at", "key")).join(spelled, "key")
               .groupBy("lang", "words", "a", "l", "r", "n", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .withColumn("phrase", F.concat_ws(" ", "spelled.word")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all ``documents``, by language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
