"""Piece encoding against the vocabulary's own library, and round trips with dropout."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from georoute.llm.pieces import MODEL, decode, encode, encode_batches, encoder, piece_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


ODD = ["", " ", "a", "a  b ", " lead", "tab\tand\nline\n\n  end", "é 你好 😀 ﬁ", "<s> </s> <0x41> <unk>", "\x00\x7f", "x" * 5_000, " " * 70,
       "the same word, the same word"]


def some_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choices(["the", "ing", "at", " ", "  ", "\n", "é", "1", ".", "Re", "ß"], k=rng.randrange(80))) for _ in range(n)]


def test_without_dropout_pieces_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    own = encoder(model, 0.0, 0)
    texts = ODD + some_texts(200)
    ids, sizes = own.encode(texts, [1] * len(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)


def test_dropout_is_repeatable_varied_and_lossless(spark, model):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, "a▁b ▁ c", None, *some_texts(100)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, pieces int").repartition(3)
    runs = [{r["doc_id"]: r["pieces"] for r in encode(docs, model, 0.3, seed).collect()} for seed in (1, 1, 2)]
    assert runs[0] == runs[1]
    assert sum(runs[0][i] != runs[2][i] for i in runs[0]) > 80
    encoded = encode(docs, model, 0.3)
    assert encoded.filter("not lossless").count() == 0
    assert {r["doc_id"]: r["text"] for r in decode(encoded, model).collect()} == {i: t for i, t, _ in rows}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(library.decode(runs[0][i]) == t for i, t, _ in rows if t and "▁" not in t)


def test_every_occurrence_of_a_word_is_drawn_anew(spark, model):
    docs = spark.createDataFrame([(i, "\n".join(["information"] * 2_000)) for i in range(2)], "doc_id bigint, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    end, whole = library.encode("a\n")[-1], library.encode("b\ninformation")[2:]
    first, second = (r["pieces"] for r in encode(docs, model, 0.1).orderBy("doc_id").collect())
    assert first != second
    words = Counter(" ".join(map(str, ids)).strip() for ids in split(first, end))
    assert len(words) > 10 and 0.2 < words[" ".join(map(str, whole))] / 2_000 < 0.9


@pytest.mark.parametrize("dropout", [0.0, 0.2, 0.7, 1.0])
def test_parts_merged_side_by_side_equal_those_merged_alone(model, dropout):
    own, texts = encoder(model, dropout, 5), ODD + some_texts(300) + [None]
    names = [f"text {i}" for i in range(len(texts))]
    together, alone = own.encode(texts, names), own.encode(texts, names, longest=1)
    assert all(map(np.array_equal, together, alone))
    # Neither do the draws of a text depend on the texts around it.
    ids, _ = own.encode(texts[-40:-39], names[-40:-39])
    start = together[1][:-40].sum()
    assert np.array_equal(ids, together[0][start:start + len(ids)])


def split(ids, end):
    parts = [[]]
    for i in ids:
        if i == end:
            parts.append([])
        else:
            parts[-1].append(i)
    return parts


def test_more_dropout_gives_more_pieces_and_an_empty_table_none(spark, model):
    docs = spark.createDataFrame([(1, "the following information " * 50), (1, None)], "doc_id bigint, text string")
    sizes = [encode(docs, model, p).agg({"n_pieces": "sum"}).first()[0] for p in (0.0, 0.4, 1.0)]
    assert sizes[0] < sizes[1] < sizes[2]
    assert encode(docs.limit(0), model).count() == 0


def test_memory_does_not_follow_the_size_of_a_batch(model):
    own, texts = encoder(model, 0.1, 1), piece_texts(model)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1_600), "text": ["the following information " * 100] * 1_600})
    tracemalloc.start()
    assert sum(part.num_rows for part in encode_batches(iter([batch]), own, texts)) == 1_600
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
