"""Groups of near-duplicate texts: an exact Jaccard join of word n-gram sets.

The n-grams have one global order: those that repeat within a part of the corpus last, by
count, all others first. Two similar sets share an n-gram among their first few, so only
those meet in a shuffle. For sets that met, the n-grams are cut into fragments; the overlap
of a pair is counted separately in every fragment and summed. Before any n-gram is moved for
that, each pair is held against a bound: the n-grams are also dealt to about as many cells as
the set has members, and every cell whose count is odd in one set and even in the other
holds an n-gram that the sets do not share.

The first n-gram that two similar sets share stands so early in the smaller one that enough
n-grams follow in both. Sets under an n-gram where this can hold lead there. Pairs of a
large group of near copies are not all compared: each round compares the next few leaders,
four times as many as before, with all later sets, and then drops most of what the links found
so far have united. Once the pairs left are no more than the rows they come from, the next round
compares them all. Every pair that could link two components is compared in some round, so no
link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georoute.llm.components import connected_components, packed, shorten
from georoute.llm.rows import without
from georoute.llm.words import NON_SPACE, hash_words, mix, row_slices, shingles
from georoute.session import ensure_checkpoint_dir

#: Words in an n-gram and the percentage of similarity for near duplicates.
NGRAM = 5
PERCENT = 80
#: Pieces of the global order whose overlaps are counted separately.
FRAGMENTS = 8
#: N-grams whose repetition is known to the order. Others count as rare, which costs time
#: but changes no result.
ORDERED = 1 << 18
#: How many times more leaders each round compares than the one before.
GROWTH = 4
#: Bits that mark the sets to be compared; a multiple of 32,768.
MARKS = 1 << 23
_FRAGMENT = "set_id bigint, fragment int, grams array<bigint>, odd array<bigint>"
SLICE_BYTES = 8 << 20


def _sets(batches: Iterator[pa.RecordBatch], ngram: int):
    """Per slice of rows: the rows and their n-gram sets."""
    for rows in row_slices(batches, "text", SLICE_BYTES):
        words = hash_words(rows.column("text"), NON_SPACE)
        first = words.first.tolist()
        yield rows, [shingles(words.hashes[i:j], ngram) for i, j in zip(first, first[1:])]


def _identity(grams: np.ndarray) -> int:
    """A 64-bit name for a whole set."""
    return int(np.bitwise_xor.reduce(mix(grams)).view(np.int64))


def _odd_cells(grams: np.ndarray) -> np.ndarray:
    """A bit for each cell that holds an odd number of the n-grams, 64 to a word. The number of
    words is a power of two, so that a longer row of cells can be folded onto a shorter one."""
    cells = 64 << max(0, (len(grams) - 1) // 64).bit_length()
    odd = np.bincount((grams % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def repeated_ngrams(docs: DataFrame, ngram: int) -> DataFrame:
    """``gram, n``: n-grams found in several texts of one slice of the corpus, with the number
    of texts over all slices."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, ngram):
            grams = np.sort(np.concatenate(sets))
            edges = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1], True]) if len(grams) else np.zeros(1, int)
            n = np.diff(edges)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[edges[:-1]][n > 1].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

    return (docs.select("text").mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _set_table(docs: DataFrame, ngram: int) -> DataFrame:
    """``doc_id, digest, set_id, n_shingles`` of every document; the id of an empty set is null."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, ngram):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("digest"),
                 pa.array([_identity(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array(map(len, sets), pa.int64())], ["doc_id", "digest", "set_id", "n_shingles"])

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        name, "doc_id bigint, digest bigint, set_id bigint, n_shingles bigint")


def _leading_ngrams(docs: DataFrame, ngram: int, percent: int, order) -> DataFrame:
    """``gram, set_id, n, rest``: the first n-grams of each distinct set in the global order, as
    many as two similar sets cannot avoid sharing, and how many of the n are left there."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = order.value
        seen: set[int] = set()
        for _, sets in _sets(batches, ngram):
            grams, ids, sizes = [np.empty(0, np.uint64)], [], []
            for s in sets:
                if not len(s) or (own := _identity(s)) in seen:
                    continue
                seen.add(own)
                take = len(s) + (-len(s) * percent // 100) + 1
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    rank = np.where(known[at] == s, counts[at], 0)
                    s = s[np.argsort(rank, kind="stable")] if rank.any() else s
                grams.append(s[:take])
                ids.append(own)
                sizes.append((len(s), take))
            n, take = np.array(sizes, np.int64).reshape(-1, 2).T
            place = np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), take)),
                 pa.array(np.repeat(n, take)), pa.array(np.repeat(n, take) - place)], ["gram", "set_id", "n", "rest"])

    return docs.select("text").mapInArrow(lead, "gram bigint, set_id bigint, n bigint, rest bigint")


def _marks(sets: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every ``set_id``; other ids may share it."""
    slot = F.pmod("set_id", F.lit(MARKS)) + 1
    rows = (sets.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    marks = np.zeros((MARKS // (8 * 4096), 4096), np.uint8)
    for r in rows:
        marks[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return marks.reshape(-1)


def _fragments(docs: DataFrame, ngram: int, sets: DataFrame) -> DataFrame:
    """``set_id, fragment, grams, odd``: the given sets, and a few more, each cut at the same
    n-grams. The first fragment carries the odd cells of the whole set. A set may stand here
    several times."""
    marks = docs.sparkSession.sparkContext.broadcast(_marks(sets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        done: set[int] = set()
        for _, found in _sets(batches, ngram):
            own = {}
            for s in found:
                if len(s) and (i := _identity(s)) not in done and marks.value[i % MARKS >> 3] >> (i % MARKS & 7) & 1:
                    own[i] = s
                    done.add(i)
            ends = np.array([np.r_[np.searchsorted(s, bounds), len(s)] for s in own.values()], np.int64).reshape(-1, FRAGMENTS)
            before = np.cumsum([0, *map(len, own.values())])[:-1].reshape(-1, 1)
            grams = pa.array(np.concatenate([np.empty(0, np.uint64), *own.values()]).view(np.int64))
            offsets = pa.array(np.r_[0, (ends + before).reshape(-1)].astype(np.int32))
            odd = [cells for s in own.values() for cells in (_odd_cells(s), *[None] * (FRAGMENTS - 1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array([*own], np.int64), FRAGMENTS)),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(own))),
                 pa.ListArray.from_arrays(offsets, grams), pa.array(odd, pa.list_(pa.int64()))],
                ["set_id", "fragment", "grams", "odd"])

    return (docs.select("text").mapInArrow(cut, _FRAGMENT).checkpoint())


def _only(fragments: DataFrame, pairs: DataFrame) -> DataFrame:
    """The fragments of the sets in the pairs, and a few more. The rest is left out before
    anything is shuffled."""
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    marks = fragments.sparkSession.sparkContext.broadcast(_marks(sets))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            slot = rows.column("set_id").to_numpy() % MARKS
            yield rows.filter(pa.array((marks.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))

    return fragments.mapInArrow(choose, _FRAGMENT)


def _within_bound(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose odd cells do not rule out that they are similar enough."""
    cells = (_only(fragments.filter("fragment = 0"), pairs).select("set_id", "odd").dropDuplicates(["set_id"]))
    words = F.least(F.size("oa"), F.size("ob"))

    def fold(odd: str):
        return F.transform(F.sequence(F.lit(0), words - 1), lambda i: F.aggregate(
            F.sequence(i, F.size(odd) - 1, words), F.lit(0).cast("bigint"), lambda x, k: x.bitwiseXOR(F.get(odd, k))))

    differing = F.aggregate(F.zip_with(fold("oa"), fold("ob"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda n, k: n + k)
    return (pairs.join(cells.select(F.col("set_id").alias("a"), F.col("odd").alias("oa")), "a")
            .join(cells.select(F.col("set_id").alias("b"), F.col("odd").alias("ob")), "b")
            .filter(differing * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent))
            .select("a", "b", "na", "nb"))


def _links(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` (of ``na, nb`` n-grams) that are similar enough."""
    pairs = packed(_within_bound(pairs, fragments, percent))
    fragments = _only(fragments, pairs).dropDuplicates(["set_id", "fragment"])
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("ga"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("gb"))
    parts = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    shared = (parts.join(left, ["a", "fragment"]).join(right, ["b", "fragment"])
              .groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("ga", "gb"))).alias("both")))
    return shared.filter(F.col("both") * 100 >= (F.col("na") + F.col("nb") - F.col("both")) * percent).select("a", "b")


def _split_ngrams(sets: DataFrame) -> DataFrame:
    """``gram, pairs``: the n-grams under which a leader can still link two components, with the
    number of pairs of a leader and another set in different components."""
    n, others = F.col("n").cast("double"), F.col("others").cast("double")
    return (sets.groupBy("gram", "component").agg(F.count("*").alias("n"), F.count_if(~F.col("leads")).alias("others"))
            .groupBy("gram").agg(F.count("*").alias("components"), F.max(F.col("n") > F.col("others")).alias("led"),
                                 F.sum(n).alias("n"), F.sum(n * n).alias("nn"),
                                 F.sum(others).alias("others"), F.sum(others * others).alias("oo"))
            .filter("led and components > 1")
            .select("gram", F.greatest(F.lit(1.0), (n * n - F.col("nn") - others * others + F.col("oo")) / 2).alias("pairs")))


def near_duplicates(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, set_id, digest`` (of the text).

    A document's set holds its distinct ``ngram``-word shingles (a shorter text is one
    shingle) over words between white space, with A-Z as a-z. Documents link when
    100 * intersection >= ``percent`` * union; ``component_id`` is the smallest id reachable
    by links. A document without words has an empty set and links with nothing. Rows that
    repeat an id are judged each by its own text; a row without an id links nothing and has
    no component. Sets and n-grams are told apart by 64-bit hashes. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    rows = _set_table(docs, ngram).checkpoint()
    classes = rows.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))

    docs = docs.filter("doc_id is not null")
    frequent = repeated_ngrams(docs, ngram).orderBy(F.desc("n"), "gram").limit(ORDERED).toArrow()
    known = frequent["gram"].to_numpy().view(np.uint64)
    by_gram = np.argsort(known)
    order = spark.sparkContext.broadcast((known[by_gram], frequent["n"].to_numpy()[by_gram]))

    leads = F.col("rest") * (100 + percent) >= F.col("n") * 2 * percent
    same = Window.partitionBy("gram").orderBy(F.desc("leads"), "set_id")
    differs = lambda other: F.coalesce(other != F.col("set_id"), F.lit(False))
    meeting = (_leading_ngrams(docs, ngram, percent, order).withColumn("leads", leads)
               .select("*", F.dense_rank().over(same).alias("place"), F.first("leads").over(same).alias("led"),
                       F.lag("set_id").over(same).alias("previous"), F.lead("set_id").over(same).alias("next"))
               .filter(F.col("led") & (differs(F.col("previous")) | differs(F.col("next"))))
               .drop("led", "previous", "next").checkpoint())
    fragments = _fragments(docs, ngram, meeting)

    links = spark.createDataFrame([], "a bigint, b bigint")
    later, compared, bound = meeting.withColumn("component", F.col("set_id")), 0, meeting.count()
    while left := (split := packed(_split_ngrams(later))).agg(F.sum("pairs")).first()[0]:
        until = GROWTH * compared + 1 if left > bound else None
        chosen = F.col("leads") if until is None else F.col("leads") & (F.col("place") <= until)
        leaders = later.filter(chosen).join(split.select("gram"), "gram").select(
            "gram", F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("rest").alias("ra"),
            F.col("place").alias("pa"), F.col("component").alias("ca"))
        pairs = (leaders.join(later.withColumnsRenamed({"set_id": "b", "n": "nb"}), "gram")
                 .filter((F.col("place") > F.col("pa")) & (F.col("ca") != F.col("component"))
                         & (F.least("na", "nb", "ra", "rest") * (100 + percent) >= (F.col("na") + F.col("nb")) * percent))
                 .select("a", "b", "na", "nb").distinct())
        links = links.union(_links(packed(pairs), fragments, percent))
        if until is None:
            break
        links, compared = shorten(links, 2), until
        near = links.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("near"))
        later = (meeting.filter(F.col("place") > compared).join(near, "set_id", "left")
                 .select(*meeting.columns, F.coalesce("near", "set_id").alias("component")).checkpoint())

    parts = connected_components(links)
    least = (classes.join(parts, classes["set_id"] == parts["node"], "left")
             .select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(smallest, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "set_id", "digest")


def drop_near_copies(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its
    columns; of several texts with that id, one. Rows without an id stay, texts without words
    too."""
    found = near_duplicates(docs, ngram, percent).filter("set_id is not null and doc_id is not null")
    first = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
    copies = found.join(first, "component_id").filter(F.struct("doc_id", "digest") != F.col("first"))
    return without(docs, copies)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all ``documents`` that share 85% of their 4-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), ngram=4, percent=85)
