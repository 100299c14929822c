"""Licences of source and text files.

Every stretch of a file as long as a licence notice is compared with it by the cosine of
sparse TF-IDF vectors, so neither the words around a notice nor line ends matter. Licence
files are also compared as a whole with the full texts of licences. A file with either has
that licence. Any other file takes the licence of the nearest directory above it that holds a
licence file. Document frequencies of all words come from all files.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georoute.session import ensure_checkpoint_dir

#: Notices as they stand in headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Least cosine between a stretch of text and a notice.
SIMILAR = 0.7
#: Least cosine between a licence file and the text of a licence; it is higher, as long texts
#: share many common words.
SAME_TEXT = 0.9
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"


def license_texts() -> dict[str, str]:
    """The full texts of licences, by SPDX identifier."""
    folder = resources.files("georoute.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir() if f.name.endswith(".txt")}


def terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def term_weights(files: DataFrame, count: int) -> DataFrame:
    """``term, idf``: the inverse document frequency of every term of ``count`` files."""
    return (files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
            .groupBy("term").agg(F.count("*").alias("n"))
            .select("term", (F.log((count + 1) / (1 + F.col("n"))) + 0.1).alias("idf")))


def vectors_of(texts: dict[str, str], weights: DataFrame, count: int) -> dict[str, dict[str, float]]:
    """The weighted terms of each text; terms that no file has weigh most."""
    idf = {r["term"]: r["idf"] for r in weights.filter(F.col("term").isin(vocabulary(texts))).collect()}
    return {name: {t: n * idf.get(t, math.log(count + 1) + 0.1) for t, n in Counter(notice_terms(text)).items()}
            for name, text in texts.items()}


def vocabulary(notices: dict[str, str]) -> list[str]:
    return sorted({t for text in notices.values() for t in notice_terms(text)})


def notice_terms(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def telling_terms(vectors: dict[str, dict[str, float]], least: float) -> list[str]:
    """Terms of which a text must hold one to reach the cosine ``least`` with any notice: the
    heaviest of each notice, until the others are too light to reach it."""
    found = set()
    for vector in vectors.values():
        rest, whole = sum(w * w for w in vector.values()), sum(w * w for w in vector.values())
        for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if rest < least * least * whole:
                break
            found.add(term)
            rest -= weight * weight
    return sorted(found)


def _stretches(words: Column, name: str, length: int, vector: dict[str, float], least: float) -> Column:
    """Those stretches of ``length`` words that can reach the cosine ``least`` with the notice:
    it is at most the share of the notice's vector whose terms they hold."""
    whole = sum(w * w for w in vector.values())
    held = lambda part: sum((F.when(F.array_contains(part, t), w * w).otherwise(0.0) for t, w in vector.items()), F.lit(0.0))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    parts = F.filter(F.transform(starts, lambda i: F.slice(words, i, length)), lambda part: held(part) >= least * least * whole * (1 - 1e-9))
    return F.transform(parts, lambda part: F.struct(F.lit(name).alias("license"), F.array_join(part, " ").alias("stretch")))


def notice_matches(files: DataFrame, weights: DataFrame, count: int, notices: dict[str, str] = NOTICES,
                   least: float = SIMILAR) -> DataFrame:
    """``file, license, score``: the best notice of every file (by the hash column ``file``)
    that has a stretch with a cosine of at least ``least`` to one. ``weights`` are those of all
    terms of the ``count`` files."""
    vectors = vectors_of(notices, weights, count)
    lengths = {name: len(notice_terms(text)) for name, text in notices.items()}
    telling, reach = telling_terms(vectors, least), max(lengths.values())

    # Only the words around telling terms are looked at, and equal surroundings once a file.
    words = (files.select("file", F.lower("text").alias("text")).filter(F.exists(F.array(*map(F.lit, telling)), lambda t: F.contains(F.col("text"), t)))
             .select("file", terms(F.col("text")).alias("words")))
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(telling), i + 1)))
    first = lambda i: F.greatest(i - reach + 1, F.lit(1))
    around = F.transform(places, lambda i: F.array_join(F.slice("words", first(i), i + reach - first(i)), " "))
    near = words.select("file", F.explode(F.array_distinct(around)).alias("near")).select("file", F.split("near", " ").alias("near"))
    found = near.select("file", F.explode(F.concat(*(_stretches(F.col("near"), k, lengths[k], v, least) for k, v in vectors.items()))).alias("s"))
    found = found.select("file", "s.license", "s.stretch").distinct().checkpoint()

    counts = (found.select("license", "stretch").distinct().select("license", "stretch", F.explode(F.split("stretch", " ")).alias("term"))
              .groupBy("license", "stretch", "term").agg(F.count("*").alias("n")).join(weights, "term"))
    entries = {f"{k} {t}": w for k, v in vectors.items() for t, w in v.items()}
    other = F.coalesce(F.create_map(*(F.lit(x) for p in entries.items() for x in p))[F.concat_ws(" ", "license", "term")], F.lit(0.0))
    norms = F.create_map(*(F.lit(x) for k, v in vectors.items() for x in (k, math.hypot(*v.values()))))
    own = F.col("n") * F.col("idf")
    scores = (counts.groupBy("license", "stretch").agg(F.sum(own * other).alias("dot"), F.sqrt(F.sum(own * own)).alias("norm"))
              .select("license", "stretch", (F.col("dot") / F.col("norm") / norms[F.col("license")]).alias("score")).filter(F.col("score") >= least))
    return (found.join(scores, ["license", "stretch"]).groupBy("file").agg(F.max(F.struct("score", "license")).alias("best"))
            .select("file", "best.license", "best.score"))


def text_matches(files: DataFrame, weights: DataFrame, count: int, texts: dict[str, str], least: float = SAME_TEXT) -> DataFrame:
    """``file, license, score``: the licence text most like each whole file, if their cosine is
    at least ``least``. ``weights`` are as in ``notice_matches``."""
    vectors = vectors_of(texts, weights, count)
    names = sorted(vectors)
    table = files.sparkSession.createDataFrame([(t, [vectors[k].get(t, 0.0) for k in names]) for t in vocabulary(texts)],
                                               "term string, parts array<double>")
    counts = (files.select("file", F.explode(terms(F.col("text"))).alias("term")).groupBy("file", "term").agg(F.count("*").alias("n"))
              .join(weights, "term").join(F.broadcast(table), "term", "left"))
    own = F.col("n") * F.col("idf")
    sums = counts.groupBy("file").agg(F.sqrt(F.sum(own * own)).alias("norm"),
                                      *(F.coalesce(F.sum(own * F.col("parts")[i]), F.lit(0.0)).alias(f"dot{i}") for i in range(len(names))))
    scores = F.array_max(F.array(*(F.struct((F.col(f"dot{i}") / F.col("norm") / math.hypot(*vectors[k].values())).alias("score"), F.lit(k).alias("license"))
                                   for i, k in enumerate(names))))
    return sums.select("file", scores.alias("best")).filter(F.col("best.score") >= least).select("file", "best.license", "best.score")


def scan_licenses(files: DataFrame, notices: dict[str, str] = NOTICES, least: float = SIMILAR) -> DataFrame:
    """``path, license, score, basis, licensed_dir`` of every file of ``path, text``.

    ``basis`` is ``notice`` for a file with a notice or, in a licence file, a whole licence text
    of its own, which goes before notices in it, and ``inherited`` for one below
    a directory whose licence file has one; ``licensed_dir`` is that directory. Of several
    licence files in a directory the best match counts, then the name that sorts last. Files
    without a licence, and those without a path or text of their own, have nulls. Repeated
    rows get equal answers; other columns are ignored.
    """
    ensure_checkpoint_dir(files.sparkSession)
    parent = F.regexp_replace("path", "/?[^/]*$", "")
    files = files.select("path", "text").withColumns({"file": F.xxhash64("path", "text"), "dir": parent})
    count = files.count()
    weights = term_weights(files, count).checkpoint()
    named = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)
    whole = text_matches(files.filter(named), weights, count, license_texts()).withColumn("whole", F.lit(True))
    found = (notice_matches(files, weights, count, notices, least).withColumn("whole", F.lit(False)).unionByName(whole)
             .groupBy("file").agg(F.max(F.struct("whole", "score", "license")).alias("best"))
             .select("file", "best.license", "best.score").checkpoint())
    own = files.select("path", "file", "dir").join(found, "file", "left").checkpoint()
    licensed = (own.filter(F.col("license").isNotNull() & named)
                .groupBy("dir").agg(F.max(F.struct("score", "license")).alias("best")).withColumnRenamed("dir", "above"))
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (own.select("dir").filter("dir is not null").distinct().select("dir", F.explode(F.array_distinct(above)).alias("above"))
               .join(licensed, "above").groupBy("dir")
               .agg(F.max_by(F.struct("above", "best.license", "best.score"), F.length("above")).alias("near")))
    direct = F.col("license").isNotNull()
    return own.join(nearest, "dir", "left").select(
        "path", F.coalesce("license", "near.license").alias("license"), F.coalesce(own["score"], "near.score").alias("score"),
        F.when(direct, "notice").when(F.col("near").isNotNull(), "inherited").alias("basis"),
        F.when(~direct, F.col("near.above")).alias("licensed_dir"))
