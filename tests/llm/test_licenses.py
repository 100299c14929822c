"""Licence notices and their inheritance on a small made-up file tree."""

from georoute.llm.licenses import license_texts, scan_licenses


def test_notices_and_nearest_licence_directory(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {
        "LICENSE": (mit, "MIT", "notice", None), "a.txt": ("plain words", "MIT", "inherited", ""),
        "x/COPYING": (f"intro\n{gpl}", "GPL-3.0-only", "notice", None), "x/b.txt": ("", "GPL-3.0-only", "inherited", "x"),
        "x/y/z/c.txt": (None, "GPL-3.0-only", "inherited", "x"), "xy/d.txt": ("the license of version 3 is public", "MIT", "inherited", ""),
        "x/y/e.txt": ("text\n" * 900 + "# Licensed under the Apache License, Version 2.0.", "Apache-2.0", "notice", None),
        "x/y/f.txt": ("licensed " * 50_000, "GPL-3.0-only", "inherited", "x"),
    }
    rows = [(p, t, "own") for p, (t, *_) in files.items()] + [("a.txt", "plain words", "own")]
    table = spark.createDataFrame(rows, "path string, text string, license string").repartition(3)
    got = scan_licenses(table).collect()
    assert sorted((r["path"], r["license"], r["basis"], r["licensed_dir"]) for r in got) == sorted(
        (p, *files[p][1:]) for p, *_ in rows)


def test_no_licence_files_missing_paths_and_an_empty_table(spark):
    rows = [("a/b", "words"), (None, "Licensed under CC BY-NC 4.0"), (None, None)]
    table = spark.createDataFrame(rows, "path string, text string")
    got = [(r["path"], r["license"], r["basis"]) for r in scan_licenses(table).collect()]
    assert sorted(got, key=str) == [("a/b", None, None), (None, "CC-BY-NC-4.0", "notice"), (None, None, None)]
    assert scan_licenses(table.limit(0)).count() == 0


def test_notices_are_found_in_large_tables_and_in_longer_lines(spark):
    texts = {"a": ("This file is licensed under the Apache License, Version 2.0.", "Apache-2.0"),
             "b": ("As said elsewhere, this project is released under the MIT License and comes with several worked examples.", "MIT"),
             "c": ("# This work is licensed under the GNU General\n# Public License, version 3, by its authors.", "GPL-3.0-only"),
             "d": ("a licence to publish the general version of this work", None)}
    for others in (100, 100_000):
        plain = spark.range(others).selectExpr("concat('plain/', id) path", "'this file is a project and comes with the work' text")
        table = plain.union(spark.createDataFrame([(p, t) for p, (t, _) in texts.items()], "path string, text string"))
        got = {r["path"]: r["license"] for r in scan_licenses(table).filter("path not like 'plain/%'").collect()}
        assert got == {p: name for p, (_, name) in texts.items()}


def test_licence_files_are_known_by_their_whole_text(spark):
    texts = license_texts()
    rows = [(f"{k}/LICENSE", f"Copyright (c) 2021 Some Person\n\n{t.replace('MIT License', '')}") for k, t in texts.items()]
    prose = "The cat sat on the mat and looked to the end of the road, for it was the way of the cat to look. " * 40
    rows += [(f"{k}/src/a.txt", "plain words") for k in texts] + [("prose/LICENSE", prose), ("prose/a.txt", "plain words")]
    got = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {p: p.split("/")[0] if p.split("/")[0] in texts else None for p, _ in rows}
