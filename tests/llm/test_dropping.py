"""The steps that drop documents name them by id and text: no other text goes with them."""

import pytest

from georoute.llm.decontamination import drop_contaminated
from georoute.llm.exact_dedup import drop_exact_copies
from georoute.llm.jaccard_join import drop_near_copies

SCHEMA = "doc_id bigint, text string, owner string"
LONG = " ".join(f"w{i}" for i in range(60))


def left(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (5, LONG.upper()), (5, "only here"), (5, "only here"), (7, f"{LONG} more"), (7, "seven"), (None, "no id"), (9, None)]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def test_exact_copies(docs):
    assert left(drop_exact_copies(docs)) == sorted(
        [(1, LONG), (5, "only here"), (7, f"{LONG} more"), (7, "seven"), (None, "no id"), (9, None)], key=str)
    assert drop_exact_copies(docs).columns == docs.columns


def test_near_copies(docs):
    assert left(drop_near_copies(docs.dropDuplicates())) == sorted(
        [(1, LONG), (5, "only here"), (7, "seven"), (None, "no id"), (9, None)], key=str)


def test_contaminated_texts(spark, docs):
    items = spark.createDataFrame([("q", " ".join(LONG.split()[:20]))], "item_id string, text string")
    assert left(drop_contaminated(docs.dropDuplicates(), items)) == sorted(
        [(5, "only here"), (7, "seven"), (None, "no id"), (9, None)], key=str)
