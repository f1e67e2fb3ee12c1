"""Each stage of the corpus pipeline, and all of them in a row, on small tables. All texts are made up for the tests."""

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, kept boolean"  # the last is an extra column with a name used inside


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice("the river bends past old mills while quiet boats drift under low bridges".split()) + draw.choice(" abcdefgh").strip()
                    for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("tables"))
    item = prose(900, 30)
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{where}/benchmark.parquet")
    copy = prose(1).split()
    copy[50] = "changed"
    texts = [prose(i) for i in range(60)] + [prose(0), " ".join(copy), prose(500) + " " + item + " " + prose(501), None, "", "12 34", "漢字" * 40]
    rows = [(i, t, "en" if t and i < 66 else None, True) for i, t in enumerate(texts)] + [(5, prose(5), "en", True), (None, prose(7), "en", True)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{where}/documents.parquet")
    return where


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = [*range(67), 5, None]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
        kept[name] = ids(out)
    without = lambda *gone: sorted([i for i in every if i not in gone], key=str)
    assert kept["language"] == without(63, 64, 65, 66)  # no letters, or none that the others have
    once = sorted({*every} - {0, None, 63}, key=str)  # of equal texts the largest id stays, and repeated rows once
    assert kept["exact_dedup"] == once
    assert kept["near_dedup"] == [i for i in once if i != 1]
    assert kept["decontaminate"] == without(62)


def test_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {*range(2, 62)}
