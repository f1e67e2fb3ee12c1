"""Fill-in-middle texts against a plain version written here, with odd rows. All texts are made up for the tests."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from loanbook.llm import infill, jobs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, percent=50):
    text = text or ""
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    words = UNIT.findall(text)
    n = len(words)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", " ", "one", " \t two  words ", "ends with <P> inside", "a<b <", "<S", "ü 漢字   𝔘𝔫𝔦   é\r\n", "\x00 nul \x1f x",
         "P> S> M> <", "same", "same", "word " * 5000, "x" * 100_000]


def test_equals_the_plain_version_and_restores_every_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", 1) for i in range(20 * len(TEXTS))] + [(None, "no id at all", "x", 1), (3, "repeated id", "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    for percent in (50, 100):
        result = infill.fill_in_middle(table, percent=percent)
        got = result.withColumn("again", infill.restored(F.col("form"), F.col("output"))).collect()
        key = lambda r: tuple((v is None, v) for v in r)
        assert (sorted(((r["doc_id"], *r[1:6]) for r in got), key=key)
                == sorted(((i, *expected(i, text, percent)) for i, text, *_ in rows), key=key))
        assert sorted(r["again"] for r in got) == sorted(text or "" for _, text, *_ in rows)
        assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(table.limit(0)).count() == 0


def test_query_gives_digests_of_output_and_restored_text(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.infilled_documents(spark, str(tmp_path)).collect()}
    for i, text in rows:
        assert got[i]["output_sha256"] == sha256(expected(i, text)[4].encode()).hexdigest()
        assert got[i]["restored_sha256"] == sha256((text or "").encode()).hexdigest()
