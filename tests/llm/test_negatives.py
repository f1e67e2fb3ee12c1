"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loanbook.llm import negatives

NAN, INF = float("nan"), float("inf")


def expected(rows):
    whole = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[i] = min(whole.get(i, row), row)
    found = []
    for anchor, (label, q) in whole.items():
        if anchor % 5:
            continue
        score = {i: sum(a * b for a, b in zip(q, v)) for i, (_, v) in whole.items()}
        ranked = sorted((i for i in whole if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if whole[i][0] == label][:5]:
            fit = [i for i in ranked if whole[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found += [(anchor, positive, r, i, score[positive], score[i]) for r, i in enumerate(fit[:3], 1)]
    return sorted(found)


def clustered(draw, n, spread, dimensions=6):
    centres = [[draw.gauss(0, 1) for _ in range(dimensions)] for _ in range(8)]
    for i in range(n):
        long = draw.choice([0.1, 1, 1, 5])
        yield (i, [long * (c + draw.gauss(0, spread)) for c in draw.choice(centres)], draw.randrange(4))


@pytest.mark.parametrize("spread, block, bucket", [(0.05, 1 << 14, 4096), (0.05, 100, 32), (2.0, 60, 16)])
def test_equals_comparing_all_pairs(spark, monkeypatch, spread, block, bucket):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    draw = random.Random(bucket)
    rows = list(clustered(draw, 400, spread))
    rows += [(1000 + i, rows[3][1], i % 4) for i in range(60)]  # many ties
    rows += [(2000, None, 1), (2005, [1.0, None] * 3, 1), (2010, [NAN] * 6, 1), (2015, [INF] * 6, 1), (2020, [0.0] * 6, 1), (2025, [], 2),
             (2030, [1.0, 2.0], 1), (2035, [1.0] * 6, None), (None, [1.0] * 6, 1), (5, rows[5][1], rows[5][2]), (10, [9.0] * 6, 0)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<float>, label int, vector string, rank int")
    exact = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]  # as rounded to single precision
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    want = expected(exact)
    assert len(want) > 500
    assert sorted(tuple(r) for r in got) == want
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
