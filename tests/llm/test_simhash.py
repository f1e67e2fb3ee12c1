"""Fingerprints and their links against brute force. All texts are made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loanbook.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest key connected with each key of ``prints``, by comparing all pairs."""
    label = {k: k for k in prints}
    pairs = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_documents_are_grouped_as_by_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "one two three", "ÄB ä b c d e", "x " * 700]
    for _ in range(40):
        base = draw.choices(words, k=draw.choice([5, 400, 1500]))
        for _ in range(5):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy).title())
    ids = draw.sample(range(10_000), len(texts))
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in zip(ids, texts)] + [(None, "one", 0, "x"), (ids[9], texts[9], 0, "x")],
                                  "doc_id long, text string, print int, component string")
    got = simhash.similar_documents(table).collect()
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    assert len(got) == len(texts) + 2
    label = plain_components(prints)
    for row in got:
        like = ids[4] if row["doc_id"] is None else row["doc_id"]
        assert (row["fingerprint"], row["component_id"]) == (f"{prints[like]:016x}", label[like])
    assert len(set(label.values())) < len(texts) - 40
    assert simhash.similar_documents(table.limit(0)).count() == 0


@pytest.mark.parametrize("small, large", [(64, 1 << 15), (3, 40), (1, 8)])
def test_links_of_dense_and_sparse_fingerprints(spark, monkeypatch, small, large):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small)
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
    draw = random.Random(small)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        centre = draw.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(7))) for _ in range(40)}
        prints |= {centre ^ draw.getrandbits(20) for _ in range(30)}  # alike in two segments
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()
    number = {s: i for i, s in enumerate(signed)}
    label = list(range(len(prints)))
    for _ in prints:
        before = list(label)
        for r in links:
            a, b = number[r["a"]], number[r["b"]]
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert label == list(plain_components(dict(enumerate(prints))).values())


def test_a_long_text_counts_every_shingle():
    draw = random.Random(1)
    text = " ".join(draw.choices("abcdefgh", k=3000))
    hashes = simhash.shingle_hashes(text, 4, 42)
    assert int(simhash.majority_bits(hashes, np.array([0, len(hashes)]))[1]) == plain_fingerprint(text)
