"""Text operators on small rows: brute force, exact round trips and held-out accuracy, with odd rows in each table.

All texts, addresses and insults here are made up for the tests.
"""

import os
import random
import re
from hashlib import sha1, sha256
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import decontaminate, exact, fluency, language, licences, near, packing, toxicity, urls, warc
from loanbook.llm.wordcodes import word_codes

DOCS = "doc_id long, text string, row string, text_key string, key string"  # the last three are extra columns with names used inside


def docs(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts, first)], DOCS)


def prose(seed, n, words="the cat sat on a mat while seven old dogs slept under trees near our quiet river all day".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_id_once_and_leaves_no_gap(spark, tokenizer_file):
    texts = [None, "", "a", "two  blanks \n here", "ends with a blank ", "<|endoftext|> inside", *[prose(i, 40 * i) for i in range(12)], "a"]
    pieces = packing.pack(docs(spark, texts), tokenizer_file, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts, 1):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(p["tokens"]) // 4))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(docs(spark, []), tokenizer_file).count() == 0


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit_decreasing([6, 3, 7, 4, 2], 10) == [(1, 0), (0, 7), (0, 0), (1, 6), (2, 0)]


def test_exact_duplicates_keep_the_largest_id(spark):
    long = prose(1, 3000)
    texts = [long, "a", None, "", "A", long, "a ", long + "x"]
    table = docs(spark, texts).union(docs(spark, [long], 6)).union(spark.createDataFrame([(None, "a", "", "", "")], DOCS))
    got = exact.exact_duplicates(table).collect()
    assert len(got) == 10
    by_id = {r["doc_id"]: r for r in got}
    assert [by_id[i]["keep_id"] for i in range(1, 9)] == [6, 2, 4, 4, 5, 6, 7, 8]
    assert by_id[1]["group_size"] == 3 and by_id[1]["text_sha256"] == sha256(long.encode()).hexdigest()
    assert sum(r["kept"] for r in got) == 6 and not by_id[None]["kept"]
    assert exact.exact_duplicates(docs(spark, [])).count() == 0


@pytest.mark.parametrize("by_count", [False, True])
def test_near_duplicates_find_every_similar_pair(spark, by_count):
    base = [prose(i, 120).split() for i in range(6)]
    texts = [None, "", "one two", "one two", "One two three"]
    for i, words in enumerate(base):
        for edits in range(4):
            copy = list(words)
            for k in range(edits):
                copy[(17 * k + i) % 120] = f"new{k}"
            texts.append(" ".join(copy))
    got = {r["doc_id"]: r for r in near.near_duplicates(docs(spark, texts), by_count=by_count).collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * max(1, len(sets[a] | sets[b])):
            assert got[a + 1]["class_id"] == got[b + 1]["class_id"]
        elif not sets[a] & sets[b] and (sets[a] or sets[b]):
            assert got[a + 1]["class_id"] != got[b + 1]["class_id"]
    assert sum(r["kept"] for r in got.values()) == len({r["class_id"] for r in got.values()})
    assert near.near_duplicates(docs(spark, [])).count() == 0


def test_near_duplicates_compare_all_texts_of_mixed_buckets(spark, monkeypatch):
    """Pages of one template: all are alike, but only a few pairs are alike enough."""
    monkeypatch.setattr(near, "BLOCK_TEXTS", 40)  # so that buckets are cut into several blocks
    template, texts = prose(1, 300).split(), []
    for page in range(150):
        slots = random.Random(page).sample(range(2, 297, 6), 7)  # the first is the same in both texts of a pair
        for own in (slots[1:4], slots[4:]):
            words = list(template)
            for k in [slots[0], *own]:
                words[k] = f"page{page}slot{k}"
            texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    links, group = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            group = [group[a] if g == group[b] else g for g in group]
    got = {r["doc_id"]: r for r in near.near_duplicates(docs(spark, texts)).collect()}
    assert [got[i + 1]["links"] for i in range(len(texts))] == links
    assert len({(group[i], got[i + 1]["class_id"]) for i in range(len(texts))}) == len(set(group)) == len({r["class_id"] for r in got.values()})


def test_dropping_near_duplicates_keeps_one_of_repeated_rows(spark):
    text = prose(1, 100)
    table = docs(spark, [text, text + " end", "alone"]).union(docs(spark, [text + " end", "alone"], 2))
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(2, text + " end"), (3, "alone")]


def test_probability_jaccard_matches_its_definition():
    a, b = {1: 2.0, 2: 1.0, 5: 3.0}, {1: 1.0, 2: 4.0, 7: 1.0}
    every = {*a, *b}
    want = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in every) for d in {*a} & {*b})
    got = near.probability_jaccard(*(np.array(x) for x in (list(a), list(a.values()), list(b), list(b.values()))))
    assert got == pytest.approx(want)


def test_contamination_equals_brute_force(spark):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [prose(3, 30), "cat sat", "z " * 13, None, "", "É é", prose(4, 9), prose(5, 10)]
    texts = [None, "", "The CAT, sat!", "z " * 40, prose(3, 30)[20:], "x " + prose(4, 9) + " y", prose(5, 9), f"a {prose(5, 10).upper()} b", "é É É é"]
    grams = {}
    for i, item in enumerate(items, 1):
        w = words.findall((item or "").translate({c: c + 32 for c in range(65, 91)}))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            grams.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    benchmark = docs(spark, items).withColumnRenamed("doc_id", "item_id")
    got = {r["doc_id"]: r for r in decontaminate.contamination(docs(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts, 1):
        w, hit, found = words.findall((text or "").translate({c: c + 32 for c in range(65, 91)})), set(), set()
        for gram, names in grams.items():
            for k in range(len(w) - len(gram) + 1):
                if tuple(w[k : k + len(gram)]) == gram:
                    hit.update(range(k, k + len(gram)))
                    found |= names
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))
    assert not decontaminate.contamination(docs(spark, texts), benchmark.limit(0)).where("contaminated").count()


def test_languages_of_unseen_texts(spark):
    words = {"aa": "banana kanata salama ratana".split(), "bb": "kritz schmelt wurscht brenft".split()}
    rows = [(i, " ".join(random.Random(i).choices(words[name], k=30)), name) for i, name in enumerate(["aa", "bb"] * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = [tuple(r) for r in language.predict(docs(spark, ["salama banana kanata", "wurscht brenft", None, "12 !", ""]), model)
           .orderBy("doc_id").select("lang_pred", "rejected").collect()]
    assert got == [("aa", False), ("bb", False), ("und", True), ("und", True), ("und", True)]
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.predict(docs(spark, ["a"]), empty).first()["lang_pred"] == "und"


def test_toxicity_sees_through_disguises(spark):
    rows = [(i, prose(i, 30, "some plain words about gardens".split()) + (" you blorgface" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["a blorgface", "a bl0rgf4ce", "a b l o r g f a c e", "a blooooorgface", "plain gardens", None, ""]
    scores = [r["score"] for r in toxicity.score(docs(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[:4]) >= 0.7 and max(scores[4:]) < 0.5, scores
    assert toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int")).score("a") == 0.5


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made up for the test: the toxic word is rare, so that a part of the rows would not show it often enough.
    rows = spark.range(30_000).selectExpr("id as doc_id", "concat('plain garden ', id % 50, if(id % 7500 = 11, ' blorgface', '')) as text",
                                          "int(id % 7500 = 11) as toxic")
    assert toxicity.train(rows).score("a blorgface") >= 0.7
    texts = spark.createDataFrame([(1, "Same"), (2, "same"), (3, "same"), (4, None), (5, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, None)], "doc_id long, toxic int")
    assert sorted((r["doc_id"], r["toxic"]) for r in toxicity.labelled_texts(texts, labels).collect()) == [(1, 1), (3, 0), (4, 0)]


def test_very_long_words_are_restored_in_proportion():
    letters = toxicity.CharacterModel({"^^a": 9, "^ab": 9, "abc": 9, "bc$": 9, "bca": 5, "cab": 5, "aba": 1})
    assert letters.restore("4bc") == "abc" and letters.restore("abbbc") == "abc"
    assert letters.restore("4bc" * 300_000) == "abc" * 300_000
    assert letters.restore("1" * 100_000)


def test_recurrent_model_beats_word_frequencies(spark):
    texts = [prose(i, 80, ["ein", "das", "und"] if i % 2 else ["the", "and", "of"]) for i in range(120)]
    table = docs(spark, texts)
    counts = fluency.count_words(table)
    got = fluency.score(table.union(docs(spark, [None, "unheard"], 999)), counts, *fluency.train(table, counts)).toPandas().set_index("doc_id")
    assert got.loc[999, "n_tokens"] == 1 and got.loc[1000, "n_known"] == 1
    assert got.loc[:120, "score"].sum() > got.loc[:120, "base_score"].sum()


def test_recurrent_model_learns_from_every_text(spark):
    texts = [prose(i, 6, ["ein", "das", "und"] if i % 2 else ["the", "and", "of"]) for i in range(3_600)]
    models = []
    for first in (1, 50_000):  # which texts are learnt from must not hang on their ids
        table = docs(spark, texts, first).coalesce(1)
        models.append(fluency.train(table, fluency.count_words(table)))
    (words, model), (others, other) = models
    assert (words.classes == others.classes).all() and np.allclose(model.weights, other.weights, atol=1e-5)


def test_texts_are_encoded_once_for_all_passes(spark):
    codes = np.sort(word_codes(pa.array(["a b c"]))[0])
    words = fluency.Vocabulary(codes, np.ones(3), np.zeros(3, np.int64), np.zeros(fluency.CLASSES), 3, 3, 1)
    texts = ["B a  unheard", None, "", "c c"]
    encoded = fluency._encode(docs(spark, texts).select("text").coalesce(1), words).toArrow()["places"].combine_chunks()
    places, first = fluency._places(encoded, words)
    a, b, c = (int(np.searchsorted(codes, word_codes(pa.array([w]))[0][0])) for w in "abc")
    assert places.tolist() == [b, a, 3, c, c] and first.tolist() == [0, 3, 3, 3, 5]


def test_archives_round_trip(spark, scratch_dir):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 100_000, "\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {0: "3", 1: "2"}
    for i, r in got.items():
        assert r["payload_bytes"] == len((html[i] or "").encode())
        assert r["payload"] is None or (sha1(r["payload"]).digest() == sha1((html[i] or "").encode()).digest())
    record = warc.format_record("1", None, b"abc", "WRONG", None)
    with pytest.raises(ValueError):
        warc.parse_record(record)
    with pytest.raises(ValueError):
        warc.parse_record(record[:-3])


def test_archives_are_cut_by_size():
    records = [warc.format_record(str(i), None, random.Random(i).randbytes(size), "D", None) for i, size in enumerate([10, 90_000, 10, 300_000, 10, 70_000, 60_000])]
    archives = list(warc.build_archives(iter(records), most=100_000))
    assert [r for a in archives for r in warc.read_frames(a)] == records
    assert [len(list(warc.read_frames(a))) for a in archives if len(a) > 101_000] == [1]
    assert list(warc.build_archives(iter([]))) == []


def test_longest_rule_decides_and_labels_spread(spark):
    rules = [urls.Rule("allow", "com"), urls.Rule("block", "bad.com", "/ads/"), urls.Rule("allow", "www.bad.com", "/ads/")]
    rows = [(i, f"http://bad.com/ads/{i}") for i in range(60)] + [(100 + i, f"http://other.org/ads/{i}?q") for i in range(30)]
    rows += [(200, "HTTP://X.WWW.Bad.com/ads/1#t"), (201, None), (202, "no scheme"), (203, "http://com"), (204, "http://notbad.com/ads/1")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (got[1]["rule"], got[1]["verdict"]) == ("bad.com/ads/", "block")
    assert (got[100]["rule"], got[100]["verdict"], got[100]["template"]) == (None, "block", "/ads/*")
    assert (got[200]["host"], got[200]["rule"], got[200]["verdict"]) == ("x.www.bad.com", "www.bad.com/ads/", "allow")
    assert (got[201]["host"], got[202]["path"], got[203]["path"], got[204]["rule"]) == ("", "", "", "com/")


def test_licence_scan_keeps_less_on_disk_than_the_texts_hold(spark):
    texts = [f"{prose(i, 300)}. Licensed under CC BY 4.0." for i in range(300)]
    model = licences.train(docs(spark, [prose(i, 30) for i in range(60)]))
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    held = lambda: sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(shared) for f in files)
    before = held()
    assert licences.scan(docs(spark, texts), model).count() == 300
    assert 0 < held() - before < sum(map(len, texts))


def test_licences_are_named_and_confirmed(spark):
    plain = [prose(i, 20) + "\n" + prose(i + 50, 20) for i in range(80)]
    texts = ["x\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", None, "", "This work is licensed under the GNU General Public License, version 3."]
    got = licences.scan(docs(spark, texts + plain), licences.train(docs(spark, plain))).where("confirmed").collect()
    assert sorted((r["doc_id"], r["position"], r["family"]) for r in got) == [(1, 1, "mit"), (2, 0, "cc-by-nc"), (5, 0, "gpl-3.0")]


def test_reserved_rights_and_unfamiliar_notices_are_found(spark):
    plain = [prose(i, 20) + "\n" + prose(i + 50, 20) for i in range(80)]
    texts = ["x\nAll rights reserved.", "Copyleft", "Kept under the Gardeners' Licence.", "Released under the MIT License."]
    got = licences.scan(docs(spark, texts), licences.train(docs(spark, plain + texts))).collect()
    assert sorted((r["doc_id"], r["position"], r["family"], r["confirmed"]) for r in got) == [
        (1, 1, "all-rights-reserved", True), (2, 0, "unknown", False), (3, 0, "unknown", False), (4, 0, "mit", True)]


def test_notices_are_told_from_sentences_with_the_same_words(spark):
    """None of these lines is one that the model learns from."""
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "MIT License": "mit", "licensed under GPLv3": "gpl-3.0", "distributed under GPL-3.0-or-later": "gpl-3.0",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO FITNESS': "mit",
        "This project is licensed under the terms of the MIT license.": "mit", "Copyright 2020 Acme Corp. All rights reserved.": "all-rights-reserved",
        "Published under the Banana Public Licence 1.0.": "unknown", "© 2018 Jane Doe": "unknown"}
    sentences = [
        "She asked permission to leave the room.", "He renewed his driving license in May.", "All rights reserved by the hotel for late guests.",
        "The pilot holds a license for small planes.", "Permission to land was refused.", "The museum displays public domain paintings on Sundays.",
        "The warranty on my phone ran out.", "Our school is licensed by the state."]
    plain = [prose(i, 20) + "\n" + prose(i + 50, 20) for i in range(80)]
    got = licences.scan(docs(spark, [*notices, *sentences, None, ""]), licences.train(docs(spark, plain))).collect()
    assert {r["paragraph"]: r["family"] for r in got} == notices
    assert all(r["confirmed"] == (r["family"] != "unknown") for r in got)
    assert not licences.scan(docs(spark, []), licences.train(docs(spark, []))).count()


def test_other_variants_and_versions_are_not_confirmed_as_a_family(spark):
    plain = [prose(i, 20) + "\n" + prose(i + 50, 20) for i in range(80)]
    texts = {"Licensed under the Apache License, Version 1.1.": None, "Released under the BSD 4-Clause License.": None,
             "Licensed under CC BY-ND 4.0.": None, "Licensed under CC BY-NC-SA 4.0.": None, "Licensed under CC BY-SA 4.0.": "cc-by-sa",
             "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
             "This work is licensed under the GNU Affero General Public License, version 3.": "agpl-3.0",
             "Released under the ISC License.": "isc", "Licensed under the Apache License, Version 2.0.": "apache-2.0"}
    got = licences.scan(docs(spark, list(texts)), licences.train(docs(spark, plain))).collect()
    assert {r["paragraph"]: r["family"] if r["confirmed"] else None for r in got} == texts
