"""Find licence notices in documents with a trained paragraph classifier."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import broadcast_if_small, checkpoint, hashed_share, stored, text_key

#: Notices of each licence family as projects commonly write them.
TEMPLATES = {
    "agpl-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the License."],
    "bsd-3-clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
                     "Released under the BSD 3-Clause License."],
    "bsd-2-clause": ["Released under the BSD 2-Clause License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Licensed under CC0 1.0 Universal.", "This work is dedicated to the public domain."],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License, either version 2 of the License, or any later version."],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License, either version 3 of the License, or any later version.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "lgpl-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "lgpl-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
}
#: Notices of other licences, which must not pass for one of the families; every second one sets the threshold.
OTHERS = ["Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-ND 4.0.",
          "Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
          "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Released under the Artistic License 2.0.",
          "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
          "Licensed under the Eclipse Public License, version 2.0.",
          "Licensed under the Apache License, Version 1.1.", "Licensed under the Open Software License, version 3.0.",
          "Released under the BSD 4-Clause License.", "Released under the Boost Software License.",
          "This work is licensed under the GNU General Public License, version 1.", "Licensed under the European Union Public Licence, version 1.2.",
          "This work is licensed under the GNU Free Documentation License, version 1.3.", "Released under the zlib License."]
#: Short names of each family, as package files and headers give them.
NAMES = {
    "agpl-3.0": ["AGPL-3.0", "AGPLv3"], "apache-2.0": ["Apache-2.0", "Apache 2"], "bsd-2-clause": ["BSD-2-Clause"], "bsd-3-clause": ["BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc0": ["CC0-1.0"], "gpl-2.0": ["GPL-2.0", "GPLv2"],
    "gpl-3.0": ["GPL-3.0", "GPLv3"], "isc": ["ISC License"], "lgpl-2.1": ["LGPL-2.1"], "lgpl-3.0": ["LGPL-3.0", "LGPLv3"], "mit": ["MIT License"],
    "mpl-2.0": ["MPL-2.0"],
}
OTHER_NAMES = ["Apache-1.1", "Artistic-2.0", "BSD-4-Clause", "BSL-1.0", "CC-BY-ND-4.0", "CC-BY-NC-ND-4.0", "EPL-2.0", "EUPL-1.2", "GPL-1.0", "OFL-1.1",
               "Unlicense", "WTFPL", "Zlib", "Gardeners' Licence", "Acme Licence"]
PHRASES = ["{}", "SPDX-License-Identifier: {}", "License: {}", "licensed under {}", "distributed under {}", "released under the {}", "{} or later", "{} only"]
#: Longer paragraphs of licence texts.
PARAGRAPHS = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability"],
    "apache-2.0": ["distributed on an as is basis, without warranties or conditions of any kind, either express or implied"],
}
#: Notices that belong to no licence in particular.
UNNAMED = ["Copyright 2019 by the authors.", "Copyright (c) 2021", "Copyright", "Copyleft", "Kept under the terms of a licence of our own.",
           "This file may not be copied or redistributed.", "Redistribution is not permitted.", "Used with permission of the copyright holder.",
           "Published under an open licence.", "Use of this work is governed by the licence agreement.", "See the LICENSE file for licence terms."]
#: Ordinary sentences that use the words of notices.
ORDINARY_SENTENCES = [
    "They gave us permission to film in the park.", "He asked for permission to speak.", "You need permission from your parents to go.",
    "Without permission nobody may enter the room.", "She has a license to drive a truck.", "His driving licence was taken away.",
    "My driver's license expired in June.", "The bar lost its liquor license last year.", "We renewed the fishing license for the summer.",
    "The doctor is licensed to practise in two states.", "A licensed guide leads the tour.", "The shop applied for a new licence.",
    "The city may license more taxis.", "All seats are reserved for members.", "All rights reserved by the organisers may be sold.",
    "A table was reserved by the company for dinner.", "The hotel reserved all rights to change the price.", "Human rights are for all people.",
    "The rights reserved for late guests are few.", "The house is now in the public domain of the town.", "The general public was invited to the fair.",
    "Call +1 555 0100 or 2 555 0199 after 3.", "Chapter 1 has 20 pages.", "It was 4 0 at half time in 2019.", "She spoke in public about her work.", "The library is open to the general public.", "The new version of the story is longer.",
    "Version 2 of the plan was better than version 1.", "They released the bird into the wild.", "The film was released in March.",
    "Food was distributed to all families.", "The judge explained copyright law to the students.", "A lawsuit about copyright was settled in court.",
    "The redistribution of land took many years.", "The tax redistributes wealth.", "The car is still under warranty.",
    "The software crashed again this morning.", "He bought new software for the office.", "Please bring a copy of this form.",
    "The work is done by three people.", "He works at MIT in Boston.", "She studied at MIT for four years.", "The apache helicopter landed.",
    "This work is hard.", "The source of the river is in the hills.", "The terms of the deal are not known.", "Artistic freedom matters to her."]
_VERSIONS = [["version 1", "v1", "license 1", "gpl 1", "apache 1"], ["version 2", "v2", "license 2", "gplv2", "gpl 2", "lgpl 2", "apache 2", "mpl 2"],
             ["version 3", "v3", "license 3", "gplv3", "gpl 3", "agpl 3", "agplv3", "lgpl 3", "lgplv3"]]
#: What tells related families, and other licences like them, apart: words and word pairs, those of one meaning together.
VARIANTS = [
    (["agpl-3.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0"],
     [["affero", "agpl", "agplv3"], ["lesser", "lgpl", "lgplv3", "library general"], ["free documentation"], ["2 1"], *_VERSIONS]),
    (["apache-2.0", "mpl-2.0"], _VERSIONS),
    (["bsd-2-clause", "bsd-3-clause"], [["2 clause"], ["3 clause"], ["4 clause"]]),
    (["cc-by", "cc-by-nc", "cc-by-sa"],
     [["sharealike", "sa", "share alike"], ["noncommercial", "nc", "non commercial"], ["noderivatives", "noderivs", "nd", "no derivatives"]]),
    (["isc", "mit"], [["without fee"], ["isc"]]),
]
UNKNOWN, ORDINARY = "unknown", "ordinary"  # a notice of no family known here; no notice at all
#: Words that the sample of plain paragraphs leaves out, since those may be notices.
GENERAL = r"licen[cs]\w*|copyright\w*|copyleft|redistribut\w*|rights\s+reserved|public\s+domain|permission\w*|©"
MIN_WEIGHT = 0.05
WORD = r"[^\p{L}\p{N}]+"


def _grams(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("©", " copyright "))


def _excerpts(text: str) -> list[set[str]]:
    """A notice as a whole and its longer parts."""
    words = _words(text)
    shortest, step = max(3, len(words) * 2 // 3), 1 + len(words) // 15
    return [_grams(words), *(_grams(words[i:j]) for i in range(0, len(words), step) for j in range(i + shortest, len(words) + 1, step))]


class LicenceModel:
    """Softmax regression on words and word pairs; ``weights`` has a value per class for each of them."""

    def __init__(self, classes: list[str], weights: dict[str, list[float]], bias: list[float], threshold: float, common: list[str]):
        self.classes, self.weights, self.bias, self.threshold = classes, weights, bias, threshold
        self.telling = self._telling(common)

    def _telling(self, common: list[str]) -> list[str]:
        """Words of which a paragraph must hold one to be a notice at all.

        Words are left out, the most common first, as long as all that are left out, together
        with their pairs, could not lift any kind of notice above ``ordinary``.
        """
        gaps = {g: np.maximum(np.array(w[:-1]) - w[-1], 0) for g, w in self.weights.items()}
        words = {w for g in gaps for w in g.split()}
        quiet: set[str] = set()
        reached = np.array(self.bias[:-1]) - self.bias[-1]
        for word in (w for w in common if w in words):
            more = sum(gap for g, gap in gaps.items() if word in g.split() and quiet.issuperset(set(g.split()) - {word}))
            if (reached + more <= 0).all():
                reached = reached + more
                quiet.add(word)
        return sorted(words - quiet)


def train(docs: DataFrame, max_paragraphs: int = 4_000) -> LicenceModel:
    """Tell notices, whole or in part, from ordinary sentences that use the same words and from about ``max_paragraphs`` other paragraphs of ``docs`` (doc_id, text).

    That bound on the sample is all a classifier needs; the rest of the corpus is not read for it.
    A paragraph's chance to be in a family must exceed what any second paragraph of the sample
    reaches, and one half; below that its family is unknown.
    """
    rows = docs.count()
    paragraphs = (docs.where(hashed_share(F.col("doc_id"), min(1.0, max_paragraphs / max(1, rows))))
                  .select(F.explode(F.split(F.lower("text"), "\n")).alias("p")).distinct()
                  .where(~F.col("p").rlike(GENERAL))
                  .orderBy(F.xxhash64("p"), "p").limit(2 * max_paragraphs))
    return _fit([_grams(_words(r["p"])) for r in paragraphs.collect()])


def _fit(others: list[set[str]]) -> LicenceModel:
    """Fit the model to the notices and to the words and word pairs of ``others``, half of which set the threshold."""
    classes = [*TEMPLATES, UNKNOWN, ORDINARY]
    unknown, ordinary = len(TEMPLATES), len(TEMPLATES) + 1
    foreign = [_grams(_words(n)) for n in [*OTHERS, *(p.format(n) for n in OTHER_NAMES for p in PHRASES)]]
    hard = [_grams(_words(n)) for n in ORDINARY_SENTENCES]
    examples = [(_grams(_words(n)), unknown) for n in UNNAMED] + [(g, unknown) for g in foreign[::2]]
    for label, (family, notices) in enumerate(TEMPLATES.items()):
        named = [p.format(n) for n in NAMES.get(family, []) for p in PHRASES]
        examples += [(g, label) for text in [*notices, *PARAGRAPHS.get(family, []), *named] for g in _excerpts(text)]
    vocabulary = {g: i for i, g in enumerate(sorted(set().union(*(g for g, _ in examples), *foreign, *hard)))}
    examples += [(g, ordinary) for g in [*hard, *others[::2], set()]]
    labels = np.array([label for _, label in examples])
    share = 1 / (np.bincount(labels, minlength=len(classes))[labels] * len(classes))  # each class weighs the same
    first = len(examples) - len(others[::2]) - 1 - len(hard)
    share[first : first + len(hard)] = 4 / len(classes) / len(hard)  # what is hard to tell apart weighs more
    share[: len(UNNAMED)] = 4 / len(classes) / len(UNNAMED)
    distinct: dict[tuple[frozenset[str], int], float] = defaultdict(float)
    for (grams, label), weight in zip(examples, share.tolist()):
        distinct[frozenset(grams & vocabulary.keys()), label] += weight
    x = np.zeros((len(distinct), len(vocabulary)), np.float32)
    for row, (grams, _) in enumerate(distinct):
        x[row, [vocabulary[g] for g in grams]] = 1
    y = np.eye(len(classes), dtype=np.float32)[[label for _, label in distinct]]
    share = np.array(list(distinct.values()), np.float32)
    w, b = np.zeros((len(vocabulary), len(classes)), np.float32), np.zeros(len(classes), np.float32)
    for _ in range(400):
        p = np.exp(x @ w + b)
        error = (p / p.sum(axis=1, keepdims=True) - y) * share[:, None]
        w -= 2.0 * (x.T @ error + 1e-4 * w)
        b -= 2.0 * error.sum(axis=0)
    w[np.abs(w) < MIN_WEIGHT] = 0
    highest = 0.5
    for grams in others[1::2] + foreign[1::2]:
        p = np.exp(w[[vocabulary[g] for g in grams if g in vocabulary]].sum(axis=0) + b)
        highest = max(highest, float(p[:unknown].max() / p.sum()))
    weights = {g: w[i].astype(float).tolist() for g, i in vocabulary.items() if w[i].any()}
    common = [w for w, _ in Counter(w for g in others for w in g).most_common()]
    return LicenceModel(classes, weights, b.astype(float).tolist(), min(highest, 0.9), common)


def _table(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """A small table of constant rows."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{columns}>>")))


def _known_notices() -> list[dict]:
    """Each family's notices and names as words, with the variants that each of them names."""
    rows = []
    for family, notices in TEMPLATES.items():
        variants = [same for families, lists in VARIANTS if family in families for same in lists]
        texts = [*notices, *PARAGRAPHS.get(family, []), *NAMES.get(family, [])]
        rows.append({"family": family, "variants": variants, "notices": [
            {"known": sorted(set(_words(t))), "named": [not _grams(_words(t)).isdisjoint(same) for same in variants]} for t in texts]})
    return rows


def _word_array(paragraph: str) -> Column:
    return F.array_remove(F.split(F.replace(F.lower(paragraph), F.lit("©"), F.lit(" copyright ")), WORD), "")


def _gram_array(words: str) -> Column:
    """The distinct words and word pairs, and '', which every paragraph has."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(F.array(F.lit("")), words, F.array_compact(pairs)))


def _overlap() -> Column:
    """The largest share of a notice's words that ``words`` holds, of notices that agree with ``grams`` on the variant."""
    named = F.transform("variants", lambda same: F.arrays_overlap("grams", same))
    shares = F.transform(F.filter("notices", lambda n: n["named"] == named),
                         lambda n: F.size(F.array_intersect("words", n["known"])) / F.size(n["known"]))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def scan(docs: DataFrame, model: LicenceModel, min_overlap: float = 0.6) -> DataFrame:
    """Every licence notice in the documents of ``docs`` (doc_id, text).

    A paragraph is a notice if the model takes it for one rather than for ordinary text; only those
    with one of the model's telling words can be, and are scored.  Equal paragraphs are scored once.
    A prediction is confirmed when the paragraph holds ``min_overlap`` of the words of one of the
    family's notices or names, and names the same variant and version.

    Returns a row per notice: doc_id, position (of the paragraph, from 0), paragraph, family
    (``unknown`` where the model is not sure enough), chance and confirmed.  NULL and empty
    texts have none, repeated rows have theirs each, and other columns are ignored.
    """
    spark = docs.sparkSession
    pattern = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(model.telling) + r")(?![\p{L}\p{N}])|©"
    found = stored(docs.where(F.col("text").rlike(pattern))
                   .select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "paragraph"))
                   .where(F.col("paragraph").rlike(pattern)).withColumn("key", text_key(F.col("paragraph"))))

    weights = _table(spark, [{"gram": g, "w": w} for g, w in [*model.weights.items(), ("", [0.0] * len(model.bias))]], "gram: string, w: array<double>")
    # Paragraphs are shuffled as text, which takes far less room than their words.
    logits = (found.select("key", "paragraph").distinct().select("key", _word_array("paragraph").alias("words"))
              .select("key", F.explode(_gram_array("words")).alias("gram"))
              .join(F.broadcast(weights), "gram").groupBy("key")
              .agg(*(F.exp(F.sum(F.col("w")[i]) + b).alias(f"e{i}") for i, b in enumerate(model.bias))))
    total = sum((F.col(f"e{i}") for i in range(len(model.bias))), F.lit(0.0))
    best = F.greatest(*(F.struct((F.col(f"e{i}") / total).alias("chance"), F.lit(name).alias("family"))
                        for i, name in enumerate(TEMPLATES)))
    # Dealt by another value than the key, so that a join too large to broadcast can split a paragraph that many documents share.
    notice = F.greatest(*(F.col(f"e{i}") for i in range(len(model.bias) - 1))) > F.col(f"e{len(model.bias) - 1}")
    scored = checkpoint(logits.where(notice).select("key", best.alias("best")).select("key", "best.*").repartition(F.xxhash64("key")))
    sure = F.col("chance") > model.threshold
    known = _table(spark, _known_notices(), "family: string, variants: array<array<string>>, notices: array<struct<known: array<string>, named: array<boolean>>>")
    return (found.join(broadcast_if_small(scored), "key").join(F.broadcast(known), "family")
            .withColumn("words", _word_array("paragraph")).withColumn("grams", _gram_array("words"))
            .select("doc_id", "position", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "chance",
                    (sure & (_overlap() >= min_overlap)).alias("confirmed")))
