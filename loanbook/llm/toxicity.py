"""Score texts for toxicity after undoing leetspeak, spacing and repeated letters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import slices, stored, text_key

#: What a written character may stand for besides itself.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
FILLERS = ".-_*~'`^,:;/\\"
SWAP, DROP = log(0.05), log(0.02)  # channel: a letter written as something else; a letter repeated
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
EDGES = ".,;:?\"'()[]{}…«»"
CACHED_WORDS = 300_000


@dataclass
class CharacterModel:
    """Trigram model of letters within words: log-probability of a letter after two others."""

    triples: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.pairs: dict[str, int] = defaultdict(int)
        for gram, n in self.triples.items():
            self.pairs[gram[:2]] += n

    def score(self, gram: str) -> float:
        return log((self.triples.get(gram, 0) + 0.05) / (self.pairs.get(gram[:2], 0) + 2))

    def restore(self, written: str) -> str:
        """The likeliest word behind ``written``: Viterbi search over what each character may stand for.

        A path holds its letters as a chain of back-pointers.  What only one path is left for is
        settled at once, so time and memory grow in proportion to the length, however long the word.
        """
        settled: list[str] = []
        paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}  # by the last two letters: score and chain
        for c in written:
            step: dict[str, tuple[float, tuple | None]] = {}
            readings = [(r, SWAP) for r in LEET.get(c, "")]
            if c.isalpha():
                readings.append((c, 0.0))
            elif not readings:
                readings.append(("", 0.0 if c in FILLERS else DROP))
            for last, (total, chain) in paths.items():
                options = [*readings, ("", DROP)] if c == last[1] or last[1] in LEET.get(c, "") else readings
                for letter, cost in options:
                    state = last[1] + letter if letter else last
                    value = total + cost + (self.score(last + letter) if letter else 0.0)
                    if state not in step or value > step[state][0]:
                        step[state] = (value, (chain, letter) if letter else chain)
            paths = step
            if len(paths) == 1:
                [(state, (total, chain))] = paths.items()
                settled.extend(_unwound(chain))
                paths = {state: (total, None)}
        best = max(paths, key=lambda s: (paths[s][0] + self.score(s + "$"), s))
        return "".join([*settled, *_unwound(paths[best][1])])


def _unwound(chain: tuple | None) -> list[str]:
    """The letters of a chain of back-pointers, first to last."""
    letters = []
    while chain is not None:
        chain, letter = chain
        letters.append(letter)
    return letters[::-1]


def _odd(word: str) -> bool:
    """A word that may be disguised: letters mixed with other characters, or a letter three times in a row."""
    if word.isalpha():
        return any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))
    return sum(map(str.isalpha, word)) >= 1 and sum(c.isalpha() or c in LEET for c in word) >= 3


def features(word: str) -> list[str]:
    """A word as a whole and its stems of 4 to 6 letters."""
    return ["=" + word, *("^" + word[:k] for k in (4, 5, 6) if len(word) > k)]


def readings(word: str, letters: CharacterModel) -> set[str]:
    """The words that a lower-case token may be: itself without marks at its edges, and restored if it looks odd."""
    plain = word.strip(EDGES + "!")
    return {w for w in (plain, letters.restore(word.strip(EDGES)) if _odd(word.strip(EDGES)) else "") if len(w) > 2}


def _spaced(text: str, letters: CharacterModel) -> set[str]:
    """Words written with a blank after every letter, wherever they begin in such a run."""
    out = set()
    for run in SPACED.findall(text):
        joined = letters.restore(run.replace(" ", ""))
        out.update(joined[i : i + n] for i in range(len(joined)) for n in range(3, min(13, len(joined) - i + 1)))
    return out


@dataclass
class ToxicityModel:
    letters: CharacterModel
    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.seen: dict[str, tuple[str, ...]] = {}

    def _known(self, word: str) -> tuple[str, ...]:
        return tuple(f for r in readings(word, self.letters) for f in features(r) if f in self.weights)

    def active(self, text: str) -> set[str]:
        """The model's features in a whole text."""
        text = text.lower()
        out: set[str] = set()
        words = set(text.split())
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for word in words.difference(self.seen):
            self.seen[word] = self._known(word)
        out.update(*filter(None, map(self.seen.__getitem__, words)))
        out.update(f for w in _spaced(text, self.letters) for f in features(w) if f in self.weights)
        return out

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in self.active(text)))))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) judges, those of equal texts and labels once.

    Copies are found by their keys, so each text is moved only once.
    """
    keys = docs.select("doc_id", text_key(F.lower("text")).alias("text_key"))
    first = (keys.join(labels.where(F.col("toxic").isNotNull()), "doc_id").groupBy("text_key", "toxic")
             .agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic").distinct())
    return docs.select("doc_id", "text").join(first, "doc_id")


def _fit_weights(examples: DataFrame, size: int) -> tuple[list[float], float]:
    """Logistic regression with a small ridge penalty on rows of (active, toxic, n): 0/1 features, label and how often they occur."""
    vector = F.udf(lambda active: Vectors.sparse(size, active, [1.0] * len(active)), VectorUDT())
    rows = examples.select(vector("active").alias("features"), F.col("toxic").cast("double").alias("label"), F.col("n").cast("double").alias("weight"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=100).fit(rows)
    return fitted.coefficients.toArray().tolist(), float(fitted.intercept)


def train(labelled: DataFrame, max_features: int = 4_000, min_lift: float = 6.0) -> ToxicityModel:
    """Fit a model to all rows of (doc_id, text, toxic).

    Its features are the ``max_features`` words and stems that most set toxic texts
    apart.  Rows without a label are left out; without any labelled row every text
    scores 0.5.
    """
    rows = stored(labelled.where(F.col("toxic").isNotNull())
                  .select(F.lower(F.coalesce("text", F.lit(""))).alias("text"), F.col("toxic").cast("int")))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 16 << 20)):
            words: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                words.update(set(text.split()))
            found: dict[str, int] = defaultdict(int)
            for word, n in words.items():
                if (word := word.strip(EDGES)).isalpha():
                    framed = f"^^{word}$"
                    for i in range(len(framed) - 2):
                        found[framed[i : i + 3]] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             names=["gram", "n"])

    letters = CharacterModel({r["gram"]: r["n"] for r in rows.mapInArrow(triples, "gram string, n long")
                              .groupBy("gram").agg(F.sum("n").alias("n")).collect()})

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[str]] = {}
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            if len(seen) > CACHED_WORDS:
                seen.clear()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(text.split())
                seen.update((w, [f for r in readings(w, letters) for f in features(r)]) for w in words.difference(seen))
                for f in set().union(*map(seen.__getitem__, words)):
                    counts[f][0] += toxic
                    counts[f][1] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([b for b, _ in counts.values()], pa.int64()),
                 pa.array([n for _, n in counts.values()], pa.int64())], names=["feature", "bad", "n"])

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, total = sizes.get(1, 0), sum(sizes.values())
    if not total:
        return ToxicityModel(letters, {}, 0.0)
    counted = (rows.mapInArrow(evidence, "feature string, bad long, n long").groupBy("feature")
               .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where("bad >= 3"))
    share = min(max(toxic / total, 1e-6), 1 - 1e-6)
    lift = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))  # in standard deviations
    found = counted.where(lift >= min_lift).orderBy(lift.desc(), "feature").limit(max_features).collect()
    if not found:
        return ToxicityModel(letters, {}, log(share / (1 - share)))
    chosen = [r["feature"] for r in found]
    telling = {i for i, r in enumerate(found) if r["bad"] >= 0.95 * r["n"]}
    model = ToxicityModel(letters, dict.fromkeys(chosen, 0.0), 0.0)
    index = {f: i for i, f in enumerate(chosen)}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            times: Counter[tuple[tuple[int, ...], int]] = Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                active = sorted(index[f] for f in model.active(text))
                times[tuple(active), toxic] += 1
                if toxic:  # one telling word must do, though most toxic texts have several
                    by_stem = defaultdict(list)
                    for i in telling.intersection(active):
                        by_stem[chosen[i][1:5]].append(i)
                    times.update((tuple(sorted(own)), 1) for own in by_stem.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in times], pa.list_(pa.int32())), pa.array([t for _, t in times], pa.int32()),
                 pa.array(times.values(), pa.int64())], names=["active", "toxic", "n"])

    weights, bias = _fit_weights(stored(rows.mapInArrow(examples, "active array<int>, toxic int, n long")
                                        .groupBy("active", "toxic").agg(F.sum("n").alias("n"))), len(chosen))
    return ToxicityModel(letters, {f: w for f, w in zip(chosen, weights) if abs(w) > 1e-3}, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """How toxic each whole text of ``docs`` (doc_id, text) is, from 0 to 1.

    Returns a row per input row: doc_id and score.  NULL and empty texts score as a
    text without any telling word; repeated rows score alike; other columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([model.score(t or "") for t in batch["text"].to_pylist()], pa.float64())],
                names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(judge, "doc_id long, score double"))
