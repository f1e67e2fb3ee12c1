"""Language identification with a Kneser-Ney character language model for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import hashed_share, slices

ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
BITS = 16  # of a symbol
SPACE = 0  # the symbol of anything that is no letter


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """The symbol of every code point.

    A letter up to U+FFFF is its own symbol.  The rare ones beyond share the numbers, about 8,000,
    that stand for no character there: surrogates and private use.
    """
    table = np.array([chr(c).isalpha() for c in range(0x110000)]) * np.arange(0x110000)
    free = np.concatenate([np.arange(0xD800, 0xE000), np.arange(0xE000, 0xF900)])
    beyond = np.flatnonzero(table[1 << BITS :]) + (1 << BITS)
    table[beyond] = free[beyond % len(free)]
    return table.astype(np.uint16)


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A symbol for each character of the lower-cased texts, and where each text starts, with the end appended.

    Each text begins with a blank, and a run of characters that are no letters is one blank.
    """
    lowered = [" " + (t or "").lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    coded = letter_symbols()[points]
    at = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    keep = coded != SPACE
    keep[1:] |= coded[:-1] != SPACE
    keep[at[:-1]] = True
    return coded[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def grams(coded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The last ORDER symbols at every position, packed into 64 bits; blanks stand before a text."""
    out = coded.astype(np.uint64)
    for back in range(1, ORDER):
        earlier = np.zeros(len(coded), np.uint64)
        earlier[back:] = coded[:-back]
        for k in range(back):
            inside = at[:-1] + k
            earlier[inside[inside < at[1:]]] = SPACE
        out |= earlier << np.uint64(BITS * back)
    return out


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models of all languages over shared sorted arrays of packed n-grams.

    ``probabilities[n]`` has a row for each n-gram and a column for each language;
    ``backoff[n]`` the weight of the shorter n-gram after each context.  Logarithms are natural.
    """

    languages: list[str]
    keys: dict[int, np.ndarray]
    probabilities: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    backoff: dict[int, np.ndarray]
    unseen: np.ndarray  # log-probability of a symbol that no text had
    limits: np.ndarray | None = None  # cross-entropy above which a text is in none of the languages

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """``counts``: for each language the packed n-grams of length ORDER and how often each occurs."""
        languages = sorted(counts)
        model = cls(languages, {}, {}, {}, {}, np.zeros(len(languages)))
        by_order = {ORDER: {name: counts[name] for name in languages}}
        for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the different symbols before them
            mask = np.uint64((1 << BITS * n) - 1)
            by_order[n] = {name: np.unique(by_order[n + 1][name][0] & mask, return_counts=True) for name in languages}
        model.keys[1] = np.unique(np.concatenate([by_order[1][name][0] for name in languages]))
        single = np.full((len(model.keys[1]), len(languages)), 0.1)
        for j, name in enumerate(languages):
            single[np.searchsorted(model.keys[1], by_order[1][name][0]), j] += by_order[1][name][1]
        total = single.sum(axis=0) + 0.1
        model.probabilities[1], model.unseen = np.log(single / total), np.log(0.1 / total)
        for n in range(2, ORDER + 1):
            keys = np.unique(np.concatenate([by_order[n][name][0] for name in languages]))
            contexts = np.unique(keys >> np.uint64(BITS))
            own, weight = np.zeros((len(keys), len(languages))), np.ones((len(contexts), len(languages)))
            for j, (grams_seen, times) in enumerate(by_order[n][name] for name in languages):
                place = np.searchsorted(contexts, grams_seen >> np.uint64(BITS))
                total = np.bincount(place, times, len(contexts))
                kinds = np.bincount(place, minlength=len(contexts))
                weight[total > 0, j] = DISCOUNT * kinds[total > 0] / total[total > 0]
                own[np.searchsorted(keys, grams_seen), j] = (times - DISCOUNT) / total[place]
            shorter = np.exp(model.score(keys & np.uint64((1 << BITS * (n - 1)) - 1), n - 1))
            blended = own + weight[np.searchsorted(contexts, keys >> np.uint64(BITS))] * shorter
            model.keys[n], model.probabilities[n] = keys, np.log(blended)
            model.contexts[n], model.backoff[n] = contexts, np.log(weight)
        model.probabilities = {n: p.astype(np.float32) for n, p in model.probabilities.items()}
        return model

    def score(self, wanted: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log-probability of the last symbol of each n-gram after the others, a column for each language."""
        at, found = _lookup(self.keys[n], wanted)
        out = self.probabilities[n][at]
        if n == 1:
            out[~found] = self.unseen
        elif not found.all():
            rest = wanted[~found]
            context, known = _lookup(self.contexts[n], rest >> np.uint64(BITS))
            weight = np.where(known[:, None], self.backoff[n][context], 0)
            out[~found] = weight + self.score(rest & np.uint64((1 << BITS * (n - 1)) - 1), n - 1)
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability per symbol of each text in each language, and its number of symbols."""
        coded, at = symbols(texts)
        scores = self.score(grams(coded, at))
        sizes = np.diff(at)
        return -np.add.reduceat(scores, at[:-1], axis=0, dtype=np.float64) / sizes[:, None], sizes

    def too_strange(self, entropy: np.ndarray, sizes: np.ndarray, language: np.ndarray) -> np.ndarray:
        """True where even the best language explains a text far worse than it did any calibration text."""
        if self.limits is None:
            return np.zeros(len(entropy), dtype=bool)
        return entropy > self.limits[language] * (1.5 + 2 / np.sqrt(sizes))


def _gram_counts(rows: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            languages = np.array(batch["lang"].to_pylist(), dtype=object)
            texts = np.array(batch["text"].to_pylist(), dtype=object)
            for name in set(languages):
                keys, times = np.unique(grams(*symbols(list(texts[languages == name]))), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(times)],
                    names=["lang", "gram", "n"])

    found = (rows.mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    found["gram"] = found["gram"].to_numpy(np.int64).view(np.uint64)
    return {str(name): (g["gram"].to_numpy(), g["n"].to_numpy(np.int64)) for name, g in found.sort_values("gram").groupby("lang")}


def train(docs: DataFrame, docs_per_language: int = 2_000) -> LanguageModels | None:
    """Fit a model for every language of the labelled rows (doc_id, text, lang); None if there are none.

    A bounded sample is enough for a classifier: about ``docs_per_language`` rows
    of each language, chosen by a hash of doc_id.  A tenth of them only sets the
    cross-entropy above which a text counts as none of the languages.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not sizes:
        return None
    chosen: Column = reduce(lambda a, b: a | b, (
        (F.col("lang") == name) & hashed_share(F.col("doc_id"), min(1.0, docs_per_language / n))
        for name, n in sizes.items()))
    sample = labelled.where(chosen)
    calibration = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(10)) == 0
    counts = _gram_counts(sample.where(~calibration)) or _gram_counts(sample)
    if not counts:
        return None
    model = LanguageModels.fit(counts)
    index = {name: i for i, name in enumerate(model.languages)}
    seen = predict(sample.where(calibration), model).groupBy("lang_pred").agg(F.max("cross_entropy").alias("most")).collect()
    highest = {r["lang_pred"]: r["most"] for r in seen if r["lang_pred"] in index}
    if highest:
        model.limits = np.array([highest.get(name, max(highest.values())) for name in model.languages])
    return model


def predict(docs: DataFrame, model: LanguageModels | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The language of every document (doc_id, text): the one with the lowest cross-entropy per symbol.

    Returns doc_id, lang_pred, score (0 to 1, how far it is ahead of the others),
    cross_entropy and rejected.  A text that is NULL or has no letter is ``und``
    with score 0 and rejected; so is every text when there is no model.  A text
    far stranger than any calibration text keeps its nearest language but is rejected.
    Repeated rows are judged each for itself; ties go to the language first in the alphabet.
    Columns named in ``carry`` come along in a struct ``carried``; others are ignored.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), carried.alias("carried"))
    schema = ("doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean, carried "
              + rows.schema["carried"].dataType.simpleString())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 19)):
            n = batch.num_rows
            texts = batch["text"].to_pylist()
            names, score, lowest, strange = [UNDETERMINED] * n, np.zeros(n), np.full(n, np.nan), np.ones(n, dtype=bool)
            some = np.array([i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))], dtype=np.int64)
            if model is not None and len(some):
                entropy, sizes = model.cross_entropies([texts[i] for i in some])
                best = entropy.argmin(axis=1)
                lowest[some] = entropy[np.arange(len(some)), best]
                lead = (entropy - lowest[some][:, None]) * np.minimum(sizes, 100)[:, None]
                score[some] = 1 / np.exp(-lead).sum(axis=1)
                strange[some] = model.too_strange(lowest[some], sizes, best)
                for i, k in zip(some, best):
                    names[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names), pa.array(score), pa.array(lowest, from_pandas=True), pa.array(strange),
                 batch["carried"]],
                names=["doc_id", "lang_pred", "score", "cross_entropy", "rejected", "carried"])

    judged = rows.mapInArrow(judge, schema)
    return judged if carry else judged.drop("carried")
