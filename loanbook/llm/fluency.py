"""Log-likelihood of whole documents under a gated recurrent language model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import checkpoint, slices
from loanbook.llm.wordcodes import mix, word_codes

TOPICS, LEVELS = 8, 4
RARE, END = TOPICS * LEVELS, TOPICS * LEVELS + 1  # classes of all rarer words, and of the end of a text
CLASSES = END + 1
HIDDEN = 16
WINDOW = 32  # tokens after which gradients stop; the state goes on


@dataclass
class Vocabulary:
    """The frequent words' codes, in order, with count and class; sizes of all classes; totals over all words."""

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    tokens: int
    words: int
    ends: int

    @property
    def place_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.codes))

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), dtype=bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes


class GatedModel:
    """A minimal gated recurrent unit over word classes, with a softmax over the next class.

    state = (1 - z) * state + z * candidate; gate z and candidate see the last class and the state.
    Texts are columns of every matrix, so that numpy works along rows of many texts, not of a few units.
    """

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(CLASSES, 2 * HIDDEN), (HIDDEN, 2 * HIDDEN), (HIDDEN, CLASSES), (1, CLASSES)]
        sizes = [a * b for a, b in shapes]
        if weights is None:
            weights = np.random.default_rng(7).normal(0, 0.1, sum(sizes))
        self.weights = weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.w_in, self.w_state, self.w_out, self.b_out = (p.reshape(s) for p, s in zip(parts, shapes))
        self.by_class = np.ascontiguousarray(self.w_in.T)

    def step(self, last: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        drive = self.w_state.T @ state
        drive += np.take(self.by_class, last, axis=1, mode="clip")
        drive[:HIDDEN] *= 0.5
        np.tanh(drive, out=drive)
        gate, candidate = drive[:HIDDEN], drive[HIDDEN:]
        gate *= 0.5  # half a hyperbolic tangent of half the drive, and a half: the logistic function
        gate += 0.5
        after = candidate - state
        after *= gate
        after += state
        return after, gate, candidate

    def odds(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of the next class, less the largest of each text, and their exponentials."""
        logits = self.w_out.T @ state
        logits += self.b_out.T
        logits -= logits.max(axis=0)
        return logits, np.exp(logits)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray, valid: np.ndarray):
        """Back-propagation through one window (steps x texts); returns the gradient and the state after it."""
        kept, grads = [], [np.zeros_like(w) for w in (self.w_in, self.w_state, self.w_out, self.b_out)]
        for last in inputs:
            after, gate, candidate = self.step(last, state)
            kept.append((state, after, gate, candidate))
            state = after
        back, texts, classes = np.zeros_like(state), np.arange(state.shape[1]), np.arange(CLASSES)[:, None]
        drive = np.empty((2 * HIDDEN, len(texts)), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            before, after, gate, candidate = kept[t]
            _, error = self.odds(after)
            error *= valid[t] / error.sum(axis=0)
            error[targets[t], texts] -= valid[t]
            grads[2] += after @ error.T
            grads[3] += error.sum(axis=1)
            back += self.w_out @ error
            through = back * gate
            back -= through
            drive[:HIDDEN] = through * (candidate - before) * (1 - gate)
            drive[HIDDEN:] = through * (1 - candidate * candidate)
            grads[0] += (classes == inputs[t]).astype(np.float32) @ drive.T
            grads[1] += before @ drive.T
            back += self.w_state @ drive
        return np.concatenate([g.ravel() for g in grads]) / max(1.0, float(valid.sum())), state


def _side_by_side(classes: np.ndarray, first: np.ndarray, columns: int = 4096) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
    """Texts of similar length as columns: their indices, and their classes window by window.

    A window is a matrix (steps x texts) of the texts that reach it, longest first, with -1 after an end.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")

    def windows(texts: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, int(sizes[texts[0]]), WINDOW):
            texts = texts[: int((sizes[texts] > start).sum())]
            at = start + np.arange(min(WINDOW, int(sizes[texts[0]]) - start))[:, None]
            inside = at < sizes[texts]
            yield np.where(inside, classes[np.where(inside, first[texts] + at, 0)], -1)

    for start in range(0, len(order), columns):
        yield order[start : start + columns], windows(order[start : start + columns])


def _train_on(model: GatedModel, groups: Iterator[tuple[np.ndarray, Iterator[np.ndarray]]], rate: float) -> tuple[GatedModel, int]:
    """One pass over the texts with truncated back-propagation; the state is carried from window to window."""
    weights, square, seen = model.weights.copy(), np.full_like(model.weights, 1e-6), 0
    for texts, windows in groups:
        live = GatedModel(weights)
        state = np.zeros((HIDDEN, len(texts)), np.float32)
        previous = np.full((1, len(texts)), END)
        for targets in windows:
            width = targets.shape[1]
            state = state[:, :width]
            inputs = np.concatenate([previous[:, :width], targets[:-1]])
            gradient, state = live.gradient(np.maximum(inputs, 0), np.maximum(targets, 0), state, (targets >= 0).astype(np.float32))
            square = 0.99 * square + 0.01 * gradient**2
            weights = weights - rate * gradient / (np.sqrt(square) + 1e-4)
            live, previous = GatedModel(weights), targets[-1:]
            seen += int((targets >= 0).sum())
    return GatedModel(weights), seen


def _score_classes(model: GatedModel, texts: int, windows: Iterator[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each column's classes, with the state carried through the whole text."""
    total, state, last = np.zeros(texts), np.zeros((HIDDEN, texts), np.float32), np.full(texts, END)
    for now in (step for window in windows for step in window):
        width = int((now >= 0).sum())
        now = now[:width]
        state, _, _ = model.step(last[:width], state[:, :width])
        logits, odds = model.odds(state)
        total[:width] += logits[now, np.arange(width)] - np.log(odds.sum(axis=0))
        last = now
    return total


def _classes(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens with each text's end, where texts start, and of the words alone: code, place, if frequent."""
    codes, first = word_codes(texts)
    at, frequent = vocabulary.look_up(codes)
    word_classes = np.where(frequent, vocabulary.classes[at] if len(vocabulary.codes) else 0, RARE)
    return np.insert(word_classes.astype(np.int8), first[1:], END), first + np.arange(len(first)), codes, at, frequent


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Put classes and text starts of several slices together, so that long texts run side by side."""
    before = np.concatenate([[0], np.cumsum([len(classes) for classes, _ in parts])])
    starts = [first[:-1] + b for (_, first), b in zip(parts, before)]
    return np.concatenate([c for c, _ in parts] or [np.zeros(0, np.int8)]), np.concatenate([*starts, before[-1:]]).astype(np.int64)


def _encode(text: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as the places of its words in the vocabulary, its length for all rarer ones; hashed once, to be read many times."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 4 << 20)):
            codes, first = word_codes(batch["text"])
            at, frequent = vocabulary.look_up(codes)
            places = np.where(frequent, at, len(vocabulary.codes)).astype(vocabulary.place_type)
            whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64) * places.itemsize), pa.py_buffer(places)])
            yield pa.RecordBatch.from_arrays([whole.cast(pa.binary())], names=["places"])

    return checkpoint(text.mapInArrow(encode, "places binary"))


def _places(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words of encoded texts, and the index of each text's first word, with the end appended."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]].view(vocabulary.place_type), (at - at[0]) // vocabulary.place_type.itemsize


def _topics(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = 4) -> np.ndarray:
    """Topic of each frequent word: a mixture of unigrams fitted to all texts by expectation maximisation.

    Words first lean to topics by their codes, so that texts with the same words begin alike in every task.
    """
    table = np.stack([vocabulary.counts * np.exp(3 * (mix(vocabulary.codes + np.uint64(k + 1)) / 2.0**64 - 0.5)) for k in range(TOPICS)], axis=1)

    def weigh(logs: np.ndarray):
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((TOPICS, len(vocabulary.codes)))
            for batch in (part for whole in batches for part in slices(whole, "places")):
                places, first = _places(batch["places"], vocabulary)
                frequent = places < len(vocabulary.codes)
                words, sizes = places[frequent].astype(np.int64), np.diff(np.concatenate([[0], np.cumsum(frequent)])[first])
                sizes = sizes[sizes > 0]
                if not len(sizes):
                    continue
                starts = np.cumsum(sizes) - sizes
                score = np.stack([np.add.reduceat(row[words], starts) for row in logs], axis=1)
                score /= np.sqrt(sizes)[:, None]  # softer, so that early rounds can still change their mind
                belief = np.exp(score - score.max(axis=1, keepdims=True))
                belief /= belief.sum(axis=1, keepdims=True)
                for k in range(TOPICS):
                    total[k] += np.bincount(words, np.repeat(belief[:, k], sizes), total.shape[1])
            seen = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row[seen]) for row in total)], names=["i", *names])
        return part

    names = [f"t{k}" for k in range(TOPICS)]
    for _ in range(rounds if len(vocabulary.codes) else 0):
        logs = np.ascontiguousarray(np.log((table + 0.01) / (table + 0.01).sum(axis=0)).T)
        found = (encoded.mapInArrow(weigh(logs), "i long, " + ", ".join(f"{n} double" for n in names))
                 .groupBy("i").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        table = np.zeros_like(table)
        table[found["i"].to_numpy(np.int64)] = found[names].to_numpy()
    return ((table + 0.01) / (table + 0.01).sum(axis=0)).argmax(axis=1)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``docs``: code (of the word) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 4 << 20)):
            codes, times = np.unique(word_codes(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times)], names=["code", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, counts: DataFrame, frequent_share: float = 5e-6) -> tuple[Vocabulary, GatedModel]:
    """Fit the model to all of ``docs`` (doc_id, text), whose word counts are ``counts``.

    Words with more than ``frequent_share`` of all tokens, at most 200,000 by that very
    condition, get a class of their topic and frequency; all others share one.  Topics and weights
    are learnt from every text.  Each task trains on its own part of the texts, and the
    weights are averaged by tokens; a second, finer pass goes on from these.
    """
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    rows = docs.count()
    common = counts.where(F.col("n") > max(1.0, frequent_share * totals["n"])).toPandas()
    codes = common["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    codes, times = codes[order], common["n"].to_numpy(np.int64)[order]
    vocabulary = Vocabulary(codes, times, np.zeros(len(codes), np.int64), np.zeros(CLASSES), totals["n"] + rows,
                            totals["v"] + (rows > 0), rows)

    encoded = _encode(docs.select(F.col("text").cast("string").alias("text")), vocabulary)
    topics = _topics(encoded, vocabulary)
    rank = np.empty(len(codes), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(codes))
    mass = np.cumsum(times[np.argsort(rank)])[rank] / max(1, times.sum())
    vocabulary.classes = topics * LEVELS + np.minimum((mass * LEVELS).astype(np.int64), LEVELS - 1)
    vocabulary.class_totals = np.bincount(vocabulary.classes, times, CLASSES)
    vocabulary.class_totals[RARE] = totals["n"] - times.sum() + totals["v"] - len(codes) + 1  # add-one, with one unknown word

    class_of = np.append(vocabulary.classes, RARE).astype(np.int8)

    def fit(start: np.ndarray | None, rate: float):
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, seen = GatedModel(start), 0
            for batch in batches:
                places, first = _places(batch["places"], vocabulary)
                classes = np.insert(class_of[places], first[1:], END)
                model, n = _train_on(model, _side_by_side(classes, first + np.arange(len(first))), rate)
                seen += n
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(model.weights)), pa.int32()), pa.array(model.weights * float(seen), pa.float64()),
                                                  pa.array(np.full(len(model.weights), float(seen)))], names=["i", "weighted", "seen"])
        return part

    def averaged(start: np.ndarray | None, rate: float) -> np.ndarray | None:
        found = (encoded.mapInArrow(fit(start, rate), "i int, weighted double, seen double").groupBy("i")
                 .agg((F.sum("weighted") / F.sum("seen")).alias("w")).toPandas().sort_values("i"))
        return found["w"].to_numpy() if len(found) else start

    return vocabulary, GatedModel(averaged(averaged(None, 0.02), 0.004))


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: GatedModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by the recurrent model and by word frequency alone.

    A text's tokens are its words, A-Z in lower case, and one end.  The recurrent model gives
    each token's class, the training counts the word within its class; frequent words are
    looked up in the task, the others' counts are joined.  A NULL text is the end alone;
    repeated rows are scored each for itself; other columns are ignored.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 with add-one smoothing) and score (log10).
    """
    with np.errstate(divide="ignore"):
        inside = np.log10(vocabulary.class_totals)
    end_known = vocabulary.ends > 0

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, tables = [], []
            for part in slices(batch, "text"):
                classes, first, codes, at, frequent = _classes(vocabulary, part["text"])
                parts.append((classes, first))
                owner = np.repeat(np.arange(part.num_rows), np.diff(first) - 1)
                tally = lambda values, rows, n=part.num_rows: np.bincount(rows, values, n).astype(float)
                times, mine = vocabulary.counts[at[frequent]], owner[frequent]
                within = tally(np.log10(times) - inside[vocabulary.classes[at[frequent]]], mine) - inside[RARE] * tally(~frequent, owner)
                cuts = np.searchsorted(owner[~frequent], np.arange(part.num_rows + 1))
                rare = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(codes[~frequent].view(np.int64)))
                tables.append((part["doc_id"], np.diff(first), tally(frequent, owner).astype(np.int64), tally(np.log10(times + 1), mine), within, rare))
            log_class = np.zeros(batch.num_rows)
            for texts, windows in _side_by_side(*_joined(parts)):
                log_class[texts] = _score_classes(model, len(texts), windows) / np.log(10)
            done = 0
            for doc_id, tokens, known, base, within, rare in tables:
                own = log_class[done : done + len(doc_id)] + within
                done += len(doc_id)
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(tokens), pa.array(known), pa.array(base), pa.array(own), rare],
                                                 names=["doc_id", "n_tokens", "n_frequent", "base", "score", "rare"])

    rows = checkpoint(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, n_tokens long, n_frequent long, base double, score double, rare array<long>"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    seen = (rows.select("row", F.explode("rare").alias("code")).join(counts, "code").groupBy("row")
            .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts")))
    extra = F.coalesce("log_counts", F.lit(0.0))
    smoothing = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    return rows.join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("known", F.lit(0)) + int(end_known)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra + float(np.log10(vocabulary.ends + 1)) - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("score") + extra).alias("score"))
