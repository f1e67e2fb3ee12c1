"""Mine hard negatives for contrastive training: near vectors of another label, found by pruning on coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.common import checkpoint

BLOCK = 1 << 14  # vectors, and anchors, that one task compares
BUCKET = 4096  # vectors of about the same length that share sorted coordinate lists
ANCHORS_AT_ONCE = 256
FOCUS = 4  # coordinates whose ranges are intersected for each anchor
WORTH_PRUNING = 0.25  # larger shares of a bucket are verified as a whole
ANY_SCORE = 1 << 62


def matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 1 << 53:  # where floating-point sums are exact
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


@dataclass
class Bucket:
    """Vectors of about the same length, with a sorted list of each coordinate of their directions."""

    at: np.ndarray  # which rows of the block
    vectors: np.ndarray
    longest: float
    shortest: float

    def __post_init__(self):
        directions = self.vectors / np.maximum(np.linalg.norm(self.vectors.astype(np.float64), axis=1), 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)
        self.place = np.argsort(self.order, axis=0)

    def feasible(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in each sorted list those vectors lie whose product with an anchor can reach ``least``.

        Directions within an angle of the anchor's have their coordinates within a range, too.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(least > 0, least / (lengths * self.longest), least / (lengths * self.shortest))
        cosine = np.clip(np.nan_to_num(cosine, nan=-1.0), -1, 1)[:, None]
        unit = anchors / np.maximum(lengths, 1e-300)[:, None]
        spread = np.sqrt(np.maximum(0, (1 - cosine**2) * (1 - unit**2)))
        low = np.where(-unit >= cosine, -1, unit * cosine - spread) - 1e-6
        high = np.where(unit >= cosine, 1, unit * cosine + spread) + 1e-6
        columns = range(unit.shape[1])
        return (np.stack([np.searchsorted(self.sorted[:, c], low[:, c]) for c in columns], axis=1),
                np.stack([np.searchsorted(self.sorted[:, c], high[:, c], "right") for c in columns], axis=1))

    def reaching(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, vector and product of all pairs whose product is at least the anchor's ``least``."""
        able = np.flatnonzero(least <= lengths * self.longest * (1 + 1e-9) + 1e-9)
        if not len(able) or not anchors.shape[1]:
            return able[:0], able[:0], able[:0]
        start, end = self.feasible(anchors[able], lengths[able], least[able])
        focus = np.argsort(-np.abs(anchors[able]), axis=1)[:, :FOCUS]
        widths = np.take_along_axis(end - start, focus, axis=1)
        whole = widths.min(axis=1) > WORTH_PRUNING * len(self.at)
        scores = products(anchors[able[whole]], self.vectors)
        a, v = np.nonzero(scores >= least[able[whole], None])
        found = [(able[whole][a], v, scores[a, v])]
        for i in np.flatnonzero(~whole):
            narrowest, *others = focus[i][np.argsort(widths[i])]
            some = self.order[start[i, narrowest] : end[i, narrowest], narrowest]
            for c in others:
                some = some[(self.place[some, c] >= start[i, c]) & (self.place[some, c] < end[i, c])]
            scores = products(anchors[able[i], None], self.vectors[some])[0]
            enough = scores >= least[able[i]]
            found.append((np.full(int(enough.sum()), able[i]), some[enough], scores[enough]))
        a, v, scores = (np.concatenate(part) for part in zip(*found))
        return a, self.at[v], scores


def buckets(vectors: np.ndarray) -> Iterator[Bucket]:
    """The vectors from the longest to the shortest, in buckets whose lengths differ by a tenth at most."""
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        end = min(start + BUCKET, int(np.searchsorted(-lengths[order], -0.9 * lengths[order[start]], "right")))
        at = order[start:end]
        yield Bucket(at, vectors[at], lengths[at[0]], lengths[at[-1]])
        start = end


def first_in_windows(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray,
                     vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` vectors for each window of scores of each anchor, higher scores first, then smaller ids.

    ``low`` and ``high`` (anchors x windows) are inclusive.  Once a window has ``k`` vectors, others
    must reach the last one's score, which narrows the ranges of coordinates.
    Returns window (anchor number times windows, plus the window's), row of the vector, and score.
    """
    windows = low.shape[1]
    best = [np.zeros(0, np.int64)] * 3
    least = low.copy()
    lengths = np.linalg.norm(anchors.astype(np.float64), axis=1)
    for bucket in buckets(vectors):
        for first in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = slice(first, first + ANCHORS_AT_ONCE)
            a, v, score = bucket.reaching(anchors[part], lengths[part], least[part].min(axis=1))
            a = a + first
            fit = ((labels[v] == anchor_labels[a]) == same_label) & (ids[v] != anchor_ids[a])
            a, v, score = a[fit], v[fit], score[fit]
            for w in range(windows):
                fit = (score >= least[a, w]) & (score <= high[a, w])
                if not fit.any():
                    continue
                window = a[fit] * windows + w
                old = np.isin(best[0], window)
                number, row, value = (np.concatenate([b[old], n]) for b, n in zip(best, (window, v[fit], score[fit])))
                order = np.lexsort((ids[row], -value, number))
                number, row, value = number[order], row[order], value[order]
                rank = np.arange(len(number)) - np.searchsorted(number, number)
                last = rank == k - 1
                least[number[last] // windows, w] = value[last]
                best = [np.concatenate([b[~old], n[rank < k]]) for b, n in zip(best, (number, row, value))]
    return best[0], best[1], best[2]


def _search(anchors: DataFrame, vectors: DataFrame, anchor_blocks: int, vector_blocks: int, same_label: bool, k: int,
            low_percent: int, high_percent: int) -> DataFrame:
    """For each anchor and wanted score the first ``k`` vectors in each block: anchor_id, place (of the wanted score), vec_id, score.

    Each block of anchors meets each block of vectors in a task of its own.
    """
    def compare(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({name: np.zeros(0, np.int64) for name in ("anchor_id", "place", "vec_id", "score")})
        sizes = lambda column: np.diff(column.combine_chunks().offsets.to_numpy())
        dimensions = int(max(sizes(left["anchor_vector"]).max(), sizes(right["vector"]).max()))
        count = sizes(left["wanted"])
        wanted = matrix(left["wanted"], int(count.max()))
        low, high = -(-low_percent * wanted // 100), high_percent * wanted // 100
        if same_label:
            low, high = np.full_like(wanted, -ANY_SCORE), np.full_like(wanted, ANY_SCORE)
        unused = np.arange(wanted.shape[1]) >= count[:, None]
        low[unused], high[unused] = ANY_SCORE, -ANY_SCORE
        ids, anchor_ids = right["vec_id"].to_numpy(), left["anchor_id"].to_numpy()
        window, row, score = first_in_windows(matrix(left["anchor_vector"], dimensions), anchor_ids, left["anchor_label"].to_numpy(), low, high,
                                              matrix(right["vector"], dimensions), ids, right["label"].to_numpy(), same_label, k)
        return pa.table({"anchor_id": anchor_ids[window // wanted.shape[1]], "place": window % wanted.shape[1], "vec_id": ids[row], "score": score})

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select(block(anchor_blocks).alias("a"), every(vector_blocks).alias("v"), F.col("vec_id").alias("anchor_id"),
                          F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"), "wanted")
    right = vectors.select(every(anchor_blocks).alias("a"), block(vector_blocks).alias("v"), "vec_id", "label", "vector")
    return (left.groupBy("a", "v").cogroup(right.groupBy("a", "v"))
            .applyInArrow(compare, "anchor_id long, place long, vec_id long, score long"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Hard negatives for the anchors among ``vectors`` (vec_id, embedding, label).

    Components are scaled and rounded down to integers, so that scores, their inner products, are
    exact.  Higher scores come first, then smaller vec_ids.  An anchor's positives are the first
    ``positives`` other vectors of its label.  For each of them, its negatives are the first
    ``negatives`` vectors of other labels with ``low_percent`` to ``high_percent`` of its score.

    Rows with a NULL vec_id, label or vector, or a component that is NULL or not finite, take no
    part.  Of rows that repeat a vec_id, the one with the smallest label and vector counts.  Shorter
    vectors are taken to end in zeros.  Other columns are ignored.

    Returns a row per negative: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("is_anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .withColumn("vector", F.transform("embedding", lambda x: F.floor(x * scale))))
    rows = checkpoint(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    total, chosen = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = -(-max(1, chosen) // BLOCK), -(-max(1, total) // BLOCK)
    data = rows.drop("is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor")

    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    near = _search(anchors.withColumn("wanted", F.array(F.lit(0).cast("long"))), data, *blocks, True, positives, 0, 0)
    chosen = near.withColumn("rank", first("anchor_id")).where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("positives"))
    chosen = checkpoint(chosen.withColumn("wanted", F.col("positives.score")))
    asked = anchors.join(chosen.select(F.col("anchor_id").alias("vec_id"), "wanted"), "vec_id")
    found = _search(asked, data, *blocks, False, negatives, low_percent, high_percent)
    return (found.withColumn("rank", first("anchor_id", "place")).where(F.col("rank") <= negatives).join(chosen.select("anchor_id", "positives"), "anchor_id")
            .withColumn("positive", F.get("positives", F.col("place").cast("int")))
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))
