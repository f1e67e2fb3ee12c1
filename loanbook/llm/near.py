"""Near duplicates by ProbMinHash signatures of word shingles, banding and verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import broadcast_if_small, checkpoint, slices, text_key
from loanbook.llm.components import connected_components
from loanbook.llm.wordcodes import mix, shingles, word_codes

BANDS, BAND_ROWS = 25, 5  # two texts with similarity 0.8 share a band with probability 0.99995
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 2_000_000  # about what one block of a large bucket holds
CELL = ["band", "value", "low", "high"]  # two blocks of a bucket, or one with itself


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash: the element that arrives first in each register of each text.

    Every element arrives again and again, by a Poisson process whose rate is its
    weight and whose times follow from its code, each time in a register drawn from
    the code.  Two texts hold the same element in a register with a probability
    equal to their probability Jaccard similarity.  An element is given up once it
    is later than its text's slowest register, which ends the process early.
    """
    first = np.full(texts * registers, np.inf)
    held = np.zeros(texts * registers, np.uint64)
    slowest = np.full(texts, np.inf)
    time = np.zeros(len(elements))
    draw = 0
    while len(elements):
        draw += 1
        code = mix(elements + np.uint64(draw * 0xD1342543DE82EF95 & (1 << 64) - 1))
        time = time - np.log(((code >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights
        early = time < slowest[owner]
        elements, weights, owner, time, code = (x[early] for x in (elements, weights, owner, time, code))
        slot = owner * registers + (mix(code) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        held[slot[won]] = elements[won]
        going = np.unique(owner)
        slowest[going] = first.reshape(texts, registers)[going].max(axis=1)
    return held.reshape(texts, registers)


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two weighted sets: sorted elements ``a`` with weights ``x``, and ``b`` with ``y``.

    With equal weights this is the Jaccard similarity.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return float(len(a) == len(b) == 0)
    ratio = y[j] / x[i]
    order = np.argsort(ratio)
    u, v, ratio = x[i][order], y[j][order], ratio[order]
    below = np.concatenate([[0], np.cumsum(u)])[np.searchsorted(ratio, ratio, "right")]
    above = v.sum() - np.concatenate([[0], np.cumsum(v)])[np.searchsorted(ratio, ratio, "right")]
    only_a, only_b = x.sum() - u.sum(), y.sum() - v.sum()
    return float((1 / ((below + only_a) / u + (above + only_b) / v)).sum())


def _weighted(texts: pa.Array, width: int, by_count: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, their weights and owners; repeats only stay where they do no harm, with weight 1."""
    codes, owner = shingles(*word_codes(texts), width)
    if not by_count:
        return codes, np.ones(len(codes)), owner
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])[: len(codes)])
    return codes[start], np.diff(np.append(start, len(codes))).astype(float), owner[start]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by cell."""
    held, last = [], None
    for batch in batches:
        names = np.stack([batch[c].to_numpy().astype(np.int64) for c in CELL], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            name = tuple(names[start])
            if held and name != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = name
    if held:
        yield pa.Table.from_batches(held)


def _together(tables: Iterator[pa.Table], rows: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Put small tables together, so that few batches are sent."""
    held, size = [], 0
    for table in tables:
        held.append(table)
        size += table.num_rows
        if size >= rows:
            yield from pa.concat_tables(held).combine_chunks().to_batches()
            held, size = [], 0
    if size:
        yield from pa.concat_tables(held).combine_chunks().to_batches()


def _new_pairs(cell: pa.Table) -> np.ndarray:
    """Which texts of a cell (texts x texts) are to be compared there: those that share no earlier band."""
    n = cell.num_rows
    earlier = cell["earlier"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    new = np.ones((n, n), dtype=bool)
    for band in earlier.T:
        new &= band[:, None] != band
    if cell["low"][0] != cell["high"][0]:
        block = cell["block"].to_numpy()
        new &= block[:, None] != block
    np.fill_diagonal(new, False)
    return new


def _common(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The weight (texts x texts) of those elements of the first text that the second one has too."""
    _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner, weights = number[column[keep]], owner[keep], weights[keep]
    order = np.argsort(column, kind="stable")
    column, owner, weights = column[order], owner[order], weights[order]
    total, width = np.zeros((texts, texts)), max(1, (1 << 22) // texts)
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((texts, int(column[b - 1]) - start + 1), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        heavy = has.copy()
        heavy[owner[a:b], column[a:b] - start] = weights[a:b]
        total += heavy @ has.T
    return total


def _linked(new: np.ndarray, sets: list[np.ndarray], loads: list[np.ndarray], similarity: float, by_count: bool) -> np.ndarray:
    """Which of the pairs ``new`` reach ``similarity``."""
    sizes = np.array([x.sum(dtype=float) for x in loads])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = _common(np.concatenate(sets), np.concatenate(loads), owner, len(sets))
    if not by_count:
        return new & (common >= (similarity - 1e-9) * (sizes[:, None] + sizes - common))
    # The similarity is at most the share of either text's weight that lies on common elements.
    share = common / sizes[:, None]
    linked = new & (np.minimum(share, share.T) >= similarity - 1e-5)
    for a, b in np.argwhere(np.triu(linked)):
        linked[a, b] = linked[b, a] = probability_jaccard(sets[a], loads[a], sets[b], loads[b]) >= similarity - 1e-9
    return linked


def _smallest_connected(linked: np.ndarray) -> np.ndarray:
    """For each text the first one that it is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, by_count: bool = False) -> DataFrame:
    """Group documents (doc_id, text) whose texts are nearly the same.

    Two texts are linked when the probability Jaccard similarity of their shingles of
    ``width`` words reaches ``similarity``.  A shingle's weight is 1, which makes this the
    Jaccard similarity, or with ``by_count`` the number of times it occurs.  A text of fewer
    words is one shingle; texts without words are equal to each other only.

    Equal texts are taken as one first.  Any two texts that agree in a band of their signatures
    are compared once, in the first such band, and the exact similarity decides.  A large bucket
    is cut into blocks, and each two blocks are compared by a task of their own.  Groups are what
    these links connect.

    Returns a row per input row: doc_id, class_id (the group's largest doc_id), class_size,
    links (the number of other texts that its text is linked with) and kept, true for the row that stays: the one with
    the largest doc_id, and one only of rows that repeat it.  NULL texts count as empty;
    a NULL doc_id stays only where its group has no other.  Other columns are ignored.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            elements, weights, owner = _weighted(batch["text"], width, by_count)
            held = signatures(elements, weights, owner, batch.num_rows, BANDS * BAND_ROWS)
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + held[:, k::BAND_ROWS])
            sizes = np.bincount(owner, minlength=batch.num_rows)
            lists = [b if s else None for b, s in zip(bands.view(np.int64), sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], pa.array(lists, pa.list_(pa.int64())), pa.array(sizes)], names=["doc_id", "key", "bands", "size"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            elements, weights, owner = _weighted(batch["text"], width, by_count)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            sets, loads = [], []
            for a, b in zip(cuts[:-1], cuts[1:]):
                own, at = np.unique((elements[a:b] >> np.uint64(32)).astype(np.uint32), return_index=True)
                sets.append(own.tobytes())
                loads.append(weights[a:b][at].astype(np.float32).tobytes() if by_count else b"")
            yield pa.RecordBatch.from_arrays([batch["text_id"], pa.array(sets, pa.binary()), pa.array(loads, pa.binary())],
                                             names=["text_id", "elements", "weights"])

    def select_new(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _together(cell.filter(pa.array(_new_pairs(cell).any(axis=1))) for cell in _cells(batches))

    def link(cells: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for cell in cells:
            sets = [np.frombuffer(v.as_py(), np.uint32) for v in cell["elements"]]
            loads = [np.frombuffer(v.as_py(), np.float32) for v in cell["weights"]] if by_count else [np.ones(len(s), np.float32) for s in sets]
            linked = _linked(_new_pairs(cell), sets, loads, similarity, by_count)
            a, links = cell["a"].to_numpy(), linked.sum(axis=1)
            some = links > 0
            yield pa.table({"a": a[some], "b": a[_smallest_connected(linked)][some], "links": links[some]})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _together(link(_cells(batches)))

    rows = checkpoint(docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("key"), F.col("text").cast("string"))
                      .mapInArrow(sign, "doc_id long, key binary, bands array<long>, size long"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    texts = checkpoint(rows.groupBy("key").agg(F.min("row").alias("text_id"), F.count("*").alias("copies"),
                                               F.max(F.struct("doc_id", "row")).alias("keeper")))

    first = checkpoint(rows.join(texts.select(F.col("text_id").alias("row")), "row", "left_semi")
                       .select(F.col("row").alias("a"), "bands", "size"))
    banded = first.select("a", "size", F.posexplode("bands").alias("band", "value"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    buckets = (banded.groupBy("band", "value").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1")
               .repartition("value", "n"))  # so that the join shuffles anew and can split a large bucket
    members = (banded.join(buckets, ["band", "value"])
               .withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("a", "band", "value", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    in_cells = lambda df: df.repartition(*CELL).sortWithinPartitions(*CELL)
    columns = "a long, band int, value long, block int, low int, high int, earlier array<long>"
    compared = checkpoint(in_cells(members.join(first.select("a", "bands"), "a").withColumn("earlier", F.slice("bands", 1, F.col("band")))
                                   .drop("bands")).mapInArrow(select_new, columns))

    wanted = checkpoint(compared.select(F.col("a").alias("text_id")).distinct()
                        .join(texts.select("text_id", "key"), "text_id"))
    sets = checkpoint(docs.select(text_key(F.col("text")).alias("key"), F.col("text").cast("string"))
                      .join(broadcast_if_small(wanted), "key").select("text_id", "text")
                      .mapInArrow(gather, "text_id long, elements binary, weights binary").dropDuplicates(["text_id"]))
    found = checkpoint(in_cells(compared.join(sets.withColumnRenamed("text_id", "a"), "a")).mapInArrow(verify, "a long, b long, links long"))

    degree = found.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    grouped = (texts.join(connected_components(found.where("a != b").select("a", "b").distinct()).withColumnRenamed("id", "text_id"), "text_id", "left")
               .join(degree, "text_id", "left")
               .select("key", "copies", "keeper", F.coalesce("component", "text_id").alias("component"),
                       F.coalesce("links", F.lit(0)).cast("long").alias("links")))
    grouped = checkpoint(grouped)
    classes = (grouped.groupBy("component").agg(F.max("keeper").alias("keeper"), F.sum("copies").alias("class_size"))
               .where("class_size > 1").repartition("keeper"))
    of_text = (grouped.drop("keeper", "copies").join(classes, "component")
               .select("key", "links", "keeper", "class_size").repartition("key", "links"))
    alone = F.col("class_size").isNull()
    return rows.join(of_text, "key", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"), F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        (alone | (F.col("row") == F.col("keeper.row"))).alias("kept"), F.lower(F.hex("key")).alias("text_key"))
