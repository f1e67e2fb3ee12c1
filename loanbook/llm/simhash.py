"""Near duplicates by SimHash fingerprints, found through an index of segments with one bit left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanbook.llm.common import checkpoint, slices
from loanbook.llm.components import connected_components
from loanbook.llm.wordcodes import LOWER

LOWER_CASE = LOWER.tobytes()
LANES = np.uint64(0x0101010101010101)  # the lowest bit of each byte
SMALL_BUCKET = 64  # up to here buckets are compared side by side
LARGE_BUCKET = 1 << 15  # beyond it a bucket is compared in blocks, by several tasks


def shingle_hashes(text: str, width: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, joined by blanks; of all words if there are fewer."""
    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - width)].tolist()]
    return np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist() or [len(joined)])),
                       np.uint64, len(starts))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, having so many consecutive ``hashes``, the bits that are set in over half of them."""
    prints = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return prints
    # Eight counters of a byte each are added up at once, 255 hashes at most at a time.
    pieces = -(-counts[some] // 255)
    first = np.cumsum(pieces) - pieces
    number = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(counts[some]) - counts[some], pieces) + 255 * number
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        totals = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            prints[some] |= (2 * totals[:, byte] > counts[some]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return prints


def fingerprints(docs: DataFrame, width: int = 4, seed: int = 42) -> DataFrame:
    """Each document's (doc_id, text) 64-bit SimHash of its ``width``-word shingles, as a signed long.

    Words lie between blanks and A-Z count as a-z.  A repeated shingle counts each time.  A text of
    fewer words is one shingle; a text without words, or NULL, has the fingerprint 0.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            hashes = [shingle_hashes(text or "", width, seed) for text in batch["text"].to_pylist()]
            prints = majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, print long")


def segments(distance: int) -> list[list[int]]:
    """The 64 bits in so many segments that ``distance`` differing bits leave one with at most one of them."""
    return [part.tolist() for part in np.array_split(np.arange(64), distance // 2 + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def left_out_variants(bits: Column, distance: int) -> Column:
    """For each bit: its number, and the rest of its segment.

    Fingerprints share a variant exactly if their segments differ in no bit, or in that bit only.
    """
    variants = []
    for part in segments(distance):
        whole = sum(1 << bit for bit in part)
        variants += [F.struct(F.lit(bit).cast("byte").alias("bit"), bits.bitwiseAND(_signed(whole & ~(1 << bit))).alias("rest")) for bit in part]
    return F.array(*variants)


def link_group(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected in a group: each fingerprint once at most, with the first of its component.

    A fingerprint that was reached is not compared again, so a dense group takes few steps.
    """
    rest, a, b = prints, [], []
    while len(rest) > 1:
        root, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            if near.any():
                found = rest[near]
                a.append(np.full(len(found), root))
                b.append(found)
                reached.extend(found)
                rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def link_small_groups(prints: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for many groups of neighbouring rows: each row is compared with the next one, the one after it and so on."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, step = np.arange(len(prints)), 1
    while len(at := at[at < len(prints) - step]) and len(at := at[group[at] == group[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        a.append(near)
        b.append(near + step)
        step += 1
    a, b = np.concatenate(a), np.concatenate(b)
    first = np.arange(len(prints))  # of the row's component, as far as it is known
    while (differ := first[a] != first[b]).any():
        a, b = a[differ], b[differ]
        low = np.minimum(first[a], first[b])
        for side in (first[a], first[b], a, b):
            np.minimum.at(first, side, low)
        first = first[first]
    linked = np.flatnonzero(first != np.arange(len(prints)))
    while (first[first] != first).any():
        first = first[first]
    return prints[first[linked]], prints[linked]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (print) that connect all those at most ``distance`` bits apart.

    Only fingerprints that share a variant are compared.  One variant holds each fingerprint at most
    once, so none gets more than a 64th of the rows.  Links lead to the smallest fingerprint that
    a bucket connects, so there are never more of them than rows.  Buckets of more than 32,768 go on to a second pass, in which each two
    blocks are compared by a task of their own.
    """
    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int8()),
                                           pa.nulls(len(a), pa.int64())], names=["a", "b", "bit", "rest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted by variant; the last bucket of a batch waits for the rest of it."""
        held = [np.zeros(0, np.int8), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        passing = None  # the variant of a bucket too large to be held

        def finished(bit: np.ndarray, rest: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            if not len(bit):
                return
            starts = np.flatnonzero(np.concatenate([[True], (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])]))
            sizes = np.diff(np.append(starts, len(bit)))
            small = np.repeat(sizes <= SMALL_BUCKET, sizes)
            found = [link_small_groups(prints[small], np.repeat(np.arange(len(sizes)), sizes)[small], distance)]
            found += [link_group(prints[s : s + n], distance) for s, n in zip(starts, sizes) if n > SMALL_BUCKET]
            a, b = (np.concatenate(side) for side in zip(*found))
            if len(a):
                yield links(a, b)

        def left_over(bit: np.ndarray, rest: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.nulls(len(prints), pa.int64()), pa.array(bit), pa.array(rest)],
                                              names=["a", "b", "bit", "rest"])

        for batch in batches:
            rows = [batch["bit"].to_numpy(), batch["rest"].to_numpy(), batch["print"].to_numpy().view(np.uint64)]
            if passing:
                same = int(np.argmin(np.append((rows[0] == passing[0]) & (rows[1] == passing[1]), False)))
                if same:
                    yield left_over(*[r[:same] for r in rows])
                if same == len(rows[0]):
                    continue
                passing, rows = None, [r[same:] for r in rows]
            rows = [np.concatenate(both) for both in zip(held, rows)]
            if not len(rows[0]):
                continue
            last = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
            yield from finished(*[r[:last] for r in rows])
            held = [r[last:] for r in rows]
            if len(held[0]) > LARGE_BUCKET:
                passing = (held[0][0], held[1][0])
                yield left_over(*held)
                held = [r[:0] for r in held]
        yield from finished(*held)

    def compare_blocks(cell: pa.Table) -> pa.Table:
        a, b = link_group(cell["a"].to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    variants = prints.select("print", F.explode(left_out_variants(F.col("print"), distance)).alias("variant")).select("print", "variant.*")
    found = checkpoint(variants.repartition("bit", "rest").sortWithinPartitions("bit", "rest", "print")
                       .mapInArrow(compare, "a long, b long, bit byte, rest long"))
    large = found.where("bit is not null").drop("b")
    sizes = large.groupBy("bit", "rest").agg(F.ceil(F.count("*") / (LARGE_BUCKET // 2)).cast("int").alias("blocks"))
    cells = (large.join(sizes.repartition("blocks"), ["bit", "rest"])
             .withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or block != other")
             .select("a", "bit", "rest", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (found.where("bit is null").select("a", "b")
            .unionByName(cells.groupBy("bit", "rest", "low", "high").applyInArrow(compare_blocks, "a long, b long")))


def similar_documents(docs: DataFrame, distance: int = 4, width: int = 4, seed: int = 42) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints differ in at most ``distance`` bits, directly or by way of others.

    Texts without words have the fingerprint 0 and are linked like any other.  No link is missed:
    the index finds all fingerprints that are so near.

    Returns a row per input row, repeated ones too: doc_id; fingerprint, in 16 hexadecimal digits;
    component_id, the smallest doc_id of the group, NULL only if none of its rows has one.  Other columns are ignored.
    """
    rows = checkpoint(fingerprints(docs, width, seed))
    prints = checkpoint(rows.groupBy("print").agg(F.min("doc_id").alias("smallest")))
    components = connected_components(linked_fingerprints(prints.select("print"), distance).distinct()).withColumnRenamed("id", "print")
    grouped = checkpoint(prints.join(components, "print", "left").withColumn("component", F.coalesce("component", "print")))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id")).repartition("component_id")
    of_print = grouped.select("print", "component").join(smallest, "component").select("print", "component_id").repartition("print", "component_id")
    return rows.join(of_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
