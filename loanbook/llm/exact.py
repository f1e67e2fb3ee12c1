"""Exact duplicates, found by comparing recipes of content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import checkpoint, slices
from loanbook.llm.wordcodes import text_bytes, window_codes

WINDOW = 16


def chunk_ends(data: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Where chunks end: after every window of bytes whose hash is 0 modulo ``mean_bytes``.

    The cuts follow from the bytes around them, so an insertion moves no cut but those it touches.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    return np.flatnonzero(window_codes(data, WINDOW) % np.uint64(mean_bytes) == 0) + WINDOW


def recipes(docs: DataFrame, mean_chunk_bytes: int = 1024) -> DataFrame:
    """Each document's (doc_id, text) ordered list of chunk identifiers, and the SHA-256 of its whole text.

    An identifier is the chunk's own SHA-256, so it needs no lookup, is the same in
    every task and stands for one content only.  The text itself is not moved.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, at = text_bytes(batch["text"])
            ends = chunk_ends(data, mean_chunk_bytes)
            raw, lists, digests = memoryview(data), [], []
            for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
                inner = ends[np.searchsorted(ends, start + WINDOW) : np.searchsorted(ends, end)].tolist()
                cuts = [start, *inner, end]
                lists.append([sha256(raw[a:b]).digest() for a, b in zip(cuts, cuts[1:])])
                digests.append(lists[-1][0].hex() if not inner else sha256(raw[start:end]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lists, pa.list_(pa.binary())), pa.array(digests, pa.string())],
                names=["doc_id", "recipe", "text_sha256"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, recipe array<binary>, text_sha256 string"))


def numbered_recipes(rows: DataFrame) -> DataFrame:
    """The recipes of ``rows`` (row, recipe) as lists of chunk numbers, for texts that may have a copy: row and numbers.

    Chunks are deduplicated first, and only those that occur more than once get a number; a text with
    any other chunk equals no other text.
    """
    chunks = rows.select("row", F.size("recipe").alias("length"), F.posexplode("recipe").alias("place", "chunk"))
    repeated = checkpoint(chunks.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1")
                          .select("chunk", F.monotonically_increasing_id().alias("number")).repartition("number"))
    return (chunks.join(repeated, "chunk").groupBy("row", "length").agg(F.sort_array(F.collect_list(F.struct("place", "number"))).alias("found"))
            .where(F.size("found") == F.col("length")).select("row", F.col("found.number").alias("numbers")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents (doc_id, text) have the same text, and which one of them stays.

    Texts are equal when their ordered lists of chunk numbers are, so no text is moved.
    Texts are taken as they are, and NULL as empty.  Of equal texts the
    row with the largest doc_id stays; of rows that repeat that doc_id, one; a NULL
    doc_id stays only where there is no other.  Other columns are ignored.

    Returns a row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = checkpoint(recipes(docs).withColumn("row", F.monotonically_increasing_id()))
    lists = checkpoint(numbered_recipes(rows).join(rows.select("row", "doc_id"), "row"))
    groups = (lists.groupBy("numbers").agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
              .where("group_size > 1").repartition("keeper"))  # by another key, so that the join below shuffles anew and can split a large group
    copies = lists.join(groups, "numbers").select("row", "keeper", "group_size").repartition("keeper", "row")
    alone = F.col("group_size").isNull()
    return rows.join(copies, "row", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keeper.row"))).alias("kept"),
        "text_sha256")
