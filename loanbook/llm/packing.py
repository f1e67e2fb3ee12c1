"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import slices
from loanbook.llm.tokens import shared_tokenizer

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
TAILS_AT_ONCE = 20_000


class OpenWindows:
    """The open windows by remaining capacity: a segment tree finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # windows below each node
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Window and offset of each item, longest items first, each into the tightest window it fits."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    tree, fresh = OpenWindows(capacity), count()
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        window, room = tree.take(sizes[i]) or (next(fresh), capacity)
        placed[i] = (window, capacity - room)
        tree.add(window, room - sizes[i])
    return placed


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut and pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    A document's ids are the tokenizer's, without added special tokens, then
    ``end_id``.  Documents longer than a sequence are first cut into full ones;
    what is left of them and all shorter documents are packed best-fit decreasing.
    Each task packs its own documents, up to 20,000 tails at a time, so nothing is
    shuffled and memory stays bounded; the price is a few part-filled sequences per task.

    Returns a row per piece: doc_id, start (ids of the document before it), tokens
    (little-endian unsigned 32-bit ids), doc_tokens, sequence_id and offset in the
    sequence.  A NULL or empty text is the end id alone.  Repeated rows are packed
    each for itself, a NULL doc_id is kept, and other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        next_id = count(TaskContext.get().partitionId() << 33)
        tails: list[tuple] = []

        def packed() -> pa.RecordBatch:
            ids: dict[int, int] = {}
            out = []
            for (doc, start, ids_bytes, total), (window, offset) in zip(
                    tails, best_fit_decreasing([len(t[2]) // 4 for t in tails], capacity)):
                if window not in ids:
                    ids[window] = next(next_id)
                out.append((doc, start, ids_bytes, total, ids[window], offset))
            tails.clear()
            return batch_of(out)

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*out), PIECES)], schema=PIECES)

        for batch in (part for whole in batches for part in slices(whole, "text")):
            full, held = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                data = tokenizer.encode(text or "") + end
                total, whole = len(data) // 4, len(data) // (4 * capacity) * capacity
                for start in range(0, whole, capacity):
                    full.append((doc, start, data[4 * start : 4 * (start + capacity)], total, next(next_id), 0))
                    held += 1
                    if held == 4096:
                        yield batch_of(full)
                        full, held = [], 0
                if whole < total:
                    tails.append((doc, whole, data[4 * whole :], total))
                if len(tails) == TAILS_AT_ONCE:
                    yield packed()
            if full:
                yield batch_of(full)
        if tails:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, PIECES_DDL)


def packed_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack(docs, tokenizer_file, capacity).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
