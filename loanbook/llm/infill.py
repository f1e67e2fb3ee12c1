"""Rearrange texts so that a model learns to fill in their middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
BEFORE_UNIT = b"\xff"  # never part of UTF-8
RESULT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.large_string())])
RESULT_DDL = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def marked_units(texts: pa.Array) -> pa.Array:
    """Each text as a list: an empty element, then every word with the blanks before it; blanks at the end come last."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), UNIT, BEFORE_UNIT + rb"\0")
    return pc.split_pattern(marked, BEFORE_UNIT)


def _remainder(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def cut_in_three(texts: pa.Array, draw1: pa.Array, draw2: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text; its prefix, middle and suffix.

    A text of n units is cut after ``draw1`` and after ``draw2`` of them, both modulo n + 1.
    """
    lists = marked_units(texts)
    elements = pc.cast(pc.list_value_length(lists), pa.int64())  # n + 1
    cuts = _remainder(draw1, elements), _remainder(draw2, elements)
    first, second, last = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts), pc.subtract(elements, 1)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pc.subtract(pc.cumulative_sum(elements), elements)
    # Unit k has ordinal k, since the empty element has 0; that one goes with the prefix.
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(starts, parent))
    beyond = [pc.cast(pc.greater(ordinal, pc.take(cut, parent)), pa.int8()) for cut in (first, second)]
    role = pc.add(*beyond)
    parts = []
    for number, size in enumerate([pc.add(first, 1), pc.subtract(second, first), pc.subtract(last, second)]):
        ends = pc.cumulative_sum(size)
        rebuilt = pa.LargeListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int64()), ends]), flat.filter(pc.equal(role, number)))
        parts.append(pc.binary_join(rebuilt, pa.scalar(b"", flat.type)).cast(pa.large_string()))
    return last, parts


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Cut ``percent`` of the documents (doc_id, text) in three and put the middle last.

    Cuts fall between words, anywhere from the text's start to its end, so a part may be empty.
    Cuts and form follow from ``seed`` and doc_id alone: reruns agree, repeated rows give
    repeated results, and a NULL doc_id is drawn for like an empty one.

    Returns a row per input row: doc_id; n, the number of words (blanks at the end count as one more);
    form: psm (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), spm (``<S>`` suffix ``<P>`` prefix ``<M>``
    middle) or plain; prefix_chars and middle_chars, NULL if plain; and output.  A NULL or empty text,
    and one that holds a mark itself, is always plain.  Long texts are handled whole, one at a time;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    drawn = (docs.select(F.col("doc_id").cast("long"), text.alias("text"), digest.alias("digest"))
             .select("doc_id", "text", form.alias("form"), draws[0].alias("draw1"), draws[1].alias("draw2")))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts, form = batch["text"].cast(pa.large_string()), batch["form"]
            n, (prefix, middle, suffix) = cut_in_three(texts, batch["draw1"], batch["draw2"])
            join = lambda *pieces: pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in pieces],
                                                               pa.scalar("", pa.large_string()))
            plain = pc.equal(form, "plain")
            output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "psm"), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
                                                         join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
            chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(part), pa.int64())) for part in (prefix, middle)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n, form, *chars, output], schema=RESULT)

    return drawn.mapInArrow(rearrange, RESULT_DDL)


def restored(form: Column, output: Column) -> Column:
    """A document's own text, read back from its form and output."""
    outside, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    front = lambda first, second: F.substring_index(F.substring_index(outside, second, 1), first, -1)
    back = lambda second: F.substring_index(outside, second, -1)
    return (F.when(form == "psm", F.concat(front(PREFIX, SUFFIX), middle, back(SUFFIX)))
            .when(form == "spm", F.concat(back(PREFIX), middle, front(SUFFIX, PREFIX))).otherwise(output))
