"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept; ``folder`` holds the other tables.  All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import decontaminate, exact, language, near, packing
from loanbook.llm.common import broadcast_if_small, checkpoint, shared_folder
from loanbook.llm.jobs import table, tokenizer_file


def _text_key(docs: DataFrame) -> Column:
    """The first half of the text's SHA-256, as the operators return it."""
    return F.substring(F.sha2(F.coalesce(docs["text"], F.lit("")), 256), 1, 32)


def _kept_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, once each, by ``found`` (doc_id, text_key, kept), which has a row for each of them.

    Of rows that repeat doc_id and text only one is marked as kept; a text goes only if none is.
    Only the keys of dropped and of repeated rows are joined, so texts are moved just where these are many.
    """
    special = checkpoint(found.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
                         .where("not kept or rows > 1"))
    same = docs["doc_id"].eqNullSafe(special["doc_id"]) & (_text_key(docs) == special["text_key"])
    marked, columns = docs.join(broadcast_if_small(special), same, "left"), [docs[c] for c in docs.columns]
    repeated = marked.where(special["kept"]).select(*columns).dropDuplicates(["doc_id", "text"])
    return marked.where(special["kept"].isNull()).select(*columns).unionByName(repeated)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the labelled ones are in."""
    judged = language.predict(docs, language.train(docs), tuple(docs.columns))
    return judged.where(~F.col("rejected")).select("carried.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text; NULL counts as empty."""
    return _kept_rows(docs, exact.exact_duplicates(docs).withColumn("text_key", F.substring("text_sha256", 1, 32)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return _kept_rows(docs, near.near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; repeated rows go or stay together."""
    found = decontaminate.contamination(docs, table(spark, folder, "benchmark")).where("contaminated")
    dropped = checkpoint(found.select("doc_id", "text_key").distinct())
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (_text_key(docs) == dropped["text_key"])
    return docs.join(broadcast_if_small(dropped), same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontaminate", drop_contaminated),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Each stage's result is written below the shared folder before the next one
    reads it, so that work lost with an executor is redone from there.
    """
    work = f"{shared_folder(spark)}/pipeline-{uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return STAGES[-1][1](spark, docs, folder)
