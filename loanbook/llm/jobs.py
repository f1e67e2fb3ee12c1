"""Each text operation over the whole tables of a folder: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import decontaminate, exact, fluency, infill, language, licences, near, negatives, packing, simhash, toxicity, urls, warc
from loanbook.llm.common import checkpoint, crc_bucket, shared_folder

URL_RULES = [urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"),
             urls.Rule("block", "net", "/es/"), urls.Rule("block", "net", "/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The default tokenizer: byte-level BPE with 50,257 ids, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.packed_pieces(table(spark, folder, "documents"), tokenizer_file())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text: 5-word shingles, weighted by how often they occur, similarity of 0.8 or more."""
    return near.near_duplicates(table(spark, folder, "documents"), by_count=True)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from passages of benchmark items."""
    return decontaminate.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models that never saw a fifth of the documents."""
    docs = table(spark, folder, "documents")
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    judged = language.predict(docs, language.train(docs.where(~held_out)))
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, and read back what each record says."""
    archives = f"{shared_folder(spark)}/archives-{uuid4().hex}"
    warc.write_archives(table(spark, folder, "pages"), archives)
    number = lambda name: F.expr(f"try_cast({name} as bigint)")
    return warc.read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "uri")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, by a model that never saw the labels of a third of them."""
    docs = table(spark, folder, "documents")
    held_out = crc_bucket(F.col("doc_id"), 3) == 1
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_texts(docs.where(~held_out), labels))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of each document, by a model that never saw a seventh of them."""
    docs = table(spark, folder, "documents")
    held_out = crc_bucket(F.col("doc_id"), 7) == 2
    seen = docs.where(~held_out)
    counts = checkpoint(fluency.count_words(seen))
    scored = fluency.score(docs, counts, *fluency.train(seen, counts))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, folder, "documents")
    return licences.scan(docs, licences.train(docs))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged to train filling in the middle, with digests of its new text and of the text restored from it."""
    done = infill.fill_in_middle(table(spark, folder, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 of 64 bits."""
    return simhash.similar_documents(table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th vector, with a seventh of the labels moved on by one so that neighbours disagree."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
