"""Find benchmark passages in training documents by winnowed word-gram fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import broadcast_if_small, checkpoint, text_key

GRAM = 5
MAX_BITS = 1 << 22


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _gram_hashes(k: int) -> Column:
    """Hashes of every ``k`` consecutive words of the column ``words``."""
    last = F.size("words") - k
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(k)))))


def _winnowed(hashes: Column, i: Column, grams: int) -> Column:
    """True if gram ``i`` has the least hash in one of the sliding windows of ``grams`` grams around it."""
    last = F.greatest(F.size(hashes) - grams, F.lit(0))
    return F.exists(F.sequence(F.greatest(i - (grams - 1), F.lit(0)), F.least(i, last)),
                    lambda start: F.array_min(F.slice(hashes, start + 1, grams)) == F.get(hashes, i))


def _around(i: Column, k: int, reach: int) -> Column:
    """The gram at ``i``, its hash's place and the ``reach`` words on either side, for comparing word by word."""
    lead = F.least(i, F.lit(reach))
    return F.struct(i.alias("at"), F.lit(k).alias("k"), lead.alias("lead"),
                    F.slice("words", i - lead + 1, lead + (k + reach)).alias("near"))


def _candidates(hashes: Column, places: Column, k: int, reach: int, name: str) -> Column:
    """Hash and surroundings of the grams at ``places``."""
    return F.transform(places, lambda i: F.struct(F.get(hashes, i).alias("hash"), _around(i, k, reach).alias(name)))


def _fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """The winnowed grams of every item; an item of fewer than GRAM words is a single gram."""
    items = (benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
             .withColumn("n", F.size("words")))
    found = []
    for k in range(1, GRAM + 1):
        some = items.where(F.col("n") == k if k < GRAM else F.col("n") >= k).withColumn("hashes", _gram_hashes(k))
        places = F.filter(F.sequence(F.lit(0), F.col("n") - k),
                          lambda i: _winnowed(F.col("hashes"), i, window - GRAM + 1))
        found.append(some.select("item_id", F.least("n", F.lit(window)).alias("span"),
                                 F.inline(_candidates(F.col("hashes"), places, k, window - GRAM, "b")))
                     .withColumn("k", F.lit(k)))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _bit_test(fingerprints: DataFrame, size: int):
    """A test whether a hash may be among the fingerprints: one look into a bitmap of at most 4 million bits.

    More fingerprints than the bitmap can tell apart only let more grams through to the join.
    """
    bits = min(MAX_BITS, max(1 << 12, 1 << (64 * size).bit_length()))
    filled = (fingerprints.select(F.pmod("hash", F.lit(bits)).alias("bit"))
              .groupBy(F.shiftright("bit", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).collect())
    masks = {r["word"]: r["mask"] for r in filled}
    bitmap = F.split(F.lit(",".join(str(masks.get(i, 0)) for i in range(bits // 64))), ",").cast("array<long>")

    def may_contain(value: Column) -> Column:
        bit = F.pmod(value, F.lit(bits))
        return F.getbit(F.get(bitmap, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    return may_contain


def _equal_run(step: int, start: Column, reach: int) -> Column:
    """How many words in a row are equal on both sides of a match, from ``start`` on in direction ``step``."""
    total, going = F.lit(0), F.lit(1)
    for j in range(reach):
        same = (F.get("a.near", F.col("a.lead") + start + step * j) == F.get("b.near", F.col("b.lead") + start + step * j))
        going = going * F.coalesce(same, F.lit(False)).cast("int")
        total = total + going
    return total


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document (doc_id, text) belong to a passage of a benchmark item (item_id, text).

    A passage is ``window`` consecutive words of an item, or all words of a shorter one.
    Of every window only the 5-word gram with the least hash is kept, on both sides, so
    each shared window shares a kept gram; the match is then extended word by word, and
    counts if it grows to a whole window.  Equal texts are compared once.

    Returns a row per input row: doc_id, n_words, n_hit, items (sorted ids as text),
    contaminated and text_key.  NULL texts have no words, NULL item ids name no item, repeated
    rows change nothing, an empty benchmark hits nothing; other columns are ignored.
    """
    reach = window - GRAM
    prints = checkpoint(_fingerprints(benchmark, window))
    sizes = {r["k"]: r for r in prints.groupBy("k").agg(F.count("*").alias("n"), F.min("span").alias("span")).collect()}
    may_contain = _bit_test(prints, sum(r["n"] for r in sizes.values()))

    read = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("words"))

    def suspects(k: int, shortest_span: int) -> Column:
        hashes = F.col(f"hashes_{k}")
        places = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: may_contain(F.get(hashes, i)))
        if shortest_span == window:  # a shorter item's gram need not be the least in a document's window
            places = F.filter(places, lambda i: _winnowed(hashes, i, reach + 1))
        return F.when(hashes.isNotNull(), _candidates(hashes, places, k, reach, "a"))

    candidates = [F.array().cast("array<struct<hash:long,a:struct<at:int,k:int,lead:int,near:array<string>>>>")]
    for k, found in sizes.items():
        read = read.withColumn(f"hashes_{k}", _gram_hashes(k))
        candidates.append(suspects(k, found["span"]))
    rows = checkpoint(read.select("doc_id", "text_key", F.size("words").alias("n_words"),
                                  F.flatten(F.array_compact(F.array(*candidates))).alias("candidates")))

    left = _equal_run(-1, F.lit(-1), reach)
    right = _equal_run(1, F.col("a.k"), reach)
    gram = lambda side: F.slice(f"{side}.near", F.col(f"{side}.lead") + 1, F.col(f"{side}.k"))
    matches = (rows.select("text_key", F.inline("candidates")).join(broadcast_if_small(prints), "hash")
               .where((F.col("a.k") == F.col("b.k")) & (gram("a") == gram("b")))
               .select("text_key", "item_id", "span", "a.at", "a.k", left.alias("left"), right.alias("right"))
               .where(F.col("left") + F.col("right") >= F.col("span") - F.col("k")))
    spans = F.collect_set(F.struct((F.col("at") - F.col("left")).alias("first"),
                                   (F.col("at") + F.col("k") + F.col("right") - 1).alias("last")))
    hits = checkpoint(matches.groupBy("text_key").agg(spans.alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
                      .select("text_key", F.array_sort("items").alias("items"), F.size(F.array_distinct(F.flatten(
                          F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))).alias("n_hit")))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, "text_key", "left").select(
        "doc_id", F.col("n_words").cast("long"), hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (hit > 0).alias("contaminated"),
        F.lower(F.hex("text_key")).alias("text_key"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``contamination`` with the items as a count and a digest of their comma-joined ids."""
    return contamination(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
