"""Languages in seven scripts and half-scripts. All words are made up for the tests."""

import random

from pyspark.sql import functions as F

from loanbook.llm import language

DRAW = random.Random(9)
HAN = [chr(c) for c in DRAW.sample(range(0x4E00, 0x9F00), 3000)]
KANA = [chr(c) for c in range(0x3042, 0x3094)]
HANGUL = [chr(c) for c in DRAW.sample(range(0xAC00, 0xD7A0), 1500)]
RARE = [chr(c) for c in range(0x20000, 0x20400)]


def text(name, draw):
    if name == "zh":
        return "".join(draw.choices(HAN[:2000], k=60)) + "。"
    if name == "ja":
        return "".join(draw.choice(HAN[1000:]) + "".join(draw.choices(KANA, k=2)) for _ in range(20))
    if name == "ko":
        return " ".join("".join(draw.choices(HANGUL, k=3)) for _ in range(20))
    if name == "rare":
        return "".join(draw.choices(RARE, k=60))
    vowels, consonants = {"aa": ("aio", "bkn"), "bb": ("eu", "schrt"), "cc": ("àéo", "lmv"), "dd": ("ыоа", "свкт")}[name]
    return " ".join("".join(draw.choice(consonants) + draw.choice(vowels) for _ in range(3)) for _ in range(15))


def test_languages_with_thousands_of_letters_are_told_apart(spark):
    names = ["zh", "ja", "ko", "rare", "aa", "bb", "cc", "dd"]
    rows = [(i, text(names[i % 8], random.Random(i)), names[i % 8]) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 1200"))
    got = language.predict(table.where("doc_id >= 1200").drop("lang"), model).join(table.select("doc_id", "lang"), "doc_id")
    assert got.where(F.col("lang") != F.col("lang_pred")).count() == 0
    assert got.where("rejected").count() <= 4
