"""Documents that the tests build: awkward ones on purpose, all of it made up."""

from __future__ import annotations

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet junco knoll larch maple north otter pearl quartz river stone tulip".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(100)) for _ in range(words))


PASSAGE = prose(1000, 40)

#: doc_id, text, lang, source and columns with names that operators use themselves.
DOCUMENTS = [
    (1, prose(1, 50), "en", "a"),
    (2, prose(1, 50).replace(" ", "\t\n "), "en", "a"),  # equal to the first but for white space
    (3, None, None, None),
    (4, "", "de", "b"),
    (5, "Ünïcödé ß 漢字 \x1c \u00a0 e\u0301 " * 3, "de", "b"),
    (6, PASSAGE + " " + prose(6, 30), "en", None),
    (7, prose(7, 30) + " " + PASSAGE, "en", "a"),
    (8, PASSAGE, "fr", "c"),
    (9, "aaaaaaaaaa" * 50, "fr", "c"),  # repeats itself at every place
    (10, prose(10, 6000), "en", "b"),  # far longer than the others
    (11, "  two   blanks \n\n and   more  ", "en", "a"),
    (12, "12345 !!! ???", "es", "c"),
    (13, "x", "es", "a"),
    (14, prose(1, 49) + " changed", "en", "a"),  # nearly equal to the first
    (15, "<|endoftext|> it's they'll  <|startoftext|>", "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, rows=DOCUMENTS):
    """The rows with extra columns whose names the operators use for their own."""
    extra = ("kept", "place", "size", "start", "ids", "doc", "copies", "component_id", "score", "key")
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return df.selectExpr("*", *(f"'own' AS {name}" for name in extra))
