"""Small invented corpora for the tests of this folder."""

import random

from pyspark.sql import functions as F

# Columns that the operators use inside; a table may have its own of that name.
CLASHING = ("id", "node", "fingerprint", "component_id", "margin", "size", "copies", "pack", "report", "hits", "list")

# Made-up words, no language's.
SYLLABLES = {"aa": "ba lo mi ter san", "bb": "krz ost vin dju eck", "cc": "ng tao wei shu lan"}


def prose(seed, words, lang="aa"):
    """Invented text in one of three invented languages."""
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, texts, extra=True):
    """Documents with ids from 0, null languages and sources among others, and extra
    columns whose names clash with those that operators use."""
    rows = [(i, t, None if i % 7 == 3 else "aa", None if i % 5 == 4 else f"s{i % 3}", len(t or "")) for i, t in
            enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit("extra") for c in CLASHING}) if extra else docs


ODD_TEXTS = [None, "", "  \n\t ", "123 !!", "É", "word", "Two words", "á   x y", "<|endoftext|> it's"]
