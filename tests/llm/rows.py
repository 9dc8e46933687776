"""Small made-up documents for the tests, odd ones included."""

import random

SYLLABLES = {"en": ["the", "ing", "th", "er", "and"], "de": ["ung", "sch", "ein", "ich", "der"],
             "fr": ["eau", "que", "les", "oi", "ment"], "es": ["ción", "los", "ar", "ue", "os"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """(doc_id, text, lang, source): prose in four languages, a third of it from one source, with copies,
    a repeated row, NULLs, empty, blank and very long texts."""
    rng, langs = random.Random(seed), list(SYLLABLES)
    rows = [(i, sentence(rng, langs[i % 4], rng.randint(5, 80)), langs[i % 4], "a" if i % 3 == 0 else f"s{i % 5}") for i in range(n)]
    rows += [(n + i, rows[7][1], "fr", "a") for i in range(10)]
    rows += [rows[3], (n + 20, None, None, None), (n + 21, "", "en", "b"), (n + 22, " \n\t", "en", "b"),
             (n + 23, "word " * 30_000, "en", "c"), (n + 24, "x" * 200_000, None, "c"), (None, "no id here", "en", None)]
    return rows


#: ``size``, ``row_id`` and the like are names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string"


def frame(spark, rows=None):
    docs = spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
    return docs.selectExpr("*", "'x' AS row_id", "'y' AS size", "'z' AS label", "'w' AS hits", "'v' AS fingerprint", "1 AS n_chars")
