"""Texts and rows that the tests make up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, row string, score int"


def prose(seed, n, words=("river", "stone", "light", "under", "quiet", "market", "seven", "paper", "open", "north")):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "s", "ed", "ing"]) for _ in range(n))


def docs_of(spark, texts, sources=("a",), langs=("en",)):
    """Rows with the given texts and three columns whose names operators might use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t) if t is not None else None, "s", "r", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
