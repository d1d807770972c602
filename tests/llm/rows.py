"""Small invented texts for the tests of the text operators."""

from __future__ import annotations

import random

SYLLABLES = {
    "aa": "the and ing tion er on th ly re st ou".split(),
    "bb": "le que eau des ment oi ai eux tre ch".split(),
}


def prose(n_words: int, seed: int, lang: str = "aa") -> str:
    """Made-up words in one of two invented languages."""
    rng = random.Random(f"{lang}{seed}")
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(words)


def documents(spark, texts, **columns):
    """A table of documents with ids from 0, and further columns given as lists."""
    names = ["doc_id", "text", *columns]
    kinds = {"lang": "string", "score": "string", "guest": "string"}
    schema = "doc_id long, text string" + "".join(f", {c} {kinds[c]}" for c in columns)
    return spark.createDataFrame(list(zip(range(len(texts)), texts, *columns.values())), schema).select(names)


#: Texts that any operator has to live with: missing, empty, without words, one word, repeated, very long.
ODD = [None, "", "  \n\t ", "!?!", "word", "word", "é" * 3, "a " * 3000, "x" * 20000, "\U0001f600 \x00   ok"]
