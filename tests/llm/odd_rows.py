"""Small tables of documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

#: Null and blank texts, repeated rows, null and repeated ids, many scripts, special tokens, a long text.
ODD_TEXTS = [
    None, "", " ", "\n\t \x0b\x0c\r", "a", "A b", "a  b\tc", "a b c", "A B C", "It's  what we'll  do.\n\n  Yes ",
    "x y  z　", "<|endoftext|>", "end <|endoftext|> of<|endoftext|><|endoftext|> it", "İstanbul K 12½",
    "日本語 русский \U0001f600\U0001f600 é", "### $$$ %%% |||", "line\nline\n \n\nline\nother",
    "tok " * 700, "a\x00b \x85 c",
]


def prose(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.8)) % vocabulary}" for _ in range(words))


def odd_documents(spark, seed: int = 1):
    """Documents with clashing extra columns (``_row``, ``Kept``, ``digest``), null and repeated ids."""
    rng = random.Random(seed)
    texts = ODD_TEXTS + [prose(rng, rng.choice([3, 20, 80, 300])) for _ in range(60)]
    texts += texts[20:30] + texts[25:28]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["web", "books", "é", None]), -i, "x", None)
            for i, t in enumerate(texts)]
    rows += [(None, "no id", "en", "web", 0, "x", None), (None, "no id", "en", "web", 0, "x", None), rows[7], rows[40]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row long, Kept string, digest string")


def empty_documents(spark):
    return odd_documents(spark).limit(0)
