"""Small document tables, made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, length string, key string, digest string"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "ndrst"]


def prose(seed: int, n: int) -> str:
    """Sentences of random words."""
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + (". " if k % 12 == 11 else "") for k in range(n))


LONG = prose(1, 60_000)
BASE = prose(2, 120)
TEXTS = {
    1: BASE, 2: BASE, 3: BASE.replace(" ", "\n", 5), 4: BASE.replace(BASE.split()[60], "changed", 1), 5: None, 6: "", 7: " \t\n ",
    8: LONG, 9: "one two", 10: "One  TWO", 11: f"Common line, said by many.\nown line {prose(3, 9)}\nshort\n",
    12: f"  COMMON line, said by many.\t\nshort\n{prose(4, 30)}", 13: "<|endoftext|> a \n b  c d é中\U0001f600\x00",
    14: "x" * 3000, 15: prose(5, 2500), 16: prose(6, 40), 17: "\n".join([prose(7, 10)] * 4)}


def frame(spark, rows):
    """Documents with extra columns whose names an operator may use itself."""
    return spark.createDataFrame([(k, t, "en", None, None, "i", "l", "k", "d") for k, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def docs(spark):
    return frame(spark, TEXTS.items()).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def repeated(spark):
    """Repeated rows and rows without a doc_id."""
    return frame(spark, [(1, BASE), (1, BASE), (None, BASE), (None, "no id"), (2, None), (2, None), (3, BASE)])


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
