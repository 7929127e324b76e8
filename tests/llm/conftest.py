"""Small made-up documents for the corpus operators."""

import os
import random

import pytest

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re", "sa"], "bb": ["sch", "pfe", "zun", "gel", "wir", "och"]}


def invented_text(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Made-up words of one of two made-up languages."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def pieces_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)
