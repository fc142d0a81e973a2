"""Small document tables with the odd rows that every operator must take."""

import random

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words long, rule string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Empty, blank, short, repeated, near-equal and long texts, and unusual white space."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    changed = base.split(" ")
    changed[60] = "other"
    return [None, "", " \t\n", "one", "two words", base, base, " ".join(changed), base.replace(" ", "\n", 5),
            sentence(rng, 30) + "\r\n" + base[:300], sentence(rng, 20_000, "xyzé"), "x" * 50_000, "a a a a a a a a a a a a" * 9,
            "éß😀 \x0b Ünï\x0c códe " * 12, *[sentence(rng, rng.randint(3, 90)) for _ in range(20)]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """``odd_texts`` as documents with NULLs in every column, a repeated row and columns with clashing names."""
    rows = [(i, text, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, None, i, "x")
            for i, text in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[5], (None, odd_texts[5], None, None, None, None, None)], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
