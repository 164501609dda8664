"""Small documents that the tests build, with odd rows among them. All texts are made up."""

import random

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, token string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(7)
    plain = [sentence(rng, rng.randint(20, 80)) for _ in range(40)]
    edited = [t.rsplit(" ", 1)[0] + " changed" for t in plain[:10]]
    return [*plain, *edited, *[plain[0]] * 5, None, "", " \n\t", "one", "Ünï cödé", "word " * 30_000, "x" * 100_000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with two columns, size and token, whose names the operators use inside."""
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
