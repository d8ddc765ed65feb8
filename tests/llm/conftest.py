"""Made-up documents with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "Stone", "of", "light", "über", "moves", "a", "quiet", "Ágil", "hill."])
                    for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """NULL, empty, blank, repeated, very long and oddly spaced texts, all made up for the tests."""
    rng = random.Random(5)
    shared = "This line is shared by many of the documents."
    texts = [None, "", " \t\n ", "\n\n", "one", "two words", "a b c a b c a b c", "x y   z\u0085q",
             "A" * 5000, shared, f"  {shared.upper()}\t\n{shared}\nown line of some length here", f"{shared}\r\nend",
             "▁marked ▁▁ text", "# $ % & | < > *", "\x1c\x1d control \x00 end"]
    texts += [sentence(rng, rng.randint(1, 90)) + "\n" + sentence(rng, 12) for _ in range(40)]
    texts += ["\n".join([shared, sentence(rng, 6000), shared])] + texts[20:24] + ["É" + shared[1:] + "\n" + shared]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"src{i % 3}", None)
            for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
