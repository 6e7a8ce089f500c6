"""Small corpora that the tests build, with nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import random

import pytest

WORDS = "the of a river stone Light winter called again über naïve question seven 42 and".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + str(pick.randint(0, 60)) + pick.choice((" ", " ", " ", "  ", ".\n")) for _ in range(words))


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}/work"


@pytest.fixture
def docs(spark):
    shared = prose(1, 60)
    texts = [
        (0, prose(2, 90)), (1, None), (2, ""), (3, " \n\t"), (4, shared), (5, prose(3, 40) + shared + prose(4, 30)), (6, shared + shared), (7, prose(2, 90)),
        (8, prose(5, 4000)), (9, "one two"), (10, prose(2, 90) + " changed"), (None, shared), (11, "x" * 300), (12, "x" * 200 + "y"), (11, "x" * 300),
    ]
    rows = [(doc_id, text, "s0" if i % 3 else None, i, -1) for i, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, version int, doc long")


@pytest.fixture
def no_docs(docs):
    return docs.limit(0)
